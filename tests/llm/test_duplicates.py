"""Exact and near duplicates against brute force, on rows built here."""

import hashlib
import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest

from proxylens.llm import exact_dedup, ngram_join
from proxylens.llm.shared import saved, short_batches

DOCS = "doc_id long, text string, source string, keep_id string"


def test_filters_merge_without_loss(spark):
    values = [5, 5, -3, 2**62, -(2**63), 7, 5, -3]
    prints = spark.createDataFrame([(v,) for v in values], "print long").repartition(3)
    merged = exact_dedup.merged_counts(exact_dedup.quotient_filters(prints, 4), 4, 1)
    assert {r["print"]: r["n"] for r in merged.collect()} == {v: values.count(v) for v in set(values)}


def test_exact_copies_match_brute_force(spark):
    texts = ["a b", "ab", "a  b ", None, "", " \t\n", "ab\u00a0", "x" * 50_000, "x" * 50_000, "é", "ab"]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in exact_dedup.exact_copies(spark.createDataFrame(rows, DOCS)).collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    for i, row in got.items():
        group = [j for j in bare if bare[j] == bare[i]]
        best = min(group, key=lambda j: (-len(texts[j] or ""), j))
        digest = hashlib.sha256(bare[i].encode()).hexdigest()
        assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == (best, len(group), best == i, digest)


def test_one_exact_copy_stays(spark):
    rows = [(1, "a b", "s", "k"), (2, "ab", "s", "k"), (1, "a b", "s", "k"), (None, "z", None, None), (4, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [rows[0], rows[3], rows[4]]))
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    rows = [(1, "a b", "s", "k"), (2, "ab", "s", "k"), (2, "other", "s", "k"), (None, "ab", "s", "k"), (None, "alone", "s", "k")]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, DOCS))
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, "a b"), (2, "other"), (None, "alone")}


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "FEW_FAR", 5 if size == 3 else 200)
    dice = random.Random(size)
    word = lambda: f"w{dice.randrange(3000)}"
    texts = []
    for copies, length in ((90, 80), (40, 120), (3, 12), (3, 10), (2, 3), (2, 1)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(dice.randrange(0, 4)):
                own[dice.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [" ".join(word() for _ in range(40)) for _ in range(40)]
    texts += [None, "", " \n", "One two", "one TWO", texts[0], " ".join(texts[:60])]
    dice.shuffle(texts)
    table = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in table.items()], DOCS)
    got = ngram_join.near_duplicates(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(table, size, percent)


def test_pages_of_a_template_are_not_paired(spark, monkeypatch):
    """Pages share most words but differ too much to link; work grows with the pages, not with their pairs."""
    dice, tested = random.Random(8), []
    word = lambda: f"w{dice.randrange(10**6)}"
    template, part = ([word() for _ in range(100)] for _ in range(2))
    verified = ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: tested.append(pairs.count()) or verified(pairs, *rest))
    texts = [" ".join([*template, *(part if i % 3 else []), *(word() for _ in range(60 if i % 3 else 30))]) for i in range(400)]
    texts += [f"{texts[7]} more", f"{texts[9]} more"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in range(400)}, 400: 7, 401: 9}
    assert tested[0] < len(texts)


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None), (3, "a b c", None, None), (3, "a b c", None, None)], DOCS)
    assert sorted((r["doc_id"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect() if r["doc_id"]) == [(3, 3), (3, 3)]
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0
    assert ngram_join.one_of_each_group(docs).count() == 3


def test_packed_hashes_round_trip():
    hashes = np.array([0, 1, 2**40 - 1], np.uint64)
    assert (ngram_join.unpack(ngram_join.pack(hashes)) == hashes).all()


def test_workers_get_few_texts_at_once(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)]})

    rows = spark.range(0, 1000, 1, 1).mapInPandas(sizes, "n long")
    with short_batches(spark, 300):
        found = saved(rows, "sizes")
    assert sorted(r["n"] for r in found.collect()) == [100, 300, 300, 300]
    with pytest.raises(ZeroDivisionError), short_batches(spark):
        1 / 0
    assert spark.conf.get(key) == usual


def test_frequent_shingles_stand_out_in_full_slots(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLOTS", 1 << 10)
    texts = [("everywhere the same " + " ".join(f"w{i}x{j}" for j in range(200)),) for i in range(300)]
    levels = ngram_join.shingle_levels(spark.createDataFrame(texts, "text string"), 3)
    usual = ngram_join.shingles("everywhere the same", 3, ngram_join.WordIds())[0]
    assert levels[int(usual) % (1 << 10)] > 2 * np.percentile(levels, 90)


def test_ids_tell_words_apart():
    """Made-up texts with characters that other splitters take for white space."""
    dice, ids, known = random.Random(4), ngram_join.WordIds(), {}
    parts = ["a", "B", "é", "\x00", "\x1c", "\x85", " ", "eightorm", "\ud800", *" \t\n\v\f\r"]
    for _ in range(3000):
        text = "".join(dice.choice(parts) for _ in range(dice.randrange(12)))
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode("utf-8", "replace").lower())
        found = ids.of(text)
        assert len(found) == len(words) and all(known.setdefault(w, x) == x for w, x in zip(words, found))
    assert len(set(known.values())) == len(known)


def test_chance_runs_make_no_candidates(spark, monkeypatch):
    """In a corpus that fills all slots, unlike texts that share a run of words with a neighbour are not compared."""
    tested, verified = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "SLOTS", 1 << 6)
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: tested.append(pairs.count()) or verified(pairs, *rest))
    runs = lambda i: [f"x{i // 2}", f"y{i // 2}", f"z{i // 2}"]
    texts = [" ".join([*runs(i), *(f"w{i}x{j}" for j in range(60)), *reversed(runs(i))]) for i in range(200)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, f"{texts[0]} more"])], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs, 3, 90).collect()}
    assert found == {**{i: i for i in range(200)}, 200: 0}
    assert tested[0] == 1
