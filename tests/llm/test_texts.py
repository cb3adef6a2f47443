"""Toxicity, licences, shared lines, source mixes, benchmark leaks and pseudo-likelihood on rows built here."""

import random
import re

import numpy as np
import pytest

from proxylens.llm import decontaminate, licence_scan, line_spread, mixing, pseudo_likelihood, toxicity

DOCS = "doc_id long, text string, source string, size string"


def prose(dice, length, words=400):
    return " ".join(f"w{'abcdefghij'[dice.randrange(10)]}{chr(97 + dice.randrange(words) % 26)}{chr(97 + dice.randrange(16))}" for _ in range(length))


@pytest.mark.parametrize("texts_per_fit", [16_000, 300])
def test_toxicity_on_held_out_texts(spark, monkeypatch, texts_per_fit):
    monkeypatch.setattr(toxicity, "TEXTS_PER_FIT", texts_per_fit)
    dice = random.Random(1)
    rows = []
    for i in range(1200):
        text = prose(dice, dice.randrange(5, 120))
        if i % 8 == 0:  # made-up insults
            text += f" zorbo{dice.choice(['', 'ns', 'nik'])} " + prose(dice, 20)
        rows.append((i, text, None, None))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 900)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).filter("doc_id >= 900").collect()
    right = [(r["toxicity"] >= 0.5) == (r["doc_id"] % 8 == 0) for r in scored]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(1, None, None, None), (2, "", None, None), (3, "w " * 50_000, None, None)], DOCS)
    kept = toxicity.without_toxic(odd, labels.limit(0))
    assert kept.columns == odd.columns and kept.count() == 3


def test_slots_are_counted_over_all_texts(spark):
    texts = ["Abcdef abcdef xyz", "abcdeg", None, "", "xyz " * 50_000] * 3
    slots = np.unique([s for w in ("abcdef", "xyz", "absent") for s in toxicity.word_features(w)])
    counts = toxicity.count_slots(spark.createDataFrame([(t,) for t in texts], "text string"), slots)
    assert counts.tolist() == [sum(s in toxicity.text_features(t) for t in texts) for s in slots]


def test_toxicity_of_an_empty_table(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.without_toxic(spark.createDataFrame([], DOCS), labels).count() == 0


def test_licences(spark):
    texts = ["Some text.\nAll rights reserved.\nMore", "It is released under the MIT licence.", "Released under\nthe MIT License. So it is.", "Plain text about rights.", None, "", "word " * 50_000]
    texts.append(" ".join(t for n, t in licence_scan.TEMPLATES if n == "BSD"))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] * 2, DOCS)
    got = {r["doc_id"]: r["licences"] for r in licence_scan.document_licences(docs).collect()}
    assert got == {0: ["all-rights-reserved"], 1: ["MIT"], 2: ["MIT"], 7: ["BSD"]}


def test_licence_variants_and_notices_in_longer_sentences(spark):
    wanted = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Released under the ISC License.": "ISC",
        "(c) 2021 Jane Doe, released under the MIT License.": "MIT",
        "word " * 5000 + "released under the MIT License " + "word " * 5000: "MIT",
    }
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(wanted)], DOCS)
    got = {r["doc_id"]: r["licences"] for r in licence_scan.document_licences(docs).collect()}
    assert got == {i: [name] for i, name in enumerate(wanted.values())}


def test_versions_identifiers_and_whole_texts(spark):
    wanted = {
        "This work is licensed under the GNU General Public License, version 1.": ["GPL"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "SPDX-License-Identifier: GPL-1.0": None,
        "Distributed under the MIT License.": ["MIT"],
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License.": ["CC-BY-2.5"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 2.0 Generic License.": ["CC-BY-SA-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": ["GPL-3.0"],
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS": ["Apache-2.0"],
    }
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(wanted)], DOCS)
    got = {r["doc_id"]: r["licences"] for r in licence_scan.document_licences(docs).collect()}
    assert [got.get(i) for i in range(len(wanted))] == list(wanted.values())
    assert licence_scan.document_licences(docs.limit(0)).count() == 0


def test_dice_matches_brute_force(spark):
    text = "This work is licensed under the GNU General Public License, version 2 or later."
    found = licence_scan.licence_passages(spark.createDataFrame([(1, text, None, None)], DOCS), least=0.5).first()
    pairs = lambda t: set(zip(w := re.findall(r"\w+", t.lower()), w[1:]))
    dice = lambda t: 2 * len(pairs(text) & pairs(t)) / (len(pairs(text)) + len(pairs(t)))
    assert found["dice"] == pytest.approx(max(dice(t) for _, t in licence_scan.TEMPLATES))


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\n Share this page \n\nfew", f"site{i}", None) for i in range(9)]
    rows += [(20, "SHARE THIS PAGE", None, None), (21, None, "site1", None), (22, "", "site1", None), (23, "local\nlocal", "site1", None)]
    rows += [(30 + i, "seven", f"site{i}", None) for i in range(7)] + [(40 + i, "seven", "site1", None) for i in range(5)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_spread.without_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("own 3\n", 2) and got[20] == ("", 1) and got[21] == (None, 0) and got[22] == ("", 0)
    assert got[23] == ("local\nlocal", 0) and got[30] == ("seven", 0)


def test_white_space_of_shared_lines(spark):
    rows = [(i, f"Menu\r\n\t\nown {i}" if i % 2 else "\vmenu \n\t\n", f"site{i}", None) for i in range(9)]
    got = {r["doc_id"]: r["text"] for r in line_spread.without_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: f"\t\nown {i}" if i % 2 else "\t\n" for i in range(9)}


def shares(sizes, weights, budget, most):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), budget * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in above}
        free, left = free - above, left - sum(most * sizes[s] for s in above)
    return target


def test_mix_meets_its_targets(spark):
    dice = random.Random(3)
    rows = [(i, "w " * dice.randrange(1, 60), dice.choice(["a", "a", "a", "b", "c", "", None]), "clash") for i in range(3000)] + [(9000, None, "a", None), (9001, "", "d", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    sizes = {}
    for i, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = shares(sizes, (3, 1, 2), 1.5, 2.0)
    assert len(got) == len(rows)
    for source in sizes:
        own = [r for r in got if r["source"] == source]
        assert own[0]["target"] == pytest.approx(wanted[source])
        assert abs(sum(r["taken"] for r in own) - wanted[source]) <= 60
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_have_better_chances(spark):
    """The chance of a second copy follows the logarithm of the length."""
    rows = [(i, "w " * (7 if i % 2 else 255), "a" if i < 8000 else "b", None) for i in range(12000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 1), budget=1.0).filter("source = 'b'").collect()
    rate = got[0]["target"] / got[0]["source_size"]
    copies = {size: np.mean([r["copies"] for r in got if r["size"] == size]) - int(rate) for size in (7, 255)}
    mean = (7 * 3 + 255 * 8) / 262
    assert 0 < rate % 1 < 0.9
    for size, weight in ((7, 3), (255, 8)):
        assert copies[size] == pytest.approx((rate % 1) * weight / mean, abs=0.05)


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_benchmark_passages_with_changed_words(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", broadcast)
    dice = random.Random(4)
    items = [prose(dice, n) for n in (15, 30, 60)] + ["too short", None]
    changed = items[1].split()
    changed[9], changed[20] = "other", "words"
    texts = [f"{prose(dice, 50)} {items[0].upper()}! {prose(dice, 50)}", " ".join(changed), items[2][: len(items[2]) * 4 // 5], prose(dice, 5000), "too short", None, ""]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)] * 2, DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    assert got == {0: [0], 1: [1], 2: [2], 4: [3]}
    clean = decontaminate.without_benchmark(docs, benchmark, least_item=1)
    assert clean.columns == docs.columns and clean.count() == 6
    assert decontaminate.without_benchmark(docs, benchmark).count() == 8  # a phrase of two words is no evidence
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == 14


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_benchmark_passages_quoted_in_part(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", broadcast)
    dice = random.Random(7)
    long, middle, short = (prose(dice, n).split() for n in (59, 40, 20))
    texts = [long[15:45], middle[:20] + ["inserted"] + middle[20:], middle[:20] + middle[21:], short[:10] + ["inserted"] + short[10:], short[:9] + short[10:], long[:8] + long[30:38]]
    docs = spark.createDataFrame([(i, f"{prose(dice, 9 * i)} {' '.join(t)} {prose(dice, 30)}", None, None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, middle, short))], "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    assert got == {0: [0], 1: [1], 2: [1], 3: [2], 4: [2]}
    whole = decontaminate.contaminated_passages(docs, benchmark).filter("doc_id = 1").orderBy("at").first()
    assert (whole["length"], whole["same"]) == (41, 40 / 41)


def test_short_benchmark_items(spark):
    dice = random.Random(8)
    items = [prose(dice, n).split() for n in [12, 14, 17, 20] * 15] + [["alone"], prose(dice, 4).split(), prose(dice, 11).split()]
    texts = []
    for item in items[:60]:
        changed = set(dice.sample(range(len(item)), len(item) * 3 // 10))
        texts.append(["changed" if i in changed else w for i, w in enumerate(item)])
    texts += [*items[60:], items[61][:3] + ["changed"], items[62][:10]]
    docs = spark.createDataFrame([(i, f"before it {' '.join(t)} after it", None, None) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontaminate.contaminated_documents(docs, benchmark).collect()}
    assert got == {i: [i] for i in range(63)}


def test_pseudo_likelihood(spark):
    dice = random.Random(5)
    line = "the cat sat on the mat and then it went home again".split()
    texts = [" ".join(line[k:] + line[:k]) for k in range(len(line))] * 60
    mixed_up = " ".join(dice.sample(line, len(line)))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*texts, mixed_up, None, "", "one"])], DOCS)
    got = {r["doc_id"]: r for r in pseudo_likelihood.score_texts(docs).collect()}
    n = len(texts)
    assert got[0]["per_word"] > got[n]["per_word"]
    assert [(got[n + k]["n_words"], got[n + k]["log_probability"]) for k in (1, 2)] == [(0, 0.0), (0, 0.0)]
    assert got[n + 3]["log_probability"] < 0


def test_rare_words_are_less_likely_than_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COMMON", 100)
    words = [f"w{i}" for i in range(3000)]
    of_class = {}
    for w in words[400:]:  # the words before are frequent enough to fill the classes of single slots
        of_class.setdefault(pseudo_likelihood.word_id(w.encode()) % pseudo_likelihood.SLOTS % pseudo_likelihood.CLASSES, []).append(w)
    often, seldom = max(of_class.values(), key=len)[:2]
    texts = [" ".join(words + 2 * words[:400])] * 3 + [" ".join(w for w in words if w != seldom), often, seldom]
    got = {r["doc_id"]: r["log_probability"] for r in pseudo_likelihood.score_texts(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert got[4] - got[5] == pytest.approx(np.log(5 / 4))


def test_training_meets_every_word_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(pseudo_likelihood, "train_on", lambda p, speeds, row, at: seen.add(int(row[at].astype(int).sum())))
    texts = [bytes(range(k, k + 7)) for k in range(0, 210, 7)] + [b"", b"\x05"]
    pseudo_likelihood.train_network(spark.createDataFrame([(bytearray(t),) for t in texts], "tokens binary"))
    assert seen.value == sum(map(sum, texts))


def test_summed_scores_match_single_windows():
    p = pseudo_likelihood.first_parameters()
    texts = [np.array(x, np.uint8) for x in ([1, 2, 3, 4, 5], [], [7], [9, 9])]
    for text, score in zip(texts, pseudo_likelihood.text_scores(p, texts), strict=True):
        alone = 0.0
        for i, token in enumerate(text):
            hidden = np.zeros(pseudo_likelihood.HIDDEN)
            for k, d in enumerate(d for d in range(-3, 4) if d):
                hidden += p["around"][k][text[i + d] if 0 <= i + d < len(text) else pseudo_likelihood.PAD]
            groups = np.tanh(hidden) @ p["group"] + p["group_usual"]
            group, size = int(token) // pseudo_likelihood.GROUP, pseudo_likelihood.GROUP
            scores = (np.tanh(hidden) @ p["out"] + p["usual"])[group * size : (group + 1) * size]
            alone += groups[group] - np.log(np.exp(groups).sum()) + scores[token % size] - np.log(np.exp(scores).sum())
        assert score == pytest.approx(alone, rel=1e-4, abs=1e-6)
