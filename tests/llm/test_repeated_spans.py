"""Removal of repeated passages against brute force, on texts built here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from proxylens.llm import repeated_spans

DOCS = "doc_id long, text string, start string, path string"


def brute(texts, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    seen, found = set(), {}
    for i in sorted(words):
        gone = set()
        for k in range(len(words[i]) - size + 1):
            window = tuple(words[i][k : k + size])
            if window in seen:
                gone |= set(range(k, k + size))
            seen.add(window)
        found[i] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    return found


def texts():
    """Copies, near copies, shared passages, repeats inside a text, and short and odd texts."""
    dice = random.Random(4)
    some = lambda n, kinds=4000: [f"w{dice.randrange(kinds)}" for _ in range(n)]
    passages, made = [some(n) for n in (19, 20, 21, 45, 130)], []
    for _ in range(120):
        text = some(dice.randrange(60))
        for _ in range(dice.randrange(4)):
            passage = dice.choice(passages)
            cut = dice.randrange(8)
            text += passage[cut:] if dice.random() < 0.5 else passage
            text += some(dice.randrange(3))
        made.append(" ".join(text))
    base = some(300)
    for _ in range(30):
        base[dice.randrange(300)] = "new"
        made.append("\n".join(base))
    made += [" ".join(["a"] * n) for n in (5, 20, 21, 400)] + [" ".join(some(500, 2)), "é x " * 50]
    made += [None, "", " \t\n", "one", made[3], made[3] + " ", "x " * 30_000]
    dice.shuffle(made)
    return dict(enumerate(made))


def found(docs, **options):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeated_spans.without_repeats(docs, **options).collect()}


@pytest.mark.parametrize("block_words", [1, 3000, 1 << 20])
def test_repeats_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(repeated_spans, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(repeated_spans, "BUCKET_WINDOWS", 5000)
    table = texts()
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in table.items()], DOCS).repartition(4)
    assert found(docs) == brute(table, 20)


def test_shared_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BLOCK_WORDS", 1)
    monkeypatch.setattr(repeated_spans, "_window_keys", lambda parts, tags: 1 + parts % 997)  # so weak that different windows collide
    table = dict(list(texts().items())[:60])
    docs = spark.createDataFrame([(i, t, None, None) for i, t in table.items()], DOCS)
    assert found(docs, size=5) == brute(table, 5)


def test_odd_rows_and_other_outputs(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, None, None), (7, text, None, None), (7, text, None, None), (9, text + " end", None, None)], DOCS)
    rows = repeated_spans.without_repeats(docs, outputs={"length": F.length("text")}).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["length"]) for r in rows) == [(0, 30, 0), (7, 0, len(text)), (7, 0, len(text)), (9, 30, 3)]
    assert repeated_spans.without_repeats(docs.limit(0)).count() == 0
