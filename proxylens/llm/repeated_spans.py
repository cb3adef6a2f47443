"""Passages that repeat across documents, found in a compacted De Bruijn graph of word windows.

An edge of the graph is a window of consecutive words. Where all places that hold one edge go on with the same next
edge, the graph doesn't branch, and the edges compact into a path. Every place of a path then holds the whole path, so
one comparison decides over all windows on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from proxylens.llm.shared import saved

#: Words of documents that a task compares with each other before it sends windows on; windows in a bucket on average.
BLOCK_WORDS, BUCKET_WINDOWS = 1 << 20, 1 << 20
#: Bits of a window's hash that are sent beside the 64 bits of its smallest part.
TAG_BITS = 32
#: Where documents without an id stand in the order: last.
NO_ID = 2**63 - 1

_FACTOR = 0x9E3779B97F4A7C15
_WINDOWS = "bucket int, docs binary, owners binary, starts binary, sizes binary, parts binary, tags binary, again binary"
_PLACES = "piece long, doc long, text_key long, start int, n int"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _window_keys(parts: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """What names a window in its bucket."""
    return _mixed(parts + tags * np.uint64(_FACTOR))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, joined from runs of half the size."""
    if size == 1:
        return words
    half = run_hashes(words, size // 2)
    pairs = half[: len(half) - size // 2] * np.uint64(pow(_FACTOR, size // 2, 2**64)) + half[size // 2 :]
    return pairs if size % 2 == 0 else pairs[:-1] * np.uint64(_FACTOR) + words[size - 1 :]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    return np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)


def _stretches(goes_on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each stretch, given whether each item goes on the stretch of the one before it."""
    first = np.flatnonzero(~goes_on)
    return first, np.diff(np.r_[first, len(goes_on)])


def _block_windows(docs: list[tuple[int, int, np.ndarray]], size: int, buckets: int) -> Iterator[dict]:
    """The windows of a block of documents (id, text key, word hashes), by bucket; each different window once.

    Neighbouring windows mostly share their smallest part, and with it the bucket, so they travel as one stretch.
    ``again`` has the stretches of windows that the block already holds earlier: those repeat whatever others hold.
    """
    docs = sorted(docs, key=lambda d: d[:2])
    part = max(1, size * 3 // 5)
    words = np.concatenate([d[2] for d in docs])
    owner = np.repeat(np.arange(len(docs)), [len(d[2]) for d in docs])
    if len(words) < size:
        return
    inside = np.flatnonzero(owner[: len(words) - size + 1] == owner[size - 1 :])
    windows = _mixed(run_hashes(words, size))[inside]
    parts = _lowest(_mixed(run_hashes(words, part)), size - part + 1)[inside]
    _, first, which = np.unique(windows, return_index=True, return_inverse=True)
    first = first[which]
    again = (first < np.arange(len(windows))) & (parts[first] == parts)
    begins = np.cumsum([0, *(len(d[2]) for d in docs[:-1])])
    ids = np.array([d[:2] for d in docs], np.int64)

    def places(chosen: np.ndarray, also: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of neighbouring ``chosen`` windows: index of the first, document, start in it, length."""
        at = inside[chosen]
        goes_on = np.r_[False, (np.diff(at) == 1) & (owner[at[1:]] == owner[at[:-1]]) & also] if len(at) else np.zeros(0, bool)
        head, length = _stretches(goes_on)
        return head, owner[at[head]], at[head] - begins[owner[at[head]]], length

    _, doc, start, length = places(np.flatnonzero(again))
    repeats = np.c_[ids[doc], start, length].astype(np.int64).tobytes()
    sent = np.flatnonzero(~again)
    head, doc, start, length = places(sent, parts[sent][1:] == parts[sent][:-1])
    bucket = parts[sent[head]] % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    tags = (windows[sent] >> np.uint64(64 - TAG_BITS)).astype(np.uint32)
    for chosen in np.split(order, edges):
        held, owners = np.unique(doc[chosen], return_inverse=True)
        offsets = np.cumsum(length[chosen]) - length[chosen]
        every = np.repeat(head[chosen] - offsets, length[chosen]) + np.arange(length[chosen].sum())
        yield {
            "bucket": int(bucket[chosen[0]]),
            "docs": ids[held].tobytes(),
            "owners": owners.astype(np.uint32).tobytes(),
            "starts": start[chosen].astype(np.uint32).tobytes(),
            "sizes": length[chosen].astype(np.uint32).tobytes(),
            "parts": parts[sent[head[chosen]]].tobytes(),
            "tags": tags[every].tobytes(),
            "again": repeats,
        }
        repeats = b""


def _bucket_places(rows: pd.DataFrame) -> pd.DataFrame:
    """Where a bucket's repeated windows stand, compacted to the pieces of paths that lie in it.

    A window and the next one are joined if every place of the one goes on with the other, and the other has no more
    places. ``piece`` is the hash of a piece's first window; it is null for what a block of documents repeats itself.
    """
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    sizes, parts, tags = joined("sizes", np.uint32).astype(np.int64), joined("parts", np.uint64), joined("tags", np.uint32)
    docs = joined("docs", np.int64).reshape(-1, 2)
    known = np.cumsum([0, *(len(d) // 16 for d in rows["docs"][:-1])])
    owners = joined("owners", np.uint32) + np.repeat(known, [len(o) // 4 for o in rows["owners"]])
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    keys = _window_keys(parts[stretch], tags)
    following = np.r_[np.where(np.diff(stretch) == 0, keys[1:], np.uint64(0)), np.uint64(0)] if len(keys) else keys
    order = np.argsort(keys)
    begin, count = _stretches(np.r_[False, np.diff(keys[order]) == 0] if len(keys) else np.zeros(0, bool))
    places, alike = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    if len(keys):
        places[order] = np.repeat(count, count)
        alike[order] = np.repeat(np.minimum.reduceat(following[order], begin) == np.maximum.reduceat(following[order], begin), count)
    joins_next = alike & (following != 0) & (places == np.r_[places[1:], 0])
    repeated = np.flatnonzero(places > 1)
    goes_on = np.r_[False, joins_next[repeated[1:] - 1]] if len(repeated) else np.zeros(0, bool)
    head, length = _stretches(goes_on)
    head = repeated[head]
    own = stretch[head]
    within = head - (np.cumsum(sizes) - sizes)[own]
    doc, again = docs[owners[own]], joined("again", np.int64).reshape(-1, 4)
    found = {
        "piece": pd.array(np.r_[keys[head].view(np.int64), np.zeros(len(again), np.int64)], "Int64"),
        "doc": np.r_[doc[:, 0], again[:, 0]],
        "text_key": np.r_[doc[:, 1], again[:, 1]],
        "start": np.r_[joined("starts", np.uint32)[own] + within, again[:, 2]].astype(np.int32),
        "n": np.r_[length, again[:, 3]].astype(np.int32),
    }
    found["piece"][len(head) :] = pd.NA
    return pd.DataFrame(found)


def repeated_places(texts: DataFrame, size: int) -> DataFrame:
    """``piece, doc, text_key, start, n``: places of pieces of repeated paths in ``texts`` (doc, text_key, text)."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // (6 * BUCKET_WINDOWS) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen, held = [], set(), 0
        for batch in batches:
            for doc, key, text in zip(*(batch.column(i) for i in range(3))):
                name = (doc.as_py(), key.as_py())
                if name in seen:
                    continue
                words = text.as_py().split()
                block.append((*name, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))))
                seen.add(name)
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield from map(packed, _block_windows(block, size, buckets))
                    block, seen, held = [], set(), 0
        if block:
            yield from map(packed, _block_windows(block, size, buckets))

    def packed(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: pa.array([value], pa.int32() if name == "bucket" else pa.binary()) for name, value in row.items()})

    windows = texts.select("doc", "text_key", F.col("text").cast("binary")).mapInArrow(send, _WINDOWS)
    return saved(windows.groupBy("bucket").applyInPandas(_bucket_places, _PLACES), "pieces")


def compacted_paths(pieces: DataFrame) -> DataFrame:
    """``path, doc, text_key, start, n``: places of whole paths, joined from the places of their ``pieces``.

    Two pieces are joined if each place of the one is followed by the other, and each place of the other follows the
    one. The pieces of a path then lie side by side at its first place too, where they are put together.
    """
    place = ["doc", "text_key", "start"]
    places = pieces.groupBy("piece").agg(F.count("*").alias("places"), F.min(F.struct(*place)).alias("first"), F.first("n").alias("n"))
    places = saved(places, "piece-counts")
    after = pieces.select(F.col("piece").alias("next"), *place)
    pairs = pieces.select("piece", "doc", "text_key", (F.col("start") + F.col("n")).alias("start")).join(after, place)
    pairs = pairs.groupBy("piece", "next").agg(F.count("*").alias("places"))
    follows = pairs.join(places.select("piece", "places"), ["piece", "places"])
    follows = follows.select(F.col("next").alias("piece"), "places").join(places.select("piece", "places"), ["piece", "places"]).select("piece", F.lit(True).alias("follows"))
    marked = places.join(follows, "piece", "left").select("piece", "n", "first.*", "follows")
    in_order = Window.partitionBy("doc", "text_key").orderBy("start")
    path = F.last(F.when(F.col("follows").isNull(), F.col("piece")), ignorenulls=True).over(in_order)
    paths = marked.select(path.alias("piece"), "n").groupBy("piece").agg(F.sum("n").cast("int").alias("n"))
    return pieces.drop("n").join(paths, "piece").withColumnRenamed("piece", "path")


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Removes spans from texts; adds a digest of the words at each place of a path."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words, checks = text.as_py().split(), []
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or []:
                start, end = span["start"], span["start"] + span["n"] + size - 1
                if span["path"] is not None:
                    digest = hashlib.sha256(b" ".join(words[start:end])).digest()
                    checks.append({"path": span["path"], "start": start, "digest": int.from_bytes(digest[:8], "big", signed=True)})
                if not span["first"]:
                    gone[start] += 1
                    gone[end] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            kept = [word for word, out in zip(words, covered.tolist()) if not out] if covered.any() else words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), checks))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), _CHECKS))]
        if rows:
            held = [batch.column(i) for i in range(3)]
            yield pa.RecordBatch.from_arrays(held + columns, ["id", "doc", "text_key", "n_words", "n_removed", "text", "checks"])


_CHECKS = pa.list_(pa.struct([("path", pa.int64()), ("start", pa.int32()), ("digest", pa.int64())]))


def _apart(paths: DataFrame, checks: DataFrame, mixed: DataFrame) -> DataFrame:
    """``paths`` with ``mixed`` ones, whose places hold different words, cut to windows, and these told apart by digest."""
    place = lambda path, start, n: F.struct(path.alias("path"), start.alias("start"), n.cast("int").alias("n"))
    path, start, n = F.col("path"), F.col("start"), F.col("n")
    windows = F.transform(F.sequence(F.lit(0), n - 1), lambda i: place(F.xxhash64(path, i), start + i, F.lit(1)))
    same, single = F.array(place(path, start, n)), F.array(place(F.xxhash64("path", "digest"), start, n))
    new = F.when(F.col("mixed").isNull(), same).when(n == 1, single).otherwise(windows)
    joined = paths.join(checks, ["path", "doc", "text_key", "start"]).join(mixed, "path", "left")
    return joined.select("doc", "text_key", F.explode(new).alias("new")).select("new.path", "doc", "text_key", "new.start", "new.n")


def without_repeats(
    documents: DataFrame, size: int = 20, outputs: dict[str, Column] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the words of windows of ``size`` words that also start earlier.

    Earlier means in a document with a smaller id, or further to the front of the same one. Words are what stands
    between ASCII white space; windows are judged on the texts as given. Null texts have no words. Documents without
    an id come last; different texts with the same id are in the order of a hash; rows that repeat id and text are
    one document, each returned alike. Ids are whole numbers.

    Returns ``doc_id, n_words, n_removed`` and the kept words, joined by one space, as ``text``; ``outputs`` names
    other columns to make of that text instead. Hashes find the repeated paths; the words at each place are then
    compared by digest, and where two texts share a path's hash, each is judged anew on its own.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("id", "doc", F.xxhash64("text").alias("text_key"), "text")
    pieces = repeated_places(rows, size)
    paths = saved(compacted_paths(pieces.filter("piece is not null")), "paths")
    certain = pieces.filter("piece is null").select(F.lit(None).cast("long").alias("path"), "doc", "text_key", "start", "n", F.lit(False).alias("first"))
    schema = f"id {id_type}, doc long, text_key long, n_words long, n_removed long, text string, checks array<struct<path: long, start: int, digest: long>>"
    while True:
        firsts = paths.groupBy("path").agg(F.min(F.struct("doc", "text_key", "start")).alias("earliest"))
        first = F.struct("doc", "text_key", "start") == F.col("earliest")
        spans = paths.join(firsts, "path").select("path", "doc", "text_key", "start", "n", first.alias("first")).union(certain)
        spans = spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("path", "start", "n", "first")).alias("spans"))
        held = rows.withColumn("text", F.col("text").cast("binary")).join(spans, ["doc", "text_key"], "left")
        cut = held.select("id", "doc", "text_key", "text", "spans").mapInArrow(lambda batches: _cut(batches, size), schema)
        outputs = outputs or {"text": F.col("text")}
        result = saved(cut.select("id", "doc", "text_key", "n_words", "n_removed", "checks", *[c.alias(f"_{name}") for name, c in outputs.items()]), "cut")
        checks = result.select("doc", "text_key", F.explode("checks").alias("check")).select("doc", "text_key", "check.*")
        mixed = checks.groupBy("path").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).filter("least <> most")
        if mixed.isEmpty():
            return result.select(F.col("id").alias("doc_id"), "n_words", "n_removed", *[F.col(f"_{name}").alias(name) for name in outputs])
        paths = saved(_apart(paths, checks.distinct(), mixed.select("path", F.lit(True).alias("mixed"))), "paths")
