"""Exact duplicates, found with counting quotient filters that merge without loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from proxylens.llm.shared import look_up, saved

#: Fingerprints that one merged block of the filter holds on average.
BLOCK_ROWS = 500_000


def _fold(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``prints`` with their summed ``counts``."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]]) if len(prints) else np.zeros(0, int)
    return prints[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def quotient_filters(prints: DataFrame, bits: int) -> DataFrame:
    """``quotient, remainders, counts``: a counting quotient filter of each partition of ``prints`` (a long column).

    The first ``bits`` bits of a fingerprint choose the block, the remaining ones are kept there in order, each
    with its count. Nothing is lost: block and remainder give the fingerprint back.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
            held, counts = _fold(np.r_[held, new], np.r_[counts, np.ones(len(new), np.int64)])
        blocks = (held >> np.uint64(64 - bits)).astype(np.int64)
        for block, part in ((b, slice(*np.searchsorted(blocks, [b, b + 1]))) for b in np.unique(blocks)):
            rest = held[part] & np.uint64(2 ** (64 - bits) - 1)
            yield pd.DataFrame({"quotient": [block], "remainders": [rest.tobytes()], "counts": [counts[part].tobytes()]})

    return prints.mapInPandas(build, "quotient long, remainders binary, counts binary")


def merged_counts(filters: DataFrame, bits: int, least: int) -> DataFrame:
    """``print, n``: fingerprints that all ``filters`` together count at least ``least`` times."""

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        rest = np.concatenate([np.frombuffer(x, np.uint64) for x in blocks["remainders"]])
        rest, counts = _fold(rest, np.concatenate([np.frombuffer(x, np.int64) for x in blocks["counts"]]))
        often = counts >= least
        whole = rest[often] | np.uint64(int(blocks["quotient"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"print": whole.view(np.int64), "n": counts[often]})

    return filters.groupBy("quotient").applyInPandas(merge, "print long, n long")


def bare_text(text: Column) -> Column:
    """``text`` without ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical after deleting ASCII white space; null counts as empty, so empty and
    blank texts form one group. The longest original text stays, then the smallest id (null ids last). Counting
    quotient filters over 64-bit fingerprints find the texts that may repeat; only those are verified, by a SHA-256
    digest of all their bytes, so no text is shuffled. Rows repeated with the same id each count in the group and
    are marked alike. Returns ``doc_id, keep_id, group_size, kept, text_sha256``; an empty table gives none.
    """
    chars = F.coalesce(F.length(text_col), F.lit(0))
    texts = documents.select(F.col(id_col).alias("doc_id"), chars.alias("chars"), bare_text(F.col(text_col)).alias("bare"))
    facts = saved(texts.select("doc_id", "chars", F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare").alias("print")), "digests")
    total = facts.count()
    bits = max(4, int(np.ceil(np.log2(max(total, 1) / BLOCK_ROWS))))
    repeated = saved(merged_counts(quotient_filters(facts.select("print"), bits), bits, 2), "repeated")
    suspects = look_up(facts, repeated, "print", "n", F.col("doc_id"), "left_semi", total)
    best = F.max_by(F.struct("doc_id"), F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id")))
    groups = suspects.groupBy("digest").agg(best.alias("best"), F.count("*").alias("n"))
    groups = saved(groups.withColumn("group_size", F.col("n")), "groups")
    judged = look_up(facts, groups, "digest", "n", F.col("doc_id"), "left", total)
    keep = F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return judged.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts (see ``exact_copies``), all columns unchanged.

    Of rows repeated with the same id and text, one stays. Where rows with the same id have different texts, each
    text is judged on its own.
    """
    judged = saved(exact_copies(documents, id_col, text_col), "judged")
    ids = saved(judged.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("stays")).filter("rows > 1 or not stays"), "unclear-ids")
    gone = ids.filter("rows = 1").select(F.col("doc_id").alias("_gone_id"))
    twice = ids.filter("rows > 1").select(F.col("doc_id").alias("_twice_id"))
    left = documents.join(gone, documents[id_col].eqNullSafe(gone["_gone_id"]), "left_anti")
    if twice.isEmpty():
        return left
    same_id = left[id_col].eqNullSafe(twice["_twice_id"])
    again = left.join(twice, same_id, "left_semi").withColumn("_text_digest", F.sha2(bare_text(F.col(text_col)), 256))
    stays = judged.filter("kept").join(twice, judged["doc_id"].eqNullSafe(twice["_twice_id"]), "left_semi").select(F.col("doc_id").alias("_kept_id"), "text_sha256")
    again = again.join(stays, again[id_col].eqNullSafe(stays["_kept_id"]) & (again["_text_digest"] == stays["text_sha256"]), "left_semi")
    return left.join(twice, same_id, "left_anti").union(again.dropDuplicates([id_col, "_text_digest"]).drop("_text_digest"))
