"""Steps that several corpus operators share: saved tables, joins with hot keys, linked groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from proxylens.workspace import checkpoint_root, fresh_path

#: A key counts as hot when it holds at least one row in this many; so there are no more hot keys than that.
HOT_PART = 400
#: ASCII white space, control characters and punctuation, named one by one because Java finds single characters fastest.
BETWEEN_WORDS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
#: Texts that a Python worker gets at once from jobs run under ``short_batches``.
TEXTS_PER_BATCH = 500
#: Pieces into which the rows of a hot key are dealt.
SALTS = 64


def plain_words(text: Column) -> Column:
    """Lower-case words: what stands between ASCII white space and punctuation. Null and empty texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


@contextmanager
def short_batches(spark: SparkSession, most: int = TEXTS_PER_BATCH) -> Iterator[None]:
    """Jobs started inside hand Python workers at most ``most`` rows at once, so long texts don't fill their memory.

    A smaller setting of the session stays as it is, and the session has its own setting back afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    if not 0 < int(usual) <= most:
        spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so lost executors never recompute it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, size: str, spread_by: Column, how: str, total: int) -> DataFrame:
    """Joins ``rows`` with ``table``, which has one row per ``key`` and the number ``size`` of rows that carry it.

    Hot keys (at most ``HOT_PART`` of ``total`` rows can be hot, so their list is small enough to broadcast) are
    dealt over ``SALTS`` pieces, so no task gets all rows of one key. ``how`` is inner, left, left_semi or left_anti.
    """
    hot = F.col(size) >= F.lit(max(total / HOT_PART, 1000))
    keys = table.filter(hot).select(F.col(key), F.lit(True).alias("_hot"))
    piece = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(SALTS))).otherwise(F.lit(0))
    dealt = rows.join(F.broadcast(keys), key, "left").withColumn("_piece", piece.cast("int")).drop("_hot")
    pieces = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    copies = table.withColumn("_piece", F.explode(pieces)).drop(size)
    return dealt.join(copies, [key, "_piece"], how).drop("_piece")


def _smallest_neighbours(links: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``links`` (a, b) in both directions with the smallest neighbour ``m`` of each ``a``, itself included."""
    both = saved(links.union(links.select("b", "a")), f"{name}-both")
    least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")), f"{name}-least")
    return look_up(both, least, "a", "n", F.col("b"), "inner", both.count())


def _are_stars(links: DataFrame) -> bool:
    """Whether every id of ``links`` (a, b) either has one link to a smaller id or is linked to by larger ones only."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.filter(F.col("up") + F.col("down") > 1).isEmpty()


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, group``: for every id in ``links`` (a, b: long), the smallest id reachable from it.

    Alternates two steps until every group is a star around its smallest id: link all larger neighbours of an id to
    its smallest neighbour, then all smaller ones. Chains shrink by half at each pass, and hubs are spread over tasks.
    """
    checkpoint_root(links.sparkSession)
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while not _are_stars(links):
        large = _smallest_neighbours(links, "large").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.filter("a <> b").distinct(), "large")
        least = saved(large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "small")
        small = look_up(large, least, "a", "n", F.col("b"), "inner", large.count())
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        links = saved(small.filter("a <> b").distinct(), "links")
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return ids.union(links.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
