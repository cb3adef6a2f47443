"""Ordering summaries: rankable domains, positions, shards and top-n.

The ranking order is visits descending, then domain ascending by UTF-8 bytes
(Spark's default binary string order: upper case before lower case, '' first).
Nothing here collects data to Spark's driver or funnels a whole table through one
task: positions come from a range-partitioned sort plus per-partition offsets,
and top-n keeps at most n rows per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.workspace import checkpoint_root


def ranking_order(visits: str = "visits", domain: str = "domain") -> list[Column]:
    return [F.col(visits).desc(), F.col(domain).asc()]


def keep_rankable(summary: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Keeps summaries whose domain survives writing and re-reading as pipe text.

    A domain survives when splitting it on runs of ``|`` gives one non-empty
    piece; that piece replaces the domain and rows are not regrouped. The empty
    domain and domains with an inner pipe are dropped.
    """
    rankable = C.rankable_domain(domain_col)
    cols = [rankable.alias(domain_col) if c == domain_col else F.col(c) for c in summary.columns]
    return summary.select(*cols).filter(F.col(domain_col).isNotNull())


def label_unknown(summary: DataFrame, label: str = P.UNKNOWN_SITE, domain_col: str = "domain") -> DataFrame:
    """Names a null or empty domain ``label``; other domains, blank ones included, stay."""
    labelled = F.coalesce(F.nullif(F.col(domain_col), F.lit("")), F.lit(label))
    cols = [labelled.alias(domain_col) if c == domain_col else F.col(c) for c in summary.columns]
    return summary.select(*cols)


def top_domains(summary: DataFrame, n: int = P.DEFAULT_TOP_N, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of the ranking; ties at the cut are settled by domain.

    Plans as a take-ordered: every task keeps its own best ``n`` rows, so only
    ``n`` rows per task reach the final merge. The rank window then sees at
    most ``n`` rows.
    """
    top = summary.orderBy(*ranking_order()).limit(n)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*ranking_order())).cast("int"))
    return ranked.select(rank_col, *summary.columns)


def top_domains_lenient(summary: DataFrame, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` rows with most visits, ordered by visits only.

    Which of the rows tied at the cut are kept is open; ordering the ties by
    domain (nulls last) picks one valid answer and keeps runs repeatable.
    """
    return summary.orderBy(F.col("visits").desc(), F.col("domain").asc_nulls_last()).limit(n)


def top_per_group(summary: DataFrame, group_cols: list[str], n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` rows of the ranking inside every group, with ``rank`` 1..n.

    A rank filter over a window is planned with a group limit, so each task
    trims every group to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*ranking_order())
    ranked = summary.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    rest = [c for c in summary.columns if c not in group_cols]
    return ranked.select(*group_cols, "rank", *rest)


def sorted_shards(df: DataFrame, order: list[Column], shards: int) -> DataFrame:
    """Range-partitions ``df`` into ``shards`` ordered partitions, sorted inside.

    Every row of partition ``s`` precedes every row of ``s + 1``, so the
    partitions read in index order are globally sorted. A row id taken at the
    source is the last sort key: rows equal in ``order`` (repeated saved rows)
    may then fall into different shards, so no run of equal keys, however
    long, lands in one task. Rows equal in ``order`` keep no particular order.
    """
    tagged = df.withColumn("__tie", F.monotonically_increasing_id())
    keys = [*order, F.col("__tie").asc()]
    return tagged.repartitionByRange(shards, *keys).sortWithinPartitions(*keys).drop("__tie")


def with_shard_place(sorted_df: DataFrame, shard_col: str = "shard", place_col: str = "place") -> DataFrame:
    """Adds the partition index and the 1-based place of each row inside its partition.

    ``monotonically_increasing_id`` holds the partition index in its upper bits
    and the row's index inside the partition in its lower 33 bits.
    """
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return sorted_df.select(
        *sorted_df.columns,
        F.spark_partition_id().alias(shard_col),
        (local + 1).alias(place_col),
    )


def positions_from_shards(placed: DataFrame, shard_col: str = "shard", place_col: str = "place") -> DataFrame:
    """Adds ``position`` (1-based, global) to rows carrying their shard and place.

    ``placed`` must have a fixed partitioning, such as a checkpointed result of
    ``with_shard_place``. Rows per shard are counted (one row per shard),
    turned into running offsets and joined back by broadcast; the broadcast
    side has one row per partition, however large the data.
    """
    counts = placed.groupBy(shard_col).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        shard_col,
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(shard_col).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    return placed.join(F.broadcast(offsets), shard_col).withColumn(
        "position", F.col("__offset") + F.col(place_col)
    ).drop("__offset")


def checkpointed_shards(df: DataFrame, order: list[Column], shards: int) -> DataFrame:
    """Sorted shards with ``shard`` and ``place``, checkpointed to the shared folder.

    The checkpoint fixes the partitioning, so later jobs over the result see
    the same shards, and it cuts the lineage back to the source scan.
    """
    checkpoint_root(df.sparkSession)
    return with_shard_place(sorted_shards(df, order, shards)).checkpoint(eager=True)


def with_global_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Adds the 1-based position of each row in the total order ``order``.

    The data is range-partitioned and sorted, checkpointed, and each row's
    position is its shard's offset plus its place inside the shard. No step
    moves the whole table through one task.
    """
    shards = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = checkpointed_shards(df, order, shards)
    positioned = positions_from_shards(placed)
    return positioned.select(F.col("position").alias(position_col), *df.columns)


def with_group_position(df: DataFrame, group: str, order: list[Column], position_col: str, size_col: str | None = None) -> DataFrame:
    """Adds each row's 1-based position in its ``group`` by ``order``, and the group's row count as ``size_col``.

    A group may hold most rows: rows stay spread over the shards of one sort by group and ``order``, and a group's
    start and size meet them shard by shard. Rows without a group are dropped.
    """
    shards = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = df.filter(F.col(group).isNotNull())
    placed = positions_from_shards(checkpointed_shards(rows, [F.col(group).asc(), *order], shards))
    pieces = placed.groupBy("shard", group).agg(F.min("position").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(group)  # one row per shard
    starts = pieces.select("shard", group, F.min("__first").over(whole).alias("__start"), F.sum("__rows").over(whole).alias("__size"))
    found = [(F.col("position") - F.col("__start") + 1).alias(position_col)]
    if size_col is not None:
        found.append(F.col("__size").alias(size_col))
    return placed.join(starts, ["shard", group]).select(*df.columns, *found)


def rank_domains(summary: DataFrame, position_col: str = "position") -> DataFrame:
    """Every summary row with its position in the ranking, busiest first."""
    return with_global_position(summary, ranking_order(), position_col)


def partition_ranking(summary: DataFrame, shards: int = P.DEFAULT_SHARDS) -> DataFrame:
    """The ranking split into ``shards`` ordered shards, with ``shard`` and ``place``.

    Reading shards 0, 1, ... by place gives the whole ranking.
    """
    return with_shard_place(sorted_shards(summary, ranking_order(), shards))


def group_by_visits(summary: DataFrame) -> DataFrame:
    """Domains grouped by equal visits and ordered by domain inside each group.

    ``tie_position`` is the place of a domain in its group and ``group_size``
    the group's row count. Groups can be very large (one visit is the most
    common count), so instead of a window over each group this uses the global
    position, which spreads a big group over many range partitions: the
    position of a group's first row is subtracted from each row's position.
    A group's start and size meet its rows shard by shard, so no task gets more
    of a group than its shards hold.
    """
    shards = max(int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    positioned = positions_from_shards(checkpointed_shards(summary, ranking_order(), shards))
    pieces = positioned.groupBy("shard", "visits").agg(F.min("position").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    group = Window.partitionBy("visits")  # one row per shard
    starts = pieces.select(
        "shard", "visits", F.min("__first").over(group).alias("__start"), F.sum("__rows").over(group).alias("group_size")
    )
    joined = positioned.join(starts, ["shard", "visits"])
    return joined.select(
        "domain",
        "visits",
        (F.col("position") - F.col("__start") + 1).alias("tie_position"),
        F.col("group_size").cast("bigint"),
    )
