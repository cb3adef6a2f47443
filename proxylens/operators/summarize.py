"""Per-domain summaries: mean size, mean request time and visits.

A summary row has the same shape whether it stands for one request, a partial
aggregate or the final one, so raw requests and saved summaries merge alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["domain", "avg_bytes", "avg_req_time", "visits"]


def as_summary_rows(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each request as a summary of weight one: ``domain, avg_bytes, avg_req_time, visits=1``."""
    keep = keep or []
    return requests.select(
        *keep,
        "domain",
        F.col("size_bytes").alias("avg_bytes"),
        F.col("req_time").alias("avg_req_time"),
        F.lit(1).cast("bigint").alias("visits"),
    )


def summarize(requests: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Plain means of size and request time and the request count per key.

    Spark aggregates partially before the shuffle, so a domain holding a large
    share of all lines costs one partial row per task, not a hot reducer.
    """
    return requests.groupBy(*keys).agg(
        F.avg("size_bytes").alias("avg_bytes"),
        F.avg("req_time").alias("avg_req_time"),
        F.count(F.lit(1)).alias("visits"),
    )


def summarize_domains(requests: DataFrame) -> DataFrame:
    """One summary row per domain, the empty domain included."""
    return summarize(requests, ["domain"])


def summarize_domains_lenient(requests: DataFrame) -> DataFrame:
    """Tolerant summary: visits count non-null sizes and each mean skips its own nulls.

    Null domains form one group, which has no visits.
    """
    return requests.groupBy("domain").agg(
        F.avg("size_bytes").alias("avg_bytes"),
        F.avg("req_time").alias("avg_req_time"),
        F.count("size_bytes").alias("visits"),
    )


def merge_summaries(summaries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Combines partial summaries with visit-weighted means and summed visits.

    ``(100, 10, 1)`` and ``(200, 50, 3)`` merge to ``(175.0, 40.0, 4)``. The
    sums are partial aggregates, so merging is one shuffle of one row per key
    and task. A total weight of zero gives a null mean.
    """
    keys = keys or ["domain"]
    merged = summaries.groupBy(*keys).agg(
        F.sum(F.col("avg_bytes") * F.col("visits")).alias("__bytes"),
        F.sum(F.col("avg_req_time") * F.col("visits")).alias("__time"),
        F.sum("visits").alias("visits"),
    )
    return merged.select(
        *keys,
        F.try_divide("__bytes", "visits").alias("avg_bytes"),
        F.try_divide("__time", "visits").alias("avg_req_time"),
        F.col("visits").cast("bigint").alias("visits"),
    )
