"""Bounded-memory estimates: heavy hitters, distinct counts and quantiles per group.

Each estimate is mergeable, so Spark computes it partially on every task and
merges the partial states after the shuffle; no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNTERS = 2000


def heavy_hitters(df: DataFrame, key: str, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Estimated counts of the most frequent values of ``key`` (``key, est_count``).

    Every partition builds a Misra-Gries summary batch by batch: each Arrow
    batch is counted with a vectorised ``value_counts`` and added to the
    running counters; when more than ``counters`` keys are held, the
    (counters+1)-th largest count is subtracted from all and non-positive
    counters are dropped. Memory stays at ``counters`` keys plus one batch.
    The partition summaries (at most ``counters`` rows each) are summed per
    key; an estimate is never above the true count and at most
    N / (counters + 1) below it, N being the number of rows, so keys whose
    count exceeds that bound are always present. The shuffle carries at most
    ``counters`` rows per task however many distinct keys there are, where an
    exact partial count would ship one row per key and task.
    """

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({key: summary.index.astype(str), "count": summary.values.astype("int64")})

    parts = df.select(key).mapInPandas(summarize_partition, schema=f"{key} string, count long")
    return parts.groupBy(key).agg(F.sum("count").alias("est_count"))


def distinct_estimate(col: str | Column, lg_entries: int = 14) -> Column:
    """Estimated distinct count of a column as an aggregate (theta sketch).

    Below 2**lg_entries distinct values the sketch keeps every hash, so the
    count is exact (the empty string, which the sketch skips, is added back); above, its relative standard error is about
    1 / sqrt(2**lg_entries) (0.8% for the default).
    """
    c = F.col(col) if isinstance(col, str) else col
    # The sketch ignores empty strings, so the empty value is counted apart.
    empty_seen = F.max(F.when(c == "", 1).otherwise(0))
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.nullif(c, F.lit("")), lg_entries)) + empty_seen


def quantiles(col: str | Column, probabilities: list[float], accuracy: int = 1000) -> Column:
    """Values of ``col`` at the given probabilities, with rank error at most n / ``accuracy``."""
    return F.percentile_approx(col, probabilities, accuracy)
