"""Running per-domain totals, merged from saved daily summaries.

The summaries merged so far are kept as a Parquet table with one partition per
batch folder. Merging a batch again replaces its own partition, so no batch
counts twice, and the totals follow from the first totals and that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import sql_text as Q
from proxylens.sources import summary_text as ST
from proxylens.sources import tables as T
from proxylens.workspace import fresh_path, staged

TOTALS_COLUMNS = ["domain", "avg_bytes", "avg_req_time", "visits", "first_seen", "last_seen"]
MERGED_SCHEMA = "domain STRING, avg_bytes DOUBLE, avg_req_time DOUBLE, visits BIGINT, day DATE, batch STRING"
SUMMARY_DAY = r"summaries/(\d{4}-\d{2}-\d{2})/"


def saved_batches(saved: DataFrame) -> DataFrame:
    """Saved summary text with ``day`` and ``batch`` (the file's folder) as typed rows.

    Only lines with exactly four pieces are kept; repeated rows all count.
    """
    parsed = ST.parse_summary_lines(saved, keep=["file_path"])
    return parsed.select(
        "domain",
        "avg_bytes",
        "avg_req_time",
        "visits",
        F.try_to_date(F.regexp_extract("file_path", SUMMARY_DAY, 1), "yyyy-MM-dd").alias("day"),
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("batch"),
    )


def merge_into_totals(totals: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored totals with new summary rows (``domain, avg_bytes, avg_req_time, visits, day``) merged in.

    Visits add up and each mean is the visit-weighted mean over the stored row
    and the new rows; ``first_seen`` and ``last_seen`` widen to the new days.
    Domains without new rows keep their stored values exactly. The new rows
    are aggregated per domain first (partially, on every task), so the full
    outer join meets one row per domain on each side, hot domains included.
    """
    new = new_rows.groupBy("domain").agg(
        F.sum(F.col("avg_bytes") * F.col("visits")).alias("n_bytes"),
        F.sum(F.col("avg_req_time") * F.col("visits")).alias("n_time"),
        F.sum("visits").alias("n_visits"),
        F.min("day").alias("n_first"),
        F.max("day").alias("n_last"),
    )
    t = totals.select(*TOTALS_COLUMNS)
    j = t.join(new, "domain", "full_outer")
    old_v = F.coalesce(F.col("visits"), F.lit(0))
    total = old_v + F.col("n_visits")

    def mean(old: str, added: str):
        return (
            F.when(F.col("n_visits").isNull(), F.col(old))
            .when(F.col("visits").isNull(), F.try_divide(F.col(added), F.col("n_visits")))
            .otherwise(F.try_divide(F.col(old) * F.col("visits") + F.col(added), total))
        )

    return j.select(
        "domain",
        mean("avg_bytes", "n_bytes").alias("avg_bytes"),
        mean("avg_req_time", "n_time").alias("avg_req_time"),
        F.when(F.col("n_visits").isNull(), F.col("visits")).otherwise(total).cast("bigint").alias("visits"),
        F.least("first_seen", "n_first").alias("first_seen"),
        F.greatest("last_seen", "n_last").alias("last_seen"),
    )


def add_batches(batches: DataFrame, merged: str) -> None:
    """Writes each batch folder's summaries (see ``saved_batches``) as its own partition of the table ``merged``.

    A batch that the table holds already is replaced; all others stay.
    """
    even = batches.hint("rebalance", "batch")
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(merged)


def current_totals(first: DataFrame, merged: str) -> DataFrame:
    """The ``first`` totals with all batches of the table ``merged`` merged in."""
    return merge_into_totals(first, first.sparkSession.read.schema(MERGED_SCHEMA).parquet(merged))


def upsert_domain_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Merges all saved daily summaries into the stored running totals, writes the updated table and returns it."""
    merged = fresh_path(spark, "merged-summaries")
    add_batches(saved_batches(T.saved_summaries(spark, tables)), merged)
    return staged(current_totals(T.domain_totals(spark, tables), merged), "domain-totals")


UPSERT_DOMAIN_TOTALS_SQL = f"""
    WITH s AS (SELECT *, CAST(regexp_extract(file_path, '{SUMMARY_DAY}', 1) AS DATE) AS day
               FROM ({Q.summary_lines()}) x),
    n AS (SELECT domain, sum(avg_bytes * visits) AS nb, sum(avg_req_time * visits) AS nt,
                 sum(visits) AS nv, min(day) AS d0, max(day) AS d1 FROM s GROUP BY domain)
    SELECT coalesce(t.domain, n.domain) AS domain,
           CASE WHEN n.nv IS NULL THEN t.avg_bytes WHEN t.visits IS NULL THEN n.nb / n.nv
                ELSE (t.avg_bytes * t.visits + n.nb) / (t.visits + n.nv) END AS avg_bytes,
           CASE WHEN n.nv IS NULL THEN t.avg_req_time WHEN t.visits IS NULL THEN n.nt / n.nv
                ELSE (t.avg_req_time * t.visits + n.nt) / (t.visits + n.nv) END AS avg_req_time,
           CAST(coalesce(t.visits, 0) + coalesce(n.nv, 0) AS BIGINT) AS visits,
           CASE WHEN t.first_seen IS NULL THEN n.d0 WHEN n.d0 IS NULL THEN t.first_seen
                ELSE least(t.first_seen, n.d0) END AS first_seen,
           CASE WHEN t.last_seen IS NULL THEN n.d1 WHEN n.d1 IS NULL THEN t.last_seen
                ELSE greatest(t.last_seen, n.d1) END AS last_seen
    FROM domain_totals t FULL OUTER JOIN n ON t.domain = n.domain
"""
