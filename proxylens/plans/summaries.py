"""Queries over summaries: the stored running totals and saved summary text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import extract as X
from proxylens.operators import formatting as fmt
from proxylens.operators import ranking as R
from proxylens.operators import summarize as S
from proxylens.sources import summary_text as ST
from proxylens.sources import tables as T
from proxylens.workspace import fresh_path

SUMMARY = ["domain", "avg_bytes", "avg_req_time", "visits"]
SCALES = ["", "K", "M", "G", "k", None]


def _totals(spark: SparkSession, tables: str) -> DataFrame:
    return T.domain_totals(spark, tables).select(*SUMMARY)


def _saved(spark: SparkSession, tables: str, keep: list[str] | None = None) -> DataFrame:
    return ST.parse_summary_lines(T.saved_summaries(spark, tables), keep=keep or [])


def summarize_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Per-domain summary of every parsed request, nothing left out."""
    lines = T.proxy_lines(spark, tables).select("line")
    return S.summarize_domains(X.extract_domain_requests(lines, keep=[]))


def summarize_domains_lenient(spark: SparkSession, tables: str, pattern: str = P.DEFAULT_EXCLUDE_PATTERN) -> DataFrame:
    """Per-domain summary under the tolerant profile, the null domain a group of its own."""
    from proxylens.plans.reports import lenient_summary

    return lenient_summary(T.proxy_lines(spark, tables), pattern).select(*SUMMARY)


def merge_saved_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Saved summaries of many runs merged per domain with visit-weighted means."""
    return S.merge_summaries(_saved(spark, tables))


def parse_saved_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Saved summary text read back as typed rows."""
    return _saved(spark, tables, keep=["file_path"])


def keep_rankable(spark: SparkSession, tables: str) -> DataFrame:
    """Stored totals whose domain survives a save-and-reload round trip."""
    return R.keep_rankable(_totals(spark, tables))


def label_unknown_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Stored totals with null or empty domains labelled as unknown."""
    return R.label_unknown(_totals(spark, tables))


def rank_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored domain with its position, busiest first."""
    return R.rank_domains(_totals(spark, tables))


def ranking_shards(spark: SparkSession, tables: str, shards: int = P.DEFAULT_SHARDS) -> DataFrame:
    """The ranking of stored domains split into ordered shards, also written as text files.

    One file per shard is written below the shared folder; the names follow
    the shard index, so name order is ranking order.
    """
    placed = R.checkpointed_shards(_totals(spark, tables), R.ranking_order(), shards)
    ST.write_summary(placed.select(*SUMMARY), fresh_path(spark, "ranking-shards"))
    return placed.select(F.col("shard").cast("int"), "place", "domain", "visits")


def visit_tie_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Domains grouped by equal visits, ordered by domain inside a group."""
    return R.group_by_visits(_totals(spark, tables))


def top_domains(spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The ten busiest stored domains, ties settled by domain."""
    return R.top_domains(_totals(spark, tables), n)


def top_domains_lenient(spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The ten busiest stored domains by visits only."""
    top = R.top_domains_lenient(_totals(spark, tables), n)
    return top.select("domain", "visits", "avg_bytes", "avg_req_time")


def _with_scales(df: DataFrame) -> DataFrame:
    scales = F.array(*[F.lit(s).cast("string") for s in SCALES])
    return df.select("domain", "avg_bytes", F.explode(scales).alias("scale"))


def scaled_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored domain's mean size in every unit, strict suffixes."""
    rows = _with_scales(_totals(spark, tables))
    return rows.select("domain", "scale", C.scaled_size("avg_bytes", F.col("scale")).alias("avg_size"))


def scaled_sizes_upper(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored domain's mean size in every unit, upper-case suffixes."""
    rows = _with_scales(_totals(spark, tables))
    return rows.select("domain", "scale", C.scaled_size("avg_bytes", F.col("scale"), upper=True).alias("avg_size"))


def scaled_size_sql(spark: SparkSession, tables: str, scale: str = "M") -> DataFrame:
    """Stored totals through the SQL function ``scaled_size`` registered for SQL users."""
    fmt.register_scaled_size(spark)
    view = "domain_totals_" + fresh_path(spark, "v").rsplit("-", 1)[1]
    _totals(spark, tables).createOrReplaceTempView(view)
    return spark.sql(f"SELECT domain, scaled_size(avg_bytes, :scale) AS avg_size FROM {view}", args={"scale": scale})


def report_lines(spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The top stored domains as numbered report lines, sizes in bytes."""
    top = fmt.with_scaled_size(R.top_domains(_totals(spark, tables), n), "")
    return fmt.report_lines(top)


def render_summary_text(spark: SparkSession, tables: str) -> DataFrame:
    """Stored totals written as summary text into a new folder, and read back as lines."""
    path = fresh_path(spark, "summary-text")
    ST.write_summary(_totals(spark, tables), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def saved_summary_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Saved summary lines the ranking would drop, quarantined with a reason."""
    path = fresh_path(spark, "summary-rejects")
    ST.summary_rejects(T.saved_summaries(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SUMMARY_DAY = r"summaries/(\d{4}-\d{2}-\d{2})/"


def summary_day(file_path: str = "file_path"):
    """The summarised day: the yyyy-MM-dd folder after ``summaries/`` in a saved file's path."""
    return F.try_to_date(F.regexp_extract(F.col(file_path), SUMMARY_DAY, 1), "yyyy-MM-dd")


def rollup_summaries_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Saved summaries rolled up to one visit-weighted summary per day and domain."""
    saved = _saved(spark, tables, keep=["file_path"]).withColumn("day", summary_day())
    return S.merge_summaries(saved, ["day", "domain"])


# Reference SQL (DuckDB).

_TOTALS = "SELECT domain, avg_bytes, avg_req_time, visits FROM domain_totals"
_SAVED = Q.summary_lines()

SUMMARIZE_DOMAINS_SQL = f"""
    SELECT domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(*) AS visits
    FROM ({Q.strict_requests()}) r GROUP BY domain
"""

SUMMARIZE_DOMAINS_LENIENT_SQL = f"""
    SELECT domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(size_bytes) AS visits
    FROM ({Q.lenient_requests('proxy_lines', "NOT regexp_matches(cut, '^(?:.*velmora.*)$')")}) r GROUP BY domain
"""

MERGE_SAVED_SUMMARIES_SQL = f"""
    SELECT domain, sum(avg_bytes * visits) / sum(visits) AS avg_bytes,
           sum(avg_req_time * visits) / sum(visits) AS avg_req_time, CAST(sum(visits) AS BIGINT) AS visits
    FROM ({_SAVED}) s GROUP BY domain
"""

PARSE_SAVED_SUMMARIES_SQL = f"SELECT file_path, domain, avg_bytes, avg_req_time, visits FROM ({_SAVED}) s"

KEEP_RANKABLE_SQL = f"""
    SELECT {Q.rankable('domain')} AS domain, avg_bytes, avg_req_time, visits FROM domain_totals
    WHERE {Q.rankable('domain')} IS NOT NULL
"""

LABEL_UNKNOWN_DOMAINS_SQL = """
    SELECT coalesce(nullif(domain, ''), 'unknwsite') AS domain, avg_bytes, avg_req_time, visits FROM domain_totals
"""

RANK_DOMAINS_SQL = f"""
    SELECT row_number() OVER (ORDER BY visits DESC, domain) AS position, domain, avg_bytes, avg_req_time, visits
    FROM ({_TOTALS}) t
"""

VISIT_TIE_GROUPS_SQL = """
    SELECT domain, visits, row_number() OVER (PARTITION BY visits ORDER BY domain) AS tie_position,
           count(*) OVER (PARTITION BY visits) AS group_size
    FROM domain_totals
"""

TOP_DOMAINS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain) AS INTEGER) AS rank, domain, avg_bytes,
           avg_req_time, visits
    FROM ({_TOTALS}) t ORDER BY visits DESC, domain LIMIT 10
"""


def _scaled_sizes_sql(upper: bool) -> str:
    parts = []
    for s in SCALES:
        lit = "NULL" if s is None else f"'{s}'"
        parts.append(f"SELECT domain, CAST({lit} AS VARCHAR) AS scale, {Q.scaled_size('avg_bytes', s, upper)} AS avg_size FROM domain_totals")
    return " UNION ALL ".join(parts)


TOP_DOMAINS_LENIENT_SQL = """
    SELECT domain, visits, avg_bytes, avg_req_time FROM domain_totals
    ORDER BY visits DESC, domain ASC NULLS LAST LIMIT 10
"""

SCALED_SIZES_SQL = _scaled_sizes_sql(False)
SCALED_SIZES_UPPER_SQL = _scaled_sizes_sql(True)

SCALED_SIZE_SQL_SQL = f"SELECT domain, {Q.scaled_size('avg_bytes', 'M', upper=True)} AS avg_size FROM domain_totals"

REPORT_LINES_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain) AS INTEGER) AS rank,
           domain || ', ' || {Q.scaled_size('avg_bytes', '')} || ', ' || {Q.java_double('avg_req_time')} || ', '
           || CAST(visits AS VARCHAR) AS line
    FROM domain_totals ORDER BY visits DESC, domain LIMIT 10
"""

RENDER_SUMMARY_TEXT_SQL = f"""
    SELECT domain || '||' || {Q.java_double('avg_bytes')} || '||' || {Q.java_double('avg_req_time')} || '||'
           || CAST(visits AS VARCHAR) AS line
    FROM domain_totals
"""

SAVED_SUMMARY_REJECTS_SQL = f"""
    SELECT file_path, line, pieces,
           CASE WHEN pieces = 0 THEN 'empty' WHEN pieces = 3 THEN 'no_domain' WHEN pieces >= 5 THEN 'pipe_in_domain'
                ELSE 'malformed' END AS reason
    FROM (SELECT file_path, line, CAST(len({Q.pipe_pieces('line')}) AS INTEGER) AS pieces FROM saved_summaries) s
    WHERE pieces <> 4
"""

ROLLUP_SUMMARIES_BY_DAY_SQL = f"""
    SELECT CAST(regexp_extract(file_path, '{SUMMARY_DAY}', 1) AS DATE) AS day, domain,
           sum(avg_bytes * visits) / sum(visits) AS avg_bytes,
           sum(avg_req_time * visits) / sum(visits) AS avg_req_time, CAST(sum(visits) AS BIGINT) AS visits
    FROM ({_SAVED}) s GROUP BY 1, 2
"""
