"""Batch jobs that write their results: summaries, rankings, reports and running totals.

Every writer refuses an existing output folder. Intermediate results are cut
from their lineage by writing them (or by a checkpoint) in the shared folder,
so a lost executor recomputes from that point, not from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import formatting as fmt
from proxylens.operators import ranking as R
from proxylens.plans import reports
from proxylens.sources import summary_text as ST
from proxylens.sources import tables as T
from proxylens.sources import text_logs
from proxylens.workspace import checkpoint_root, fresh_path, path_exists

SUMMARY = ["domain", "avg_bytes", "avg_req_time", "visits"]


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def save_summary(summary: DataFrame, path: str) -> DataFrame:
    """Writes a summary as text (every group, the empty domain included) and reads it back exactly.

    The read-back copy is the cut in the lineage: later steps start from the
    written rows instead of rescanning the log.
    """
    ST.write_summary(summary, path)
    return ST.read_summary_exact(summary.sparkSession, path)


def save_ranking(summary: DataFrame, path: str, shards: int = P.DEFAULT_SHARDS) -> DataFrame:
    """Writes the whole ranking as ``shards`` ordered text files and returns it with positions.

    Rows are range-partitioned on the ranking order and sorted inside each
    shard; file ``part-0000s`` holds shard ``s``, so the files read in name
    order give the ranking. A null or empty domain is written as the unknown
    label. Sizes stay in bytes.
    """
    placed = R.checkpointed_shards(summary.select(*SUMMARY), R.ranking_order(), shards)
    labelled = R.label_unknown(placed.select(*SUMMARY))
    ST.write_summary(labelled, path)
    positioned = R.label_unknown(R.positions_from_shards(placed))
    return positioned.select("position", *SUMMARY)


# ---------------------------------------------------------------------------
# Jobs over text logs and text folders


def run_top_sites_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    token: str,
    unit: str | None = "",
    n: int = P.DEFAULT_TOP_N,
    shards: int = P.DEFAULT_SHARDS,
) -> DataFrame:
    """The strict report job over raw log text files.

    Reads plain or compressed files below ``input_path`` (names starting with
    ``_`` or ``.`` skipped), saves every domain summary to
    ``output_path/summary`` and the whole unscaled ranking to
    ``output_path/ranking`` in ``shards`` ordered files, and returns the
    top-``n`` report in ``unit``, without lines that hold ``token``. The log is
    scanned once; the report starts from the saved summary. Missing settings
    and an existing output fail before the scan.
    """
    checkpoint_root(spark)
    refuse_existing(spark, output_path)
    lines = text_logs.read_log(spark, input_path)
    summary = save_summary(reports.strict_summary(lines, token), f"{output_path}/summary")
    save_ranking(R.keep_rankable(summary), f"{output_path}/ranking", shards)
    return reports.report_from_summary(summary, unit, n)


def run_lenient_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str,
    unit: str | None,
    n: int = P.DEFAULT_TOP_N,
) -> DataFrame:
    """The tolerant report job: reads lines as tab-separated text, saves the report as CSV text.

    Lines that ``pattern`` matches in full are left out. The report is computed
    once, kept in the shared checkpoint folder, saved and returned.
    """
    checkpoint_root(spark)
    refuse_existing(spark, output_path)
    lines = text_logs.read_log(spark, input_path)
    report = reports.lenient_report(lines, pattern, unit, n).checkpoint()
    ST.write_report_csv(report, output_path)
    return report


def run_ranking_job(spark: SparkSession, input_path: str, output_path: str, token: str, shards: int = P.DEFAULT_SHARDS) -> DataFrame:
    """Ranks every domain of raw log text files and saves the whole ranking as ``shards`` ordered text files.

    Lines end at LF, CR or CRLF only; other Unicode line separators are text within a line that no ``.`` of the
    request pattern crosses. Lines with ``token`` are left out; a bad number fails the job, and so does an existing
    output folder. Returns ``position, shard, domain, avg_bytes, avg_req_time, visits``; shard ``s`` is the file
    ``part-0000s``.
    """
    checkpoint_root(spark)
    refuse_existing(spark, output_path)
    summary = reports.strict_summary(text_logs.read_log(spark, input_path), token)
    placed = R.checkpointed_shards(R.keep_rankable(summary).select(*SUMMARY), R.ranking_order(), shards)
    ST.write_summary(placed.select(*SUMMARY), output_path)
    return R.positions_from_shards(placed).select("position", "shard", *SUMMARY)


def report_from_ranking_folder(
    spark: SparkSession, path: str, unit: str | None = "", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """Top rows of a saved ranking folder: every part file is read and the rows sorted again."""
    top = R.top_domains(ST.read_summary(spark, path), n)
    return fmt.with_scaled_size(top, unit).select(*reports.REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over the stored tables (spark, folder)


def domain_summary_job(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Summarises the raw log per domain and saves every group as summary text.

    Returns the saved rows as read back from the new folder.
    """
    summary = reports.strict_summary(T.proxy_lines(spark, tables), token)
    return save_summary(summary, fresh_path(spark, "domain-summary"))


def ranking_job(spark: SparkSession, tables: str, shards: int = P.DEFAULT_SHARDS) -> DataFrame:
    """Re-reads saved summaries and writes the complete ranking as ordered text shards."""
    saved = ST.parse_summary_lines(T.saved_summaries(spark, tables).select("line"), keep=[])
    return save_ranking(saved, fresh_path(spark, "ranking"), shards)


def report_from_ranking_job(spark: SparkSession, tables: str, unit: str = "K", n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """Runs the ranking job over the saved summaries, then reports from the written folder.

    The report reads every part file of the ranking folder back, as a later
    run without the raw log would.
    """
    folder = fresh_path(spark, "ranking")
    saved = ST.parse_summary_lines(T.saved_summaries(spark, tables).select("line"), keep=[])
    save_ranking(saved, folder)
    return report_from_ranking_folder(spark, folder, unit, n)


def render_report_csv(spark: SparkSession, tables: str, unit: str = "K") -> DataFrame:
    """The tolerant top-ten report written as comma-separated lines into a new folder."""
    report = reports.lenient_report(T.proxy_lines(spark, tables), P.DEFAULT_EXCLUDE_PATTERN, unit=unit)
    path = fresh_path(spark, "report-csv")
    ST.write_report_csv(report, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# Reference SQL (DuckDB).

DOMAIN_SUMMARY_JOB_SQL = f"""
    SELECT domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(*) AS visits
    FROM ({Q.strict_requests('proxy_lines', "NOT contains(line, 'velmora')")}) r GROUP BY domain
"""

RENDER_REPORT_CSV_SQL = f"""
    SELECT coalesce(domain, '') || ',' || CAST(visits AS VARCHAR) || ',' || coalesce(avg_size, '') || ','
           || coalesce({Q.java_double('avg_req_time')}, '') AS line
    FROM ({reports.TOP_SITES_REPORT_LENIENT_SQL}) r
"""

REPORT_FROM_RANKING_JOB_SQL = reports.REPORT_FROM_SAVED_RANKING_SQL

RANKING_JOB_SQL = f"""
    SELECT row_number() OVER (ORDER BY visits DESC, domain) AS position, domain, avg_bytes, avg_req_time, visits
    FROM ({Q.summary_lines()}) s
"""
