"""Top-site reports over raw log lines and over saved summaries.

Each report is one lazy plan: filter, extract, aggregate with a map-side
partial step, keep the rankable domains and take the top rows. Sizes are
rendered after the limit, so only the reported rows are formatted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.operators import formatting as fmt
from proxylens.operators import ranking as R
from proxylens.operators import summarize as S
from proxylens.sources import summary_text as ST
from proxylens.sources import tables as T

REPORT_COLUMNS = ["rank", "domain", "avg_size", "avg_req_time", "visits"]
LENIENT_REPORT_COLUMNS = ["domain", "visits", "avg_size", "avg_req_time"]


# ---------------------------------------------------------------------------
# Building blocks over a DataFrame of lines


def strict_summary(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """Per-domain summary of the lines without ``token``, the empty domain included."""
    kept = filters.exclude_containing(lines.select(line_col), token, line_col)
    return S.summarize_domains(X.extract_domain_requests(kept, line_col, keep=[]))


def report_from_summary(summary: DataFrame, unit: str | None = "", n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """Strict report of a summary: rankable domains, top ``n``, size in ``unit``."""
    top = R.top_domains(R.keep_rankable(summary), n)
    return fmt.with_scaled_size(top, unit).select(*REPORT_COLUMNS)


def strict_report(
    lines: DataFrame, token: str, unit: str | None = "", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """Raw lines to the strict top-``n`` report: ``rank, domain, avg_size, avg_req_time, visits``."""
    return report_from_summary(strict_summary(lines, token), unit, n)


def lenient_summary(lines: DataFrame, pattern: str, line_col: str = "line") -> DataFrame:
    """Tolerant per-domain summary: lines cut at the first tab, full-match exclusion."""
    cut = X.first_tab_field(lines.select(line_col), line_col)
    kept = filters.exclude_matching(cut, pattern, line_col)
    return S.summarize_domains_lenient(X.extract_requests_lenient(kept, line_col, keep=[], already_cut=True))


def lenient_report(
    lines: DataFrame, pattern: str, unit: str | None = "", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """Raw lines to the tolerant report: ``domain, visits, avg_size, avg_req_time``."""
    top = R.top_domains_lenient(lenient_summary(lines, pattern), n)
    return fmt.with_scaled_size_upper(top, unit).select(*LENIENT_REPORT_COLUMNS)


LENIENT_REPORT_SQL_TEXT = r"""
WITH cut AS (
  SELECT substring_index(line, '\t', 1) AS line FROM {view}
),
kept AS (
  SELECT line FROM cut WHERE line IS NOT NULL AND NOT line RLIKE concat('^(?:', :pattern, ')\\z')
),
parsed AS (
  SELECT CASE WHEN m THEN try_cast(regexp_extract(line, p, 1) AS DOUBLE) END AS size_bytes,
         CASE WHEN m THEN regexp_extract(line, p, 2) END AS domain,
         CASE WHEN m THEN try_cast(regexp_extract(line, p, 3) AS DOUBLE) END AS req_time
  FROM (SELECT line, :request AS p, line RLIKE :request AS m FROM kept)
)
SELECT domain, count(size_bytes) AS visits, scaled_size(avg(size_bytes), :unit) AS avg_size,
       avg(req_time) AS avg_req_time
FROM parsed GROUP BY domain
ORDER BY visits DESC, domain ASC NULLS LAST
LIMIT :n
"""


def lenient_report_sql(
    spark: SparkSession, view: str, pattern: str, unit: str | None = "", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """The tolerant report as one parameterised SQL statement over a view of lines.

    For SQL users: the same result as ``lenient_report``, with the exclusion
    pattern, unit and row count bound as named parameters and sizes rendered
    by the registered ``scaled_size`` function.
    """
    fmt.register_scaled_size(spark)
    request = "^(?:" + P.LENIENT_REQUEST_FIRST_QUOTE + r")\z"
    return spark.sql(
        LENIENT_REPORT_SQL_TEXT.format(view=view),
        args={"pattern": pattern, "unit": unit, "n": n, "request": request},
    )


# ---------------------------------------------------------------------------
# Reports over the stored tables (spark, folder)


def top_sites_report(
    spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN, unit: str = "K", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """The ten most visited domains of the raw log without the organisation's traffic."""
    return strict_report(T.proxy_lines(spark, tables), token, unit, n)


def top_sites_report_lenient(
    spark: SparkSession,
    tables: str,
    pattern: str = P.DEFAULT_EXCLUDE_PATTERN,
    unit: str = "K",
    n: int = P.DEFAULT_TOP_N,
) -> DataFrame:
    """The tolerant profile's top-ten report over the raw log."""
    return lenient_report(T.proxy_lines(spark, tables), pattern, unit, n)


def top_sites_report_deduplicated(
    spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN, unit: str = "K", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """The strict report after dropping re-delivered copies of log lines.

    Copies are equal in every column, so they parse to equal requests: the
    lines are filtered and parsed first and only the small request tuples
    (domain, file, line number, size, time) are de-duplicated, instead of
    shuffling whole lines.
    """
    lines = filters.exclude_containing(T.proxy_lines(spark, tables).select("log_file", "line_no", "line"), token)
    req = X.extract_domain_requests(lines, keep=["log_file", "line_no"])
    once = req.dropDuplicates(["domain", "log_file", "line_no"])
    return report_from_summary(S.summarize_domains(once), unit, n)


def report_from_saved_ranking(spark: SparkSession, tables: str, unit: str = "K", n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """Top rows of saved ranking text in a chosen unit, without the raw log.

    Every saved row counts on its own (no merging). The rows are sorted again
    because a scan does not promise file order.
    """
    saved = ST.parse_summary_lines(T.saved_summaries(spark, tables).select("line"), keep=[])
    top = R.top_domains(saved, n)
    return fmt.with_scaled_size(top, unit).select(*REPORT_COLUMNS)


def report_from_merged_summaries(
    spark: SparkSession, tables: str, unit: str = "K", n: int = P.DEFAULT_TOP_N
) -> DataFrame:
    """Top domains over many saved summaries merged with visit-weighted means."""
    saved = ST.parse_summary_lines(T.saved_summaries(spark, tables).select("line"), keep=[])
    top = R.top_domains(S.merge_summaries(saved), n)
    return fmt.with_scaled_size(top, unit).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results over the stored tables


def _strict_report_sql(source_where: str = "NOT contains(line, 'velmora')", source: str = "proxy_lines") -> str:
    return f"""
    WITH req AS ({Q.strict_requests(source, source_where)}),
    summ AS (SELECT domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(*) AS visits
             FROM req GROUP BY domain),
    ranked AS (SELECT {Q.rankable('domain')} AS domain, avg_bytes, avg_req_time, visits FROM summ)
    SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain) AS INTEGER) AS rank, domain,
           {Q.scaled_size('avg_bytes', 'K')} AS avg_size, avg_req_time, visits
    FROM ranked WHERE domain IS NOT NULL ORDER BY visits DESC, domain LIMIT 10
    """


TOP_SITES_REPORT_SQL = _strict_report_sql()

TOP_SITES_REPORT_DEDUPLICATED_SQL = _strict_report_sql(
    source="(SELECT DISTINCT ON (log_file, line_no) * FROM proxy_lines)"
)

TOP_SITES_REPORT_LENIENT_SQL = f"""
    WITH req AS ({Q.lenient_requests('proxy_lines', "NOT regexp_matches(cut, '^(?:.*velmora.*)$')")}),
    summ AS (SELECT domain, count(size_bytes) AS visits, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time
             FROM req GROUP BY domain)
    SELECT domain, visits, {Q.scaled_size('avg_bytes', 'K', upper=True)} AS avg_size, avg_req_time
    FROM summ ORDER BY visits DESC, domain NULLS LAST LIMIT 10
"""

REPORT_FROM_SAVED_RANKING_SQL = f"""
    WITH s AS ({Q.summary_lines()})
    SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain) AS INTEGER) AS rank, domain,
           {Q.scaled_size('avg_bytes', 'K')} AS avg_size, avg_req_time, visits
    FROM s ORDER BY visits DESC, domain LIMIT 10
"""

REPORT_FROM_MERGED_SUMMARIES_SQL = f"""
    WITH s AS ({Q.summary_lines()}),
    m AS (SELECT domain, sum(avg_bytes * visits) / sum(visits) AS avg_bytes,
                 sum(avg_req_time * visits) / sum(visits) AS avg_req_time, sum(visits)::BIGINT AS visits
          FROM s GROUP BY domain)
    SELECT CAST(row_number() OVER (ORDER BY visits DESC, domain) AS INTEGER) AS rank, domain,
           {Q.scaled_size('avg_bytes', 'K')} AS avg_size, avg_req_time, visits
    FROM m ORDER BY visits DESC, domain LIMIT 10
"""
