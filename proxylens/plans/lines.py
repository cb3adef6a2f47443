"""Line-level queries over the stored raw proxy lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.operators import quality
from proxylens.operators import summarize as S
from proxylens.sources import tables as T
from proxylens.workspace import fresh_path


def first_tab_field(spark: SparkSession, tables: str) -> DataFrame:
    """Every line cut before its first tab, as the tolerant loader reads it."""
    lines = T.proxy_lines(spark, tables).select("log_file", "line_no", "line")
    return X.first_tab_field(lines)


def exclude_by_token(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Lines without the organisation's token anywhere in them."""
    return filters.exclude_containing(T.proxy_lines(spark, tables), token)


def exclude_by_pattern(spark: SparkSession, tables: str, pattern: str = P.DEFAULT_EXCLUDE_PATTERN) -> DataFrame:
    """Lines the exclusion pattern does not match in full."""
    return filters.exclude_matching(T.proxy_lines(spark, tables), pattern)


def extract_requests_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Typed size, url and request time of every line that parses strictly."""
    lines = T.proxy_lines(spark, tables).select("log_file", "line_no", "line")
    return X.extract_requests(lines)


def extract_requests_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Tolerant size, domain and request time of every line."""
    lines = T.proxy_lines(spark, tables).select("log_file", "line_no", "line")
    return X.extract_requests_lenient(lines)


def url_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct requested url with its strict-profile domain."""
    lines = T.proxy_lines(spark, tables).select("line")
    return X.url_domains(X.extract_requests(lines, keep=[]))


def requests_as_summaries(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Each kept request as a summary of weight one, with its source line."""
    lines = filters.exclude_containing(T.proxy_lines(spark, tables).select("log_file", "line_no", "line"), token)
    return S.as_summary_rows(X.extract_domain_requests(lines), keep=["log_file", "line_no"])


def dedupe_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per file line, re-delivered copies removed."""
    return filters.dedupe_lines(T.proxy_lines(spark, tables))


def parse_full_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with a valid header as a full request record."""
    lines = T.proxy_lines(spark, tables).select("log_file", "line_no", "line")
    return X.parse_full_requests(lines)


def rejected_lines(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Lines the strict report does not count, with their reason.

    The quarantine is written as a Parquet table under the shared folder and
    read back from there.
    """
    lines = T.proxy_lines(spark, tables).select("log_file", "line_no", "line")
    path = fresh_path(spark, "rejected-lines")
    quality.rejected_lines(lines, token).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def line_outcome_counts(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Lines per outcome of the strict report, zero counts included."""
    return quality.outcome_counts(T.proxy_lines(spark, tables), token)


def line_outcomes_by_gateway(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Lines per gateway and strict-report outcome, to find gateways that ship unusable lines.

    The gateway is the second space-separated token of a line (null for a
    line without one).
    """
    counts = quality.outcome_counts_by(T.proxy_lines(spark, tables), {"gateway": C.header_gateway("line")}, token)
    return counts.select("gateway", "outcome", "lines")


def pseudonymised_log(
    spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN, secret: str = "k7-lantern"
) -> DataFrame:
    """A copy of the log that can be shared: addresses and user names replaced by consistent pseudonyms.

    Lines with ``token`` are left out, because their user names could not be told apart afterwards.
    """
    return filters.pseudonymise(filters.exclude_containing(T.proxy_lines(spark, tables), token), secret)


# Reference SQL (DuckDB) for the line-level queries.

FIRST_TAB_FIELD_SQL = "SELECT log_file, line_no, split_part(line, chr(9), 1) AS line FROM proxy_lines"

EXCLUDE_BY_TOKEN_SQL = "SELECT * FROM proxy_lines WHERE NOT contains(line, 'velmora')"

EXCLUDE_BY_PATTERN_SQL = (
    "SELECT * FROM proxy_lines WHERE line IS NOT NULL AND NOT regexp_matches(line, '^(?:.*velmora.*)$')"
)

EXTRACT_REQUESTS_STRICT_SQL = f"SELECT log_file, line_no, size_bytes, url, req_time FROM ({Q.strict_requests()}) r"

EXTRACT_REQUESTS_LENIENT_SQL = f"SELECT log_file, line_no, size_bytes, domain, req_time FROM ({Q.lenient_requests()}) r"

URL_DOMAINS_SQL = f"SELECT DISTINCT url, regexp_extract(url, '{P.URL_DOMAIN}', 1) AS domain FROM ({Q.strict_requests()}) r"

REQUESTS_AS_SUMMARIES_SQL = f"""
    SELECT log_file, line_no, domain, size_bytes AS avg_bytes, req_time AS avg_req_time, CAST(1 AS BIGINT) AS visits
    FROM ({Q.strict_requests('proxy_lines', "NOT contains(line, 'velmora')")}) r
"""

DEDUPE_LOG_LINES_SQL = "SELECT DISTINCT log_file, line_no, received_at, line FROM proxy_lines"

_OUTCOME_SQL = f"""
    SELECT log_file, line_no, line,
           CASE WHEN coalesce(contains(line, 'velmora'), false) THEN 'excluded'
                WHEN line IS NULL OR NOT regexp_matches(line, '{Q.STRICT}') THEN 'unmatched'
                WHEN regexp_extract(regexp_extract(line, '{Q.STRICT}', 2), '{P.URL_DOMAIN}', 1) = '' THEN 'empty_domain'
                WHEN {Q.rankable(f"regexp_extract(regexp_extract(line, '{Q.STRICT}', 2), '{P.URL_DOMAIN}', 1)")} IS NULL
                     THEN 'unrankable_domain'
                ELSE 'ranked' END AS outcome
    FROM proxy_lines
"""

REJECTED_LINES_SQL = f"SELECT log_file, line_no, outcome AS reason FROM ({_OUTCOME_SQL}) o WHERE outcome <> 'ranked'"

LINE_OUTCOME_COUNTS_SQL = f"""
    SELECT k.outcome, CAST(count(o.outcome) AS BIGINT) AS lines
    FROM (VALUES ('excluded'), ('unmatched'), ('empty_domain'), ('unrankable_domain'), ('ranked')) k(outcome)
    LEFT JOIN ({_OUTCOME_SQL}) o ON o.outcome = k.outcome GROUP BY k.outcome
"""

LINE_OUTCOMES_BY_GATEWAY_SQL = f"""
    SELECT CASE WHEN len(string_split(line, ' ')) >= 2 THEN string_split(line, ' ')[2] END AS gateway,
           outcome, count(*) AS lines
    FROM ({_OUTCOME_SQL}) o GROUP BY 1, 2
"""

_PERSONAL = "[ \\t](?:srcip|user)=\"([^\"]*)"
PSEUDONYMISED_LOG_SQL = f"""
    WITH f AS (SELECT *, regexp_extract_all(line, '{_PERSONAL}', 0) AS whole, regexp_extract_all(line, '{_PERSONAL}', 1) AS value,
                      string_split_regex(line, '{_PERSONAL}') AS between
               FROM proxy_lines WHERE NOT contains(line, 'velmora'))
    SELECT log_file, line_no, received_at,
           between[1] || array_to_string(list_transform(range(1, len(whole) + 1), lambda i:
               left(whole[i], length(whole[i]) - length(value[i]))
               || CASE WHEN value[i] = '' THEN '' ELSE sha256('k7-lantern' || value[i]) END || between[i + 1]), '') AS line
    FROM f
"""
