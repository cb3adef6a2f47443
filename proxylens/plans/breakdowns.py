"""Strict summaries broken down by day, hour, gateway and status, and related line views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.operators import ranking as R
from proxylens.operators import summarize as S
from proxylens.sources import tables as T


def keyed_requests(lines: DataFrame, keys: dict[str, Column], token: str | None, keep_token: bool = False) -> DataFrame:
    """Strict requests of ``lines`` with extra key columns computed from each row.

    Lines holding ``token`` are dropped (or, with ``keep_token``, only those
    are kept). The keys are computed for matching lines only, inside the
    request generator, so a filter on a key (such as dropping lines without
    a valid header time) does not repeat the key's work below it.
    """
    src = lines
    if token is not None:
        src = filters.keep_containing(src, token) if keep_token else filters.exclude_containing(src, token)
    return X.extract_domain_requests(src, keep=[], line_fields=keys)


def _strict_by(spark: SparkSession, tables: str, keys: dict[str, Column], drop_null_keys: bool = False) -> DataFrame:
    req = keyed_requests(T.proxy_lines(spark, tables), keys, P.DEFAULT_EXCLUDE_TOKEN)
    if drop_null_keys:
        for k in keys:
            req = req.filter(F.col(k).isNotNull())
    return S.summarize(req, [*keys, "domain"])


def top_sites_by_day(spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The strict top-``n`` domains of every day of header time."""
    summary = _strict_by(spark, tables, {"day": F.to_date(C.header_time("line"))}, drop_null_keys=True)
    return R.top_per_group(R.keep_rankable(summary), ["day"], n)


def hourly_domain_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Strict summary per hour of header time and domain, the empty domain included."""
    return _strict_by(spark, tables, {"hour": C.header_hour("line")}, drop_null_keys=True)


def top_sites_by_gateway(spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N) -> DataFrame:
    """The strict top-``n`` domains of every proxy gateway."""
    summary = _strict_by(spark, tables, {"gateway": C.header_gateway("line")})
    return R.top_per_group(R.keep_rankable(summary), ["gateway"], n)


def status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Strict summary per domain and HTTP status code (null when a line has none)."""
    summary = _strict_by(spark, tables, {"status": C.field_value("line", "statuscode")})
    return summary.select("domain", "status", "avg_bytes", "avg_req_time", "visits")


def excluded_traffic_summary(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Per-domain summary of the organisation's own traffic, the lines reports leave out."""
    req = keyed_requests(T.proxy_lines(spark, tables), {}, token, keep_token=True)
    return S.summarize_domains(req)


def late_arrivals(spark: SparkSession, tables: str, threshold_seconds: int = 3600) -> DataFrame:
    """File lines received more than ``threshold_seconds`` after their header time (read as UTC).

    Re-delivered copies count once. ``lag_seconds`` is the delay in whole
    seconds, rounded down; it sizes watermarks for the streaming jobs.
    """
    lines = T.proxy_lines(spark, tables)
    timed = lines.select(
        "log_file", "line_no", C.header_time("line", zone="UTC").alias("event_time"), "received_at"
    )
    lag_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    late = timed.filter(F.col("event_time").isNotNull() & (lag_micros > threshold_seconds * 1_000_000))
    # Copies are equal in every column: de-duplicate the few late rows, not the whole table.
    return late.distinct().select(
        "log_file", "line_no", "event_time", "received_at", F.floor(lag_micros / 1_000_000).alias("lag_seconds")
    )


def profile_visits(lines: DataFrame, token: str, pattern: str) -> DataFrame:
    """Strict and tolerant visits per domain from one scan: ``domain, strict_visits, lenient_visits``.

    Both request patterns run once per line in one projection; a generator
    then emits up to two rows per line (the strict and the tolerant domain),
    and one aggregation with a partial step counts both. Null domains (lines
    the tolerant pattern does not match) are left out.
    """
    line = F.col("line")
    cut = F.substring_index(line, "\t", 1)
    strict_on = ~line.contains(F.lit(token))
    lenient_on = cut.isNotNull() & ~C.full_match(cut, pattern)
    staged = lines.select(
        "line",
        cut.alias("cut"),
        F.when(strict_on, C.packed_request(line, P.STRICT_REQUEST, full_match=False)).alias("ps"),
        F.when(lenient_on, C.packed_request(cut, P.LENIENT_REQUEST_FIRST_QUOTE, full_match=True)).alias("pl"),
    )
    ps, pl = F.col("ps"), F.col("pl")
    strict_domain = F.when(ps != F.col("line"), C.url_domain(C.unpack_request(ps)[2]))
    lenient_parts = C.unpack_request(pl)
    lenient_matched = pl != F.col("cut")
    lenient_domain = F.when(lenient_matched, lenient_parts[2])
    lenient_visit = F.when(lenient_matched & C.lenient_double(lenient_parts[0]).isNotNull(), 1).otherwise(0)
    rows = F.array(
        F.struct(strict_domain.alias("domain"), F.lit(1).alias("s"), F.lit(0).alias("l")),
        F.struct(lenient_domain.alias("domain"), F.lit(0).alias("s"), lenient_visit.alias("l")),
    )
    counted = staged.select(F.inline(rows)).filter(F.col("domain").isNotNull())
    return counted.groupBy("domain").agg(
        F.sum("s").cast("bigint").alias("strict_visits"), F.sum("l").cast("bigint").alias("lenient_visits")
    )


def profile_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Domains where the strict and tolerant profiles count different visits on the same log."""
    counts = profile_visits(T.proxy_lines(spark, tables).select("line"), P.DEFAULT_EXCLUDE_TOKEN, P.DEFAULT_EXCLUDE_PATTERN)
    return counts.filter(F.col("strict_visits") != F.col("lenient_visits"))


# Reference SQL (DuckDB).

_HDR = "try_strptime(substr(line, 1, 19), '%Y:%m:%d-%H:%M:%S')"
_KEPT = "NOT contains(line, 'velmora')"


def _by_sql(key_expr: str, key: str, where_key: bool) -> str:
    cond = f" WHERE {key} IS NOT NULL" if where_key else ""
    return f"""
        SELECT {key}, domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(*) AS visits
        FROM (SELECT {key_expr} AS {key}, * FROM ({Q.strict_requests('proxy_lines', _KEPT)}) r) k{cond}
        GROUP BY {key}, domain
    """


def _top_by_sql(key_expr: str, key: str, where_key: bool) -> str:
    return f"""
        SELECT {key}, CAST(rank AS INTEGER) AS rank, domain, avg_bytes, avg_req_time, visits FROM (
          SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY visits DESC, rd) AS rank,
                 rd AS domain, avg_bytes, avg_req_time, visits
          FROM (SELECT *, {Q.rankable('domain')} AS rd FROM ({_by_sql(key_expr, key, where_key)}) s) s2
          WHERE rd IS NOT NULL) t WHERE rank <= 10
    """


TOP_SITES_BY_DAY_SQL = _top_by_sql(f"CAST({_HDR} AS DATE)", "day", True)
HOURLY_DOMAIN_SUMMARY_SQL = _by_sql(f"date_trunc('hour', {_HDR})", "hour", True)
TOP_SITES_BY_GATEWAY_SQL = _top_by_sql("split_part(line, ' ', 2)", "gateway", False)
STATUS_SUMMARY_SQL = f"""
    SELECT domain, status, avg_bytes, avg_req_time, visits FROM (
    {_by_sql('''CASE WHEN regexp_matches(line, ' statuscode="([^"]*)"')
                     THEN regexp_extract(line, ' statuscode="([^"]*)"', 1) END''', 'status', False)}) s
"""
EXCLUDED_TRAFFIC_SUMMARY_SQL = f"""
    SELECT domain, avg(size_bytes) AS avg_bytes, avg(req_time) AS avg_req_time, count(*) AS visits
    FROM ({Q.strict_requests('proxy_lines', "contains(line, 'velmora')")}) r GROUP BY domain
"""
LATE_ARRIVALS_SQL = f"""
    SELECT log_file, line_no, event_time, received_at,
           CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
    FROM (SELECT DISTINCT log_file, line_no, received_at, {_HDR} AT TIME ZONE 'UTC' AS event_time FROM proxy_lines) d
    WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""
PROFILE_DISAGREEMENTS_SQL = f"""
    WITH s AS (SELECT domain, count(*) AS v FROM ({Q.strict_requests('proxy_lines', _KEPT)}) r GROUP BY domain),
    l AS (SELECT domain, count(size_bytes) AS v
          FROM ({Q.lenient_requests('proxy_lines', "NOT regexp_matches(cut, '^(?:.*velmora.*)$')")}) r
          WHERE domain IS NOT NULL GROUP BY domain)
    SELECT coalesce(s.domain, l.domain) AS domain, CAST(coalesce(s.v, 0) AS BIGINT) AS strict_visits,
           CAST(coalesce(l.v, 0) AS BIGINT) AS lenient_visits
    FROM s FULL OUTER JOIN l ON s.domain = l.domain WHERE coalesce(s.v, 0) <> coalesce(l.v, 0)
"""
