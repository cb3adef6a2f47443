"""Comparing stored summaries: rank changes between days, a check against the raw log, and parent domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import ranking as R
from proxylens.plans.breakdowns import keyed_requests
from proxylens.plans.totals import SUMMARY_DAY, saved_batches
from proxylens.sources import tables as T


def saved_visits(saved: DataFrame) -> DataFrame:
    """``day, domain, visits`` of saved summary text (``file_path, line``); every row counts, repeated ones too."""
    rows = saved_batches(saved).filter(F.col("day").isNotNull())
    return rows.groupBy("day", "domain").agg(F.sum("visits").alias("visits"))


def rank_changes(visits: DataFrame) -> DataFrame:
    """Adds each domain's ``rank`` on its ``day``, the rank of the calendar day before and the places gained since.

    A day may hold most domains; its ranks come from one sort over all tasks.
    """
    ranked = R.with_group_position(visits, "day", R.ranking_order(), "rank")
    before = ranked.select(F.date_add("day", 1).alias("day"), "domain", F.col("rank").alias("previous_rank"))
    joined = ranked.join(before, ["day", "domain"], "left")
    return joined.withColumn("change", F.col("previous_rank") - F.col("rank"))


def unequal_visits(lines: DataFrame, saved: DataFrame, token: str) -> DataFrame:
    """``day, domain, log_visits, saved_visits`` wherever saved summaries and the log they came from disagree.

    A side without the day and domain counts as 0. The log's domains are taken as saving them as text leaves them.
    """
    requests = keyed_requests(lines, {"day": F.to_date(C.header_time("line"))}, token)
    logged = requests.select("day", C.rankable_domain("domain").alias("domain")).filter("day is not null and domain is not null")
    logged = logged.groupBy("day", "domain").agg(F.count("*").alias("log_visits"))
    both = logged.join(saved_visits(saved).withColumnRenamed("visits", "saved_visits"), ["day", "domain"], "full_outer")
    both = both.select("day", "domain", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("log_visits", "saved_visits")])
    return both.filter("log_visits <> saved_visits")


def parent_domains(totals: DataFrame) -> DataFrame:
    """Visits and visit-weighted means of ``totals`` under every parent domain, each host counting for itself too.

    Returns ``parent, level`` (labels in it), ``hosts, visits, avg_bytes, avg_req_time``. Letter case, ports and
    credentials don't matter. Rows are added up per host first and per parent on every task, so the parents that all
    hosts share stay small.
    """
    bare = F.lower(F.substring_index(F.substring_index("domain", "@", -1), ":", 1))
    labels = F.array_remove(F.split(bare, r"\."), "")
    weighed = [F.sum(F.col(c) * F.col("visits")).alias(c) for c in ("avg_bytes", "avg_req_time")]
    hosts = totals.groupBy(labels.alias("labels")).agg(F.sum("visits").alias("visits"), *weighed).filter(F.size("labels") > 0)
    n = F.size("labels")
    parents = F.transform(
        F.sequence(F.lit(1), n),
        lambda level: F.struct(F.array_join(F.slice("labels", n - level + 1, level), ".").alias("parent"), level.alias("level")),
    )
    each = hosts.select(F.inline(parents), "visits", "avg_bytes", "avg_req_time")
    added = each.groupBy("parent", "level").agg(
        F.count("*").alias("hosts"), F.sum("visits").alias("visits"), F.sum("avg_bytes").alias("bytes"), F.sum("avg_req_time").alias("time")
    )
    means = [F.try_divide("bytes", "visits").alias("avg_bytes"), F.try_divide("time", "visits").alias("avg_req_time")]
    return added.select("parent", "level", "hosts", "visits", *means)


# ---------------------------------------------------------------------------
# Queries over the stored tables (spark, folder)


def daily_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """How each domain climbs or falls in the visit ranking from one day to the next."""
    return rank_changes(saved_visits(T.saved_summaries(spark, tables)))


def audit_saved_summaries(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Every day and domain whose saved visits differ from those in the raw log."""
    return unequal_visits(T.proxy_lines(spark, tables), T.saved_summaries(spark, tables), token)


def parent_domain_report(spark: SparkSession, tables: str) -> DataFrame:
    """The stored traffic under every parent domain, so sites with thousands of hosts show their true size."""
    return parent_domains(T.domain_totals(spark, tables))


# Reference SQL (DuckDB).

_SAVED = f"""
    SELECT CAST(regexp_extract(file_path, '{SUMMARY_DAY}', 1) AS DATE) AS day, domain, CAST(sum(visits) AS BIGINT) AS visits
    FROM ({Q.summary_lines()}) s GROUP BY 1, 2
"""

DAILY_RANK_CHANGES_SQL = f"""
    WITH r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits DESC, domain) AS rank FROM ({_SAVED}) v)
    SELECT r.day, r.domain, r.visits, r.rank, p.rank AS previous_rank, p.rank - r.rank AS change
    FROM r LEFT JOIN r p ON p.domain = r.domain AND p.day = r.day - 1
"""

AUDIT_SAVED_SUMMARIES_SQL = f"""
    WITH l AS (SELECT CAST(try_strptime(substr(line, 1, 19), '%Y:%m:%d-%H:%M:%S') AS DATE) AS day, {Q.rankable('domain')} AS domain
               FROM ({Q.strict_requests('proxy_lines', "NOT contains(line, 'velmora')")}) r),
    n AS (SELECT day, domain, count(*) AS visits FROM l WHERE day IS NOT NULL AND domain IS NOT NULL GROUP BY day, domain)
    SELECT coalesce(n.day, s.day) AS day, coalesce(n.domain, s.domain) AS domain, coalesce(n.visits, 0) AS log_visits,
           coalesce(s.visits, 0) AS saved_visits
    FROM n FULL OUTER JOIN ({_SAVED}) s ON n.day = s.day AND n.domain = s.domain WHERE coalesce(n.visits, 0) <> coalesce(s.visits, 0)
"""

PARENT_DOMAIN_REPORT_SQL = """
    WITH h AS (SELECT list_filter(string_split(lower(string_split(string_split(domain, '@')[-1], ':')[1]), '.'), lambda x: x <> '') AS labels, *
               FROM domain_totals),
    p AS (SELECT *, unnest(range(1, len(labels) + 1)) AS level FROM h)
    SELECT array_to_string(labels[-level:], '.') AS parent, CAST(level AS INTEGER) AS level, count(DISTINCT labels) AS hosts,
           CAST(sum(visits) AS BIGINT) AS visits, sum(avg_bytes * visits) / sum(visits) AS avg_bytes,
           sum(avg_req_time * visits) / sum(visits) AS avg_req_time
    FROM p GROUP BY 1, 2
"""
