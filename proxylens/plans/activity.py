"""What users, clients and gateways do: browsing sessions, first contacts, open requests and web categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.operators import ranking as R
from proxylens.sources import tables as T
from proxylens.workspace import checkpoint_root

#: Request times above this many microseconds (over 30 years) are faults of the log.
LONGEST_REQUEST = 10**15


def requests_once(lines: DataFrame, token: str, fields: dict[str, Column]) -> DataFrame:
    """Strict requests without ``token``, one for each file line however often it was delivered.

    Lines are parsed before copies are dropped, so only ``fields``, domain, size and time are shuffled.
    """
    kept = filters.exclude_containing(lines.select("log_file", "line_no", "line"), token)
    requests = X.extract_domain_requests(kept, keep=["log_file", "line_no"], line_fields=fields)
    return requests.dropDuplicates(["log_file", "line_no"])


def browsing_sessions(lines: DataFrame, token: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's requests split into sessions: a new one starts more than ``gap_minutes`` after the last request.

    Returns ``user_name, session_start, session_end, requests, total_bytes, domains``. Lines without a user or a
    valid header time are left out.

    Two requests in the same slot of ``gap_minutes`` always share a session, so requests are first added up per user,
    slot and domain. Sessions are then cut over one row per active slot: a user with a third of all requests costs
    a task no more rows than the log has slots.
    """
    gap = 60 * gap_minutes
    fields = {"user_name": C.field_value("line", "user"), "at": F.unix_seconds(C.header_time("line", zone="UTC"))}
    requests = requests_once(lines, token, fields).filter((F.col("user_name") != "") & F.col("at").isNotNull())
    checkpoint_root(lines.sparkSession)
    visits = requests.groupBy("user_name", F.floor(F.col("at") / gap).alias("slot"), "domain").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("requests"), F.sum("size_bytes").alias("bytes")
    ).checkpoint()
    slots = visits.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = Window.partitionBy("user_name").orderBy("slot")
    idle = F.col("first") - F.lag("last").over(before)
    begins = slots.select("user_name", "slot", F.when(idle.isNull() | (idle > gap), F.col("first")).alias("begins"))
    starts = begins.select("user_name", "slot", F.max("begins").over(before).alias("start"))
    sessions = visits.join(starts, ["user_name", "slot"]).groupBy("user_name", "start").agg(
        F.max("last").alias("end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("domain").alias("domains"),
    )
    start, end = (C.wall_time(F.col(c) * 1_000_000) for c in ("start", "end"))
    return sessions.select("user_name", start.alias("session_start"), end.alias("session_end"), "requests", "total_bytes", "domains")


def unseen_domains(lines: DataFrame, totals: DataFrame, token: str) -> DataFrame:
    """Domains of ``lines`` that ``totals`` lacks: ``domain, first_time, visits, clients``.

    Domains compare exactly. Clients are counted exactly, over one row per domain and client, and both tables meet
    with one row per domain, so a domain or client of any size spreads over tasks.
    """
    fields = {"client": C.field_value("line", "srcip"), "at": C.header_time("line")}
    requests = requests_once(lines, token, fields).filter(F.col("domain") != "")
    pairs = requests.groupBy("domain", "client").agg(F.min("at").alias("at"), F.count("*").alias("visits"))
    domains = pairs.groupBy("domain").agg(F.min("at").alias("first_time"), F.sum("visits").alias("visits"), F.count("client").alias("clients"))
    return domains.join(totals.select("domain"), "domain", "left_anti")


def open_requests(lines: DataFrame) -> DataFrame:
    """``gateway, start, end`` (microseconds since 1970) of every timed request, one for each file line.

    A request ends at its line's header time; the last ``fullreqtime`` made of digits says how long before that it
    began. Requests that took no time, or longer than ``LONGEST_REQUEST``, are left out.
    """
    line = F.col("line")
    end = F.when(line.rlike("^[^ ]{19} [^ ]+ "), F.unix_micros(C.header_time(line, zone="UTC")))
    took = C.last_field_value(line, "fullreqtime", "[0-9]+").try_cast("bigint")
    timed = lines.select("log_file", "line_no", C.header_gateway(line).alias("gateway"), end.alias("end"), took.alias("took"))
    timed = timed.filter(F.col("end").isNotNull() & F.col("took").between(1, LONGEST_REQUEST))
    once = timed.dropDuplicates(["log_file", "line_no"])
    return once.select("gateway", (F.col("end") - F.col("took")).alias("start"), "end")


def most_open(requests: DataFrame) -> DataFrame:
    """Per gateway, the most ``requests`` (``gateway, start, end``) open at once and the first moment of it.

    Returns ``gateway, requests, peak, peak_start``. A request is open from its start up to, but not at, its end.

    Starts count one up and ends one down. Their sum at each moment is sorted by gateway and time over all tasks; each
    shard adds up its own moments and takes on what the shards before it left open, so one gateway may hold any share
    of the log.
    """
    change = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = requests.select("gateway", change).groupBy("gateway", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun")
    )
    shards = max(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = R.checkpointed_shards(moments, [F.col("gateway").asc(), F.col("at").asc()], shards)
    earlier = Window.partitionBy("gateway").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    left_open = placed.groupBy("shard", "gateway").agg(F.sum("change").alias("left"))
    left_open = left_open.select("shard", "gateway", F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "gateway").orderBy("place")
    running = placed.withColumn("open", F.sum("change").over(within)).join(left_open, ["shard", "gateway"])
    best = F.max(F.struct((F.col("before") + F.col("open")).alias("peak"), (-F.col("at")).alias("at"))).alias("best")
    peaks = running.groupBy("gateway").agg(F.sum("begun").alias("requests"), best)
    return peaks.select("gateway", "requests", F.col("best.peak").alias("peak"), C.wall_time(-F.col("best.at")).alias("peak_start"))


def usage_by_category(lines: DataFrame, token: str) -> DataFrame:
    """Traffic per web category: ``category, requests, blocked, total_bytes, clients``.

    A request counts in full for each different category it names, and for '' if it names none. Clients are counted
    exactly, over one row per category and client.
    """
    names = F.array_distinct(F.array_remove(F.split(F.coalesce(C.last_field_value("line", "categoryname"), F.lit("")), ","), ""))
    fields = {
        "categories": F.when(F.size(names) == 0, F.array(F.lit(""))).otherwise(names),
        "blocked": C.last_field_value("line", "action") == "block",
        "client": F.nullif(C.last_field_value("line", "srcip"), F.lit("")),
    }
    requests = requests_once(lines, token, fields)
    each = requests.select(F.explode("categories").alias("category"), "client", "blocked", "size_bytes")
    pairs = each.groupBy("category", "client").agg(
        F.count("*").alias("requests"), F.count_if("blocked").alias("blocked"), F.sum("size_bytes").alias("total_bytes")
    )
    return pairs.groupBy("category").agg(
        F.sum("requests").alias("requests"), F.sum("blocked").alias("blocked"), F.sum("total_bytes").alias("total_bytes"), F.count("client").alias("clients")
    )


# ---------------------------------------------------------------------------
# Queries over the stored tables (spark, folder)


def user_sessions(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Browsing sessions of every signed-in user, cut where half an hour passes without a request."""
    return browsing_sessions(T.proxy_lines(spark, tables), token)


def new_domains_report(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Domains that the running totals have never seen, with their first contact, for a security review."""
    return unseen_domains(T.proxy_lines(spark, tables), T.domain_totals(spark, tables), token)


def peak_concurrent_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The most requests each gateway had open at the same moment, to size its connection limits."""
    return most_open(open_requests(T.proxy_lines(spark, tables)))


def category_usage_report(spark: SparkSession, tables: str, token: str = P.DEFAULT_EXCLUDE_TOKEN) -> DataFrame:
    """Requests, blocked requests, bytes and clients of each kind of website, for a review of the web policy."""
    return usage_by_category(T.proxy_lines(spark, tables), token)


# Reference SQL (DuckDB).

_ONCE = "(SELECT DISTINCT log_file, line_no, line FROM proxy_lines)"
_KEPT = Q.strict_requests(_ONCE, "NOT contains(line, 'velmora')")
_TIME = "try_strptime(substr(line, 1, 19), '%Y:%m:%d-%H:%M:%S')"


USER_SESSIONS_SQL = f"""
    WITH r AS (SELECT regexp_extract(line, ' user="([^"]*)"', 1) AS user_name, {_TIME} AS moment, size_bytes, domain FROM ({_KEPT}) k),
    g AS (SELECT *, moment - lag(moment) OVER (PARTITION BY user_name ORDER BY moment) AS idle FROM r WHERE user_name <> '' AND moment IS NOT NULL),
    s AS (SELECT *, count(CASE WHEN idle > INTERVAL 30 MINUTE THEN 1 END) OVER (PARTITION BY user_name ORDER BY moment) AS session FROM g)
    SELECT user_name, min(moment) AS session_start, max(moment) AS session_end, count(*) AS requests, sum(size_bytes) AS total_bytes,
           count(DISTINCT domain) AS domains
    FROM s GROUP BY user_name, session
"""

NEW_DOMAINS_REPORT_SQL = f"""
    SELECT domain, min({_TIME}) AS first_time, count(*) AS visits,
           count(DISTINCT CASE WHEN regexp_matches(line, ' srcip="[^"]*"') THEN regexp_extract(line, ' srcip="([^"]*)"', 1) END) AS clients
    FROM ({_KEPT}) k WHERE domain <> '' AND domain NOT IN (SELECT domain FROM domain_totals) GROUP BY domain
"""

PEAK_CONCURRENT_REQUESTS_SQL = f"""
    WITH t AS (SELECT string_split(line, ' ')[2] AS gateway, epoch_us({_TIME}) AS stop,
                      TRY_CAST(regexp_extract(line, '.*\\sfullreqtime="([0-9]+)"', 1) AS BIGINT) AS took
               FROM {_ONCE} o WHERE regexp_matches(line, '^[^ ]{{19}} [^ ]+ ')),
    r AS (SELECT * FROM t WHERE stop IS NOT NULL AND took BETWEEN 1 AND {LONGEST_REQUEST}),
    e AS (SELECT gateway, moment, sum(change) AS change FROM
            (SELECT gateway, stop - took AS moment, 1 AS change FROM r UNION ALL SELECT gateway, stop, -1 FROM r) x GROUP BY gateway, moment),
    o AS (SELECT gateway, moment, sum(change) OVER (PARTITION BY gateway ORDER BY moment) AS open FROM e),
    p AS (SELECT gateway, open, moment, row_number() OVER (PARTITION BY gateway ORDER BY open DESC, moment) AS place FROM o)
    SELECT p.gateway, n.requests, CAST(p.open AS BIGINT) AS peak, make_timestamp(p.moment) AS peak_start
    FROM p JOIN (SELECT gateway, count(*) AS requests FROM r GROUP BY gateway) n ON n.gateway = p.gateway WHERE p.place = 1
"""

CATEGORY_USAGE_REPORT_SQL = f"""
    WITH r AS (SELECT size_bytes, coalesce({Q.last_field('action')} = 'block', FALSE) AS blocked, nullif({Q.last_field('srcip')}, '') AS client,
                      list_distinct(list_filter(string_split(coalesce({Q.last_field('categoryname')}, ''), ','), lambda x: x <> '')) AS names
               FROM ({_KEPT}) k),
    c AS (SELECT *, unnest(CASE WHEN len(names) = 0 THEN [''] ELSE names END) AS category FROM r)
    SELECT category, count(*) AS requests, count(CASE WHEN blocked THEN 1 END) AS blocked, sum(size_bytes) AS total_bytes,
           count(DISTINCT client) AS clients
    FROM c GROUP BY category
"""
