"""Approximate per-domain and per-day statistics, redirect chains and slow-request outliers."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.operators import filters, sketches
from proxylens.plans.breakdowns import keyed_requests
from proxylens.sources import tables as T
from proxylens.workspace import checkpoint_root, staged


def approx_top_sites(
    spark: SparkSession, tables: str, n: int = P.DEFAULT_TOP_N, counters: int = sketches.DEFAULT_COUNTERS
) -> DataFrame:
    """Estimated ten most visited rankable domains from one bounded-memory pass.

    Every estimate is within N / (counters + 1) of the true visits, N being the
    number of counted lines; each task holds and ships at most ``counters``
    domains, whatever the number of distinct domains in the log.
    """
    req = keyed_requests(T.proxy_lines(spark, tables), {}, P.DEFAULT_EXCLUDE_TOKEN)
    ranked = req.select(C.rankable_domain("domain").alias("domain")).filter(F.col("domain").isNotNull())
    est = sketches.heavy_hitters(ranked, "domain", counters).withColumnRenamed("est_count", "est_visits")
    top = est.orderBy(F.col("est_visits").desc(), F.col("domain").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("est_visits").desc(), F.col("domain").asc())).cast("int")
    return top.select(rank.alias("rank"), "domain", F.col("est_visits").cast("bigint"))


def approx_distinct_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Exact visits and estimated distinct client addresses per domain."""
    req = keyed_requests(T.proxy_lines(spark, tables), {"client": C.field_value("line", "srcip")}, P.DEFAULT_EXCLUDE_TOKEN)
    req = req.filter(F.col("client").isNotNull())
    return req.groupBy("domain").agg(
        F.count(F.lit(1)).alias("visits"),
        sketches.distinct_estimate("client").cast("bigint").alias("est_clients"),
    )


def approx_req_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact visits and approximate median and 95th-percentile request time per domain."""
    req = keyed_requests(T.proxy_lines(spark, tables), {}, P.DEFAULT_EXCLUDE_TOKEN)
    agg = req.groupBy("domain").agg(
        F.count(F.lit(1)).alias("visits"), sketches.quantiles("req_time", [0.5, 0.95]).alias("q")
    )
    return agg.select("domain", "visits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_domains_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Exact visits and estimated distinct domains per day of header time."""
    req = keyed_requests(T.proxy_lines(spark, tables), {"day": F.to_date(C.header_time("line"))}, P.DEFAULT_EXCLUDE_TOKEN)
    req = req.filter(F.col("day").isNotNull())
    return req.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"),
        sketches.distinct_estimate("domain", 16).cast("bigint").alias("est_domains"),
    )


# ---------------------------------------------------------------------------
# Redirect chains

URL_PAIR = r'\surl="([^"]*)"'
REDIRECT_PAIR = r'redirect_url="([^"]*)"'
#: Rounds of joins after which the pairs found so far are merged into one frame.
MERGE_ROUNDS = 16


def redirect_edges(lines: DataFrame, token: str) -> DataFrame:
    """Distinct ``source -> target`` domain edges from lines that carry a url and a redirect url."""
    kept = filters.exclude_containing(lines.select("line"), token)
    line = F.col("line")
    has_both = line.rlike(URL_PAIR) & line.rlike(REDIRECT_PAIR)
    edges = kept.filter(has_both).select(
        C.url_domain(F.regexp_extract(line, URL_PAIR, 1)).alias("source"),
        C.url_domain(F.regexp_extract(line, REDIRECT_PAIR, 1)).alias("target"),
    )
    return edges.filter((F.col("source") != "") & (F.col("target") != "")).distinct()


def hops_ahead(frontier: DataFrame, reached: DataFrame, far: int) -> int:
    """How many hops one join may add to the pairs of ``frontier``, which are ``far`` hops long; 0 if none go on.

    ``far`` at most. It takes fewer where the join would make more rows than there are pairs so far, as it does
    in a dense graph, but always one.
    """
    choices = sorted({far, *(2**i for i in range(far.bit_length()))})
    ends = frontier.groupBy(F.col("target").alias("mid")).agg(F.count("*").cast("double").alias("n"))
    onward = reached.groupBy(F.col("source").alias("mid")).agg(*(F.count_if(F.col("hops") <= c).alias(f"to_{c}") for c in choices))
    rows = ends.join(onward, "mid").agg(*(F.sum(F.col("n") * F.col(f"to_{c}")) for c in choices)).first()
    if not rows[0]:
        return 0
    most = max(rows[0], reached.count())
    return max(c for c, made in zip(choices, rows) if made <= most)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Every ``(source, target)`` pair joined by a path, with ``hops`` = fewest edges.

    The pairs known up to some number of hops are joined with each other: the longest ones, continued by
    shorter ones, give all pairs up to twice as far. So a path of n edges takes about log2(n) rounds, and the
    pairs so far are shuffled that often only. Each round writes its own new pairs to the shared folder; every
    ``MERGE_ROUNDS`` rounds the pairs so far become one frame.
    """
    far = 1
    reached = frontier = staged(edges.select("source", "target", F.lit(far).alias("hops")), "reached")
    for done in itertools.count(1):
        ahead = hops_ahead(frontier, reached, far)
        if not ahead:
            return reached
        onward = reached.filter(F.col("hops") <= ahead).select(F.col("source").alias("mid"), "target", "hops")
        # Stored pairs look small because names repeat, so Spark would broadcast too many of them.
        step = frontier.select("source", F.col("target").alias("mid")).join(onward.hint("merge"), "mid")
        nearest = step.groupBy("source", "target").agg((F.min("hops") + far).alias("hops"))
        new = staged(nearest.join(reached.hint("merge"), ["source", "target"], "left_anti"), "reached")
        far += ahead
        reached, frontier = reached.unionByName(new), new.filter(F.col("hops") == far)
        if done % MERGE_ROUNDS == 0:
            reached = staged(reached, "reached")


def redirect_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Every domain each domain eventually redirects its visitors to, with the fewest hops."""
    return transitive_closure(redirect_edges(T.proxy_lines(spark, tables), P.DEFAULT_EXCLUDE_TOKEN))


# ---------------------------------------------------------------------------
# Outliers


#: A domain is busy from one request in this many on, so there are no more busy domains than that.
BUSY_PART = 1000


def slow_outliers(requests: DataFrame, min_requests: int = 30, threshold: float = 3.0) -> DataFrame:
    """Rows of ``requests`` whose log request time lies more than ``threshold`` deviations above their domain's mean.

    The requests are checkpointed once. Per-domain statistics are one aggregate
    (partial on every task). Those of busy domains, at most ``BUSY_PART`` rows,
    are broadcast, so their requests stay where they are; only the other
    requests are shuffled to their domain's statistics.
    """
    checkpoint_root(requests.sparkSession)
    req = requests.filter(F.col("req_time") > 0).select("log_file", "line_no", "domain", "req_time", F.ln("req_time").alias("lt"))
    req = req.checkpoint(eager=True)
    stats = req.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lt").alias("m"), F.stddev_pop("lt").alias("s")
    ).checkpoint(eager=True)
    is_busy = F.col("n") >= max(req.count() / BUSY_PART, 1)
    busy = F.broadcast(stats.filter(is_busy))
    others = req.join(busy.select("domain"), "domain", "left_anti").join(stats.filter(~is_busy), "domain")
    z = (F.col("lt") - F.col("m")) / F.col("s")
    return (
        req.join(busy, "domain")
        .unionByName(others)
        .filter((F.col("n") >= min_requests) & (F.col("s") > 0))
        .select("log_file", "line_no", "domain", "req_time", z.alias("z"))
        .filter(F.col("z") > threshold)
    )


def slow_request_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of the log that took far longer than their domain's usually do."""
    keys = {"log_file": F.col("log_file"), "line_no": F.col("line_no")}
    return slow_outliers(keyed_requests(T.proxy_lines(spark, tables).select("log_file", "line_no", "line"), keys, P.DEFAULT_EXCLUDE_TOKEN))


# Reference SQL (DuckDB).

_KEPT = "NOT contains(line, 'velmora')"

REDIRECT_CLOSURE_SQL = f"""
    WITH RECURSIVE e AS (
        SELECT DISTINCT regexp_extract(regexp_extract(line, '{URL_PAIR}', 1), '{P.URL_DOMAIN}', 1) AS source,
               regexp_extract(regexp_extract(line, '{REDIRECT_PAIR}', 1), '{P.URL_DOMAIN}', 1) AS target
        FROM proxy_lines
        WHERE {_KEPT} AND regexp_matches(line, '{URL_PAIR}') AND regexp_matches(line, '{REDIRECT_PAIR}')),
    g AS (SELECT * FROM e WHERE source <> '' AND target <> ''),
    walk(source, target, hops) AS (
        SELECT source, target, 1 FROM g
        UNION
        SELECT w.source, g.target, w.hops + 1 FROM walk w JOIN g ON w.target = g.source
        WHERE w.hops < (SELECT count(*) FROM g))
    SELECT source, target, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY source, target
"""

SLOW_REQUEST_OUTLIERS_SQL = f"""
    WITH r AS (SELECT log_file, line_no, domain, req_time, ln(req_time) AS lt
               FROM ({Q.strict_requests('proxy_lines', _KEPT)}) x WHERE req_time > 0),
    s AS (SELECT domain, count(*) AS n, avg(lt) AS m, stddev_pop(lt) AS sd FROM r GROUP BY domain)
    SELECT log_file, line_no, r.domain, req_time, (lt - m) / sd AS z
    FROM r JOIN s ON r.domain = s.domain WHERE n >= 30 AND sd > 0 AND (lt - m) / sd > 3
"""

APPROX_DISTINCT_CLIENTS_SQL = f"""
    SELECT domain, count(*) AS visits, CAST(count(DISTINCT client) AS BIGINT) AS est_clients
    FROM (SELECT *, CASE WHEN regexp_matches(line, ' srcip="([^"]*)"')
                         THEN regexp_extract(line, ' srcip="([^"]*)"', 1) END AS client
          FROM ({Q.strict_requests('proxy_lines', _KEPT)}) x) r
    WHERE client IS NOT NULL GROUP BY domain
"""

APPROX_DISTINCT_DOMAINS_BY_DAY_SQL = f"""
    SELECT day, count(*) AS visits, CAST(count(DISTINCT domain) AS BIGINT) AS est_domains
    FROM (SELECT *, CAST(try_strptime(substr(line, 1, 19), '%Y:%m:%d-%H:%M:%S') AS DATE) AS day
          FROM ({Q.strict_requests('proxy_lines', _KEPT)}) x) r
    WHERE day IS NOT NULL GROUP BY day
"""
