"""Queries without one fixed answer, checked against brute force over the stored tables."""

import os
import re

import duckdb

from oracle import duck
from proxylens.functions import sql_text as Q
from proxylens.plans import estimates, jobs, lines, reports, summaries


def test_lenient_report_is_a_valid_top_ten(spark, sf001):
    got = reports.top_sites_report_lenient(spark, sf001).collect()
    _, full = duck(sf001, summaries.SUMMARIZE_DOMAINS_LENIENT_SQL)
    by_domain = {r[0]: r for r in full}
    visits = sorted((r[3] for r in full), reverse=True)
    assert [r.visits for r in got] == visits[:10]
    for r in got:
        d, avg_bytes, avg_time, v = by_domain[r.domain]
        assert r.visits == v and abs(r.avg_req_time - avg_time) < 1e-6
        assert r.avg_size.endswith("KB")


def test_ranking_job_positions_and_files(spark, sf001):
    ranked = jobs.ranking_job(spark, sf001).orderBy("position").collect()
    _, saved = duck(sf001, f"SELECT domain, avg_bytes, avg_req_time, visits FROM ({Q.summary_lines()}) s")
    assert [r.position for r in ranked] == list(range(1, len(saved) + 1))
    keys = [(-r.visits, r.domain.encode()) for r in ranked]
    assert keys == sorted(keys)
    assert sorted((r.domain, r.avg_bytes, r.avg_req_time, r.visits) for r in ranked) == sorted(saved)


def test_ranking_shards_cover_the_ranking(spark, sf001):
    rows = summaries.ranking_shards(spark, sf001).collect()
    assert sorted({r.shard for r in rows}) == list(range(10))
    ordered = sorted(rows, key=lambda r: (r.shard, r.place))
    keys = [(-r.visits, r.domain.encode()) for r in ordered]
    assert keys == sorted(keys)
    _, totals = duck(sf001, "SELECT domain FROM domain_totals")
    assert len(rows) == len(totals)


def test_approx_top_sites_within_bounds(spark, sf001):
    got = estimates.approx_top_sites(spark, sf001).collect()
    _, exact = duck(
        sf001,
        f"""SELECT {Q.rankable('domain')} AS d, count(*) AS v
            FROM ({Q.strict_requests('proxy_lines', "NOT contains(line, 'velmora')")}) r
            WHERE {Q.rankable('domain')} IS NOT NULL GROUP BY 1""",
    )
    true = dict(exact)
    n = sum(true.values())
    for r in got:
        assert abs(r.est_visits - true[r.domain]) <= 0.001 * n
    tenth = sorted(true.values(), reverse=True)[9]
    must = {d for d, v in true.items() if v > tenth + 0.002 * n}
    assert must <= {r.domain for r in got}
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.domain: r for r in estimates.approx_req_time_quantiles(spark, sf001).collect()}
    kept_requests = Q.strict_requests("proxy_lines", "NOT contains(line, 'velmora')")
    _, rows = duck(sf001, f"SELECT domain, req_time FROM ({kept_requests}) r")
    times = {}
    for d, t in rows:
        times.setdefault(d, []).append(t)
    assert set(got) == set(times)
    for d, ts in times.items():
        ts.sort()
        n = len(ts)
        assert got[d].visits == n
        for q, value in ((0.5, got[d].p50), (0.95, got[d].p95)):
            lo = sum(1 for t in ts if t < value)
            hi = sum(1 for t in ts if t <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


HEADER = re.compile(r"^(\d{4}):(\d{2}):(\d{2})-(\d{2}):(\d{2}):(\d{2}) ([^ \[]+) ([^ \[]+)\[(\d+)\]: ")
PAIR = re.compile(r'\s([A-Za-z0-9_-]+)="([^"]*)"')


def brute_parse(line):
    import datetime

    m = HEADER.match(line)
    if not m:
        return None
    try:
        t = datetime.datetime(*[int(x) for x in m.groups()[:6]])
    except ValueError:
        return None
    fields = {}
    for k, v in PAIR.findall(line[m.end() - 1 :]):
        fields[k] = v
    return (t, m.group(7), m.group(8), int(m.group(9)), fields)


def test_parse_full_requests_matches_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {(r.log_file, r.line_no): (r.event_time, r.gateway, r.process, r.pid, dict(r.fields)) for r in lines.parse_full_requests(spark, tables).collect()}
    con = duckdb.connect()
    raw = con.sql(f"SELECT DISTINCT log_file, line_no, line FROM read_parquet('{tables}/proxy_lines.parquet')").fetchall()
    want = {}
    for f, n, line in raw:
        parsed = brute_parse(line)
        if parsed is not None:
            want[(f, n)] = parsed
    assert got == want
