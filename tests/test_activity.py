"""Sessions, open requests, first contacts, pseudonyms, the request table and rankings against plain Python."""

import datetime
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from proxylens.operators import filters
from proxylens.plans import activity, audits, jobs, request_table
from test_hot_keys import largest_part, plain

DAY = datetime.datetime(2024, 1, 1)
LINES = "log_file string, line_no bigint, line string"


def line(at, domain="a.example", user="ann", gateway="gw-1", time=5, more=""):
    """A made-up log line."""
    return f'{at:%Y:%m:%d-%H:%M:%S} {gateway} httpproxy[1]: user="{user}" {more}srcip="10.0.0.{len(user)}" size="10" url="http://{domain}/" fullreqtime="{time}"'


def log(spark, lines):
    return spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], LINES)


def test_a_session_ends_after_more_than_half_an_hour(spark):
    minutes = [0, 30, 60, 60, 91, 200]
    lines = [line(DAY + datetime.timedelta(minutes=m), f"d{m % 4}.example") for m in minutes]
    lines += [line(DAY + datetime.timedelta(seconds=x), user="bo") for x in (0, 1800, 3601)]
    lines += [line(DAY, user=""), line(DAY, user="velmora"), "not a request", line(DAY).replace("2024:01:01", "2024:13:01")]
    rows = log(spark, lines)
    got = activity.browsing_sessions(rows.union(rows), "velmora").orderBy("user_name", "session_start").collect()
    found = [(r["user_name"], (r["session_start"] - DAY).seconds, (r["session_end"] - DAY).seconds, r["requests"], r["total_bytes"], r["domains"]) for r in got]
    assert found == [("ann", 0, 3600, 4, 40.0, 2), ("ann", 5460, 5460, 1, 10.0, 1), ("ann", 12000, 12000, 1, 10.0, 1), ("bo", 0, 1800, 2, 20.0, 1), ("bo", 3601, 3601, 1, 10.0, 1)]


def test_a_busy_gateway_is_spread_and_its_peak_found(plain):
    dice = random.Random(1)
    spans = [("busy" if i % 10 else "quiet", dice.randrange(10**6), dice.randrange(1, 3000)) for i in range(5000)]
    rows = [(g, start, start + took) for g, start, took in spans]
    got = {r["gateway"]: r for r in activity.most_open(plain.createDataFrame(rows, "gateway string, start bigint, end bigint")).collect()}
    for gateway in ("busy", "quiet"):
        own = [(s, e) for g, s, e in rows if g == gateway]
        open_at = {at: sum(s <= at < e for s, e in own) for at in sorted({s for s, _ in own})}
        peak = max(open_at.values())
        first = min(at for at, n in open_at.items() if n == peak)
        micros = (got[gateway]["peak_start"] - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
        assert (got[gateway]["requests"], got[gateway]["peak"], micros) == (len(own), peak, first)


def test_requests_that_touch_do_not_overlap(spark):
    at = DAY + datetime.timedelta(hours=1)
    later = at + datetime.timedelta(seconds=1)
    lines = [line(at, time=10**6), line(later, time=10**6), line(later, time=0), line(later, time=10**15 + 1), line(later, time="x"), ""]
    got = activity.most_open(activity.open_requests(log(spark, lines))).collect()
    assert [tuple(r) for r in got] == [("gw-1", 2, 1, at - datetime.timedelta(seconds=1))]


def test_pseudonyms_replace_values_and_nothing_else(spark):
    name = lambda value: hashlib.sha256(("s" + value).encode()).hexdigest()
    texts = {
        'a user="ann" b\tsrcip="ann"  c="user="': f'a user="{name("ann")}" b\tsrcip="{name("ann")}"  c="user="',
        ' user="" srcip="Ann': f' user="" srcip="{name("Ann")}',
        'xuser="ann" authuser="b"': 'xuser="ann" authuser="b"',
        ' user="é"': f' user="{name("é")}"',
        "": "",
    }
    got = filters.pseudonymise(spark.createDataFrame([(t,) for t in [*texts, None]], "line string"), "s").collect()
    assert [r["line"] for r in got] == [*texts.values(), None]


def test_a_log_loaded_again_adds_only_what_is_missing(spark, scratch):
    lines = [line(DAY + datetime.timedelta(hours=9 * i), more='category="7,x,3" ') for i in range(6)] + ["junk", line(DAY).replace("size=", "sise=")]
    rows = log(spark, lines)
    requests, rejects = os.path.join(scratch, "requests"), os.path.join(scratch, "rejects")
    request_table.store_requests(rows.filter("line_no % 2 = 0").union(rows.filter("line_no = 0")), requests, rejects)
    for _ in range(2):
        request_table.store_requests(rows, requests, rejects)
        stored = spark.read.parquet(requests)
        assert sorted((r["line_no"], str(r["day"]), r["categories"]) for r in stored.collect()) == [(i, f"2024-01-0{1 + 9 * i // 24}", [7, 3]) for i in range(6)]
        assert sorted(r["line_no"] for r in spark.read.parquet(rejects).collect()) == [6, 7]
    assert sorted(n for n in os.listdir(requests) if n.startswith("day=")) == ["day=2024-01-01", "day=2024-01-02"]


def test_ranks_of_a_day_with_most_domains(plain):
    first, second = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)
    rows = [(first, f"d{i:04d}", 1 + i % 3) for i in range(3000)] + [(second, f"d{i:04d}", i) for i in range(50)]
    got = audits.rank_changes(plain.createDataFrame(rows, "day date, domain string, visits bigint"))
    ranks = {}
    for day in (first, second):
        for rank, (_, domain, _) in enumerate(sorted((r for r in rows if r[0] == day), key=lambda r: (-r[2], r[1])), 1):
            ranks[day, domain] = rank
    for r in got.collect():
        before = ranks.get((first, r["domain"])) if r["day"] == second else None
        assert (r["rank"], r["previous_rank"], r["change"]) == (ranks[r["day"], r["domain"]], before, before and before - r["rank"])
    assert got.count() == len(rows) and largest_part(got) < 0.5


def test_ranking_job_writes_ordered_files(spark, scratch):
    lines = [line(DAY, f"d{i % 7}.example") for i in range(40)] + [line(DAY, "velmora.example"), line(DAY, "a|b")]
    folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "ranking")
    log(spark, lines).select(F.regexp_replace("line", " size=", "  size=")).write.text(folder)
    got = jobs.run_ranking_job(spark, folder, out, "velmora", shards=3).orderBy("position").collect()
    assert [(r["position"], r["domain"], r["visits"]) for r in got] == [(i + 1, f"d{i}.example", 6 if i < 5 else 5) for i in range(7)]
    texts = [open(os.path.join(out, name)).read().splitlines() for name in sorted(os.listdir(out)) if name.startswith("part-")]
    assert [text for part in texts for text in part] == [f"{r['domain']}||10.0||5.0||{r['visits']}" for r in got]
    with pytest.raises(FileExistsError):
        jobs.run_ranking_job(spark, folder, out, "velmora")
    log(spark, [line(DAY).replace('size="10"', 'size="ten"')]).select("line").write.text(folder + "-bad")
    with pytest.raises(Exception, match="non-numeric size"):
        jobs.run_ranking_job(spark, folder + "-bad", out + "-bad", "velmora")
