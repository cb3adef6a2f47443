"""One key that holds most rows is spread over tasks, also without adaptive execution or automatic broadcasts."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from proxylens.operators import ranking
from proxylens.plans import estimates

PLAIN = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def plain(spark):
    before = {key: spark.conf.get(key) for key in PLAIN}
    for key, value in PLAIN.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def largest_part(df):
    """Share of the rows of ``df`` that its largest partition holds."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    return max(sizes) / sum(sizes)


def test_groups_of_equal_visits(plain):
    visits = {f"d{i:05d}": 1 if i % 20 else 1 + i % 7 for i in range(4000)}
    summary = plain.createDataFrame([(d, 1.0, 1.0, v) for d, v in visits.items()], "domain string, avg_bytes double, avg_req_time double, visits bigint")
    found = ranking.group_by_visits(summary)
    groups = {v: sorted(d for d in visits if visits[d] == v) for v in set(visits.values())}
    want = {(d, v, i + 1, len(ds)) for v, ds in groups.items() for i, d in enumerate(ds)}
    assert {tuple(r) for r in found.collect()} == want
    assert largest_part(found) < 0.6


def test_slow_requests_of_a_busy_domain(plain):
    times = [("busy" if i % 10 else f"d{i % 3}", 900.0 if i % 97 == 0 else 1.0 + i % 5) for i in range(6000)]
    times += [(f"single{i}", 5.0) for i in range(2000)]
    rows = [("f", i, d, t) for i, (d, t) in enumerate(times)]
    found = estimates.slow_outliers(plain.createDataFrame(rows, "log_file string, line_no bigint, domain string, req_time double"))
    logs = {}
    for domain, time in times:
        logs.setdefault(domain, []).append(math.log(time))
    usual = {d: (statistics.fmean(x), statistics.pstdev(x)) for d, x in logs.items() if len(x) >= 30}
    want = {i for i, (d, t) in enumerate(times) if d in usual and (math.log(t) - usual[d][0]) / usual[d][1] > 3}
    assert want and {r["line_no"] for r in found.collect()} == want
    assert largest_part(found) < 0.5
