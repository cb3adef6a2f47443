"""Header hours in any session zone, and redirect chains of any length."""

from proxylens.plans import breakdowns, estimates


def test_hours_survive_a_clock_change(spark, scratch):
    line = '2024:03:10-{}:30:00 gw httpproxy[1]: size="1" url="http://a.example/" fullreqtime="1"'
    rows = [("f", i, line.format(h)) for i, h in enumerate(("01", "02", "03"))]
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(f"{scratch}/proxy_lines.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = [r["hour"].hour for r in breakdowns.hourly_domain_summary(spark, scratch).orderBy("hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [1, 2, 3]


def test_long_redirect_chain_is_complete(spark):
    n = estimates.MERGE_ROUNDS + 4
    edges = spark.createDataFrame([(f"d{i:02d}", f"d{i + 1:02d}") for i in range(n)], "source string, target string")
    got = {(r["source"], r["target"]): r["hops"] for r in estimates.transitive_closure(edges).collect()}
    assert got == {(f"d{i:02d}", f"d{j:02d}"): j - i for i in range(n + 1) for j in range(i + 1, n + 1)}


def test_rounds_grow_with_the_logarithm_of_the_longest_chain(spark):
    tracker, jobs = spark.sparkContext.statusTracker(), {}
    for n in (5, 33):
        edges = spark.createDataFrame([(f"d{i:02d}", f"d{i + 1:02d}") for i in range(n)], "source string, target string")
        spark.sparkContext.setJobGroup(f"chain-{n}", "redirect chain")
        try:
            assert estimates.transitive_closure(edges).count() == n * (n + 1) // 2
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs[n] = len(tracker.getJobIdsForGroup(f"chain-{n}"))
    assert 0 < jobs[33] < 3 * jobs[5]


def test_fewest_hops_in_a_graph_with_cycles_and_short_cuts(spark):
    edges = {(i, (i + 1) % 23) for i in range(23)} | {(i, (7 * i + 3) % 23) for i in range(0, 23, 4)} | {(30, i) for i in range(9)}
    want = {}
    for start in {a for a, _ in edges}:
        ends, hops = {start}, 0
        while ends:
            hops += 1
            ends = {b for a, b in edges if a in ends and (start, b) not in want}
            want |= {(start, b): hops for b in ends}
    frame = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "source string, target string")
    got = [(int(r["source"]), int(r["target"]), r["hops"]) for r in estimates.transitive_closure(frame).collect()]
    assert sorted(got) == sorted((a, b, hops) for (a, b), hops in want.items())
