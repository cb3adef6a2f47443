"""Estimates stay within their stated error against brute-force counts on built rows."""

import random

from pyspark.sql import functions as F

from proxylens.operators import sketches


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 400)}" for _ in range(6000)] + ["warm"] * 700
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    counters = 50
    est = {r.key: r.est_count for r in sketches.heavy_hitters(df, "key", counters).collect()}
    true = {}
    for k in keys:
        true[k] = true.get(k, 0) + 1
    bound = len(keys) / (counters + 1)
    for k, v in true.items():
        e = est.get(k, 0)
        assert e <= v and v - e <= bound
    assert "hot" in est and "warm" in est


def test_distinct_estimate_exact_when_small(spark):
    rows = [(g, f"c{i % n}") for g, n in (("a", 1), ("b", 99), ("c", 250)) for i in range(600)] + [("a", "")]
    df = spark.createDataFrame(rows, "g string, c string")
    got = {r.g: r.n for r in df.groupBy("g").agg(sketches.distinct_estimate("c").alias("n")).collect()}
    assert got == {"a": 2, "b": 99, "c": 250}


def test_distinct_estimate_large(spark):
    df = spark.range(200000).select(F.col("id").cast("string").alias("c"))
    n = df.agg(sketches.distinct_estimate("c").alias("n")).first().n
    assert abs(n - 200000) / 200000 < 0.05


def test_quantiles_rank_error(spark):
    values = list(range(1, 10001))
    df = spark.createDataFrame([(float(v),) for v in values], "t double")
    q = df.agg(sketches.quantiles("t", [0.5, 0.95]).alias("q")).first().q
    assert abs(q[0] - 5000) <= 100 and abs(q[1] - 9500) <= 100
