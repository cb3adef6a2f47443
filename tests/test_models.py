"""Learned views: held-out accuracy, exact trends on built series, one cluster per domain."""

import datetime
import os

from pyspark.sql import functions as F

from proxylens.plans import models


def test_category_classifier_held_out_accuracy(spark, sf001):
    scored = models.category_classifier(spark, sf001)
    acc = scored.agg(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]
    assert scored.count() > 100
    assert acc > 0.8


def test_forecast_follows_a_linear_trend(spark):
    days = [datetime.date(2024, 1, d) for d in range(1, 8)]
    daily = spark.createDataFrame([("a", d, 10 + 5 * i) for i, d in enumerate(days)] + [("b", days[0], 4)], "domain string, day date, visits long")
    totals = spark.createDataFrame([], "domain string, avg_bytes double, avg_req_time double, visits long, first_seen date, last_seen date")
    got = {r.domain: (r.forecast_day, round(r.forecast_visits, 6), r.history_days) for r in models.forecast_next_day(daily, totals).collect()}
    assert got == {"a": (datetime.date(2024, 1, 8), 45.0, 7), "b": (datetime.date(2024, 1, 8), 0.0, 7)}


def test_forecast_fills_missing_days_with_zero(spark):
    daily = spark.createDataFrame([("a", datetime.date(2024, 1, 1), 10), ("a", datetime.date(2024, 1, 3), 10)], "domain string, day date, visits long")
    totals = spark.createDataFrame([], "domain string, avg_bytes double, avg_req_time double, visits long, first_seen date, last_seen date")
    r = models.forecast_next_day(daily, totals).first()
    assert r.history_days == 3 and abs(r.forecast_visits - 20.0 / 3) < 1e-9


def test_clusters_cover_every_domain(spark, sf001):
    out = models.domain_clusters(spark, sf001, k=4)
    totals = spark.read.parquet(os.path.join(sf001, "domain_totals.parquet"))
    assert out.count() == totals.count()
    assert out.select("cluster").distinct().count() == 4
