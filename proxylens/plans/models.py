"""Learned views of the traffic: domain profiles, category prediction and visit forecasts.

All three train and score with Spark MLlib or plain aggregations, so the work
is partitioned like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.sources import summary_text as ST
from proxylens.sources import tables as T
from proxylens.workspace import checkpoint_root


def cluster_domains(summary: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assigns each domain summary to one of ``k`` traffic profiles.

    Features are the logarithms of mean size, mean request time and visits,
    standardised; k-means (MLlib, k-means|| start) groups them.
    """
    feats = summary.select(
        "domain",
        "avg_bytes",
        "avg_req_time",
        "visits",
        F.log1p(F.greatest(F.col("avg_bytes"), F.lit(0.0))).alias("f_bytes"),
        F.log1p(F.greatest(F.col("avg_req_time"), F.lit(0.0))).alias("f_time"),
        F.log1p(F.col("visits").cast("double")).alias("f_visits"),
    ).na.drop(subset=["f_bytes", "f_time", "f_visits"])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_bytes", "f_time", "f_visits"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "domain", F.col("cluster").cast("int"), "avg_bytes", "avg_req_time", "visits"
    )


def domain_clusters(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Stored domains grouped into ``k`` traffic profiles by size, request time and visits."""
    return cluster_domains(T.domain_totals(spark, tables).select("domain", "avg_bytes", "avg_req_time", "visits"), k)


# ---------------------------------------------------------------------------
# Category prediction

PATH_OF_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/[^?#]*)?"


def labelled_requests(lines: DataFrame, token: str) -> DataFrame:
    """Strict requests with ``text`` (domain and path words) and ``category`` (first logged id)."""
    kept = filters.exclude_containing(lines, token)
    staged = kept.select(
        "log_file", "line_no", C.field_value("line", "category").alias("categories"), "line"
    )
    req = X.extract_requests(staged, keep=["log_file", "line_no", "categories"], domain=True)
    path = F.regexp_extract("url", PATH_OF_URL, 1)
    return req.select(
        "log_file",
        "line_no",
        "domain",
        F.concat_ws(" ", F.lower("domain"), F.lower(path)).alias("text"),
        F.substring_index("categories", ",", 1).alias("category"),
    ).filter((F.col("category").rlike(r"^\d+$")) & (F.col("domain") != ""))


def fold_of(folds: int = 2):
    """Fold of a request, from a hash of its source line (copies of a line share a fold)."""
    return F.pmod(F.xxhash64("log_file", "line_no"), F.lit(folds))


def train_category_model(train: DataFrame, features: int = 1 << 14):
    """Multinomial naive Bayes over hashed domain and path words (one pass over the data)."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-z0-9]+"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=features),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
        ]
    )
    return pipeline.fit(train)


def predict_categories(model, rows: DataFrame) -> DataFrame:
    """Predicted category for each row, next to the logged one."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "log_file",
        "line_no",
        "domain",
        "category",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_category"),
    )


def cross_fitted_categories(rows: DataFrame, folds: int = 2) -> DataFrame:
    """Every labelled request with a category predicted by a model that never saw it.

    The requests are split into ``folds`` by a hash of their source line; each
    fold is scored by a model trained on the other folds, so all rows get an
    out-of-sample prediction and the share of agreeing rows is a held-out
    accuracy.
    """
    scored = None
    for k in range(folds):
        part = predict_categories(train_category_model(rows.filter(fold_of(folds) != k)), rows.filter(fold_of(folds) == k))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def category_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled request with its logged and its predicted web category (cross-fitted)."""
    checkpoint_root(spark)
    # Each fold is read twice (training, scoring): the small labelled rows are
    # checkpointed so the log is parsed once.
    rows = labelled_requests(T.proxy_lines(spark, tables).select("log_file", "line_no", "line"), P.DEFAULT_EXCLUDE_TOKEN).checkpoint(eager=True)
    return cross_fitted_categories(rows)


# ---------------------------------------------------------------------------
# Visit forecasts

SUMMARY_DAY = r"summaries/(\d{4}-\d{2}-\d{2})/"


def daily_visits(saved: DataFrame) -> DataFrame:
    """Visits per domain and summarised day from saved summary text."""
    parsed = ST.parse_summary_lines(saved, keep=["file_path"])
    day = F.try_to_date(F.regexp_extract("file_path", SUMMARY_DAY, 1), "yyyy-MM-dd")
    return parsed.withColumn("day", day).filter(F.col("day").isNotNull()).groupBy("domain", "day").agg(
        F.sum("visits").alias("visits")
    )


def forecast_next_day(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Next-day visits per domain from a least-squares trend over its daily visits.

    The fit is closed-form from per-domain sums (one aggregation, no group is
    gathered). All domains are forecast for the same day, the one after the
    last summarised day; from a domain's first day on, days without a summary
    count as zero visits. With a single day the forecast is that day's visits; the stored totals give the long-run daily mean, which is
    blended in when the history is short. Forecasts are never negative.
    """
    d = daily.withColumn("x", F.datediff("day", F.lit("1970-01-01")).cast("double"))
    last_day = d.agg(F.max("x")).first()[0]
    stats = d.groupBy("domain").agg(
        F.min("x").alias("x0"),
        F.lit(last_day).cast("double").alias("x1"),
        F.sum("visits").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("visits")).alias("sxy"),
    )
    # Over the days x0..x1 (missing days are zeros): n, sum x and sum x^2 in closed form.
    n = F.col("x1") - F.col("x0") + 1
    sx = n * (F.col("x0") + F.col("x1")) / 2
    sxx = (F.col("x1") * (F.col("x1") + 1) * (2 * F.col("x1") + 1) - (F.col("x0") - 1) * F.col("x0") * (2 * F.col("x0") - 1)) / 6
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    trend = intercept + slope * (F.col("x1") + 1)
    t = totals.select(
        "domain",
        (F.col("visits") / (F.datediff("last_seen", "first_seen") + 1)).alias("long_run"),
    )
    j = stats.join(t, "domain", "left")
    weight = F.least(n / 7.0, F.lit(1.0))
    blended = F.when(F.col("long_run").isNull(), trend).otherwise(weight * trend + (1 - weight) * F.col("long_run"))
    return j.select(
        "domain",
        F.date_add(F.lit("1970-01-01").cast("date"), (F.col("x1") + 1).cast("int")).alias("forecast_day"),
        F.greatest(blended, F.lit(0.0)).alias("forecast_visits"),
        n.cast("int").alias("history_days"),
    )


def visits_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast of next-day visits per domain from the saved daily summaries and stored totals."""
    return forecast_next_day(daily_visits(T.saved_summaries(spark, tables)), T.domain_totals(spark, tables))
