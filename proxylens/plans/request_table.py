"""Loading raw log lines into a typed request table that is partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.functions import sql_text as Q
from proxylens.sources import tables as T
from proxylens.workspace import fresh_path, path_exists, staged

LINE_KEY = ["log_file", "line_no"]
REQUESTS_SCHEMA = (
    "log_file STRING, line_no BIGINT, day DATE, event_time TIMESTAMP_NTZ, gateway STRING, client_ip STRING, user_name STRING, "
    "method STRING, status INT, url STRING, size_bytes DOUBLE, req_time DOUBLE, categories ARRAY<INT>"
)
REJECTS_SCHEMA = "log_file STRING, line_no BIGINT, line STRING"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Each line with its request's fields; ``event_time`` is null unless the line is a request.

    A request has a full header with a real date and time, and ``url``, ``size`` and ``fullreqtime`` pairs. The last
    pair of a key counts. Empty and absent values, and numbers that don't parse, are null.
    """
    line = F.col("line")
    header = F.split(F.regexp_extract(line, P.HEADER, 0), " ")
    text = lambda key: F.nullif(C.last_field_value(line, key), F.lit(""))
    whole = F.lit(True)
    for key in ("url", "size", "fullreqtime"):
        whole = whole & C.last_field_value(line, key).isNotNull()
    time = C.header_time_from(F.try_element_at(header, F.lit(1)))
    numbers = F.transform(F.split(F.coalesce(text("category"), F.lit("")), ","), lambda c: c.try_cast("int"))
    return lines.select(
        *LINE_KEY,
        "line",
        F.when(whole, time).alias("event_time"),
        F.try_element_at(header, F.lit(2)).alias("gateway"),
        text("srcip").alias("client_ip"),
        text("user").alias("user_name"),
        text("method").alias("method"),
        text("statuscode").try_cast("int").alias("status"),
        text("url").alias("url"),
        text("size").try_cast("double").alias("size_bytes"),
        text("fullreqtime").try_cast("double").alias("req_time"),
        F.filter(numbers, lambda c: c.isNotNull()).alias("categories"),
    )


def _add_new(rows: DataFrame, folder: str, schema: str, by_day: bool) -> None:
    """Appends the ``rows`` whose file line ``folder`` doesn't hold yet, each file line once."""
    spark = rows.sparkSession
    if path_exists(spark, folder):
        stored = spark.read.schema(schema).parquet(folder)
        if by_day:  # only the days of these rows are read
            first, last = rows.agg(F.min("day"), F.max("day")).first()
            stored = stored.filter(F.col("day").between(F.lit(first), F.lit(last)))
        rows = rows.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")
    once = rows.dropDuplicates(LINE_KEY)
    if by_day:
        # Files of one day each, of even size: a busy day is split over tasks, quiet ones share theirs.
        once.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(folder)
    else:
        once.write.mode("append").parquet(folder)


def store_requests(lines: DataFrame, requests: str, rejects: str) -> None:
    """Adds ``lines`` (``log_file, line_no, line``) to the table ``requests``, by day, and unusable ones to ``rejects``.

    A file line that either table holds already is not added again. So a log can be loaded again after it was
    delivered twice, or after a run that stopped half-way, and no row is stored twice or missing. One job at a time
    may write to a table.
    """
    parsed = staged(typed_lines(lines), "parsed-lines")
    good = F.col("event_time").isNotNull()
    names = [field.split()[0] for field in REQUESTS_SCHEMA.split(", ")]
    _add_new(parsed.filter(good).withColumn("day", F.to_date("event_time")).select(*names), requests, REQUESTS_SCHEMA, by_day=True)
    _add_new(parsed.filter(~good).select(*LINE_KEY, "line"), rejects, REJECTS_SCHEMA, by_day=False)


def request_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the whole raw log into a new request table and returns the table."""
    requests, rejects = fresh_path(spark, "requests"), fresh_path(spark, "rejects")
    store_requests(T.proxy_lines(spark, tables), requests, rejects)
    names = [field.split()[0] for field in REQUESTS_SCHEMA.split(", ")]
    return spark.read.schema(REQUESTS_SCHEMA).parquet(requests).select(*names)


# Reference SQL (DuckDB).

REQUEST_TABLE_JOB_SQL = f"""
    WITH r AS (SELECT *, try_strptime(substr(line, 1, 19), '%Y:%m:%d-%H:%M:%S') AS event_time
               FROM (SELECT DISTINCT log_file, line_no, line FROM proxy_lines) d WHERE regexp_matches(line, '{P.HEADER}'))
    SELECT log_file, line_no, CAST(event_time AS DATE) AS day, event_time, string_split(line, ' ')[2] AS gateway,
           nullif({Q.last_field('srcip')}, '') AS client_ip, nullif({Q.last_field('user')}, '') AS user_name, nullif({Q.last_field('method')}, '') AS method,
           TRY_CAST({Q.last_field('statuscode')} AS INTEGER) AS status, nullif({Q.last_field('url')}, '') AS url,
           TRY_CAST({Q.last_field('size')} AS DOUBLE) AS size_bytes, TRY_CAST({Q.last_field('fullreqtime')} AS DOUBLE) AS req_time,
           list_filter(list_transform(string_split(coalesce({Q.last_field('category')}, ''), ','), lambda x: TRY_CAST(x AS INTEGER)),
                       lambda x: x IS NOT NULL) AS categories
    FROM r WHERE event_time IS NOT NULL AND {Q.last_field('url')} IS NOT NULL AND {Q.last_field('size')} IS NOT NULL AND {Q.last_field('fullreqtime')} IS NOT NULL
"""
