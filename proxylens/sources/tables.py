"""The stored tables: raw proxy lines, saved summary text and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROXY_LINES = "proxy_lines"
SAVED_SUMMARIES = "saved_summaries"
DOMAIN_TOTALS = "domain_totals"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def proxy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``log_file, line_no, received_at, line``: raw log lines as they landed."""
    return read_table(spark, folder, PROXY_LINES)


def saved_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, line``: summary text lines saved by earlier runs."""
    return read_table(spark, folder, SAVED_SUMMARIES)


def domain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``domain, avg_bytes, avg_req_time, visits, first_seen, last_seen``: running totals."""
    return read_table(spark, folder, DOMAIN_TOTALS)
