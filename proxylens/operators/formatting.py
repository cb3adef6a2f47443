"""Report rendering: sizes in units, printed report lines and the SQL formatter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C


def with_scaled_size(
    summary: DataFrame, scale: str | Column | None = "", out_col: str = "avg_size", size_col: str = "avg_bytes"
) -> DataFrame:
    """Adds the mean size in a unit with the strict suffixes ``b``, ``Kb``, ``Mb``, ``Gb``."""
    return summary.withColumn(out_col, C.scaled_size(size_col, scale, upper=False))


def with_scaled_size_upper(
    summary: DataFrame, scale: str | Column | None, out_col: str = "avg_size", size_col: str = "avg_bytes"
) -> DataFrame:
    """Adds the mean size with upper-case units ``B``, ``KB``, ``MB``, ``GB``; a null scale gives null."""
    return summary.withColumn(out_col, C.scaled_size(size_col, scale, upper=True))


def report_lines(report: DataFrame) -> DataFrame:
    """Strict report rows as numbered printed lines: ``rank`` and ``domain, size, time, visits``."""
    line = F.concat_ws(
        ", ",
        F.col("domain"),
        F.col("avg_size"),
        C.double_text("avg_req_time"),
        F.col("visits").cast("string"),
    )
    return report.select("rank", line.alias("line"))


SCALED_SIZE_FUNCTION = "scaled_size"


def register_scaled_size(spark: SparkSession, name: str = SCALED_SIZE_FUNCTION) -> None:
    """Registers ``name(size DOUBLE, scale STRING) RETURNS STRING`` for SQL users.

    A SQL function body is inlined into the calling plan, so it stays inside
    code generation like any built-in expression. ``K``, ``M`` and ``G``
    divide by 1024, 1024^2 and 1024^3 and append ``KB``, ``MB`` and ``GB``;
    other scales keep bytes and append ``B``; a null size or scale gives null.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(size DOUBLE, scale STRING)
        RETURNS STRING
        RETURN CASE WHEN scale IS NULL OR size IS NULL THEN NULL
               ELSE upper(concat(
                   CAST(size / CASE scale WHEN 'K' THEN 1024.0D WHEN 'M' THEN 1048576.0D
                                          WHEN 'G' THEN 1073741824.0D ELSE 1.0D END AS STRING),
                   CASE scale WHEN 'K' THEN 'Kb' WHEN 'M' THEN 'Mb' WHEN 'G' THEN 'Gb' ELSE 'b' END))
               END
        """
    )
