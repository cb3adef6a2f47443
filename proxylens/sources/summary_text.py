"""Summary text: ``domain||mean_bytes||mean_req_time||visits`` lines.

Writers join the four fields with two pipes, with no header or quoting.
Readers treat any run of pipes as one separator and ignore leading and
trailing pipes, so a line is kept only when it gives exactly four pieces: the
empty domain (three pieces) and a domain holding a pipe (five or more) are
lost on the way back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylens.functions import columns as C

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def checked_long(text: Column, what: str) -> Column:
    """A whole number from text; anything else fails the job."""
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"non-integer {what}: "), text)))


def parse_summary_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed summaries from summary text; lines without exactly four pieces are dropped.

    Exponent forms such as ``1.0E7`` read as numbers; a non-numeric piece in a
    kept line fails the job.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    pieces = C.pipe_pieces(line_col)
    staged = lines.select(*keep, pieces.alias("__pieces")).filter(F.size("__pieces") == 4)
    p = F.col("__pieces")
    return staged.select(
        *keep,
        p[0].alias("domain"),
        C.checked_double(p[1], "mean bytes").alias("avg_bytes"),
        C.checked_double(p[2], "mean request time").alias("avg_req_time"),
        checked_long(p[3], "visits").alias("visits"),
    )


def summary_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines a summary reader would drop, with their piece count and a reason.

    ``empty`` for no piece, ``no_domain`` for three, ``pipe_in_domain`` for
    five or more, ``malformed`` otherwise.
    """
    staged = lines.select(*lines.columns, F.size(C.pipe_pieces(line_col)).cast("int").alias("pieces"))
    n = F.col("pieces")
    reason = (
        F.when(n == 0, "empty")
        .when(n == 3, "no_domain")
        .when(n >= 5, "pipe_in_domain")
        .otherwise("malformed")
    )
    return staged.filter(n != 4).withColumn("reason", reason)


def summary_lines(summary: DataFrame) -> DataFrame:
    """Each summary row as one text line, the empty domain included."""
    return summary.select(
        C.summary_text(F.col("domain"), F.col("avg_bytes"), F.col("avg_req_time"), F.col("visits")).alias("line")
    )


def write_summary(summary: DataFrame, path: str) -> None:
    """Saves every summary row as a text line under a new folder ``path``.

    An existing folder is refused.
    """
    summary_lines(summary).write.mode("errorifexists").text(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Reads summary text files back the way the ranking step does (four pieces only)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")
    return parse_summary_lines(lines)


# Exact inverse of ``summary_lines``: the last three fields hold no pipe, so
# the domain is everything before them, pipes and emptiness included.
EXACT_SUMMARY = r"^(.*)\|\|([^|]*)\|\|([^|]*)\|\|([^|]*)$"


def read_summary_exact(spark: SparkSession, path: str) -> DataFrame:
    """Reads summary text written by ``write_summary`` back without loss.

    Unlike ``read_summary`` this keeps the empty domain and piped domains; it
    is meant for a job's own output.
    """
    lines = spark.read.text(path)
    v = F.col("value")
    return lines.select(
        F.regexp_extract(v, EXACT_SUMMARY, 1).alias("domain"),
        C.checked_double(F.regexp_extract(v, EXACT_SUMMARY, 2), "mean bytes").alias("avg_bytes"),
        C.checked_double(F.regexp_extract(v, EXACT_SUMMARY, 3), "mean request time").alias("avg_req_time"),
        checked_long(F.regexp_extract(v, EXACT_SUMMARY, 4), "visits").alias("visits"),
    )


def write_report_csv(report: DataFrame, path: str) -> None:
    """Saves a tolerant report (``domain, visits, avg_size, avg_req_time``) as comma-separated text.

    No header or quoting; a null is an empty field. An existing folder is refused.
    """
    fields = F.array(
        F.col("domain"), F.col("visits").cast("string"), F.col("avg_size"), C.double_text("avg_req_time")
    )
    report.select(F.array_join(fields, ",", "").alias("line")).write.mode("errorifexists").text(path)
