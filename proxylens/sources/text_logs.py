"""Raw log text files: plain or compressed, in a folder tree, one row per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` row per line of a file, a folder tree or a glob.

    Files are decompressed by their extension (``.gz`` and the other Hadoop
    codecs); names starting with ``_`` or ``.`` are skipped. A line ends at
    LF, CR or CRLF and holds no terminator.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path part of ``path`` as its file system qualifies it (absolute, no scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toUri().getPath()


def read_log_files(spark: SparkSession, folder: str, strip_suffixes: tuple[str, ...] = (".gz",)) -> DataFrame:
    """``log_file, line`` for every line below ``folder``.

    ``log_file`` is the file's path relative to ``folder`` with a compression
    suffix removed, so ``gw/day/access-1.log.gz`` reads as ``gw/day/access-1.log``.
    """
    base = qualified_path(spark, folder).rstrip("/") + "/"
    lines = read_log(spark, folder)
    path = F.regexp_replace(F.col("_metadata.file_path"), SCHEME_AND_AUTHORITY, "")
    rel = F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)
    for suffix in strip_suffixes:
        rel = F.regexp_replace(rel, re.escape(suffix) + "$", "")
    return lines.select(rel.alias("log_file"), "line")


def read_log_first_field(spark: SparkSession, path: str) -> DataFrame:
    """Log lines as a tab-separated loader sees them: the text before the first tab."""
    return read_log(spark, path).select(F.substring_index("line", "\t", 1).alias("line"))
