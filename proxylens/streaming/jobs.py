"""Structured Streaming jobs over arriving proxy log lines and saved summary files.

Sources are file streams over landing folders (Parquet files of proxy lines,
or summary text files). Every job keeps its progress in a checkpoint folder,
so a restart after a stop reads no file twice and misses none. Sinks are
either Spark's file sink, which commits each batch exactly once through its
own log, or a table with one folder per batch, which a replayed batch writes
anew. Running totals are sums over those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxylens.functions import columns as C
from proxylens.functions import patterns as P
from proxylens.operators import extract as X
from proxylens.operators import filters
from proxylens.operators import quality
from proxylens.plans import reports
from proxylens.sources import summary_text as ST
from proxylens.streaming.batches import save_batch, batch_rows

LINES_SCHEMA = "log_file STRING, line_no BIGINT, received_at TIMESTAMP, line STRING"
SUMMARY_FILES_SCHEMA = "file_path STRING, line STRING"
RUNNING_SCHEMA = "domain STRING, sum_bytes DOUBLE, sum_req_time DOUBLE, visits BIGINT"
HEALTH_SCHEMA = "gateway STRING, hour TIMESTAMP_NTZ, requests BIGINT, failed BIGINT, sum_req_time DOUBLE"
REPORT_SCHEMA = "rank INT, domain STRING, avg_size STRING, avg_req_time DOUBLE, visits BIGINT"


def read_line_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Proxy lines arriving as files anywhere below ``landing``, oldest files first.

    ``parquet`` files carry ``log_file, line_no, received_at, line``. Raw
    ``text`` log files (plain or compressed) give one row per line, with the
    file's path as ``log_file`` and its modification time as ``received_at``;
    ``line_no`` is null because a split text file has no line numbers.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "text":
        raw = reader.format("text").load(landing)
        return raw.select(
            F.col("_metadata.file_path").alias("log_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("line"),
        )
    return reader.schema(LINES_SCHEMA).parquet(landing)


def read_summary_file_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, file_format: str = "text"
) -> DataFrame:
    """Saved summaries arriving as files anywhere below ``landing``: ``file_path, line``.

    ``text`` files give their own path as ``file_path``. ``parquet`` files carry both columns, so one file can hold
    the lines of many saved files; that is much faster where these are small and many.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return reader.schema(SUMMARY_FILES_SCHEMA).parquet(landing)
    return reader.format("text").load(landing).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def _start(writer, every: str | None, path: str | None = None) -> StreamingQuery:
    """Starts a stream: drain the files present now (``every`` None) or run on a processing-time trigger.

    A draining run waits until it is done; a continuous run returns the
    running query, which the caller stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = writer.trigger(**trigger).start(path)
    if every is None:
        query.awaitTermination()
    return query


def line_sums(lines: DataFrame, token: str) -> DataFrame:
    """Per-domain sums of one batch of lines: ``domain, sum_bytes, sum_req_time, visits``."""
    kept = filters.exclude_containing(lines.select("line"), token)
    req = X.extract_domain_requests(kept, keep=[])
    return req.groupBy("domain").agg(
        F.sum("size_bytes").alias("sum_bytes"),
        F.sum("req_time").alias("sum_req_time"),
        F.count(F.lit(1)).alias("visits"),
    )


def summary_sums(summaries: DataFrame) -> DataFrame:
    """Per-domain sums of summary rows: each mean weighted by its visits."""
    return summaries.groupBy("domain").agg(
        F.sum(F.col("avg_bytes") * F.col("visits")).alias("sum_bytes"),
        F.sum(F.col("avg_req_time") * F.col("visits")).alias("sum_req_time"),
        F.sum("visits").alias("visits"),
    )


def total_sums(sums: DataFrame) -> DataFrame:
    """One row per domain from the sums of several batches.

    Sums are additive, so the running table gives the same means however the
    stream is cut into batches, and with whole-number inputs they are exact.
    """
    return sums.groupBy("domain").agg(
        F.sum("sum_bytes").alias("sum_bytes"),
        F.sum("sum_req_time").alias("sum_req_time"),
        F.sum("visits").cast("bigint").alias("visits"),
    )


def means(sums: DataFrame) -> DataFrame:
    """Summary rows from running sums: ``domain, avg_bytes, avg_req_time, visits``."""
    return sums.select(
        "domain",
        F.try_divide("sum_bytes", "visits").alias("avg_bytes"),
        F.try_divide("sum_req_time", "visits").alias("avg_req_time"),
        "visits",
    )


def stream_domain_totals(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    token: str,
    files_per_batch: int | None = None,
    report_folder: str | None = None,
    unit: str | None = "K",
    n: int = P.DEFAULT_TOP_N,
    file_format: str = "parquet",
    every: str | None = None,
    copies_within: str | None = None,
) -> StreamingQuery:
    """Keeps the strict per-domain summary in ``store`` current as lines arrive.

    Each micro-batch is summarised on its own (partial aggregation, one row
    per domain) and its sums are stored beside those of earlier ones. A store
    belongs to the stream of its ``checkpoint``; any other is refused. With
    ``report_folder`` the updated top-``n`` report is also written after every
    batch. Without ``every`` it processes the files present at start and
    returns; with ``every`` (such as ``"1 minute"``) it keeps running on that
    trigger.

    With ``copies_within`` (such as ``"1 hour"``) a file line that is
    delivered again counts once, as long as its copies were received no
    further apart. The stream remembers file lines for that time only.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        save_batch(line_sums(batch, token), store, batch_id)
        if report_folder is not None:
            report = reports.report_from_summary(domain_totals_table(spark, store), unit, n)
            save_batch(report, report_folder, batch_id)

    lines = read_line_stream(spark, landing, files_per_batch, file_format)
    if copies_within is not None:
        lines = lines.withWatermark("received_at", copies_within).dropDuplicatesWithinWatermark(["log_file", "line_no"])
    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _start(writer, every)


def domain_totals_table(spark: SparkSession, store: str) -> DataFrame:
    """The current per-domain summary kept by ``stream_domain_totals``."""
    return means(total_sums(batch_rows(spark, store, RUNNING_SCHEMA)))


def latest_report(spark: SparkSession, report_folder: str) -> DataFrame:
    """The report written after the latest batch by ``stream_domain_totals``."""
    written = batch_rows(spark, report_folder, REPORT_SCHEMA)
    last = written.agg(F.max("batch").alias("batch"))
    return written.join(last, "batch").select(*reports.REPORT_COLUMNS).orderBy("rank")


def gateway_hours(lines: DataFrame) -> DataFrame:
    """``gateway, hour, requests, failed, sum_req_time`` of lines with a header time, a gateway, a status and a time.

    The last ``statuscode`` and ``fullreqtime`` pairs count, and both have to be digits. A status of 500 to 599 is a
    failure.
    """
    line = F.col("line")
    digits = lambda key: F.when(C.last_field_value(line, key).rlike("^[0-9]+$"), C.last_field_value(line, key))
    timed = lines.filter(line.rlike("^[^ ]{19} [^ ]+ ")).select(
        C.header_gateway(line).alias("gateway"),
        C.header_hour(line).alias("hour"),
        digits("statuscode").cast("decimal(38,0)").between(500, 599).alias("failed"),
        digits("fullreqtime").cast("double").alias("req_time"),
    )
    return timed.dropna().groupBy("gateway", "hour").agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failed"), F.sum("req_time").alias("sum_req_time")
    )


def stream_gateway_health(
    spark: SparkSession, landing: str, board: str, checkpoint: str, files_per_batch: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Keeps an hourly board of requests, server errors and mean request time per gateway as lines arrive.

    A line counts in the hour of its header time however late it arrives, and once however often it is delivered.
    So the stream remembers every file line it has seen; for long streams set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps them on disk.
    """
    lines = read_line_stream(spark, landing, files_per_batch).dropDuplicates(["log_file", "line_no"])
    write = lambda batch, batch_id: save_batch(gateway_hours(batch), board, batch_id)
    return _start(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


def gateway_health_board(spark: SparkSession, board: str) -> DataFrame:
    """The current board of ``stream_gateway_health``: ``gateway, hour, requests, failed, avg_req_time``."""
    added = batch_rows(spark, board, HEALTH_SCHEMA).groupBy("gateway", "hour").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed"), F.sum("sum_req_time").alias("time")
    )
    return added.select("gateway", "hour", "requests", "failed", (F.col("time") / F.col("requests")).alias("avg_req_time"))


def stream_line_quarantine(
    spark: SparkSession,
    landing: str,
    quarantine: str,
    checkpoint: str,
    token: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Appends every arriving line the strict report cannot use to ``quarantine`` with its reason.

    Stateless; the file sink commits each batch exactly once.
    """
    lines = read_line_stream(spark, landing, files_per_batch).select("log_file", "line_no", "line")
    rejected = quality.rejected_lines(lines, token, keep=["log_file", "line_no"])
    writer = rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _start(writer, every, quarantine)


def stream_hourly_windows(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    token: str,
    lateness: str = "2 hours",
    ahead: str = "10 minutes",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Per-hour strict domain summaries by header time (read as UTC), closed after a watermark.

    The watermark trails the latest header time seen by ``lateness``; an hour
    is written once the watermark passes its end, and lines arriving after
    that are dropped. The state holds one row per open hour and domain.

    A header time of more than ``ahead`` after the line was received comes
    from a wrong clock. Such lines are left out: one of them would move the
    watermark past hours that are still open.
    """
    lines = filters.exclude_containing(read_line_stream(spark, landing, files_per_batch), token)
    staged = lines.select(C.header_time("line", zone="UTC").alias("event_time"), "received_at", "line")
    req = X.extract_domain_requests(staged, keep=["event_time", "received_at"])
    req = req.filter(F.col("event_time") <= F.col("received_at") + F.expr(f"INTERVAL {ahead}")).drop("received_at")
    windowed = (
        req.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "domain")
        .agg(
            F.avg("size_bytes").alias("avg_bytes"),
            F.avg("req_time").alias("avg_req_time"),
            F.count(F.lit(1)).alias("visits"),
        )
        .select(F.col("w.start").alias("hour"), "domain", "avg_bytes", "avg_req_time", "visits")
    )
    writer = windowed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, every, output)


def stream_summary_rollup(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    file_format: str = "text",
) -> StreamingQuery:
    """Merges saved summary files as they land into running per-domain totals.

    Lines without exactly four pieces go to ``quarantine`` with their reason;
    the others are merged with visit weights into ``store``. The files are
    ``text`` or ``parquet``, as ``read_summary_file_stream`` takes them.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        save_batch(ST.summary_rejects(batch), quarantine, batch_id)
        save_batch(summary_sums(ST.parse_summary_lines(batch, keep=[])), store, batch_id)

    writer = (
        read_summary_file_stream(spark, landing, files_per_batch, file_format)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, every)


def rollup_table(spark: SparkSession, store: str) -> DataFrame:
    """The running totals kept by ``stream_summary_rollup``."""
    return means(total_sums(batch_rows(spark, store, RUNNING_SCHEMA)))
