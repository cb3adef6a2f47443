"""What the batches of a stream leave behind: one Parquet folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxylens.workspace import path_exists


def save_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Writes the ``rows`` that one batch of the running stream adds to the table in ``folder``.

    A batch that is run again after a stop replaces its own rows, so nothing stands twice. The table belongs to the
    stream of one checkpoint: batch numbers of another stream would count the same input again, so it is refused.
    """
    spark = rows.sparkSession
    own = f"{folder.rstrip('/')}/stream={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    if path_exists(spark, folder) and not path_exists(spark, own):
        raise ValueError(f"{folder} belongs to another stream; use its checkpoint or a new folder")
    rows.write.mode("overwrite").parquet(f"{own}/batch={batch_id}")


def batch_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all batches in ``folder``, with the number of their ``batch``; none before the first one."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch BIGINT")
    return spark.read.schema(f"{schema}, stream STRING, batch BIGINT").parquet(folder).drop("stream")
