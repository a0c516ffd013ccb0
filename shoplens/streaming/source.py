"""Event streams and the exactly-once event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.prepare import prepare_events
from shoplens.schemas import PREPARED_EVENTS, RAW_EVENTS, conform


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet event files under `path` (a folder or a glob) as a stream.

    New files are picked up as they arrive; `files_per_batch` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(RAW_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(path), RAW_EVENTS)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under `batch_id=<id>`, replacing only it.

    A micro-batch replayed after a failure rewrites the same partitions, so
    the store never holds a batch twice. The `rebalance` hint lets adaptive
    execution size the files: small partitions are merged, a large one
    (a busy day) is split, instead of one small file per task and partition.
    """
    out = df.withColumn("batch_id", F.lit(batch_id))
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    (out
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch_id").parquet(path))


def ingest_events(stream: DataFrame, table_path: str, checkpoint: str, trigger_once: bool = True):
    """Append the prepared events of a stream to a parquet table, exactly once.

    Each micro-batch is prepared (a NULL event_time stops the query with an
    error) and written into its own (event_date, batch) partitions; the
    checkpoint records progress, so a restart resumes after the last
    committed batch. Readers of one day prune to that day's folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(prepare_events(batch), table_path, batch_id, ("event_date",))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested events: one row per input row, batch partitions hidden."""
    return conform(spark.read.parquet(table_path), PREPARED_EVENTS)
