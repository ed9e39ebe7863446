"""Shared streaming infrastructure: a file source, checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from homeward.runtime.settings import overriding, get_session_lock

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input directory to tables under ``path``.

    Spark checkpoints each micro-batch's file list in ``path/progress`` and replays an interrupted batch.
    Jobs write each batch under its batch id, so replays are idempotent. A job restarted on the same
    ``path`` therefore resumes where the last run stopped, without data loss or duplicates.
    """

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the transformed rows of one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table as of the last committed batch."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Poll for files every ``trigger_interval``, such as ``"1 minute"``; without one, process available files and stop.

        ``partitions`` overrides the session's shuffle partition count. A stateful job keeps the
        count that it was first started with.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.transform(reader.parquet(input_dir, recursiveFileLookup=True))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.store_batch)
        )
        settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with get_session_lock(self.spark), overriding(self.spark, settings):
            return writer.start()

    def catch_up(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        partitions: int | None = None,
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(
            input_dir, files_per_batch=files_per_batch, partitions=partitions
        ).awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the ``update`` output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay, so a row is new if and only if its earliest and latest timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
