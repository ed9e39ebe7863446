"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, percentile_approx

from homeward.runtime.folders import Folder
from homeward.runtime.settings import partitions_for
from homeward.streaming.job import StreamJob

NUM_REPLAY_CHUNKS = 3


def replay(
    job: StreamJob,
    history_df: DataFrame,
    arrival_order: Column,
    num_chunks: int = NUM_REPLAY_CHUNKS,
) -> DataFrame:
    """Replay ``history_df`` through a new job, ordered by the numeric ``arrival_order``, and return its output table.

    The rows are split into chunks of roughly equal size. After each chunk is moved into the job's input
    directory, the stream resumes from its checkpoint and stops once it has caught up. The number of
    state partitions is based on the row count of ``history_df``.
    """
    quantiles = [chunk_index / num_chunks for chunk_index in range(1, num_chunks + 1)]
    row_count, upper_bounds = history_df.agg(
        count("*"),
        percentile_approx(arrival_order, quantiles, accuracy=100 * num_chunks),
    ).first()
    chunk_col = sum(
        ((arrival_order > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    staging_dir = Folder(job.spark, f"{job.path}/waiting")
    input_dir = Folder(job.spark, f"{job.path}/inbox")
    history_df.withColumn("delivery", chunk_col).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    for chunk_index in range(num_chunks):
        chunk_dir = staging_dir / f"delivery={chunk_index}"
        if chunk_dir.exists():
            chunk_dir.publish_as(input_dir / f"delivery-{chunk_index}")
            job.catch_up(
                input_dir.path, partitions=partitions_for(job.spark, row_count)
            )
    return job.read()
