"""Row numbers and running totals for groups too large for a window function, which sorts each group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from homeward.runtime.lineage import pin


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group ordered by ``order_cols``, and ``group_size``."""
    partitioned_df = (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_input")
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_range", spark_partition_id())
    )
    return add_row_numbers_presorted(partitioned_df, group_cols, ["_range"]).drop(
        "_input", "_range"
    )


def add_row_numbers_presorted(
    df: DataFrame, group_cols: Sequence[str], chunk_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` to rows that are already sorted.

    Each group consists of chunks ordered by ``chunk_cols``, and each chunk must be read sequentially
    by a single task. The window function runs over only one summary row per chunk.
    """
    indexed_df = pin(df.withColumn("_serial", monotonically_increasing_id()))
    group_window = Window.partitionBy(*group_cols)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy(*chunk_cols)) - col(
        "_rows"
    )
    offsets_df = (
        indexed_df.groupBy(*group_cols, *chunk_cols)
        .agg(F.min("_serial").alias("_first"), count("*").alias("_rows"))
        .select(
            *group_cols,
            *chunk_cols,
            (preceding_row_count + 1 - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        indexed_df.join(offsets_df, [*group_cols, *chunk_cols])
        .withColumn("position", col("_serial") + col("_shift"))
        .drop("_serial", "_shift")
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **value_cols: Column,
) -> DataFrame:
    """Add the cumulative sum of each of ``value_cols`` within its group, including the current row.

    Range partitioning spreads a group of any size across tasks. Each partition adds its local running total to
    the total of the preceding partitions, so the group-wide window sees only one row per partition and group.
    """
    partitioned_df = pin(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {
                "_piece": struct(*group_cols, spark_partition_id().alias("_range")),
                **value_cols,
            }
        )
    )
    group_window = Window.partitionBy(
        *[f"_piece.{name}" for name in group_cols] or [lit(0)]
    ).orderBy("_piece._range")
    preceding_totals = [
        (F.sum(F.sum(name)).over(group_window) - F.sum(name)).alias(name)
        for name in value_cols
    ]
    offsets_df = partitioned_df.groupBy("_piece").agg(
        struct(*preceding_totals).alias("_earlier")
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + col(f"_earlier.{name}")
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, "_piece")
        .withColumns(running_totals)
        .drop("_piece", "_earlier")
    )
