"""Compute each node's mean outgoing edge length, either directly or from mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide


def avg_out_edge_length(edges: DataFrame) -> DataFrame:
    """Return ``(node, avg_length)`` for every node with an outgoing edge. Edges are not deduplicated."""
    return edges.groupBy(col("src").alias("node")).agg(
        avg("weight").alias("avg_length")
    )


def summarise_lengths(edges: DataFrame, *by: str) -> DataFrame:
    """Aggregate edges into ``(node, total_length, edge_count)``, additionally grouped by the ``by`` columns."""
    return edges.groupBy(*by, col("src").alias("node")).agg(
        F.sum("weight").alias("total_length"), count("weight").alias("edge_count")
    )


def with_average(summary: DataFrame) -> DataFrame:
    return summary.withColumn("avg_length", try_divide("total_length", "edge_count"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each node's partial aggregates into ``(node, total_length, edge_count, batches, avg_length)``."""
    merged = summaries.groupBy("node").agg(
        F.sum("total_length").alias("total_length"),
        F.sum("edge_count").alias("edge_count"),
        count("*").alias("batches"),
    )
    return with_average(merged)


def merge_edge_averages(edge_batches: Iterable[DataFrame]) -> DataFrame:
    """Aggregate each batch separately and merge the results. The means equal those computed over all edges at once."""
    return merge_summaries(
        reduce(DataFrame.unionByName, map(summarise_lengths, edge_batches))
    )
