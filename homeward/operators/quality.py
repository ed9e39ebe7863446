"""Data profiling and quality checks for an ingested network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    grouping,
    least,
    percentile_approx,
    when,
)

from homeward.operators.edges import select_edge_columns, with_reversed_edges
from homeward.runtime.skew import KeyDistribution

OUTLIER_FACTOR = 16
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
MAX_SKETCHES = 20_000


def node_edge_profile(edges: DataFrame) -> DataFrame:
    """Return each node's in-degree, out-degree, count of distinct ``neighbours`` and edge length statistics."""
    out_weight = when(~col("flipped"), col("weight"))
    in_weight = when(col("flipped"), col("weight"))
    return (
        with_reversed_edges(select_edge_columns(edges))
        .groupBy(col("src").alias("node"))
        .agg(
            count(out_weight).alias("out_degree"),
            count(in_weight).alias("in_degree"),
            count_distinct(when(col("dst") != col("src"), col("dst"))).alias(
                "neighbours"
            ),
            avg(out_weight).alias("avg_out_length"),
            avg(in_weight).alias("avg_in_length"),
            F.min(out_weight).alias("min_out_length"),
            F.max(out_weight).alias("max_out_length"),
        )
    )


def long_edge_outliers(edges: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return the edges whose weight exceeds ``factor`` times the leave-one-out mean at both endpoints.

    Adds those means as ``src_avg`` and ``dst_avg``. A node's maximum weight is tracked separately from the sum of the
    smaller ones and never subtracted, which would cause catastrophic cancellation for precisely the outlier rows.
    """
    candidates = edges
    for endpoint in ("src", "dst"):
        distribution = KeyDistribution.measure(edges, [endpoint])
        weight_ranges = edges.groupBy(endpoint).agg(
            F.min("weight").alias("least"), F.max("weight").alias("top")
        )
        totals = (
            distribution.join(
                edges.select(endpoint, "weight"),
                weight_ranges.filter(col("top") > factor * col("least")),
            )
            .groupBy(endpoint, "top")
            .agg(
                count("*").alias("rows"),
                expr("count_if(weight = top) AS tops"),
                expr("sum(IF(weight < top, weight, 0)) AS rest"),
            )
        )
        leave_one_out_mean = expr(
            "try_divide(IF(weight = top, rest + (tops - 1) * top, rest - weight + tops * top), rows - 1)"
        )
        candidates = (
            distribution.join(candidates, totals)
            .select(*candidates.columns, leave_one_out_mean.alias(f"{endpoint}_avg"))
            .filter(col("weight") > factor * col(f"{endpoint}_avg"))
        )
    return candidates


def asymmetric_links(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, back_weight)`` for links whose reverse is missing or has a different weight.

    Both directions of a node pair share a grouping key, which avoids a self-join.
    """
    is_ascending = col("src") < col("dst")
    return (
        edges.filter(col("src") != col("dst"))
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(
            F.min(when(is_ascending, col("weight"))).alias("up"),
            F.min(when(~is_ascending, col("weight"))).alias("down"),
        )
        .filter("NOT (up <=> down)")
        .selectExpr(
            "stack(2, low, high, up, down, high, low, down, up) AS (src, dst, weight, back_weight)"
        )
        .filter(col("weight").isNotNull())
    )


def edge_length_quantiles(edges: DataFrame) -> DataFrame:
    """Return ``(scope, edge_count, p50, p90, p99)`` per ``batch_id`` and for ``all``, using mergeable sketches.

    Coalescing the input caps the number of tasks, and therefore of sketches to merge per scope, at any table size.
    """
    quantiles = percentile_approx("weight", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        edges.coalesce(MAX_SKETCHES)
        .rollup("batch_id")
        .agg(
            grouping("batch_id").alias("overall"),
            count("*").alias("edge_count"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "IF(overall = 1, 'all', string(batch_id)) AS scope",
            "edge_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )
