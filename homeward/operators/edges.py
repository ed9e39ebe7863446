"""Edge table transformations shared by the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, xxhash64

from homeward.functions.weights import has_endpoints, is_finite, is_valid_length
from homeward.runtime.lineage import pin
from homeward.runtime.skew import KeyDistribution


def finite_edges(edges: DataFrame) -> DataFrame:
    """Filter to edges with both endpoints and a finite weight, which may be negative."""
    return edges.filter(has_endpoints() & is_finite(col("weight")))


def road_edges(edges: DataFrame) -> DataFrame:
    """Filter to edges with both endpoints and a finite, non-negative weight."""
    return edges.filter(has_endpoints() & is_valid_length(col("weight")))


def select_edge_columns(edges: DataFrame) -> DataFrame:
    """Select ``src``, ``dst`` and ``weight``, cast to the types that searches use."""
    return edges.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "double(weight) AS weight"
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, turning routes from a node into routes to it."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions using a single scan. ``flipped`` marks the reversed copy."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, flipped)",
        *other_columns,
    )


def min_weight_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by ``(src, dst)``, keeping the minimum weight. Self-loops are retained."""
    return edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def links(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges by ``(src, dst)``, keeping the minimum weight."""
    return min_weight_edges(edges.filter(col("src") != col("dst")))


def nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, exits, entries)``: the out-degree and in-degree of each node, excluding self-loops."""
    edges_by_node = with_reversed_edges(edges.filter("src <> dst")).groupBy(
        col("src").alias("node")
    )
    return edges_by_node.agg(
        expr("count_if(NOT flipped) AS exits"), expr("count_if(flipped) AS entries")
    )


def sample_nodes(candidates: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Sample ``count`` rows uniformly by hashing ``node``, so the result does not depend on partitioning."""
    return pin(candidates.orderBy(xxhash64(lit(seed), "node")).limit(count))


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate like :func:`links`, adding the smallest minimum-weight ``edge_id`` and the pair's ``row_count``."""
    return (
        edges.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.min(struct("weight", "edge_id")).alias("lightest"),
            F.count("*").alias("row_count"),
        )
        .select("src", "dst", "lightest.*", "row_count")
    )


def join_endpoint_attributes(
    edges: DataFrame, node_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``node_attributes``, keyed by ``node``, to both endpoints as ``src_*`` and ``dst_*`` columns."""
    joined = edges
    for endpoint in ("src", "dst"):
        renames = {
            name: endpoint if name == "node" else f"{endpoint}_{name}"
            for name in node_attributes.columns
        }
        joined = KeyDistribution.measure(edges, [endpoint]).join(
            joined, node_attributes.withColumnsRenamed(renames), how
        )
    return joined
