"""Convert between a flat edge table and adjacency lists of incoming edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    size,
    sort_array,
    struct,
    transform,
)

from homeward.functions.text import format_decimal
from homeward.operators.edges import select_edge_columns
from homeward.runtime.numbering import add_row_numbers
from homeward.runtime.skew import split_by_keys

BLOCK_SIZE = 1000


def in_adjacency(edges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return ``(node, block_no, in_edges)`` with each node's incoming ``(src, weight)`` pairs, sorted.

    Long lists are split into rows of at most ``block_size`` entries, so no single row or task has to hold
    all the edges of a hub. Only lists that span multiple rows need a distributed sort.
    """
    edges = select_edge_columns(edges)
    hubs = edges.groupBy("dst").count().filter(col("count") > block_size).select("dst")
    hub_edges, non_hub_edges = split_by_keys(edges, "dst", hubs)
    single_block = non_hub_edges.selectExpr("dst", "1L AS block_no", "src", "weight")
    multi_block = add_row_numbers(hub_edges, ["dst"], ["src", "weight"]).selectExpr(
        "dst", f"(position - 1) DIV {block_size} + 1 AS block_no", "src", "weight"
    )
    return (
        single_block.unionByName(multi_block)
        .groupBy(col("dst").alias("node"), "block_no")
        .agg(sort_array(collect_list(struct("src", "weight"))).alias("in_edges"))
    )


def format_adjacency(adjacency: DataFrame) -> DataFrame:
    """Return ``(node, block_no, edge_count, in_edges)`` with each list formatted as text, e.g. ``4:2.0 7:0.5``."""
    entries = transform(
        "in_edges",
        lambda edge: concat_ws(":", edge["src"], format_decimal(edge["weight"])),
    )
    return adjacency.select(
        "node",
        "block_no",
        size("in_edges").cast("long").alias("edge_count"),
        array_join(entries, " ").alias("in_edges"),
    )


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """Explode the ``in_edges`` lists into ``(src, dst, weight)`` rows, skipping null entries."""
    entries = adjacency.select("node", explode("in_edges").alias("entry")).filter(
        col("entry").isNotNull()
    )
    return entries.selectExpr("entry.src", "node AS dst", "entry.weight")
