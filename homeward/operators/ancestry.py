"""Ancestor queries on a next-hop tree, without materializing any routes.

Nodes are numbered in DFS preorder, so each subtree forms a contiguous interval. *Jump tables* map each node to its
ancestors 1, 2, 4, ... hops away (pointer jumping). Each operation needs a few joins per jump table, so the number of
joins is logarithmic in the tree's depth (Wyllie, "The Complexity of Parallel Computations", 1979).
Only large, shallow trees are numbered level by level, which shuffles each number once instead of once per jump table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    explode,
    expr,
    pmod,
    xxhash64,
)

from homeward.operators.block_tasks import range_min_depths
from homeward.operators.blocks import BlockSearch
from homeward.runtime.lineage import store
from homeward.runtime.numbering import add_running_totals
from homeward.runtime.skew import KeyDistribution

MAX_SHALLOW_JUMPS = 8
DEPTHS_PER_BLOCK = 2**15
# Span starts can be heavily skewed to one block, such as a hub's, so salt each block into tasks of about this size.
SPANS_PER_TASK = 250_000


@dataclass(frozen=True)
class NumberedTree:
    """A tree with preorder numbers and jump tables, stored as working tables.

    Attributes:
        nodes: The input rows with their ``depth`` and preorder ``number``, both 0 for the root. A node's subtree covers
            the numbers from ``number`` to ``last``, inclusive.
        jumps: One ``(node, ancestor)`` jump table per power of two.
    """

    nodes: DataFrame
    jumps: list[DataFrame]

    @classmethod
    def build(cls, tree: DataFrame) -> NumberedTree:
        """Build a numbered tree from ``(node, next_hop)`` rows. Only the root may have a null ``next_hop``."""
        jumps = []
        distributions = []
        jump = store(tree.selectExpr("node", "next_hop AS ancestor").dropna())
        sizes = tree.selectExpr("node", "1L AS size")
        while not jump.isEmpty():
            jumps.append(jump)
            distributions.append(KeyDistribution.measure(jump, ["ancestor"]))
            # Each size covers nodes less than one jump below. Adding the sizes from one jump below doubles that depth.
            self_and_ancestor = explode(array_compact(array("node", "ancestor"))).alias(
                "node"
            )
            sizes = _sum_by_node(
                sizes.join(jump, "node", "left").select(self_and_ancestor, "size")
            )
            doubled_jump = distributions[-1].join(
                jump, jump.toDF("ancestor", "further")
            )
            jump = store(doubled_jump.selectExpr("node", "further AS ancestor"))

        with_sizes = store(tree.join(sizes, "node"))
        siblings = add_running_totals(
            with_sizes.filter("next_hop IS NOT NULL"),
            ["next_hop"],
            ["node"],
            so_far=col("size"),
        )
        # A node's preorder number equals its weighted distance to the root over these edges.
        offset_edges = store(
            siblings.selectExpr(
                "node AS src", "next_hop AS dst", "so_far - size + 1 AS weight"
            )
        )
        if len(jumps) <= MAX_SHALLOW_JUMPS and (
            search := BlockSearch.prepare(offset_edges)
        ):
            reached = search.with_hops(
                [with_sizes.filter("next_hop IS NULL").first().node]
            )
            positions = reached.selectExpr(
                "node",
                "bigint(labels[0].hops) AS depth",
                "bigint(labels[0].dist) AS number",
            )
        else:
            positions = offset_edges.selectExpr(
                "src AS node", "1L AS depth", "weight AS number"
            )
            for jump, distribution in zip(jumps, distributions):
                ancestor_positions = distribution.join(
                    jump, positions.withColumnRenamed("node", "ancestor")
                ).drop("ancestor")
                positions = store(
                    _sum_by_node(positions.unionByName(ancestor_positions))
                )
        numbered = with_sizes.join(positions, "node", "left").fillna(
            0, ["depth", "number"]
        )
        return cls(
            store(numbered.withColumn("last", expr("number + size - 1")).drop("size")),
            jumps,
        )

    def fork_depths(self, spans: DataFrame) -> DataFrame:
        """Return ``(node, fork)``, the lowest common ancestor (LCA) depth for each ``(node, low, high)`` span.

        ``spans`` must be materialized, and ``low`` and ``high`` are preorder numbers with ``low < high``. The shallowest
        node in ``(low, high]`` is then a child of the LCA (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).
        Only the first and last block of each span are scanned.
        """
        block_size = DEPTHS_PER_BLOCK
        depths = self.nodes.selectExpr(
            "number", "depth", f"number DIV {block_size} AS block"
        )
        block_minima = np.array(
            [
                depth
                for _, depth in sorted(depths.groupBy("block").min("depth").collect())
            ],
            np.int64,
        )
        starts_expr = f"array_distinct(array(low + 1, greatest(low + 1, high - high % {block_size})))"
        ranges = spans.selectExpr(
            "node", f"explode({starts_expr}) AS start", "high AS end"
        )
        ranges = ranges.withColumn("block", expr(f"start DIV {block_size}"))
        salt_counts = broadcast(
            store(
                ranges.groupBy("block").agg(
                    expr(f"count(*) DIV {SPANS_PER_TASK} + 1 AS lanes")
                )
            )
        )
        salted_ranges = (
            ranges.join(salt_counts, "block")
            .withColumn("lane", pmod(xxhash64("node"), "lanes"))
            .drop("lanes")
        )
        replicated_depths = depths.join(salt_counts, "block").selectExpr(
            *depths.columns, "explode(sequence(0, lanes - 1)) AS lane"
        )
        cogrouped = salted_ranges.groupBy("block", "lane").cogroup(
            replicated_depths.groupBy("block", "lane")
        )
        min_depths = cogrouped.applyInArrow(
            lambda queries, block_depths: range_min_depths(
                block_size, block_minima, queries, block_depths
            ),
            "node long, least long",
        )
        return min_depths.groupBy("node").agg((F.min("least") - 1).alias("fork"))

    def nearest_ancestors(self, rows: DataFrame, condition: str) -> DataFrame:
        """Add an ``above`` struct with the nearest ancestor of each row's ``node`` that satisfies a SQL condition.

        The condition can reference the row's columns and the fields of ``above``: ``node``, ``depth``, ``number`` and
        ``last``. It must be true for the root and monotonic: if true for a node, it is true for all its ancestors.
        Rows for the root itself are dropped.
        """
        ancestor_attrs = self.nodes.selectExpr(
            "node AS ancestor", "(node, depth, number, last) AS above"
        )
        parents = self.nodes.selectExpr("node", "next_hop AS ancestor")
        # Both sides of each join come directly from a shuffle, so AQE can split partitions skewed by a hot ancestor.
        parent_jump, *jumps = (
            jump.toDF("at", "ancestor").join(ancestor_attrs, "ancestor")
            for jump in [parents, *self.jumps]
        )
        current = rows.withColumn("at", col("node"))
        for jump in reversed(jumps):
            advance_expr = f"IF(ancestor IS NULL OR {condition}, at, ancestor) AS at"
            current = current.join(jump, "at", "left").selectExpr(
                *rows.columns, advance_expr
            )
        return current.join(parent_jump, "at").select(*rows.columns, "above")


def _sum_by_node(df: DataFrame) -> DataFrame:
    return df.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in df.drop("node").columns]
    )
