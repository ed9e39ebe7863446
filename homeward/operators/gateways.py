"""Find each node's post-dominators: the nodes that lie on every route from it to the target.

A post-dominator must lie on any given route, so the candidates are the node's ancestors in a BFS tree. They are stored
in a bitset indexed by depth, with 64 bits per *word*. An edge to another branch bypasses the ancestors below the fork
(the lowest common ancestor). Those from the fork upward are shared, and are bypassed if the edge's destination
bypasses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from homeward.operators.ancestry import NumberedTree
from homeward.operators.edges import select_edge_columns, join_endpoint_attributes
from homeward.operators.propagation import Network, propagate
from homeward.operators.rules import BitmaskRule
from homeward.operators.search import WITH_NEXT_HOP, search
from homeward.runtime.lineage import frees_tables, store


@frees_tables
def unavoidable_nodes(edges: DataFrame, target: int) -> DataFrame:
    """Return ``(node, gateway, unavoidable_count)``: each node's immediate post-dominator and post-dominator count."""
    tree = NumberedTree.build(
        search(edges.withColumn("weight", lit(1.0)), target, WITH_NEXT_HOP)
    )
    numbered_edges = join_endpoint_attributes(
        select_edge_columns(edges).drop("weight"),
        tree.nodes.select("node", "depth", "number"),
    )
    numbered_edges = store(
        numbered_edges.select("src", "dst", "src_depth", "src_number", "dst_number")
    )
    edges_by_src = numbered_edges.groupBy(
        col("src").alias("node"), col("src_depth").alias("depth")
    )
    ranges = store(
        edges_by_src.agg(
            F.min("dst_number").alias("low"),
            expr("max(greatest(src_number, dst_number)) AS high"),
        )
    )
    forks = ranges.join(tree.fork_depths(ranges.filter("depth > 0")), "node")
    below_fork_sql = (
        f"{_lower_depths_mask_sql('depth')} & ~{_lower_depths_mask_sql('fork + 1')}"
    )
    seed_masks = store(
        _explode_bitset_words(forks)
        .selectExpr("node", "word", f"{below_fork_sql} AS bypassed")
        .filter("bypassed <> 0")
    )

    shared_mask_sql = f"bypassed & {_lower_depths_mask_sql('src_depth')}"
    with Network(numbered_edges.drop("src_number", "dst_number")) as network:
        bypassed = propagate(
            network,
            seed_masks,
            BitmaskRule(
                {"bypassed": shared_mask_sql},
                keys=("word",),
                allow=f"{shared_mask_sql} <> 0",
            ),
        )
    dominator_stats = store(
        _explode_bitset_words(tree.nodes.filter("depth > 0"))
        .join(bypassed, ["node", "word"], "left")
        .withColumn(
            "kept",
            expr(
                f"nullif({_lower_depths_mask_sql('depth')} & ~coalesce(bypassed, 0), 0)"
            ),
        )
        .groupBy("node")
        .agg(
            expr("max(64 * word + length(bin(kept)) - 1) AS deepest"),
            expr("int(sum(bit_count(kept))) AS count"),
        )
    )
    with_dominator = tree.nearest_ancestors(
        dominator_stats.filter("deepest > 0"), "above.depth <= deepest"
    )
    target_only = dominator_stats.filter("deepest = 0").select(
        "node", lit(target).cast("long"), "count"
    )
    return with_dominator.selectExpr(
        "node", "above.node AS gateway", "count AS unavoidable_count"
    ).union(target_only)


def _explode_bitset_words(df: DataFrame) -> DataFrame:
    return df.withColumn("word", expr("explode(sequence(0, (depth - 1) DIV 64))"))


def _lower_depths_mask_sql(depth: str) -> str:
    """Return SQL for a mask of the current word's bits that represent depths less than ``depth``."""
    num_bits_sql = f"int(greatest({depth} - 64 * word, 0))"
    return f"IF({num_bits_sql} >= 64, -1L, ~shiftleft(-1L, {num_bits_sql}))"
