"""Connected components of an edge list, computed within partitions and then merged across them.

At each *level*, every partition runs union-find on its own edges and assigns a root to each node. A node that appears
in several partitions produces edges between its roots, and only those edges are passed to the next level. A node
therefore has at most one row per partition regardless of its degree, and dense components collapse immediately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_set

from homeward.runtime.lineage import frees_tables, literal_table, store
from homeward.runtime.settings import partitions_for
from homeward.runtime.skew import skew_join

_ROOTS = "node long, root long"


@frees_tables
def link_groups(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of the edges ``(one, other)``. The root is the component's minimum node.

    Node ids should be hashes: with randomly ordered ids, the number of levels is logarithmic in the length of a chain.
    """
    spark, levels = links.sparkSession, []
    links = store(links.select("one", "other"))
    while num_edges := links.count():
        num_partitions = partitions_for(spark, num_edges)
        local_roots = links.repartition(num_partitions).mapInArrow(
            _union_find_batches, _ROOTS
        )
        level = store(
            local_roots.groupBy("node")
            .agg(array_sort(collect_set("root")).alias("roots"))
            .coalesce(num_partitions)
        )
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        links = level.selectExpr(
            "roots[0] AS one", "explode(slice(roots, 2, size(roots))) AS other"
        )

    components = levels.pop() if levels else literal_table(spark, [], _ROOTS)
    for level in reversed(levels):
        joined = skew_join(
            level,
            components.selectExpr("node AS root", "root AS last_root"),
            ["root"],
            "left",
        )
        components = store(
            joined.selectExpr("node", "coalesce(last_root, root) AS root")
        )
    return components


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find: attach each edge's larger root to the smaller and compress paths until no edge spans two trees."""
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *(np.array([batch["one"], batch["other"]]) for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    pending_edges = node_indices.reshape(endpoints.shape)
    while pending_edges.size:
        np.minimum.at(parent, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        pending_edges = parent[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
