"""Block-partitioned shortest-path searches to a few targets, spanning a large graph with non-negative weights.

The rounds and labels are the same as in :mod:`~homeward.operators.propagation`. However, the overhead of shuffling a
row far exceeds its small payload, and such a search sends several rows over each edge. This module therefore
hash-partitions the nodes into blocks of bounded size. Each block caches its nodes' labels and outgoing edges as arrays.
In each round it sends every other block one message, with the decreased distances at the destinations of that block's
edges. A hub's distance is sent once per block, regardless of its in-degree.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from homeward.functions.weights import has_endpoints, is_valid_length
from homeward.operators import block_tasks
from homeward.operators.edges import select_edge_columns
from homeward.runtime.folders import get_checkpoint_root
from homeward.runtime.lineage import discard_rdd, literal_table, pin
from homeward.runtime.settings import partitions_for
from homeward.runtime.skew import MIN_SHARDS, KeyDistribution

# Below this many edges, the overhead of one job per round outweighs the shuffle savings.
MIN_EDGES = 200_000
EDGES_PER_BLOCK = 1_000_000
# Skew limit: a node's outgoing edges all go to one block, and may fill at most this many join partitions.
MAX_PARTITIONS_PER_NODE = 2
ROUNDS_PER_CHECKPOINT = 20
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockSearch:
    """Multi-target search that returns checkpointed ``(node, labels)`` rows for the nodes that reach any target.

    ``labels`` has one struct per target, starting with ``dist`` and ``target``. ``dist`` is null if there is no route.
    """

    edges: DataFrame
    blocks: int

    @classmethod
    def prepare(cls, edges: DataFrame) -> BlockSearch | None:
        """Create a search, or return None if the edges are too few, too skewed on ``src``, or include an invalid row."""
        edges = select_edge_columns(edges)
        distribution = KeyDistribution.measure(edges, ["src"])
        if (
            distribution.rows < MIN_EDGES
            or max(distribution.shards.values(), default=0)
            > MAX_PARTITIONS_PER_NODE * MIN_SHARDS
        ):
            return None
        is_valid = coalesce(
            has_endpoints() & is_valid_length(col("weight")), lit(False)
        )
        if edges.filter(~is_valid).count():
            return None
        return cls(
            edges,
            partitions_for(edges.sparkSession, distribution.rows, EDGES_PER_BLOCK),
        )

    def distances(self, targets: Sequence[int]) -> DataFrame:
        return self._search(targets)

    def with_hops(self, targets: Sequence[int]) -> DataFrame:
        """Search and append ``hops`` to each label: the minimum number of edges on a shortest route."""
        return self._search(targets, "hops")

    def with_next_hops(
        self, targets: Sequence[int], settled: bool = False
    ) -> DataFrame:
        """Search and append ``next_hop`` to each label: the smallest of the neighbours that first gave the final distance.

        If ``settled``, it is chosen from the neighbours' final labels instead. The results differ only through rounding.
        """
        return self._search(targets, "next_hop", settled=settled)

    def route_steps(self, target: int, slack: float) -> DataFrame:
        """Return checkpointed ``(node, dist, hops, next_hop)``; labels beaten by at most ``slack`` have a null ``dist``."""
        fields = {"node": "long", "dist": "double", "hops": "int", "next_hop": "long"}
        with self._searched(
            [target], partial(block_tasks.seed, [target], True, slack=slack)
        ) as state_rdd:
            return pin(
                _from_arrow_batches(
                    self.edges.sparkSession,
                    state_rdd.mapPartitions(block_tasks.route_steps),
                    fields,
                )
            )

    def _search(
        self, targets: Sequence[int], *extra_fields: str, settled: bool = False
    ) -> DataFrame:
        spark = self.edges.sparkSession
        types = {"dist": "double", "hops": "int", "next_hop": "long"}
        fields = {
            f"{name}_{search}": types[name]
            for search in range(len(targets))
            for name in ("dist", *extra_fields)
        }
        fields = {"node": "long", **fields}
        seed = partial(
            block_tasks.seed, list(targets), "next_hop" in extra_fields and not settled
        )
        with self._searched(targets, seed) as state_rdd:
            if settled:
                messages = state_rdd.mapPartitions(block_tasks.full_news).partitionBy(
                    self.blocks
                )
                state_rdd = state_rdd.union(messages).mapPartitions(block_tasks.settle)
            reached_nodes = pin(
                _from_arrow_batches(
                    spark,
                    state_rdd.mapPartitions(partial(block_tasks.reached, list(fields))),
                    fields,
                )
            )
        labels = [
            struct(
                col(f"dist_{search}").alias("dist"),
                lit(target).cast("long").alias("target"),
                *[col(f"{name}_{search}").alias(name) for name in extra_fields],
            )
            for search, target in enumerate(targets)
        ]
        return reached_nodes.select("node", array(*labels).alias("labels"))

    @contextmanager
    def _searched(self, targets: Sequence[int], seed: Callable) -> Iterator[RDD]:
        """Yield every block's outgoing edges and final labels. Their caches and checkpoints are released on exit."""
        get_checkpoint_root(self.edges.sparkSession)
        with ExitStack() as stack:
            out_edges = _cache_rdd(self._exits(targets), stack)
            yield out_edges.union(
                self._converged(
                    out_edges,
                    out_edges.mapPartitions(seed, preservesPartitioning=True),
                    stack,
                )
            )

    def _exits(self, targets: Sequence[int]) -> RDD:
        # A self-loop changes no distance, and ensures that a target is indexed even if it has no outgoing edges.
        self_loops = [(target, target, 0.0) for target in targets]
        edges = self.edges.union(
            literal_table(
                self.edges.sparkSession, self_loops, "src long, dst long, weight double"
            )
        )
        src_block, dst_block = (
            pmod(xxhash64(endpoint), lit(self.blocks)).cast("int")
            for endpoint in ("src", "dst")
        )
        partitioned = edges.repartitionById(self.blocks, src_block).withColumns(
            {"block": src_block, "dst_block": dst_block}
        )
        indexed = (
            _to_arrow_batches(partitioned)
            .mapPartitions(block_tasks.index_exits)
            .partitionBy(self.blocks)
        )
        return indexed.mapPartitions(
            block_tasks.add_listeners, preservesPartitioning=True
        )

    def _converged(self, out_edges: RDD, labels: RDD, stack: ExitStack) -> RDD:
        """Run rounds until no messages remain. The RDDs are co-partitioned, so a union combines them block by block."""
        cache_stack = stack.enter_context(ExitStack())
        checkpoint_stack = stack.enter_context(ExitStack())
        for round_number in count(1):
            with cache_stack.pop_all() as stale_resources:
                _cache_rdd(labels, cache_stack)
                if round_number % ROUNDS_PER_CHECKPOINT == 0:
                    stale_resources.enter_context(checkpoint_stack.pop_all())
                    labels.checkpoint()
                    checkpoint_stack.callback(
                        discard_rdd, self.edges.sparkSession, labels
                    )
                messages = labels.mapPartitions(block_tasks.latest_news).partitionBy(
                    self.blocks
                )
                if not messages.count():
                    return labels
            relax = partial(block_tasks.relax, round_number)
            labels = (
                out_edges.union(labels)
                .union(messages)
                .mapPartitions(relax, preservesPartitioning=True)
            )


def explode_targets(nodes: DataFrame, *extra_fields: str) -> DataFrame:
    """Explode ``labels`` into ``(node, target, dist, *extra_fields)`` rows, dropping unreachable targets."""
    labels = nodes.select("node", inline_outer("labels")).filter("dist IS NOT NULL")
    return labels.select("node", "target", "dist", *extra_fields)


def _cache_rdd(rdd: RDD, stack: ExitStack) -> RDD:
    stack.callback(rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
    return rdd


def _to_arrow_batches(rows: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD of Arrow batches, avoiding a Python object per row."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch({"batch": [pickle.dumps(batch)]}) for batch in batches)

    return rows.mapInArrow(serialize, "batch binary").rdd.map(
        lambda row: pickle.loads(row.batch)
    )


def _from_arrow_batches(
    spark: SparkSession, batches: RDD, fields: dict[str, str]
) -> DataFrame:
    def serialize(batch: pa.RecordBatch) -> Iterator[tuple[bytes]]:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield (
                pickle.dumps(
                    (batch.slice(offset, ROWS_PER_BATCH).serialize(), batch.schema)
                ),
            )

    def deserialize(serialized: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.ipc.read_record_batch(*pickle.loads(payload.as_py()))
            for batch in serialized
            for payload in batch[0]
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return spark.createDataFrame(batches.flatMap(serialize), "batch binary").mapInArrow(
        deserialize, schema
    )
