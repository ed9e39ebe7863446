"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Documents are split into bounded-size *shards* within their partitions, and a
:class:`~homeward.llm.block_index.BlockIndex` is built and stored once per shard. Queries run against the stored shards
in bounded-size batches. Each batch searches a few shards first, and the k-th score found there becomes the threshold
for pruning blocks and hits in the remaining shards. Documents are never reshuffled, regardless of the query count.

Rows with a null id, vector or vector component are ignored. Every other row, including duplicates, is a separate
candidate or query. Shorter vectors are zero-padded. Ties are broken by the smaller id. The result is empty if there are
no queries or no documents. Scores that could overflow 64 bits raise an error. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from homeward.llm.block_index import NO_SCORE, BlockIndex
from homeward.runtime.folders import escape_glob
from homeward.runtime.lineage import frees_tables, literal_table, save_table, store

BLOCK_SIZE = 64
# Approximate number of vector components per shard and per broadcast query batch.
SHARD_COMPONENTS = BATCH_COMPONENTS = 1 << 21
BOUNDS_AT_ONCE = 1 << 20

_SHARDS = ", ".join(f"{field.name} binary" for field in fields(BlockIndex))
_HITS = "query long, query_id long, vec_id long, score long, own boolean"


def quantise(embedding: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component. Non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * scale))

    return transform(embedding, quantise_component)


@frees_tables
def top_k(
    queries: DataFrame, documents: DataFrame, k: int, skip_own: bool = False
) -> DataFrame:
    """Run :meth:`VectorIndex.search` on a temporary index built for this call."""
    return VectorIndex(store(_build_shards(documents, BLOCK_SIZE))).search(
        queries, k, skip_own
    )


@dataclass(frozen=True)
class VectorIndex:
    """A stored index with one row per shard. Documents and queries need a ``vec_id`` and an integer ``vector``."""

    shards: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, block_size: int = BLOCK_SIZE
    ) -> VectorIndex:
        return cls(save_table(_build_shards(documents, block_size), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VectorIndex:
        return cls(spark.read.parquet(escape_glob(path)))

    @frees_tables
    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` documents, or all if there are fewer.

        With ``skip_own``, the queries are rows of the indexed documents, and one self-match is excluded per query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        fetch_k = k + skip_own
        queries = store(
            _filter_valid_vectors(queries).withColumn(
                "query", monotonically_increasing_id()
            )
        )
        num_queries, max_dim = queries.agg(count("*"), F.max(size("vector"))).first()
        num_batches = math.ceil(
            num_queries * max(max_dim or 0, fetch_k) / BATCH_COMPONENTS
        )
        # Use a single pass if all shards can be searched in parallel.
        num_shards = self.shards.count()
        stride = (
            math.isqrt(num_shards)
            if num_shards > spark.sparkContext.defaultParallelism
            else 1
        )
        hits = literal_table(spark, [], _HITS)
        for batch_idx in range(num_batches):
            batch = queries.filter(
                pmod(xxhash64("query"), lit(num_batches)) == batch_idx
            )
            hits = hits.union(self._two_passes(batch, fetch_k, stride))
        if skip_own:
            self_match_count = count_if("own").over(
                _ranking_window().rowsBetween(Window.unboundedPreceding, 0)
            )
            hits = (
                _first(hits, fetch_k)
                .withColumn("own_so_far", self_match_count)
                .filter("NOT own OR own_so_far > 1")
            )
        return _first(hits, k).select("query_id", "rank", "vec_id", "score")

    def _two_passes(self, batch: DataFrame, k: int, stride: int) -> DataFrame:
        in_first_pass = col("shard") % stride == 0
        hits = store(
            _first(
                _hits(
                    self.shards.filter(in_first_pass),
                    batch.withColumn("beaten", lit(NO_SCORE)),
                    k,
                ),
                k,
            )
        )
        if stride == 1:
            return hits.drop("rank")
        thresholds = hits.filter(col("rank") == k).selectExpr(
            "query", "score - 1 AS beaten"
        )
        batch_with_thresholds = batch.join(thresholds, "query", "left").fillna(
            {"beaten": NO_SCORE}
        )
        return hits.drop("rank").union(
            store(_hits(self.shards.filter(~in_first_pass), batch_with_thresholds, k))
        )


def _build_shards(documents: DataFrame, block_size: int) -> DataFrame:
    if block_size < 1:
        raise ValueError("block_size must be at least 1")

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _batch_into_shards(batches):
            index = BlockIndex.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), block_size
            )
            yield pa.RecordBatch.from_pylist([index.to_row()])

    valid_rows = _filter_valid_vectors(documents)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        valid_rows.repartition(parallelism)
        if 0 < len(documents.inputFiles()) < parallelism
        else valid_rows
    )
    return partitioned.mapInArrow(build_indexes, _SHARDS).withColumn(
        "shard", xxhash64("ids")
    )


def _batch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, max_dim = [], 1
    for batch in batches:
        max_dim = max(max_dim, pc.max(batch["vector"].value_lengths()).as_py() or 0)
        rows = pa.Table.from_batches([*pending, batch])
        rows_per_shard = max(1, SHARD_COMPONENTS // max_dim)
        while len(rows) >= rows_per_shard:
            yield rows[:rows_per_shard]
            rows = rows[rows_per_shard:]
        pending = rows.to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _hits(shards: DataFrame, batch: DataFrame, k: int) -> DataFrame:
    """Return each task's top ``k`` hits per query in a bounded batch, keeping only scores above ``beaten``."""
    broadcast_batch = batch.sparkSession.sparkContext.broadcast(batch.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, thresholds = (
            broadcast_batch.value[name].to_numpy()
            for name in ("query", "vec_id", "beaten")
        )
        queries = _to_matrix(broadcast_batch.value["vector"])
        best_ids = np.zeros((len(ids), k), np.int64)
        best_scores = np.repeat(thresholds[:, None], k, axis=1)
        for shard_row in (row for rows in batches for row in rows.to_struct_array()):
            index = BlockIndex.from_row(shard_row.as_py())
            slice_size = max(1, BOUNDS_AT_ONCE // max(index.blocks, k))
            for query_slice in (
                slice(start, start + slice_size)
                for start in range(0, len(ids), slice_size)
            ):
                index.improve(
                    queries[query_slice],
                    best_ids[query_slice],
                    best_scores[query_slice],
                )
        query_idx, hit_idx = np.nonzero(best_scores > thresholds[:, None])
        hit_ids = best_ids[query_idx, hit_idx]
        scores = best_scores[query_idx, hit_idx]
        is_self_match = (hit_ids == ids[query_idx]) & (
            scores == (queries * queries).sum(axis=1)[query_idx]
        )
        columns = {
            "query": keys[query_idx],
            "query_id": ids[query_idx],
            "vec_id": hit_ids,
            "score": scores,
            "own": is_self_match,
        }
        yield pa.record_batch(columns)

    return shards.drop("shard").mapInArrow(search_partition, _HITS)


def _ranking_window() -> WindowSpec:
    return Window.partitionBy("query").orderBy(desc("score"), "vec_id")


def _first(hits: DataFrame, k: int) -> DataFrame:
    return hits.withColumn("rank", row_number().over(_ranking_window())).filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_rows.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
