"""Row key, sampling and join helpers for tables whose ids may be null or duplicated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from homeward.runtime.lineage import pin
from homeward.runtime.skew import skew_join

MAX_BROADCAST_BYTES = 8 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null key shared only by exact duplicate rows. It sorts by ``doc_id``, nulls last."""
    values = [column(name).cast("string") for name in docs.columns]
    content_hash = xxhash64(*values, *[value.isNull() for value in values])
    return struct(
        isnull("doc_id").alias("unnamed"), col("doc_id"), content_hash.alias("content")
    )


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, independently of row order and partitioning."""
    uniform_hash = xxhash64(lit(seed), *rows.columns) / 2.0**64 + 0.5
    # Filter out most rows before the shuffle, oversampling slightly to allow for sampling variance.
    fraction = (limit + 6 * math.sqrt(limit)) / max(1, rows.count())
    return pin(
        rows.filter(uniform_hash <= fraction)
        .distinct()
        .orderBy(uniform_hash, *rows.columns)
        .limit(limit)
    )


def lookup_texts(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for a bounded sample of ids, taking the lexicographically smallest text per id."""
    matched = docs.select("doc_id", "text").join(
        broadcast(sampled_ids.select("doc_id")), "doc_id", "left_semi"
    )
    return matched.groupBy("doc_id").agg(F.min("text").alias("text"))


def adaptive_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join wide ``rows`` to a ``lookup`` table with one row per key.

    The lookup table is broadcast if its estimated size is small, to avoid a shuffle. Otherwise, hot keys are salted.
    """
    lookup = pin(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, "left")
    return skew_join(rows, lookup, [key], "left")


def group_round_robin(
    rows: DataFrame, index_col: str, num_partitions: int
) -> GroupedData:
    """Group by a zero-based index column, assigning groups to partitions round-robin, since hashing would be uneven."""
    partitioned = rows.withColumn(
        "task", (col(index_col) % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", index_col)
