"""Joins on skewed data, where one key may hold a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never inside the search loop. This module detects hot keys from a sample and salts them explicitly.
The sample affects only partitioning, never which rows are returned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from homeward.runtime.settings import MAX_ROWS_PER_TASK, get_hot_key_threshold

SHARD = "_shard"
# A key at the hot-key threshold appears about SIGHTINGS times in the sample and is split into MIN_SHARDS shards.
SIGHTINGS = 100
MIN_SHARDS = 16
MAX_HOT_KEYS = 2_000
MAX_SHARDS = 100_000
MAX_LISTED_KEYS = 1_000
# The Bloom filter uses one 64-bit word per KEYS_PER_WORD keys, capped at a size that is safe to broadcast.
KEYS_PER_WORD, MAX_FILTER_WORDS = 4, 750_000


@dataclass(frozen=True)
class KeyDistribution:
    """A table's estimated row count and the number of shards needed for each hot key.

    Keys are identified by their hash. Keys outside the ``MAX_HOT_KEYS`` most frequent hold too small
    a share of the table to matter and are joined without salting.
    """

    keys: tuple[str, ...]
    rows: int
    shards: Mapping[int, int]

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int = MAX_ROWS_PER_TASK,
    ) -> KeyDistribution:
        """Sample ``rows`` to find hot keys: those that alone would fill a task of up to ``rows_per_task`` rows."""
        min_threshold = get_hot_key_threshold(rows.sparkSession)
        fraction = min(1.0, SIGHTINGS / min_threshold)
        top_keys = (
            rows.select(xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
            .agg(expr(f"count(*) / {fraction}D AS size"))
            .filter(f"size > {min_threshold} OR key IS NULL")
            .orderBy(desc("size"), "key")
            .take(MAX_HOT_KEYS + 1)
        )
        key_sizes = {key: size for key, size in top_keys}
        total_rows = round(key_sizes.pop(None, 0))
        threshold = get_hot_key_threshold(rows.sparkSession, total_rows, rows_per_task)
        shard_counts = {
            key: math.ceil(MIN_SHARDS * size / threshold)
            for key, size in key_sizes.items()
            if size > threshold
        }
        return cls(
            tuple(keys),
            total_rows,
            {key: min(count, MAX_SHARDS) for key, count in shard_counts.items()},
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SHARD] if self.shards else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its shards.

        The salt depends on a row's values and input partition, not on its position in that partition.
        This spreads duplicate rows as well, and keeps the assignment deterministic across task retries.
        """
        if not self.shards:
            return rows
        return rows.withColumn(
            SHARD, pmod(xxhash64("*", spark_partition_id()), self.shard_count())
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the other join side's rows for each hot key once per shard."""
        if not self.shards:
            return lookup_df
        return lookup_df.withColumn(
            SHARD, explode(sequence(lit(0), self.shard_count() - 1))
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return replicated rows")
        return (
            self.scatter(rows)
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop(SHARD)
        )

    def shard_count(self) -> Column:
        """Return the number of shards for each row's key, 1 unless it is hot. Requires at least one hot key."""
        hash_sql = f"xxhash64({', '.join(self.keys)})"
        hot_keys_sql = ", ".join(f"{key_hash}L" for key_hash in self.shards)
        map_entries_sql = ", ".join(
            f"{key_hash}L, {count}L" for key_hash, count in self.shards.items()
        )
        return expr(
            f"IF({hash_sql} IN ({hot_keys_sql}), map({map_entries_sql})[{hash_sql}], 1L)"
        )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Detecting hot keys takes an extra scan of ``rows``, so checkpoint it first if it is expensive to compute.
    """
    return KeyDistribution.measure(rows, on).join(rows, lookup_df, how)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match the materialized table ``keys`` on all its columns, plus a few false positives.

    The Bloom filter is applied before any shuffle, so the exact join that follows shuffles few rows.
    """
    return split_by_bloom_filter(rows, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass :func:`apply_bloom_filter` and those guaranteed to have no match."""
    # Cast the keys first, because equal values of different types hash differently.
    keys = keys.select(
        *[
            col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in keys.columns
        ]
    )
    num_words = min(MAX_FILTER_WORDS, keys.count() // KEYS_PER_WORD + 1)
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    might_match = (word_index == col("_word")) & expr(f"({bitmask_sql}) & ~_bits = 0")
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )


def with_keys(rows: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose integer column ``key_col`` has a value in the single-column table ``keys``."""
    return split_by_keys(rows, key_col, keys)[0]


def split_by_keys(
    rows: DataFrame, key_col: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those matched by :func:`with_keys` and the unmatched rest.

    Up to ``MAX_LISTED_KEYS`` keys become an ``IN`` filter, which avoids a shuffle and lets a scan of a sorted
    table skip most pages. Larger key sets fall back to a join.
    """
    keys = keys.toDF(key_col).dropna().distinct()
    key_literals = [f"{key}L" for (key,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_literals) > MAX_LISTED_KEYS:
        distribution = KeyDistribution.measure(rows, [key_col])
        return distribution.join(rows, keys, "left_semi"), distribution.join(
            rows, keys, "left_anti"
        )
    predicate = f"{key_col} IN ({', '.join(key_literals)})" if key_literals else "false"
    return rows.filter(predicate), rows.filter(f"({predicate}) IS NOT TRUE")
