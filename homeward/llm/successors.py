"""Pair each document with its successor, using only DataFrame operations and a single shuffle of the texts.

Documents are ordered by ``doc_id`` descending (nulls last) and then by text hash, wrapping around from last to first.
They are range-partitioned by byte size, so null or duplicate ids do not cause skew. The first document of each range,
its *boundary*, is also replicated to the end of the previous range, flagged as ``guest``.

Null texts are treated as empty, and texts are never truncated. Duplicate rows are adjacent. A row with enough
duplicates to fill a range is always a boundary, and those duplicates are counted rather than shuffled. Empty input
gives an empty result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    explode,
    expr,
    first,
    from_json,
    get,
    isnull,
    lead,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from homeward.runtime.lineage import pin
from homeward.runtime.numbering import add_running_totals
from homeward.runtime.settings import MAX_PARTITIONS

RANGE_BYTES = 16 << 20
# Estimated per-row overhead in bytes, added to the size of the text.
ROW_BYTES = 256


def with_successors(docs: DataFrame, **derived: Column) -> DataFrame:
    """Return ``(doc_id, text, next_text)`` for every row of ``(doc_id, text)``. Other columns are ignored.

    Each ``derived`` expression over ``text`` is computed once and appended as both ``<name>`` and ``next_<name>``.
    """
    text = coalesce("text", lit(""))
    sort_key = array(
        isnull("doc_id").cast("long"),
        expr("coalesce(~bigint(doc_id), 0)"),
        xxhash64(text),
    )
    rows = docs.select("doc_id", text.alias("text"), sort_key.alias("key"))
    boundaries, has_duplicates = _range_boundaries(rows)
    num_ranges = max(1, len(boundaries))
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<long>>")
    bucketed = rows.withColumn(
        "range", _binary_search_floor(boundary_array, len(boundaries), F.col("key"))
    )
    is_boundary = F.col("key") == get(boundary_array, F.col("range"))
    if has_duplicates:
        boundary_groups = bucketed.filter(is_boundary).groupBy("range", "doc_id", "key")
        boundary_rows = pin(
            boundary_groups.agg(first("text").alias("text"), count("*").alias("copies"))
        )
        bucketed = bucketed.filter(~is_boundary).unionByName(
            boundary_rows.drop("copies")
        )

    replicated = bucketed.withColumn(
        "guest", explode(when(is_boundary, lit([False, True])).otherwise(lit([False])))
    )
    range_window = Window.partitionBy("range").orderBy("guest", "key")
    paired = (
        replicated.withColumn(
            "range", pmod(F.col("range") - F.col("guest").cast("int"), lit(num_ranges))
        )
        .repartitionById(num_ranges, "range")
        .withColumns(derived)
        .select(
            "doc_id",
            "guest",
            *_current_and_next_columns(
                derived, lambda name: lead(name).over(range_window)
            ),
        )
        .filter("NOT guest")
        .drop("guest")
    )
    if not has_duplicates:
        return paired
    salted = boundary_rows.filter("copies > 1").withColumn(
        "lane", expr(f"explode(sequence(1, least(copies - 1, {num_ranges})))")
    )
    repartitioned = salted.repartition(num_ranges).withColumns(derived)
    duplicates = repartitioned.withColumn(
        "copy", expr(f"explode(sequence(lane, copies - 1, {num_ranges}))")
    )
    return paired.union(
        duplicates.select("doc_id", *_current_and_next_columns(derived, F.col))
    )


def _current_and_next_columns(
    derived: Iterable[str], get_next: Callable[[str], Column]
) -> list[Column]:
    return [
        col
        for name in ("text", *derived)
        for col in (F.col(name), get_next(name).alias(f"next_{name}"))
    ]


def _range_boundaries(rows: DataFrame) -> tuple[list[list[int]], bool]:
    """Return the first key of each range (at most ``MAX_PARTITIONS``) and whether any of those keys is duplicated."""
    size = F.sum(octet_length("text") + ROW_BYTES).alias("bytes")
    key_stats = pin(rows.groupBy("key").agg(size, count("*").alias("copies")))
    total_bytes = key_stats.agg(F.sum("bytes")).first()[0] or 1
    num_ranges = min(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / RANGE_BYTES),
        ),
        MAX_PARTITIONS,
    )
    running_totals = add_running_totals(key_stats, [], ["key"], end=F.col("bytes"))
    first_keys = running_totals.groupBy(
        expr(f"(end - 1) DIV {math.ceil(total_bytes / num_ranges)}")
    ).agg(F.min(struct("key", "copies")))
    boundaries = sorted(boundary for _, boundary in first_keys.collect())
    return [boundary.key for boundary in boundaries], any(
        boundary.copies > 1 for boundary in boundaries
    )


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search for the index of the last element that is less than or equal to ``value``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in range(size.bit_length(), -1, -1)]), lit(0), advance
    )
