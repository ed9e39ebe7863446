"""Validation expressions for the rows of an edge table."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above all numbers), and null for null input."""
    return (value > -math.inf) & (value < math.inf)


def has_endpoints() -> Column:
    return col("src").isNotNull() & col("dst").isNotNull()


def is_valid_length(value: Column) -> Column:
    """Return whether a value is finite and non-negative."""
    return (value >= 0) & (value < math.inf)


def rejection_reason() -> Column:
    """Return why an edge row is invalid, or null if it connects two distinct nodes and has a valid length."""
    weight = col("weight")
    return (
        when(~has_endpoints(), "missing_end")
        .when(weight.isNull(), "missing_weight")
        .when(~is_finite(weight), "non_finite_weight")
        .when(weight < 0, "negative_weight")
        .when(col("src") == col("dst"), "self_loop")
    )
