"""Expressions for parsing edge lines and formatting distances and routes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    split,
    when,
)

from homeward.functions.weights import is_finite

# Edge line format: "edge_id src dst weight", delimited by ASCII whitespace.
WHITESPACE = " \t\n\x0b\f\r"
EDGE_FIELD_COUNT = 4
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Report format: tab-separated node, distance and route, with the route's node ids joined by arrows.
FIELD_SEPARATOR = "\t"
ROUTE_SEPARATOR = "->"


def is_blank(line: Column) -> Column:
    return line.isNull() | ~line.rlike(r"\S")


def split_edge_fields(line: Column) -> Column:
    """Split a line into its first four fields, leaving any remainder unsplit as a fifth."""
    return split(btrim(line, lit(WHITESPACE)), r"\s+", EDGE_FIELD_COUNT + 1)


def to_node(field: Column) -> Column:
    """Parse a signed 64-bit integer, or return null. Stricter than a cast, which trims control characters."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def parse_weight(field: Column) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which accepts ``1d`` and ``0x1p3``."""
    value = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def format_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest decimal string that round-trips, e.g. ``2.0``, ``1.0E-4``, ``1.0E7``.

    Before Java 19, a cast emits extra digits for some numbers in scientific notation, e.g. 2.0E23
    becomes 1.9999999999999998E23. These are rounded to the fewest digits that still round-trip.
    """
    cast_str = value.cast("string")
    candidates = [format_string(f"%.{digits}E", value) for digits in (14, 15, 16)]
    shortest = coalesce(
        *[when(text.try_cast("double") == value, text) for text in candidates], cast_str
    )
    normalized = regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return when(cast_str.contains("E"), normalized).otherwise(cast_str)


def format_route(path_col: str) -> Column:
    """Join the node ids in the array column ``path_col`` with arrows."""
    return array_join(col(path_col).cast("array<string>"), ROUTE_SEPARATOR)


def report_line() -> Column:
    """Format the ``node``, ``dist`` and ``path`` columns as a report line."""
    return concat_ws(
        FIELD_SEPARATOR, "node", format_decimal(col("dist")), format_route("path")
    )
