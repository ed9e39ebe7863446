"""Edge lists as text files with one ``edge_id src dst weight`` line per edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    raise_error,
    replace,
    struct,
    when,
)

from homeward.functions.text import (
    EDGE_FIELD_COUNT,
    format_decimal,
    split_edge_fields,
    is_blank,
    to_node,
    parse_weight,
)
from homeward.runtime.numbering import add_row_numbers_presorted

STATUS_OK = "ok"
STATUS_BLANK = "blank"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line)`` for every line under ``path``. Large files are split across tasks."""
    return _scan(spark, path).select("file_name", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line_no, line)``, numbered from 1 in each file. Writes one checkpoint."""
    numbered_df = add_row_numbers_presorted(
        _scan(spark, path), ["file_name"], ["offset"]
    )
    return numbered_df.select("file_name", col("position").alias("line_no"), "line")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``status``, ``src``, ``dst`` and ``weight``.

    The status is the first match among ``blank``, ``short``, ``bad_node``, ``bad_weight`` and
    ``ok``. The three parsed values are null unless it is ``ok``. The edge id and any fields after
    the weight are ignored.
    """
    line, fields = col("line"), col("_fields")
    typed_df = lines_df.withColumn("_fields", split_edge_fields(line)).withColumns(
        {
            "src": to_node(get(fields, 1)),
            "dst": to_node(get(fields, 2)),
            "weight": parse_weight(get(fields, 3)),
        }
    )
    status = (
        when(is_blank(line), STATUS_BLANK)
        .when(array_size(fields) < EDGE_FIELD_COUNT, "short")
        .when(col("src").isNull() | col("dst").isNull(), "bad_node")
        .when(col("weight").isNull(), "bad_weight")
        .otherwise(STATUS_OK)
    )
    value_cols = [
        when(col("status") == STATUS_OK, col(name)).alias(name)
        for name in ("src", "dst", "weight")
    ]
    # The generator blocks predicate pushdown, which would repeat the parsing for each field reference in a filter.
    parsed_cols = inline(array(struct("status", *value_cols)))
    return typed_df.withColumn("status", status).select(*lines_df.columns, parsed_cols)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(src, dst, weight)`` from edge files. Blank lines are skipped and a malformed line fails the read."""
    error_message = concat(
        "status", lit(" edge line in "), "file_name", lit(": "), "line"
    )
    is_valid = when(
        col("status").isin(STATUS_OK, STATUS_BLANK), col("status") == STATUS_OK
    ).otherwise(raise_error(error_message))
    return (
        parse_lines(read_lines(spark, path))
        .filter(is_valid)
        .select("src", "dst", "weight")
    )


def write_edges(edges_df: DataFrame, path: str) -> None:
    """Write valid ``(edge_id, src, dst, weight)`` rows as edge files that round-trip exactly."""
    line = concat_ws(" ", "edge_id", "src", "dst", format_decimal(col("weight")))
    edges_df.select(line).write.text(path)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` of each row as one line of text; a null becomes a blank line."""
    lines_df.select(replace("line", lit("\n"), lit(" "))).write.text(path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    # Only a line feed terminates a line. A carriage return is treated as ordinary whitespace.
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line"),
    )
