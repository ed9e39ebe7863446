"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import importlib
import math
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from homeward import queries

TABLES = (
    "edge_lines",
    "edges",
    "targets",
    "edge_changes",
    "planned_links",
    "route_requests",
    "trips",
)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def all_queries():
    """Yield each built-in query paired with its reference SQL, or with None if it has none."""
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if getattr(member, "__module__", None) == module.__name__:
                yield member, getattr(module, f"{name.upper()}_SQL", None)


def run_in_parallel(spark, run_case, cases) -> list:
    """Call ``run_case(session, case)`` for all cases concurrently, since each uses only one core on small tables."""
    with ThreadPoolExecutor(len(cases)) as pool:
        return list(pool.map(lambda case: run_case(spark.newSession(), case), cases))


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in a deterministic sort order that handles nulls and NaN."""
    return sort_rows(arrow_to_rows(frame.toArrow()))


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [_sort_key(value) for value in row],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (1, 0)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        2,
        [_sort_key(item) for item in value] if isinstance(value, list) else value,
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-12, abs_tol=1e-12
        )
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    return type(a) is type(b) and a == b
