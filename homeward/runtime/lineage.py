"""Utilities for truncating DataFrame lineage in ways that tolerate executor loss."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeward.runtime.folders import escape_glob, scratch_folder, get_checkpoint_root

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_table_owner: ContextVar[ExitStack | None] = ContextVar("table_owner", default=None)
_checkpoint_owner: ContextVar[ExitStack | None] = ContextVar(
    "checkpoint_owner", default=None
)


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if cleanup_stack := _checkpoint_owner.get():
        cleanup_stack.callback(discard, checkpointed_df)
    return checkpointed_df


def checkpoint_lazily(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` lazily, so that downstream plans start from a leaf node.

    Spark writes only the last checkpoint in a chain, so several lazy checkpoints followed by one
    :func:`pin` run as a single job and write once.
    """
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=False)


def release_shuffles(rows: DataFrame) -> None:
    """Delete the shuffle files upstream of already checkpointed ``rows``, back to the nearest caches and checkpoints.

    Spark otherwise keeps them until the next driver garbage collection, so they would accumulate in a loop.
    """
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def discard(pinned: DataFrame) -> None:
    """Delete a checkpoint that the caller created. ``pinned`` may be a projection of it."""
    leaf_plan = pinned._jdf.logicalPlan().collectLeaves().head()
    _remove_checkpoint(pinned.sparkSession, leaf_plan.rdd().getCheckpointFile().get())


def discard_rdd(spark: SparkSession, checkpointed: RDD) -> None:
    """Delete an RDD checkpoint that the caller requested, if it was materialized."""
    if checkpoint_dir := checkpointed.getCheckpointFile():
        _remove_checkpoint(spark, checkpoint_dir)


def _remove_checkpoint(spark: SparkSession, checkpoint_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table on shared storage and read them back.

    Unlike a checkpoint, a table has accurate size statistics and supports column pruning. Iterative
    self-joins need this, because their size estimate would otherwise be squared on every iteration.
    The table is deleted when the enclosing :func:`working_tables` block or :func:`frees_tables` call ends.
    """
    return save_table(rows, _new_table_path(rows.sparkSession, _table_owner.get()))


def store_and_clean_up(
    func: Callable[Arguments, DataFrame],
    *args: Arguments.args,
    **kwargs: Arguments.kwargs,
) -> DataFrame:
    """:func:`store` the result of ``func``, then delete the intermediate tables and checkpoints it created.

    A job that repeats a large step this way needs disk space for only one run at a time.
    """
    outer_stack = _table_owner.get()
    with working_tables(), ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _checkpoint_owner.reset, _checkpoint_owner.set(cleanup_stack)
        )
        result_df = func(*args, **kwargs)
        result_df = save_table(
            result_df, _new_table_path(result_df.sparkSession, outer_stack)
        )
    # Spark deletes the shuffle files of a completed write only after its plan is garbage collected.
    gc.collect()
    result_df.sparkSession._jvm.System.gc()
    return result_df


def _new_table_path(spark: SparkSession, cleanup_stack: ExitStack | None) -> str:
    if cleanup_stack is None:
        raise RuntimeError(
            "a working table needs an enclosing working_tables() block that removes it"
        )
    return cleanup_stack.enter_context(scratch_folder(spark, "table")).path


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the temporary tables stored inside the block on exit. :func:`pin` any result that must outlive them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_table_owner.reset, _table_owner.set(cleanup_stack))
        yield


def frees_tables(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Run ``job`` in a :func:`working_tables` block and checkpoint a DataFrame result, unless already inside such a block."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        if _table_owner.get() is not None:
            return job(*args, **kwargs)
        with working_tables():
            result = job(*args, **kwargs)
            return pin(result) if isinstance(result, DataFrame) else result

    return wrapper


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def counting(rows: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows matching each SQL condition during the next action."""
    observation = Observation()
    metrics = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return rows.observe(observation, *metrics), observation


class LoopCheckpoints:
    """Tracks the checkpoints written by a loop so that superseded ones can be deleted."""

    def __init__(self) -> None:
        self._written: list[DataFrame] = []

    def pin(self, rows: DataFrame, keeping: DataFrame | None = None) -> DataFrame:
        """Checkpoint ``rows``, then delete this loop's previous checkpoints except ``keeping``."""
        checkpointed_df = pin(rows)
        for previous_df in self._written:
            if previous_df is not keeping:
                discard(previous_df)
        self._written = [
            checkpointed_df,
            *(previous_df for previous_df in self._written if previous_df is keeping),
        ]
        return checkpointed_df


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
