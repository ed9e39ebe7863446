"""Session settings that the library reads, or overrides for the duration of a loop."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS_KEY = "spark.homeward.hotKeyRows"
MIN_HOT_KEY_ROWS = 100_000

MIN_ROWS_PER_TASK = 80_000
MAX_ROWS_PER_TASK = 4_000_000
# Shuffle block count is quadratic in the partition count. Above this limit, larger tasks that spill are cheaper.
MAX_PARTITIONS = 50_000

_session_locks: WeakKeyDictionary[SparkSession, AbstractContextManager] = (
    WeakKeyDictionary()
)
_companion_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def get_hot_key_threshold(
    spark: SparkSession, row_count: int = 0, rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the row count above which a join key is salted: by default, the size of one partition."""
    if configured_threshold := spark.conf.get(HOT_KEY_ROWS_KEY, None):
        return int(configured_threshold)
    return max(
        MIN_HOT_KEY_ROWS, row_count // partitions_for(spark, row_count, rows_per_task)
    )


def partitions_for(
    spark: SparkSession, row_count: int, rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Return a partition count that keeps all cores busy without making tasks too small or too large."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(
        2, useful_parallelism, min(MAX_PARTITIONS, math.ceil(row_count / rows_per_task))
    )


def get_companion_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a companion session with the config of ``spark`` plus ``settings``, so the caller's queries are unaffected."""
    with get_session_lock(spark):
        if spark not in _companion_sessions:
            _companion_sessions[spark] = spark.newSession()
        companion_session = _companion_sessions[spark]
    with get_session_lock(companion_session):
        copy_settings(spark, companion_session, settings)
    return companion_session


def copy_settings(
    source: SparkSession, target: SparkSession, overrides: Mapping[str, str]
) -> None:
    for key, value in {
        **source.conf.getAll,
        **overrides,
    }.items() - target.conf.getAll.items():
        target.conf.set(key, value)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is planned with that session's settings."""
    if df.sparkSession is spark:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def get_session_lock(spark: SparkSession) -> AbstractContextManager:
    """Return the lock to hold while overriding a session's settings, so that they are restored in order."""
    return _session_locks.setdefault(spark, threading.RLock())


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
