"""UTC hour and week expressions, computed from the epoch so they do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# 1 January 1970 was a Thursday, which is weekday 3 with Monday as 0.
EPOCH_WEEKDAY = 3


def _periods_since_epoch(ts_col: str, period_micros: int) -> Column:
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_micros})) DIV {period_micros}"
    )


def hour_start(ts_col: str) -> Column:
    return timestamp_micros(
        _periods_since_epoch(ts_col, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def hour_of_day(ts_col: str) -> Column:
    return pmod(_periods_since_epoch(ts_col, MICROS_PER_HOUR), lit(24)).cast("int")


def weekday(ts_col: str) -> Column:
    """Return the day of the week, from 0 for Monday to 6 for Sunday."""
    return pmod(
        _periods_since_epoch(ts_col, MICROS_PER_DAY) + EPOCH_WEEKDAY, lit(7)
    ).cast("int")


def week_start_epoch_day(ts_col: str) -> Column:
    """Return the Monday of the timestamp's week, in days since the epoch."""
    return (_periods_since_epoch(ts_col, MICROS_PER_DAY) - weekday(ts_col)).cast("int")
