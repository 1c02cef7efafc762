"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, trunc, when

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

TRAIN, HOLDOUT = "train", "holdout"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    seconds = f"CAST(CAST({time_col} AS TIMESTAMP_NTZ) - {_EPOCH} AS DECIMAL(18, 6))"
    return expr(f"CAST({seconds} * {SECOND} AS BIGINT)")


def from_micros(value: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * value


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`. Also exact for negative values."""
    return value - pmod(value, lit(step))


def month_start(time_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(col(time_col).cast("date"), "month")


def before(time_col: str, cutoff_date: date) -> Column:
    """Return a predicate for timestamps before the start of `cutoff_date`."""
    return expr(f"{time_col} < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'")


def in_split(split: str, holdout_start: date) -> Column:
    """Return an `event_time` predicate for `split` that can be pushed down to the file scan."""
    is_train = before("event_time", holdout_start)
    return is_train if split == TRAIN else ~is_train


def split_name(holdout_start: date) -> Column:
    """Return 'train' if `event_time` is before `holdout_start`, otherwise 'holdout'."""
    return when(in_split(TRAIN, holdout_start), TRAIN).otherwise(HOLDOUT)
