"""Deduplicate stored readings into *points*: one heart rate per bed and timestamp (last write wins)."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import in_trailing_window

POINT_KEY = ("bed_number", "ts")


def is_complete() -> Column:
    """Return whether a reading has a non-null bed number, timestamp and heart rate."""
    return F.expr(
        "bed_number IS NOT NULL AND ts IS NOT NULL AND heart_rate IS NOT NULL"
    )


def _latest_rate() -> Column:
    return F.max_by("heart_rate", "seq").alias("heart_rate")


def get_latest_points(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated points (`bed_number`, `ts`, `heart_rate`), plus any bed-dependent `carry` columns."""
    return (
        readings.filter(is_complete()).groupBy(*POINT_KEY, *carry).agg(_latest_rate())
    )


def get_latest_writes(readings: DataFrame) -> DataFrame:
    """Return deduplicated points with their latest `seq`, number of `versions` and a `conflicting` flag."""
    return (
        readings.filter(is_complete())
        .groupBy(*POINT_KEY)
        .agg(
            F.max("seq").alias("seq"),
            _latest_rate(),
            F.count("*").alias("versions"),
            (F.min("heart_rate") != F.max("heart_rate")).alias("conflicting"),
        )
    )


def get_recent_points(
    readings: DataFrame, lookback: timedelta, as_of: datetime
) -> DataFrame:
    """Return the points in `[as_of - lookback, as_of)`. The time filter is pushed down to the scan."""
    return get_latest_points(readings.filter(in_trailing_window("ts", lookback, as_of)))


def get_recent_points_for_all_beds(
    readings: DataFrame, lookback: timedelta, as_of: datetime
) -> DataFrame:
    """Like `get_recent_points`, plus one row with a null `ts` for each bed that has points outside the window.

    This keeps inactive beds in the result with a single scan. Their history is aggregated before the shuffle.
    """
    ts_in_window = F.when(in_trailing_window("ts", lookback, as_of), F.col("ts")).alias(
        "ts"
    )
    return (
        readings.filter(is_complete())
        .groupBy("bed_number", ts_in_window)
        .agg(_latest_rate())
    )
