"""Sessionization (gaps and islands) by key, used for episodes, sessions, outages and downtime periods.

Partial sessions are first computed in parallel within short time slices. Only the first and last partial
session of a slice can extend into an adjacent slice, so the per-key merge window sees at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName, as_column
from pulseward.functions.times import floor_time, micros_between, duration_micros
from pulseward.operators.ordered import get_time_slice

BUCKETS_PER_SLICE = 360


@dataclass(frozen=True)
class Measure:
    """A session aggregate. `combine(value, order_col)` must work on both input rows and its own partial results."""

    value: ColumnOrName
    combine: Callable[[str, str], Column]


def total(value: ColumnOrName) -> Measure:
    """Return a measure that sums `value` over a session."""
    return Measure(value, lambda name, _: F.sum(name))


def max_measure(value: ColumnOrName) -> Measure:
    """Return a measure that takes the maximum of `value` over a session."""
    return Measure(value, lambda name, _: F.max(name))


def first_measure(value: ColumnOrName) -> Measure:
    """Return a measure that takes `value` from the first row of a session."""
    return Measure(value, F.min_by)


def _aggregate_measures(measures: dict[str, Measure], order_col: str) -> list[Column]:
    return [
        measure.combine(name, order_col).alias(name)
        for name, measure in measures.items()
    ]


def _measure_input_columns(measures: dict[str, Measure]) -> list[Column]:
    return [as_column(measure.value).alias(name) for name, measure in measures.items()]


def _continues_previous(window: WindowSpec, max_gap: timedelta | None) -> Column:
    previous_end = F.lag("last_ts").over(window)
    same_state = previous_end.isNotNull() & F.col("state").eqNullSafe(
        F.lag("state").over(window)
    )
    if max_gap is None:
        return same_state
    return same_state & (
        micros_between(previous_end, "first_ts") <= duration_micros(max_gap)
    )


def _merge_continuations(
    flagged: DataFrame,
    partition_cols: Sequence[str],
    window: WindowSpec,
    measures: dict[str, Measure],
) -> DataFrame:
    """Merge each row flagged `_continues` into the preceding row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn(
            "_piece", F.count_if(~F.col("_continues")).over(cumulative_window)
        )
        .groupBy(*partition_cols, "_piece", "state")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("next_ts", "_row").alias("next_ts"),
            *_aggregate_measures(measures, "_row"),
        )
    )


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    slice_width: timedelta,
    state: ColumnOrName | None = None,
    max_gap: timedelta | None = None,
    span: tuple[str, str] = ("ts", "ts"),
    tie_break: str | None = None,
    **measures: Measure,
) -> DataFrame:
    """Return one row per session: a maximal run of a key's rows with equal `state` and no gap over `max_gap`.

    Each input row covers the interval from `span[0]` to `span[1]`, and intervals must not overlap. Rows are
    ordered by time, then `tie_break`. The output has the keys, `state`, `first_ts`, `last_ts`, `next_ts`
    (the start of the key's next session, or null) and the measures.
    """
    sliced = rows.select(
        *keys,
        get_time_slice(rows, span[0], slice_width).alias("_slice"),
        (F.lit(True) if state is None else as_column(state)).alias("state"),
        F.col(span[0]).alias("first_ts"),
        F.col(span[1]).alias("last_ts"),
        (F.col(tie_break) if tie_break else F.lit(0)).alias("_tie"),
        *_measure_input_columns(measures),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("first_ts", "_tie")
    flagged = sliced.withColumns(
        {
            "_row": F.row_number().over(slice_window),
            "_continues": _continues_previous(slice_window, max_gap),
            "next_ts": F.lead("first_ts").over(slice_window),
        }
    )
    partial_sessions = _merge_continuations(
        flagged, [*keys, "_slice"], slice_window, measures
    )

    # Interior sessions are final and stay partitioned by slice; boundary sessions share the null `_lane` partition.
    is_first_in_slice = F.col("_piece") == 1
    with_merge_key = partial_sessions.withColumn(
        "_lane", F.when(~is_first_in_slice & F.isnotnull("next_ts"), F.col("_slice"))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_slice", "_piece")
    flagged = with_merge_key.withColumns(
        {
            "_row": F.row_number().over(merge_window),
            "_continues": is_first_in_slice
            & _continues_previous(merge_window, max_gap),
            "next_ts": F.coalesce("next_ts", F.lead("first_ts").over(merge_window)),
        }
    )
    return _merge_continuations(flagged, [*keys, "_lane"], merge_window, measures).drop(
        "_lane", "_piece"
    )


def aggregate_time_buckets(
    rows: DataFrame, keys: Sequence[str], width: timedelta, **measures: Measure
) -> DataFrame:
    """Aggregate each key's rows into one interval (`first_ts`, `last_ts`) per fixed-width time bucket.

    A bucket cannot contain a gap longer than `width`, so buckets can replace the raw rows when detecting such
    gaps. The aggregation runs map-side, and the output row count per key is bounded by the time range alone.
    """
    return (
        rows.select(*keys, "ts", *_measure_input_columns(measures))
        .groupBy(*keys, floor_time("ts", width).alias("_cell"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *_aggregate_measures(measures, "ts"),
        )
        .drop("_cell")
    )


def sessions(
    rows: DataFrame, keys: Sequence[str], max_gap: timedelta, **measures: Measure
) -> DataFrame:
    """Group each key's `ts` values into sessions, splitting only at gaps longer than `max_gap`."""
    return sessionize(
        aggregate_time_buckets(rows, keys, max_gap, **measures),
        keys,
        span=("first_ts", "last_ts"),
        max_gap=max_gap,
        slice_width=max_gap * BUCKETS_PER_SLICE,
        **{name: Measure(name, measure.combine) for name, measure in measures.items()},
    ).drop("state")
