"""Skew-resistant sliding window computations that avoid sending all rows of a key to a single task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.functions.times import floor_time, shift_time, duration_micros
from pulseward.operators import ordered


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window columns from `build_columns`, which may read up to `max_offset` preceding and following rows.

    Each key's rows are numbered and split into slices of `MAX_ROWS_PER_SLICE`. Rows near a slice boundary are
    replicated into the adjacent slice.
    """
    slice_size = ordered.MAX_ROWS_PER_SLICE
    row_index = F.col("_place")
    slices = F.sequence(
        F.floor(F.greatest(row_index - max_offset, F.lit(0)) / slice_size),
        F.floor((row_index + max_offset) / slice_size),
    )
    return (
        ordered.numbered(df, keys, [order_col], "_place", slice_by=None)
        .withColumn("_slice", F.explode(slices))
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_slice").orderBy(row_index)))
        )
        .filter(F.col("_slice") == F.floor(row_index / slice_size))
        .drop("_slice", "_place")
    )


def _compute_sums_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: Sequence[timedelta],
    sums: Mapping[str, Column],
    slice_width: timedelta,
) -> DataFrame:
    """Compute trailing sums in one sort, as differences of running totals. Each slice overlaps the previous one."""
    own_slice = floor_time(time, slice_width)
    overlap_slice = floor_time(shift_time(time, max(spans)), slice_width)
    slices = F.when(
        own_slice != overlap_slice, F.array(own_slice, overlap_slice)
    ).otherwise(F.array(own_slice))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")

    def running_total(value: Column, lag: timedelta) -> Column:
        return F.sum(value).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -duration_micros(lag))
        )

    def trailing_sum(value: Column) -> Column:
        return running_total(value, timedelta(0)) * len(spans) - sum(
            F.zeroifnull(running_total(value, span)) for span in spans
        )

    return (
        df.select(
            "*", F.unix_micros(time).alias("_at"), F.explode(slices).alias("_slice")
        )
        .withColumns({name: trailing_sum(value) for name, value in sums.items()})
        .filter(own_slice.eqNullSafe(F.col("_slice")))
        .drop("_at", "_slice")
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: Sequence[timedelta],
    sums: Mapping[str, Column],
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Add integer sums over each key's rows in `(time - span, time]`, totalled across all `spans`.

    Each value is added to a running total at its timestamp and subtracted one span later, so no task has to
    process a whole span. Slices are sized by row count by default. If the time range alone bounds a key's row
    count, pass `slice_width` to avoid materializing the rows. A width greater than every span also avoids the
    add and subtract events, so nearly every row is shuffled only once.
    """
    if slice_width and (
        scaled_width := ordered.scale_slice_width(df, slice_width)
    ) > max(spans):
        return _compute_sums_within_slices(df, keys, time, spans, sums, scaled_width)

    def make_event(delay: timedelta, weight: int) -> Column:
        return F.struct(
            shift_time(time, delay).alias("_at"),
            F.lit(weight).cast("bigint").alias("_weight"),
        )

    no_delay = timedelta(0)
    is_input_row = F.col("_is_row")
    events = F.array(
        make_event(no_delay, 0),
        make_event(no_delay, len(spans)),
        *(make_event(span, -1) for span in spans),
    )
    timeline = df.select("*", F.inline(events)).withColumn(
        "_is_row", F.col("_weight") == 0
    )
    running_totals = ordered.with_preceding_aggregates(
        timeline,
        keys,
        ["_at", "_is_row"],
        slice_by=(
            ordered.get_time_slice(df, "_at", slice_width) if slice_width else None
        ),
        **{name: (F.sum, value * F.col("_weight")) for name, value in sums.items()},
    )
    return running_totals.filter(is_input_row).drop("_at", "_weight", "_is_row")
