"""Skew-resistant running aggregates, as-of joins and range sums that never sort a whole key in one task.

A window partitioned only by bed or cluster would send a hot key to a single task. Instead, each key is
split into consecutive *slices*. Every slice is pre-aggregated to one row, map-side. A window over those
rows computes the state that each slice carries in from earlier slices. That state is unioned with the data
as one carry-in row at the start of its slice, and the main window is partitioned by key and slice. The
result is exact for any slicing; finer slices give smaller tasks at the cost of more carry-in rows.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName, as_column
from pulseward.functions.times import MICROSECOND, MINUTE, floor_time
from pulseward.operators.frames import union_by_name
from pulseward.storage.folders import materialize

# Increase this session setting if a single slice of a hot key, such as one hour of a bed, is too large for a task.
SLICE_FACTOR_KEY = "spark.pulseward.sliceFactor"
MAX_ROWS_PER_SLICE = 1 << 20

# An aggregate function that can merge its own partial results (`F.sum`, `F.min` or `F.max`) and its input column.
CumulativeAgg = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def scale_slice_width(rows: DataFrame, width: timedelta) -> timedelta:
    """Divide the slice `width` by the session's `SLICE_FACTOR_KEY` setting, if set."""
    return max(
        width // int(rows.sparkSession.conf.get(SLICE_FACTOR_KEY, "1")), MICROSECOND
    )


def get_time_slice(rows: DataFrame, time: ColumnOrName, width: timedelta) -> Column:
    """Return the slice containing `time`, with `width` adjusted by `scale_slice_width`."""
    return floor_time(time, scale_slice_width(rows, width))


def get_offset_slice(rows: DataFrame, offset_col: str) -> Column:
    """Return the slice containing an offset or line number. These are unique, so the width bounds the row count.

    The width grows with the number of shuffle partitions, which limits a hot key's slice count on large inputs.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.expr(f"{offset_col} div {min(512 * num_partitions, MAX_ROWS_PER_SLICE)}")


def with_row_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `_slice`, which never decreases along `order` and holds `MAX_ROWS_PER_SLICE` rows at most.

    The rows are range-partitioned, which spreads a hot key however its rows lie in time. They are written
    once, which pins the sampled boundaries.
    """
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(
        partitioned.withColumn(
            "_slice", F.expr(f"monotonically_increasing_id() div {MAX_ROWS_PER_SLICE}")
        )
    )


def _build_preceding_window(
    partition_cols: Sequence[str], *order: ColumnOrName
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_sort_columns(names: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(name) if descending else F.asc(name) for name in names]


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slice_by: Column | None,
    descending: bool = False,
    **aggregates: CumulativeAgg,
) -> DataFrame:
    """Add running aggregates over the rows with the same key that come strictly earlier in `order`.

    `order` must be unique within a key. Aggregates are null for a key's first row. `slice_by` must be
    non-decreasing in `order`. If no such expression splits a key evenly, pass None to use `with_row_slices`.
    """
    sliced = (
        with_row_slices(rows, keys, order)
        if slice_by is None
        else rows.withColumn("_slice", slice_by)
    )
    sliced = sliced.withColumns(
        {name: as_column(value) for name, (_, value) in aggregates.items()}
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    carry_in = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_heirs"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()),
        )
        .withColumns(
            aggregate_over(
                _build_preceding_window(
                    keys, *_build_sort_columns(["_slice"], descending)
                )
            )
        )
    )
    slice_window = _build_preceding_window(
        [*keys, "_slice"], F.isnull("_heirs"), *_build_sort_columns(order, descending)
    )
    return (
        union_by_name([sliced, carry_in])
        .withColumns(aggregate_over(slice_window))
        .filter(F.isnull("_heirs"))
        .drop("_slice", "_heirs")
    )


def numbered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    slice_by: Column | None,
) -> DataFrame:
    """Add a 1-based row number per key in `order`, sliced as in `with_preceding_aggregates`."""
    counted = with_preceding_aggregates(
        rows, keys, order, slice_by=slice_by, **{name: (F.sum, F.lit(1))}
    )
    return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    tie_break: str | None = None,
    forward: bool = False,
    strict: bool = False,
    slice_width: timedelta = MINUTE,
) -> DataFrame:
    """Join each fact to the values of its key's latest event at or before `time_col`.

    `events` contains the keys, `ts`, an optional `tie_break` column and the value columns. Each value column
    is looked up independently and skips nulls, so one pass can handle several event types; wrap a value in
    a struct if null is meaningful. `forward` matches the earliest following event instead, and `strict`
    excludes events with exactly the same timestamp. Unmatched facts get nulls.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, "ts", tie_break)
    ]
    if not value_cols:
        return facts
    events = events.select(
        *keys,
        *value_cols,
        get_time_slice(facts, "ts", slice_width).alias("_slice"),
        F.col("ts").alias("_at"),
        (F.col(tie_break) if tie_break else F.lit(0)).alias("_tie"),
    )
    sliced_facts = facts.withColumns(
        {
            "_slice": get_time_slice(facts, time_col, slice_width),
            "_at": F.col(time_col),
            "_fact": F.lit(True),
        }
    )

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.last(name, ignorenulls=True).over(window) for name in value_cols
        }

    closest_by = F.min_by if forward else F.max_by
    sort_key = F.struct("_at", "_tie") if tie_break else F.col("_at")
    carry_out = events.groupBy(*keys, "_slice").agg(
        *(
            closest_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in value_cols
        )
    )
    carry_in = (
        union_by_name(
            [
                carry_out,
                sliced_facts.groupBy(*keys, "_slice").agg(F.count("*").alias("_heirs")),
            ]
        )
        .withColumns(
            forward_fill(
                _build_preceding_window(
                    keys, *_build_sort_columns(["_slice"], forward), F.isnull("_heirs")
                )
            )
        )
        .filter(F.isnotnull("_heirs"))
    )
    by_time, by_tie = _build_sort_columns(["_at", "_tie"], forward)
    by_side = F.isnull("_fact") if strict else F.isnotnull("_fact")
    slice_window = _build_preceding_window(
        [*keys, "_slice"], F.isnull("_heirs"), by_time, by_side, by_tie
    )
    return (
        union_by_name([sliced_facts, events, carry_in])
        .withColumns(forward_fill(slice_window))
        .filter("_fact")
        .select(*facts.columns, *value_cols)
    )


def sum_over_ranges(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    starts: Sequence[ColumnOrName],
    end: ColumnOrName,
    *,
    slice_width: timedelta,
    **measures: Column,
) -> DataFrame:
    """Add to each range query the sums of `measures` over its key's events with `ts` in `[start, end)`.

    With several `starts` the range sums are added, so an event counts once for each range that contains it.
    Rows in `queries` must be distinct. Each sum is a difference of prefix sums, so the cost is linear in
    queries plus events, however many queries cover the same event.
    """
    endpoints = [(end, len(starts)), *((start, -1) for start in starts)]
    boundaries = F.array(
        *(
            F.struct(as_column(time).alias("_at"), F.lit(weight).alias("_sign"))
            for time, weight in endpoints
        )
    )
    increments = events.select(
        *keys,
        F.col("ts").alias("_at"),
        *(value.alias(name) for name, value in measures.items()),
    )
    timeline = union_by_name(
        [queries.select("*", F.inline(boundaries)), increments]
    ).withColumn("_event", F.isnull("_sign"))
    prefix_sums = with_preceding_aggregates(
        timeline,
        keys,
        ["_at", "_event"],
        slice_by=get_time_slice(timeline, "_at", slice_width),
        **{name: (F.sum, name) for name in measures},
    )
    return (
        prefix_sums.filter(~F.col("_event"))
        .groupBy(*queries.columns)
        .agg(
            *(
                F.coalesce(F.sum(F.col(name) * F.col("_sign")), F.lit(0)).alias(name)
                for name in measures
            )
        )
    )
