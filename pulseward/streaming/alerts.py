"""Streaming jobs that compute ward alerts and metrics from readings.

Readings can arrive days late and must still be counted, so no watermark could safely evict Spark-managed state.
These jobs store their aggregates in day-partitioned tables instead, and each batch reads only the partitions it needs.
Each batch is pre-aggregated by bed or zone and time bucket, so the time range bounds the row count per key.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.functions.levels import (
    CRITICAL,
    ELEVATED,
    alert_level,
    alert_summary_columns,
)
from pulseward.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    to_utc,
    timestamp_literal,
    shift_time,
)
from pulseward.operators.alerts import level_changes, drop_unchanged_minutes
from pulseward.operators.frames import cached, union_by_name
from pulseward.operators.lookups import join_dimension, broadcast_if_small
from pulseward.operators.points import is_complete
from pulseward.operators.trailing import with_trailing_sums
from pulseward.operators.zones import with_zone
from pulseward.rules import DASHBOARD_REFRESH_INTERVAL, REAL_TIME_SPAN
from pulseward.storage.days import collect_distinct_days, get_earliest_day
from pulseward.storage.keyed import DayPartitionedTable, KeyedTable
from pulseward.storage.summed import SummedTable
from pulseward.streaming.job import StreamJob

_SUM_COLUMNS = ("n", "rate_sum")
# A bed has at most 17,280 panes per day, so a slice plus its one-day lookback stays under 300,000 rows.
_PANE_SLICE_WIDTH = 16 * DAY


def _totals() -> list[Column]:
    return [F.count("*").alias("n"), F.sum("heart_rate").alias("rate_sum")]


def _aggregate_bed_totals(readings: DataFrame, time_bucket: Column) -> DataFrame:
    return (
        readings.filter(is_complete())
        .groupBy("bed_number", time_bucket)
        .agg(*_totals())
    )


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _ceil_to_hour(tick: Column) -> Column:
    """Round a tick up to the hour, leaving exact hours unchanged."""
    return floor_time(shift_time(tick, HOUR - MICROSECOND), HOUR)


def _get_affected_beds(minutes: DataFrame) -> DataFrame:
    """Return each bed with its earliest minute as `revise_from`, the point where recomputation starts."""
    return minutes.groupBy("bed_number").agg(F.min("minute_start").alias("revise_from"))


def _is_revised() -> Column:
    return F.col("minute_start") >= F.col("revise_from")


def floor_to_tick(timestamp: datetime) -> datetime:
    """Return the latest dashboard refresh time (tick) at or before `timestamp`."""
    return to_utc(timestamp) - (to_utc(timestamp) - EPOCH) % DASHBOARD_REFRESH_INTERVAL


class LiveAlerts(StreamJob):
    """Maintains each bed's alert level at every dashboard refresh (tick) that follows one of its readings.

    A 24-hour window sliding by 5 seconds would duplicate each reading 17,280 times. Instead, each reading is
    aggregated into one 5-second pane, keyed by its end tick, and windows are computed by summing panes. Readings are
    also rolled up into hourly panes, so an on-time batch needs 5-second panes only at the two edges of the window.
    """

    def __init__(self, spark: SparkSession, root: str, span: timedelta = DAY) -> None:
        super().__init__(spark, root)
        if not REAL_TIME_SPAN <= span <= DAY or span % DASHBOARD_REFRESH_INTERVAL:
            raise ValueError(
                "the range must be a whole number of refreshes between a minute and a day"
            )
        keys = ["bed_number", "tick_ts"]
        base_schema = "bed_number string, tick_ts timestamp, n bigint"
        pane_schema = f"{base_schema}, rate_sum bigint, is_hour boolean"
        self.panes = SummedTable(
            spark,
            f"{root}/pane_sums",
            pane_schema,
            ["is_hour", "tick_ts", "bed_number"],
            "tick_ts",
        )
        self.alerts = DayPartitionedTable(
            spark,
            f"{root}/alerts",
            f"{base_schema}, avg_hr double, level string",
            keys,
            "tick_ts",
        )
        self.beds = KeyedTable(
            spark,
            f"{root}/beds",
            "bed_number string, last_tick timestamp",
            ["bed_number"],
        )
        self._span = span

    def condense(self, batch: DataFrame) -> DataFrame:
        panes = _aggregate_bed_totals(
            batch,
            shift_time(
                floor_time("ts", DASHBOARD_REFRESH_INTERVAL), DASHBOARD_REFRESH_INTERVAL
            ).alias("tick_ts"),
        )
        # Partition and sort by bed and day so that hourly rollups combine map-side and output files stay compact.
        day = floor_time("tick_ts", DAY)
        return panes.repartition("bed_number", day).sortWithinPartitions(
            day, "bed_number", "tick_ts"
        )

    def _read_panes(
        self, days: Collection[date] | None, after: Column, until: Column
    ) -> DataFrame:
        """Read panes for `days`, using hourly panes for whole hours in `(after, until]`. The filter is pushed down."""
        tick, is_hour = F.col("tick_ts"), F.col("is_hour")
        in_whole_hour = (tick > _ceil_to_hour(after)) & (
            tick <= floor_time(until, HOUR)
        )
        return self.panes.read(days).filter(
            (is_hour & in_whole_hour) | (~is_hour & ~in_whole_hour)
        )

    def _reach(self, batch: DataFrame) -> DataFrame:
        """Return the (bed, day) pairs that a batch needs to read, with each bed's `first_change` and `last_tick`."""
        # A changed pane affects its bed's ticks into the next day, and their windows look back into the previous day.
        day = floor_time("tick_ts", DAY)
        first_ticks = batch.groupBy("bed_number", day.alias("day")).agg(
            F.min("tick_ts").alias("tick_ts")
        )
        return (
            first_ticks.withColumn(
                "day",
                F.explode(F.array(shift_time(day, -DAY), day, shift_time(day, DAY))),
            )
            .groupBy("bed_number", "day")
            .agg(
                F.min(F.when(F.col("day") >= day, F.col("tick_ts"))).alias(
                    "revise_from"
                )
            )
            .withColumn(
                "first_change",
                F.min("revise_from").over(Window.partitionBy("bed_number")),
            )
            .join(self.beds.read(), "bed_number")
        )

    def _panes_within(self, bed_days: DataFrame) -> DataFrame:
        """Return the panes to recompute, flagged `is_revised`, and the other panes in their windows.

        Most of the latter contribute equally to every recomputed tick. They are collapsed into one row before the
        shuffle, so an on-time reading shuffles only about a minute of its bed's panes.
        """
        tick = F.col("tick_ts")
        shared_start = shift_time("last_tick", -self._span)
        shared_end = shift_time("first_change", -REAL_TIME_SPAN)
        global_bounds = bed_days.agg(
            F.unix_micros(F.max(shared_start)), F.unix_micros(F.min(shared_end))
        ).first()
        candidate_panes = self._read_panes(
            collect_distinct_days(bed_days, "day"),
            *(F.timestamp_micros(F.lit(bound)) for bound in global_bounds),
        )
        panes_with_day = candidate_panes.withColumn("day", floor_time(tick, DAY))
        in_shared_range = (tick > shared_start) & (tick <= shared_end)
        # The number of panes per bed and day is bounded, so this join has no hot keys.
        return (
            panes_with_day.join(bed_days, ["bed_number", "day"])
            .filter(tick > shift_time("first_change", -self._span))
            .groupBy(
                "bed_number",
                F.when(in_shared_range, shared_end).otherwise(tick).alias("tick_ts"),
            )
            .agg(
                F.bool_or(tick >= F.col("revise_from")).alias("is_revised"),
                *_sum_totals(),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        hourly_panes = batch.groupBy(
            "bed_number", _ceil_to_hour(F.col("tick_ts")).alias("tick_ts")
        ).agg(*_sum_totals())
        new_panes = union_by_name(
            [
                batch.withColumn("is_hour", F.lit(False)),
                hourly_panes.withColumn("is_hour", F.lit(True)),
            ]
        )
        last_ticks = batch.groupBy("bed_number").agg(
            F.max("tick_ts").alias("last_tick")
        )
        is_first_batch = self.panes.is_new()
        run_concurrently(
            self.spark,
            partial(self.panes.add, new_panes, batch_id),
            partial(self.beds.accumulate, last_ticks, batch_id, last_tick=F.max),
        )
        sums = {name: F.col(name) for name in _SUM_COLUMNS}
        spans = [self._span, REAL_TIME_SPAN]
        # With no stored history, only the batch's own panes contribute, and all of them need computing.
        if is_first_batch:
            panes = batch.withColumn("is_revised", F.lit(True))
        else:
            panes = self._panes_within(broadcast_if_small(self._reach(batch)))
        ticks = with_trailing_sums(
            panes, ["bed_number"], "tick_ts", spans, sums, _PANE_SLICE_WIDTH
        )
        self.alerts.upsert(
            ticks.filter("is_revised").select(
                *self.alerts.keys, *alert_summary_columns(*_SUM_COLUMNS)
            ),
            batch_id,
        )

    def board(self, tick: datetime) -> DataFrame:
        """Return the alert summary at `tick` for every bed ever seen. Read-only, so safe in any stream state."""
        tick = to_utc(tick)
        if tick != floor_to_tick(tick):
            raise ValueError(f"{tick} is not a multiple of the refresh interval")
        window_start, last_minute_start = (
            timestamp_literal(tick - span) for span in (self._span, REAL_TIME_SPAN)
        )
        in_range = (F.col("tick_ts") > window_start) & (
            F.col("tick_ts") <= timestamp_literal(tick)
        )
        weight = F.when(F.col("tick_ts") > last_minute_start, 2).otherwise(1)
        panes = self._read_panes(
            [tick.date() - DAY, tick.date()], window_start, last_minute_start
        ).filter(in_range)
        return (
            union_by_name([panes, self.beds.read()])
            .groupBy("bed_number")
            .agg(
                *alert_summary_columns(
                    F.sum(F.col("n") * weight), F.sum(F.col("rate_sum") * weight)
                )
            )
        )


class AlertChanges(StreamJob):
    """Records the minutes in which a bed's alert level differs from that of its previous minute with readings."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        keys = ["bed_number", "minute_start"]
        base_schema = "bed_number string, minute_start timestamp"
        change_schema = (
            f"{base_schema}, avg_hr double, previous_level string, level string"
        )
        self.minutes = DayPartitionedTable(
            spark,
            f"{root}/minutes",
            f"{base_schema}, n bigint, rate_sum bigint",
            keys,
            keys[1],
        )
        self.changes = DayPartitionedTable(
            spark, f"{root}/changes", change_schema, keys, keys[1]
        )
        self.levels = KeyedTable(
            spark, f"{root}/levels", "bed_number string, level string", ["bed_number"]
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return _aggregate_bed_totals(
            batch, floor_time("ts", MINUTE).alias("minute_start")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_first_batch = self.minutes.is_new()
        self.minutes.accumulate(batch, batch_id)
        since = get_earliest_day(batch, "minute_start")
        # A newly created table contains only this batch, so skip reading it back.
        stored_minutes = batch if is_first_batch else self.minutes.read(since=since)
        recent_minutes = join_dimension(
            stored_minutes,
            _get_affected_beds(batch),
            ["bed_number"],
            salt="minute_start",
        )
        averages = recent_minutes.filter(_is_revised()).select(
            *self.minutes.keys, F.expr("rate_sum / n AS avg_hr")
        )
        with cached(drop_unchanged_minutes(averages)) as (minutes, _):
            self._revise(minutes, since, batch_id)

    def _revise(self, minutes: DataFrame, since: date, batch_id: int) -> None:
        """Update `changes` and `levels` from the `drop_unchanged_minutes` output for each bed's recomputed range."""
        affected_beds = _get_affected_beds(minutes)
        stale_changes = (
            self.changes.read(since=since)
            .join(affected_beds, "bed_number")
            .filter(_is_revised())
        )

        # The starting level is the first stale change's `previous_level`, or the current level if there is none.
        previous_levels = stale_changes.groupBy("bed_number").agg(
            F.min_by("previous_level", "minute_start").alias("left")
        )
        starting_levels = (
            previous_levels.join(self.levels.read(), "bed_number", "full")
            .join(affected_beds, "bed_number")
            .withColumns(
                {
                    "minute_start": shift_time("revise_from", -MINUTE),
                    "level": F.coalesce("left", "level"),
                }
            )
        )
        self.changes.revise(
            stale_changes,
            level_changes(union_by_name([starting_levels, minutes])).filter(
                F.isnotnull("avg_hr")
            ),
            batch_id,
        )
        latest_levels = minutes.groupBy("bed_number").agg(
            F.max_by("level", "minute_start").alias("level")
        )
        self.levels.upsert(latest_levels, batch_id)


class ZoneMinutes(StreamJob):
    """Maintains heart-rate aggregates per zone and minute."""

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame) -> None:
        super().__init__(spark, root)
        schema = (
            "zone_name string, minute_start timestamp, n bigint, rate_sum bigint, max_hr int, "
            "n_critical bigint, n_elevated bigint"
        )
        self.table = DayPartitionedTable(
            spark,
            f"{root}/zone_minutes",
            schema,
            ["zone_name", "minute_start"],
            "minute_start",
        )
        self._zones = zones

    def condense(self, batch: DataFrame) -> DataFrame:
        # Most beds report about once a minute, so pre-aggregating by bed would use memory without reducing rows.
        zoned_readings = with_zone(batch.filter(is_complete()), self._zones, salt="ts")
        return zoned_readings.groupBy(
            "zone_name", floor_time("ts", MINUTE).alias("minute_start")
        ).agg(
            *_totals(),
            F.max("heart_rate").alias("max_hr"),
            *(
                F.count_if(alert_level("heart_rate") == level).alias(f"n_{level}")
                for level in (CRITICAL, ELEVATED)
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.accumulate(batch, batch_id, max_hr=F.max)

    def read(self) -> DataFrame:
        """Return the aggregates, with `rate_sum` replaced by the average `avg_hr`."""
        averages = self.table.read().withColumn(
            "rate_sum", F.col("rate_sum") / F.col("n")
        )
        return averages.withColumnRenamed("rate_sum", "avg_hr")
