"""Compute bed alert levels from the mean of the series shown on the ward dashboard.

That series is the trailing range plus the trailing minute, so the last minute is counted twice.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.levels import (
    CRITICAL,
    ELEVATED,
    NORMAL,
    alert_level,
    alert_summary_columns,
)
from pulseward.functions.text import concat_ordered
from pulseward.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_time,
    in_trailing_window,
    seconds_between,
    shift_time,
    duration_micros,
)
from pulseward.operators.frames import union_by_name
from pulseward.operators.ordered import (
    as_of_join,
    sum_over_ranges,
    with_preceding_aggregates,
)
from pulseward.operators.selection import selection_sort_key
from pulseward.operators.stretches import max_measure, sessionize, total
from pulseward.operators.trailing import with_trailing_sums
from pulseward.rules import ELEVATED_THRESHOLD, RANGE_HOURS, REAL_TIME_SPAN


def _additive_measures() -> dict[str, Column]:
    return {"n": F.lit(1), "rate_sum": F.col("heart_rate")}


def _trailing_totals(
    spans: Sequence[timedelta], as_of: datetime, rate: str = "heart_rate"
) -> tuple[Column, Column]:
    """Return count and sum aggregates, weighting each rate by the number of trailing windows that contain it."""
    weight = sum(in_trailing_window("ts", span, as_of).cast("bigint") for span in spans)
    return F.sum(F.when(F.isnotnull(rate), weight)), F.sum(weight * F.col(rate))


def bed_levels(
    points: DataFrame, span: timedelta, as_of: datetime, *, overlap: bool = True
) -> DataFrame:
    """Compute `n`, `avg_hr` and `level` for every bed in `points`, including beds with no points in range.

    With `overlap=False`, the last minute is counted once, giving an unweighted mean.
    """
    spans = [span, REAL_TIME_SPAN] if overlap else [span]
    return points.groupBy("bed_number").agg(
        *alert_summary_columns(*_trailing_totals(spans, as_of))
    )


def levels_without_faults(
    points: DataFrame, span: timedelta, as_of: datetime
) -> DataFrame:
    """Compute the alert summary of each bed with points in range, plus `clean_` columns that exclude artifacts."""
    spans = [span, REAL_TIME_SPAN]
    return (
        points.filter(in_trailing_window("ts", span, as_of))
        .withColumn("sound_rate", F.expr("if(is_artifact, NULL, heart_rate)"))
        .groupBy("bed_number")
        .agg(
            F.count_if("is_artifact").alias("n_artifacts"),
            *alert_summary_columns(*_trailing_totals(spans, as_of)),
            *alert_summary_columns(
                *_trailing_totals(spans, as_of, "sound_rate"),
                ("clean_n", "clean_avg", "clean_level"),
            ),
        )
    )


def levels_for_all_ranges(points: DataFrame, as_of: datetime) -> DataFrame:
    """Compute alert summaries per bed and dashboard range, with and without the overlap, in a single aggregation."""

    def range_totals(span: timedelta, hours: int) -> Column:
        count, rate_sum = _trailing_totals([span], as_of)
        return F.struct(
            F.lit(hours).alias("range_hours"),
            count.alias("points"),
            rate_sum.alias("rate_sum"),
        )

    bed_totals_df = points.groupBy("bed_number").agg(
        range_totals(REAL_TIME_SPAN, 0).alias("live"),
        F.array(
            *(range_totals(hours * HOUR, hours) for hours in RANGE_HOURS.values())
        ).alias("ranges"),
    )
    return bed_totals_df.select("bed_number", "live", F.inline("ranges")).select(
        "bed_number",
        "range_hours",
        *alert_summary_columns(
            F.expr("points + live.points"), F.expr("rate_sum + live.rate_sum")
        ),
        *alert_summary_columns(
            "points", "rate_sum", ("plain_n", "plain_avg", "plain_level")
        ),
    )


def request_levels(selection: DataFrame, points: DataFrame) -> DataFrame:
    """Add `n`, `avg_hr` and `level` to each selected bed, using the time and range of its request."""
    range_micros = F.col("range_hours").cast("bigint") * duration_micros(HOUR)
    range_start = F.timestamp_micros(F.unix_micros("requested_at") - range_micros)
    window_starts = [range_start, shift_time("requested_at", -REAL_TIME_SPAN)]
    totals_df = sum_over_ranges(
        selection,
        points,
        ["bed_number"],
        window_starts,
        "requested_at",
        slice_width=HOUR,
        **_additive_measures(),
    )
    return totals_df.select(*selection.columns, *alert_summary_columns("n", "rate_sum"))


def build_alert_banners(levels: DataFrame) -> DataFrame:
    """Format each request's critical and elevated beds from `request_levels` as text, in selection order."""

    def concat_beds_at_level(level: str) -> Column:
        return concat_ordered(
            selection_sort_key(),
            F.when(F.col("level") == level, F.col("bed_number")),
            ", ",
        )

    return levels.groupBy("request_id").agg(
        F.count("*").alias("n_beds"),
        concat_beds_at_level(CRITICAL).alias("critical_beds"),
        concat_beds_at_level(ELEVATED).alias("elevated_beds"),
        F.bool_and(F.col("level") == NORMAL).alias("all_normal"),
    )


def zone_rollup(levels: DataFrame) -> DataFrame:
    """Count beds per level in each `zone_name` and find the bed with the highest mean.

    Beds with no points are counted separately as `n_silent`.
    """
    has_points = F.col("n") > 0
    worst_bed = F.min(
        F.when(
            has_points,
            F.struct((-F.col("avg_hr")).alias("rank"), "bed_number", "avg_hr"),
        )
    )
    return levels.groupBy("zone_name").agg(
        *(
            F.count_if(has_points & (F.col("level") == level)).alias(f"n_{level}")
            for level in (CRITICAL, ELEVATED, NORMAL)
        ),
        F.count_if(~has_points).alias("n_silent"),
        worst_bed["bed_number"].alias("worst_bed"),
        worst_bed["avg_hr"].alias("worst_avg"),
    )


def backtest_alerts(points: DataFrame, span: timedelta) -> DataFrame:
    """Compute the alert summary that the dashboard would have shown for a bed right after each of its points."""
    totals_df = with_trailing_sums(
        points, ["bed_number"], "ts", [span, REAL_TIME_SPAN], _additive_measures()
    )
    return totals_df.select("bed_number", "ts", *alert_summary_columns("n", "rate_sum"))


def drop_unchanged_minutes(minutes: DataFrame) -> DataFrame:
    """Derive `level` from `avg_hr` and drop minutes whose level matches the previous row.

    The first and last `minute_start` per bed and day are always kept, so the result of `level_changes` is unaffected.
    Window partitions are bounded by the number of minutes in a day, so no bed becomes a hot key.
    """
    day_window = Window.partitionBy("bed_number", "_day").orderBy("minute_start")
    previous_avg = F.lag("avg_hr").over(day_window)
    next_avg = F.lead("avg_hr").over(day_window)
    should_keep = (
        F.isnull(previous_avg)
        | F.isnull(next_avg)
        | (alert_level(previous_avg) != alert_level("avg_hr"))
    )
    flagged_df = minutes.withColumn("_day", floor_time("minute_start", DAY)).withColumn(
        "_stays", should_keep
    )
    return flagged_df.filter("_stays").select(
        *minutes.columns, alert_level("avg_hr").alias("level")
    )


def level_changes(minutes: DataFrame) -> DataFrame:
    """Return the rows per bed and `minute_start` where `level` differs from `previous_level` (initially normal)."""
    with_previous_df = with_preceding_aggregates(
        minutes,
        ["bed_number"],
        ["minute_start"],
        slice_by=floor_time("minute_start", DAY),
        previous=(F.max, F.struct("minute_start", "level")),
    )
    levels = with_previous_df.withColumn(
        "previous_level", F.coalesce("previous.level", F.lit(NORMAL))
    )
    return levels.filter("level != previous_level").drop("previous")


def find_alert_episodes(points: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each bed's points into episodes of consecutive rates above the elevated threshold."""
    sessions = sessionize(
        points,
        ["bed_number"],
        state=F.col("heart_rate") > ELEVATED_THRESHOLD,
        max_gap=max_gap,
        slice_width=HOUR,
        n=total(F.lit(1)),
        rate_sum=total("heart_rate"),
        peak_hr=max_measure("heart_rate"),
    )
    mean_rate = F.col("rate_sum") / F.col("n")
    return sessions.filter("state").select(
        "bed_number",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "n",
        "peak_hr",
        mean_rate.alias("avg_hr"),
        alert_level(mean_rate).alias("level"),
    )


def detection_delays(episodes: DataFrame, selection: DataFrame) -> DataFrame:
    """Count the requests that showed each episode from `find_alert_episodes`, with the first one's time and delay.

    No gap within an episode exceeds the shortest range. A request therefore shows one of its points if and only if it
    comes after the episode's start and at most one range after its end, so requests need not be paired with episodes.
    """
    join_keys = ["bed_number", "range_hours"]
    episode_cols = ["bed_number", "start_ts", "end_ts", "peak_hr"]
    requests = selection.select(*join_keys, F.col("requested_at").alias("ts"))
    visible_until = F.timestamp_micros(
        F.unix_micros("end_ts") + F.col("range_hours") * duration_micros(HOUR)
    )
    ranges = F.explode(F.lit(list(RANGE_HOURS.values()))).alias("range_hours")
    episode_ranges = episodes.select(*episode_cols, ranges).withColumn(
        "last_chance", visible_until
    )

    window_start = shift_time("start_ts", MICROSECOND)
    window_end = shift_time("last_chance", MICROSECOND)
    request_counts = sum_over_ranges(
        episode_ranges,
        requests,
        join_keys,
        [window_start],
        window_end,
        slice_width=HOUR,
        n_requests=F.lit(1),
    )
    request_times = requests.withColumn("next_request", F.col("ts"))
    first_requests = as_of_join(
        episode_ranges,
        request_times,
        join_keys,
        "start_ts",
        forward=True,
        strict=True,
        slice_width=HOUR,
    )
    return (
        union_by_name(
            [request_counts, first_requests.filter("next_request <= last_chance")]
        )
        .groupBy(*episode_cols)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.min("next_request").alias("first_seen_at"),
        )
        .withColumn("wait_s", seconds_between("start_ts", "first_seen_at"))
    )
