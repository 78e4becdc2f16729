"""The series that the ward dashboard fetches and draws."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pulseward.functions.levels import range_hours
from pulseward.functions.text import concat_ordered
from pulseward.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    in_trailing_window,
    timestamp_literal,
    iso_micros,
    micros_between,
    duration_micros,
)
from pulseward.operators import kernels
from pulseward.operators.lookups import join_dimension
from pulseward.operators.ordered import get_time_slice, with_preceding_aggregates
from pulseward.operators.points import is_complete, get_latest_points
from pulseward.operators.selection import get_entered_bed
from pulseward.rules import MAX_RANGE, REAL_TIME_SPAN

ORIGINS = ("historical", "real_time")


def filter_by_bed(points: DataFrame, bed: str) -> DataFrame:
    """One bed's points. The id is compared as a value, and the comparison reaches the scan."""
    if not bed:
        raise ValueError("a bed is required")
    return points.where(F.col("bed_number") == bed)


def manual_bed_histories(
    readings: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """The points of every typed-in bed, once for each distinct `range_hours` that it was asked for."""
    ranges = F.sort_array(F.collect_set(range_hours("range_label"))).alias("ranges")
    asked = requests.groupBy(get_entered_bed().alias("bed_number")).agg(ranges)
    in_reach = readings.where(in_trailing_window("ts", MAX_RANGE, as_of))
    age_in_hours = micros_between("ts", timestamp_literal(as_of)) / duration_micros(
        HOUR
    )
    return (
        get_latest_points(
            join_dimension(in_reach, asked, ["bed_number"], salt="seq"),
            carry=["ranges"],
        )
        .select(
            "bed_number", F.explode("ranges").alias("range_hours"), "ts", "heart_rate"
        )
        .where(age_in_hours <= F.col("range_hours"))
    )


def with_age(points: DataFrame, as_of: datetime) -> DataFrame:
    """Add `age_us`, the microseconds from each point to `as_of`."""
    return points.withColumn("age_us", micros_between("ts", timestamp_literal(as_of)))


def merge_series(points: DataFrame, as_of: datetime) -> DataFrame:
    """A bed's points in drawing order, those of the last minute a second time with origin `real_time`."""
    copies = F.when(in_trailing_window("ts", REAL_TIME_SPAN, as_of), 2).otherwise(1)
    # Testing every column makes both passes over the points ask for the same ones, so they share a shuffle.
    points = points.where(is_complete())
    counted = with_preceding_aggregates(
        points,
        ["bed_number"],
        ["ts"],
        slice_by=get_time_slice(points, "ts", HOUR),
        drawn_before=(F.sum, copies),
    )
    origins = F.posexplode(F.slice(F.lit(list(ORIGINS)), 1, copies)).alias(
        "copy", "origin"
    )
    return counted.select("*", origins).select(
        "bed_number",
        (F.coalesce("drawn_before", F.lit(0)) + F.col("copy") + 1).alias("point_no"),
        "ts",
        "heart_rate",
        "origin",
    )


def build_series_responses(points: DataFrame, as_of: datetime) -> DataFrame:
    """Each bed's `historical` and `real_time` lists as JSON text, from `recent_points_of_all_beds`.

    The text is rendered and sorted minute by minute, so a bed's own task only strings those together.
    """
    is_live = in_trailing_window("ts", REAL_TIME_SPAN, as_of).alias("is_live")
    item = F.concat(
        F.lit('{"timestamp":"'),
        iso_micros("ts"),
        F.lit('","value":'),
        F.col("heart_rate").cast("string"),
        F.lit("}"),
    )
    minutes = (
        points.where(F.col("bed_number") != "")
        .groupBy("bed_number", floor_time("ts", MINUTE).alias("minute"), is_live)
        .agg(F.count("ts").alias("n"), concat_ordered("ts", item, ",").alias("items"))
    )

    def json_list(chosen: Column) -> Column:
        items = concat_ordered(
            F.struct("minute", "is_live"), F.when(chosen, F.col("items")), ","
        )
        return F.concat(F.lit("["), items, F.lit("]"))

    return minutes.groupBy("bed_number").agg(
        json_list(F.col("is_live")).alias("real_time"),
        json_list(F.col("n") > 0).alias("historical"),
        F.sum(F.when(F.col("is_live"), F.col("n")).otherwise(0)).alias("n_real_time"),
        F.sum("n").alias("n_historical"),
    )


def response_document() -> Column:
    """One row of `series_responses` as a JSON document with the two lists nested in it."""
    opening = F.rtrim(F.to_json(F.struct("bed_number")), F.lit("}"))
    return F.concat(
        opening,
        F.lit(',"real_time":'),
        "real_time",
        F.lit(',"historical":'),
        "historical",
        F.lit("}"),
    )


def downsample(points: DataFrame, step: timedelta) -> DataFrame:
    """One row per bed and step of the clock, keeping the step's ends, extremes and mean."""
    earliest_peak = F.max(
        F.struct("heart_rate", (-F.unix_micros("ts")).alias("earliness"))
    )
    return points.groupBy("bed_number", floor_time("ts", step).alias("step_start")).agg(
        F.count("*").alias("n"),
        F.min_by("heart_rate", "ts").alias("first_hr"),
        F.max_by("heart_rate", "ts").alias("last_hr"),
        F.min("heart_rate").alias("min_hr"),
        earliest_peak["heart_rate"].alias("max_hr"),
        F.timestamp_micros(-earliest_peak["earliness"]).alias("peak_ts"),
        F.avg("heart_rate").alias("avg_hr"),
    )


def simplify_series(points: DataFrame, tolerance: int) -> DataFrame:
    """Thin each bed and hour to the points that a line needs to stay within `tolerance` of all of them.

    Each hour keeps its first and last point, so hours are independent and a hot bed spreads out.
    """
    hour = F.unix_micros(floor_time("ts", HOUR)).alias("hour")
    return (
        points.select(F.unix_micros("ts").alias("ts"), "heart_rate", "bed_number", hour)
        .repartition("bed_number", "hour")
        .sortWithinPartitions("bed_number", "hour", "ts")
        .mapInArrow(
            partial(kernels.thin_lines, tolerance=tolerance),
            from_arrow_type(kernels.CHART_POINT_TYPE),
        )
        .select("bed_number", F.timestamp_micros("ts").alias("ts"), "heart_rate")
    )
