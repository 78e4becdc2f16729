"""Resolve the beds selected by ward dashboard requests. IDs are only compared as values, never evaluated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.levels import range_hours
from pulseward.functions.text import null_if_empty, trim_whitespace
from pulseward.functions.times import shift_time
from pulseward.operators.frames import union_by_name
from pulseward.operators.lookups import join_dimension
from pulseward.operators.zones import explode_zone_beds
from pulseward.rules import MAX_RANGE


def get_entered_bed() -> Column:
    """Return a request's manually entered bed ID, trimmed, or null if there is none."""
    return null_if_empty(trim_whitespace("manual_bed"))


def _get_explicit_beds(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    checked_beds = requests.select(
        *passthrough_columns,
        F.explode("beds").alias("bed_number"),
        F.lit(False).alias("typed")
    )
    entered_beds = requests.select(
        *passthrough_columns,
        get_entered_bed().alias("bed_number"),
        F.lit(True).alias("typed")
    )
    return checked_beds.unionByName(entered_beds).filter(F.col("bed_number") != "")


def resolve_selected_beds(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per request and distinct bed selected by zone, checkbox or manually entered ID.

    Columns: `request_id`, `requested_at`, `range_hours`, `bed_number` and `typed_only`.
    """
    request_columns = ("request_id", "requested_at", "range_hours")
    requests = requests.withColumn("range_hours", range_hours("range_label"))
    selected_zones = requests.select(
        *request_columns, F.explode(F.array_distinct("zone_names")).alias("zone_name")
    )
    zone_ranges = join_dimension(
        selected_zones, zones, ["zone_name"], salt="request_id", reread=True
    )
    zone_beds = explode_zone_beds(zone_ranges).withColumn("typed", F.lit(False))
    return (
        union_by_name([zone_beds, _get_explicit_beds(requests, *request_columns)])
        .groupBy(*request_columns, "bed_number")
        .agg(F.bool_and("typed").alias("typed_only"))
    )


def selection_sort_key() -> Column:
    """Return the sort key within a request: checked IDs by length and text (numeric order), then the entered ID."""
    return F.struct("typed_only", F.length("bed_number").alias("length"), "bed_number")


def with_bed_position(selection: DataFrame) -> DataFrame:
    """Add `bed_position`, the 1-based row number within each request."""
    request_window = Window.partitionBy("request_id").orderBy(selection_sort_key())
    return selection.withColumn("bed_position", F.row_number().over(request_window))


def build_time_range_filter(requests: DataFrame) -> Column:
    """Build a `ts` predicate, suitable for pushdown, that covers every request's maximum possible time range."""
    first_us, last_us = requests.agg(
        F.unix_micros(F.min("requested_at")), F.unix_micros(F.max("requested_at"))
    ).first()
    start = shift_time(F.timestamp_micros(F.lit(first_us)), -MAX_RANGE)
    end = F.timestamp_micros(F.lit(last_us))
    return (F.col("ts") >= start) & (F.col("ts") < end)


def find_empty_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the `request_id` of every request that selects no beds, without exploding zones into beds."""
    has_checked_bed = F.coalesce(F.array_max("beds") != "", F.lit(False))
    zone_only_requests = requests.filter(get_entered_bed().isNull() & ~has_checked_bed)
    selected_zones = zone_only_requests.select(
        "request_id", F.explode_outer("zone_names").alias("zone_name")
    )
    return (
        join_dimension(
            selected_zones,
            zones.filter("lo <= hi"),
            ["zone_name"],
            "left",
            salt="request_id",
            reread=True,
        )
        .groupBy("request_id")
        .agg(F.count("lo").alias("known_zones"))
        .filter("known_zones = 0")
        .select("request_id")
    )


def filter_to_selected_beds(
    readings: DataFrame, requests: DataFrame, zones: DataFrame
) -> DataFrame:
    """Keep the readings of beds selected by any request. Zones are deduplicated so each is exploded only once."""
    selected_zones = requests.select(
        F.explode("zone_names").alias("zone_name")
    ).distinct()
    beds = union_by_name(
        [
            explode_zone_beds(zones.join(selected_zones, "zone_name", "left_semi")),
            _get_explicit_beds(requests),
        ]
    )
    selected_readings = join_dimension(
        readings,
        beds.select("bed_number").distinct(),
        ["bed_number"],
        "left_semi",
        salt="seq",
    )
    return selected_readings.select(*readings.columns)
