"""The time-series store and its hourly rollup, both updated incrementally from messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.times import HOUR, floor_time
from pulseward.operators.lookups import join_dimension
from pulseward.operators.points import POINT_KEY, get_latest_points, get_latest_writes
from pulseward.storage.keyed import DayPartitionedTable, KeyedTable


class PointStore:
    """One heart rate per bed and timestamp. Messages override initially loaded points and earlier messages.

    Each point stores the sequence number of its source message, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = "bed_number string, ts timestamp, heart_rate int, change_kind string, message_seq bigint"
        self.table = DayPartitionedTable(spark, root, schema, POINT_KEY, time="ts")

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the store with the latest points in `readings`. Does nothing if already initialized."""
        if self.table.is_new():
            default_columns = {
                "change_kind": F.lit("untouched"),
                "message_seq": F.lit(None).cast("bigint"),
            }
            self.table.replace(get_latest_points(readings).withColumns(default_columns))

    def merge(self, incoming: DataFrame) -> None:
        """Upsert the readings from valid messages, scanning only the affected day partitions."""
        existing_df = self.table.read_near(incoming).select(
            *POINT_KEY, F.col("heart_rate").alias("stored"), "message_seq"
        )
        change_kind = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.expr("stored = heart_rate"), "same")
            .otherwise("updated")
        )
        self.table.upsert(
            get_latest_writes(incoming)
            .join(existing_df, list(POINT_KEY), "left")
            .filter("message_seq IS NULL OR seq > message_seq")
            .withColumns({"change_kind": change_kind, "message_seq": F.col("seq")})
        )

    def read(self) -> DataFrame:
        """Return the points, each with the `change_kind` of the latest merge that wrote it."""
        return self.table.read().drop("message_seq")


class HourlyRollup:
    """Hourly count, sum, minimum and maximum of each bed's heart rates.

    The topic has a short retention period, so the rollup keeps the underlying points in its own store.
    """

    _KEY = ("bed_number", "hour_start")

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            "bed_number string, hour_start timestamp, n bigint, rate_sum bigint, min_hr int, max_hr int, "
            "refreshed boolean"
        )
        self.table = KeyedTable(spark, f"{root}/hourly", schema, self._KEY)
        self.points = PointStore(spark, f"{root}/points")

    @staticmethod
    def _summary(points: DataFrame, refreshed: bool) -> DataFrame:
        return points.groupBy(
            "bed_number", floor_time("ts", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("n"),
            F.sum("heart_rate").alias("rate_sum"),
            F.min("heart_rate").alias("min_hr"),
            F.max("heart_rate").alias("max_hr"),
            F.lit(refreshed).alias("refreshed"),
        )

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the rollup by aggregating all `readings`. Does nothing if already initialized."""
        self.points.start_from(readings)
        if self.table.is_new():
            self.table.replace(self._summary(self.points.read(), refreshed=False))

    def refresh(self, incoming: DataFrame) -> None:
        """Merge the readings from valid messages into the point store and recompute the affected hours.

        A corrected rate cannot be retracted from a minimum or maximum, so those hours are re-read in full.
        """
        self.points.merge(incoming)
        hour_start = floor_time("ts", HOUR).alias("hour_start")
        affected_keys = incoming.select("bed_number", hour_start).distinct()
        candidates = self.points.table.read_near(incoming)
        points = join_dimension(
            candidates.select("*", hour_start),
            affected_keys,
            self._KEY,
            "left_semi",
            salt="ts",
        )
        self.table.upsert(self._summary(points, refreshed=True))
