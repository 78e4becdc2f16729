"""Raw readings store, partitioned by UTC day."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.times import dates_in_window, in_trailing_window, utc_date
from pulseward.schemas import READING_COLUMNS, READINGS_SCHEMA
from pulseward.storage.days import DayPartitionedFolders


class DailyStore:
    """Raw readings, including duplicates, partitioned by day so that time range reads can prune partitions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folders = DayPartitionedFolders(
            spark, root, READINGS_SCHEMA, "ts", order=["bed_number", "ts", "seq"]
        )

    def days(self) -> dict[date, str]:
        """Map each stored day to the name of the write that holds its rows, formatted as `<number>-<reason>`."""
        return self._folders.current()

    def replace_days(
        self, readings: DataFrame, reason: str = "load", also_clear: Iterable[date] = ()
    ) -> None:
        """Overwrite the day partitions in `readings` and clear any others in `also_clear`. `ts` must not be null."""
        writes = self._folders.writes()
        write_number = int(writes[-1].partition("-")[0]) + 1 if writes else 0
        self._folders.write(
            f"{write_number:010d}-{reason}",
            readings.select(*READING_COLUMNS),
            also_clear,
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the readings for `days` (all by default), with a `reading_date` column added."""
        return self._folders.read(days).withColumn("reading_date", utc_date("ts"))

    def read_trailing(self, duration: timedelta, as_of: datetime) -> DataFrame:
        """Return the readings in `[as_of - duration, as_of)`, scanning only the overlapping day partitions."""
        return self.read(dates_in_window(duration, as_of)).filter(
            in_trailing_window("ts", duration, as_of)
        )

    def superseded(self) -> list[str]:
        """Return the obsolete folders, which the caller may delete once in-flight reads have finished."""
        return self._folders.superseded()


def summarize_daily_contents(readings: DataFrame) -> DataFrame:
    """Summarize the output of `DailyStore.read` by day and bed."""
    return readings.groupBy("reading_date", "bed_number").agg(
        F.count("*").alias("n"),
        F.count("heart_rate").alias("n_rates"),
        F.sum("heart_rate").alias("rate_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
