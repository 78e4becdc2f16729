"""Retention for the daily store: archive expired readings and compact the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.times import to_utc, timestamp_literal
from pulseward.operators.frames import union_by_name
from pulseward.operators.points import is_complete, get_latest_writes
from pulseward.schemas import READINGS_SCHEMA
from pulseward.storage.daily import DailyStore
from pulseward.storage.keyed import DayPartitionedTable

_RETENTION_LABEL = "tidy"


def open_reading_archive(spark: SparkSession, root: str) -> DayPartitionedTable:
    """Open the archive table. It is keyed by `seq` and `ts`, so archiving a row again does not duplicate it."""
    return DayPartitionedTable(spark, root, READINGS_SCHEMA, ["seq", "ts"], time="ts")


def apply_retention(
    store: DailyStore, archive: DayPartitionedTable, cutoff: datetime
) -> DataFrame:
    """Move rows before `cutoff` to the archive, and drop incomplete and superseded rows from the rest.

    The archive is written first, so an interrupted run loses no data. Days that are already compacted and
    have nothing to archive are not rewritten. Returns a summary for every day that the store held.
    """
    is_expired = F.col("ts") < timestamp_literal(cutoff)
    cutoff_day = to_utc(cutoff).date()
    days_to_rewrite = [
        day
        for day, name in store.days().items()
        if day <= cutoff_day or not name.endswith(_RETENTION_LABEL)
    ]
    before_df = store.read()
    to_rewrite_df = store.read(days_to_rewrite)

    archive.upsert(
        store.read([day for day in days_to_rewrite if day <= cutoff_day]).filter(
            is_expired
        )
    )
    store.replace_days(
        get_latest_writes(to_rewrite_df.filter(~is_expired)),
        _RETENTION_LABEL,
        also_clear=days_to_rewrite,
    )

    is_after = F.col("stayed")
    combined_df = union_by_name(
        [
            before_df.withColumn("stayed", F.lit(False)),
            store.read().withColumn("stayed", F.lit(True)),
        ]
    )
    return combined_df.groupBy("reading_date").agg(
        F.count_if(~is_after).alias("rows_before"),
        F.count_if(~is_after & is_expired).alias("archived"),
        F.count_if(~is_after & ~is_expired & ~is_complete()).alias("incomplete"),
        (
            F.count_if(~is_after & ~is_expired & is_complete()) - F.count_if(is_after)
        ).alias("superseded"),
        F.count_if(is_after).alias("rows_after"),
        F.sum(F.when(is_after, F.col("heart_rate")).otherwise(0)).alias("rate_sum"),
    )
