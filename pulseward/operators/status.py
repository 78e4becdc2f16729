"""Build the operations status page for each cluster."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import trim_whitespace
from pulseward.functions.times import timestamp_literal, iso_micros, shift_time
from pulseward.operators.probes import get_port_states
from pulseward.rules import LIVENESS_TIMEOUT, CONSUMERS, MASTER

SECTIONS = ("consumer", "store", "container")

# Services with this name prefix are replicas of the time-series store.
STORE_PREFIX = "influxdb"


def get_consumer_status(
    clusters: DataFrame,
    heartbeats: DataFrame,
    lock_events: DataFrame,
    as_of: datetime,
    max_age: timedelta = LIVENESS_TIMEOUT,
) -> DataFrame:
    """Return each consumer's role, latest heartbeat and status (`active` or `down`), three rows per cluster."""
    within_cutoff = F.col("ts") <= timestamp_literal(as_of)
    latest_heartbeats = (
        heartbeats.filter(within_cutoff)
        .groupBy("cluster_id")
        .agg(
            *(
                F.max(F.when(F.col("consumer_id") == name, F.col("ts"))).alias(name)
                for name in CONSUMERS
            )
        )
    )
    latest_holder = trim_whitespace(
        F.max_by("holder", F.struct("ts", "lock_seq"))
    ).alias("holder")
    lock_holders = (
        lock_events.filter(within_cutoff).groupBy("cluster_id").agg(latest_holder)
    )
    consumer_structs = (
        F.struct(F.lit(name).alias("consumer_id"), F.col(name).alias("last_seen"))
        for name in CONSUMERS
    )
    is_leader = F.col("consumer_id") == F.coalesce("holder", F.lit(MASTER))
    return (
        clusters.join(latest_heartbeats, "cluster_id", "left")
        .join(lock_holders, "cluster_id", "left")
        .select("cluster_id", "holder", F.inline(F.array(*consumer_structs)))
        .select(
            "cluster_id",
            F.lit("consumer").alias("section"),
            F.concat(F.lit("consumer_"), "consumer_id").alias("name"),
            F.when(is_leader, "master").otherwise("standby").alias("role"),
            "last_seen",
            F.when(
                shift_time("last_seen", max_age) >= timestamp_literal(as_of), "active"
            )
            .otherwise("down")
            .alias("status"),
        )
    )


def get_service_status(
    clusters: DataFrame, probes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per probed port of each known cluster, with the same schema as `get_consumer_status`."""
    is_store = F.col("service_name").startswith(STORE_PREFIX)
    is_up = F.col("up")
    status = (
        F.when(is_store & is_up, "OK")
        .when(is_store, "DOWN")
        .when(is_up, "active")
        .otherwise("error")
    )
    return (
        get_port_states(probes, as_of)
        .join(clusters.select("cluster_id"), "cluster_id")
        .select(
            "cluster_id",
            F.when(is_store, "store").otherwise("container").alias("section"),
            F.col("service_name").alias("name"),
            F.lit(None).cast("string").alias("role"),
            "last_seen",
            status.alias("status"),
        )
    )


def build_status_documents(status_df: DataFrame) -> DataFrame:
    """Return one nested row per cluster, with an array column for each section of the status page."""
    entry = F.struct(
        "name", "role", iso_micros("last_seen").alias("last_seen"), "status"
    )

    def collect_entries(section: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("section") == section, entry)))

    return status_df.groupBy("cluster_id").agg(
        *(collect_entries(section).alias(section) for section in SECTIONS)
    )
