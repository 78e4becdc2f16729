"""Route readings to their target stores and determine which writes fail."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.operators.frames import collect_settings
from pulseward.operators.lookups import join_dimension
from pulseward.operators.messages import is_valid
from pulseward.operators.ordered import as_of_join
from pulseward.operators.probes import is_reachable, filter_port_probes
from pulseward.rules import DEFAULT_ACTIVE_DB, DEFAULT_PROFILE

MAX_TARGETS = 256


@dataclass(frozen=True)
class Target:
    """A store that the consumers of one profile write to."""

    profile_name: str
    target_name: str
    target_kind: str
    write_order: int


def load_targets(write_targets: DataFrame, profile: str | None = None) -> list[Target]:
    """Load the configured targets in write order, optionally filtered to one profile."""
    if profile is not None:
        write_targets = write_targets.filter(F.col("profile_name") == profile)
    targets = (
        Target(**row.asDict()) for row in collect_settings(write_targets, MAX_TARGETS)
    )
    return sorted(targets, key=lambda target: (target.write_order, target.target_name))


def resolve_active_db(targets: Sequence[Target], active_db: str | None) -> str:
    """Return the store kind used to name a run, raising `ValueError` if no target has the requested kind.

    The active store kind does not filter the targets.
    """
    if active_db is None:
        return DEFAULT_ACTIVE_DB
    kinds = sorted({target.target_kind for target in targets})
    if active_db.lower() not in kinds:
        raise ValueError(
            f"active store kind {active_db!r} is not one of the profile's kinds {kinds}"
        )
    return active_db.lower()


def build_cluster_routes(clusters: DataFrame, write_targets: DataFrame) -> DataFrame:
    """Return each cluster's effective settings, `targets` (null for an unknown profile) and `accepted` flag."""
    profiles = write_targets.groupBy("profile_name").agg(
        F.sort_array(
            F.collect_list(F.struct("write_order", "target_name", "target_kind"))
        ).alias("targets")
    )
    settings = clusters.select(
        "cluster_id",
        F.coalesce("profile_name", F.lit(DEFAULT_PROFILE)).alias("profile_name"),
        F.coalesce(F.lower("active_db"), F.lit(DEFAULT_ACTIVE_DB)).alias("active_db"),
    )
    is_accepted = F.coalesce(
        F.array_contains("targets.target_kind", F.col("active_db")), F.lit(False)
    )
    routes = join_dimension(
        settings, profiles, ["profile_name"], "left", salt="cluster_id", reread=True
    )
    return routes.withColumn("accepted", is_accepted)


def get_rejected_clusters(routes: DataFrame) -> DataFrame:
    """Return the misconfigured clusters in `build_cluster_routes` output, each with its `error`."""
    error = F.when(F.isnull("targets"), "unknown profile").otherwise(
        "active_db is not in the profile"
    )
    return routes.filter(~F.col("accepted")).select(
        "cluster_id", "profile_name", "active_db", error.alias("error")
    )


def fan_out_to_targets(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per reading and target for accepted clusters. Rows are exploded only after the last shuffle."""
    accepted_routes = routes.filter("accepted").select("cluster_id", "targets")
    routed = join_dimension(
        readings, accepted_routes, ["cluster_id"], salt="seq", reread=True
    )
    return routed.select(*readings.columns, F.inline("targets"))


def with_down_targets(
    df: DataFrame, probes: DataFrame, target_names: Sequence[str]
) -> DataFrame:
    """Add `down_targets`: the `target_names` whose latest port probe in the cluster failed, as of `received_at`.

    A single as-of join covers all targets, so messages are not exploded before the shuffle.
    """
    flag_to_target = {f"_down_{index}": name for index, name in enumerate(target_names)}
    service = F.col("service_name")
    down_flags = (
        F.when(service == name, ~is_reachable()).alias(flag)
        for flag, name in flag_to_target.items()
    )
    states = (
        filter_port_probes(probes)
        .filter(service.isin(list(target_names)))
        .select("cluster_id", "ts", "probe_id", *down_flags)
    )
    flagged = as_of_join(
        df, states, ["cluster_id"], "received_at", tie_break="probe_id"
    )
    down_targets = F.array(
        *(F.when(F.col(flag), name) for flag, name in flag_to_target.items())
    ).cast("array<string>")
    return flagged.select(
        *df.columns, F.array_compact(down_targets).alias("down_targets")
    )


def count_write_outcomes(attempts: DataFrame, target_names: Sequence[str]) -> DataFrame:
    """Count `ok_rows` and `failed_rows` per cluster and target from `with_down_targets` output."""
    is_failed = F.array_contains("down_targets", F.col("target_name"))
    return (
        attempts.groupBy("cluster_id", "down_targets")
        .count()
        .withColumn(
            "target_name", F.explode(F.lit(list(target_names)).cast("array<string>"))
        )
        .groupBy("cluster_id", "target_name")
        .agg(
            F.sum(F.when(is_failed, 0).otherwise(F.col("count"))).alias("ok_rows"),
            F.sum(F.when(is_failed, F.col("count")).otherwise(0)).alias("failed_rows"),
        )
    )


def compute_consumer_counters(
    decoded: DataFrame,
    routes: DataFrame,
    probes: DataFrame,
    target_names: Sequence[str],
) -> DataFrame:
    """Compute each cluster's consumer counters. A valid message counts as processed even if no write succeeds."""
    messages = decoded.select(
        "seq", "cluster_id", "received_at", is_valid().alias("valid")
    ).distinct()
    message_counts = (
        with_down_targets(messages, probes, target_names)
        .groupBy("cluster_id", "valid", "down_targets")
        .count()
    )
    n_down_targets = F.size(F.array_intersect("down_targets", "targets.target_name"))

    def sum_counts(condition: Column, weight: Column | int = 1) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count") * weight)), F.lit(0))

    valid = F.col("valid")
    n_invalid = sum_counts(~valid)
    n_failed_writes = sum_counts(valid & F.isnotnull("targets"), n_down_targets)
    return (
        routes.join(message_counts, "cluster_id", "left")
        .groupBy("cluster_id")
        .agg(
            sum_counts(valid).alias("received"),
            sum_counts(valid).alias("processed"),
            n_invalid.alias("invalid"),
            n_failed_writes.alias("failed_writes"),
            (n_invalid + n_failed_writes).alias("failed"),
        )
    )
