"""Derive service status, cluster health and outages from the health probe log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import MINUTE, timestamp_literal, seconds_between
from pulseward.operators.json_objects import STRING, with_json_fields
from pulseward.operators.stretches import first_measure, sessionize, total

REPLY_KINDS = ("json", "text", "listing")
SERVICE_KEY = ("cluster_id", "service_name")


def is_reachable() -> Column:
    """Return whether a probe reached its service. A null result counts as a failure."""
    return F.coalesce("reachable", F.lit(False))


def filter_port_probes(probes: DataFrame) -> DataFrame:
    """Return the probes that only check a service's port."""
    return probes.filter(F.col("probe_kind") == "port")


def with_status(probes: DataFrame) -> DataFrame:
    """Add each probe's `status` using the rule for its kind. An unparseable JSON response is `unreachable`."""
    kind = F.col("probe_kind")
    body = F.col("body_text")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    passed = (F.col("status_kind") == STRING) & (F.col("status_text") == "pass")
    status = (
        F.when(kind == "port", F.when(is_reachable(), "active").otherwise("error"))
        .when(~kind.isin(*REPLY_KINDS), "unknown")
        .when(~is_reachable(), "unreachable")
        .when(
            kind == "text",
            F.when(body.contains("OK"), "healthy").otherwise("unhealthy"),
        )
        .when(
            kind == "listing",
            F.when(body.contains(F.col("expected_name")), "healthy").otherwise(
                "missing"
            ),
        )
        .when(is_http_ok & ~F.col("is_object"), "unreachable")
        .when(is_http_ok & passed, "healthy")
        .otherwise("unhealthy")
    )
    parsed = with_json_fields(
        probes, F.when((kind == "json") & is_http_ok, body), {"status": STRING}
    )
    return parsed.select(*probes.columns, status.alias("status"))


def _latest_value(value: Column) -> Column:
    return F.max_by(value, F.struct("ts", "probe_id"))


def get_port_states(probes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest port probe time (`last_seen`) and result (`up`) per cluster and service."""
    port_probes = filter_port_probes(probes).filter(
        F.col("ts") <= timestamp_literal(as_of)
    )
    return port_probes.groupBy(*SERVICE_KEY).agg(
        F.max("ts").alias("last_seen"), _latest_value(is_reachable()).alias("up")
    )


def compute_cluster_health(probes: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each cluster's health from the latest response per service and probe kind."""
    checks = with_status(
        probes.filter(
            F.col("probe_kind").isin(*REPLY_KINDS)
            & (F.col("ts") <= timestamp_literal(as_of))
        )
    )
    latest_checks = checks.groupBy(*SERVICE_KEY, "probe_kind").agg(
        _latest_value(F.col("status") == "healthy").alias("healthy")
    )
    failing_services = F.collect_set(F.when(~F.col("healthy"), F.col("service_name")))
    return latest_checks.groupBy("cluster_id").agg(
        F.count("*").alias("n_checks"),
        F.count_if("healthy").alias("n_healthy"),
        F.bool_and("healthy").alias("all_healthy"),
        F.array_join(F.sort_array(failing_services), ", ").alias("failing"),
    )


def find_outages(probes: DataFrame) -> DataFrame:
    """Return each service's periods of consecutive failed port probes, with their recovery times."""
    periods = sessionize(
        filter_port_probes(probes),
        SERVICE_KEY,
        state=is_reachable(),
        tie_break="probe_id",
        slice_width=5 * MINUTE,
        first_probe_id=first_measure("probe_id"),
        n_probes=total(F.lit(1)),
    )
    return periods.filter(~F.col("state")).select(
        "first_probe_id",
        *SERVICE_KEY,
        F.col("first_ts").alias("down_from"),
        F.col("next_ts").alias("up_at"),
        "n_probes",
        seconds_between("first_ts", "next_ts").alias("down_s"),
    )
