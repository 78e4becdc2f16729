"""Estimation and machine learning jobs: sketches, baselines, forecasts and fault detection."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.models import artifacts, bed_groups, next_hour, store_cost
from pulseward.operators import alerts, run_summaries, series, sketches
from pulseward.operators.points import is_complete, get_latest_points, get_latest_writes
from pulseward.operators.zones import with_zone
from pulseward.plans.common import SNAPSHOT_TIME
from pulseward.rules import parse_range_label
from pulseward.sources.tables import read_table
from pulseward.storage.folders import materialize

log = logging.getLogger(__name__)

# Train/test cutoff: models are trained on the days before the snapshot date and evaluated on that date.
LAST_DAY = SNAPSHOT_TIME.replace(hour=0)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_points(read_table(spark, data_dir, "readings"))


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper heart rate percentiles per zone and day."""
    readings = read_table(spark, data_dir, "readings").filter(is_complete())
    return sketches.estimate_rate_percentiles(
        with_zone(readings, read_table(spark, data_dir, "zones"), salt="seq")
    )


def approx_active_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting beds per day and over a trailing 30-day window."""
    return sketches.estimate_active_beds(
        read_table(spark, data_dir, "readings").filter(is_complete())
    )


def approx_busiest_beds(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find each day's heavy-hitter monitors. By default, any with at least 2% of the day's rows is always included."""
    readings = read_table(spark, data_dir, "readings").dropna(
        subset=["bed_number", "ts"]
    )
    return sketches.estimate_busiest_beds(readings, min_share)


def approx_write_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and tail gaps between writes per store type and rate, which the mean does not capture."""
    return sketches.estimate_gap_percentiles(
        run_summaries.write_gaps(read_table(spark, data_dir, "run_log_lines"))
    )


def bed_baseline_clipped(
    spark: SparkSession, data_dir: str, *, sigmas: int = 3
) -> DataFrame:
    """Compute each bed's baseline heart rate, using iterative sigma clipping to remove glitches and other outliers."""
    return series.compute_clipped_baselines(_read_points(spark, data_dir), sigmas)


def backend_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each store type's CPU and memory usage as a function of message rate."""
    return store_cost.fit_cost_models(
        run_summaries.summarize_resource_logs(
            read_table(spark, data_dir, "run_log_lines")
        )
    )


def heart_rate_forecast(
    spark: SparkSession, data_dir: str, *, learn_before: datetime = LAST_DAY
) -> DataFrame:
    """Train a model to forecast each bed's next-hour mean heart rate, and score the hours from `learn_before` on."""
    forecasts = next_hour.forecast_next_hour(
        materialize(next_hour.build_hourly_features(_read_points(spark, data_dir))),
        learn_before,
    )
    log.info("held-out errors: %s", next_hour.evaluate_forecasts(forecasts).asDict())
    return forecasts


def alert_risk_model(
    spark: SparkSession, data_dir: str, *, learn_before: datetime = LAST_DAY
) -> DataFrame:
    """Train a model to predict which normal beds alert in the next hour, and score the hours from `learn_before` on."""
    scored = next_hour.predict_alert_risk(
        materialize(next_hour.build_hourly_features(_read_points(spark, data_dir))),
        learn_before,
    )
    log.info("held-out area under the ROC curve: %s", next_hour.roc_auc(scored))
    return scored


def bed_profile_clusters(
    spark: SparkSession, data_dir: str, *, groups: int = 3
) -> DataFrame:
    """Cluster beds by heart rate level and variability."""
    return bed_groups.cluster_beds(
        materialize(bed_groups.bed_profiles(_read_points(spark, data_dir))), groups
    )


def detect_sensor_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to distinguish sensor faults from real changes, and give each point a cleaned rate for alerting."""
    return artifacts.detect_artifacts(_read_points(spark, data_dir))


def fault_detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the detected sensor faults against staff review labels, which are not used in training."""
    readings, reviews = (
        read_table(spark, data_dir, name) for name in ("readings", "reading_reviews")
    )
    labels = artifacts.staff_labels(get_latest_writes(readings), reviews)
    return artifacts.evaluate_detector(detect_sensor_artifacts(spark, data_dir), labels)


def artifact_free_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    range_label: str = "1h"
) -> DataFrame:
    """Compare each bed's alert level with and without sensor faults, to find alerts that faults trigger or mask.

    Faults come from `detect_sensor_artifacts`, which trains on all points, not only those in the time range.
    """
    return alerts.levels_without_faults(
        detect_sensor_artifacts(spark, data_dir), parse_range_label(range_label), as_of
    )
