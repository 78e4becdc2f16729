"""Unsupervised detection of sensor faults in heart rate data.

A genuine change persists: the point matches the level before or after it, or lies between the two. A
fault deviates from both. The tolerated deviation is learned from the data as a mixture of
half-normal noise and uniformly distributed faults, normalised by each bed's jitter.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pulseward.functions.levels import alert_level
from pulseward.functions.times import MINUTE, micros_between, duration_micros
from pulseward.operators.lookups import join_dimension
from pulseward.operators.trailing import with_bounded_window_columns
from pulseward.storage.folders import materialize

log = logging.getLogger(__name__)

# Rates outside this range are physiologically impossible, so they are never used to score other points.
PLAUSIBLE_RATE_RANGE = (20, 235)

MAX_NEIGHBOUR_GAP = 20 * MINUTE

# Larger steps are faults or genuine changes, and would inflate a bed's jitter.
_MAX_JITTER_STEP = 20

# Scores are capped and binned, so the histogram that the mixture is fitted to has at most 301 rows.
_MAX_SCORE = 30
_BINS_PER_UNIT = 10


def plausible_rate() -> Column:
    """Return `heart_rate`, or null if it is physiologically impossible."""
    return F.when(
        F.col("heart_rate").between(*PLAUSIBLE_RATE_RANGE), F.col("heart_rate")
    )


@dataclass(frozen=True)
class FaultModel:
    """Mixture parameters for points with a nonzero score: the fraction of faults and the scale of the noise."""

    fault_share: float = 0.01
    noise_spread: float = 1.0

    def _log_odds_at_zero(self) -> float:
        noise_density = (
            (1 - self.fault_share) * math.sqrt(2 / math.pi) / self.noise_spread
        )
        return math.log(self.fault_share / _MAX_SCORE / noise_density)

    def log_odds(self, score: Column | np.ndarray) -> Column | np.ndarray:
        """Return the log odds that a point with this score is a fault."""
        return score * score / (2 * self.noise_spread**2) + self._log_odds_at_zero()


def _median(col_names: Sequence[str]) -> Column:
    """Return the row-wise median of three columns, ignoring nulls."""
    low = F.least(*col_names)
    high = F.greatest(*col_names)
    return F.coalesce(F.expr(" + ".join(col_names)) - low - high, (low + high) / 2)


def with_expected_rate(points: DataFrame) -> DataFrame:
    """Add `expected_hr` and `step`.

    `expected_hr` is the rate clamped between the medians of the preceding and following points.
    `step` is the absolute change from the previous point.
    """
    lag_offsets = {f"_before_{distance}": -distance for distance in (1, 2, 3)}
    lead_offsets = {f"_after_{distance}": distance for distance in (1, 2, 3)}

    def neighbour_rate(offset: int, window: WindowSpec) -> Column:
        neighbour_ts, rate = (
            F.lead(name, offset).over(window) for name in ("ts", "_rate")
        )
        return F.when(
            F.abs(micros_between("ts", neighbour_ts))
            <= duration_micros(MAX_NEIGHBOUR_GAP),
            rate,
        )

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: neighbour_rate(offset, window)
            for name, offset in (lag_offsets | lead_offsets).items()
        }

    neighbours_df = (
        with_bounded_window_columns(
            points.withColumn("_rate", plausible_rate()),
            ["bed_number"],
            "ts",
            len(lead_offsets),
            neighbour_columns,
        )
        .withColumns(
            {
                "_before": _median(list(lag_offsets)),
                "_after": _median(list(lead_offsets)),
            }
        )
        .withColumn("step", F.expr("abs(_rate - _before_1)"))
    )
    low = F.least("_before", "_after")
    high = F.greatest("_before", "_after")
    expected_rate = F.when(
        low.isNotNull(), F.least(F.greatest("heart_rate", low), high)
    )
    return neighbours_df.select(
        *points.columns, expected_rate.alias("expected_hr"), "step"
    )


def with_anomaly_score(points: DataFrame) -> DataFrame:
    """Add `score`: the absolute deviation from `expected_hr` divided by the bed's mean step (floored at 1 bpm)."""
    mean_step = F.avg(F.when(F.col("step") <= _MAX_JITTER_STEP, F.col("step")))
    jitter_df = points.groupBy("bed_number").agg(
        F.greatest(mean_step, F.lit(1.0)).alias("jitter")
    )
    score = F.coalesce(
        F.abs(F.col("heart_rate") - F.col("expected_hr")) / F.col("jitter"), F.lit(0.0)
    )
    joined_df = join_dimension(points, jitter_df, ["bed_number"], salt="ts")
    return joined_df.withColumn("score", F.least(score, F.lit(_MAX_SCORE)))


def fit(scored_df: DataFrame, max_iter: int = 200) -> FaultModel:
    """Fit the mixture by expectation maximisation on a histogram of the scores."""
    bins_df = (
        scored_df.filter("score > 0")
        .groupBy(F.ceil(F.col("score") * _BINS_PER_UNIT))
        .agg(F.avg("score"), F.count("*"))
    )
    histogram = np.array(
        bins_df.take(_MAX_SCORE * _BINS_PER_UNIT + 1), dtype=float
    ).reshape(-1, 3)
    scores, counts = histogram[:, 1], histogram[:, 2]
    model = prior = FaultModel()
    for _ in range(max_iter):
        fault_counts = counts / (1 + np.exp(-model.log_odds(scores)))
        noise_counts = counts - fault_counts
        # Add 100 pseudo-observations from the prior so the fit stays defined with little or no data.
        model = FaultModel(
            fault_share=float(
                (fault_counts.sum() + 100 * prior.fault_share) / (counts.sum() + 100)
            ),
            noise_spread=math.sqrt(
                (noise_counts @ scores**2 + 100 * prior.noise_spread**2)
                / (noise_counts.sum() + 100)
            ),
        )
    return model


def classify_artifacts(scored_df: DataFrame, model: FaultModel) -> DataFrame:
    """Return each point with `fault_probability`, `is_artifact` and `clean_hr`, the rate that alerts should use.

    An impossible rate is always a fault. `clean_hr` is null for a fault with no neighbours to impute from.
    """
    probability = F.when(plausible_rate().isNull(), 1.0).otherwise(
        1 / (1 + F.exp(-model.log_odds(F.col("score"))))
    )
    is_artifact = F.col("fault_probability") > 0.5
    return scored_df.withColumn("fault_probability", probability).select(
        "bed_number",
        "ts",
        "heart_rate",
        "expected_hr",
        "fault_probability",
        is_artifact.alias("is_artifact"),
        F.when(is_artifact, F.col("expected_hr"))
        .otherwise(F.col("heart_rate"))
        .alias("clean_hr"),
    )


def detect_artifacts(points: DataFrame) -> DataFrame:
    """Fit a model to the points and apply it with `classify_artifacts`."""
    scored_df = with_anomaly_score(materialize(with_expected_rate(points)))
    model = fit(scored_df)
    log.info("learned %s", model)
    return classify_artifacts(scored_df, model)


def staff_labels(writes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Label the reviewed points from `get_latest_writes` with `is_fault`, using the latest conclusive verdict."""
    labels = (
        reviews.filter(F.col("verdict").isin("fault", "genuine"))
        .groupBy(F.col("reading_seq").alias("seq"))
        .agg((F.max_by("verdict", "review_id") == "fault").alias("is_fault"))
    )
    return writes.join(labels, "seq").select("bed_number", "ts", "is_fault")


def evaluate_detector(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall against `staff_labels` per `band` (an alert level, or `impossible`).

    Staff review extreme rates far more often than others, so a single metric across all bands would be biased.
    """
    band = F.when(plausible_rate().isNull(), "impossible").otherwise(
        alert_level("heart_rate")
    )
    is_flagged = F.col("is_artifact")
    is_fault = F.col("is_fault")
    true_positives = F.count_if(is_flagged & is_fault)
    return (
        predictions.join(labels, ["bed_number", "ts"])
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_labelled"),
            true_positives.alias("found"),
            F.count_if(~is_flagged & is_fault).alias("missed"),
            F.count_if(is_flagged & ~is_fault).alias("false_alarms"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_fault)).alias("recall"),
        )
    )
