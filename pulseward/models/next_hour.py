"""Predict each bed's mean heart rate and alert risk for the next hour from the preceding hour."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pulseward.functions.times import (
    HOUR,
    floor_time,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from pulseward.models.artifacts import plausible_rate
from pulseward.rules import ELEVATED_THRESHOLD

# Each feature is an average of plausible rates minus `level`, their mean over the hour that just ended.
FEATURES = ("last_minutes", "last_quarter", "hour_before", "usual")

# Minimal regularisation to keep the solution unique with collinear features or perfectly separable classes.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights keyed by column name, applied as a plain column expression."""

    weights: dict[str, float]
    intercept: float

    def column(self) -> Column:
        """Return the intercept plus the weighted sum of the columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def build_hourly_features(points: DataFrame) -> DataFrame:
    """Build one row per bed and hour where both that hour and the preceding one have points.

    `previous_hr`, `level` and the `FEATURES` are known at `hour_start`; the targets are `actual_hr` and the
    `change` in level. Models use only plausible rates, so a single extreme outlier cannot distort a fit.
    The window runs over hourly aggregates, so it processes at most 24 rows per bed per day.
    """
    hour = floor_time("ts", HOUR)
    rate = plausible_rate()

    def exp_weighted_mean(time_constant_s: int) -> Column:
        weight = F.when(
            rate.isNotNull(), F.exp(seconds_between(hour, "ts") / time_constant_s)
        )
        return F.try_divide(F.sum(rate * weight), F.sum(weight))

    hourly_df = points.groupBy("bed_number", hour.alias("hour")).agg(
        F.avg("heart_rate").alias("previous_hr"),
        F.avg(rate).alias("level"),
        exp_weighted_mean(120).alias("last_minutes"),
        exp_weighted_mean(600).alias("last_quarter"),
    )
    bed_window = Window.partitionBy("bed_number").orderBy("hour")
    windowed_df = hourly_df.withColumns(
        {
            "hour_before": F.lag("level").over(bed_window),
            "usual": F.avg("level").over(
                bed_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "hour_start": F.lead("hour").over(bed_window),
            "actual_hr": F.lead("previous_hr").over(bed_window),
            "change": F.lead("level").over(bed_window) - F.col("level"),
        }
    )
    features = (
        F.coalesce(F.col(name) - F.col("level"), F.lit(0.0)).alias(name)
        for name in FEATURES
    )
    consecutive_df = windowed_df.filter(F.col("hour_start") == shift_time("hour", HOUR))
    return consecutive_df.select(
        "bed_number",
        "hour_start",
        "previous_hr",
        "actual_hr",
        "level",
        "change",
        *features,
    )


def _train_test_split(
    df: DataFrame, train_cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows whose hour ends by the cutoff and test rows whose hour starts at or after it."""
    cutoff = timestamp_literal(train_cutoff)
    return df.filter(shift_time("hour_start", HOUR) <= cutoff), df.filter(
        F.col("hour_start") >= cutoff
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label: Column,
    feature_cols: list[str],
) -> LinearModel:
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = estimator.fit(
        assembled_df.select("features", label.cast("double").alias("label"))
    )
    return LinearModel(
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )


def forecast_next_hour(features_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Fit a linear model of `change` on the training rows and return the test rows with `predicted_hr`.

    Smaller training sets get stronger regularisation. With no training rows, the forecast is the previous hour's mean.
    """
    train_df, test_df = _train_test_split(features_df, train_cutoff)
    examples = train_df.filter(F.isnotnull("change"))
    prediction = F.col("previous_hr")
    if n_examples := examples.count():
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY + len(FEATURES) / n_examples
        )
        change_model = _fit(estimator, examples, F.col("change"), list(FEATURES))
        prediction = F.coalesce(F.col("level") + change_model.column(), prediction)
    return test_df.select(
        "bed_number",
        "hour_start",
        "previous_hr",
        "actual_hr",
        prediction.alias("predicted_hr"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Return `n_cases` and the MAE of the model (`model_mae`) and of a previous-hour baseline (`repeat_mae`)."""
    return forecasts.agg(
        F.count("*").alias("n_cases"),
        F.avg(F.expr("abs(predicted_hr - actual_hr)")).alias("model_mae"),
        F.avg(F.expr("abs(previous_hr - actual_hr)")).alias("repeat_mae"),
    ).first()


def _alert_rate(df: DataFrame) -> float:
    return df.agg(F.avg(F.col("alerted").cast("double"))).first()[0] or 0.0


def predict_alert_risk(features_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return the test rows whose previous hour was normal, with the `alerted` label and its predicted `risk`.

    The model is a logistic regression. If either class is missing from the training rows, the risk is constant.
    """
    at_risk_df = features_df.filter(F.col("previous_hr") <= ELEVATED_THRESHOLD)
    train_df, test_df = _train_test_split(
        at_risk_df.withColumn("alerted", F.col("actual_hr") > ELEVATED_THRESHOLD),
        train_cutoff,
    )
    examples = train_df.filter(F.isnotnull("level"))
    base_rate = _alert_rate(examples)
    risk = F.lit(base_rate)
    if 0 < base_rate < 1:
        estimator = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4)
        log_odds_model = _fit(
            estimator, examples, F.col("alerted"), ["level", *FEATURES]
        )
        risk = F.coalesce(1 / (1 + F.exp(-log_odds_model.column())), risk)
    return test_df.select(
        "bed_number", "hour_start", "previous_hr", "alerted", risk.alias("risk")
    )


def roc_auc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve of `risk` against `alerted`, or None if either class is missing."""
    if not 0 < _alert_rate(predictions) < 1:
        return None
    labelled_df = predictions.select(
        "risk", F.col("alerted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
