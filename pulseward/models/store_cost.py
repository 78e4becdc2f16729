"""Model a store's CPU and memory usage as a function of the message rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROJECTED_RATE = 1000


def fit_cost_models(runs: DataFrame) -> DataFrame:
    """Fit a least-squares line of mean usage against rate per store type and metric, skipping runs without samples."""
    metric_cols = [F.col("avg_cpu").alias("cpu"), F.col("avg_mem").alias("mem")]
    observations = runs.filter("n_samples > 0").unpivot(
        ["db", "rate"], metric_cols, "metric", "mean"
    )
    has_distinct_rates = F.min("rate") < F.max("rate")
    slope = F.when(has_distinct_rates, F.regr_slope("mean", "rate"))
    intercept = F.when(has_distinct_rates, F.regr_intercept("mean", "rate"))
    return observations.groupBy("db", "metric").agg(
        F.count("*").alias("n_runs"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * PROJECTED_RATE).alias(f"at_{PROJECTED_RATE}"),
    )
