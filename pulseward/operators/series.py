"""Time-series analyses over each bed's full history of points."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pulseward.functions.times import (
    floor_time,
    timestamp_literal,
    seconds_between,
    duration_micros,
)
from pulseward.operators import kernels
from pulseward.operators.ordered import with_row_slices
from pulseward.operators.points import is_complete
from pulseward.operators.stretches import max_measure, sessions
from pulseward.storage.folders import materialize

# Maximum time constants per slice, so that the exponential growth factor does not overflow a double.
_TIME_CONSTANTS_PER_SLICE = 480


def find_reading_gaps(
    readings: DataFrame, gap_threshold: timedelta, as_of: datetime
) -> DataFrame:
    """Find gaps after a bed's point that exceed `gap_threshold`, including those still open at `as_of`.

    Only a session's last point matters, so the readings are aggregated without being deduplicated first.
    """
    as_of_ts = timestamp_literal(as_of)
    past_readings = readings.where(is_complete() & (F.col("ts") < as_of_ts))
    bed_sessions = sessions(
        past_readings,
        ["bed_number"],
        gap_threshold,
        last=max_measure(F.struct("ts", "seq", "heart_rate")),
    )
    return bed_sessions.select(
        "bed_number",
        F.col("last_ts").alias("last_seen"),
        F.col("last.heart_rate").alias("last_hr"),
        F.col("next_ts").alias("resumed_at"),
        seconds_between("last_ts", F.coalesce("next_ts", as_of_ts)).alias("gap_s"),
    ).where(F.col("gap_s") > gap_threshold.total_seconds())


def with_exponential_moving_average(
    points: DataFrame, time_constant: timedelta
) -> DataFrame:
    """Add `smooth_hr`, the exponential moving average of an unevenly spaced series.

    The recurrence `s = w * s_prev + (1 - w) * rate`, with `w = exp(-gap / time_constant)`, unrolls into
    a sum of each point's contribution `(1 - w) * rate`, decayed by its age. Scaling the contributions by their
    growth factor since the start of a slice gives a running sum, which a window function computes in the JVM.
    The only state a slice needs is the average at its first point, which is propagated from slice to slice.
    """
    time_constant_s = time_constant.total_seconds()
    slice_keys = ["bed_number", "_slice", "_period"]
    period = floor_time("ts", time_constant * _TIME_CONSTANTS_PER_SLICE)
    slice_window = Window.partitionBy(*slice_keys).orderBy("ts")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    contribution = -F.expm1(
        -seconds_between(F.lag("ts").over(slice_window), "ts") / time_constant_s
    ) * F.col("heart_rate")
    growth_factor = F.exp(
        seconds_between(F.min("ts").over(running_window), "ts") / time_constant_s
    )
    windowed_points = (
        with_row_slices(
            points.withColumn("_period", F.unix_micros(period)), ["bed_number"], ["ts"]
        )
        .withColumns({"share": F.zeroifnull(contribution), "growth": growth_factor})
        .withColumns(
            {
                "shares": F.sum(F.col("share") * F.col("growth")).over(running_window),
                "lowest": F.min("heart_rate").over(running_window),
                "highest": F.max("heart_rate").over(running_window),
            }
        )
    )

    slice_summaries = windowed_points.groupBy(*slice_keys).agg(
        F.unix_micros(F.min("ts")).alias("first_us"),
        F.unix_micros(F.max("ts")).alias("last_us"),
        F.min_by("heart_rate", "ts").alias("first_rate"),
        *(
            F.max_by(name, "ts").alias(name)
            for name in ("shares", "growth", "lowest", "highest")
        ),
    )
    propagate_averages = partial(
        kernels.carry_averages, time_constant_us=duration_micros(time_constant)
    )
    sorted_summaries = slice_summaries.repartition("bed_number").sortWithinPartitions(
        "bed_number", "first_us"
    )
    propagated = sorted_summaries.mapInArrow(
        propagate_averages, f"{slice_summaries.schema.toDDL()}, opening double"
    )
    initial_averages = materialize(propagated.select(*slice_keys, "opening"))

    # Clamp the average to the range of its inputs, which floating-point rounding could otherwise exceed.
    average = F.expr(
        "least(greatest((opening + shares) / growth, least(lowest, opening)), greatest(highest, opening))"
    )
    return windowed_points.join(initial_averages, slice_keys).select(
        *points.columns, average.alias("smooth_hr")
    )


def compute_clipped_baselines(points: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each bed's mean and standard deviation after iteratively clipping rates beyond `sigmas` deviations.

    Sigma clipping needs only the frequency of each rate. Spark aggregates each bed to a histogram of a few
    hundred bins regardless of its point count, and the iterations run on that without rescanning the points.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could remove every point")
    histograms = (
        points.groupBy("bed_number", "heart_rate")
        .count()
        .groupBy("bed_number")
        .agg(
            F.sum("count").alias("n_points"),
            F.sort_array(F.collect_list(F.struct("heart_rate", "count"))).alias("bars"),
        )
    )
    sigma_clip_udf = F.arrow_udf(
        kernels.make_sigma_clip_udf(sigmas), from_arrow_type(kernels.CLIP_RESULT_TYPE)
    )
    clipped = histograms.withColumn(
        "clipped", sigma_clip_udf("bars.heart_rate", "bars.count")
    )
    return clipped.select("bed_number", "n_points", "clipped.*")
