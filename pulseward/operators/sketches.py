"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import utc_date

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2 ** 15 registers give a standard error of about 0.6% on a distinct count.
HLL_LG_CONFIG_K = 15

# Tracking this many beds keeps the count error within 0.1% of the day's rows.
MAX_TRACKED_BEDS = 4096


def _approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _reading_date() -> Column:
    return utc_date("ts").alias("reading_date")


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on input order, but a union's does not.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_rate_percentiles(zoned_readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th heart-rate percentiles per zone and day."""
    return zoned_readings.groupBy("zone_name", _reading_date()).agg(
        F.count("*").alias("n"),
        *_approx_quantiles("heart_rate", p05=0.05, p50=0.5, p95=0.95),
    )


def estimate_gap_percentiles(gaps: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of `gap_us` between writes per store kind and rate."""
    return (
        gaps.filter(F.isnotnull("gap_us"))
        .groupBy("db", "rate")
        .agg(
            F.count("*").alias("n_gaps"),
            F.max("gap_us").alias("max_us"),
            *_approx_quantiles("gap_us", p50_us=0.5, p95_us=0.95, p99_us=0.99),
        )
    )


def estimate_active_beds(readings: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct beds per day and over a trailing window of `days` days, using one HLL sketch per day."""
    # Hash the ID first because the sketch ignores empty strings.
    daily_sketches = readings.groupBy(_reading_date()).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg(F.xxhash64("bed_number"), HLL_LG_CONFIG_K).alias("beds"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("reading_date", "age").alias("reading_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_readings"))).alias("n_readings"),
            F.max(F.when(is_same_day, _estimate_distinct_count(F.col("beds")))).alias(
                "beds_day"
            ),
            _estimate_distinct_count(F.hll_union_agg("beds")).alias(f"beds_{days}d"),
        )
        .filter(F.isnotnull("n_readings"))
    )


def estimate_busiest_beds(readings: DataFrame, min_share: float) -> DataFrame:
    """Return the beds estimated to have at least `min_share` of a day's rows. At most `1 / min_share` can qualify."""
    n_candidates = int(1 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("bed_number"),
        F.lit(n_candidates),
        F.lit(max(MAX_TRACKED_BEDS, n_candidates)),
    )
    daily_top_k = readings.groupBy(_reading_date()).agg(
        F.count("*").alias("day_rows"), top_k.alias("top")
    )
    return (
        daily_top_k.select(
            "reading_date", "day_rows", F.inline("top").alias("bed_number", "est_rows")
        )
        .filter(F.col("est_rows") >= min_share * F.col("day_rows"))
        .select("reading_date", "bed_number", "day_rows", "est_rows")
    )
