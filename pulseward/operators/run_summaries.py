"""Summarize load-test runs and compare store kinds across runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import HOUR, micros_between, seconds_between, shift_time
from pulseward.operators import run_logs
from pulseward.operators.frames import union_by_name
from pulseward.operators.ordered import (
    as_of_join,
    get_offset_slice,
    numbered,
    with_preceding_aggregates,
)
from pulseward.operators.run_logs import (
    SENDER_LOG,
    STORE_LOG,
    WRITE_LOG,
    LogFamily,
    prefilter_lines,
    filter_run_files,
)
from pulseward.rules import LOW_COMPLETENESS_THRESHOLD, RUN_SECONDS


def _per_second(count: Column, seconds: Column) -> Column:
    return F.when(seconds == 0, 0.0).otherwise(F.try_divide(count, seconds))


def summarize_resource_logs(
    lines: DataFrame, family: LogFamily = STORE_LOG
) -> DataFrame:
    """Return `n_samples`, `first_sample_at`, and mean and peak usage (null without samples) per resource log."""
    per_file = (
        run_logs.with_sample_columns(prefilter_lines(lines, family))
        .groupBy("file_path")
        .agg(
            F.count("ts").alias("n_samples"),
            F.min("ts").alias("first_sample_at"),
            F.avg("cpu_pct").alias("avg_cpu"),
            F.max("cpu_pct").alias("max_cpu"),
            F.avg("mem_mb").alias("avg_mem"),
            F.max("mem_mb").alias("max_mem"),
        )
    )
    return filter_run_files(per_file, family)


def summarize_sender_logs(lines: DataFrame) -> DataFrame:
    """Return each sender log's warm-up sample, mean and peak usage after it, and `logged` message count.

    The first sample is known only after the whole file is read. To parse the lines only once, they are
    pre-aggregated to a count per (CPU, memory) pair, and the first sample is subtracted from its pair's count.
    """
    value_counts = (
        run_logs.with_sample_columns(prefilter_lines(lines, SENDER_LOG))
        .groupBy("file_path", "cpu_pct", "mem_mb")
        .agg(
            F.count("ts").alias("n"),
            F.min(F.when(F.isnotnull("ts"), F.col("line_no"))).alias("line_no"),
        )
    )
    running_counts = with_preceding_aggregates(
        value_counts,
        ["file_path"],
        ["line_no"],
        slice_by=get_offset_slice(value_counts, "line_no"),
        before=(F.sum, "n"),
    )
    has_first_sample = F.expr("n > 0 AND zeroifnull(before) = 0")
    n_after_warm_up = F.col("n") - has_first_sample.cast("int")

    def build_usage_aggregates(name: str, value: Column) -> list[Column]:
        value_after_warm_up = F.when(n_after_warm_up > 0, value)
        return [
            F.max(F.when(has_first_sample, value)).alias(f"first_{name}"),
            F.try_divide(
                F.sum(value_after_warm_up * n_after_warm_up), F.sum(n_after_warm_up)
            ).alias(f"avg_{name}"),
            F.max(value_after_warm_up).alias(f"max_{name}"),
        ]

    per_file = running_counts.groupBy("file_path").agg(
        *build_usage_aggregates("cpu", F.col("cpu_pct")),
        *build_usage_aggregates("mem", F.col("mem_mb")),
        F.sum("n").alias("logged"),
    )
    return filter_run_files(per_file, SENDER_LOG)


def with_completeness(
    sender_summaries: DataFrame, run_seconds: int = RUN_SECONDS
) -> DataFrame:
    """Add each run's `expected` message count, its shortfall (`gap`) and an `is_low` completeness flag.

    The expected count uses floating point to match earlier reports, so rate 11 expects 54, not 55.
    """
    expected = F.floor(F.col("rate") / 60 * run_seconds)
    logged = F.col("logged")
    return sender_summaries.withColumns(
        {
            "expected": expected,
            "gap": expected - logged,
            "is_low": logged < LOW_COMPLETENESS_THRESHOLD * expected,
        }
    )


def summarize_write_logs(lines: DataFrame) -> DataFrame:
    """Return `written`, `first_write_at`, `duration_s`, `writes_per_sec` and `avg_gap_ms` per audit log.

    The gaps between writes sum to the duration, so their mean can be computed without a sort.
    """
    n_writes = F.count("written_at")
    duration_us = micros_between(F.min("written_at"), F.max("written_at"))
    per_file = (
        run_logs.with_write_time(prefilter_lines(lines, WRITE_LOG))
        .groupBy("file_path")
        .agg(
            n_writes.alias("written"),
            F.min("written_at").alias("first_write_at"),
            (duration_us / 1e6).alias("duration_s"),
            _per_second(n_writes, duration_us / 1e6).alias("writes_per_sec"),
            F.try_divide(duration_us / 1e3, n_writes - 1).alias("avg_gap_ms"),
        )
    )
    return filter_run_files(per_file, WRITE_LOG)


def write_gaps(lines: DataFrame) -> DataFrame:
    """Return every write with its run's `db` and `rate`, and `gap_us` since the file's previous write by time."""
    # A run lasts only minutes and its writes may share a timestamp, so time-based slices would be skewed.
    lagged_writes = with_preceding_aggregates(
        run_logs.writes(prefilter_lines(lines, WRITE_LOG)),
        ["file_path"],
        ["written_at", "line_no"],
        slice_by=None,
        previous=(F.max, "written_at"),
    )
    gaps = lagged_writes.withColumn(
        "gap_us", micros_between("previous", "written_at")
    ).drop("previous")
    return run_logs.join_run_identity(gaps, lines, WRITE_LOG)


def build_backend_series(lines: DataFrame) -> DataFrame:
    """Build the six comparison series: one value per run and `metric`, numbered by rate within each store kind."""

    def unpivot_metrics(runs: DataFrame, **metrics: str) -> DataFrame:
        metric_columns = [
            F.col(column).alias(metric) for metric, column in metrics.items()
        ]
        return runs.unpivot(
            ["db", "rate", "file_path"], metric_columns, "metric", "metric_value"
        )

    metric_values = union_by_name(
        [
            unpivot_metrics(
                summarize_resource_logs(lines), store_cpu="avg_cpu", store_mem="avg_mem"
            ),
            unpivot_metrics(
                summarize_sender_logs(lines).filter("logged >= 2"),
                producer_cpu="avg_cpu",
                producer_mem="avg_mem",
            ),
            unpivot_metrics(
                summarize_write_logs(lines).filter("written >= 2"),
                writes_per_sec="writes_per_sec",
                avg_gap_ms="avg_gap_ms",
            ),
        ]
    )
    numbered_values = numbered(
        metric_values,
        ["metric", "db"],
        ["rate", "file_path"],
        "point_no",
        slice_by=None,
    )
    return numbered_values.select(
        "metric", "db", "point_no", "rate", "file_path", "metric_value"
    )


def build_scorecard(lines: DataFrame) -> DataFrame:
    """Compute store and sender resource usage and throughput per store kind and rate, pooling samples across runs."""
    has_multiple_writes = F.col("written") >= 2
    runs = union_by_name(
        [
            summarize_resource_logs(lines).select(
                "db", "rate", "n_samples", "avg_cpu", "avg_mem", "max_mem"
            ),
            summarize_sender_logs(lines).select(
                "db", "rate", "logged", F.col("avg_cpu").alias("sender_cpu")
            ),
            summarize_write_logs(lines).select("db", "rate", "written", "duration_s"),
        ]
    )

    def weighted_mean(mean_column: str, weight: Column) -> Column:
        return F.try_divide(
            F.sum(F.col(mean_column) * weight),
            F.sum(F.when(F.isnotnull(mean_column), weight)),
        )

    total_writes, total_seconds = (
        F.sum(F.when(has_multiple_writes, F.col(name)))
        for name in ("written", "duration_s")
    )
    return runs.groupBy("db", "rate").agg(
        F.count("*").alias("n_files"),
        weighted_mean("avg_cpu", F.col("n_samples")).alias("store_cpu"),
        weighted_mean("avg_mem", F.col("n_samples")).alias("store_mem"),
        F.max("max_mem").alias("store_peak_mem"),
        weighted_mean("sender_cpu", F.col("logged") - 1).alias("producer_cpu"),
        _per_second(total_writes, total_seconds).alias("writes_per_sec"),
    )


def reconcile_runs(
    lines: DataFrame, max_lead: timedelta = timedelta(seconds=RUN_SECONDS)
) -> DataFrame:
    """Match each sender log to the latest audit log that its consumer opened at most `max_lead` before it."""
    join_keys = ["suite", "db", "rate"]
    senders = summarize_resource_logs(lines, SENDER_LOG).select(
        run_logs.extract_suite().alias("suite"),
        "db",
        "rate",
        "file_path",
        "run_ts",
        "n_samples",
        "first_sample_at",
    )
    consumers = (
        summarize_write_logs(lines)
        .filter(F.isnotnull("run_ts"))
        .groupBy(
            run_logs.extract_suite().alias("suite"),
            "db",
            "rate",
            F.col("run_ts").alias("ts"),
        )
        .agg(
            F.min(F.struct("file_path", "run_ts", "written", "first_write_at")).alias(
                "partner"
            )
        )
    )
    match_within_lead = F.when(
        shift_time("partner.run_ts", max_lead) >= F.col("run_ts"), F.col("partner")
    )
    joined = as_of_join(
        senders, consumers, join_keys, "run_ts", slice_width=HOUR
    ).withColumn("partner", match_within_lead)
    return joined.select(
        "file_path",
        "db",
        "rate",
        F.col("n_samples").alias("sent"),
        F.col("partner.file_path").alias("write_path"),
        "partner.written",
        F.expr("n_samples - partner.written").alias("missing"),
        seconds_between("first_sample_at", "partner.first_write_at").alias(
            "start_delay_s"
        ),
    )
