"""Jobs that build reports from load-test log files.

Each job reads the `run_log_lines` table or, if `logs` is set, the files under that directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.operators import hosts, run_logs, run_summaries
from pulseward.operators.run_logs import (
    CONTAINER_STATS,
    HOST_SNAPSHOT,
    SENDER_LOG,
    STORE_LOG,
    WRITE_LOG,
    LogFamily,
)
from pulseward.plans.common import get_output_folder
from pulseward.rules import RUN_SECONDS
from pulseward.sinks.files import set_aside, write_report
from pulseward.sinks.line_tree import write_line_tree
from pulseward.sources.tables import read_table, stream_table
from pulseward.sources.text_files import read_lines
from pulseward.storage.folders import materialize
from pulseward.streaming.runs import WriteRateMonitor

# CSV header to source column mappings for the four reports.
STORE_REPORT_COLUMNS = {
    "DB": "db",
    "Rate": "rate",
    "Avg_CPU%": "avg_cpu",
    "Max_CPU%": "max_cpu",
    "Avg_Mem_MB": "avg_mem",
    "Max_Mem_MB": "max_mem",
}
SENDER_REPORT_COLUMNS = {
    "DB": "db",
    "Rate": "rate",
    "First_CPU%": "first_cpu",
    "First_Mem_MB": "first_mem",
    "Avg_CPU%": "avg_cpu",
    "Max_CPU%": "max_cpu",
    "Avg_Mem_MB": "avg_mem",
    "Max_Mem_MB": "max_mem",
    "Messages_Logged": "logged",
    "Expected_Messages": "expected",
    "Gap": "gap",
}
WRITE_REPORT_COLUMNS = {
    "DB": "db",
    "Rate": "rate",
    "Messages_Written": "written",
    "Duration_s": "duration_s",
    "Writes_per_sec": "writes_per_sec",
    "Avg_Latency_ms": "avg_gap_ms",
}
HOST_REPORT_COLUMNS = {
    "DB": "db",
    "Rate": "rate",
    "Timestamp": "time_text",
    "Platform": "platform",
    "CPU_Cores": "cpu_cores",
    "CPU_Usage_%": "cpu_usage_pct",
    "Memory_GB": "memory_gb",
    "Memory_Used_GB": "memory_used_gb",
    "Memory_Usage_%": "memory_usage_pct",
    "Battery_%": "battery_pct",
    "Plugged_In": "plugged_in",
}


def _read_log_lines(
    spark: SparkSession, data_dir: str, logs: str | None, *families: LogFamily
) -> DataFrame:
    if logs:
        return read_lines(spark, logs, [family.prefix for family in families])
    return read_table(spark, data_dir, "run_log_lines")


def run_catalog(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """List every log file with the run metadata parsed from its name, and flag invalid file names."""
    return run_logs.build_file_catalog(_read_log_lines(spark, data_dir, logs))


def clean_resource_samples(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """Parse the store and sender resource logs into one typed table, flagging each run's warm-up sample."""
    families = (STORE_LOG, SENDER_LOG)
    lines = run_logs.prefilter_lines(
        _read_log_lines(spark, data_dir, logs, *families), *families
    )
    return run_logs.with_warm_up_flag(
        materialize(run_logs.parse_samples(lines)), *families
    )


def global_resource_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    logs: str | None = None,
) -> DataFrame:
    """Summarise the store's CPU and memory use in every run, into `global_summary.csv`."""
    out = get_output_folder(spark, out_dir, "global_resource_report")
    summary = run_summaries.summarize_resource_logs(
        _read_log_lines(spark, data_dir, logs, STORE_LOG)
    )
    columns = (
        "file_path",
        "db",
        "rate",
        "n_samples",
        "avg_cpu",
        "max_cpu",
        "avg_mem",
        "max_mem",
    )
    runs = materialize(summary.select(*columns), f"{out}/runs")
    write_report(runs, f"{out}/global_summary.csv", STORE_REPORT_COLUMNS)
    return runs


def producer_resource_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    logs: str | None = None,
    run_seconds: int = RUN_SECONDS,
) -> DataFrame:
    """Summarise the sender's resource use and completeness in every run, into `per_message_summary.csv`.

    Files with fewer than two samples are listed in `skipped`, and runs that sent too little in `low_runs`.
    """
    out = get_output_folder(spark, out_dir, "producer_resource_report")
    summary = run_summaries.summarize_sender_logs(
        _read_log_lines(spark, data_dir, logs, SENDER_LOG)
    )
    completeness = run_summaries.with_completeness(summary, run_seconds)
    files = materialize(
        completeness.select("file_path", *SENDER_REPORT_COLUMNS.values(), "is_low"),
        f"{out}/runs",
    )
    runs = files.filter("logged >= 2")
    skipped = files.filter("logged < 2").select("file_path", "logged")
    run_concurrently(
        spark,
        partial(
            write_report, runs, f"{out}/per_message_summary.csv", SENDER_REPORT_COLUMNS
        ),
        partial(set_aside, skipped, f"{out}/skipped", "files with too few samples"),
        partial(
            set_aside,
            runs.filter("is_low"),
            f"{out}/low_runs",
            "runs that sent too few messages",
        ),
    )
    return runs


def write_throughput_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    logs: str | None = None,
) -> DataFrame:
    """Summarise the count, duration and throughput of every run's writes, into `write_summary.csv`.

    Files with fewer than two writes are listed in `skipped`.
    """
    out = get_output_folder(spark, out_dir, "write_throughput_report")
    summary = run_summaries.summarize_write_logs(
        _read_log_lines(spark, data_dir, logs, WRITE_LOG)
    )
    files = materialize(
        summary.select("file_path", *WRITE_REPORT_COLUMNS.values()), f"{out}/runs"
    )
    runs = files.filter("written >= 2")
    skipped = files.filter("written < 2").select("file_path", "written")
    run_concurrently(
        spark,
        partial(write_report, runs, f"{out}/write_summary.csv", WRITE_REPORT_COLUMNS),
        partial(set_aside, skipped, f"{out}/skipped", "files with too few writes"),
    )
    return runs


def host_conditions_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    logs: str | None = None,
) -> DataFrame:
    """Turn the free-text host snapshots into one typed table, `system_info_summary.csv`.

    Text files whose name is not that of a snapshot are listed in `skipped`.
    """
    out = get_output_folder(spark, out_dir, "host_conditions_report")
    text_family = LogFamily("text", "", HOST_SNAPSHOT.ending)
    lines = run_logs.prefilter_lines(
        _read_log_lines(spark, data_dir, logs, text_family), text_family
    )
    misnamed_files = (
        run_logs.build_file_catalog(lines).filter(~F.col("fits")).select("file_path")
    )
    runs, _ = run_concurrently(
        spark,
        partial(materialize, hosts.parse_host_conditions(lines), f"{out}/runs"),
        partial(
            set_aside,
            misnamed_files,
            f"{out}/skipped",
            "text files skipped for their name",
        ),
    )
    formatted = runs.withColumn(
        "plugged_in",
        F.when(F.col("plugged_in"), "True").when(~F.col("plugged_in"), "False"),
    )
    write_report(formatted, f"{out}/system_info_summary.csv", HOST_REPORT_COLUMNS)
    return runs


def normalize_container_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    logs: str | None = None,
) -> DataFrame:
    """Convert container statistics into a `resource_logs` directory that `global_resource_report` can read."""
    samples = materialize(
        run_logs.parse_container_samples(
            _read_log_lines(spark, data_dir, logs, CONTAINER_STATS)
        )
    )
    out = get_output_folder(spark, out_dir, "normalize_container_stats")
    write_line_tree(run_logs.to_resource_logs(samples), f"{out}/resource_logs")
    return samples.drop("cpu_text")


def top_processes(
    spark: SparkSession, data_dir: str, *, logs: str | None = None, count: int = 15
) -> DataFrame:
    """List the top processes by CPU usage in each host snapshot."""
    return hosts.top_processes(
        hosts.parse_processes(_read_log_lines(spark, data_dir, logs, HOST_SNAPSHOT)),
        count,
    )


def write_gaps(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """Compute the time between consecutive writes in each run."""
    gaps = run_summaries.write_gaps(_read_log_lines(spark, data_dir, logs, WRITE_LOG))
    return gaps.select(
        "file_path", "line_no", "written_at", (F.col("gap_us") / 1000).alias("gap_ms")
    )


def compare_backends(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """Build the six comparison chart series for each backend, ordered by rate."""
    return run_summaries.build_backend_series(
        _read_log_lines(spark, data_dir, logs, STORE_LOG, SENDER_LOG, WRITE_LOG)
    )


def benchmark_scorecard(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """Compare store resource usage, sender resource usage and throughput by backend and rate."""
    return run_summaries.build_scorecard(
        _read_log_lines(spark, data_dir, logs, STORE_LOG, SENDER_LOG, WRITE_LOG)
    )


def sent_versus_written(
    spark: SparkSession, data_dir: str, *, logs: str | None = None
) -> DataFrame:
    """Reconcile sent and consumed messages per run, and report the consumer's startup delay."""
    return run_summaries.reconcile_runs(
        _read_log_lines(spark, data_dir, logs, SENDER_LOG, WRITE_LOG)
    )


def write_rate_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Stream the audit logs and compare each run's writes per minute with its configured rate."""
    job = WriteRateMonitor(
        spark, get_output_folder(spark, out_dir, "write_rate_stream")
    )
    job.run(stream_table(spark, data_dir, "run_log_lines"), follow_every_s)
    return job.read()
