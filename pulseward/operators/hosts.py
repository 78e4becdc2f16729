"""Parsers for host snapshots, which consist of `Key: value` lines, a blank line and a process list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.text import (
    null_if_empty,
    parse_integer,
    parse_number,
    trim_whitespace,
    strip_unit,
)
from pulseward.operators.frames import with_columns_no_pushdown
from pulseward.operators.lookups import join_dimension
from pulseward.operators.run_logs import (
    HOST_SNAPSHOT,
    prefilter_lines,
    filter_run_files,
)

# Maps each output column to its key prefix. Total memory must match the exact key `Memory`.
LINE_PREFIXES = {
    "time_text": "Timestamp",
    "platform": "Platform",
    "cpu_cores": "CPU Cores",
    "cpu_usage_pct": "CPU Usage",
    "memory_gb": "Memory:",
    "memory_used_gb": "Memory Used",
    "memory_usage_pct": "Memory Usage",
    "battery_pct": "Battery",
    "plugged_in": "Plugged in",
}


def parse_host_conditions(lines: DataFrame) -> DataFrame:
    """Parse each snapshot into a typed row. Duplicate keys use the last value; invalid or missing values are null."""
    text = F.col("line_text")

    def get_last_value(prefix: str) -> Column:
        line = F.max_by(text, F.when(text.startswith(prefix), F.col("line_no")))
        return trim_whitespace(F.get(F.split(line, ":", 2), 1))

    kv_lines = prefilter_lines(lines, HOST_SNAPSHOT).withColumn(
        "line_text", F.when(text.contains(":"), text)
    )
    raw_values = kv_lines.groupBy("file_path").agg(
        *(get_last_value(prefix).alias(name) for name, prefix in LINE_PREFIXES.items())
    )
    typed_cols = {
        "time_text": null_if_empty("time_text"),
        "platform": null_if_empty("platform"),
        "cpu_cores": parse_integer("cpu_cores"),
        "cpu_usage_pct": parse_number(strip_unit("cpu_usage_pct", "%")),
        "memory_gb": parse_number(strip_unit("memory_gb", "GB")),
        "memory_used_gb": parse_number(strip_unit("memory_used_gb", "GB")),
        "memory_usage_pct": parse_number(strip_unit("memory_usage_pct", "%")),
        "battery_pct": parse_integer(strip_unit("battery_pct", "%")),
        "plugged_in": F.when(
            F.col("plugged_in").isin("True", "False"), F.col("plugged_in") == "True"
        ),
    }
    return (
        filter_run_files(raw_values, HOST_SNAPSHOT)
        .withColumns(typed_cols)
        .select("file_path", "db", "rate", *typed_cols)
    )


def parse_processes(lines: DataFrame) -> DataFrame:
    """Parse `command` and `cpu_pct` from lines that follow a snapshot's first blank line and end in a number."""
    text = F.col("line_text")
    last_word = F.col("_last_word")
    snapshots = prefilter_lines(lines, HOST_SNAPSHOT).withColumn(
        "line_text", trim_whitespace(text)
    )
    first_blank_lines = (
        snapshots.filter(text == "")
        .groupBy("file_path")
        .agg(F.min("line_no").alias("blank_line"))
    )
    parsed = with_columns_no_pushdown(
        snapshots.withColumn(
            "_last_word", F.substring_index(F.substring_index(text, " ", -1), "\t", -1)
        ),
        command=trim_whitespace(F.left(text, F.length(text) - F.length(last_word))),
        cpu_pct=parse_number(last_word),
    )
    candidates = parsed.filter((F.col("command") != "") & F.isnotnull("cpu_pct"))
    return (
        join_dimension(
            candidates,
            filter_run_files(first_blank_lines, HOST_SNAPSHOT),
            ["file_path"],
            salt="line_no",
        )
        .filter("line_no > blank_line")
        .select("file_path", "line_no", "command", "cpu_pct")
    )


def top_processes(processes: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` processes by CPU usage in each snapshot.

    `processes` is the output of `parse_processes`. Spark also applies the limit before the shuffle.
    """
    cpu_window = Window.partitionBy("file_path").orderBy(
        F.desc("cpu_pct"), "command", "line_no"
    )
    ranked = processes.withColumn("cpu_rank", F.row_number().over(cpu_window))
    return ranked.filter(F.col("cpu_rank") <= top_n).select(
        "file_path", "cpu_rank", "command", "cpu_pct"
    )
