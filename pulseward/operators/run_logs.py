"""Parse the log files of load-test runs, given as lines (`file_path`, `line_no`, `line_text`).

A run file is named `<prefix>_<rate>mpm_<db>[_<stamp>]<ending>`; the prefix and ending identify its family.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import (
    NUMBER_PATTERN,
    WHITESPACE,
    null_if_empty,
    parse_number,
    trim_whitespace,
    anchor_pattern,
    strip_unit,
)
from pulseward.functions.times import (
    format_iso_seconds,
    parse_iso,
    parse_stamp,
    duration_micros,
)
from pulseward.operators.frames import with_columns_no_pushdown, union_by_name
from pulseward.operators.lookups import join_dimension


@dataclass(frozen=True)
class LogFamily:
    """A type of log file, identified by its file name prefix and suffix."""

    name: str
    prefix: str
    ending: str


STORE_LOG = LogFamily("global", "global_resource_log", ".csv")
SENDER_LOG = LogFamily("per_message", "per_message_resource_log", ".csv")
WRITE_LOG = LogFamily("writes", "write_times", ".log")
HOST_SNAPSHOT = LogFamily("system_info", "system_conditions", ".txt")
CONTAINER_STATS = LogFamily("stats", "container_stats", ".log")
LOG_FAMILIES = (STORE_LOG, SENDER_LOG, WRITE_LOG, HOST_SNAPSHOT, CONTAINER_STATS)

RESOURCE_LOG_HEADER = "Timestamp,CPU%,Memory_MB"
STATS_INTERVAL = timedelta(seconds=5)

# Conversion factors from the memory units in container statistics to megabytes.
MEMORY_UNIT_TO_MB = {"KiB": 1 / 1024, "MiB": 1.0, "GiB": 1024.0}

_RUN_IDENTITY_PATTERN = r"_([0-9]{1,6})mpm_([a-z]+)(?:_([0-9]{8}T[0-9]{6}))?"


def build_run_file_name(family: LogFamily, rate: int, db: str, timestamp: str) -> str:
    """Build the file name for a run's log of the given family."""
    return f"{family.prefix}_{rate}mpm_{db}_{timestamp}{family.ending}"


def extract_suite() -> Column:
    """Extract the top-level directory from `file_path`."""
    return F.substring_index("file_path", "/", 1)


def _extract_file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _match_family_by_name(families: Sequence[LogFamily]) -> Column:
    """Return the family whose pattern matches the file name, without validating the timestamp."""
    file_name = _extract_file_name()
    patterns = {
        family.name: re.escape(family.prefix)
        + _RUN_IDENTITY_PATTERN
        + re.escape(family.ending)
        for family in families
    }
    return F.coalesce(
        *(
            F.when(file_name.rlike(anchor_pattern(pattern)), family)
            for family, pattern in patterns.items()
        )
    )


def _extract_identity_group(group: int) -> Column:
    return F.regexp_extract(_extract_file_name(), _RUN_IDENTITY_PATTERN, group)


def _resolve_family(families: Sequence[LogFamily]) -> Column:
    timestamp = _extract_identity_group(3)
    return F.when(
        (timestamp == "") | parse_stamp(timestamp).isNotNull(),
        _match_family_by_name(families),
    )


def with_run_identity(
    df: DataFrame, families: Sequence[LogFamily] = LOG_FAMILIES
) -> DataFrame:
    """Add `family`, `db`, `rate` and `run_ts` from the file name. All are null if the name doesn't match."""
    is_run_file = F.isnotnull("family")
    return with_columns_no_pushdown(df, family=_resolve_family(families)).withColumns(
        {
            "db": F.when(is_run_file, _extract_identity_group(2)),
            "rate": F.when(is_run_file, _extract_identity_group(1)).cast("int"),
            "run_ts": F.when(is_run_file, parse_stamp(_extract_identity_group(3))),
        }
    )


def prefilter_lines(lines: DataFrame, *families: LogFamily) -> DataFrame:
    """Keep the lines that may belong to these families, using a cheap filter that is pushed down to the scan.

    Summaries aggregate these lines before applying `filter_run_files`, so each file name is parsed only once.
    """
    path = F.col("file_path")
    return lines.filter(
        reduce(
            or_,
            (
                path.endswith(family.ending) & path.contains(family.prefix)
                for family in families
            ),
        )
    )


def filter_run_files(df: DataFrame, *families: LogFamily) -> DataFrame:
    """Keep the rows whose `file_path` is a run file of these families, and add the run identity columns."""
    return with_run_identity(prefilter_lines(df, *families), families).filter(
        F.isnotnull("family")
    )


def join_run_identity(
    df: DataFrame, lines: DataFrame, *families: LogFamily
) -> DataFrame:
    """Like `filter_run_files`, for many rows per file: parse each file name in `lines` once and join to `df`."""
    files = filter_run_files(lines.select("file_path").distinct(), *families)
    return join_dimension(df, files, ["file_path"], salt="line_no")


def build_file_catalog(lines: DataFrame) -> DataFrame:
    """Return one row per file, including non-run files, with its line count and parsed run identity."""
    files = with_run_identity(
        lines.groupBy("file_path").agg(F.count("*").alias("n_lines"))
    )
    return files.select(
        "file_path",
        extract_suite().alias("suite"),
        "n_lines",
        F.isnotnull("family").alias("fits"),
        "family",
        "db",
        "rate",
        "run_ts",
    )


def with_sample_columns(lines: DataFrame) -> DataFrame:
    """Add `ts`, `cpu_pct` and `mem_mb`, all null unless the line is exactly an ISO timestamp and two numbers."""
    fields = F.col("_fields")
    timestamp, cpu, memory = (
        F.when(F.size(fields) == 3, trim_whitespace(F.get(fields, index)))
        for index in range(3)
    )
    parsed = (
        lines.withColumn("_fields", F.split("line_text", ",", 4))
        .withColumns({"ts": timestamp, "cpu_pct": cpu, "mem_mb": memory})
        .withColumns(
            {
                "ts": parse_iso("ts"),
                "cpu_pct": parse_number("cpu_pct"),
                "mem_mb": parse_number("mem_mb"),
            }
        )
    )
    is_valid_sample = F.expr(
        "ts IS NOT NULL AND cpu_pct IS NOT NULL AND mem_mb IS NOT NULL"
    )
    sample_columns = {
        name: F.when(is_valid_sample, F.col(name))
        for name in ("ts", "cpu_pct", "mem_mb")
    }
    return with_columns_no_pushdown(parsed.drop("_fields"), **sample_columns)


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse lines into typed resource samples, dropping headers, `ERROR` rows and malformed lines."""
    return with_sample_columns(lines).filter(F.isnotnull("ts")).drop("line_text")


def with_warm_up_flag(samples: DataFrame, *families: LogFamily) -> DataFrame:
    """Filter `parse_samples` output to these families and flag each file's warm-up sample with `is_first`."""
    first_lines = samples.groupBy("file_path").agg(F.min("line_no").alias("first_line"))
    return join_dimension(
        samples, filter_run_files(first_lines, *families), ["file_path"], salt="line_no"
    ).select(
        "file_path",
        "line_no",
        "family",
        "ts",
        "cpu_pct",
        "mem_mb",
        F.expr("line_no = first_line").alias("is_first"),
    )


def with_write_time(lines: DataFrame) -> DataFrame:
    """Add `written_at`: the ISO timestamp before the first comma, or null. The rest of the line is not validated."""
    first_field = F.when(
        F.col("line_text").contains(","),
        trim_whitespace(F.substring_index("line_text", ",", 1)),
    )
    return with_columns_no_pushdown(
        lines.withColumn("written_at", first_field), written_at=parse_iso("written_at")
    )


def writes(lines: DataFrame) -> DataFrame:
    """Return `file_path`, `line_no` and `written_at` for the audit log lines that record a write."""
    return (
        with_write_time(lines)
        .filter(F.isnotnull("written_at"))
        .select("file_path", "line_no", "written_at")
    )


def build_run_file_inventory(
    lines: DataFrame, families: Sequence[LogFamily] = LOG_FAMILIES
) -> DataFrame:
    """Count each run file's non-blank lines and how many of them are valid records for its family."""
    text = F.col("line_text")
    is_write = F.isnotnull("written_at")
    is_sample = is_write & text.rlike(
        anchor_pattern(
            rf"[^,]*+(?:,[{WHITESPACE}]*+{NUMBER_PATTERN}[{WHITESPACE}]*+){{2}}"
        )
    )
    record_predicates = {
        STORE_LOG.name: is_sample,
        SENDER_LOG.name: is_sample,
        WRITE_LOG.name: is_write,
        HOST_SNAPSHOT.name: text.contains(":"),
        CONTAINER_STATS.name: text.contains(",")
        & (F.substring_index(text, ",", 2) == text),
    }
    counts = (
        with_write_time(prefilter_lines(lines, *families))
        .groupBy("file_path")
        .agg(
            F.count_if(trim_whitespace(text) != "").alias("n_lines"),
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in record_predicates.items()
            ),
        )
    )
    n_records = F.coalesce(
        *(F.when(F.col("family") == name, F.col(name)) for name in record_predicates)
    )
    return filter_run_files(counts, *families).select(
        "file_path", "family", "db", "rate", "n_lines", n_records.alias("n_records")
    )


def parse_container_samples(lines: DataFrame) -> DataFrame:
    """Parse every container statistics line, `<cpu>%,<used> / <limit>`, into CPU percent and megabytes.

    `cpu_text` preserves the original percentage string at full precision.
    """
    fields = F.col("_fields")
    used_memory = F.col("_used")
    amount = null_if_empty(
        F.regexp_extract(
            used_memory,
            anchor_pattern(rf"({NUMBER_PATTERN}) *(?:{'|'.join(MEMORY_UNIT_TO_MB)})"),
            1,
        )
    ).cast("double")
    mb_per_unit = F.coalesce(
        *(
            F.when(used_memory.endswith(unit), megabytes)
            for unit, megabytes in MEMORY_UNIT_TO_MB.items()
        )
    )
    elapsed_us = (F.col("line_no") - 1) * duration_micros(STATS_INTERVAL)
    return (
        join_run_identity(
            prefilter_lines(lines, CONTAINER_STATS), lines, CONTAINER_STATS
        )
        .withColumn("_fields", F.split("line_text", ",", 3))
        .withColumn(
            "_used",
            F.when(
                F.size(fields) == 2,
                trim_whitespace(F.substring_index(F.get(fields, 1), "/", 1)),
            ),
        )
        .withColumn("mem_mb", F.bround(amount * mb_per_unit, 2))
        .withColumn("cpu_text", strip_unit(F.get(fields, 0), "%"))
        .select(
            "file_path",
            "line_no",
            F.timestamp_micros(F.unix_micros("run_ts") + elapsed_us).alias("ts"),
            F.when(F.isnotnull("mem_mb"), parse_number("cpu_text")).alias("cpu_pct"),
            "mem_mb",
            F.isnull("mem_mb").alias("is_error"),
            "cpu_text",
        )
    )


def to_resource_logs(container_samples: DataFrame) -> DataFrame:
    """Format `parse_container_samples` output as store resource log lines, naming each file after its source run."""

    def format_field(text: Column) -> Column:
        return F.when(F.col("is_error"), "ERROR").otherwise(F.coalesce(text, F.lit("")))

    cpu = F.when(F.isnotnull("cpu_pct"), F.col("cpu_text"))
    memory = F.col("mem_mb").try_cast("decimal(38,2)").cast("string")
    source_pattern = (
        re.escape(CONTAINER_STATS.prefix)
        + r"([^/]*)"
        + re.escape(CONTAINER_STATS.ending)
        + r"\z"
    )
    path = F.regexp_replace(
        "file_path", source_pattern, f"{STORE_LOG.prefix}$1{STORE_LOG.ending}"
    ).alias("file_path")
    record = F.concat_ws(
        ",",
        F.coalesce(format_iso_seconds("ts"), F.lit("")),
        format_field(cpu),
        format_field(memory),
    )
    records = container_samples.select(
        path, (F.col("line_no") + 1).alias("line_no"), record.alias("line_text")
    )
    headers = container_samples.groupBy(path).agg(
        F.min("line_no").alias("line_no"), F.lit(RESOURCE_LOG_HEADER).alias("line_text")
    )
    return union_by_name([headers, records])
