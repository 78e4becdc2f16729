"""Parse the lines of bedside device files: monitor dumps and CSV sheets of beds and heart rates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import (
    null_if_empty,
    parse_integer,
    trim_whitespace,
    anchor_pattern,
)
from pulseward.functions.times import MINUTE, timestamp_literal, duration_micros
from pulseward.operators.frames import with_columns_no_pushdown
from pulseward.operators.lookups import join_dimension
from pulseward.operators.ordered import get_offset_slice, numbered

SHEET_COLUMNS = {"Bed Number": "bed_number", "Heart Rate": "heart_rate"}
SHEET_HEADER = ",".join(SHEET_COLUMNS)

# Patterns that capture the bed number and heart rate in a monitor dump.
DUMP_BED_PATTERN = r'"Bed ([0-9]+)"'
DUMP_RATE_PATTERN = r'"HR";"([0-9]+)"'

# Spark's CSV reader silently repairs malformed quoting, so sheet lines are validated with a regex instead.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_SHEET_RECORD = anchor_pattern(rf"{_CSV_FIELD},{_CSV_FIELD}\r?")


def extract_rates(lines: DataFrame) -> DataFrame:
    """Extract the first bed number and first heart rate from each dump line that contains both."""
    text = F.col("line_text")
    extracted_df = with_columns_no_pushdown(
        lines.filter(text.contains('"Bed ') & text.contains('"HR";"')),
        bed_number=F.regexp_extract(text, DUMP_BED_PATTERN, 1),
        heart_rate=F.regexp_extract(text, DUMP_RATE_PATTERN, 1).try_cast("int"),
    )
    return extracted_df.filter(
        (F.col("bed_number") != "") & F.isnotnull("heart_rate")
    ).drop("line_text")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Add `bed_number`, `heart_rate` and a `status`: `header`, `record`, `bad_line` or `wrong_header`.

    If a file does not start with the expected header, all of its lines are marked `wrong_header`.
    """
    is_first_line = F.col("line_no") == 1
    valid_headers_df = lines.filter(
        is_first_line & F.col("line_text").isin(SHEET_HEADER, SHEET_HEADER + "\r")
    )
    raw_bed, raw_rate = (
        F.regexp_extract("line_text", _SHEET_RECORD, group) for group in (1, 2)
    )
    parsed_df = with_columns_no_pushdown(
        lines.withColumns({"bed_number": raw_bed, "heart_rate": raw_rate}),
        bed_number=null_if_empty(_unquote(F.col("bed_number"))),
        heart_rate=parse_integer(trim_whitespace(_unquote(F.col("heart_rate")))),
    )
    status = (
        F.when(F.isnull("_headed"), "wrong_header")
        .when(is_first_line, "header")
        .when(F.isnull("bed_number") | F.isnull("heart_rate"), "bad_line")
        .otherwise("record")
    )
    joined_df = join_dimension(
        parsed_df,
        valid_headers_df.selectExpr("file_path", "true AS _headed"),
        ["file_path"],
        "left",
        salt="line_no",
    )
    return joined_df.withColumn("status", status).drop("_headed")


def find_rejected_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Return the files with no valid records in the output of `parse_sheet_lines`, each with its `error`.

    To be reported, an empty file needs a placeholder input row with only `file_path` set.
    """
    status = F.col("status")
    has_wrong_header = F.bool_or(status == "wrong_header")
    has_no_records = F.count_if(status == "record") == 0
    error = F.when(has_wrong_header, "wrong header").when(has_no_records, "no record")
    return (
        sheet_lines.groupBy("file_path")
        .agg(error.alias("error"))
        .filter(F.isnotnull("error"))
    )


def assign_timestamps(
    sheet_lines: DataFrame, start: datetime, messages_per_minute: int
) -> DataFrame:
    """Return the valid records with evenly spaced `ts` values, beginning at `start` for each file."""
    if messages_per_minute <= 0:
        raise ValueError("messages per minute must be positive")
    records = sheet_lines.filter(F.col("status") == "record").select(
        "file_path", "line_no", *SHEET_COLUMNS.values()
    )
    numbered_df = numbered(
        records,
        ["file_path"],
        ["line_no"],
        "_place",
        slice_by=get_offset_slice(records, "line_no"),
    )
    offset_us = F.expr(
        f"(_place - 1) * {duration_micros(MINUTE)} div {messages_per_minute:d}"
    )
    return numbered_df.withColumn(
        "ts", F.timestamp_micros(F.unix_micros(timestamp_literal(start)) + offset_us)
    ).drop("_place")
