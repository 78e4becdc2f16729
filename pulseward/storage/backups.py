"""CSV backups of a replica's points."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.text import number_text
from pulseward.functions.times import iso_micros, parse_iso, format_compact_timestamp
from pulseward.sinks.files import CSV_OPTIONS, write_csv

BACKUP_HEADERS = ("timestamp", "bed_number", "heart_rate")


def get_backup_path(folder: str, as_of: datetime) -> str:
    """Return the path in `folder` of the backup taken at `as_of`."""
    return f"{folder}/heart_rate_export_{format_compact_timestamp(as_of)}.csv"


def write_backup(points: DataFrame, path: str) -> int:
    """Write the points as CSV and return the row count."""
    columns = (iso_micros("ts"), "bed_number", number_text("heart_rate"))
    return write_csv(points, path, dict(zip(BACKUP_HEADERS, columns, strict=True)))


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read a backup as the raw `time_text`, `bed_number`, `heart_rate` and the parsed `ts`.

    A mismatched header or a malformed row fails the read, to prevent a partial restore.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=", ".join(f"`{header}` string" for header in BACKUP_HEADERS),
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        # Defaults to the NUL character, which the parser would then drop from quoted ids.
        charToEscapeQuoteEscaping='"',
    )
    malformed_row_error = F.raise_error(
        F.lit(f"the backup at {path} has a row without a readable time or rate")
    )
    return raw_df.select(
        F.col("timestamp").alias("time_text"),
        F.coalesce("bed_number", F.lit("")).alias("bed_number"),
        F.coalesce(F.col("heart_rate").try_cast("double"), malformed_row_error).alias(
            "heart_rate"
        ),
        F.coalesce(parse_iso("timestamp"), malformed_row_error).alias("ts"),
    )
