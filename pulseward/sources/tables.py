"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a Parquet file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from pulseward.schemas import TABLE_SCHEMAS

# Approximate micro-batch size per core when catching up on a backlog. Limits reprocessing after a restart.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw, undecoded messages from the readings topic."""
    return read_table(spark, data_dir, "reading_messages")


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file stream source accepts a single file only as a glob, so use one that matches exactly this name.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
