"""Discovers the log files of load-test runs in a directory tree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators.run_logs import (
    LOG_FAMILIES,
    LogFamily,
    build_run_file_inventory,
)
from pulseward.session import default_settings
from pulseward.sources.text_files import read_lines
from pulseward.storage.folders import materialize


def scan_run_files(
    spark: SparkSession, root: str, families: Sequence[LogFamily] = LOG_FAMILIES
) -> DataFrame:
    """Return one row per run file under `root`, with its identifiers and its line and record counts.

    To match other log file names, pass `families` with a different prefix or suffix.
    """
    # The logs are many small files. By default, Spark would launch a task per directory and for every few files.
    small_files_conf = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }
    with default_settings(spark, small_files_conf):
        return materialize(
            build_run_file_inventory(
                read_lines(spark, root, [family.prefix for family in families]),
                families,
            )
        )
