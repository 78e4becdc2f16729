"""Shared defaults and helpers for jobs."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.sources.tables import stream_table
from pulseward.sources.topics import open_topic
from pulseward.storage.folders import new_scratch_path

log = logging.getLogger(__name__)

# Snapshot time of the tables and the default for `as_of`. The CLI overrides it with the current time.
SNAPSHOT_TIME = datetime(2025, 6, 5, 12, tzinfo=UTC)


def get_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return the job's output directory: `out_dir` if set, otherwise a new scratch path."""
    folder = out_dir or new_scratch_path(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


def read_message_stream(
    spark: SparkSession, data_dir: str, table: str, topic: str | None
) -> DataFrame:
    """Stream messages from `topic` (`kafka://<servers>/<name>` or a directory) if set, otherwise from `table`."""
    if topic:
        return open_topic(topic).subscribe(spark)
    return stream_table(spark, data_dir, table)
