"""Incrementally processes the audit logs of load-test runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.times import MINUTE, floor_time
from pulseward.operators.run_logs import (
    WRITE_LOG,
    prefilter_lines,
    filter_run_files,
    writes,
)
from pulseward.rules import LOW_COMPLETENESS_THRESHOLD
from pulseward.storage.keyed import DayPartitionedTable
from pulseward.streaming.job import StreamJob


class WriteRateMonitor(StreamJob):
    """Compares each run's per-minute write count with the target rate in its file name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "file_path string, minute_start timestamp, written bigint"
        self.table = DayPartitionedTable(
            spark,
            f"{root}/write_rates",
            schema,
            ["file_path", "minute_start"],
            "minute_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return writes(prefilter_lines(stream, WRITE_LOG))

    def condense(self, batch: DataFrame) -> DataFrame:
        minute = floor_time("written_at", MINUTE).alias("minute_start")
        return batch.groupBy("file_path", minute).agg(F.count("*").alias("written"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.accumulate(batch, batch_id)

    def read(self) -> DataFrame:
        """Return write counts per run and minute, with the `gap` to the target rate and an `is_low` flag."""
        rate, written = F.col("rate"), F.col("written")
        gap = (rate - written).alias("gap")
        is_low = (written < LOW_COMPLETENESS_THRESHOLD * rate).alias("is_low")
        return filter_run_files(self.table.read(), WRITE_LOG).select(
            *self.table.keys, "db", rate, written, gap, is_low
        )
