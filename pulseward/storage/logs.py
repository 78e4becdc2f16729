"""Append-only logs with exactly-once writes: replaying a batch id is a no-op."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators.frames import empty
from pulseward.schemas import column_names
from pulseward.storage.folders import children, exists, read_folders, write_once

BATCHES_PER_SEGMENT = 256

_MERGED_FOLDER = "merged"


class _SegmentedLog(ABC):
    """A log with one folder per batch, grouped into segments of consecutive batch ids.

    Streaming batch ids increase monotonically, so a segment is compacted into one folder of large files when a
    later one starts. Negative ids are reserved for batches from outside the stream, whose segments stay open.
    An append lists folders only when it starts a segment, and a read opens one folder per compacted segment.
    """

    def __init__(self, spark: SparkSession, root: str, *, merge: bool = True) -> None:
        self.spark = spark
        self.root = root
        self._merge = merge

    @abstractmethod
    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        """Return a function that writes `rows` to a given folder."""

    @abstractmethod
    def _read(self, folders: list[str]) -> DataFrame:
        """Read the given folders, or return an empty DataFrame if there are none."""

    def _segments(self) -> list[str]:
        return [f"{self.root}/{name}" for name in children(self.spark, self.root)]

    def _batches(self, segment: str) -> list[str]:
        return [
            f"{segment}/{name}"
            for name in children(self.spark, segment)
            if name != _MERGED_FOLDER
        ]

    def _is_merged(self, segment: str) -> bool:
        return exists(self.spark, f"{segment}/{_MERGED_FOLDER}")

    def _segment_of(self, batch_id: int) -> str:
        return f"{self.root}/segment-{batch_id // BATCHES_PER_SEGMENT:08d}"

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append the batch unless it already exists, and return whether it was written."""
        segment = self._segment_of(batch_id)
        first_segment = self._segment_of(0)
        if self._is_merged(segment):
            return False
        if self._merge and segment > first_segment and not exists(self.spark, segment):
            for previous in [
                path for path in self._segments() if first_segment <= path < segment
            ][-1:]:
                write_once(
                    self.spark,
                    f"{previous}/{_MERGED_FOLDER}",
                    self._writer(self._read(self._batches(previous))),
                )
        return write_once(
            self.spark, f"{segment}/batch-{batch_id:010d}", self._writer(rows)
        )

    def folders(self) -> list[str]:
        """Return the immutable folders that hold the committed batches."""
        folders = []
        for segment in self._segments():
            folders += (
                [f"{segment}/{_MERGED_FOLDER}"]
                if self._is_merged(segment)
                else self._batches(segment)
            )
        return folders

    def outside_folders(self) -> list[str]:
        """Return the subset of `folders` written from outside the stream (negative batch ids)."""
        external_segments = (
            segment for segment in self._segments() if segment < self._segment_of(0)
        )
        return [
            batch for segment in external_segments for batch in self._batches(segment)
        ]

    def read(self, only: Container[str] | None = None) -> DataFrame:
        """Read all committed batches, optionally restricted to the folders in `only`."""
        return self._read(
            [folder for folder in self.folders() if only is None or folder in only]
        )

    def superseded(self) -> list[str]:
        """Return the obsolete folders, which the caller may delete once in-flight reads have finished."""
        return [
            batch
            for segment in filter(self._is_merged, self._segments())
            for batch in self._batches(segment)
        ]


class BatchLog(_SegmentedLog):
    """A log stored as Parquet."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        super().__init__(spark, root)
        self.schema = schema

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        return rows.select(*column_names(self.schema)).write.parquet

    def _read(self, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, folders, self.schema)


class TextLog(_SegmentedLog):
    """A single-column log stored as headerless UTF-8 lines and read back as `value`.

    Disable `merge` if the log is also read as plain files, where compacted lines would appear twice.
    """

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        return rows.write.text

    def _read(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.text(folders, lineSep="\n")
            if folders
            else empty(self.spark, "value string")
        )
