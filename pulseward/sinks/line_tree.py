"""Writes numbered lines to a directory tree that `sources.text_files.read_lines` can read back."""

import os
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.storage.folders import (
    children,
    make_folder,
    mounted_path,
    move,
    write_once,
)

# Match Spark's partition directory naming, so the layout is the same on every file system.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PLAIN_PATH_PATTERN = re.compile(r"[^\W_][^/\x00]*(?:/[^\W_][^/\x00]*)*")


def _write_to_mounted_fs(sorted_df: DataFrame, root: str, own_paths: bool) -> None:
    """Write part files directly from the tasks, bypassing the Hadoop output committer.

    On a mounted file system, Hadoop may spawn a process per file to set permissions, and its commit then moves
    every directory on the driver. With many small files, both cost far more than the write itself.
    """

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["file_path"])
            texts = batch["line"].cast(pa.large_binary())
            offsets = pa.Array.from_buffers(
                pa.int64(),
                len(texts) + 1,
                [None, texts.buffers()[1]],
                offset=texts.offset,
            )
            bounds = offsets.take([0, *path_runs.run_ends.to_pylist()]).to_pylist()
            for path, (start, end) in zip(
                path_runs.values.to_pylist(), pairwise(bounds), strict=True
            ):
                yield path, texts.buffers()[2][start:end]

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_name = f"part-{TaskContext.get().partitionId():05d}.txt"
        for path, file_chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            if not (own_paths and _PLAIN_PATH_PATTERN.fullmatch(path)):
                path = "file_path=" + _ESCAPED_CHARS_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}",
                    path or _HIVE_DEFAULT_PARTITION,
                )
            os.makedirs(f"{root}/{path}", exist_ok=True)
            # Open without truncating: task attempts write identical bytes, so they cannot corrupt each other's output.
            with open(
                os.open(f"{root}/{path}/{part_name}", os.O_WRONLY | os.O_CREAT, 0o666),
                "wb",
            ) as part_file:
                part_file.writelines(chunk for _, chunk in file_chunks)
        yield from ()

    path, text = (F.coalesce(name, F.lit("")) for name in ("file_path", "line_text"))
    lines = sorted_df.select(
        path.alias("file_path"), F.concat(text, F.lit("\n")).alias("line")
    )
    lines.mapInArrow(write_part_files, "file_path string").collect()


def _write_through_hadoop(sorted_df: DataFrame, root: str, own_paths: bool) -> None:
    sorted_df.write.partitionBy("file_path").text(root)
    for name in children(sorted_df.sparkSession, root) if own_paths else ():
        if _PLAIN_PATH_PATTERN.fullmatch(path := unquote(name.partition("=")[2])):
            move(sorted_df.sparkSession, f"{root}/{name}", f"{root}/{path}")


def write_line_tree(lines: DataFrame, root: str, *, own_paths: bool = False) -> None:
    """Write each `file_path` under a new `root`, as a `file_path=<escaped path>` directory of UTF-8 part files.

    Read in name order, the part files hold the lines sorted by `line_no`; a large file spans many parts. The whole
    path is escaped into one directory name, which prevents path traversal outside the root. With `own_paths`, the
    directory uses the original path instead, provided that every path segment starts with a letter or a digit.
    """
    spark = lines.sparkSession
    sort_cols = ("file_path", "line_no")
    sorted_df = (
        lines.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("file_path", "line_text")
    )

    def write_to_staging(staging_dir: str) -> None:
        if mounted_dir := mounted_path(spark, staging_dir):
            make_folder(spark, staging_dir)
            _write_to_mounted_fs(sorted_df, mounted_dir, own_paths)
        else:
            _write_through_hadoop(sorted_df, staging_dir, own_paths)

    if not write_once(spark, root, write_to_staging):
        raise FileExistsError(root)
