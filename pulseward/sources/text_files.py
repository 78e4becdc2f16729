"""Reads a directory tree of text files as numbered lines."""

import logging
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.operators.frames import with_columns_no_pushdown
from pulseward.operators.ordered import numbered
from pulseward.storage.folders import list_hidden_paths, qualify_path

log = logging.getLogger(__name__)

_BATCH_FOLDER_PATTERN = r"/segment-[0-9]{8}/batch-[0-9]{10}\z"
_PARTITION_FOLDER_PATTERN = r"(?s)\A(|.*/)file_path=([^/]*)\z"


def _url_decode(path: Column) -> Column:
    # Escape plus signs first, or url_decode would turn them into spaces.
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def _to_logical_file_path(path: Column) -> Column:
    """Map a part file's path to the logical file it belongs to. Other paths are returned unchanged.

    Spark writes a file as a directory of part files, and a stream adds one such directory per micro-batch.
    A partition directory from `write_line_tree` encodes the original file path in its name.
    """
    file_name = F.substring_index(path, "/", -1)
    parent_dir = F.left(path, F.length(path) - F.length(file_name) - 1)
    base_dir = F.when(
        path.contains("/batch-"),
        F.regexp_replace(parent_dir, _BATCH_FOLDER_PATTERN, ""),
    ).otherwise(parent_dir)
    prefix, escaped_path = (
        F.regexp_extract(parent_dir, _PARTITION_FOLDER_PATTERN, group)
        for group in (1, 2)
    )
    is_partition_dir = path.contains("file_path=") & parent_dir.rlike(
        _PARTITION_FOLDER_PATTERN
    )
    logical_path = F.when(
        is_partition_dir, F.concat(prefix, _url_decode(escaped_path))
    ).otherwise(base_dir)
    return F.when(
        file_name.rlike(r"\Apart-[0-9]{5}") & path.contains("/"), logical_path
    ).otherwise(path)


def _to_relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    return _url_decode(
        F.substr(uri, F.lit(len(qualify_path(spark, root).rstrip("/")) + 2))
    )


def _read_text_recursive(spark: SparkSession, root: str, strict: bool) -> DataFrame:
    """Read the text files under `root`, including those in hidden directories such as `_old` or `.bak`.

    Spark skips hidden directories unless they are listed explicitly, and cannot open hidden files.
    """
    input_dirs = [root]
    for path, is_dir in list_hidden_paths(spark, root):
        if is_dir:
            input_dirs.append(re.sub(r"[][{}*?\\]", r"\\\g<0>", path))
        else:
            log.warning(
                "%s is not read, because Spark opens no file whose name starts with _ or a dot",
                path,
            )
    reader = spark.read.options(
        ignoreCorruptFiles=not strict, ignoreMissingFiles=not strict
    )
    return reader.text(input_dirs, lineSep="\n", recursiveFileLookup=True)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the `file_path` of every file that `read_lines` scans, including empty files."""
    uris = [
        re.sub(r"\A(\w+):///", r"\1:/", uri)
        for uri in _read_text_recursive(spark, root, strict=True).inputFiles()
    ]
    uris_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    paths_df = uris_df.select(
        _to_relative_path(spark, root, F.col("uri")).alias("path")
    )
    return paths_df.select(
        _to_logical_file_path(F.col("path")).alias("file_path")
    ).distinct()


def read_lines(
    spark: SparkSession,
    root: str,
    path_substrings: Sequence[str] = (),
    *,
    strict: bool = False
) -> DataFrame:
    """Read all lines under `root` as `file_path` (relative to `root`), `line_no` (1-based) and `line_text`.

    Lines are split on LF and keep any trailing CR, which the parsers trim. A directory of part files counts as
    one file. With `path_substrings`, only files whose path contains one of them are opened. Unreadable files
    are skipped, or raise an error if `strict` is set. Large files are split across tasks, and line numbers
    are only computed if they are used.
    """
    text_df = _read_text_recursive(spark, root, strict)
    uri = F.col("_metadata.file_path")
    if path_substrings:
        text_df = text_df.filter(
            reduce(
                or_,
                (_url_decode(uri).contains(substring) for substring in path_substrings),
            )
        )
    lines = text_df.select(
        _to_relative_path(spark, root, uri).alias("file_path"),
        F.struct(uri, "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    logical_paths_df = with_columns_no_pushdown(
        lines, file_path=_to_logical_file_path(F.col("file_path"))
    )
    numbered_df = numbered(
        logical_paths_df, ["file_path"], ["_place"], "line_no", slice_by=F.col("_split")
    )
    return numbered_df.select("file_path", "line_no", "line_text")
