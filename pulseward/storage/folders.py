"""Hadoop file system helpers for scratch space, directory listings and atomic writes."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from pulseward.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from pulseward.operators.frames import empty

# Metadata files and uncommitted staging folders created by Spark's writers and `write_once`.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_draft-[0-9a-f]{32}|\.spark-staging-.*|\..*\.crc"
)
_PATHS_PER_LISTING = 2048


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark uses to identify files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _to_hadoop_path(spark, fs.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to `target`. Does nothing if `target` exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        fs.rename(_to_hadoop_path(spark, path), target_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if `path` is only accessible through Hadoop."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_hidden_paths(spark: SparkSession, root: str) -> Iterator[tuple[str, bool]]:
    """Yield `(path, is_directory)` for each entry under `root` that Spark ignores because its name is hidden.

    Commit markers, checksums and staging folders (with their contents) are excluded. Listings are batched
    and their results stay in the JVM, so only hidden entries incur per-entry Py4J calls.
    """
    fs, root_path = _get_fs_and_path(spark, root)
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop.fs
    hidden_filter = hadoop.GlobFilter("[_.]*")
    visible_filter = hadoop.GlobFilter("[!_.]*")

    def slice_paths(paths: Sequence, start: int) -> Sequence:
        chunk = spark.sparkContext._gateway.new_array(
            hadoop.Path, min(_PATHS_PER_LISTING, len(paths) - start)
        )
        java.lang.System.arraycopy(paths, start, chunk, 0, len(chunk))
        return chunk

    def list_entries(paths) -> tuple[Sequence, list]:
        """List a path or an array of paths, returning the hidden entries and the visible paths in chunks."""
        visible_paths = hadoop.FileUtil.stat2Paths(fs.listStatus(paths, visible_filter))
        # Listing a file returns the file itself, so an unchanged array contains no folders.
        if isinstance(paths, Sequence) and java.util.Objects.deepEquals(
            paths, visible_paths
        ):
            return [], []
        chunks = [
            slice_paths(visible_paths, start)
            for start in range(0, len(visible_paths), _PATHS_PER_LISTING)
        ]
        return fs.listStatus(paths, hidden_filter), chunks

    pending = [root_path] if fs.isDirectory(root_path) else []
    while pending:
        pending, batch = (
            pending[:-MAX_CONCURRENT_ACTIONS],
            pending[-MAX_CONCURRENT_ACTIONS:],
        )
        for hidden_entries, visible_chunks in run_concurrently(
            spark, *(partial(list_entries, paths) for paths in batch)
        ):
            pending += visible_chunks
            for entry in hidden_entries:
                if not _METADATA_FILE_PATTERN.fullmatch(
                    (path := entry.getPath()).getName()
                ):
                    yield path.toString(), entry.isDirectory()
                    if entry.isDirectory():
                        pending.append(path)


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders) if folders else empty(spark, schema)
    )


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> bool:
    """Call `write_fn` on a hidden staging folder, then rename it to `path`. Does nothing if `path` exists.

    Returns whether the folder was written. The commit is atomic, so readers never see partial output.
    """
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        return False
    staging_folder = (
        f"{path.rstrip('/').rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"
    )
    staging_path = _to_hadoop_path(spark, staging_folder)
    try:
        write_fn(staging_folder)
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not commit {path}; is a second writer at work?")
    except Exception:
        fs.delete(staging_path, True)
        raise
    return True


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="pulseward-")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/pulseward/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
