"""File writers that report row counts. By default, the destination must not already exist."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Call `write` on the rows and return the row count, without a second pass over the data."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def filter_with_skip_count(
    rows: DataFrame, skip: Column
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the rows not matching `skip`, and a function that returns the skipped count once they are written."""
    observation = Observation()
    filtered = rows.observe(observation, F.count_if(skip).alias("skipped")).filter(
        ~skip
    )
    return filtered, lambda: observation.get["skipped"]


def write_and_count_skipped(
    rows: DataFrame, skip: Column, write: Callable[[DataFrame], object]
) -> int:
    """Call `write` on the rows not matching `skip` and return the skipped count, computed in the same pass."""
    filtered, get_skipped_count = filter_with_skip_count(rows, skip)
    write(filtered)
    return get_skipped_count()


def write_csv(rows: DataFrame, path: str, headings: Mapping[str, str | Column]) -> int:
    """Write CSV using `headings` as a header-to-column mapping, and return the row count."""
    renamed = rows.select(*headings.values()).toDF(*headings)
    return write_and_count(
        renamed, lambda df: df.write.options(**CSV_OPTIONS).csv(path, emptyValue="")
    )


def write_report(
    runs: DataFrame, path: str, headings: Mapping[str, str | Column]
) -> int:
    """Write one CSV row per run, sorted by backend and then numeric rate across the part files in name order."""
    return write_csv(runs.orderBy("db", "rate", "file_path"), path, headings)


def set_aside(
    rows: DataFrame, path: str, what: str, mode: str = "errorifexists"
) -> int:
    """Quarantine rejected rows as Parquet, log a warning if there are any, and return the row count."""
    count = write_and_count(rows, lambda df: df.write.parquet(path, mode))
    if count:
        log.warning("%s: %d, listed in %s", what, count, path)
    return count
