"""Helpers for building small test tables and collecting results as plain Python values."""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from pulseward.plans.common import SNAPSHOT_TIME
from pulseward.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

TARGETS = [
    ("live", "influxdb-master", "influxdb", 1),
    ("live", "influxdb-standby1", "influxdb", 2),
    ("live", "influxdb-standby2", "influxdb", 3),
    ("test", "influxdb-master", "influxdb", 1),
    ("test", "timescaledb", "timescaledb", 2),
    ("test", "victoria-metrics", "victoriametrics", 3),
    ("test", "baseline_sql", "baseline", 4),
]


def at(seconds: float) -> datetime:
    """Return the snapshot time offset by `seconds`."""
    return SNAPSHOT_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = {
        name: ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to `folder` as Parquet. Tables not given in `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable, *names: str
) -> Iterator[Callable]:
    """Submit `run` to a thread pool for each distinct test case and yield a function that returns a case's result.

    A case is the values of the parameters `names` for a selected test in this module that uses the requesting fixture.
    Query planning dominates the runtime on small tables, so running cases concurrently is much faster.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [
        tuple(map(test.callspec.params.get, names))
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {case: pool.submit(run, *case) for case in dict.fromkeys(cases)}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


def get_physical_plan(result: DataFrame) -> str:
    """Return the final physical plan if the DataFrame has been executed, otherwise the initial plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def read_part_file_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under `folder`, in path order."""
    return [
        line
        for part in sorted(folder.rglob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert a mapping of file paths to lines into (path, line number, text) rows."""
    return [
        (path, line_number, text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def make_reading_payload(bed: object, time: datetime, rate: object) -> bytes:
    """Build a JSON payload for the readings topic."""
    return json.dumps(
        {"bed_number": bed, "timestamp": time.isoformat(), "heart_rate": rate}
    ).encode()


def make_heartbeat_payload(consumer: str) -> bytes:
    """Build a JSON payload for the heartbeat topic."""
    return json.dumps(
        {"consumer_id": consumer, "timestamp": SNAPSHOT_TIME.isoformat()}
    ).encode()


def read_series_by_bed(data_dir: str) -> dict[str, list[tuple[datetime, int]]]:
    """Return each bed's deduplicated readings in time order, computed without Spark."""
    points_by_bed = defaultdict(dict)
    for row in (
        pq.read_table(f"{data_dir}/readings.parquet")
        .drop_null()
        .sort_by("seq")
        .to_pylist()
    ):
        points_by_bed[row["bed_number"]][row["ts"]] = row["heart_rate"]
    return {bed: sorted(points.items()) for bed, points in points_by_bed.items()}


@contextmanager
def stage_figures(spark: SparkSession) -> Iterator[list[dict[str, int]]]:
    """Yield a list that is filled on exit with each stage's shuffle write rows and bytes, input rows and task count."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []

    def run_marker_stage() -> int:
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := uuid.uuid4().hex
        )
        spark.range(0, 1, numPartitions=1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    first_stage_id = run_marker_stage() + 1
    yield stages
    for stage_id in range(first_stage_id, run_marker_stage()):
        if tracker.getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = {
                "rows": stage.shuffleWriteRecords(),
                "bytes": stage.shuffleWriteBytes(),
            }
            stages.append(
                {
                    **shuffle_metrics,
                    "read": stage.inputRecords(),
                    "tasks": stage.numCompleteTasks(),
                }
            )
