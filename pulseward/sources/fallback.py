"""Queries a replicated store with failover, using the first readable replica."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from http import HTTPStatus

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions.times import (
    HOUR,
    in_trailing_window,
    timestamp_literal,
    micros_between,
    duration_micros,
)
from pulseward.operators import charts
from pulseward.operators.frames import empty, create_literal_df, union_by_name
from pulseward.operators.lookups import join_dimension
from pulseward.operators.replicas import compute_bed_means, get_current_points
from pulseward.rules import MAX_RANGE, REAL_TIME_SPAN, parse_range_label
from pulseward.schemas import STORE_POINTS_SCHEMA
from pulseward.storage.folders import materialize

log = logging.getLogger(__name__)

_CALL_RESULT_SCHEMA = (
    "bed_number string, range_hours int, status int, served_by string, ts timestamp, heart_rate double, "
    "real_time boolean"
)
_RESPONSE_SCHEMA = "status int, served_by string, body string"


class AllReplicasFailed(RuntimeError):
    """Raised when a query fails on every replica. `failures` maps each replica to its error."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(f"all replicas failed: {', '.join(failures)}")
        self.failures = dict(failures)


@dataclass(frozen=True)
class ReplicaResult:
    """The rows of a query, the replica that served them, and the errors from replicas tried earlier."""

    rows: DataFrame
    served_by: str
    failures: Mapping[str, Exception]


def query_with_failover(
    spark: SparkSession,
    replicas: Mapping[str, str],
    schema: str,
    query: Callable[[DataFrame], DataFrame],
) -> ReplicaResult:
    """Run `query` on each replica's Parquet folder in order and return the first successful result, even if empty.

    Corruption may only surface while rows are read, so a query succeeds only once it is fully materialized.
    Rows from different replicas are never mixed.
    """
    failures: dict[str, Exception] = {}
    for name, path in replicas.items():
        reader = spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        try:
            return ReplicaResult(
                materialize(query(reader.parquet(path))), name, failures
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "replica %s at %s failed with %s", name, path, type(error).__name__
            )
            failures[name] = error
    raise AllReplicasFailed(failures)


def query_trailing_bed_means(
    spark: SparkSession, replicas: Mapping[str, str], span: timedelta, as_of: datetime
) -> DataFrame:
    """Return each bed's point count and mean heart rate over a trailing window, with the `served_by` replica."""

    def query(replica_df: DataFrame) -> DataFrame:
        return compute_bed_means(
            get_current_points(replica_df.filter(in_trailing_window("ts", span, as_of)))
        )

    result = query_with_failover(spark, replicas, STORE_POINTS_SCHEMA, query)
    return result.rows.select(
        "bed_number", F.lit(result.served_by).alias("served_by"), "n", "avg_hr"
    )


def serve_calls(
    calls: DataFrame, replicas: Mapping[str, str], as_of: datetime
) -> DataFrame:
    """Return one row per point in range for each API call (`bed_number`, `range_hours`), all from one replica.

    A call with no points gets one row with null point columns. If no replica is readable, every call gets such
    a row, with status 500.
    """
    spark = calls.sparkSession
    key_cols = ["bed_number", "range_hours"]
    calls = materialize(calls.select(*key_cols).distinct())

    def query(replica_df: DataFrame) -> DataFrame:
        points = get_current_points(
            replica_df.filter(in_trailing_window("ts", MAX_RANGE, as_of))
        )
        in_range = micros_between("ts", timestamp_literal(as_of)) <= F.col(
            "range_hours"
        ) * duration_micros(HOUR)
        return join_dimension(
            points, calls, ["bed_number"], salt="ts", reread=True
        ).filter(in_range)

    try:
        result = query_with_failover(spark, replicas, STORE_POINTS_SCHEMA, query)
    except AllReplicasFailed:
        response_df = calls.withColumn(
            "status", F.lit(HTTPStatus.INTERNAL_SERVER_ERROR.value)
        )
    else:
        unmatched_calls = calls.join(
            result.rows.select(*key_cols).distinct(), key_cols, "left_anti"
        )
        response_df = union_by_name([result.rows, unmatched_calls]).withColumns(
            {
                "status": F.lit(HTTPStatus.OK.value),
                "served_by": F.lit(result.served_by),
                "real_time": in_trailing_window("ts", REAL_TIME_SPAN, as_of),
            }
        )
    return union_by_name([empty(spark, _CALL_RESULT_SCHEMA), response_df])


def build_bed_response(
    spark: SparkSession,
    replicas: Mapping[str, str],
    bed: str | None,
    range_label: str | None,
    as_of: datetime,
) -> DataFrame:
    """Build the single-row response to a dashboard request: `status`, the `served_by` replica and a JSON `body`.

    The body contains `bed_number` and the `real_time` and `historical` lists, or an `error`: status 400 if no
    bed is given, and 500 if no replica is readable. An unknown range label defaults to one hour.
    """

    def build_error_response(status: HTTPStatus, message: str) -> DataFrame:
        return create_literal_df(
            spark,
            _RESPONSE_SCHEMA,
            [(status.value, None, json.dumps({"error": message}))],
        )

    def query(replica_df: DataFrame) -> DataFrame:
        points = charts.filter_by_bed(
            get_current_points(
                replica_df.filter(
                    in_trailing_window("ts", parse_range_label(range_label), as_of)
                )
            ),
            bed,
        )
        points_with_placeholder = union_by_name(
            [points, create_literal_df(spark, "bed_number string", [(bed,)])]
        )
        return charts.build_series_responses(points_with_placeholder, as_of).select(
            charts.response_document().alias("body")
        )

    if not bed:
        return build_error_response(HTTPStatus.BAD_REQUEST, "a bed is required")
    try:
        result = query_with_failover(spark, replicas, STORE_POINTS_SCHEMA, query)
    except AllReplicasFailed as error:
        return build_error_response(HTTPStatus.INTERNAL_SERVER_ERROR, str(error))
    metadata_cols = {
        "status": F.lit(HTTPStatus.OK.value),
        "served_by": F.lit(result.served_by),
    }
    return result.rows.withColumns(metadata_cols).select(*metadata_cols, "body")
