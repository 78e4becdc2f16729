"""HTTP sink that posts batches of text lines from the executors to a store's import endpoint."""

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request body and returns the HTTP status code of the response.
Sender = Callable[[bytes], int]

# Only these status codes count as an acknowledged write.
SUCCESS_STATUSES = (200, 204)
LINES_PER_REQUEST = 5000

_BAD_CONTENT_STATUSES = (400, 413, 422)


@dataclass(frozen=True)
class DeliveryCounts:
    """Counts of acknowledged and failed lines."""

    sent: int
    failed: int


def http_sender(
    url: str, headers: Mapping[str, str] | None = None, timeout_s: float = 30
) -> Sender:
    """Return a sender that POSTs request bodies to `url`."""

    def post(body: bytes) -> int:
        request = urllib.request.Request(
            url, body, {"Content-Type": "text/plain; charset=utf-8", **(headers or {})}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                return response.status
        except urllib.error.HTTPError as error:
            return error.code

    return post


def _post_batch(batch: pa.RecordBatch, send: Sender) -> Iterator[pa.RecordBatch]:
    """Post a batch and add a failure `reason` column. Bisect a batch rejected for its content to isolate bad lines."""
    try:
        status = send("\n".join([*batch.column(0).to_pylist(), ""]).encode())
        reason = None if status in SUCCESS_STATUSES else f"HTTP {status}"
    except (OSError, HTTPException) as error:
        # Record only the exception type: the message may contain a URL with credentials.
        status, reason = None, type(error).__name__
    if status in _BAD_CONTENT_STATUSES and len(batch) > 1:
        yield from _post_batch(batch[: len(batch) // 2], send)
        yield from _post_batch(batch[len(batch) // 2 :], send)
    else:
        yield batch.append_column(
            "reason", pa.repeat(pa.scalar(reason, pa.string()), len(batch))
        ).remove_column(0)


def _send_batches(
    batches: Iterator[pa.RecordBatch], send: Sender, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield from _post_batch(batch.slice(start, size), send)


def send_with_failure_reasons(
    df: DataFrame,
    line: Column,
    send: Sender,
    lines_per_request: int = LINES_PER_REQUEST,
) -> DataFrame:
    """Send a `line` for each row and add a failure `reason` column, null on success. Failures are not retried.

    The lines are sent every time the result is evaluated. A Spark task retry resends its lines, which is
    idempotent if the store overwrites duplicate points.
    """
    schema = df.withColumn("reason", F.lit(None).cast("string")).schema
    send_batches = partial(_send_batches, send=send, size=lines_per_request)
    return df.select(line.alias("_line"), "*").mapInArrow(send_batches, schema)


def send_lines(
    lines: DataFrame, send: Sender, lines_per_request: int = LINES_PER_REQUEST
) -> DeliveryCounts:
    """Send a single-column DataFrame of lines and return the sent and failed counts."""
    results_df = send_with_failure_reasons(
        lines.toDF("line"), F.col("line"), send, lines_per_request
    )
    return DeliveryCounts(
        *results_df.agg(F.count_if(F.isnull("reason")), F.count("reason")).first()
    )
