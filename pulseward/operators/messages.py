"""Message encoding, validation and arrival lag metrics for the readings topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.functions.text import parse_integer
from pulseward.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_time,
    micros_between,
    parse_iso,
    duration_micros,
)
from pulseward.functions.wire import message_payload
from pulseward.operators.frames import with_columns_no_pushdown
from pulseward.operators.json_objects import (
    INTEGER,
    STRING,
    decode_utf8,
    with_json_fields,
)
from pulseward.operators.ordered import get_offset_slice, with_preceding_aggregates
from pulseward.rules import REAL_TIME_SPAN
from pulseward.schemas import READING_COLUMNS

READING_JSON_FIELDS = {"bed_number": STRING, "timestamp": STRING, "heart_rate": INTEGER}
DEAD_LETTER_SCHEMA = "seq bigint, cluster_id bigint, received_at timestamp, payload binary, reject_reason string"

_STRING_OR_ZERO_FRACTION_PATTERN = r'("(?:[^"\\]++|\\.)*+")|\.0++(?![0-9eE])'
_BED_NUMBER_SQL = f"""
    CASE bed_number_kind WHEN '{STRING}' THEN bed_number_text
                         WHEN '{INTEGER}' THEN string(try_cast(bed_number_text AS int)) END
"""
_REJECT_REASON_SQL = """
    CASE WHEN NOT is_object AND NOT is_valid_utf8(string(payload)) THEN 'bad_encoding'
         WHEN NOT is_object THEN 'bad_json'
         WHEN bed_number_kind IS NULL OR timestamp_kind IS NULL OR heart_rate_kind IS NULL THEN 'missing_key'
         WHEN bed_number IS NULL THEN 'bad_bed'
         WHEN heart_rate IS NULL THEN 'bad_rate'
         WHEN ts IS NULL THEN 'bad_time' END
"""


def encode_messages(readings: DataFrame) -> DataFrame:
    """Add the `msg_key` and JSON `payload` used to publish each reading."""
    return readings.withColumns(
        {"msg_key": F.col("bed_number"), "payload": message_payload()}
    )


def is_valid() -> Column:
    """Return a predicate that is true for decoded messages that passed validation."""
    return F.isnull("reject_reason")


def decode_messages(messages: DataFrame, *, quoted_rates: bool = False) -> DataFrame:
    """Add `bed_number`, `ts` (UTC, truncated to milliseconds), `heart_rate` and `reject_reason` to raw messages.

    Valid messages get the three values. Rejected messages get the first failed check as `reject_reason`,
    and only they keep their `payload`. Supports batch and streaming input and never drops rows. With
    `quoted_rates`, a string containing exactly an integer is also accepted as a heart rate.
    """
    rate_type = F.col("heart_rate_kind")
    rate_text = F.col("heart_rate_text")
    rate = F.when(rate_type == INTEGER, rate_text.try_cast("int"))
    parsed = with_json_fields(
        messages, decode_utf8("payload"), READING_JSON_FIELDS
    ).withColumns(
        {
            "bed_number": F.expr(_BED_NUMBER_SQL),
            "ts": parse_iso("timestamp_text"),
            "heart_rate": (
                rate.when(rate_type == STRING, parse_integer(rate_text))
                if quoted_rates
                else rate
            ),
        }
    )
    valid = is_valid()
    output_cols = {
        "bed_number": F.when(valid, F.col("bed_number")),
        "ts": F.when(valid, floor_time("ts", MILLISECOND)),
        "heart_rate": F.when(valid, F.col("heart_rate")),
        "reject_reason": F.col("reject_reason"),
    }
    decoded = with_columns_no_pushdown(
        parsed.withColumn("reject_reason", F.expr(_REJECT_REASON_SQL)), **output_cols
    )
    return decoded.select(*messages.columns, *output_cols).withColumn(
        "payload", F.when(~valid, F.col("payload"))
    )


def decode_with_repaired_rates(rejected: DataFrame) -> DataFrame:
    """Reprocess dead letters rejected as `bad_rate`, coercing `"80"` and `80.0` to 80.

    Their JSON and bed number have already passed validation, so stripping all-zero fractions can only
    affect the rate. Each record keeps its original `payload`.
    """
    repaired = F.regexp_replace(
        decode_utf8("payload"), _STRING_OR_ZERO_FRACTION_PATTERN, "$1"
    ).cast("binary")
    messages = with_columns_no_pushdown(
        rejected.drop("reject_reason"), original=F.col("payload"), payload=repaired
    )
    return (
        decode_messages(messages, quoted_rates=True)
        .withColumn("payload", F.col("original"))
        .drop("original")
    )


def extract_valid_readings(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the readings and `extra_cols` of valid messages, deduplicating redeliveries."""
    return (
        decode_messages(messages)
        .filter(is_valid())
        .select(*READING_COLUMNS, *extra_cols)
        .distinct()
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and reject reason."""
    return decoded.filter(~is_valid()).select(
        "seq", "cluster_id", "received_at", "payload", "reject_reason"
    )


def summarize_rejects(messages: DataFrame) -> DataFrame:
    """Summarize rejects by cluster and reason: count, `share` of the cluster's messages, and time range."""
    outcomes = (
        decode_messages(messages)
        .select("seq", "cluster_id", "received_at", "reject_reason")
        .distinct()
    )
    return (
        outcomes.groupBy("cluster_id", "reject_reason")
        .agg(
            F.count("*").alias("n"),
            F.min("seq").alias("first_seq"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy("cluster_id"))
        )
        .filter(~is_valid())
    )


def compute_arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute arrival lag and counts of late and out-of-order readings per cluster and minute of receipt.

    A reading is out of order if it arrived after a newer reading for the same bed.
    """
    readings = with_preceding_aggregates(
        extract_valid_readings(messages, "cluster_id", "received_at"),
        ["bed_number"],
        ["seq"],
        slice_by=get_offset_slice(messages, "seq"),
        newest_before=(F.max, "ts"),
    )
    lag_us = micros_between("ts", "received_at")
    return readings.groupBy(
        "cluster_id", floor_time("received_at", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("n"),
        (F.avg(lag_us) / 1000).alias("avg_lag_ms"),
        (F.max(lag_us) / 1000).alias("max_lag_ms"),
        F.count_if(lag_us > duration_micros(REAL_TIME_SPAN)).alias("n_late"),
        F.count_if(F.col("newest_before") > F.col("ts")).alias("n_out_of_order"),
    )
