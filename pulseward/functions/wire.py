"""Wire formats for serializing and parsing a reading (`bed_number`, `ts`, `heart_rate`)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName, as_column
from pulseward.functions.times import iso_micros, iso_millis

_TO_EPOCH = {"s": F.unix_seconds, "ms": F.unix_millis}
_FROM_EPOCH = {"s": F.timestamp_seconds, "ms": F.timestamp_millis}


def _escape(text: ColumnOrName, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit("\\" + character))
    return F.replace(text, F.lit("\n"), F.lit("\\n"))


def _unescape(text: Column) -> Column:
    # An `n` is an escaped newline only after an odd number of backslashes.
    with_newlines = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\n", "$1\n")
    return F.when(
        text.contains("\\"), F.regexp_replace(with_newlines, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _validate_unit(unit: str) -> str:
    if unit not in _TO_EPOCH:
        raise ValueError(f"time unit must be one of {sorted(_TO_EPOCH)}, not {unit!r}")
    return unit


def _parse_line(
    line: ColumnOrName,
    bed_prefix: str,
    bed_suffix: str,
    time: Callable[[Column], Column],
) -> list[Column]:
    """Parse `<bed_prefix><bed><bed_suffix> <rate field> <time>`, the layout of both line formats, from the right."""
    line = as_column(line)
    rate_and_time = F.substring_index(line, " ", -2)
    bed_length = (
        F.length(line) - F.length(rate_and_time) - len(f"{bed_prefix}{bed_suffix} ")
    )
    rate = F.btrim(F.substring_index(rate_and_time, " ", 1), F.lit("heart_rate=i"))
    return [
        _unescape(line.substr(F.lit(len(bed_prefix) + 1), bed_length)).alias(
            "bed_number"
        ),
        time(F.substring_index(rate_and_time, " ", -1)).alias("ts"),
        rate.cast("int").alias("heart_rate"),
    ]


def message_payload() -> Column:
    """Serialize a reading as the JSON payload published to the readings topic."""
    return F.to_json(
        F.struct("bed_number", iso_millis("ts").alias("timestamp"), "heart_rate")
    )


def parse_payload_suffix(payload: ColumnOrName) -> list[Column]:
    """Extract `time_text` and `heart_rate` from a `message_payload`.

    Both fields follow the bed number, so the payload is split from the right.
    """
    suffix = F.substring_index(payload, '"', -4)
    rate = F.btrim(F.substring_index(suffix, '"', -1), F.lit(":}"))
    return [
        F.substring_index(suffix, '"', 1).alias("time_text"),
        rate.cast("int").alias("heart_rate"),
    ]


def format_point_line(escape_backslash: bool = False) -> Column:
    """Format a reading for the time-series store: `heart_rate,bed_number=501 heart_rate=80i <epoch ns>`.

    The line protocol allows unescaped backslashes, but `escape_backslash` is required for every bed id to
    be parsed back unambiguously.
    """
    bed = _escape("bed_number", "\\, =" if escape_backslash else ", =")
    tag = F.when(
        F.col("bed_number") != "", F.concat(F.lit(",bed_number="), bed)
    ).otherwise("")
    micros = F.unix_micros("ts")
    # Append zeros because multiplying by 1000 would overflow after the year 2262.
    nanos = F.concat(micros.cast("string"), F.when(micros != 0, "000").otherwise(""))
    rate = F.col("heart_rate").cast("string")
    return F.concat(
        F.lit("heart_rate"), tag, F.lit(" heart_rate="), rate, F.lit("i "), nanos
    )


def parse_point_line(line: ColumnOrName) -> list[Column]:
    """Parse a line produced by `format_point_line(escape_backslash=True)` into reading columns."""

    def nanos_to_timestamp(nanos: Column) -> Column:
        return F.timestamp_micros(
            F.left(nanos, F.greatest(F.length(nanos) - 3, F.lit(1))).cast("bigint")
        )

    return _parse_line(line, "heart_rate,bed_number=", "", nanos_to_timestamp)


def format_metric_line(unit: str = "s") -> Column:
    """Format a reading for the metrics store: `heart_rate{bed="501"} 80 <epoch time>`, in `s` or `ms`."""
    series = F.concat(
        F.lit('heart_rate{bed="'), _escape("bed_number", '\\"'), F.lit('"}')
    )
    epoch = _TO_EPOCH[_validate_unit(unit)]("ts")
    return F.concat_ws(
        " ", series, F.col("heart_rate").cast("string"), epoch.cast("string")
    )


def parse_metric_line(line: ColumnOrName, unit: str = "s") -> list[Column]:
    """Parse a line produced by `format_metric_line` into reading columns."""
    from_epoch = _FROM_EPOCH[_validate_unit(unit)]
    return _parse_line(
        line, 'heart_rate{bed="', '"}', lambda epoch: from_epoch(epoch.cast("bigint"))
    )


def format_audit_line(processed_at: ColumnOrName) -> Column:
    """Format a reading for a consumer's audit log: `<time>, <bed>, <rate>`."""
    return F.concat_ws(
        ", ",
        iso_micros(as_column(processed_at)),
        "bed_number",
        F.col("heart_rate").cast("string"),
    )
