"""UTC date and timestamp expressions.

All calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName, as_column
from pulseward.functions.text import null_if_empty, anchor_pattern

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
_MINUTE_SECOND_PATTERN = r"[0-5][0-9]"
_DATETIME_PATTERN = rf"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9][T ]{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}(?:\.[0-9]{{1,9}})?"
_ISO_TIMESTAMP_PATTERN = anchor_pattern(
    rf"({_DATETIME_PATTERN})(?:Z|[+-]{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN})?"
)
_COMPACT_TIMESTAMP_PATTERN = anchor_pattern(
    rf"{_YEAR_PATTERN}[0-9]{{4}}T{_HOUR_PATTERN}{_MINUTE_SECOND_PATTERN}{_MINUTE_SECOND_PATTERN}"
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def dates_in_window(duration: timedelta, as_of: datetime) -> list[date]:
    """Return the UTC dates that overlap `[as_of - duration, as_of)`."""
    first_date = (to_utc(as_of) - duration).date()
    last_date = (to_utc(as_of) - MICROSECOND).date()
    return [
        first_date + day_offset * DAY
        for day_offset in range((last_date - first_date).days + 1)
    ]


def format_compact_timestamp(dt: datetime) -> str:
    """Format a datetime as the compact UTC timestamp used in file names, such as `20250605T120000`."""
    return to_utc(dt).strftime("%Y%m%dT%H%M%S")


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that allows predicate pushdown to the Parquet scan."""
    return F.timestamp_micros(F.lit(duration_micros(to_utc(dt) - EPOCH)))


def in_trailing_window(
    time: ColumnOrName, duration: timedelta, as_of: datetime
) -> Column:
    """Check whether a timestamp is in `[as_of - duration, as_of)`."""
    time, end = as_column(time), to_utc(as_of)
    return (time >= timestamp_literal(end - duration)) & (time < timestamp_literal(end))


def shift_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + duration_micros(duration))


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step` since the epoch."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, duration_micros(step)))


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds."""
    return micros_between(start, end) / 1e6


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds, or return null if it is invalid.

    A timestamp without an offset is assumed to be in UTC.
    """
    text = as_column(text)
    ntz_time = null_if_empty(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)
    ).try_cast("timestamp_ntz")
    has_offset = ~text.endswith("+00:00") & F.substring(text, -6, 1).isin("+", "-")
    offset_minutes = (
        F.when(has_offset, F.substring(text, -6, 6))
        .try_cast("interval hour to minute")
        .cast("bigint")
    )
    micros = F.timestamp_diff("MICROSECOND", F.expr(_WALL_CLOCK_EPOCH), ntz_time)
    return F.timestamp_micros(
        micros - F.zeroifnull(offset_minutes) * duration_micros(MINUTE)
    )


def parse_stamp(text: ColumnOrName) -> Column:
    """Parse a compact UTC timestamp such as `20250605T120000`, or return null if it is invalid."""
    text = as_column(text)
    iso_text = F.regexp_replace(
        text, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6Z"
    )
    return F.when(text.rlike(_COMPACT_TIMESTAMP_PATTERN), iso_text).try_cast(
        "timestamp"
    )


def _format_datetime(time: ColumnOrName) -> Column:
    ntz_time = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr(_WALL_CLOCK_EPOCH)
    )
    return F.replace(ntz_time.cast("string"), F.lit(" "), F.lit("T"))


def _format_fraction(fraction: Column, digits: int) -> Column:
    return F.concat(F.lit("."), F.lpad(fraction.cast("string"), digits, "0"))


def format_iso_seconds(time: ColumnOrName) -> Column:
    """Format a timestamp as `2025-06-05T11:59:58Z`, the format used in resource logs."""
    return F.concat(_format_datetime(time), F.lit("Z"))


def iso_millis(time: ColumnOrName) -> Column:
    """Format a timestamp as `2025-06-05T11:59:58.120+00:00`, the format used in messages."""
    return F.concat(
        _format_datetime(time),
        _format_fraction(F.pmod(F.unix_millis(time), 1000), 3),
        F.lit("+00:00"),
    )


def iso_micros(time: ColumnOrName) -> Column:
    """A time as `2025-06-05T11:59:58.120000+00:00`, without the fraction when that is zero."""
    fraction = F.pmod(F.unix_micros(time), 1_000_000)
    fraction_text = F.when(fraction > 0, _format_fraction(fraction, 6)).otherwise("")
    return F.concat(_format_datetime(time), fraction_text, F.lit("+00:00"))
