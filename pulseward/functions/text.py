"""Strict parsers for text fields.

Spark's casts alone would accept `nan`, `1e3` or `+7`. A failed `try_cast` also incurs the cost of a JVM
exception, so text is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName, as_column

WHITESPACE = " \t\r\n"
INTEGER_PATTERN = r"-?[0-9]++"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Unlike `$`, the end anchor does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def strip_unit(text: ColumnOrName, unit: str) -> Column:
    """Remove every occurrence of a unit such as `%` and trim the result."""
    return trim_whitespace(F.replace(text, F.lit(unit)))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as a double, or return null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(anchor_pattern(NUMBER_PATTERN)), text).try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a plain 32-bit integer, or return null if it is invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(anchor_pattern(INTEGER_PATTERN)), text).try_cast("int")


def leading_number(text: ColumnOrName) -> Column:
    """Parse the leading digits of the trimmed text as an integer, or return null if there are none."""
    return null_if_empty(F.regexp_extract(text, r"\A[ \t\r\n]*([0-9]*)", 1)).try_cast(
        "bigint"
    )


def number_text(value: ColumnOrName) -> Column:
    """Format a double as a string that round-trips, omitting the fractional part for whole numbers."""
    value = as_column(value)
    integral = value.try_cast("bigint")
    return F.when(integral == value, integral.cast("string")).otherwise(
        value.cast("string")
    )


def concat_ordered(
    position: ColumnOrName, text: ColumnOrName, separator: str
) -> Column:
    """Aggregate a group's non-null texts into one delimited string, ordered by `position`."""
    text = as_column(text)
    item = F.when(
        text.isNotNull(),
        F.struct(as_column(position).alias("position"), text.alias("text")),
    )
    return F.array_join(F.sort_array(F.collect_list(item))["text"], separator)
