"""Strict parsing of top-level fields from text that must be exactly one JSON object.

Spark's built-in JSON functions are too lenient on their own: they accept single quotes and trailing text,
and cannot distinguish `80` from `"80"` or a null from a missing key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import anchor_pattern

# The value types that callers can request, named as `schema_of_variant` reports them.
STRING, INTEGER = "STRING", "BIGINT"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SIMPLE_VALUE_PATTERNS = {
    STRING: r'"[^"\\\x00-\x1f]*+"',
    INTEGER: r"(?:0|-?[1-9][0-9]{0,17}+)",
}


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(binary_col).cast("string"))


def _build_simple_object_pattern(layout: Mapping[str, str]) -> str:
    fields_pattern = ", ?".join(
        f'"{key}": ?{_SIMPLE_VALUE_PATTERNS[value_type]}'
        for key, value_type in layout.items()
    )
    return anchor_pattern(rf"\{{{fields_pattern}\}}")


def _build_simple_value_exprs(layout: Mapping[str, str]) -> dict[str, str]:
    """Build SQL expressions that extract each value of a simple object from `_pieces`, its text split on quotes."""
    exprs, quote_count = {}, 0
    for key, value_type in layout.items():
        if value_type == STRING:
            exprs[key], quote_count = f"_pieces[{quote_count + 3}]", quote_count + 4
        else:
            exprs[key], quote_count = (
                f"btrim(_pieces[{quote_count + 2}], ':, }}')",
                quote_count + 2,
            )
    return exprs


def with_json_fields(
    df: DataFrame, json_text: Column, layout: Mapping[str, str]
) -> DataFrame:
    """Add `is_object` and, for each key of `layout`, the columns `<key>_kind` and `<key>_text`.

    The kind is null for a missing key, and otherwise `STRING`, `INTEGER` or the name of another JSON
    type. Duplicate keys use the last value. These columns are only meaningful when `is_object` is true.

    `layout` gives the key order and value types that producers normally use. Text that matches it exactly
    and has no escapes takes a fast path that skips the JSON parser, which is several times more expensive.
    """
    # Spark stops reading after the first value. Parsing `[<text>, <sentinel>]` detects trailing content,
    # and because the sentinel is a hash of the text, the input cannot forge it.
    wrapped_json = """concat('[', _json, ',{"_end":', string(xxhash64(_json)), '}]')"""
    is_single_value = "size(_parsed) = 2 AND get(_parsed, 1)._end <=> xxhash64(_json)"
    fields_ddl = ", ".join(f"{key}: variant" for key in layout)
    parse_exprs = [
        """if(_plain, split(_json, '"'), NULL) AS _pieces""",
        f"if(_plain, NULL, from_json({wrapped_json}, 'array<struct<{fields_ddl}, _end: bigint>>', {_STRICT_JSON_OPTIONS})) AS _parsed",
        # `from_json` skips values it cannot parse, whereas `json_object_keys` returns null for such input.
        "if(_plain, NULL, json_object_keys(_json)) AS _keys",
    ]

    output_exprs = [
        f"_pieces IS NOT NULL OR (_keys IS NOT NULL AND {is_single_value}) AS is_object"
    ]
    for key, simple_value_expr in _build_simple_value_exprs(layout).items():
        value_expr = f"get(_parsed, 0).{key}"
        # The only valid JSON value that a variant cannot represent is an object with duplicate keys.
        type_expr = f"coalesce(schema_of_variant({value_expr}), if(array_contains(_keys, '{key}'), 'OBJECT', NULL))"
        output_exprs.append(
            f"if(_pieces IS NULL, {type_expr}, '{layout[key]}') AS {key}_kind"
        )
        output_exprs.append(
            f"if(_pieces IS NULL, try_cast({value_expr} AS string), {simple_value_expr}) AS {key}_text"
        )

    flagged = df.withColumn("_json", json_text).withColumn(
        "_plain", F.rlike("_json", F.lit(_build_simple_object_pattern(layout)))
    )
    return flagged.selectExpr("*", *parse_exprs).selectExpr(
        *(f"`{name}`" for name in df.columns), *output_exprs
    )
