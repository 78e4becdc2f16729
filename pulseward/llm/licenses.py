"""License detection by digest of the canonical text, using only built-in Spark functions.

Canonicalization normalizes case, punctuation, whitespace, list markers, copyright lines and equivalent
spellings. A license matches only when the digest of the canonical text equals a known digest, so changing or
adding a single word prevents a match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm.documents import prepare_corpus
from pulseward.llm.license_catalog import CATALOG_SCHEMA, known_licenses
from pulseward.llm.license_digests import DIGEST_SCHEMA, LONG_LICENSE_DIGESTS
from pulseward.operators.frames import (
    with_columns_no_pushdown,
    create_literal_df,
    union_by_name,
)
from pulseward.operators.lookups import join_dimension

# Patterns for lowercased text: a line starting with a copyright statement, and a numbered or lettered list marker.
_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright\b:? *(?:©|\(c\)|[\d<\[{]|[^\n]{0,60}\b\d{4}\b)|©|\(c\) *\d{4})[^\n]*"
)
_LIST_MARKER = r"\(?(?:\d{1,2}[.)]|[a-z]\)) "

# Maps spelling variants to their canonical form. Applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "https": "http",
    "copyrightowner": "copyrightholder",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "whilst": "while",
}
# Matches common license notice prefixes, such as "This work is released under the terms of the".
_NOTICE_PREFIX = (
    r"^(?:this(?:work|file|code|software|program|project|library|document|article|content)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=creative|cc))?"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def _canonicalize_lines(text: Column) -> Column:
    """Reduce text to its significant letters and digits, keeping line breaks so it can be split into segments."""
    text = F.regexp_replace(
        F.lower(text), f"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    text = F.replace(text, F.lit("&"), F.lit("and"))
    # Normalize versions so that "version 2.0", "v. 2" and "2" compare equal.
    return F.regexp_replace(
        text, r"(?<=\d)\.0\b|[^\p{L}\p{N}\n]+|v(?:ersion)?(?=[.\s]{0,3}\d)", ""
    )


def _digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # "All rights reserved" is a notice on its own. Otherwise it is part of a copyright statement and is stripped.
    text = F.when(
        F.btrim(lines, F.lit("\n")) == _RIGHTS_RESERVED_TEXT, _RIGHTS_RESERVED_TEXT
    ).otherwise(F.replace(text, F.lit(_RIGHTS_RESERVED_TEXT)))
    return F.sha2(F.regexp_replace(text, _NOTICE_PREFIX, "licensedunder"), 256)


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the licenses in `pulseward.llm.license_catalog` as `license` and `text` columns."""
    identifiers, texts = zip(*known_licenses(), strict=True)
    return spark.createDataFrame(
        pa.table({"license": identifiers, "text": texts}), CATALOG_SCHEMA
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into `license` (the file name without `.txt` or `.md`) and `text` columns."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files.select(
        F.regexp_replace(name, r"\.(?:txt|md)\z", "").alias("license"),
        F.col("value").alias("text"),
    )


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return the `license`, canonical `digest` and canonical length `n_chars` of each catalog entry."""
    canonical = catalog.select(
        "license", _canonicalize_lines(F.col("text")).alias("lines")
    ).dropna()
    n_chars = F.length(F.replace("lines", F.lit("\n")))
    return (
        canonical.filter(n_chars > 0)
        .groupBy("license", _digest(F.col("lines")).alias("digest"))
        .agg(F.max(n_chars).alias("n_chars"))
    )


def _split_segments(texts: DataFrame) -> DataFrame:
    """Explode each canonicalized text into segments: the full text, and every paragraph and line shorter than it."""
    lines = F.col("lines")
    scopes = {
        "text": F.array(lines),
        "paragraph": F.array_remove(F.split(lines, "\n\n"), lines),
        "line": F.array_remove(F.split(lines, "\n"), lines),
    }
    by_scope = [
        F.struct(F.lit(scope).alias("scope"), parts.alias("parts"))
        for scope, parts in scopes.items()
    ]
    return (
        texts.select("doc_id", _canonicalize_lines(F.col("text")).alias("lines"))
        .select("doc_id", F.inline(F.array(*by_scope)))
        .select("doc_id", "scope", F.explode("parts").alias("lines"))
    )


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licenses.

    `catalog` extends the built-in licenses and has `license` and `text` columns. Rows that contain a null or
    have no letters or digits are ignored.

    Returns one row per document with `doc_id`, all matched `licenses`, and the `license`, `scope` (`text`,
    `paragraph` or `line`) and canonical `digest` of the longest match. Ties are broken by license name, then
    by widest scope.

    Unmatched documents, including those with null or empty text, get empty `licenses` and null match columns.
    See `pulseward.llm.documents` for the handling of duplicate rows, missing ids, extra columns and empty tables.
    """
    texts = prepare_corpus(docs)
    spark = docs.sparkSession
    full_catalog = (
        default_catalog(spark)
        if catalog is None
        else union_by_name([default_catalog(spark), catalog])
    )
    known = union_by_name(
        [
            catalog_digests(full_catalog),
            create_literal_df(spark, DIGEST_SCHEMA, LONG_LICENSE_DIGESTS),
        ]
    )
    digests = with_columns_no_pushdown(
        _split_segments(texts), digest=_digest(F.col("lines"))
    ).drop("lines")
    sort_key = F.struct(
        -F.col("n_chars"), "license", F.col("scope") != "text", F.col("scope") == "line"
    )
    matches = (
        join_dimension(digests, known, ["digest"], salt="doc_id")
        .groupBy("doc_id")
        .agg(
            F.min_by(F.struct("license", "scope", "digest"), sort_key).alias("best"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            "best.*",
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        )
    )
