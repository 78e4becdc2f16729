"""Corpus table readers and the input-handling rules shared by every operator in this package.

- Null text is treated as an empty string.
- Rows with the same `doc_id` and text are deduplicated into one document.
- Missing or conflicting ids never drop a text. A row without `doc_id` gets a negative surrogate id hashed from its
  text. When different texts share an id, the smallest text keeps it and the others get surrogate ids.
- Operators select only the columns they need, so extra input columns cannot collide with internal ones.
- Empty input produces an empty result with the usual schema.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.operators.lookups import join_dimension, broadcast_if_small
from pulseward.storage.folders import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SIGN_BIT = -(2**63)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table from `data_dir`: evaluation items that must be excluded from training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def with_unique_ids(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `doc_id`, `text` and `extra_cols`, deduplicated to one row and one unique id per document.

    If duplicate rows differ in `extra_cols`, the row with the greatest values is kept. Input whose ids are
    already unique costs one scan of the id column; any other input is materialized once.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", *extra_cols)
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return docs
    surrogate = (
        F.xxhash64("doc_id", _text_or_empty()).bitwiseOR(_SIGN_BIT).alias("stand_in")
    )
    deduped = materialize(
        docs.groupBy("doc_id", surrogate).agg(
            F.max(F.struct("text", *extra_cols)).alias("row")
        )
    )
    min_text_id = F.min_by("stand_in", F.coalesce("row.text", F.lit("")))
    conflicts = (
        deduped.groupBy("doc_id")
        .agg(min_text_id.alias("owner"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    keeps_id = F.col("doc_id").isNotNull() & (
        F.coalesce("owner", "stand_in") == F.col("stand_in")
    )
    return join_dimension(
        deduped, conflicts, ["doc_id"], "left", salt="stand_in"
    ).select(
        F.when(keeps_id, F.col("doc_id")).otherwise(F.col("stand_in")).alias("doc_id"),
        "row.*",
    )


def prepare_corpus(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Prepare operator input: apply `with_unique_ids` and replace null text with an empty string."""
    return with_unique_ids(docs, *extra_cols).withColumn("text", _text_or_empty())


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_docs`."""
    return docs.join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate`, but would also change non-ASCII letters.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separator: str) -> Column:
    """Split text on the `separator` regex and drop empty tokens."""
    return F.array_remove(F.split(text, separator), "")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC-32 of its `doc_id` string modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
