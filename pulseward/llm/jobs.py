"""Jobs that each apply one operator to the full `documents` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm.decontamination import find_contamination
from pulseward.llm.documents import (
    in_fold,
    read_benchmark,
    read_documents,
    with_unique_ids,
)
from pulseward.llm.exact_dedup import find_exact_duplicates
from pulseward.llm.language_id import predict_languages, train_classifier
from pulseward.llm.licenses import find_licenses, read_catalog
from pulseward.llm.line_dedup import remove_repeated_units
from pulseward.llm.lm_scoring import score_documents, train_language_model
from pulseward.llm.packing import pack
from pulseward.llm.simhash_dedup import find_near_duplicates
from pulseward.llm.suffix_dedup import remove_repeated_strings
from pulseward.llm.token_counts import token_counts
from pulseward.llm.token_pieces import tokenize_to_pieces
from pulseward.llm.tokenizer_files import tokenizer_path

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def scan_licenses(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Find documents that match a known license text or notice, either in full or in a paragraph or line.

    `catalog_dir` is a directory of additional licenses, one per file, such as `EUPL-1.2.txt`.
    """
    return find_licenses(
        read_documents(spark, data_dir),
        read_catalog(spark, catalog_dir) if catalog_dir else None,
    )


def flag_contamination(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain an item from the `benchmark` table."""
    return find_contamination(
        read_documents(spark, data_dir),
        read_benchmark(spark, data_dir),
        threshold=threshold,
    )


def identify_languages(
    spark: SparkSession, data_dir: str, *, max_per_language: int = 2000
) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = with_unique_ids(read_documents(spark, data_dir), "lang")
    held_out = in_fold(2, 4)
    model = train_classifier(docs.filter(~held_out), max_per_language=max_per_language)
    return predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, returning each piece's position and a checksum of its token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_to_pieces(
        read_documents(spark, data_dir), tokenizer_file, max_tokens=max_tokens
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        max_tokens=max_tokens,
    )


def group_exact_copies(
    spark: SparkSession, data_dir: str, *, keep: str = "largest"
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and select the document to keep from each group."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep=keep)


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed `max_tokens`."""
    counts = token_counts(
        read_documents(spark, data_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, *, unit: str = "line"
) -> DataFrame:
    """Remove duplicate lines (or paragraphs) and sentence spans from the texts, keeping the first occurrence."""
    return remove_repeated_units(read_documents(spark, data_dir), unit=unit)


def score_likelihoods(
    spark: SparkSession, data_dir: str, *, epochs: int = 1
) -> DataFrame:
    """Train a language model on 80% of the documents and use it to score every document."""
    docs = with_unique_ids(read_documents(spark, data_dir))
    held_out = in_fold(1, 5)
    model = train_language_model(docs.filter(~held_out), epochs=epochs)
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def group_near_copies(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def measure_repeated_bytes(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report the bytes and spans that substring deduplication removes per document, with a digest of the remainder."""
    return remove_repeated_strings(
        read_documents(spark, data_dir), min_bytes=min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
