"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the table directory, and processes the full output of
the previous stage. All but the last return the columns of `documents` with their values unchanged. Null texts,
duplicate rows, missing ids, extra columns and empty tables follow the rules in `pulseward.llm.documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm.decontamination import find_contamination
from pulseward.llm.documents import (
    read_benchmark,
    read_documents,
    with_unique_ids,
    exclude_documents,
)
from pulseward.llm.exact_dedup import find_exact_duplicates
from pulseward.llm.jobs import PACKING_TOKENIZER, SEQUENCE_TOKENS
from pulseward.llm.language_id import predict_languages, train_classifier
from pulseward.llm.packing import pack
from pulseward.llm.simhash_dedup import find_near_duplicates
from pulseward.llm.token_pieces import tokenize_to_pieces
from pulseward.llm.tokenizer_files import tokenizer_path
from pulseward.storage.folders import materialize

MIN_LANGUAGE_SCORE = 0.5


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return with_unique_ids(docs, "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low-confidence prediction.

    Texts that are null or contain no letters are dropped. A null `lang` alone does not drop a document. If no
    document is labelled, every text that contains a letter is kept.
    """
    docs = _prepare_documents(docs)
    model = train_classifier(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return exclude_documents(
        docs, predict_languages(docs, model).filter(F.col("score") < MIN_LANGUAGE_SCORE)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. Null texts are treated as empty."""
    docs = _prepare_documents(docs)
    return exclude_documents(
        docs, find_exact_duplicates(docs, keep="largest").filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    docs = _prepare_documents(docs)
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=3, max_distance=3).filter(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    docs = _prepare_documents(docs)
    return exclude_documents(
        docs,
        find_contamination(docs, read_benchmark(spark, sf_dir)).filter("contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences.

    Returns one row per piece, with its token `ids`, their checksum and its position. A null text produces only
    the end-of-text token.
    """
    pieces = tokenize_to_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), max_tokens=SEQUENCE_TOKENS
    )
    packed = pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")), max_tokens=SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
