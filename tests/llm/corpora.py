"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulseward.llm.documents import BENCHMARK_SCHEMA, DOCUMENT_SCHEMA
from tests.support import make_arrow_table, make_df

SYLLABLES = {
    "aa": "ka lo mi tu ren sha vor pel din ost".split(),
    "bb": "é oui eau que ç ment ill eux gn ê".split(),
    "cc": "ба ро ки ну ств ле жи пр од ым".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key word words start end n lane rank score length digest fingerprint kept first size row".split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate deterministic synthetic text with nine words per sentence."""
    rng = Random(f"{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


BENCHMARK_ITEM = generate_text("item", 30)
LONG_TEXT = "\n".join(generate_text(("long", line), 300) for line in range(60))

# Edge cases for splitting, case folding and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12345 ... !!!",
    "one",
    "Two  Words ",
    "ÄÖÜ İ ΣΑΣ ẞ Straße",
    "äöü İ ΣΑΣ ẞ STRAßE",
    "no  break  \n wide　 next\u0085 line \x1c sep\x00nul",
    "it's  we'll\n\n\n  <|endoftext|> x<|startoftext|>y\n\n<|endoftext|><|ENDOFTEXT|>",
    "é ́ 😀👍🏽 漢字かな ١٢٣",
    "a" * 700,
    "ab" * 300 + " " + "é" * 200,
    "the same words " * 80,
]


def make_edge_case_documents() -> list[tuple]:
    """Build `documents` rows with edge-case texts, duplicate texts and rows, a very long text, nulls and extreme ids."""
    labeled_texts = [
        (generate_text(seed, 120, language), language)
        for seed in range(12)
        for language in SYLLABLES
    ]
    original = generate_text("original", 900)
    related_texts = [
        original,
        original.upper(),
        original + " more",
        f"{generate_text(1, 40)} {BENCHMARK_ITEM} {generate_text(2, 7)}",
        LONG_TEXT,
    ]
    texts = [
        *labeled_texts,
        *((text, "aa") for text in related_texts),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        (3 * index - 9, text, lang, None, None)
        for index, (text, lang) in enumerate(texts)
    ]
    rows += [
        (-(2**63), original, "aa", "low", 1),
        (2**63 - 1, original, "aa", "high", 1),
    ]
    return [*rows, rows[0], rows[0], rows[-1]]


def write_corpus(
    output_dir: Path, documents: Iterable[Sequence], benchmark: Iterable[Sequence] = ()
) -> str:
    """Write `documents` and `benchmark`, each with extra columns that collide with internal column names."""
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, documents),
        "benchmark": make_arrow_table(BENCHMARK_SCHEMA, benchmark),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["clash"] * table.num_rows, pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column_by_id(data_dir: str, column: str) -> dict[int, object]:
    """Read one column of `documents` without Spark, keyed by `doc_id`."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts in `doc_id` order, replacing nulls with empty strings."""
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(data_dir, "text").items()
    }


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))
