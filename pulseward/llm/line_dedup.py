"""Hash-based deduplication of lines or paragraphs.

Each unit (line or paragraph) is normalized and hashed, the digests are grouped across the corpus, and only the
first occurrence is kept. A passage pasted into the middle of a line changes that line's digest, so sentences
within lines are deduplicated in the same way.
"""

import re
import string
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseward.llm.batches import Batches, chunk_by_text_size
from pulseward.llm.documents import prepare_corpus
from pulseward.llm.shuffles import salted_join, checkpoint_to_storage
from pulseward.operators.lookups import broadcast_if_small

# Each unit includes its trailing whitespace, so consecutive units have contiguous spans.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+(?:\s*\n)?"),
    "paragraph": re.compile(r"[^\n]+(?:\n(?![ \t\r]*(?:\n|\Z))[^\n]+)*+(?:\s*\n)?"),
}
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*[ \t]*")

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_CHUNK_BYTES = 2 << 20
_UNIT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "in_line": pa.bool_(),
        "place": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "n_words": pa.int32(),
        "digest": pa.binary(),
    }
)


class _Unit(NamedTuple):
    in_line: bool
    place: int
    start: int
    end: int
    n_words: int
    digest: bytes


def _split_units(text: str, pattern: re.Pattern, *, in_line: bool) -> Iterator[_Unit]:
    """Yield units that contain a word. Positions are consecutive, except between sentences on different lines."""
    position = prev_end = 0
    for match in pattern.finditer(text):
        if (
            words := match[0]
            .casefold()
            .encode()
            .translate(_PUNCTUATION_TO_SPACE)
            .split()
        ):
            start, end = match.span()
            position += 2 if in_line and "\n" in text[prev_end:start] else 1
            prev_end = end
            yield _Unit(
                in_line,
                position,
                start,
                end,
                len(words),
                xxhash.xxh3_128_digest(b" ".join(words), in_line),
            )


def _with_passages(
    sentences: Iterable[_Unit], min_words: int, min_passage_words: int
) -> Iterator[_Unit]:
    """Yield each sentence and, at the same position, the shortest passage of `min_passage_words` ending with it.

    A passage is emitted only if it needs short sentences to reach that length. Previously seen short sentences
    can combine into new text, so they only count as duplicates when they repeat as a sequence.
    """
    window, n_words = deque(), 0
    for sentence in sentences:
        yield sentence
        if window and sentence.place > window[-1].place + 1:
            window, n_words = deque(), 0
        window.append(sentence)
        n_words += sentence.n_words
        while n_words - window[0].n_words >= min_passage_words:
            n_words -= window.popleft().n_words
        if (
            n_words
            >= min_passage_words
            > sum(part.n_words for part in window if part.n_words >= min_words)
        ):
            digest = xxhash.xxh3_128_digest(b"".join(part.digest for part in window))
            yield sentence._replace(n_words=n_words, digest=digest)


def _hash_units(
    batches: Batches, pattern: re.Pattern, min_words: int, min_passage_words: int | None
) -> Batches:
    def extract_units(text: str) -> Iterator[_Unit]:
        yield from _split_units(text, pattern, in_line=False)
        if min_passage_words:
            yield from _with_passages(
                _split_units(text, _SENTENCE, in_line=True),
                min_words,
                min_passage_words,
            )

    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        units = [
            (doc_id, *unit)
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist(), strict=True
            )
            for unit in extract_units(text)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(units, pa.struct(_UNIT_SCHEMA)))


def _find_repeated_units(units: DataFrame) -> DataFrame:
    """Return units whose digest also occurs in a document with a lower id, or earlier in the same document."""
    groups = units.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("count")
    )
    duplicates = salted_join(
        units,
        checkpoint_to_storage(groups.where("count > 1")),
        ["digest"],
        salt="doc_id",
    )
    first_start_in_doc = F.min("start").over(Window.partitionBy("doc_id", "digest"))
    is_later = (F.col("doc_id") > F.col("source_id")) | (
        F.col("start") > first_start_in_doc
    )
    return (
        duplicates.repartition("doc_id")
        .withColumn("is_later", is_later)
        .where("is_later")
    )


def _filter_significant_repeats(
    duplicates: DataFrame, min_words: int, min_passage_words: int | None
) -> DataFrame:
    """Keep runs of duplicates that meet the word threshold. A line's or paragraph's words count once per later copy."""
    in_line = F.col("in_line")
    n_words = F.col("n_words")
    run_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy("doc_id", "in_line").orderBy("place")
    )
    threshold = F.when(in_line, min_passage_words).otherwise(min_words)
    # Words in a short sentence are counted only through the passages that contain it.
    is_long_enough = n_words >= F.least(F.lit(min_words), threshold)
    weighted_words = (
        F.when(~in_line, n_words * (F.col("count") - 1))
        .when(is_long_enough, n_words)
        .otherwise(0)
    )
    return (
        duplicates.withColumn("run", run_id)
        .withColumn(
            "run_words",
            F.sum(weighted_words).over(Window.partitionBy("doc_id", "in_line", "run")),
        )
        .where(F.col("run_words") >= threshold)
        .select("doc_id", "start", "end", "source_id")
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping spans within each group of `keys`."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
    )


def remove_repeated_units(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 5,
    min_passage_words: int | None = 12,
) -> DataFrame:
    """Remove each `line` or `paragraph` that already occurs in a lower `doc_id` or earlier in the same text.

    Comparison ignores case, ASCII punctuation and spacing. A few words can repeat by chance, so a run of one or
    more duplicate units is removed only if it totals at least `min_words`, however short each unit is. A unit's
    words count once per later copy in the corpus, so a frequent short unit is removed even on its own. Within a
    line, a run of duplicate sentences is removed if it totals at least `min_passage_words`, either from sentences
    of `min_words` or more, or from sentences of any length that occur earlier in the same order; `None` disables
    sentence-level deduplication. Units with no words are always kept and do not break a run.

    Returns one row per document with `doc_id`, the remaining `text`, the character count `n_removed`, and the
    removed `spans`. Each span has `start` (inclusive) and `end` (exclusive) as zero-based character offsets into
    the original text, and `source_id`, the earliest document that contains one of its units.

    Null or empty text yields an empty string. See `pulseward.llm.documents` for the handling of duplicate rows,
    missing ids, extra columns and empty tables.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {sorted(UNIT_PATTERNS)}")
    texts = prepare_corpus(docs)
    hash_fn = partial(
        _hash_units,
        pattern=UNIT_PATTERNS[unit],
        min_words=min_words,
        min_passage_words=min_passage_words,
    )
    units = checkpoint_to_storage(
        texts.mapInArrow(hash_fn, from_arrow_schema(_UNIT_SCHEMA))
    )

    removed = _merge_spans(
        _filter_significant_repeats(
            _find_repeated_units(units), min_words, min_passage_words
        ),
        "doc_id",
    )
    spans_by_doc = removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
            "spans"
        )
    )

    retained_parts = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        texts.join(broadcast_if_small(spans_by_doc), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.array_join(retained_parts, "").alias("text"),
            n_removed.alias("n_removed"),
            "spans",
        )
    )
