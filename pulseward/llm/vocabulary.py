"""Build a corpus vocabulary and sum per-word values over each document.

Words are delimited by ASCII whitespace. With `lower`, A to Z are lowercased.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    parent_indices,
    chunk_by_text_size,
)

# The most frequent words are joined map-side. These two limits bound the size of the broadcast.
MAX_FREQUENT_WORDS = 1 << 18
MAX_FREQUENT_WORD_BYTES = 64

CHUNK_BYTES = 8 << 20

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` indexes into `distinct` in text order, and `counts` is the words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def encode_words(texts: pa.Array, *, lower: bool) -> EncodedWords:
    """Split texts into words and dictionary-encode them."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts) if lower else texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        data[in_word], lengths_to_offsets(inclusive_ends - starts + 1)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return EncodedWords(
        words.dictionary.view(pa.string()), words.indices.to_numpy(), counts
    )


def _partial_counts(batches: Batches, lower: bool) -> Batches:
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        words = encode_words(chunk["text"], lower=lower)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def word_counts(texts: DataFrame, *, lower: bool = False) -> DataFrame:
    """Return each distinct `word` in the `text` column with its `count`."""
    counts = texts.select("text").mapInArrow(
        partial(_partial_counts, lower=lower), "word string, count bigint"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _is_frequent(vocabulary: DataFrame) -> Column:
    """Return a predicate that selects at most `MAX_FREQUENT_WORDS` of the most frequent short words."""
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    frequency_bin = F.floor(8 * F.log2("count"))
    remaining = MAX_FREQUENT_WORDS
    for bin_index, n_words in sorted(
        vocabulary.filter(is_short).groupBy(frequency_bin).count().collect(),
        reverse=True,
    ):
        if (remaining := remaining - n_words) < 0:
            return is_short & (frequency_bin > bin_index)
    return is_short


def _term_frequencies(batches: Batches, frequent: Broadcast, lower: bool) -> Batches:
    """For each document, yield one row per rare word with its frequency, and one with the `sums` over frequent words."""
    frequent_words, *value_columns = frequent.value.columns
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        words = encode_words(chunk["text"], lower=lower)
        pairs, frequency = np.unique(
            parent_indices(words.counts) << 32 | words.codes, return_counts=True
        )
        doc_index, word_code = pairs >> 32, pairs & 0xFFFFFFFF
        lookup_index = (
            pc.index_in(words.distinct, frequent_words)
            .fill_null(-1)
            .to_numpy()[word_code]
        )
        sums = [
            np.bincount(
                doc_index, frequency * np.append(column, 0.0)[lookup_index], len(chunk)
            )
            for column in value_columns
        ]
        is_rare = lookup_index < 0
        doc_ids = chunk["doc_id"]
        sums_type = pa.list_(pa.float64())
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_index[is_rare]),
                "word": words.distinct.take(word_code[is_rare]),
                "frequency": frequency[is_rare],
                "sums": pa.nulls(is_rare.sum(), sums_type),
            }
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                # Words never contain spaces, so these placeholder join keys match nothing and do not cause skew.
                "word": pc.binary_join_element_wise("", doc_ids.cast(pa.string()), " "),
                "frequency": np.zeros(len(chunk), np.int64),
                "sums": pa.array(np.column_stack(sums).tolist(), sums_type),
            }
        )


def sum_over_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    defaults: Mapping[str, float],
    *,
    lower: bool = False,
) -> DataFrame:
    """Sum each vocabulary column named in `defaults` over a document's words, returning one row per `doc_id`.

    `vocabulary` must have `word` and `count`, and `defaults` gives each column's value for out-of-vocabulary
    words. Each document's word frequencies are joined to the vocabulary: frequent words, which would be hot keys,
    use a size-bounded broadcast, and all other words use a shuffle join.
    """
    is_frequent = _is_frequent(vocabulary)
    frequent = texts.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_frequent)
        .select("word", *defaults)
        .toArrow()
        .combine_chunks()
    )
    frequencies = texts.select("doc_id", "text").mapInArrow(
        partial(_term_frequencies, frequent=frequent, lower=lower),
        "doc_id bigint, word string, frequency bigint, sums array<double>",
    )
    totals = [
        F.sum(
            F.coalesce(
                F.get("sums", index),
                F.col("frequency") * F.coalesce(name, F.lit(default)),
            )
        ).alias(name)
        for index, (name, default) in enumerate(defaults.items())
    ]
    rare_words = vocabulary.filter(~is_frequent).select("word", *defaults)
    return frequencies.join(rare_words, "word", "left").groupBy("doc_id").agg(*totals)
