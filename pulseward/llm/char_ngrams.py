"""Hashed character n-grams with TF-IDF weights."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import (
    Batches,
    lengths_to_offsets,
    find_run_starts,
    chunk_by_text_size,
)

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_ORDER = 3

# Small chunks keep the working arrays in the CPU cache.
CHUNK_BYTES = 1 << 16

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A sparse COO matrix with one row per text, sorted by `row`, plus a mask of the texts that contain a letter."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    has_letter: np.ndarray


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, with all but letters and marks replaced by spaces, and a mask of the letters."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in distinct]
    )
    char_map = np.zeros(distinct[-1] + 1, np.uint32)
    is_letter = np.zeros(distinct[-1] + 1, bool)
    char_map[distinct], is_letter[distinct] = (
        np.where((categories == "L") | (categories == "M"), distinct, _SPACE),
        categories == "L",
    )
    return char_map[code_points], is_letter[code_points]


def ngram_counts(texts: pa.Array) -> SparseFeatures:
    """Count the hashed n-grams in each lowercased text, skipping n-grams that consist only of spaces."""
    # The padding is wide enough that no n-gram contains letters from two texts.
    padding = " " * (MAX_ORDER - 1)
    padded = [f"{padding}{text.lower()}" for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points, is_letter = _to_code_points([*padded, padding])
    key_type = np.min_scalar_type(len(padded) << FEATURE_BITS)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=key_type) << FEATURE_BITS, lengths
    )

    keys = []
    hashes = np.zeros(len(row_keys), np.uint32)
    has_non_space = np.zeros(len(row_keys), bool)
    for shift in range(MAX_ORDER):
        next_chars = code_points[shift : shift + len(row_keys)]
        hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_MULTIPLIER
        has_non_space |= next_chars != _SPACE
        keys.append((row_keys | hashes >> (32 - FEATURE_BITS))[has_non_space])
    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    unique_keys = keys[run_starts].astype(np.intp)
    counts = np.diff(run_starts, append=len(keys))
    has_letter = np.logical_or.reduceat(is_letter, lengths_to_offsets(lengths)[:-1])
    return SparseFeatures(
        unique_keys >> FEATURE_BITS,
        unique_keys & (N_FEATURES - 1),
        counts.astype(np.float32),
        has_letter,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseFeatures:
    """Compute an L2-normalized TF-IDF vector for each text, using sublinear (log) term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.value)) * idf[counts.feature]
    norms = np.sqrt(np.bincount(counts.row, values * values, len(texts))).astype(
        np.float32
    )
    return counts._replace(value=values / norms[counts.row])


def _partial_document_frequencies(batches: Batches) -> Batches:
    doc_counts = np.zeros(N_FEATURES, np.int64)
    for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
        np.add.at(doc_counts, ngram_counts(chunk["text"]).feature, 1)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_counts), "n_texts": doc_counts[doc_counts > 0]}
    )


def inverse_document_frequencies(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature over all `n_texts` texts."""
    doc_counts = (
        texts.select("text")
        .mapInArrow(_partial_document_frequencies, "feature bigint, n_texts bigint")
        .groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    frequencies = np.bincount(
        doc_counts["feature"].to_numpy(), doc_counts["n_texts"].to_numpy(), N_FEATURES
    )
    return (np.log((1 + n_texts) / (1 + frequencies)) + 1).astype(np.float32)
