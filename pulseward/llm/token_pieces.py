"""Tokenize documents and split the token ids into pieces that fit in a training sequence.

A byte-level tokenizer always starts a new token where whitespace follows non-whitespace. Splitting there gives
fragments that mostly repeat, so each task caches recent fragments and only tokenizes cache misses.
"""

import json
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pulseward.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_weight,
    chunk_by_text_size,
)
from pulseward.llm.documents import prepare_corpus
from pulseward.llm.tokenizer_files import load_tokenizer

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_DEDUP_BATCH_BYTES = 8 << 20
_MAX_CACHE_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20
_FRAGMENTS_PER_CALL = 64


def bytes_per_token(definition: str) -> np.ndarray:
    """Return the byte length of each token by id. Raises `ValueError` if the tokenizer is unsafe to use on fragments."""
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    spans_whitespace = any(
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in added_tokens
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or spans_whitespace
    ):
        raise ValueError(
            "expected a byte-level tokenizer without a normaliser or a prefix space"
        )
    sizes = {token_id: len(token) for token, token_id in spec["model"]["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` that is true where a space or line feed follows non-whitespace."""
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    can_split[2:] &= data[:-1] != 0xC2
    can_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return can_split


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments. Also returns the index of each text's first fragment, followed by the total count."""
    data, offsets = flatten_to_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def _encode_fragments(
    fragments: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> pa.Array:
    """Return each fragment's token ids as bytes. Fragments are concatenated where safe, to reduce tokenizer calls."""
    data, offsets = flatten_to_bytes(fragments)
    is_input_start = ~_safe_split_mask(data)[offsets]
    is_input_start[::_FRAGMENTS_PER_CALL] = True
    inputs = to_binary_array(data, offsets[is_input_start]).view(pa.string())
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(
            inputs[batch_slice].to_pylist(), add_special_tokens=False
        )
        for batch_slice in slice_by_weight(
            np.diff(offsets[is_input_start]), _CHUNK_BYTES // 16
        )
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
    )
    return to_binary_array(
        ids,
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
        * _TOKEN_ID_DTYPE.itemsize,
    )


class FragmentEncoder:
    """Encodes fragments as token ids and caches the results across calls.

    When the cache exceeds `max_bytes`, only the latest call's fragments are kept, which include the frequent ones.
    """

    def __init__(
        self,
        definition: str,
        token_bytes: np.ndarray,
        max_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._token_bytes = token_bytes
        self._max_bytes = max_bytes
        self.known = pa.record_batch(
            {"fragment": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as bytes. The fragments must be distinct."""
        cache_indices = (
            pc.index_in(fragments, self.known["fragment"]).fill_null(-1).to_numpy()
        )
        is_miss = cache_indices < 0
        if is_miss.any():
            misses = fragments.filter(is_miss)
            cache_indices = np.where(
                is_miss, len(self.known) + np.cumsum(is_miss) - 1, cache_indices
            )
            ids = _encode_fragments(misses, self._tokenizer, self._token_bytes)
            self.known = pa.concat_batches(
                [self.known, pa.record_batch({"fragment": misses, "ids": ids})]
            )
        requested = self.known.take(cache_indices)
        if self.known.nbytes > self._max_bytes:
            self.known = requested
        return requested["ids"]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    doc_index = parent_indices(n_pieces)
    piece = concat_ranges(0, n_pieces)
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                ids, lengths_to_offsets(end - start) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _tokenize_batches(
    batches: Batches, shared: Broadcast, max_tokens: int, end_id: int
) -> Batches:
    encoder = None
    for batch in chunk_by_text_size(batches, _DEDUP_BATCH_BYTES):
        encoder = encoder or FragmentEncoder(*shared.value)
        chunks = list(chunk_by_text_size([batch], _CHUNK_BYTES))
        fragments, offsets_by_chunk = zip(
            *(_split_fragments(chunk["text"]) for chunk in chunks), strict=True
        )
        dict_array = pa.chunked_array(fragments).dictionary_encode().combine_chunks()
        token_ids = encoder.encode(dict_array.dictionary)
        cursor = 0
        for chunk, doc_offsets in zip(chunks, offsets_by_chunk, strict=True):
            data, offsets = flatten_to_bytes(
                token_ids.take(dict_array.indices.slice(cursor, doc_offsets[-1]))
            )
            bounds = offsets[doc_offsets] // _TOKEN_ID_DTYPE.itemsize
            cursor = cursor + doc_offsets[-1]
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(data.view(_TOKEN_ID_DTYPE), bounds[1:], end_id),
                np.diff(bounds) + 1,
                max_tokens,
            )


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, *, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the result into pieces of at most `max_tokens`.

    `tokenizer_file` is the JSON file of a byte-level tokenizer. Returns one row per piece with `doc_id`, the
    zero-based `piece` index, `start` (token offset within the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers. Only a document's first piece may be shorter than `max_tokens`.

    A null or empty text yields one piece containing only `end_id`. See `pulseward.llm.documents` for how
    duplicate rows, missing ids, extra columns and empty tables are handled.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, bytes_per_token(definition))
    )
    return prepare_corpus(docs).mapInArrow(
        partial(
            _tokenize_batches,
            shared=tokenizer_broadcast,
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        PIECE_SCHEMA,
    )
