"""Tests for token counting, splitting documents into pieces and sequence packing."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulseward.llm import vocabulary
from pulseward.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from pulseward.llm.packing import SearchConfig, assemble_sequences, pack
from pulseward.llm.packing_island import Island
from pulseward.llm.token_counts import token_counts
from pulseward.llm.token_pieces import (
    FragmentEncoder,
    bytes_per_token,
    tokenize_to_pieces,
)
from pulseward.llm.tokenizer_files import tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df
from tests.support import make_df, rows_of

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts from characters and strings that tokenizers handle specially."""
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0   　́aZé7.'漢😀Σ",
        " ",
        " ",
        "\n\n",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(count)
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


def generate_triplet_sizes(count: int, capacity: int) -> list[int]:
    """Generate item sizes that exactly fill `count` bins with three items each, a hard case for best fit."""
    rng = Random(count)
    low = capacity // 4 + 1
    high = capacity * 3 // 8
    pairs = [(rng.randint(low, high), rng.randint(low, high)) for _ in range(count)]
    return [size for a, b in pairs for size in (a, b, capacity - a - b)]


def test_token_counts_are_exact_when_most_words_use_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_FREQUENT_WORDS", 20)
    texts = generate_fuzz_texts(1500)
    result_df = token_counts(
        make_documents_df(spark, texts), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert rows_of(result_df) == [
        row[:3] for row in brute_force.token_counts(dict(enumerate(texts)))
    ]


def test_rejects_incompatible_tokenizers(spark):
    with pytest.raises(ValueError, match="drops white space"):
        token_counts(make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_to_pieces(
            make_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        )


@pytest.mark.parametrize("max_bytes", [0, 20_000, 1 << 30])
def test_fragment_cache_preserves_token_ids_and_respects_size_limit(max_bytes):
    tokenizer_json = Path(tokenizer_path(PACKING_TOKENIZER)).read_text("utf-8")
    texts = generate_fuzz_texts(300)
    rng = Random(0)
    expected = brute_force.encode_texts(
        dict(zip(texts, texts, strict=True)), PACKING_TOKENIZER
    )
    encoder = FragmentEncoder(
        tokenizer_json, bytes_per_token(tokenizer_json), max_bytes
    )
    for count in [0, 60, 60, 0, len(expected), 60, 1]:
        batch = rng.sample(list(expected), count)
        encoded = encoder.encode(pa.array(batch, pa.binary())).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            expected[text] for text in batch
        ]
        assert encoder.known.nbytes <= max_bytes or len(encoder.known) == count
    assert len(encoder.known) <= len(expected)


def test_pieces_match_reference_with_multiple_arrow_batches_per_task(spark):
    session = spark.newSession()
    texts = [*[""] * 30, *generate_fuzz_texts(900)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    pieces_df = tokenize_to_pieces(
        make_documents_df(session, texts).coalesce(1), tokenizer_path(PACKING_TOKENIZER)
    )
    checksums_df = pieces_df.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids)"
    )
    assert rows_of(checksums_df) == brute_force.split_into_chunks(
        dict(enumerate(texts))
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = generate_fuzz_texts(2000)
    pieces_df = tokenize_to_pieces(
        make_documents_df(spark, texts),
        tokenizer_path(PACKING_TOKENIZER),
        max_tokens=16,
        end_id=7,
    )
    packed_df = pack(pieces_df, max_tokens=16, search=SearchConfig(shard_pieces=500))
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    reconstructed = {doc_id: [] for doc_id in range(len(texts))}
    for doc_id, _, sequence_id, offset, length in rows_of(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        reconstructed[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    expected = brute_force.encode_texts(dict(enumerate(texts)), PACKING_TOKENIZER)
    assert reconstructed == {doc_id: [*ids, 7] for doc_id, ids in expected.items()}
    assert max(map(len, sequences.values())) == 16 * 4


def test_offspring_assign_each_item_once_within_bin_capacity():
    island = Island(
        np.array([*generate_triplet_sizes(30, 100), 100, 1, 1]),
        100,
        np.random.default_rng(0),
    )
    receiver, donor = island.founders(2)
    for _ in range(200):
        receiver, donor = donor, island.child(receiver, donor)
        bin_loads = island.fills(donor)
        assert (
            bin_loads.sum() == island.sizes.sum()
            and 0 < bin_loads.min() <= bin_loads.max() <= 100
        )


def test_genetic_packing_beats_best_fit_and_is_order_independent(spark):
    rows = [
        (doc_id, 0, size)
        for doc_id, size in enumerate(generate_triplet_sizes(60, 1000))
    ]
    packings = [
        pack(make_df(spark, LENGTHS_SCHEMA, ordered_rows), max_tokens=1000)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert rows_of(packings[0]) == rows_of(packings[1])
    sequence_lengths = brute_force.compute_sequence_lengths(
        rows_of(packings[0], "sequence_id", "offset", "length")
    )
    assert max(sequence_lengths) <= 1000
    assert len(sequence_lengths) < brute_force.count_bins_best_fit_decreasing(
        [size for *_, size in rows], 1000
    )


@pytest.mark.parametrize("piece", [(1, 0, 11), (1, 0, 0), (1, 0, None), (None, 0, 5)])
def test_pack_rejects_invalid_pieces(spark, piece):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack(make_df(spark, LENGTHS_SCHEMA, [piece]), max_tokens=10)
