"""Tests for exact, SimHash, line and suffix deduplication with non-default settings and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseward.llm import exact_dedup, prefix_doubling
from pulseward.llm.batches import flatten_to_bytes
from pulseward.llm.bits import bit_mask
from pulseward.llm.line_dedup import remove_repeated_units
from pulseward.llm.minimizers import window_runs
from pulseward.llm.simhash_dedup import group_fingerprints
from pulseward.llm.suffix_dedup import remove_repeated_strings
from pulseward.operators import lookups
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import make_df, rows_of, stage_figures


@pytest.mark.parametrize(("ways", "run_length"), [(2, 7), (5, 1000)])
def test_exact_dedup_keeps_min_id_of_skewed_group_for_any_merge_tree(
    spark, ways, run_length
):
    texts = ["hot" if i % 3 == 1 else f"text {i % 170}" for i in range(600)]
    result = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, texts), ways=ways, run_length=run_length
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert rows_of(result, "doc_id", "keep_id", "group_size") == expected


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    docs = make_documents_df(spark, ["ab", "cd", "AB"])
    monkeypatch.setattr(F, "sha2", lambda text, _bits: F.left(text, F.lit(0)))
    assert rows_of(exact_dedup.find_exact_duplicates(docs), "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    monkeypatch.setattr(
        exact_dedup, "_key", lambda text: F.struct(F.sha2(text, 256).alias("sha256"))
    )
    with pytest.raises(ValueError, match="digests of document 0"):
        exact_dedup.find_exact_duplicates(docs)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_simhash_grouping_matches_brute_force_with_skewed_buckets(spark, distance):
    rng = Random(distance)
    centers = [bit_mask(rng.sample(range(64), 32)) for _ in range(30)]
    sampled_centers = (rng.choice(centers[: rng.choice([1, 30])]) for _ in range(500))
    fingerprints = dict(
        enumerate(
            center ^ bit_mask(rng.sample(range(64), rng.randint(0, 5)))
            for center in sampled_centers
        )
    )
    result = group_fingerprints(
        make_df(spark, "doc_id bigint, fingerprint bigint", fingerprints.items()),
        distance,
        tile_size=8,
    )
    assert dict(
        rows_of(result, "doc_id", "component_id")
    ) == brute_force.group_by_hamming_distance(fingerprints, distance)


def test_removes_duplicate_lines_with_offsets_and_keeps_isolated_short_lines(spark):
    line = "Ünë two three four five"
    texts = [
        f"Hi\n{line}\n{line}!\nend",
        f"Hi\nnew\n  {line.upper()}\r\n\nHi\nlast",
        "Hi\nend",
        None,
    ]
    assert rows_of(remove_repeated_units(make_documents_df(spark, texts))) == [
        (0, f"Hi\n{line}\nend", 25, [{"start": 27, "end": 52, "source_id": 0}]),
        (1, "Hi\nnew\nlast", 31, [{"start": 7, "end": 38, "source_id": 0}]),
        (2, "Hi\nend", 0, []),
        (3, "", 0, []),
    ]


def test_removes_duplicate_passage_within_line_unless_passage_dedup_is_disabled(spark):
    passage = generate_text("passage", 54)
    paragraph = "a b c\nd e f"
    texts = [
        f"First. {passage} Own.\n\n{paragraph}",
        f"Second. {passage} Mine.\n\n{paragraph}\n \na b c",
    ]
    docs = make_documents_df(spark, texts)
    assert (
        rows_of(remove_repeated_units(docs, unit="paragraph"), "doc_id", "text")[1][1]
        == "Second. Mine.\n\na b c"
    )
    whole_units = remove_repeated_units(docs, unit="paragraph", min_passage_words=None)
    assert rows_of(whole_units, "doc_id", "n_removed") == [
        (0, 0),
        (1, len(paragraph) + 3),
    ]


@pytest.mark.parametrize("rule", ["", "+---+\n"])
def test_removes_duplicate_passage_of_short_lines_across_separators(spark, rule):
    passage = "".join(f"item number {i}\n{rule}" for i in range(20))
    texts = [
        f"First\n{passage}Own",
        f"Second\n{passage}Mine",
        passage,
        "item number 20\nnew\nitem number 20",
    ]
    expected = [texts[0], f"Second\n{rule * 20}Mine", rule * 20, texts[3]]
    assert rows_of(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))
    deduplicated = remove_repeated_units(make_documents_df(spark, [passage] * 2))
    assert rows_of(deduplicated, "doc_id", "text") == [(0, passage), (1, rule * 20)]


def test_removes_short_sentences_repeated_in_order_within_a_line(spark):
    sentences = [f"Step number {i}. " for i in range(20)]
    passage = "".join(sentences)
    reordered = "".join(reversed(sentences))
    split_across_lines = (
        "Third. Step number 0. Step number 1.\nStep number 2. Step number 3. Last."
    )
    texts = [
        f"First. {passage}Own.",
        f"Second. {passage}Mine.",
        split_across_lines,
        reordered,
    ]
    expected = [texts[0], "Second. Mine.", split_across_lines, reordered]
    assert rows_of(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


@pytest.mark.parametrize(("n_words", "count"), [(1, 6), (2, 4), (3, 3), (4, 3)])
def test_removes_isolated_short_line_at_frequency_threshold(spark, n_words, count):
    frequent_line = "menu " * n_words + "\n"
    rare_line = "note " * n_words + "\n"
    lines = [frequent_line] * count + [rare_line] * (count - 1)
    texts = [f"before {i}\n{line}after {i}" for i, line in enumerate(lines)]
    expected = [texts[0], *(text.replace(frequent_line, "") for text in texts[1:])]
    assert rows_of(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


@given(
    st.lists(st.text("ab", max_size=30), min_size=1),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimizer(
    texts, gram_size, grams_per_window
):
    window_size = gram_size + grams_per_window - 1
    minimizers = {}
    positions = []
    for text_index, start, n_windows, minimizer in np.column_stack(
        window_runs(*flatten_to_bytes(pa.array(texts)), window_size, gram_size)
    ).tolist():
        windows = [
            texts[text_index][offset : offset + window_size]
            for offset in range(start, start + n_windows)
        ]
        assert len(set(windows)) == n_windows
        assert {minimizers.setdefault(window, minimizer) for window in windows} == {
            minimizer
        }
        positions += [
            (text_index, offset) for offset in range(start, start + n_windows)
        ]
    assert positions == [
        (index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts from substrings of one another, so repeats start and end at arbitrary offsets."""
    rng = Random(seed)
    texts = ["".join(rng.choices("abé", k=700)), "ab" * 150]
    for _ in range(40):
        suffixes = (
            rng.choice(texts)[rng.randrange(300) :] for _ in range(rng.randrange(4))
        )
        substrings = [suffix[: rng.randrange(330)] for suffix in suffixes]
        texts.append(rng.choice(["", "x"]).join(substrings))
    return rng.sample(texts * 2, 60)


@pytest.mark.parametrize(("min_bytes", "seed_bytes"), [(100, 40), (13, 2), (5, 40)])
def test_prefix_doubling_finds_all_repeats_for_any_seed_length(
    spark, min_bytes, seed_bytes
):
    session = spark.newSession()
    texts = generate_overlapping_texts(min_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    result = remove_repeated_strings(
        make_documents_df(session, texts), min_bytes=min_bytes, seed_bytes=seed_bytes
    )
    assert rows_of(
        result, "doc_id", "kept", "spans"
    ) == brute_force.remove_repeated_spans(dict(enumerate(texts)), min_bytes)


def test_suffix_dedup_matches_brute_force_with_oversized_buckets_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_doubling, "MAX_BUCKET_POSITIONS", 60)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    texts = generate_overlapping_texts(0)
    result = remove_repeated_strings(
        make_documents_df(spark, texts), min_bytes=30, seed_bytes=16
    )
    assert rows_of(
        result, "doc_id", "kept", "spans"
    ) == brute_force.remove_repeated_spans(dict(enumerate(texts)), 30)


def test_suffix_dedup_does_not_shuffle_one_row_per_suffix(spark):
    passage = generate_text("shared", 30_000)
    texts = [f"{passage} one", f"two {passage}"]
    with stage_figures(spark) as stages:
        actual = rows_of(
            remove_repeated_strings(make_documents_df(spark, texts)), "doc_id", "kept"
        )
    assert actual == [(0, texts[0].encode()), (1, b"two ")]
    assert 0 < sum(stage["rows"] for stage in stages) < len(passage) / 100
