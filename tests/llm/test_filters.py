"""Tests for licence detection, decontamination and language identification on hand-written cases."""

import re
import textwrap
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulseward.llm import decontamination
from pulseward.llm.bits import bit_mask
from pulseward.llm.char_ngrams import ngram_counts
from pulseward.llm.documents import BENCHMARK_SCHEMA
from pulseward.llm.jobs import scan_licenses
from pulseward.llm.language_id import Ftrl, predict_languages, train_classifier
from pulseward.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATALOG_SCHEMA,
    FULL_TEXTS,
    known_licenses,
)
from pulseward.llm.license_digests import LONG_LICENSE_DIGESTS
from pulseward.llm.licenses import catalog_digests, find_licenses
from pulseward.llm.window_simhash import window_fingerprints
from tests.llm import published_licenses
from tests.llm.brute_force import simhash
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    LONG_TEXT,
    SYLLABLES,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import make_df, get_physical_plan, rows_of

PYTHON_NODE_PATTERN = re.compile("Python|Pandas|InArrow")


def test_license_matching_ignores_formatting_but_rejects_changed_wording(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    mit_variant = mit_variant.replace('"', "”")
    cases = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Nobody\r\n{mit_variant.upper()}": (
            "MIT",
            "text",
        ),
        textwrap.indent(f"© Made Up Ltd\n{textwrap.fill(mit, 23)}", " * "): (
            "MIT",
            "text",
        ),
        "Copyright Nobody 2031\nAll rights reserved.\n"
        + re.sub(r"(?m)^\d\.", "*", bsd): ("BSD-3-Clause", "text"),
        f"{LONG_TEXT}\n\n{FULL_TEXTS['MPL-2.0']}\n\nmore": ("MPL-2.0", "paragraph"),
        "x\nThis file is distributed under the terms of the Apache Licence v2.\ny": (
            "Apache-2.0",
            "line",
        ),
        "x\nLicensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "line"),
        "// SPDX-License-Identifier: GPL-3.0-only": ("GPL-3.0-only", "text"),
        "x\nALL RIGHTS RESERVED": (ALL_RIGHTS_RESERVED, "line"),
        mit.replace("without restriction", "with restriction"): (None, None),
        "Not released under the MIT License.": (None, None),
        "Copyright 2031 Nobody": (None, None),
    }
    result_df = find_licenses(make_documents_df(spark, cases))
    assert [
        row[1:] for row in rows_of(result_df, "doc_id", "license", "scope")
    ] == list(cases.values())
    assert not PYTHON_NODE_PATTERN.search(get_physical_plan(result_df))


def test_each_known_license_text_matches_its_identifier(spark):
    identifiers, texts = zip(*known_licenses(), strict=True)
    assert rows_of(
        find_licenses(make_documents_df(spark, texts)), "doc_id", "license"
    ) == list(enumerate(identifiers))


@pytest.mark.skipif(
    not published_licenses.LICENSES_DIR.is_dir(),
    reason="this system has no copies of the licences",
)
def test_long_licenses_match_by_published_text_digest(spark):
    variants = published_licenses.load_license_variants()
    assert rows_of(catalog_digests(make_df(spark, CATALOG_SCHEMA, variants))) == sorted(
        LONG_LICENSE_DIGESTS
    )
    apache = (published_licenses.LICENSES_DIR / "Apache-2.0").read_text("utf-8")
    filled_in = apache.replace(
        "[yyyy] [name of copyright owner]", "2031 Nobody"
    ).replace("http:", "https:")
    cases = [
        *variants,
        ("Apache-2.0", filled_in),
        (None, apache.replace("irrevocable", "revocable")),
    ]
    result_df = find_licenses(
        make_documents_df(spark, [text for _, text in cases])
    ).where("scope = 'text'")
    assert rows_of(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (name, _) in enumerate(cases) if name
    ]


def test_license_directory_extends_catalog(spark, tmp_path):
    # Both licences are fictional.
    (license_dir := tmp_path / "licences/more").mkdir(parents=True)
    (license_dir / "Made Up-1.0+.txt").write_text(
        "Copyright 2031 Nobody\nTake it,\n\nand keep it.\n"
    )
    (license_dir.parent / "Loan-2.0").write_text("Bring it back.")
    texts = ["TAKE IT AND KEEP IT", "x\nbring it back", FULL_TEXTS["ISC"], "Take it,"]
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    result_df = scan_licenses(spark, data_dir, catalog_dir=str(license_dir.parent))
    assert rows_of(result_df, "doc_id", "license") == list(
        enumerate(["Made Up-1.0+", "Loan-2.0", "ISC", None])
    )


def test_catalog_handles_ties_nulls_and_empty_texts(spark):
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [("B", "Take it."), ("A", "take it"), ("C", "--"), (None, "x"), ("D", None)],
    )
    result_df = find_licenses(
        make_documents_df(spark, ["TAKE IT!", "", "x", None]), catalog_df
    )
    unmatched = [(doc_id, None, []) for doc_id in (1, 2, 3)]
    assert rows_of(result_df, "doc_id", "license", "licenses") == [
        (0, "A", ["A", "B"]),
        *unmatched,
    ]


@pytest.mark.parametrize("sizes", [decontamination.WINDOW_WORDS, (47,)])
def test_window_fingerprints_match_reference_simhash(spark, sizes):
    words = generate_text(0, 70).split()
    result_df = window_fingerprints(
        make_df(spark, "words array<string>", [(words,), ([],)]), sizes, stride=3
    )
    assert [
        (start, size, value % 2**64)
        for start, size, value in rows_of(result_df, "start", "size", "fingerprint")
    ] == [
        (start, size, simhash(word.encode() for word in words[start : start + size]))
        for start in range(0, len(words), 3)
        for size in sizes
        if start + size <= len(words)
    ]


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_similarity_join_finds_all_pairs_within_hamming_radius_when_index_is_split(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 500)
    rng = Random(radius)
    items = [(item, 5, bit_mask(rng.sample(range(64), 32))) for item in range(20)]
    windows = [
        (
            pos,
            5 + pos % 2,
            rng.choice(items)[2] ^ bit_mask(rng.sample(range(64), pos % 11)),
        )
        for pos in range(900)
    ]
    result_df = decontamination.join_similar_windows(
        make_df(spark, "at int, size int, fingerprint bigint", windows),
        make_df(spark, "item int, size int, fingerprint bigint", items),
        radius,
    )
    assert set(rows_of(result_df, "at", "item")) == {
        (pos, item)
        for pos, size, window_hash in windows
        for item, _, item_hash in items
        if size == 5 and ((window_hash ^ item_hash) % 2**64).bit_count() <= radius
    }


def test_detects_items_at_any_length_and_offset_but_not_word_overlap_alone(spark):
    items = {length: generate_text(length, length) for length in (5, 14, 26, 200)} | {
        30: BENCHMARK_ITEM
    }
    injected = [(length, offset) for length in items for offset in range(5)]
    texts = [
        f"{generate_text('before', offset)} {items[length].upper().replace(' ', ', ')}"
        for length, offset in injected
    ]
    words = items[200].split()
    edited = " ".join([*words[:100], "changed", *words[101:]])
    shuffled = " ".join(sorted(items[14].split()))
    texts += [
        edited,
        f"{LONG_TEXT} {BENCHMARK_ITEM} {items[5]}",
        shuffled,
        " ".join(words[:70]),
    ]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items.items())
    )
    rows = [
        row[1:]
        for row in rows_of(
            result_df, "doc_id", "n_items", "item_id", "start_word", "similarity"
        )
    ]
    assert rows[: len(injected)] == [
        (1, length, offset, 1.0) for length, offset in injected
    ]
    assert rows[-4:] == [
        (1, 200, 0, pytest.approx(0.975, abs=0.01)),
        (2, 5, 18030, 1.0),
        *[(0, None, None, None)] * 2,
    ]
    assert not PYTHON_NODE_PATTERN.search(get_physical_plan(result_df))


def test_recall_is_at_least_90_percent_for_single_word_edits(spark):
    rng = Random(0)
    items = {
        item_id: generate_text(("edited", item_id), 40 + item_id % 25)
        for item_id in range(450)
    }
    edits = [lambda _: ["changed"], lambda word: [word, "added"], lambda _: []]

    def make_contaminated_text(item_id: int) -> str:
        words = items[item_id].split()
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = edits[item_id % len(edits)](words[pos])
        return " ".join(
            [
                generate_text(("before", item_id), item_id % 7),
                *words,
                generate_text(("after", item_id), 9),
            ]
        )

    docs_df = make_documents_df(spark, map(make_contaminated_text, items))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items.items())
    matches = rows_of(
        decontamination.find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    )
    assert all(item_id in (doc_id, None) for doc_id, item_id in matches)
    recalls = [
        np.mean([item_id is not None for _, item_id in matches[edit_idx :: len(edits)]])
        for edit_idx in range(len(edits))
    ]
    assert min(recalls) >= 0.9, recalls


def test_ngram_counts_are_independent_of_other_rows_in_batch():
    texts = ["", "Ab, c", "12", "İ漢", "abab"]
    batch_counts = ngram_counts(pa.array(texts))
    assert batch_counts.has_letter.tolist() == [False, True, False, True, True]
    for row, text in enumerate(texts):
        single_counts = ngram_counts(pa.array([text]))
        assert np.array_equal(
            batch_counts.feature[batch_counts.row == row], single_counts.feature
        )
        assert np.array_equal(
            batch_counts.value[batch_counts.row == row], single_counts.value
        )


def test_classifier_uses_full_text_and_l1_penalty_increases_sparsity(spark):
    texts = [
        (generate_text(seed, 40, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    labelled_df = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(n, *row) for n, row in enumerate(texts)],
    )
    dense, sparse = (
        train_classifier(labelled_df, max_per_language=20, epochs=1, rule=Ftrl(l1=l1))
        for l1 in (0, 0.1)
    )
    assert 0 < np.count_nonzero(sparse.weights) < np.count_nonzero(dense.weights) / 2
    mixed_language_text = (
        f"{generate_text(0, 5, 'aa') * 200} {generate_text(0, 3000, 'cc')}"
    )
    assert rows_of(
        predict_languages(make_documents_df(spark, [mixed_language_text]), sparse),
        "lang_pred",
    ) == [("cc",)]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_df(
        spark, "doc_id bigint, text string, lang string", [(1, "some text", None)]
    )
    assert rows_of(predict_languages(docs_df, train_classifier(docs_df))) == [
        (1, "und", 0.0)
    ]
