"""Test every job on sample, edge-case and empty tables against Python references, SQL or held-out accuracy."""

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseward.cli import discover_jobs
from pulseward.llm import jobs
from pulseward.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import read_column_by_id, read_texts
from tests.support import started_together

JOBS = discover_jobs(jobs)
REFERENCE_IMPLEMENTATIONS = {
    "group_exact_copies": brute_force.exact_groups,
    "count_tokens": brute_force.token_counts,
    "group_near_copies": brute_force.near_groups,
    "measure_repeated_bytes": brute_force.repeated_bytes,
}
parametrize_corpora = pytest.mark.parametrize("corpus", ["sample", "odd"])


@pytest.fixture(scope="module")
def results(request, spark, corpora):
    def run_job(job: str, corpus: str) -> pa.Table:
        return JOBS[job](spark, corpora[corpus]).toArrow().sort_by("doc_id")

    with started_together(request, run_job, "job", "corpus") as get_result:
        yield get_result


def to_sorted_tuples(table: pa.Table, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


@parametrize_corpora
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(results, corpora, job, corpus):
    assert to_sorted_tuples(results(job, corpus)) == REFERENCE_IMPLEMENTATIONS[job](
        read_texts(corpora[corpus])
    )


@pytest.mark.parametrize(("job", "corpus"), [("group_exact_copies", "sample")])
def test_exact_duplicate_groups_match_sql(results, corpora, job, corpus):
    expected = run_sql(
        EXACT_DUPLICATE_GROUPS_SQL, corpora[corpus], tables=["documents"]
    )
    assert_same_rows(results(job, corpus), expected)


@parametrize_corpora
@pytest.mark.parametrize("job", ["pack_documents"])
def test_packing_matches_reference_pieces_and_uses_no_more_sequences_than_best_fit(
    results, corpora, job, corpus
):
    packed = results(job, corpus)
    assert packed.column_names == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert to_sorted_tuples(
        packed, *packed.column_names[:5]
    ) == brute_force.split_into_chunks(read_texts(corpora[corpus]))
    sequence_lengths = brute_force.compute_sequence_lengths(
        to_sorted_tuples(packed, "sequence_id", "offset", "length")
    )
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= brute_force.count_bins_best_fit_decreasing(
        packed["length"].to_pylist(), 2048
    )


@parametrize_corpora
@pytest.mark.parametrize("job", ["score_likelihoods"])
def test_unigram_scores_match_reference_and_gru_beats_them_on_held_out_data(
    results, corpora, job, corpus
):
    scored = to_sorted_tuples(results(job, corpus))
    expected = brute_force.unigram_scores(read_texts(corpora[corpus]))
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row[5] for row in scored] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in scored)
    if corpus == "sample":
        # Apart from out-of-vocabulary words, which the two models smooth differently, any gain must come from context.
        held_out = [row for row in scored if row[1]]
        assert sum(row[6] > row[5] for row in held_out) > 0.9 * len(held_out)
        assert (
            sum(row[6] - row[5] for row in scored if not row[1]) > 0.15 * scored[0][4]
        )


@parametrize_corpora
@pytest.mark.parametrize("job", ["identify_languages"])
def test_language_id_is_accurate_and_calibrated_on_held_out_data(
    results, corpora, job, corpus
):
    predictions = to_sorted_tuples(results(job, corpus))
    texts = read_texts(corpora[corpus])
    labels = read_column_by_id(corpora[corpus], "lang")
    assert [row[:2] for row in predictions] == [
        (doc_id, brute_force.assign_fold(doc_id, 4) == 2) for doc_id in texts
    ]
    for doc_id, _, language, score in predictions:
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, texts[doc_id])))
        )
        assert 0 <= score <= 1
    outcomes = [
        (pred == labels[doc_id], score)
        for doc_id, held_out, pred, score in predictions
        if held_out and labels[doc_id]
    ]
    accuracy, confidence = (
        sum(column) / len(outcomes) for column in zip(*outcomes, strict=True)
    )
    assert accuracy > 0.97
    assert confidence == pytest.approx(
        accuracy, abs=0.03 if corpus == "sample" else 0.2
    )


@parametrize_corpora
@pytest.mark.parametrize("job", ["flag_contamination"])
def test_contamination_flags_agree_with_shingle_containment(
    results, corpora, job, corpus
):
    def get_shingles(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(5)), strict=False))

    items = [
        *filter(
            None,
            map(
                get_shingles,
                pq.read_table(f"{corpora[corpus]}/benchmark.parquet")[
                    "text"
                ].to_pylist(),
            ),
        )
    ]
    flags = dict(to_sorted_tuples(results(job, corpus), "doc_id", "contaminated"))
    assert any(flags.values())
    for doc_id, doc_shingles in (
        (doc_id, get_shingles(text))
        for doc_id, text in read_texts(corpora[corpus]).items()
    ):
        containment = max(len(item & doc_shingles) / len(item) for item in items)
        assert containment > 0.6 if flags[doc_id] else containment < 1


@parametrize_corpora
@pytest.mark.parametrize("job", ["remove_repeated_lines"])
def test_spans_match_removed_text_and_long_lines_are_deduplicated(
    results, corpora, job, corpus
):
    texts, seen = read_texts(corpora[corpus]), set()
    cleaned = results(job, corpus).to_pylist()
    assert [row["doc_id"] for row in cleaned] == list(texts)
    for row in cleaned:
        text, removed = texts[row["doc_id"]], {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        assert row["text"] == "".join(
            character for pos, character in enumerate(text) if pos not in removed
        )
        assert row["n_removed"] == len(removed)
        for line in re.finditer(r"[^\n]+", text):
            if len(re.findall(r"[^\W_]+", line[0])) >= 5 and line[0] in seen:
                assert removed.issuperset(range(*line.span()))
            seen.add(line[0])


@pytest.mark.parametrize(("job", "corpus"), [("scan_licenses", "sample")])
def test_license_scan_matches_exactly_the_documents_with_a_notice(
    results, corpora, job, corpus
):
    notice_pattern = re.compile(
        r"(?im)^(?:(?:this work is )?(?:licensed|released) under .*|all rights reserved\.)$"
    )
    expected = [
        (doc_id, bool(notice_pattern.search(text)))
        for doc_id, text in read_texts(corpora[corpus]).items()
    ]
    assert [
        (doc_id, bool(licenses))
        for doc_id, licenses in to_sorted_tuples(
            results(job, corpus), "doc_id", "licenses"
        )
    ] == expected


@pytest.mark.parametrize("corpus", ["odd", "empty", "bad_ids"])
@pytest.mark.parametrize("job", JOBS)
def test_result_includes_every_document(results, corpora, job, corpus):
    doc_ids = set(results(job, corpus)["doc_id"].to_pylist())
    if corpus == "bad_ids":
        assert len(doc_ids) == 4 and max(doc_ids) == 1
    else:
        assert doc_ids == read_texts(corpora[corpus]).keys()
