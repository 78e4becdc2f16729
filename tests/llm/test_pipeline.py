"""Test that each pipeline stage drops only the documents it is meant to filter out."""

import pytest

import corpus_pipeline
from pulseward.llm.documents import read_documents
from pulseward.storage.folders import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    LONG_TEXT,
    SYLLABLES,
    generate_text,
    write_corpus,
)
from tests.support import rows_of, started_together


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_docs = [
        (generate_text(seed, 80, language), language)
        for seed in range(8)
        for language in SYLLABLES
    ]
    rows = [
        (doc_id, text, language, "made up", len(text))
        for doc_id, (text, language) in enumerate(clean_docs)
    ]
    rows += [(50, LONG_TEXT, None, None, None)]
    drops_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12 + 34")],
        "exact_dedup": [(-1, clean_docs[0][0].upper())],
        "simhash_near_dedup": [
            (103, f"{LONG_TEXT} kalo"),
            (104, clean_docs[3][0].replace(" ", "\n")),
        ],
        "decontamination": [(105, f"{generate_text('leak', 50)} {BENCHMARK_ITEM}")],
    }
    rows += [
        (doc_id, text, None, None, None)
        for cases in drops_by_stage.values()
        for doc_id, text in cases
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[1]], [(1, BENCHMARK_ITEM)])

    docs_df, (*filters, (_, pack)) = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        corpus_pipeline.STAGES,
    )
    for name, stage in filters:
        docs_df, rows = materialize(stage(spark, docs_df, data_dir)), [
            row for row in rows if row[0] not in dict(drops_by_stage[name])
        ]
        assert docs_df.dtypes == read_documents(spark, data_dir).dtypes
        assert rows_of(docs_df) == sorted(rows)
    pieces = rows_of(
        pack(spark, docs_df, data_dir),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
    )
    assert pieces == brute_force.split_into_chunks(
        {doc_id: text for doc_id, text, *_ in rows}
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["a", "1", None])
        ],
    )
    assert rows_of(
        corpus_pipeline.keep_known_languages(
            spark, read_documents(spark, data_dir), data_dir
        ),
        "text",
    ) == [("a",)]


@pytest.fixture(scope="module")
def runs(request, spark, corpora):
    with started_together(
        request, lambda corpus: corpus_pipeline.run(spark, corpora[corpus]), "corpus"
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("corpus", ["empty", "bad_ids"])
def test_empty_or_fully_filtered_corpus_produces_no_pieces(runs, corpus):
    assert runs(corpus).isEmpty()
    assert runs(corpus).columns[:2] == ["doc_id", "piece"]
