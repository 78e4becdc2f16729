"""Shared corpus fixtures for the LLM tests."""

import pytest
from hypothesis import settings

from tests.llm.corpora import BENCHMARK_ITEM, make_edge_case_documents, write_corpus

# Disable deadlines: Spark runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, database=None, derandomize=True
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def corpora(data_dir, tmp_path_factory) -> dict[str, str]:
    benchmark = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (None, "one"),
    ]
    return {
        "sample": data_dir,
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), benchmark
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus"), []),
        "bad_ids": write_corpus(
            tmp_path_factory.mktemp("bad_ids"),
            [
                (doc_id, text, "aa", None, None)
                for doc_id in (None, None, 1)
                for text in (None, BENCHMARK_ITEM)
            ],
            benchmark,
        ),
    }
