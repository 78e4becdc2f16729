"""Tests for edge-case document rows and for helpers shared by several operators."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseward.llm import shuffles
from pulseward.llm.batches import rebatch_by_group
from pulseward.llm.components import connected_components
from pulseward.llm.documents import prepare_corpus, with_unique_ids
from pulseward.llm.vocabulary import encode_words
from tests.llm.brute_force import smallest_reachable
from tests.support import make_df, rows_of


def test_deduplicates_rows_and_keeps_texts_with_null_or_conflicting_ids(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (2, None, None),
        (2, "", None),
        *[(None, "c", "x")] * 2,
    ]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    unique_docs = with_unique_ids(docs, "lang")
    actual = rows_of(unique_docs)
    assert actual[2:] == [(1, "a", "y"), (2, "", None)]
    assert sorted(text for doc_id, text, _ in actual if doc_id < 0) == ["b", "c"]
    assert rows_of(prepare_corpus(unique_docs, "lang")) == actual


def test_salted_join_spreads_hot_key_across_partitions_and_matches_plain_join(
    spark, monkeypatch
):
    monkeypatch.setattr(shuffles, "HOT_KEYS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(3000).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id % 500)")
    )
    key_counts = skewed_df.groupBy("key").count().filter("key != 7")
    joined = shuffles.salted_join(skewed_df, key_counts, ["key"], "left", salt="id")
    assert rows_of(joined) == rows_of(skewed_df.join(key_counts, "key", "left"))
    assert max(
        rows_of(
            joined.groupBy(F.spark_partition_id()).agg(F.count("count").alias("n")), "n"
        )
    ) < (500,)


@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_no_group_is_split_between_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(iter(table.to_batches(batch_size)), "key")
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert all(batches) and sum(len(set(batch)) for batch in batches) == len(set(keys))


@given(st.lists(st.text("aB é \n\v\x1c"), min_size=1), st.booleans())
def test_encode_words_splits_on_ascii_whitespace(texts, lower):
    vocabulary, codes, counts = encode_words(
        pa.array(["left out", *texts])[1:], lower=lower
    )
    expected = [
        (text.encode().lower() if lower else text.encode()).split() for text in texts
    ]
    assert [word.encode() for word in vocabulary.take(codes).to_pylist()] == [
        word for words in expected for word in words
    ]
    assert np.array_equal(counts, [len(words) for words in expected])


@pytest.mark.parametrize("n_random_links", [0, 60])
def test_connected_components_handles_long_chains_spanning_batches(
    spark, n_random_links
):
    rng, session = Random(1), spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        (a, b)
        for i, (a, b) in enumerate(zip(nodes[:200], nodes[1:], strict=False))
        if i != 150
    ]
    edges += [tuple(rng.sample(nodes[250:], 2)) for _ in range(n_random_links)]
    rng.shuffle(edges)
    node_roots = rows_of(
        connected_components(make_df(session, "a bigint, b bigint", edges))
    )
    min_node_by_root = {root: node for node, root in reversed(node_roots)}
    connected_nodes = {node for edge in edges for node in edge}
    assert {
        node: min_node_by_root[root] for node, root in node_roots
    } == smallest_reachable(connected_nodes, edges)
