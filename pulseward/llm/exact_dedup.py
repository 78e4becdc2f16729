"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Documents are hash-partitioned into `NUM_LEAVES` leaves, and each leaf sorts its digests into a run. The runs
are merged up a binomial tree: in every round, each node whose index is a multiple of the round's stride merges
the runs of the next few nodes with its own. Runs are sharded by digest and each shard is merged in a separate
tree, so runs stay short regardless of corpus size. Each duplicate group is pre-aggregated to a single entry
per run, starting at the leaves.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.documents import ascii_lower, prepare_corpus
from pulseward.operators.lookups import broadcast_if_small
from pulseward.storage.folders import materialize

# One leaf per bit of the bitmask that records an entry's source leaves.
NUM_LEAVES = 64

# The document with the lowest rank is kept. Each function is its own inverse, so it also maps a rank back to an id.
_RANK_OF_ID = {"smallest": F.col, "largest": F.bitwise_not}


def _key(text: Column) -> Column:
    """Build the dedup key: the text's digest, plus its byte length and an independent hash to guard against collisions."""
    return F.struct(
        F.sha2(text, 256).alias("sha256"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("witness"),
    )


def _make_entry(key: Column, rank: Column, size: Column, leaf_mask: Column) -> Column:
    return F.struct(
        key.alias("key"),
        rank.alias("rank"),
        size.alias("size"),
        leaf_mask.alias("leaves"),
    )


def _build_leaf_runs(keyed_docs: DataFrame, rank: Column, shards: int) -> DataFrame:
    entries = keyed_docs.groupBy("leaf", "key").agg(
        F.min(rank).alias("rank"), F.count("*").alias("size")
    )
    entry = _make_entry(
        F.col("key"), F.col("rank"), F.col("size"), F.expr("shiftleft(1L, leaf)")
    )
    shard = F.pmod(F.xxhash64("key.sha256"), F.lit(shards))
    return entries.groupBy(shard.alias("shard"), F.col("leaf").alias("node")).agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, stride: int, ways: int) -> DataFrame:
    """Merge each group of `ways` runs into one, keeping the lowest rank per key."""
    parent_node = F.col("node") - F.col("node") % stride
    merged = runs.groupBy("shard", parent_node.alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    run = F.col("run")

    def merge_entries(acc: Column, entry: Column) -> Column:
        leaf_mask = acc["leaves"].bitwiseOR(entry["leaves"])
        return _make_entry(
            acc["key"], acc["rank"], acc["size"] + entry["size"], leaf_mask
        )

    def merge_group_at(i: Column) -> Column:
        duplicates = F.filter(
            F.slice(run, i + 2, ways - 1), lambda entry: entry["key"] == run[i]["key"]
        )
        return F.aggregate(duplicates, run[i], merge_entries)

    indices = F.sequence(F.lit(0), F.size(run) - 1)
    group_starts = F.filter(
        indices, lambda i: ~run[i]["key"].eqNullSafe(F.get(run, i - 1)["key"])
    )
    return merged.withColumn("run", F.transform(group_starts, merge_group_at))


def _assert_equal_texts(duplicates: DataFrame, text: Column) -> None:
    groups = duplicates.select("keep_id", text.alias("text")).groupBy("keep_id")
    collision = (
        groups.agg((F.min("text") != F.max("text")).alias("differs"))
        .filter("differs")
        .first()
    )
    if collision:
        raise ValueError(
            f"another text has the digests of document {collision['keep_id']}"
        )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: str = "smallest",
    ways: int = 4,
    run_length: int = 1024,
) -> DataFrame:
    """Group documents whose texts are identical after applying `normalise`.

    Returns one row per document with `doc_id`, `keep_id` (the `smallest` or `largest` id in its group, according
    to `keep`), `group_size`, `kept` and `text_sha256`. Each round merges `ways` runs, and a fully merged run has
    about `run_length` entries. The full texts in each group are then compared, so a hash collision fails the
    job instead of marking different texts as duplicates.

    Null and empty texts form one group. Duplicate rows, missing ids, extra columns and empty input are handled
    as described in `pulseward.llm.documents`.
    """
    if keep not in _RANK_OF_ID or ways < 2:
        raise ValueError(
            f"keep must be one of {sorted(_RANK_OF_ID)}, and ways at least 2"
        )
    corpus = prepare_corpus(docs)
    text = normalise(F.col("text"))
    leaf = F.pmod(F.xxhash64("doc_id"), F.lit(NUM_LEAVES)).cast("int")
    keyed = materialize(
        corpus.withColumn("text", text).select(
            "doc_id", leaf.alias("leaf"), _key(F.col("text")).alias("key")
        )
    )

    runs = _build_leaf_runs(
        keyed,
        _RANK_OF_ID[keep]("doc_id"),
        shards=max(1, math.ceil(keyed.count() / run_length)),
    )
    stride = 1
    while stride < NUM_LEAVES:
        stride *= ways
        runs = _merge_round(runs, stride, ways)

    # Explode each duplicate group to its source leaves, so the leaf salts the join key and spreads out hot keys.
    source_leaves = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_LEAVES - 1)),
        lambda bit: F.getbit("leaves", bit) == 1,
    )
    leaf_groups = (
        runs.select(F.inline("run"))
        .filter("size > 1")
        .select(
            "key",
            F.explode(source_leaves).alias("leaf"),
            _RANK_OF_ID[keep]("rank").alias("keep_id"),
            "size",
        )
    )
    duplicates = broadcast_if_small(
        keyed.join(leaf_groups, ["key", "leaf"]).select("doc_id", "keep_id", "size")
    )
    _assert_equal_texts(corpus.join(duplicates, "doc_id"), text)

    keep_id = F.coalesce("keep_id", "doc_id")
    return keyed.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.col("key.sha256").alias("text_sha256"),
    )
