"""Exact substring deduplication: use suffix ranking to remove long byte strings that occur earlier in the corpus.

Repeats are detected by prefix doubling. Two exact prefilters skip suffixes whose outcome is already known:

- An exact duplicate of a whole text adds no new substrings, so only the first occurrence is ranked.
- A substring whose minimizer occurs only once in the corpus is unique, so it is dropped before the first round.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import Batches, flatten_to_bytes, chunk_by_text_size
from pulseward.llm.bundles import Shards, unbundle_shards
from pulseward.llm.documents import prepare_corpus, exclude_documents
from pulseward.llm.minimizers import window_runs
from pulseward.llm.prefix_doubling import joined_runs, find_tied_suffixes
from pulseward.llm.shuffles import salted_join, checkpoint_to_storage
from pulseward.operators.frames import with_columns_no_pushdown
from pulseward.operators.lookups import broadcast_if_small

_CHUNK_BYTES = 8 << 20


def _hash_texts(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the SHA-256 digest `key` and position count `n` of each text that is at least `min_bytes` long."""
    n_positions = F.octet_length("text") - min_bytes + 1
    key = F.sha2("text", 256).alias("key")
    return checkpoint_to_storage(
        texts.filter(n_positions > 0).select("doc_id", n_positions.alias("n"), key)
    )


def _duplicate_text_runs(digests: DataFrame) -> DataFrame:
    """Return one run covering all positions of each text that duplicates a document with a smaller id."""
    group_sizes = digests.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("count")
    )
    duplicate_groups = checkpoint_to_storage(group_sizes.filter("count > 1"))
    members = salted_join(digests, duplicate_groups, ["key"], salt="doc_id")
    return checkpoint_to_storage(
        members.filter("doc_id > first").select("doc_id", F.lit(0).alias("start"), "n")
    )


def _minimizer_runs(batches: Batches, min_bytes: int) -> Batches:
    """Yield runs of positions with their minimizer. Repeats within a chunk are salted via `lane` to avoid hot keys."""
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        runs = window_runs(
            *flatten_to_bytes(chunk["text"]), min_bytes, gram=max(1, min_bytes // 3 - 1)
        )
        # Dictionary codes are assigned in order of first appearance, so a repeat never raises the running maximum.
        codes = pa.array(runs.minimizer).dictionary_encode().indices.to_numpy()
        is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        yield pa.record_batch(
            {
                "minimizer": runs.minimizer,
                "lane": (np.arange(len(codes)) * is_repeat).astype(np.int32),
                "repeats_nearby": np.bincount(codes)[codes] > 1,
                "doc_id": chunk["doc_id"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "n": runs.n.astype(np.int32),
            }
        )


def _filter_shared_minimizer_runs(batches: Batches) -> Batches:
    """Keep runs whose minimizer occurs more than once. The input must be sharded by minimizer."""
    for runs in unbundle_shards(batches):
        codes = runs["minimizer"].dictionary_encode().indices.to_numpy()
        is_shared = (np.bincount(codes)[codes] > 1) | runs["repeats_nearby"].to_numpy(
            zero_copy_only=False
        )
        yield runs.select(["doc_id", "start", "n"]).filter(is_shared)


def _find_candidate_runs(texts: DataFrame, min_bytes: int, shards: Shards) -> DataFrame:
    """Return runs covering every position whose next `min_bytes` also occur elsewhere, plus some false positives."""
    run_schema = "doc_id bigint, start int, n int"
    minimizer_schema = (
        f"minimizer bigint, lane int, repeats_nearby boolean, {run_schema}"
    )
    # Sort so that a retried task assigns the same salt to every run.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    by_minimizer = shards.deal(
        sorted_texts,
        partial(_minimizer_runs, min_bytes=min_bytes),
        minimizer_schema,
        ["minimizer", "lane"],
    )
    by_document = shards.deal(
        shards.gather(by_minimizer),
        _filter_shared_minimizer_runs,
        run_schema,
        ["doc_id"],
    )
    return shards.gather(by_document).mapInArrow(joined_runs, run_schema)


def _covered_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge the substrings starting in disjoint `runs` into maximal spans, as `starts` and `ends` per document."""
    # Adjacent runs share a boundary, which `array_except` removes from both lists.
    run_starts = F.collect_list("start")
    run_ends = F.collect_list(F.col("start") + F.col("n"))
    bounds = (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.array_except(run_starts, run_ends)).alias("lows"),
            F.transform(
                F.sort_array(F.array_except(run_ends, run_starts)),
                lambda end: end + min_bytes - 1,
            ).alias("highs"),
        )
    )
    starts = F.filter(
        "lows", lambda start, i: F.coalesce(start > F.get("highs", i - 1), F.lit(True))
    )
    ends = F.filter(
        "highs", lambda end, i: F.coalesce(F.get("lows", i + 1) > end, F.lit(True))
    )
    return broadcast_if_small(
        checkpoint_to_storage(bounds).select(
            "doc_id", starts.alias("starts"), ends.alias("ends")
        )
    )


def _bytes_between(start: Column, end: Column) -> Column:
    return F.substring("data", start + 1, end - start)


def remove_repeated_strings(
    docs: DataFrame, *, min_bytes: int = 100, seed_bytes: int = 40
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier in the corpus.

    "Earlier" means in a smaller `doc_id`, or at a smaller offset in the same text. Substrings are matched against
    the original input, may overlap, and never cross documents. Prefix doubling starts by ranking the first
    `seed_bytes`, which affects performance but not the result. Returns one row per document with `doc_id`,
    `n_bytes` (UTF-8 length), the `kept` bytes, which may contain partial characters, and the maximal removed
    `spans` as zero-based byte offsets `start` (inclusive) and `end` (exclusive).

    A null or empty text keeps no bytes. A text shorter than `min_bytes` is kept in full, even if it is a duplicate.
    See `pulseward.llm.documents` for how duplicate rows, missing ids, extra columns and empty tables are handled.
    """
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("min_bytes and seed_bytes must be at least 1")
    texts = prepare_corpus(docs)
    binary_texts = with_columns_no_pushdown(
        texts, data=F.col("text").cast("binary")
    ).drop("text")
    spans = F.arrays_zip("starts", "ends").cast("array<struct<start: int, end: int>>")

    digests = _hash_texts(texts, min_bytes)
    (n_bytes,) = digests.agg(F.zeroifnull(F.sum(F.col("n") + min_bytes - 1))).first()
    duplicate_runs = _duplicate_text_runs(digests)
    shards = Shards.for_text(docs.sparkSession, n_bytes)
    candidates = binary_texts.join(
        _covered_spans(
            _find_candidate_runs(
                exclude_documents(texts, duplicate_runs), min_bytes, shards
            ),
            min_bytes,
        ),
        "doc_id",
    )
    passages = candidates.select("doc_id", "data", F.inline(spans)).select(
        "doc_id", "start", _bytes_between(F.col("start"), F.col("end")).alias("text")
    )
    ranks = find_tied_suffixes(
        checkpoint_to_storage(passages), min_bytes, min(seed_bytes, min_bytes), shards
    )
    repeated_runs = ranks.filter("doc_id != rank_doc OR start != rank_start").select(
        "doc_id", "start", "n"
    )

    kept_segments = F.zip_with(
        F.array_prepend("ends", 0),
        F.array_append("starts", F.length("data")),
        _bytes_between,
    )
    return (
        binary_texts.join(
            _covered_spans(repeated_runs.unionByName(duplicate_runs), min_bytes),
            "doc_id",
            "left",
        )
        .withColumns({name: F.coalesce(name, F.array()) for name in ("starts", "ends")})
        .select(
            "doc_id",
            F.length("data").cast("bigint").alias("n_bytes"),
            F.array_join(kept_segments.cast("array<string>"), "")
            .cast("binary")
            .alias("kept"),
            spans.alias("spans"),
        )
    )
