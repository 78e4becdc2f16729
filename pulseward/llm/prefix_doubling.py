"""Rank suffixes by their leading bytes using distributed prefix doubling (Manber and Myers, 1993).

At a given depth, a position's rank is the earliest position whose suffix has the same prefix. Each round pairs
the rank of every position with the rank `offset` bytes ahead, shuffles equal pairs to the same task, and
reranks, which increases the depth by `offset`. Positions are dropped once their rank is unique.

Within a repeated passage, consecutive positions have consecutive ranks, so rows are run-length encoded: each
row represents `n` positions starting at (`doc_id`, `start`), with ranks incrementing from the stored rank. This
only reduces the row count: every position is still ranked by its actual bytes, never by a hash.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseward.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_weight,
    chunk_by_text_size,
    rebatch_by_group,
)
from pulseward.llm.bundles import (
    Shards,
    BatchTransform,
    bundle_schema,
    bundle_by_shard,
    unbundled,
    unbundle_shards,
)
from pulseward.llm.minimizers import doubling_steps, window_runs
from pulseward.llm.shuffles import checkpoint_to_storage, use_small_arrow_batches
from pulseward.operators.lookups import join_dimension

# Buckets with more positions than this are treated as skewed and ranked by aggregation instead of in one task.
MAX_BUCKET_POSITIONS = 2_000_000

# Runs of rank pairs are split where the left rank crosses a multiple of this, so equal pairs share a bucket.
_CELL_SIZE = 128
_CHUNK_BYTES = 1 << 18
_CHUNK_RUNS = 1 << 12
_RANK_SCHEMA = "doc_id bigint, start int, n int, rank_doc bigint, rank_start int"
_PAIR_SCHEMA = "struct<left_doc: bigint, left_start: bigint, right_doc: bigint, right_start: bigint>"


@dataclass(frozen=True)
class _KeyExtractor:
    """Derives a key for each position in a run from its `content`.

    `numbered` computes the keys within a task; `at_step` is the equivalent column expression in terms of `step`.
    """

    content_type: str
    numbered: Callable[[pa.Array, np.ndarray], np.ndarray]
    at_step: Column


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as dense integer codes that are equal if and only if the rows are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )
    return rows.dictionary_encode().indices.to_numpy().astype(np.intp)


def _factorize_prefixes(content: pa.Array, n: np.ndarray, depth: int) -> np.ndarray:
    data, offsets = flatten_to_bytes(content)
    return _factorize_rows(
        sliding_window_view(data, depth)[concat_ranges(offsets[:-1], n)]
    )


def _factorize_pairs(content: pa.Array, n: np.ndarray) -> np.ndarray:
    left_doc, left_start, right_doc, right_start = (
        field.to_numpy() for field in content.flatten()
    )
    cell_codes = _factorize_rows(
        np.column_stack(
            [left_doc, left_start // _CELL_SIZE, right_doc, right_start - left_start]
        )
    )
    return concat_ranges(cell_codes * _CELL_SIZE + left_start % _CELL_SIZE, n)


def _encode_local_positions(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct document ids and each run's start as an integer that sorts by (`doc_id`, `start`)."""
    doc_ids, doc_index = np.unique(runs["doc_id"].to_numpy(), return_inverse=True)
    return doc_ids, doc_index << 32 | runs["start"].to_numpy()


def joined_runs(batches: Batches) -> Batches:
    """Sort each document's runs and merge contiguous ones. The input must be sharded by `doc_id`."""
    for shard in unbundle_shards(batches):
        runs = shard.take(np.argsort(_encode_local_positions(shard)[1]))
        columns = {name: runs[name].to_numpy() for name in runs.column_names}
        n = columns.pop("n")
        offsets = lengths_to_offsets(n)[:-1]
        run_starts = find_run_starts(
            *(
                values - offsets if name.endswith("start") else values
                for name, values in columns.items()
            )
        )
        lengths = pa.array(np.add.reduceat(n, run_starts), pa.int32())
        yield runs.take(run_starts).set_column(
            runs.column_names.index("n"), "n", lengths
        )


def _iter_bucket_chunks(batches: Batches) -> Batches:
    """Yield runs sharded by `bucket` a few buckets at a time, so their positions fit in the CPU cache."""
    for shard in unbundle_shards(batches):
        order = np.argsort(shard["bucket"].to_numpy())
        chunks = (
            shard.take(order[i : i + _CHUNK_RUNS])
            for i in range(0, len(order), _CHUNK_RUNS)
        )
        yield from rebatch_by_group(chunks, "bucket")


def _rerank_buckets(
    batches: Batches, numbered: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> Batches:
    for runs in _iter_bucket_chunks(batches):
        (doc_ids, starts), n = _encode_local_positions(runs), runs["n"].to_numpy()
        positions = concat_ranges(starts, n)
        keys = numbered(runs["content"], n)
        counts = np.bincount(keys)
        min_positions = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(min_positions, keys, positions)
        is_tied = (counts > 1)[keys]
        positions = positions[is_tied]
        ranks = min_positions[keys[is_tied]]
        run_starts = find_run_starts(
            positions - np.arange(len(positions)), positions - ranks
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[positions[run_starts] >> 32],
                "start": positions[run_starts].astype(np.int32),
                "n": np.diff(run_starts, append=len(positions)).astype(np.int32),
                "rank_doc": doc_ids[ranks[run_starts] >> 32],
                "rank_start": ranks[run_starts].astype(np.int32),
            }
        )


def _rerank_skewed(runs: DataFrame, key: Column) -> DataFrame:
    """Rerank skewed buckets by aggregating identical runs and then equal keys, so no task holds a whole bucket."""
    content_cols = ["content", "n"]
    step = F.col("step")
    distinct_runs = checkpoint_to_storage(
        runs.groupBy(*content_cols).agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    # Repartition first: the runs are so small on disk that a single task would read and explode all of them.
    repartitioned = distinct_runs.repartition(
        runs.sparkSession.sparkContext.defaultParallelism, *content_cols
    )
    positions = repartitioned.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    ).withColumn("key", key)
    position = F.struct(
        F.col("first.doc_id").alias("rank_doc"),
        (F.col("first.start") + step).alias("rank_start"),
    )
    ranks = (
        positions.groupBy("key")
        .agg(F.min(position).alias("rank"), F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    ranked = join_dimension(
        positions, ranks.select("key", "rank.*"), ["key"], salt="content"
    )

    partition_cols = [*content_cols, "rank_doc", F.col("rank_start") - step]
    rank_runs = (
        ranked.withColumn(
            "stretch",
            step
            - F.row_number().over(Window.partitionBy(*partition_cols).orderBy(step)),
        )
        .groupBy(*partition_cols, "stretch")
        .agg(
            F.count("*").cast("int").alias("length"),
            *(F.min(name).alias(name) for name in ("step", "rank_start")),
        )
        .select(*content_cols, "step", "length", "rank_doc", "rank_start")
    )
    return join_dimension(
        runs.withColumn("place", F.struct("doc_id", "start")),
        rank_runs,
        content_cols,
        salt="place",
    ).selectExpr(
        "doc_id", "start + step AS start", "length AS n", "rank_doc", "rank_start"
    )


def _find_skewed_buckets(source: DataFrame, build_runs: BatchTransform) -> np.ndarray:
    """Find buckets too large for one task by sampling. Returns at most one per `MAX_BUCKET_POSITIONS` positions."""
    sample_interval = MAX_BUCKET_POSITIONS // 20_000 + 1

    def sample_runs(batches: Batches) -> Batches:
        for runs in build_runs(batches):
            is_sampled = (
                hash_rows(runs["doc_id"].to_numpy(), runs["start"].to_numpy())
                % sample_interval
                == 0
            )
            yield runs.select(["bucket", "n"]).filter(is_sampled)

    bucket_sizes = (
        source.mapInArrow(sample_runs, "bucket bigint, n int")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )
    with use_small_arrow_batches(source.sparkSession):
        return (
            bucket_sizes.filter(F.col("n") * sample_interval > MAX_BUCKET_POSITIONS)
            .toArrow()["bucket"]
            .to_numpy()
        )


def _rerank(
    source: DataFrame,
    build_runs: BatchTransform,
    key_extractor: _KeyExtractor,
    shards: Shards,
) -> DataFrame:
    """Rank each position by the earliest position with the same key, and drop positions with a unique key.

    `build_runs` generates runs from the materialized `source`. Positions with equal keys must be in runs with
    the same `bucket`. Skew detection only affects how a bucket is processed, never its ranks. Returns one
    bundle of sorted ranks per document.
    """
    schema = f"bucket bigint, doc_id bigint, start int, n int, content {key_extractor.content_type}"
    skewed_buckets = np.sort(_find_skewed_buckets(source, build_runs))

    def filter_runs(batches: Batches, is_skewed: bool) -> Batches:
        for runs in build_runs(batches):
            lower, upper = (
                np.searchsorted(skewed_buckets, runs["bucket"].to_numpy(), side)
                for side in ("left", "right")
            )
            yield runs.filter((lower < upper) == is_skewed)

    buckets = shards.gather(
        shards.deal(source, partial(filter_runs, is_skewed=False), schema, ["bucket"])
    )
    ranks = shards.deal(
        buckets,
        partial(_rerank_buckets, numbered=key_extractor.numbered),
        _RANK_SCHEMA,
        ["doc_id"],
    )
    if len(skewed_buckets):
        skewed_runs = checkpoint_to_storage(
            source.mapInArrow(partial(filter_runs, is_skewed=True), schema)
        )
        ranks = ranks.unionByName(
            shards.deal(
                _rerank_skewed(skewed_runs, key_extractor.at_step),
                iter,
                _RANK_SCHEMA,
                ["doc_id"],
            )
        )
    return checkpoint_to_storage(
        shards.gather(ranks).mapInArrow(
            _bundle_ranks_by_document, bundle_schema(_RANK_SCHEMA)
        )
    )


def _bundle_ranks_by_document(batches: Batches) -> Batches:
    return (
        bundle_by_shard(ranks, ranks["doc_id"].to_numpy())
        for ranks in joined_runs(batches)
    )


def _iter_document_chunks(batches: Batches) -> Batches:
    """Unpack per-document bundles and yield their sorted ranks a few documents at a time."""
    for batch in batches:
        documents = batch.sort_by("shard")
        for doc_slice in slice_by_weight(
            documents["n"].value_lengths().to_numpy(), 4 * _CHUNK_RUNS
        ):
            yield unbundled(documents[doc_slice])


def _prefix_runs(batches: Batches, depth: int) -> Batches:
    """Yield runs of all positions with at least `depth` bytes left in their passage, bucketed by prefix minimizer."""
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        data, offsets = flatten_to_bytes(chunk["text"])
        runs = window_runs(data, offsets, depth, gram=depth // 3 + 1)
        sizes = runs.n + depth - 1
        yield pa.record_batch(
            {
                "bucket": runs.minimizer,
                "doc_id": chunk["doc_id"].take(runs.text),
                "start": (chunk["start"].to_numpy()[runs.text] + runs.start).astype(
                    np.int32
                ),
                "n": runs.n.astype(np.int32),
                "content": to_binary_array(
                    data[concat_ranges(offsets[runs.text] + runs.start, sizes)],
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _pair_ranks(batches: Batches, offset: int) -> Batches:
    """Pair each document's sorted ranks with those `offset` bytes ahead, yielding runs tied at both positions."""
    for ranks in _iter_document_chunks(batches):
        (doc_ids, starts), n = _encode_local_positions(ranks), ranks["n"].to_numpy()
        rank_doc = ranks["rank_doc"].to_numpy()
        rank_delta = ranks["rank_start"].to_numpy() - starts
        ends = starts + n

        first_overlap = np.searchsorted(ends - offset, starts, side="right")
        n_overlaps = np.searchsorted(starts - offset, ends) - first_overlap
        left = parent_indices(n_overlaps)
        right = concat_ranges(first_overlap, n_overlaps)
        low = np.maximum(starts[left], starts[right] - offset) + rank_delta[left]
        high = np.minimum(ends[left], ends[right] - offset) + rank_delta[left]

        n_cells = (high - 1) // _CELL_SIZE - low // _CELL_SIZE + 1
        pair = parent_indices(n_cells)
        cell = concat_ranges(low // _CELL_SIZE, n_cells)
        low = np.maximum(low[pair], cell * _CELL_SIZE)
        high = np.minimum(high[pair], (cell + 1) * _CELL_SIZE)
        left, right = left[pair], right[pair]
        positions = low - rank_delta[left]
        content = {
            "left_doc": rank_doc[left],
            "left_start": low,
            "right_doc": rank_doc[right],
            "right_start": positions + offset + rank_delta[right],
        }
        yield pa.record_batch(
            {
                "bucket": hash_rows(
                    content["left_doc"],
                    cell,
                    content["right_doc"],
                    content["right_start"] - low,
                ),
                "doc_id": doc_ids[positions >> 32],
                "start": positions.astype(np.int32),
                "n": (high - low).astype(np.int32),
                "content": pa.record_batch(content).to_struct_array(),
            }
        )


def find_tied_suffixes(
    passages: DataFrame, depth: int, seed_depth: int, shards: Shards
) -> DataFrame:
    """Find positions whose next `depth` bytes also occur elsewhere, and return them as ranked runs.

    `passages` has `doc_id`, `start` and binary `text`; passages must not overlap or be adjacent. The initial
    ranking compares `seed_depth` bytes. Returns `doc_id`, `start`, `n`, `rank_doc` and `rank_start`, where the
    last two identify the earliest position with the same prefix as the run's first position.
    """
    prefix_key = F.expr(f"substring(content, step + 1, {seed_depth})")
    prefix_extractor = _KeyExtractor(
        "binary", partial(_factorize_prefixes, depth=seed_depth), prefix_key
    )
    ranks = _rerank(
        passages, partial(_prefix_runs, depth=seed_depth), prefix_extractor, shards
    )
    pair_key = F.expr(
        "array(content.left_doc, content.left_start + step, content.right_doc, content.right_start + step)"
    )
    for offset in doubling_steps(seed_depth, depth):
        if ranks.isEmpty():
            break
        ranks = _rerank(
            ranks,
            partial(_pair_ranks, offset=offset),
            _KeyExtractor(_PAIR_SCHEMA, _factorize_pairs, pair_key),
            shards,
        )
    return ranks.select(F.inline(F.arrays_zip(*ranks.drop("shard").columns)))
