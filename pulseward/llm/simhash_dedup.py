"""SimHash near-duplicate detection using deletion-variant signatures.

Fingerprints are split into `distance // 2 + 1` segments, so any two within that Hamming distance have a segment
that differs by at most one bit. Such segments are either equal, or become equal when the same bit is replaced
by a wildcard in both. An equi-join on these variants therefore finds every matching pair.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)
from pulseward.llm.bits import bit_blocks, bit_mask
from pulseward.llm.components import EDGE_SCHEMA, connected_components, star_edges
from pulseward.llm.documents import ascii_lower, prepare_corpus, split_words
from pulseward.llm.shuffles import salted_join
from pulseward.operators.lookups import join_dimension, broadcast_if_small
from pulseward.storage.folders import materialize

_MAX_PAIRS_PER_CHUNK = 1_000_000


def compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id` and a SimHash `fingerprint`, whose bits are those set in over half of the shingle hashes."""
    n_words = F.size("words")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(0), F.greatest(n_words - shingle_words, F.lit(0)))
    )
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("start") + i) for i in range(shingle_words))
    )
    hashes = (
        texts.select(
            "doc_id", split_words(ascii_lower(F.col("text")), r"\s+").alias("words")
        )
        .select("doc_id", "words", F.explode_outer(starts).alias("start"))
        .select(
            "doc_id",
            F.when(F.col("start").isNull(), 0)
            .otherwise(F.xxhash64(shingle))
            .alias("hash"),
        )
    )
    # Each sum packs the counters for two bits, one in each half of a 64-bit integer.
    packed_sums = [
        F.expr(
            f"sum(shiftrightunsigned(hash, {bit}) & {bit_mask([0, 32])}L) AS ones_{bit}"
        )
        for bit in range(32)
    ]
    majority_bits = [
        F.expr(
            f"IF(2 * (shiftright(ones_{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}L) > n, shiftleft(1L, {bit}), 0L)"
        )
        for bit in range(64)
    ]
    counts = hashes.groupBy("doc_id").agg(F.count("*").alias("n"), *packed_sums)
    return counts.select(
        "doc_id", reduce(Column.bitwiseOR, majority_bits).alias("fingerprint")
    )


def _build_tiles(
    fingerprints: DataFrame, segments: list[range], tile_size: int
) -> DataFrame:
    """Group distinct fingerprints by segment and segment value, into tiles of at most roughly `tile_size`."""
    values = F.array(
        *(F.col("fingerprint").bitwiseAND(bit_mask(bits)) for bits in segments)
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    oversized_groups = (
        entries.groupBy("segment", "value").count().filter(F.col("count") > tile_size)
    )
    tile = F.pmod(
        F.xxhash64("fingerprint"),
        F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1)),
    )
    return (
        join_dimension(
            entries, oversized_groups, ["segment", "value"], "left", salt="fingerprint"
        )
        .groupBy("segment", "value", tile.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _candidate_tile_pairs(tiles: DataFrame, segments: list[range]) -> DataFrame:
    """Return each pair of tiles whose segment values differ by at most one bit, exactly once.

    A wildcard is encoded as 0. When two segments differ by one bit, the one with the 0 is already its own
    variant, so variants only need to be generated for set bits.
    """
    wildcards = F.array(
        *(
            F.lit([0, *(bit_mask([bit]) for bit in bits)]).cast("array<bigint>")
            for bits in segments
        )
    )
    variants = (
        tiles.withColumn("wildcard", F.explode(wildcards[F.col("segment")]))
        .filter("value & wildcard = wildcard")
        .selectExpr(
            "segment",
            "value ^ wildcard AS value",
            "wildcard",
            "tile AS own_tile",
            "members AS own",
        )
    )
    return (
        variants.join(tiles, ["segment", "value"])
        .filter("wildcard != 0 OR own_tile < tile OR own_tile = tile AND size(own) > 1")
        .select("own", "members")
    )


def _verify_candidate_pairs(batches: Batches, max_distance: int) -> Batches:
    """Check Hamming distances between paired tiles, and yield only the edges needed to preserve connectivity."""
    for batch in batches:
        n_left, n_right = (
            batch[side].value_lengths().to_numpy() for side in ("own", "members")
        )
        for rows in slice_by_weight(n_left * n_right, _MAX_PAIRS_PER_CHUNK):
            n_candidates = np.repeat(n_right[rows], n_left[rows])
            candidate_starts = np.repeat(
                lengths_to_offsets(n_right[rows])[:-1], n_left[rows]
            )
            left = np.repeat(batch["own"][rows].flatten().to_numpy(), n_candidates)
            right = (
                batch["members"][rows]
                .flatten()
                .to_numpy()[concat_ranges(candidate_starts, n_candidates)]
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield star_edges(left[is_match], right[is_match])


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Label each `doc_id` and `fingerprint` with `component_id`, the smallest id in its connected component."""
    segments = bit_blocks(max_distance // 2 + 1)
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first"), F.count("*").alias("count"))
    )
    candidates = _candidate_tile_pairs(
        materialize(_build_tiles(distinct, segments, tile_size)), segments
    )
    roots = connected_components(
        candidates.mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance), EDGE_SCHEMA
        )
    )

    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_roots.filter("root IS NOT NULL OR count > 1").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = broadcast_if_small(
        duplicates.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    groups = materialize(
        duplicates.join(component_ids, "root").select(
            "fingerprint", "count", "component_id"
        )
    )
    return salted_join(
        fingerprints, groups, ["fingerprint"], "left", salt="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most `max_distance` bits.

    Text is split on ASCII whitespace and A to Z are lowercased. Every shingle, including repeats, contributes
    the XXH64 hash of its space-joined words. Returns one row per document with `doc_id`, the signed 64-bit
    `fingerprint` and `component_id`, the smallest id in its group. Fingerprints are deduplicated before the
    search.

    A text with fewer than `shingle_words` words is treated as one shingle. A null, empty or blank text has
    fingerprint 0, and a bit set in exactly half of the shingles is 0. See `pulseward.llm.documents` for how
    duplicate rows, missing ids, extra columns and empty tables are handled.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(prepare_corpus(docs), shingle_words)),
        max_distance,
    )
