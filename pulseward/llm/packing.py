"""Bin packing of document pieces into training sequences, using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, each a representative sample of the lengths. Every shard
evolves on several islands, each a separate Spark group. Between epochs, a shuffle migrates each island's best
packing to the next island in a ring. The search uses only lengths; token ids stay in a table until the placements
are known.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseward.llm.packing_island import Island
from pulseward.llm.shuffles import checkpoint_to_storage
from pulseward.operators.lookups import broadcast_if_small
from pulseward.storage.folders import materialize

_SEQUENCES_PER_SHARD = 1 << 24
_INDIVIDUAL_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "packing": pa.list_(pa.int32()),
        "cost": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm parameters. `births` is the number of offspring per island per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    births: int = 30
    seed: int = 0


def _run_epoch(
    individuals: DataFrame, max_tokens: int, search: SearchConfig, epoch: int
) -> DataFrame:
    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"][0].values.to_numpy()
        island = Island(
            sizes,
            max_tokens,
            np.random.default_rng([search.seed, shard, island_id, epoch]),
        )
        population = [
            np.array(packing)
            for packing in sorted(group["packing"].drop_null().to_pylist())
        ]
        survivors = island.evolve(
            population or island.founders(search.population),
            search.population,
            search.births,
        )
        routed = [
            *((island_id, packing) for packing in survivors),
            ((island_id + 1) % search.islands, survivors[0]),
        ]
        rows = [
            (shard, target, sizes, packing.astype(np.int32), island.cost(packing))
            for target, packing in routed
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_INDIVIDUAL_SCHEMA)))

    # The rows are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing by size.
    spark = individuals.sparkSession
    partitioned = individuals.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "island"
    )
    return partitioned.groupBy("shard", "island").applyInArrow(
        evolve_island, from_arrow_schema(_INDIVIDUAL_SCHEMA)
    )


def _compute_placements(
    items: DataFrame, shards: range, max_tokens: int, search: SearchConfig
) -> DataFrame:
    """Pack each shard and return every item's placement, flagging items in the shard's least-filled sequence."""
    shard = shards.start + F.pmod(F.xxhash64("doc_id", "piece"), F.lit(len(shards)))
    items_by_shard = materialize(
        items.groupBy(shard.alias("shard")).agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "piece", "length"))).alias(
                "items"
            )
        )
    )
    individuals = items_by_shard.select(
        "shard",
        F.explode(F.lit(list(range(search.islands)))).alias("island"),
        F.col("items.length").cast("array<int>").alias("sizes"),
        F.lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(search.epochs):
        individuals = _run_epoch(individuals, max_tokens, search, epoch)
    best_packings = individuals.groupBy("shard").agg(
        F.min(F.struct("cost", "packing"))["packing"].alias("packing")
    )

    sequence_window = Window.partitionBy("shard", "packing")
    emptiest = F.min_by("packing", F.struct("fill", "packing")).over(
        Window.partitionBy("shard")
    )
    return (
        items_by_shard.join(best_packings, "shard")
        .select("shard", F.inline(F.arrays_zip("items", "packing")))
        .select("shard", "packing", "items.*")
        .withColumn(
            "offset",
            F.sum("length").over(sequence_window.orderBy("doc_id", "piece"))
            - F.col("length"),
        )
        .withColumn("fill", F.sum("length").over(sequence_window))
        .withColumn(
            "sequence_id", F.col("shard") * _SEQUENCES_PER_SHARD + F.col("packing")
        )
        .select(
            "doc_id",
            "piece",
            "length",
            "sequence_id",
            "offset",
            (F.col("packing") == emptiest).alias("left_over"),
        )
    )


def _count_sequences(placements: DataFrame) -> int:
    return placements.where(F.col("offset") == 0).count()


def pack(
    pieces: DataFrame, *, max_tokens: int = 2048, search: SearchConfig | None = None
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences are filled contiguously from 0.

    `pieces` has the output schema of `tokenize_to_pieces`: `doc_id` and `piece` form the key, and `length` must
    be between 1 and `max_tokens`; anything else is an error. Other columns pass through, except that existing
    `sequence_id` and `offset` columns are replaced. Empty input returns no rows. The result depends on the pieces
    and `search`, but not on row order or partitioning. No shard uses more sequences than best-fit decreasing would.
    """
    search = search or SearchConfig()
    pieces = checkpoint_to_storage(pieces.drop("sequence_id", "offset"))
    items = pieces.select("doc_id", "piece", "length")
    is_valid = (
        F.col("length").between(1, max_tokens)
        & F.isnotnull("doc_id")
        & F.isnotnull("piece")
    )
    n_items, n_valid = items.agg(F.count("*"), F.count_if(is_valid)).first()
    if n_valid < n_items:
        raise ValueError(
            f"every piece needs a doc_id, a number and a length from 1 to {max_tokens}"
        )

    n_shards = max(1, math.ceil(n_items / search.shard_pieces))
    placements = materialize(
        _compute_placements(items, range(n_shards), max_tokens, search)
    )
    if n_shards > 1:
        # Each shard leaves one partially filled sequence. Repacking these together recovers most of the unused space.
        leftovers = placements.where("left_over")
        shards = range(
            n_shards, n_shards + math.ceil(leftovers.count() / search.shard_pieces)
        )
        repacked = materialize(
            _compute_placements(leftovers, shards, max_tokens, search)
        )
        if _count_sequences(repacked) < _count_sequences(leftovers):
            placements = placements.where("NOT left_over").unionByName(repacked)
    return pieces.join(
        broadcast_if_small(
            placements.select("doc_id", "piece", "sequence_id", "offset")
        ),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces per `sequence_id`, and list the pieces' `doc_ids` and `offsets`."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return parts.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
