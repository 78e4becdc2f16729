"""Helpers for shuffling large numbers of small rows between Arrow tasks.

Spark has a per-row overhead for conversion, shuffling and sorting. To reduce it, the rows that a task sends to
the same shard are packed into a bundle: a single row with the `shard` id and one array per column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseward.llm.batches import Batches, hash_rows, find_run_starts, rebatch_by_group

BatchTransform = Callable[[Batches], Batches]

TEXT_BYTES_PER_SHARD = 8 << 20

_SHARDS_PER_TASK = 4
_BUFFER_BYTES = 8 << 20


def bundle_schema(schema: str) -> str:
    """Return the bundle schema for the given row schema, as a DDL string."""
    array_fields = (
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(schema)
    )
    return ", ".join(["shard bigint", *array_fields])


def bundle_by_shard(batch: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack each run of consecutive rows with the same shard id into one bundle."""
    run_starts = find_run_starts(shard_ids)
    offsets = pa.array(np.append(run_starts, len(batch)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, batch[name])
        for name in batch.column_names
    }
    return pa.record_batch({"shard": shard_ids[run_starts].astype(np.int64), **arrays})


def unbundled(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten bundles back into rows. This is the inverse of `bundle_by_shard`."""
    return pa.record_batch(
        {
            name: bundles[name].flatten()
            for name in bundles.column_names
            if name != "shard"
        }
    )


def unbundle_shards(batches: Batches) -> Batches:
    """Flatten the output of `Shards.gather` into batches of complete shards. Row order is not guaranteed."""
    return map(unbundled, rebatch_by_group(batches, "shard"))


def _coalesce_batches(batches: Batches) -> Batches:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


@dataclass(frozen=True)
class Shards:
    """Hash-partitions rows by key into `count` shards, each small enough to fit in a task's memory."""

    count: int

    @classmethod
    def for_text(cls, spark: SparkSession, n_bytes: int) -> "Shards":
        """Choose a shard count that bounds shard and task size as the text grows and keeps every core busy."""
        return cls(
            max(
                n_bytes // TEXT_BYTES_PER_SHARD,
                2 * _SHARDS_PER_TASK * spark.sparkContext.defaultParallelism,
            )
        )

    def deal(
        self, df: DataFrame, transform: BatchTransform, schema: str, keys: Sequence[str]
    ) -> DataFrame:
        """Apply `df.mapInArrow(transform, schema)` and bundle the output rows by the shard of their integer `keys`."""

        def transform_and_bundle(batches: Batches) -> Batches:
            for batch in _coalesce_batches(transform(batches)):
                shard_ids = (
                    hash_rows(*(batch[key].to_numpy() for key in keys)) % self.count
                )
                # Downcast so that NumPy can use radix sort, which it applies only to narrow integer types.
                order = np.argsort(
                    shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
                )
                yield bundle_by_shard(batch.take(order), shard_ids[order])

        return df.mapInArrow(transform_and_bundle, bundle_schema(schema))

    def gather(self, bundles: DataFrame) -> DataFrame:
        """Repartition and sort bundles by shard, for a transform that reads them with `unbundle_shards`."""
        n_partitions = max(1, self.count // _SHARDS_PER_TASK)
        return bundles.repartitionById(
            n_partitions, (bundles["shard"] % n_partitions).cast("int")
        ).sortWithinPartitions("shard")
