"""Joins that measure the smaller side before broadcasting it, since it may grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pulseward.storage.folders import materialize

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
NUM_SALT_BUCKETS = 16


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Estimate the rows' size in a hash table: their length as strings, plus a slot and a pointer per value."""
    return F.expr(
        f"coalesce(sum(octet_length(string(struct(*))) + {16 * len(rows.columns)}), 0) AS bytes"
    )


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(rows.observe(observation, _estimate_size_bytes(rows))),
        observation.get["bytes"],
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join without hot keys, and add a broadcast hint if it is small enough."""
    materialized, size_bytes = _materialize_with_size(rows)
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str,
    reread: bool = False,
) -> DataFrame:
    """Join potentially skewed facts to a dimension that may grow with the data.

    The dimension is broadcast if it is small enough. Otherwise the join is salted: facts are hashed into
    buckets by the `salt` column, and the dimension is replicated to every bucket. Adaptive query execution
    splits any partition that is still too large.

    By default the dimension is materialized once and measured during the write. Set `reread` if it comes
    directly from a table or cache, where scanning it again is cheaper than copying it.
    """
    if reread:
        (size_bytes,) = dimension.agg(_estimate_size_bytes(dimension)).first()
    else:
        dimension, size_bytes = _materialize_with_size(dimension)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(dimension), list(keys), how)
    salted = facts.withColumn(
        "_lane", F.pmod(F.xxhash64(salt), NUM_SALT_BUCKETS).cast("int")
    )
    replicated = dimension.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might otherwise broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")
