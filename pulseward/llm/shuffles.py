"""Helpers for large shuffles: small Arrow batches, early shuffle file cleanup and hot key salting."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.session import default_settings
from pulseward.storage.folders import materialize

HOT_KEYS = 1000
NUM_SALT_BUCKETS = 64

# By default Spark keeps shuffle files until garbage collection, so they would accumulate on disk across steps.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each batch is copied several times on its way to Python, all off-heap, on top of the heap used by the shuffle.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batch size, unless the session already configures it."""
    return default_settings(spark, _SMALL_BATCH_CONF)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write a large intermediate result to shared storage and read it back, releasing its shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
        return materialize(rows)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str
) -> DataFrame:
    """Join `rows` to `groups`, salting hot keys to avoid skew.

    `groups` must have one row per key, with the key's row count in `count`. Rows of the `HOT_KEYS` largest
    groups are hashed into salt buckets by the `salt` column, and only those groups are replicated to every
    bucket. No other key can account for more than 0.1% of the rows.
    """
    hot_groups = materialize(groups.orderBy(F.desc("count"), *keys).limit(HOT_KEYS))
    bucket_counts = F.broadcast(
        hot_groups.select(*keys, F.lit(NUM_SALT_BUCKETS).alias("lane"))
    )
    salt_bucket = F.pmod(F.xxhash64(salt), F.coalesce("lane", F.lit(1))).cast("int")
    salted = rows.join(bucket_counts, list(keys), "left").withColumn(
        "lane", salt_bucket
    )
    replicas = hot_groups.withColumn(
        "lane", F.explode(F.sequence(F.lit(1), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(
        groups.withColumn("lane", F.lit(0)).unionByName(replicas), [*keys, "lane"], how
    ).drop("lane")
