"""Storage and repair of the time-series replicas, with one table per replica."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.operators import replicas
from pulseward.operators.frames import union_by_name
from pulseward.operators.points import POINT_KEY
from pulseward.rules import REPLICAS
from pulseward.storage.folders import materialize
from pulseward.storage.keyed import KeyedTable


def split_dump_by_replica(dump: DataFrame, root: str) -> dict[str, str]:
    """Write each replica's rows from `dump`, unchanged, to its own folder. Returns the folders by replica name."""
    folders = {name: f"{root}/{name}" for name in REPLICAS}
    write_tasks = (
        partial(replicas.filter_by_replica(dump, name).write.parquet, path)
        for name, path in folders.items()
    )
    run_concurrently(dump.sparkSession, *write_tasks)
    return folders


class ReplicaSet:
    """The heart-rate points of the three replicas, stored in one table per replica."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.tables = {
            name: KeyedTable(
                spark, f"{root}/{name}", replicas.REPLICA_POINT_SCHEMA, POINT_KEY
            )
            for name in REPLICAS
        }

    def start_from(self, dump: DataFrame) -> None:
        """Initialize each table with its replica's points from `dump`, skipping tables already initialized."""
        load_tasks = (
            partial(
                table.replace,
                replicas.get_current_points(replicas.filter_by_replica(dump, name)),
            )
            for name, table in self.tables.items()
            if table.is_new()
        )
        run_concurrently(self.spark, *load_tasks)

    def read(self) -> DataFrame:
        """Return the union of all replicas' points, with a `replica_name` column added."""
        return union_by_name(
            table.read().withColumn("replica_name", F.lit(name))
            for name, table in self.tables.items()
        )

    def repair(self) -> DataFrame:
        """Upsert only the missing and mismatched points into each replica.

        Returns `inserted`, `updated` and `unchanged` counts and the post-repair `rate_sum` per replica and bed.
        """
        plan = replicas.build_repair_plan(
            replicas.pivot_by_replica(self.read(), write_order=F.lit(0))
        )
        repairs = materialize(plan.filter(F.col("change") != "unchanged"))
        upsert_tasks = (
            partial(table.upsert, replicas.filter_by_replica(repairs, name))
            for name, table in self.tables.items()
        )
        run_concurrently(self.spark, *upsert_tasks)

        change = F.col("change")
        return (
            union_by_name([self.read(), repairs.drop("heart_rate")])
            .groupBy("replica_name", "bed_number")
            .agg(
                F.count_if(change == "inserted").alias("inserted"),
                F.count_if(change == "updated").alias("updated"),
                (F.count("heart_rate") - F.count(change)).alias("unchanged"),
                F.sum("heart_rate").alias("rate_sum"),
            )
        )
