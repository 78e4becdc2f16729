"""Read, compare and reconcile points across the replicas of the time-series store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.operators.points import POINT_KEY
from pulseward.rules import REPLICAS

REPLICA_POINT_SCHEMA = "bed_number string, ts timestamp, heart_rate double"


def scan_points(
    dump: DataFrame, measurement: str = "heart_rate", field: str = "heart_rate"
) -> DataFrame:
    """Return one field of one measurement as flat rows. Overwritten points are not deduplicated."""
    filtered = dump.filter(
        (F.col("measurement") == measurement) & (F.col("field_name") == field)
    )
    bed_number = F.try_element_at("tags", F.lit("bed_number")).alias("bed_number")
    return filtered.select(
        "point_id",
        "replica_name",
        bed_number,
        "ts",
        F.col("field_value").alias("heart_rate"),
    )


def _scan_heart_rates(dump: DataFrame) -> DataFrame:
    return scan_points(dump).fillna({"bed_number": ""})


def filter_by_replica(dump: DataFrame, name: str) -> DataFrame:
    """Return the rows of a dump that belong to the named replica."""
    return dump.filter(F.col("replica_name") == name)


def get_current_points(replica_dump: DataFrame) -> DataFrame:
    """Deduplicate one replica's heart-rate points (last write wins). A null bed number becomes an empty string."""
    return (
        _scan_heart_rates(replica_dump)
        .groupBy(*POINT_KEY)
        .agg(F.max_by("heart_rate", "point_id").alias("heart_rate"))
    )


def compute_bed_means(points: DataFrame) -> DataFrame:
    """Compute the point count `n` and unweighted mean `avg_hr` for each bed."""
    return points.groupBy("bed_number").agg(
        F.count("*").alias("n"), F.avg("heart_rate").alias("avg_hr")
    )


def _replica_rate_column(name: str) -> Column:
    return F.col(f"{name}_hr")


def pivot_by_replica(writes: DataFrame, write_order: Column) -> DataFrame:
    """Pivot to one row per point with a `<replica>_hr` column per replica, null where it lacks the point."""
    replica = F.col("replica_name")
    latest_rates = (
        F.max_by("heart_rate", F.when(replica == name, write_order)).alias(f"{name}_hr")
        for name in REPLICAS
    )
    return writes.filter(replica.isin(*REPLICAS)).groupBy(*POINT_KEY).agg(*latest_rates)


def find_divergent_points(dump: DataFrame) -> DataFrame:
    """Return the points that are in `conflict` between replicas or `missing` from some of them."""
    replica_rates = F.array(*map(_replica_rate_column, REPLICAS))
    problem = F.when(
        F.array_min(replica_rates) != F.array_max(replica_rates), "conflict"
    ).when(F.expr(" OR ".join(f"{name}_hr IS NULL" for name in REPLICAS)), "missing")
    pivoted = pivot_by_replica(_scan_heart_rates(dump), F.col("point_id")).withColumn(
        "problem", problem
    )
    return pivoted.filter(F.isnotnull("problem"))


def build_repair_plan(pivoted: DataFrame) -> DataFrame:
    """Return the resolved `heart_rate` and required `change` per replica and point of `pivot_by_replica` output.

    The resolved value comes from the highest-precedence replica that has the point.
    """
    resolved_rate = F.coalesce(*map(_replica_rate_column, REPLICAS))

    def classify_change(name: str) -> Column:
        replica_rate = _replica_rate_column(name)
        change = (
            F.when(replica_rate.isNull(), "inserted")
            .when(replica_rate != resolved_rate, "updated")
            .otherwise("unchanged")
        )
        return F.struct(F.lit(name).alias("replica_name"), change.alias("change"))

    return pivoted.select(
        *POINT_KEY,
        resolved_rate.alias("heart_rate"),
        F.inline(F.array(*map(classify_change, REPLICAS))),
    )


def apply_backup(points: DataFrame, backup: DataFrame) -> DataFrame:
    """Upsert a backup into `points`, marking each row as `inserted`, `replaced` or `kept`."""
    existing = points.select(*POINT_KEY, F.col("heart_rate").alias("own"))
    change = F.when(F.isnull("own"), "inserted").when(
        F.col("own") != F.col("heart_rate"), "replaced"
    )
    return existing.join(backup, list(POINT_KEY), "full").select(
        *POINT_KEY,
        F.coalesce("heart_rate", "own").alias("heart_rate"),
        change.otherwise("kept").alias("change_kind"),
    )
