"""Ward zones: named, possibly overlapping ranges of bed numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import leading_number
from pulseward.operators.frames import expand_range
from pulseward.operators.lookups import join_dimension
from pulseward.rules import OTHER_ZONE

# Each size class holds zones up to 32 times as wide as those of the previous class.
_SIZE_CLASS_BITS = 5
_ZONE_TYPE = "struct<lo: bigint, zone_name: string, hi: bigint>"


def explode_zone_beds(zones: DataFrame) -> DataFrame:
    """Explode each zone's range into one row per `bed_number` from `lo` to `hi`."""
    beds = expand_range(zones, "lo", "hi", "bed_number").drop("lo", "hi")
    return beds.withColumn("bed_number", F.col("bed_number").cast("string"))


def with_zone(df: DataFrame, zones: DataFrame, salt: str = "bed_number") -> DataFrame:
    """Add the `zone_name` whose range contains the leading digits of `bed_number`, defaulting to `Other`.

    Overlapping zones are resolved by lowest start, then by name. Zones are grouped into size classes by width,
    and each class is split into buckets just wide enough that a zone overlaps at most two. This turns the range
    join into one equi-join per non-empty class, regardless of zone width. If the data is skewed by bed, set
    `salt` to a column that varies across a bed's rows.
    """
    width_bits = F.length(F.bin(F.col("hi") - F.col("first")))
    classified_zones = (
        zones.withColumn("first", F.greatest("lo", F.lit(0)))
        .filter("first <= hi")
        .withColumn(
            "bits",
            F.least(
                F.ceil(width_bits / _SIZE_CLASS_BITS) * _SIZE_CLASS_BITS, F.lit(63)
            ),
        )
    )
    labelled = df.withColumns(
        {"_number": leading_number("bed_number"), "_zone": F.lit(None).cast(_ZONE_TYPE)}
    )
    for bits in sorted(classified_zones.agg(F.collect_set("bits")).first()[0]):
        zones_by_bucket = (
            classified_zones.filter(F.col("bits") == bits)
            .withColumn(
                "_bucket",
                F.explode(
                    F.sequence(F.shiftright("first", bits), F.shiftright("hi", bits))
                ),
            )
            .groupBy("_bucket")
            .agg(F.collect_list(F.struct("lo", "zone_name", "hi")).alias("_nearby"))
        )
        bucketed = labelled.withColumn("_bucket", F.shiftright("_number", bits))
        matching_zones = F.filter(
            "_nearby", lambda zone: F.col("_number").between(zone["lo"], zone["hi"])
        )
        labelled = (
            join_dimension(
                bucketed, zones_by_bucket, ["_bucket"], "left", salt=salt, reread=True
            )
            .withColumn("_zone", F.least("_zone", F.array_min(matching_zones)))
            .drop("_nearby")
        )
    return labelled.select(
        *df.columns, F.coalesce("_zone.zone_name", F.lit(OTHER_ZONE)).alias("zone_name")
    )
