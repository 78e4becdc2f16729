"""Reprocesses the dead letters of a point ingest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.operators.frames import union_by_name
from pulseward.operators.messages import decode_with_repaired_rates, is_valid
from pulseward.operators.points import POINT_KEY
from pulseward.schemas import READINGS_SCHEMA
from pulseward.storage.folders import materialize
from pulseward.storage.keyed import KeyedTable
from pulseward.streaming.readings import PointIngest


def replay(ingest: PointIngest) -> DataFrame:
    """Merge dead letters that are valid after rate repair into the store. Do not call while the ingest is running.

    A message is removed from the dead-letter table only after it is stored, and the merge is idempotent, so
    the replay can be interrupted or rerun. Returns every dead letter to date with its `outcome` (`rejected`,
    `stored`, or `superseded` by a later message) and `store_hr`, the rate now stored for its bed and timestamp.
    """
    recovered_table = KeyedTable(
        ingest.spark, f"{ingest.root}/recovered", READINGS_SCHEMA, ["seq"]
    )
    bad_rate_messages = ingest.dead_letters.read().filter(
        F.col("reject_reason") == "bad_rate"
    )
    decoded = materialize(decode_with_repaired_rates(bad_rate_messages))
    ingest.points.merge(decoded.filter(is_valid()))
    recovered_table.upsert(decoded.filter(is_valid()))
    ingest.dead_letters.revise(bad_rate_messages, decoded.filter(~is_valid()))

    readings = recovered_table.read()
    stored_points = ingest.points.table.read_near(readings).withColumnRenamed(
        "heart_rate", "store_hr"
    )
    outcome = F.when(F.col("seq") == F.col("message_seq"), "stored").otherwise(
        "superseded"
    )
    merged = readings.join(stored_points, list(POINT_KEY)).select(
        "seq", outcome.alias("outcome"), *POINT_KEY, "heart_rate", "store_hr"
    )
    return union_by_name(
        [
            merged,
            ingest.dead_letters.read().select(
                "seq", F.lit("rejected").alias("outcome")
            ),
        ]
    )
