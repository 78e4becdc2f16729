"""Benchmarks ingest throughput for each store type at increasing batch sizes."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.operators.frames import create_literal_df, union_by_name
from pulseward.operators.routing import Target
from pulseward.sinks.stores import Store, build_native_folders, read_all_targets
from pulseward.streaming.ingest import Ingest

# JIT compilation starts after a fixed number of calls, so the warm-up need not scale with the topic size.
WARM_UP_OFFSETS = 250_000

_TIMINGS_SCHEMA = (
    "n_batches int, target_name string, target_kind string, offered bigint, ingest_s double, "
    "slowest_batch_s double, write_s double"
)


@dataclass
class _TimedStore:
    """Store wrapper that records cumulative write time."""

    store: Store
    seconds: float = 0.0

    def append(self, readings: DataFrame, batch_id: int) -> object:
        start_time = time.perf_counter()
        try:
            return self.store.append(readings, batch_id)
        finally:
            self.seconds += time.perf_counter() - start_time


def _time_batches(
    ingest: Ingest, messages: DataFrame, offsets: range, n_batches: int
) -> Iterator[float]:
    bounds = (
        offsets.start + (offsets.stop - offsets.start) * index // n_batches
        for index in range(n_batches + 1)
    )
    for batch_id, (start, end) in enumerate(pairwise(bounds)):
        start_time = time.perf_counter()
        ingest.handle(
            ingest.prepare(messages.filter(F.col("seq").between(start, end - 1))),
            batch_id,
        )
        yield time.perf_counter() - start_time


def run_throughput_sweep(
    messages: DataFrame,
    targets: Sequence[Target],
    root: str,
    steps: Sequence[int] = (4, 2, 1),
) -> DataFrame:
    """Run a new ingest over the whole topic for each batch count in `steps`. Fewer batches mean a higher load.

    Batch timings cover the full ingest: decoding, offset validation, concurrent store writes, dead letters,
    audit log and counters. One untimed batch warms up the JVM first. Returns one row per step and target,
    with the number of readings `delivered` (counted in the store), the ingest's `rows_per_sec`, and
    `store_rows_per_sec`, which is based on that store's own `write_s`.
    """
    spark = messages.sparkSession
    first_seq, last_seq = (
        seq or 0 for seq in messages.agg(F.min("seq"), F.max("seq")).first()
    )
    offsets = range(first_seq, last_seq + 1)
    target_kinds = {target.target_name: target.target_kind for target in targets}
    warm_up_ingest = Ingest(
        spark,
        f"{root}/warm_up",
        build_native_folders(spark, f"{root}/warm_up/stores", targets),
    )
    next(
        _time_batches(
            warm_up_ingest,
            messages,
            offsets[: WARM_UP_OFFSETS * max(steps)],
            max(steps),
        )
    )

    timings, stored_dfs = [], []
    for n_batches in steps:
        step_dir = f"{root}/in_{n_batches}_batches"
        stores = build_native_folders(spark, f"{step_dir}/stores", targets)
        timed_stores = {name: _TimedStore(store) for name, store in stores.items()}
        ingest = Ingest(spark, step_dir, timed_stores)
        batch_seconds = list(_time_batches(ingest, messages, offsets, n_batches))
        ingest_stats = (
            ingest.counters().received,
            sum(batch_seconds),
            max(batch_seconds),
        )
        timings += [
            (n_batches, name, target_kinds[name], *ingest_stats, store.seconds)
            for name, store in timed_stores.items()
        ]
        stored_dfs.append(
            read_all_targets(spark, stores).withColumn("n_batches", F.lit(n_batches))
        )

    join_keys = ["n_batches", "target_name"]
    delivered_counts = (
        union_by_name(stored_dfs)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("delivered"))
    )
    rate_columns = {
        "rows_per_batch": F.expr("offered / n_batches"),
        "rows_per_sec": F.expr("delivered / ingest_s"),
        "store_rows_per_sec": F.try_divide("delivered", "write_s"),
    }
    metrics = create_literal_df(spark, _TIMINGS_SCHEMA, timings).join(
        delivered_counts, join_keys, "left"
    )
    return metrics.fillna(0, ["delivered"]).withColumns(rate_columns)
