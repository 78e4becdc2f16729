"""Test that table writes are idempotent and tolerate interruption, and that reads prune partitions."""

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulseward.functions.times import DAY, HOUR
from pulseward.plans.stores import jobs
from pulseward.storage import folders, keyed, retention
from pulseward.storage.daily import DailyStore
from pulseward.storage.keyed import DayPartitionedTable, KeyedTable
from pulseward.storage.logs import BatchLog
from pulseward.storage.points import PointStore
from pulseward.storage.summed import SummedTable
from tests.support import at, make_df, make_reading_payload, rows_of, write_tables

SCHEMA = "bed string, ts timestamp, n bigint"
SECONDS_PER_DAY = DAY.total_seconds()


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="lost"):
        log.append(
            spark.range(1, numPartitions=1).select(
                F.raise_error("lost").cast("bigint").alias("id")
            ),
            0,
        )
    assert list(tmp_path.glob("*/*")) == []
    assert [log.append(spark.range(2), 0), log.append(spark.range(5), 0)] == [
        True,
        False,
    ]
    assert rows_of(log.read()) == [(0,), (1,)]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert folders.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/pulseward/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(make_fake_session("yarn", None))


@pytest.mark.parametrize("kind", [KeyedTable, partial(DayPartitionedTable, time="ts")])
def test_keyed_table_preserves_rows_across_replays_and_compaction(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER_CHANGES", 3)
    table = kind(spark, str(tmp_path), SCHEMA, ["bed", "ts"])
    today, yesterday = at(0), at(-SECONDS_PER_DAY)
    batches = [
        [("a", today, 1), ("b", yesterday, 2)],
        [("a", today, 10)],
        [("c", today, 3)],
        [("b", yesterday, 20)],
    ]
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.accumulate(make_df(spark, SCHEMA, batch), version)
    assert rows_of(table.read(), "bed", "n") == [("a", 11), ("b", 22), ("c", 3)]

    table.revise(
        table.read().filter("bed != 'b'"),
        make_df(spark, SCHEMA, [("c", today, 3), ("d", today, None)]),
    )
    assert rows_of(table.read(), "bed", "n") == [("b", 22), ("c", 3), ("d", None)]
    assert table.superseded() == [f"{tmp_path}/changes/from-0000000000"]
    assert not any(
        folder in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


def test_summed_table_ignores_replays_and_aggregates_on_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER_CHANGES", 2)
    table = SummedTable(spark, str(tmp_path), SCHEMA, ["ts", "bed"], "ts")
    batches = [
        [("a", at(0), 1), ("b", at(-SECONDS_PER_DAY), 2)],
        [("a", at(0), 10)],
        [("a", at(0), 100)],
    ]
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.add(make_df(spark, SCHEMA, batch), version)
    assert rows_of(table.read(), "bed", "n") == [("a", 11), ("a", 100), ("b", 2)]
    assert rows_of(table.read([date(2025, 6, 4)]), "bed", "n") == [("b", 2)]
    assert table.superseded() == [f"{tmp_path}/changes/from-0000000000"]


def test_day_partitioned_table_reads_and_compacts_only_relevant_partitions(
    spark, tmp_path
):
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, ["bed", "ts"], "ts")
    table.replace(
        make_df(
            spark,
            SCHEMA,
            [("a", at(-days_ago * SECONDS_PER_DAY), days_ago) for days_ago in range(3)],
        )
    )
    table.revise(
        table.read(since=date(2025, 6, 4)), make_df(spark, SCHEMA, [("a", at(0), 9)])
    )
    assert rows_of(table.read([date(2025, 6, 3)]), "n") == [(2,)]

    table.compact()
    assert rows_of(table.read(), "n") == [(2,), (9,)]
    replaced_partitions = [
        f"{tmp_path}/snapshots/0000000000/day=2025-06-0{day}" for day in (4, 5)
    ]
    assert table.superseded() == [
        f"{tmp_path}/changes/from-0000000001",
        *replaced_partitions,
    ]
    table.replace(make_df(spark, SCHEMA, [("b", at(SECONDS_PER_DAY), 7)]))
    assert rows_of(table.read(), "n") == [(7,)]


def test_read_trailing_prunes_partitions_outside_range(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    store.replace_days(
        make_df(
            spark,
            "readings",
            [
                (days_ago, "501", at(-days_ago * SECONDS_PER_DAY - 1), 80)
                for days_ago in range(5)
            ],
        )
    )
    recent_df = store.read_trailing(25 * HOUR, at(0))
    assert rows_of(recent_df, "seq") == [(0,), (1,)]
    assert {path.split("/")[-2] for path in recent_df.inputFiles()} == {
        "day=2025-06-04",
        "day=2025-06-05",
    }


def test_write_daily_store_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        rows_of(jobs.write_daily_store(spark, odd_dir, out_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run
    store = DailyStore(spark, str(tmp_path / "store"))
    quarantined_df = spark.read.parquet(
        str(max((tmp_path / "set_aside/snapshots").iterdir()))
    )
    assert rows_of(store.read().drop("reading_date").union(quarantined_df)) == rows_of(
        spark.read.parquet(f"{odd_dir}/readings.parquet")
    )
    assert len(store.superseded()) == len(store.days())


def test_retention_recovers_from_interruption_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    store = DailyStore(spark, str(tmp_path / "store"))
    archive = retention.open_reading_archive(spark, str(tmp_path / "old"))
    readings = [
        (1, None, at(-9 * SECONDS_PER_DAY), 70),
        (2, "a", at(-4 * SECONDS_PER_DAY), 71),
        (3, "a", at(0), 72),
        (4, "a", at(0), 73),
        (5, "a", at(0), None),
    ]
    store.replace_days(make_df(spark, "readings", readings))

    def simulate_write_failure(*_args, **_kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store, "replace_days", simulate_write_failure)
        retention.apply_retention(store, archive, at(-5 * SECONDS_PER_DAY))
    assert rows_of(store.read().drop("reading_date")) == readings

    for _ in range(2):
        retention.apply_retention(store, archive, at(-3 * SECONDS_PER_DAY))
        assert rows_of(archive.read()) == readings[:2]
        assert rows_of(store.read().drop("reading_date")) == [readings[3]]
    assert store.days()[date(2025, 6, 5)] == "0000000001-tidy"


def test_merge_keeps_highest_seq_message_regardless_of_arrival_order(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.start_from(
        make_df(
            spark,
            "readings",
            [
                (900, "a", at(0), 60),
                (901, "b", at(0), 61),
                (902, "c", at(-SECONDS_PER_DAY), 62),
            ],
        )
    )
    later_batch = [(5, "a", at(0), 90), (6, "b", at(0), 61)]
    earlier_batch = [(1, "a", at(0), 80), (2, "a", at(-9 * SECONDS_PER_DAY), 81)]
    for batch in (later_batch, earlier_batch, later_batch):
        store.merge(make_df(spark, "readings", batch))
    assert rows_of(store.read(), "heart_rate", "change_kind") == [
        (61, "same"),
        (62, "untouched"),
        (81, "inserted"),
        (90, "updated"),
    ]


@pytest.mark.parametrize("job", [jobs.upsert_reading_store, jobs.hourly_rollup_refresh])
def test_merge_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_run, second_run = (
        rows_of(job(spark, odd_dir, out_dir=str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run


def test_replica_repair_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        jobs.replica_repair(spark, odd_dir, out_dir=str(tmp_path)) for _ in range(2)
    )
    assert not first_df.filter("inserted > 0 AND updated > 0").isEmpty()
    assert second_df.filter("inserted > 0 OR updated > 0").isEmpty()
    assert rows_of(first_df, "replica_name", "bed_number", "rate_sum") == rows_of(
        second_df, "replica_name", "bed_number", "rate_sum"
    )


def test_restore_from_backup_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        jobs.restore_from_backup(spark, odd_dir, out_dir=str(tmp_path))
        for _ in range(2)
    )
    assert rows_of(first_df.drop("change_kind")) == rows_of(
        second_df.drop("change_kind")
    )
    assert rows_of(second_df.select("change_kind").distinct()) == [("kept",)]


def test_rollup_refresh_retains_messages_expired_from_topic(spark, tmp_path):
    for seq, rate in enumerate([150, 60], 1):
        messages = [(seq, 1, "a", make_reading_payload("a", at(seq), rate), at(seq))]
        input_dir = write_tables(
            tmp_path / f"in{seq}",
            readings=[(9, "a", at(0), 80)],
            reading_messages=messages,
        )
        hourly_df = jobs.hourly_rollup_refresh(
            spark, input_dir, out_dir=str(tmp_path / "out")
        )
    assert rows_of(hourly_df) == [("a", at(0), 3, 290, 60, 150, True)]


def test_retention_records_obsolete_folders(spark, tmp_path):
    jobs.store_retention(
        spark,
        write_tables(tmp_path, readings=[(1, "a", at(0), 80)]),
        out_dir=str(tmp_path),
    )
    obsolete_table = KeyedTable(
        spark, f"{tmp_path}/obsolete", "folder string", ["folder"]
    )
    assert rows_of(obsolete_table.read()) == [
        (f"{tmp_path}/store/0000000000-load/day=2025-06-05",)
    ]


def test_stores_timestamps_just_outside_python_datetime_range(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, ["bed", "ts"], "ts")
    epoch_seconds = [-62135600400, 253402300800]
    df = spark.range(1).select(
        F.lit("a").alias("bed"), F.explode(F.lit(epoch_seconds)).alias("n")
    )
    for version in range(2):
        table.accumulate(df.withColumn("ts", F.timestamp_seconds("n")), version)
    table.compact()
    assert rows_of(table.read().select(F.unix_seconds("ts"), "n")) == [
        (ts, 2 * ts) for ts in epoch_seconds
    ]
