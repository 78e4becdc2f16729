"""Tests for failed writes, redelivery, dead-letter replay and replica failover. URLs and credentials are fake."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from pulseward.functions import wire
from pulseward.plans import services
from pulseward.plans.ingest import jobs
from pulseward.plans.stores import jobs as store_jobs
from pulseward.schemas import READINGS_SCHEMA
from pulseward.sinks import sql
from pulseward.sinks.remote import StoreFactory, load_settings
from pulseward.sinks.stores import HttpStore, SqlStore, fan_out
from pulseward.sources.tables import read_table, stream_table
from pulseward.storage.backlog import Backlog
from pulseward.storage.keyed import KeyedTable
from pulseward.storage.logs import BatchLog
from pulseward.storage.replicas import split_dump_by_replica
from pulseward.streaming.ingest import RoutedIngest
from tests.support import (
    TARGETS,
    at,
    make_df,
    make_reading_payload,
    rows_of,
    read_part_file_lines,
    write_tables,
)


def make_message(
    seq: int, bed: object, rate: object, offset_s: float = 0, cluster: int = 1
) -> tuple:
    return (
        seq,
        cluster,
        None,
        make_reading_payload(bed, at(offset_s), rate),
        at(offset_s),
    )


def power_cut(*_arguments):
    raise OSError("power cut")


def test_bad_reading_fails_without_affecting_rest_of_batch(spark, tmp_path):
    (table,) = sql.open_tables(
        spark, "one_bad_reading", {"vitals": sql.SENSOR_DATA_LAYOUT}, str(tmp_path)
    ).values()
    http_store = HttpStore(
        wire.format_metric_line(), lambda body: 400 if b"eleven" in body else 204
    )
    readings_df = make_df(
        spark,
        "readings",
        [(n, "eleven long" if n == 7 else "501", at(n), 80) for n in range(100)],
    )
    result = fan_out(readings_df, {"sql": SqlStore(table), "http": http_store}, 0)
    assert rows_of(result.failed, "target_name", "seq", "reason") == [
        ("http", 7, "HTTP 400"),
        ("sql", 7, "bed id too long"),
    ]
    assert table.read().count() == 99


def test_targets_use_own_url_and_credentials_without_logging_secrets(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setenv("MADE_UP_SECRET", "hunter2")
    target_names = {name for _, name, *_ in TARGETS}
    sections = (
        f'[{name}]\naddress = "http://{name}.invalid"\ntoken = "${{MADE_UP_SECRET}}-{name}"'
        for name in target_names
    )
    (tmp_path / "stores.toml").write_text(
        '\ntable = "vitals"\npassword = "$MADE_UP_SECRET"\n'.join([*sections, ""])
    )
    inserts = []

    def make_fake_sender(url, headers):
        token_matches = headers["Authorization"].endswith(
            "hunter2-" + url.split("//")[1].split(".")[0]
        )
        return lambda _body: 204 if token_matches and "standby2" not in url else 401

    class FakeJdbcTable:
        def __init__(self, _spark, name, _layout, url, credentials):
            self.call = (name, url, credentials)

        def append(self, readings_df):
            if "baseline" in self.call[1]:
                raise ConnectionError(f"cannot log in with {self.call}")
            inserts.append((*self.call, rows_of(readings_df, "seq")))

    input_dir = write_tables(
        tmp_path / "in",
        write_targets=TARGETS,
        consumer_clusters=[
            (1, at(0), None, None),
            (2, at(0), "test", "BASELINE"),
            (3, at(0), "live", "baseline"),
        ],
        reading_messages=[
            make_message(cluster, "501", 80, cluster=cluster)
            for cluster in (1, 2, 3, 4)
        ],
    )
    store_factory = StoreFactory(
        load_settings(str(tmp_path / "stores.toml")), make_fake_sender, FakeJdbcTable
    )
    config_dfs = (
        read_table(spark, input_dir, name)
        for name in ("consumer_clusters", "write_targets")
    )
    job = RoutedIngest(spark, str(tmp_path / "out"), store_factory, *config_dfs)
    job.run(stream_table(spark, input_dir, "reading_messages"))
    assert inserts == [
        ("vitals", "http://timescaledb.invalid", {"password": "hunter2"}, [(2,)])
    ]
    assert rows_of(job.backlog.failed.read(), "seq", "target_name", "reason") == [
        (1, "influxdb/influxdb-standby2", "HTTP 401"),
        (2, "baseline/baseline_sql", "ConnectionError"),
    ]
    assert rows_of(job.errors.read(), "cluster_id") == [(3,)]
    assert "hunter2" not in caplog.text + repr(store_factory)


def test_export_sends_credentials_from_environment(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("STORE_LOGIN", "Token made-up")
    monkeypatch.setattr(
        store_jobs,
        "http_sender",
        lambda _url, headers: lambda _body: 204 if headers else 401,
    )
    input_dir = write_tables(tmp_path, readings=[(1, "501", at(0), 80)])
    store_jobs.write_line_protocol(
        spark, input_dir, url="http://store.invalid", login_env="STORE_LOGIN"
    )
    with pytest.raises(ConnectionError, match="not the other 1"):
        store_jobs.write_line_protocol(spark, input_dir, url="http://store.invalid")


def test_totals_are_published_and_stores_are_consistent_after_redelivery(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "pulseward")
    input_dir = write_tables(
        tmp_path / "in",
        write_targets=TARGETS,
        reading_messages=[
            make_message(1, "501", 80, 0),
            make_message(2, "501", 81, 60),
            make_message(3, "501", None, 61),
        ],
        service_probes=[
            (1, 1, "influxdb-standby1", "port", at(60), None, None, None, None)
        ],
    )
    out_dir = str(tmp_path / "out")
    assert rows_of(jobs.ingest_totals_stream(spark, input_dir, out_dir=out_dir)) == [
        (1, at(0), 1, 1, 0),
        (1, at(60), 2, 2, 2),
    ]
    assert (
        read_part_file_lines(tmp_path / "out/metrics")[-1]
        == 'ingest_failed_total{cluster="1"} 2'
    )
    assert rows_of(services.show_ingest_totals(spark, out_dir)) == [(1, 2, 2, 1, 1, 2)]
    stored_df = services.redeliver_backlog(spark, out_dir)
    assert (
        stored_df.count(),
        rows_of(stored_df.filter("redelivered"), "target_name", "seq"),
    ) == (6, [("influxdb-standby1", 2)])
    assert (
        "differed in 1 readings before the redelivery, and differ in 0 now"
        in caplog.text
    )


def test_interrupted_redelivery_is_idempotent_and_unavailable_store_keeps_backlog(
    spark, tmp_path, monkeypatch
):
    backlog, healthy_store, failing_store = Backlog(spark, str(tmp_path)), *(
        BatchLog(spark, f"{tmp_path}/{n}", READINGS_SCHEMA) for n in "ab"
    )
    monkeypatch.setattr(failing_store, "append", power_cut)

    def record_failure(seq: int) -> None:
        failed_df = make_df(spark, "readings", [(seq, "501", at(0), 80)]).withColumn(
            "reason", F.lit("store down")
        )
        backlog.failed.append(
            failed_df.withColumn("target_name", F.explode(F.lit(["up", "down"]))), seq
        )

    record_failure(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", power_cut)
        backlog.redeliver({"up": healthy_store, "down": failing_store})
    record_failure(2)
    for _ in range(2):
        backlog.redeliver({"up": healthy_store, "down": failing_store})
    assert (
        rows_of(healthy_store.read(), "seq")
        == rows_of(backlog.owed_to("down"), "seq")
        == [(1,), (2,)]
    )


def test_replay_repairs_only_integer_rates_encoded_as_strings_or_decimals(
    spark, tmp_path, monkeypatch
):
    def make_raw_message(
        seq: int,
        rate: str,
        bed: str = '"5.0"',
        timestamp: str = '"2025-06-05T12:00:00.0Z"',
    ) -> tuple:
        return (
            seq,
            1,
            None,
            f'{{"bed_number": {bed}, "timestamp": {timestamp}, "heart_rate": {rate}}}'.encode(),
            at(0),
        )

    unrepairable_rates = [
        "8e1",
        "80.0e0",
        "80.01",
        '"80.0"',
        '" 80"',
        '"2147483648"',
        "[80.0]",
        "null",
        "true",
    ]
    rejected = [
        make_raw_message(seq, rate) for seq, rate in enumerate(unrepairable_rates, 10)
    ]
    rejected += [
        make_raw_message(20, "80.0", bed="5.0"),
        make_raw_message(21, '"80"', timestamp="1"),
    ]
    messages = [
        make_raw_message(1, '"70"'),
        make_raw_message(2, "71"),
        make_raw_message(3, "72." + "0" * 50),
        make_raw_message(4, '"-073"', '"b"'),
        make_raw_message(5, "74", '"b"'),
    ]
    input_dir = write_tables(
        tmp_path / "in", reading_messages=[*messages, messages[2], *rejected]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(KeyedTable, "revise", power_cut)
        jobs.replay_dead_letters(spark, input_dir, out_dir=str(tmp_path))
    for _ in range(2):
        assert rows_of(services.replay_rejects(spark, str(tmp_path))) == [
            (1, "superseded", "5.0", at(0), 70, 72),
            (3, "stored", "5.0", at(0), 72, 72),
            (4, "superseded", "b", at(0), -73, 74),
            *((seq, "rejected", None, None, None, None) for seq, *_ in rejected),
        ]


def test_serve_bed_uses_first_readable_replica_or_returns_error(spark, tmp_path):
    bed = "5' OR '1'='1"
    ages_by_replica = {"master": [5], "standby1": [3601, 3600, 60, 0]}
    series = ("heart_rate", {"bed_number": bed}, "heart_rate")
    dump_rows = [
        (age, name, *series, 80.5, at(-age))
        for name in ages_by_replica
        for age in ages_by_replica[name]
    ]
    split_dump_by_replica(make_df(spark, "store_points", dump_rows), str(tmp_path))
    (tmp_path / "master/part-99999.parquet").write_text("made up to be damaged")

    def get_response(**options) -> tuple:
        ((status, served_by, body),) = rows_of(
            services.serve_bed(spark, str(tmp_path), as_of=at(0), **options)
        )
        return status, served_by, json.loads(body)

    points = [{"timestamp": at(-age).isoformat(), "value": 80.5} for age in (3600, 60)]
    expected_body = {"bed_number": bed, "real_time": points[1:], "historical": points}
    assert get_response(bed=bed, range_label="9h") == (200, "standby1", expected_body)
    assert get_response(bed="5")[2] == {
        "bed_number": "5",
        "real_time": [],
        "historical": [],
    }
    assert [
        get_response()[0],
        get_response(bed="")[0],
        get_response(bed=bed, replicas=["master", "missing"])[0],
    ] == [400, 400, 500]
