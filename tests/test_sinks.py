"""Tests for exports, backups, SQL tables and replica failover. Corrupt files and URLs are synthetic."""

import json
import logging
import urllib.error
import urllib.request

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from pulseward.functions import wire
from pulseward.functions.times import MILLISECOND, floor_time
from pulseward.operators.messages import encode_messages, extract_valid_readings
from pulseward.operators.points import get_latest_points
from pulseward.plans.ingest import jobs as ingest
from pulseward.plans.stores import jobs
from pulseward.sinks import http, sql
from pulseward.sinks.stores import HttpStore, SqlStore, fan_out
from pulseward.sources.fallback import AllReplicasFailed, query_with_failover
from pulseward.sources.topics import FolderTopic, KafkaTopic, open_topic
from pulseward.storage.backups import read_backup, write_backup
from tests.support import at, make_df, rows_of, read_part_file_lines, write_tables

READINGS = [
    (1, "501", at(0), 80),
    (2, "", at(1), 81),
    (3, None, at(2), 82),
    (4, "eleven long", at(3.0015), 83),
]
POINTS_SCHEMA = "bed_number string, ts timestamp, heart_rate double"


@pytest.mark.parametrize("job", [jobs.write_line_protocol, jobs.write_metric_lines])
def test_export_writes_returned_lines_and_logs_skipped_rows(
    spark, tmp_path, caplog, job
):
    caplog.set_level(logging.INFO, "pulseward")
    lines_df = job(
        spark,
        write_tables(tmp_path / "in", readings=READINGS),
        out_dir=str(tmp_path / "out"),
    )
    assert sorted(read_part_file_lines(tmp_path / "out/lines")) == [
        line for (line,) in rows_of(lines_df, "line_text")
    ]
    assert "skipped for nulls: 1" in caplog.text


def test_published_readings_round_trip_and_republishing_appends(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", readings=READINGS)
    topic = str(tmp_path / "topic")
    for _ in range(2):
        ingest.publish_readings(spark, input_dir, topic=topic)
    decoded_rows = rows_of(
        extract_valid_readings(FolderTopic(topic).read(spark)).drop("seq")
    )
    assert decoded_rows == sorted(
        [("501", at(0), 80), ("", at(1), 81), ("eleven long", at(3.001), 83)] * 2
    )


def test_publish_reads_back_only_its_own_messages_from_topic(spark, tmp_path):
    readings = [(-7, '","heart_rate":1}', at(0), -1), (9, "501", at(0.0015), 80)]
    input_dir = write_tables(tmp_path / "in", readings=readings)
    topic = str(tmp_path / "topic")
    for published_df in [
        ingest.publish_readings(spark, input_dir, topic=topic) for _ in range(2)
    ]:
        assert all(topic in path for path in published_df.inputFiles())
        assert rows_of(published_df, "seq", "time_text", "heart_rate") == [
            (-7, "2025-06-05T12:00:00.000+00:00", -1),
            (9, "2025-06-05T12:00:00.001+00:00", 80),
        ]
    assert ingest.publish_readings(
        spark, write_tables(tmp_path / "empty"), topic=topic
    ).isEmpty()


def test_corrections_supersede_originals_after_topic_round_trip(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        ingest.publish_readings(spark, odd_dir, topic=str(tmp_path))
    source_df = spark.read.parquet(f"{odd_dir}/readings.parquet").withColumn(
        "ts", floor_time("ts", MILLISECOND)
    )
    ingested_df = extract_valid_readings(FolderTopic(str(tmp_path)).read(spark))
    assert rows_of(get_latest_points(ingested_df)) == rows_of(
        get_latest_points(source_df)
    )


def test_kafka_publish_writes_keyed_records_with_corrections_after_originals(
    spark, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    readings_df = make_df(
        spark, "readings", [(seq, "501", at(seq % 2), seq) for seq in (3, 1, 2)]
    )
    KafkaTopic("broker.invalid:9092", "heart_rate").publish(
        encode_messages(readings_df), order="seq"
    )
    ((records_df, options),) = calls
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "heart_rate",
    }
    assert [
        (key, json.loads(value)["heart_rate"]) for key, value in records_df.collect()
    ] == [("501", n) for n in (1, 2, 3)]


def test_fan_out_stores_successful_writes_and_records_failed_writes(
    spark, odd_dir, tmp_path
):
    outcomes_df = ingest.fan_out_outcomes(spark, odd_dir, out_dir=str(tmp_path))
    failed_df = spark.read.parquet(f"{tmp_path}/failed_writes/*/*")
    for name, n_ok, n_failed in rows_of(
        outcomes_df.groupBy("target_name").sum("ok_rows", "failed_rows")
    ):
        stored_seqs = set(
            rows_of(spark.read.parquet(f"{tmp_path}/stores/target-{name}/*/*"), "seq")
        )
        failed_seqs = set(
            rows_of(failed_df.filter(failed_df.target_name == name), "seq")
        )
        assert (len(stored_seqs), len(failed_seqs), stored_seqs & failed_seqs) == (
            n_ok,
            n_failed,
            set(),
        )


def test_kafka_subscription_limits_offsets_per_trigger(spark, monkeypatch):
    load_options = {}
    records_df = spark.sql(
        "SELECT 0 AS partition, 0L AS offset, X'' AS key, X'' AS value, now() AS timestamp"
    )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _reader, **options: load_options.update(options) or records_df,
    )
    messages_df = open_topic(
        "kafka://broker.invalid:9092/heartbeat?cluster_id=7&max_batch_messages=500"
    ).subscribe(spark)
    assert (
        load_options["maxOffsetsPerTrigger"],
        rows_of(messages_df, "cluster_id"),
    ) == (500, [(7,)])


def test_open_topic_parses_kafka_urls_and_paths():
    assert open_topic("kafka://a:9092,b:9092/heart_rate") == KafkaTopic(
        "a:9092,b:9092", "heart_rate"
    )
    assert open_topic("kafka://a:9092/heartbeat?cluster_id=7") == KafkaTopic(
        "a:9092", "heartbeat", cluster_id=7
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://a:9092")


def test_only_http_200_and_204_count_as_sent(spark):
    def reply_with_first_line(body: bytes) -> int:
        if body.startswith(b"timeout"):
            raise TimeoutError
        return int(body.split(b"\n")[0])

    statuses = ["200", "x", "204", "x", "202", "x", "500", "x", "timeout"]
    lines_df = make_df(
        spark, "line string", [(status,) for status in statuses]
    ).coalesce(1)
    assert http.send_lines(
        lines_df, reply_with_first_line, lines_per_request=2
    ) == http.DeliveryCounts(sent=4, failed=5)


def test_http_sender_posts_and_returns_error_status(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (
            request.get_method(),
            request.data,
            request.get_header("X-tenant"),
            timeout,
        ) == ("POST", b"a\n", "icu", 3)
        raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        http.http_sender(
            "http://store.invalid/write", {"X-Tenant": "icu"}, timeout_s=3
        )(b"a\n")
        == 429
    )


def test_failing_store_does_not_block_writes_to_other_stores(spark, tmp_path):
    (table,) = sql.open_tables(
        spark, "fan_out_test", {"vitals": sql.SENSOR_DATA_LAYOUT}, str(tmp_path)
    ).values()
    stores = {
        "metrics": HttpStore(wire.format_metric_line(), lambda _body: 503),
        "sql": SqlStore(table),
    }
    readings_df = make_df(spark, "readings", READINGS[:2])
    assert (
        rows_of(fan_out(readings_df, stores, 0).failed, "target_name", "reason")
        == [("metrics", "HTTP 503")] * 2
    )
    assert rows_of(table.read()) == rows_of(readings_df.drop("seq"))


def test_sql_tables_use_declared_schemas_and_are_append_only(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", readings=READINGS)
    out_dir = tmp_path / "it's out"
    for _ in range(2):
        stored_df = jobs.append_sql_tables(
            spark,
            input_dir,
            out_dir=str(out_dir),
            database="append_test",
            rate_table="rates",
        )
    assert rows_of(stored_df.groupBy("table_name").count()) == [
        ("rates", 6),
        ("sensor_data", 6),
    ]
    assert [
        row[:2] for row in spark.sql("DESCRIBE append_test.sensor_data").collect()
    ] == [
        ("time", "timestamp"),
        ("bed_number", "varchar(10)"),
        ("heart_rate", "int"),
    ]
    assert spark.table("append_test.rates").columns == [
        "bed_number",
        "timestamp",
        "heart_rate",
    ]
    assert rows_of(spark.read.parquet(str(out_dir / "set_aside"))) == [READINGS[3]] * 2


def test_jdbc_append_uses_table_schema(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args: calls.append((writer._df.columns, *args)),
    )
    url = "jdbc:postgresql://store.invalid/icu"
    sql.open_tables(spark, url, {"vitals": sql.SENSOR_DATA_LAYOUT}, "")[
        "vitals"
    ].append(make_df(spark, "readings", READINGS))
    ((*call_args, properties),) = calls
    assert call_args == [["time", "bed_number", "heart_rate"], url, "vitals", "append"]
    assert "`bed_number` VARCHAR(10)" in properties["createTableColumnTypes"]


def test_backup_round_trip_preserves_special_characters_and_values(spark, tmp_path):
    characters = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "ä", "\0"]
    beds = sorted(
        {a + b + c for a in characters for b in characters for c in characters}
    )
    points_df = make_df(
        spark, POINTS_SCHEMA, [(bed, at(i / 64), i / 3) for i, bed in enumerate(beds)]
    )
    assert write_backup(points_df, str(tmp_path / "backup")) == len(beds)
    assert rows_of(
        read_backup(spark, str(tmp_path / "backup")), *points_df.columns
    ) == rows_of(points_df)


def test_backup_has_timestamped_name_and_writes_whole_rates_as_integers(
    spark, tmp_path
):
    dump_rows = [
        (i, "master", "heart_rate", None, "heart_rate", 80.0, at(-age))
        for i, age in enumerate([1, 86401])
    ]
    jobs.export_readings_backup(
        spark,
        write_tables(tmp_path, store_points=dump_rows),
        out_dir=str(tmp_path),
        days=1,
    )
    assert read_part_file_lines(tmp_path / "heart_rate_export_20250605T120000.csv") == [
        "timestamp,bed_number,heart_rate",
        "2025-06-05T11:59:59+00:00,,80",
    ]


@pytest.mark.parametrize(
    "text",
    [
        "timestamp,heart_rate,bed_number\n2025-06-05T11:59:59+00:00,80,501\n",
        "timestamp,bed_number,heart_rate\n2025-06-05T11:59:59+00:00,501\n",
        "timestamp,bed_number,heart_rate\nyesterday,501,80\n",
    ],
)
def test_read_backup_rejects_wrong_header_or_malformed_row(spark, tmp_path, text):
    (tmp_path / "backup.csv").write_text(text)
    with pytest.raises(Exception, match="backup.csv"):
        read_backup(spark, str(tmp_path / "backup.csv")).collect()


def test_read_backup_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "backup.csv").write_bytes(
        b"timestamp,bed_number,heart_rate\r\n2025-06-05T12:00:00+00:00,501,80\r\n"
    )
    assert rows_of(
        read_backup(spark, str(tmp_path / "backup.csv")),
        "bed_number",
        "ts",
        "heart_rate",
    ) == [("501", at(0), 80.0)]


def test_failover_uses_first_readable_replica_even_if_empty(spark, tmp_path):
    paths = {
        name: str(tmp_path / name) for name in ("missing", "damaged", "empty", "full")
    }
    for name, count in [("damaged", 3), ("empty", 0), ("full", 3)]:
        spark.range(count).write.parquet(paths[name])
    (tmp_path / "damaged/part-99999.parquet").write_text("torn write")

    result = query_with_failover(spark, paths, "id bigint", lambda df: df)
    assert (result.served_by, list(result.failures), result.rows.count()) == (
        "empty",
        ["missing", "damaged"],
        0,
    )
    with pytest.raises(AllReplicasFailed, match="missing, damaged"):
        query_with_failover(
            spark,
            {name: paths[name] for name in result.failures},
            "id bigint",
            lambda df: df,
        )
