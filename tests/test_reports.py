"""End-to-end tests from text files on disk to CSV reports. All logs, including the corrupt ones, are synthetic."""

import csv
from pathlib import Path

import pytest

from pulseward.operators.messages import extract_valid_readings
from pulseward.operators.run_logs import LogFamily
from pulseward.plans.ingest import jobs as ingest
from pulseward.plans.runs import jobs
from pulseward.sinks.line_tree import write_line_tree
from pulseward.sources.run_folders import scan_run_files
from pulseward.sources.tables import read_table
from pulseward.sources.text_files import read_lines
from pulseward.sources.topics import FolderTopic
from tests.support import at, make_df, make_line_rows, rows_of, read_part_file_lines


@pytest.fixture
def files(tmp_path):
    def write_files(contents: dict[str, str]) -> str:
        for name, text in contents.items():
            path = tmp_path / "in put" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return str(tmp_path / "in put")

    return write_files


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def make_resource_log_csv(*cpu_values: object) -> str:
    return "Timestamp,CPU%,Memory_MB\r\n" + "".join(
        f"{at(5 * n).isoformat()},{value},20\r\n" for n, value in enumerate(cpu_values)
    )


def writes(*offsets_s: float) -> str:
    return "".join(f"{at(offset_s).isoformat()}, 613, 117\n" for offset_s in offsets_s)


def test_global_resource_report_is_sorted_by_db_and_numeric_rate(spark, files, out):
    logs = {
        "b/global_resource_log_1000mpm_baseline.csv": make_resource_log_csv(
            1, "nan", 3
        ),
        "a/global_resource_log_10mpm_influxdb_20250410T220922.csv": make_resource_log_csv(
            "ERROR"
        ),
        "c/global_resource_log_200mpm_baseline.csv": make_resource_log_csv(0.5),
        "c/global_resource_log_200mpm_baseline.csv.bak": make_resource_log_csv(9),
    }
    jobs.global_resource_report(spark, "", logs=files(logs), out_dir=str(out))
    lines = read_part_file_lines(out / "global_summary.csv")
    assert lines[0] == "DB,Rate,Avg_CPU%,Max_CPU%,Avg_Mem_MB,Max_Mem_MB"
    assert [line for line in lines if line != lines[0]] == [
        "baseline,200,0.5,0.5,20.0,20.0",
        "baseline,1000,2.0,3.0,20.0,20.0",
        "influxdb,10,,,,",
    ]


def test_producer_report_separates_startup_sample_and_flags_low_message_counts(
    spark, files, out
):
    logs = {
        "per_message_resource_log_1mpm_a.csv": make_resource_log_csv("ERROR", 90, 1, 3),
        "per_message_resource_log_10mpm_enough.csv": make_resource_log_csv(*[1] * 45),
        "per_message_resource_log_10mpm_few.csv": make_resource_log_csv(*[1] * 44),
        "per_message_resource_log_11mpm_float.csv": make_resource_log_csv(*[1] * 55),
        "per_message_resource_log_10mpm_short.csv": make_resource_log_csv(1),
    }
    report_df = jobs.producer_resource_report(
        spark, "", logs=files(logs), out_dir=str(out)
    )
    assert rows_of(
        report_df,
        "db",
        "first_cpu",
        "avg_cpu",
        "max_cpu",
        "logged",
        "expected",
        "gap",
        "is_low",
    ) == [
        ("a", 90.0, 2.0, 3.0, 3, 5, 2, True),
        ("enough", 1.0, 1.0, 1.0, 45, 50, 5, False),
        ("few", 1.0, 1.0, 1.0, 44, 50, 6, True),
        ("float", 1.0, 1.0, 1.0, 55, 54, -1, False),
    ]
    assert read_part_file_lines(out / "per_message_summary.csv")[0] == (
        "DB,Rate,First_CPU%,First_Mem_MB,Avg_CPU%,Max_CPU%,Avg_Mem_MB,Max_Mem_MB,Messages_Logged,Expected_Messages,Gap"
    )
    assert rows_of(spark.read.parquet(str(out / "skipped"))) == [
        ("per_message_resource_log_10mpm_short.csv", 1)
    ]
    assert rows_of(spark.read.parquet(str(out / "low_runs")), "db") == [
        ("a",),
        ("few",),
    ]


def test_throughput_report_divides_write_count_by_duration(spark, files, out):
    logs = {
        "write_times_10mpm_a.log": writes(3, 0, 1),
        "write_times_10mpm_b.log": writes(7, 7),
        "write_times_10mpm_c.log": writes(*range(49), 293.047098),
        "write_times_10mpm_d.log": writes(1) + "no write\n",
    }
    jobs.write_throughput_report(spark, "", logs=files(logs), out_dir=str(out))
    header, *rows = csv.reader(read_part_file_lines(out / "write_summary.csv"))
    assert header == [
        "DB",
        "Rate",
        "Messages_Written",
        "Duration_s",
        "Writes_per_sec",
        "Avg_Latency_ms",
    ]
    assert [[float(cell) for cell in row[2:]] for row in rows if row != header] == [
        [3, 3, 1, 1500],
        [2, 0, 0, 0],
        pytest.approx([50, 293.047098, 0.170621, 5980.553], rel=1e-5),
    ]
    assert rows_of(spark.read.parquet(str(out / "skipped"))) == [
        ("write_times_10mpm_d.log", 1)
    ]


def test_host_report_keeps_snapshot_with_invalid_values(spark, files, out):
    snapshot = "Platform: Lumen, 11\nMemory: 8 GB\nMemory: 16.00 GB\nMemory Used: 7.11 GB\nBattery: N/A\nPlugged in: True\n"
    logs_dir = files(
        {"system_conditions_10mpm_a.txt": snapshot, "notes.txt": "Memory: 1 GB\n"}
    )
    jobs.host_conditions_report(spark, "", logs=logs_dir, out_dir=str(out))
    assert read_part_file_lines(out / "system_info_summary.csv") == [
        "DB,Rate,Timestamp,Platform,CPU_Cores,CPU_Usage_%,Memory_GB,Memory_Used_GB,Memory_Usage_%,Battery_%,Plugged_In",
        'a,10,,"Lumen, 11",,,16.0,7.11,,,True',
    ]
    assert rows_of(spark.read.parquet(str(out / "skipped"))) == [("notes.txt",)]


def test_normalized_container_stats_are_readable_by_global_resource_report(
    spark, files, out
):
    stats = "0.004%,1.5GiB / 8GiB\n3%,512KiB / 8GiB\n--,19.8MiB / 8GiB\n0%,0B / 0B\n"
    logs_dir = files({"s/container_stats_10mpm_a_20250605T120000.log": stats})
    jobs.normalize_container_stats(spark, "", logs=logs_dir, out_dir=str(out))
    assert read_part_file_lines(out / "resource_logs") == [
        "Timestamp,CPU%,Memory_MB",
        "2025-06-05T12:00:00Z,0.004,1536.00",
        "2025-06-05T12:00:05Z,3,0.50",
        "2025-06-05T12:00:10Z,,19.80",
        "2025-06-05T12:00:15Z,ERROR,ERROR",
    ]
    report_df = jobs.global_resource_report(spark, "", logs=str(out / "resource_logs"))
    assert rows_of(report_df, "db", "n_samples", "avg_cpu") == [("a", 2, 1.502)]
    assert rows_of(report_df, "file_path") == [
        ("s/global_resource_log_10mpm_a_20250605T120000.csv",)
    ]


def test_line_tree_round_trip_preserves_line_numbers_across_file_splits(
    spark, odd_dir, out
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines_df = read_table(session, odd_dir, "run_log_lines")
    write_line_tree(lines_df, str(out))
    assert rows_of(read_lines(session, str(out))) == rows_of(lines_df)
    with pytest.raises(FileExistsError):
        write_line_tree(lines_df, str(out))


def test_line_tree_prevents_path_traversal(spark, out):
    lines_df = make_df(
        spark,
        "run_log_lines",
        [(path, 1, "x") for path in ("../escape.log", "./s//a+b%.log", "/_SUCCESS")],
    )
    write_line_tree(lines_df, str(out / "tree"))
    assert list(out.iterdir()) == [out / "tree"]
    assert rows_of(read_lines(spark, str(out / "tree"))) == rows_of(lines_df)


def test_jvm_calls_for_write_and_scan_do_not_scale_with_file_count(
    spark, out, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command: str, *args, **kwargs) -> str:
        call_counts[-1] += command.startswith("c\n")
        return original_send(command, *args, **kwargs)

    for n_files in (3, 300):
        call_counts.append(0)
        monkeypatch.setattr(client, "send_command", count_and_send)
        rows = [
            (f"s{i}/write_times_10mpm_a.log", 1, writes(1).strip())
            for i in range(n_files)
        ]
        write_line_tree(
            make_df(spark, "run_log_lines", rows), root := str(out / str(n_files))
        )
        assert rows_of(scan_run_files(spark, root), "file_path", "n_records") == sorted(
            row[:2] for row in rows
        )
    assert call_counts[1] < call_counts[0] + 100


@pytest.mark.parametrize("is_mounted", [True, False])
def test_safe_paths_are_written_as_directories_on_any_file_system(
    spark, out, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr("pulseward.sinks.line_tree.mounted_path", lambda *_: None)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    paths = ["s/a.log", "s/a.log/é b%.log", "../up: é.log"]
    texts = ["one\r", "", "drei ü"]
    lines_df = make_df(
        session, "run_log_lines", make_line_rows(dict.fromkeys(paths, texts))[::-1]
    )
    write_line_tree(lines_df, str(out), own_paths=True)
    assert {entry.name for entry in out.iterdir() if entry.is_dir()} == {
        "s",
        "file_path=..%2Fup%3A é.log",
    }
    assert read_part_file_lines(out / paths[1]) == texts
    assert rows_of(read_lines(session, str(out))) == rows_of(lines_df)


def test_scan_reads_hidden_directories_but_skips_staging_directories(spark, files):
    folders = [
        ".bak",
        "_old",
        "s",
        "s/_a[1]/b/.c",
        "_temporary",
        f"_draft-{'0' * 32}/_old",
    ]
    root = files({f"{folder}/write_times_10mpm_a.log": writes(1) for folder in folders})
    assert rows_of(scan_run_files(spark, root), "file_path", "n_records") == [
        (f"{folder}/write_times_10mpm_a.log", 1)
        for folder in (".bak", "_old", "s/_a[1]/b/.c", "s")
    ]


def test_scan_accepts_custom_prefixes_and_skips_corrupt_files(spark, files):
    root = files(
        {
            "sender_log_10mpm_a.csv": make_resource_log_csv(1, "ERROR") + "\r\n",
            "sender_log_10mpm_b.csv/part-00000.gz": "this is not gzip",
            "write_times_10mpm_a.log": writes(1),
        }
    )
    run_files_df = scan_run_files(
        spark, root, [LogFamily("per_message", "sender_log", ".csv")]
    )
    assert rows_of(run_files_df) == [
        ("sender_log_10mpm_a.csv", "per_message", "a", 10, 3, 1)
    ]


def test_extracted_rates_can_be_published_as_rate_sheet(spark, files, out):
    dumps_dir = files(
        {
            "dump.csv": '"Bed 601";"HR";"90"\n"Bed 602";"HR";"---"\n"HR";"70"\n"HR";"071";"Bed 007"\n'
        }
    )
    ingest.extract_device_exports(
        spark, "", dumps=dumps_dir, out_dir=str(out / "sheets")
    )
    assert read_part_file_lines(out / "sheets/rates.csv") == [
        "Bed Number,Heart Rate",
        "601,90",
        "007,71",
    ]
    ingest.publish_rate_sheets(
        spark,
        "",
        sheets=str(out / "sheets"),
        out_dir=str(out),
        start=at(60),
        per_minute=120,
    )
    published_df = extract_valid_readings(
        FolderTopic(str(out / "topic")).read(spark), "msg_key"
    )
    assert rows_of(published_df, "ts", "msg_key", "heart_rate") == [
        (at(60), "601", 90),
        (at(60.5), "007", 71),
    ]


def test_sheets_with_wrong_header_or_no_records_are_reported(spark, files, out):
    sheets_dir = files(
        {
            "a.csv": "Bed;Pulse\n1,80\n",
            "b.csv": 'Bed Number,Heart Rate\n"1,80\n',
            "_c %/d.csv": "",
        }
    )
    assert ingest.publish_rate_sheets(
        spark, "", sheets=sheets_dir, out_dir=str(out)
    ).isEmpty()
    assert rows_of(spark.read.parquet(str(out / "errors"))) == [
        ("_c %/d.csv", "no record"),
        ("a.csv", "wrong header"),
        ("b.csv", "no record"),
    ]
    assert rows_of(spark.read.parquet(str(out / "bad_lines"))) == [
        ("b.csv", 2, '"1,80')
    ]


def test_throughput_report_parses_every_line_of_both_audit_logs(spark, data_dir, out):
    lines_df = ingest.write_audit_log(spark, data_dir, out_dir=str(out), rate=40)
    n_messages = lines_df.filter("log_form = 'message'").count()
    report_df = jobs.write_throughput_report(spark, "", logs=str(out))
    assert rows_of(report_df, "written", "rate") == [
        (n_messages, 40),
        (3 * n_messages, 40),
    ]
