"""Test that the CLI exposes every job and forwards its options."""

from datetime import UTC, datetime

import pytest

from pulseward.cli import get_all_jobs, build_parser, main
from tests.support import at, rows_of, write_tables


def test_parses_options_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pulseward.cli.build_session", lambda: spark)
    input_dir = write_tables(
        tmp_path,
        readings=[(1, "a", at(1800), 70), (2, "a", at(7190), 150), (3, "a", at(-1), 0)],
    )
    options = [
        "--as-of",
        "2025-06-05T16:00:00+02:00",
        "--range-label",
        "2h",
        "--no-overlap",
    ]
    main(["bed_alerts", input_dir, *options, "--save", str(tmp_path / "alerts")])
    assert rows_of(spark.read.parquet(str(tmp_path / "alerts"))) == [
        ("a", "Other", 2, 110.0, "elevated")
    ]


def test_as_of_defaults_to_current_time():
    before = datetime.now(UTC)
    options = build_parser().parse_args(
        ["failover_limit_sweep", "tables", "--limits-s", "3", "20"]
    )
    assert before <= options.as_of <= datetime.now(UTC)
    assert options.limits_s == [3, 20]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())
