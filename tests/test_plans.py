"""Tests that physical plans scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from pulseward.cli import get_all_jobs
from pulseward.operators import lookups, ordered
from pulseward.plans.sql import load_job_statements
from tests.comparison import assert_same_rows, run_sql
from tests.support import get_physical_plan, started_together

JOBS = get_all_jobs()
SQL_STATEMENTS = load_job_statements()

# Jobs whose main computation is in the plan of the DataFrame they return.
DECLARATIVE_JOBS = """
    bed_alerts alerts_all_ranges zone_alert_rollup assign_zone readings_for_beds alert_summary bed_history
    chart_series chart_downsample alert_backtest alert_episodes reading_gaps smoothed_heart_rate ingest_lag
    route_targets ingest_counters replica_divergence heartbeat_outages joint_outages match_recoveries
    failover_timeline failover_missed_readings dual_active_periods cluster_availability service_downtime
    top_processes clean_resource_samples benchmark_scorecard sent_versus_written
""".split()


@pytest.fixture(scope="module")
def large(spark):
    """Yield a session that simulates large inputs: broadcast joins disabled and much finer key slices."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set(ordered.SLICE_FACTOR_KEY, 777)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MAX_ROWS_PER_SLICE", 16)
        patch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
        yield session


@pytest.fixture(scope="module")
def executed(request, large, odd_dir):
    def run_job(job: str) -> SimpleNamespace:
        result_df = JOBS[job](large, odd_dir)
        return SimpleNamespace(
            rows=result_df.toArrow(), plan=get_physical_plan(result_df)
        )

    with started_together(request, run_job, "job") as get_result:
        yield get_result


@pytest.mark.parametrize("job", DECLARATIVE_JOBS)
def test_plan_has_no_cartesian_product_broadcast_single_partition_or_python_udf(
    executed, job
):
    assert not re.findall(
        "CartesianProduct|Broadcast|SinglePartition|Python|InArrow", executed(job).plan
    )


@pytest.mark.parametrize(
    "job", [job for job in DECLARATIVE_JOBS if job in SQL_STATEMENTS]
)
def test_salted_joins_and_finer_slices_preserve_results(executed, odd_dir, job):
    assert_same_rows(executed(job).rows, run_sql(SQL_STATEMENTS[job], odd_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("bed_alerts", "readings"),
        ("alert_summary", "readings"),
        ("chart_series", "readings"),
        ("ingest_lag", "reading_messages"),
        ("ingest_counters", "reading_messages"),
        ("heartbeat_outages", "heartbeat_messages"),
        ("match_recoveries", "heartbeat_messages"),
        ("failover_timeline", "heartbeat_messages"),
        ("dual_active_periods", "heartbeat_messages"),
        ("failover_missed_readings", "heartbeat_messages"),
        ("failover_missed_readings", "reading_messages"),
    ],
)
def test_large_table_is_scanned_once(executed, job, table):
    assert executed(job).plan.count(f"/{table}.parquet") == 1


@pytest.mark.parametrize("job", ["joint_outages"])
def test_lock_lookup_reads_materialized_outages_instead_of_heartbeats(executed, job):
    assert "/heartbeat_messages.parquet" not in executed(job).plan


def test_payloads_are_parsed_once_despite_downstream_filters(large, odd_dir):
    assert (
        get_physical_plan(
            JOBS["decode_heartbeats"](large, odd_dir).filter("consumer_id = 'master'")
        ).count("from_json")
        == 1
    )


def test_bed_and_time_range_filters_are_pushed_down(large, odd_dir):
    chart_df = JOBS["chart_series"](large, odd_dir, bed="503", range_label="6h")
    (pushed_filters,) = set(
        re.findall(r"PushedFilters: \[(.*?)\]", get_physical_plan(chart_df))
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(bed_number,503)",
            "GreaterThanOrEqual(ts,",
            "LessThan(ts,",
        )
    )


def test_message_count_prunes_payload_column(large, odd_dir):
    read_schemas = re.findall(
        r"reading_messages.parquet.*ReadSchema: (\S+)",
        get_physical_plan(JOBS["dual_active_periods"](large, odd_dir)),
    )
    assert set(read_schemas) == {
        "struct<seq:bigint,cluster_id:bigint,received_at:timestamp>"
    }
