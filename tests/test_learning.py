"""Test sketch estimates against exact results and model accuracy on held-out data."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseward.models.next_hour import roc_auc
from pulseward.plans.learning import jobs
from pulseward.plans.sql import load_job_statements
from tests.comparison import run_sql
from tests.support import at, rows_of, read_series_by_bed, write_tables

parametrize_data_dirs = pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])


def run_reference_sql(job: str, input_dir: str) -> list[dict]:
    return run_sql(load_job_statements()[job], input_dir).to_pylist()


def load_readings(input_dir: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/readings.parquet").to_pylist()


def is_approx_quantile(
    estimate: int, values: list[int], quantile: float, tolerance: float
) -> bool:
    n_below = sum(value < estimate for value in values)
    n_at_or_below = sum(value <= estimate for value in values)
    return (
        n_at_or_below > n_below
        and n_below / len(values) <= quantile + tolerance
        and n_at_or_below / len(values) >= quantile - tolerance
    )


@parametrize_data_dirs
def test_rate_percentiles(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    rates = defaultdict(list)
    zone_by_seq = {
        row["seq"]: row["zone_name"]
        for row in run_reference_sql("assign_zone", input_dir)
    }
    for row in load_readings(input_dir):
        if None not in row.values():
            rates[zone_by_seq[row["seq"]], row["ts"].date()].append(row["heart_rate"])
    for zone, day, n, *estimates in rows_of(
        jobs.approx_rate_percentiles(spark, input_dir)
    ):
        values = rates.pop((zone, day))
        assert n == len(values)
        assert all(
            is_approx_quantile(value, values, quantile, 0.01)
            for value, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True)
        )
    assert not rates


@parametrize_data_dirs
def test_write_gap_percentiles(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    gaps = defaultdict(list)
    run_by_path = {
        row["file_path"]: (row["db"], row["rate"])
        for row in run_reference_sql("run_catalog", input_dir)
    }
    for row in run_reference_sql("write_gaps", input_dir):
        if row["gap_ms"] is not None:
            gaps[run_by_path[row["file_path"]]].append(round(row["gap_ms"] * 1000))
    for db, rate, n, max_gap, *estimates in rows_of(
        jobs.approx_write_gap_percentiles(spark, input_dir)
    ):
        values = gaps.pop((db, rate))
        assert (n, max_gap) == (len(values), max(values))
        assert all(
            is_approx_quantile(value, values, quantile, 0.005)
            for value, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True)
        )
    assert not gaps


@parametrize_data_dirs
def test_active_beds(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    beds = defaultdict(list)
    for row in load_readings(input_dir):
        if None not in row.values():
            beds[row["ts"].date()].append(row["bed_number"])
    rows = rows_of(jobs.approx_active_beds(spark, input_dir))
    assert [row[:2] for row in rows] == sorted(
        (day, len(ids)) for day, ids in beds.items()
    )
    for day, _, beds_day, beds_30d in rows:
        assert beds_day == pytest.approx(len(set(beds[day])), rel=0.02)
        assert beds_30d == pytest.approx(
            len(
                {
                    bed
                    for other_day in beds
                    if 0 <= (day - other_day).days < 30
                    for bed in beds[other_day]
                }
            ),
            rel=0.02,
        )


def test_active_bed_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, tmp_path
):
    beds = [str(bed) for bed in range(20_000)]
    unique_dir, duplicated_dir = (
        write_tables(
            tmp_path / str(len(ids)),
            readings=[(seq, bed, at(0), 80) for seq, bed in enumerate(ids)],
        )
        for ids in (beds, beds[::-1] * 2)
    )
    (estimates,) = rows_of(
        jobs.approx_active_beds(spark, unique_dir), "beds_day", "beds_30d"
    )
    assert estimates == pytest.approx((20_000, 20_000), rel=0.02)
    assert rows_of(
        jobs.approx_active_beds(spark, duplicated_dir), "beds_day", "beds_30d"
    ) == [estimates]


def test_finds_busiest_beds_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter(
        {
            "flood": 30_000,
            "": 2_000,
            "just under one in a hundred": 990,
            **{str(bed): 1 for bed in range(67_010)},
        }
    )
    beds = list(counts.elements())
    Random(1).shuffle(beds)
    input_dir = write_tables(
        tmp_path, readings=[(seq, bed, at(0), None) for seq, bed in enumerate(beds)]
    )
    actual = rows_of(
        jobs.approx_busiest_beds(spark, input_dir), "bed_number", "day_rows", "est_rows"
    )
    assert actual == [
        ("", 100_000, pytest.approx(2_000, abs=200)),
        ("flood", 100_000, pytest.approx(30_000, abs=200)),
    ]


@parametrize_data_dirs
def test_clipped_baselines_match_reference_sigma_clipping(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    expected = []
    for bed, series in sorted(read_series_by_bed(input_dir).items()):
        inliers, iterations = [rate for _, rate in series], 0
        while True:
            mean = Fraction(sum(inliers), len(inliers))
            variance = (
                Fraction(sum(rate * rate for rate in inliers), len(inliers)) - mean**2
            )
            outliers = {
                rate for rate in set(inliers) if (rate - mean) ** 2 > 9 * variance
            }
            if not outliers:
                break
            inliers, iterations = [
                rate for rate in inliers if rate not in outliers
            ], iterations + 1
        expected.append(
            (
                bed,
                len(series),
                len(inliers),
                pytest.approx(float(mean)),
                pytest.approx(math.sqrt(variance)),
                iterations,
            )
        )
    assert rows_of(jobs.bed_baseline_clipped(spark, input_dir)) == expected


def test_rate_at_exactly_three_sigma_is_not_clipped(spark, tmp_path):
    rates = {"at three": [71] * 9 + [78], "beyond": [71] * 10 + [78]}
    rows = [
        (bed, at(second), rate)
        for bed in rates
        for second, rate in enumerate(rates[bed])
    ]
    clipped = jobs.bed_baseline_clipped(
        spark,
        write_tables(tmp_path, readings=[(seq, *row) for seq, row in enumerate(rows)]),
    )
    assert rows_of(clipped, "bed_number", "n_kept", "rounds") == [
        ("at three", 10, 0),
        ("beyond", 10, 1),
    ]


def assert_valid_clusters(rows: list[tuple]) -> None:
    members, centroids = defaultdict(list), {}
    for _, mean, sd, cluster_id, *centroid in rows:
        members[cluster_id].append((mean, sd))
        assert centroids.setdefault(cluster_id, centroid) == centroid
    n_clusters = min(3, len({row[1:3] for row in rows}))
    assert sorted(centroids, key=centroids.get) == list(range(1, n_clusters + 1))
    for cluster_id, profiles in members.items():
        assert centroids[cluster_id] == pytest.approx(np.mean(profiles, axis=0))
        for profile in profiles:
            assert (
                math.dist(profile, centroids[cluster_id])
                <= min(math.dist(profile, other) for other in centroids.values()) + 0.1
            )


@parametrize_data_dirs
def test_each_bed_is_assigned_to_nearest_centroid(request, spark, folder):
    input_dir = request.getfixturevalue(folder)
    rows = rows_of(jobs.bed_profile_clusters(spark, input_dir))
    rates = {
        bed: [rate for _, rate in series]
        for bed, series in sorted(read_series_by_bed(input_dir).items())
    }
    assert [row[:3] for row in rows] == [
        (bed, pytest.approx(fmean(rates[bed])), pytest.approx(pstdev(rates[bed])))
        for bed in rates
    ]
    assert_valid_clusters(rows)


@pytest.mark.parametrize("levels", [[80] * 4, [80] * 9 + [90], [80] * 40 + [81, 82]])
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, levels):
    rng = Random(2)
    rows = [
        (str(bed), at(rng.random()), level + offset)
        for bed, level in enumerate(levels)
        for offset in rng.sample(range(7), 7)
    ]
    assignments = rows_of(
        jobs.bed_profile_clusters(
            spark,
            write_tables(
                tmp_path, readings=[(seq, *row) for seq, row in enumerate(rows)]
            ),
        )
    )
    assert_valid_clusters(assignments)
    assert len({row[3] for row in assignments}) == len(set(levels))


def generate_drifting_readings(
    rng: Random, n_beds: int, hours: int, step_s: int
) -> list[list]:
    """Generate synthetic readings that drift around a per-bed baseline, up to the snapshot time."""
    rows = []
    for bed in range(n_beds):
        baseline = rng.uniform(75, 110)
        drift = 0.0
        noise_sd = rng.uniform(1, 5)
        for second in range(-hours * 3600, 0, step_s):
            drift = drift * math.exp(-step_s / 9000) + rng.gauss(
                0, math.sqrt(step_s / 45)
            )
            rows.append(
                [
                    len(rows),
                    str(bed),
                    at(second),
                    round(baseline + drift + rng.gauss(0, noise_sd)),
                ]
            )
    return rows


@pytest.fixture(scope="module")
def wards(tmp_path_factory) -> dict[str, str]:
    """Write two datasets that differ only in the last hour, where the second sets every heart rate to 190."""
    rows = generate_drifting_readings(Random(3), n_beds=120, hours=30, step_s=300)
    rows[30][3], rows[90][3] = 2**31 - 1, -(2**31)
    altered = [[*row[:3], 190 if row[2] >= at(-3600) else row[3]] for row in rows]
    return {
        name: write_tables(tmp_path_factory.mktemp(name), readings=readings)
        for name, readings in [("true", rows), ("altered", altered)]
    }


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, wards):
    original, altered = (
        np.array(
            [row[2:] for row in rows_of(jobs.heart_rate_forecast(spark, input_dir))]
        )
        for input_dir in wards.values()
    )
    previous, actual, predicted = original.T
    assert len(original) == 120 * 12
    assert np.abs(predicted - actual).mean() < 0.9 * np.abs(previous - actual).mean()
    assert altered[:, 2] == pytest.approx(predicted)


def test_risk_model_ranks_upcoming_alerts_higher_without_data_leakage(spark, wards):
    scored, altered = (
        jobs.alert_risk_model(spark, input_dir) for input_dir in wards.values()
    )
    *_, alerted, risk = map(np.array, zip(*rows_of(scored), strict=True))
    auc = (risk[alerted][:, None] > risk[~alerted]).mean()
    assert alerted.sum() >= 50
    assert auc > 0.85
    assert roc_auc(scored) == pytest.approx(auc, abs=0.005)
    assert [row[-1] for row in rows_of(altered)] == pytest.approx(risk, abs=1e-3)


def test_models_fall_back_to_constants_without_training_data(spark, tmp_path):
    readings = [
        (1, "a", at(-4 * 3600), 70),
        (2, "a", at(-7200), 90),
        (3, "a", at(-3600), 0),
        (4, "a", at(-3600), 110),
    ]
    input_dir = write_tables(tmp_path, readings=readings)
    assert rows_of(jobs.heart_rate_forecast(spark, input_dir)) == [
        ("a", at(-3600), 90.0, 110.0, 90.0)
    ]
    assert rows_of(jobs.alert_risk_model(spark, input_dir)) == [
        ("a", at(-3600), 90.0, True, 0.0)
    ]


def test_detector_flags_injected_artifacts_but_not_level_shifts(spark, tmp_path):
    rng = Random(4)
    rows = generate_drifting_readings(rng, n_beds=12, hours=7, step_s=15)
    shifted_indices = {
        index
        for start in range(100, len(rows) - 40, 500)
        for index in range(start, start + 40)
    }
    for index in shifted_indices:
        rows[index][3] += 45
    true_rates = {(bed, ts): rate for _, bed, ts, rate in rows}
    for row in rng.sample(rows, 200):
        row[3] = rng.choice([0, 255, row[3] + 40, row[3] // 2])

    actual = rows_of(
        jobs.detect_sensor_artifacts(spark, write_tables(tmp_path, readings=rows))
    )
    confusion_matrix = Counter(
        (rate != true_rates[bed, ts], flagged)
        for bed, ts, rate, _, _, flagged, _ in actual
    )
    assert len(actual) == len(rows)
    assert confusion_matrix[True, True] >= 190
    assert confusion_matrix[False, True] <= 10
    assert (
        fmean(
            abs(clean_rate - true_rates[bed, ts])
            for bed, ts, *_, flagged, clean_rate in actual
            if flagged
        )
        < 6
    )


def test_removing_artifacts_reveals_false_and_masked_alerts(spark, tmp_path):
    rates = {
        "raised": [98] * 9 + [300] + [98] * 10,
        "hidden": [103] * 9 + [0] + [103] * 10,
        "true": [130] * 20,
    }
    rows = [
        (bed, at(60 * minute - 1800), rate)
        for bed in rates
        for minute, rate in enumerate(rates[bed])
    ]
    alerts = jobs.artifact_free_alerts(
        spark,
        write_tables(tmp_path, readings=[(seq, *row) for seq, row in enumerate(rows)]),
    )
    assert rows_of(
        alerts,
        "bed_number",
        "n_artifacts",
        "level",
        "clean_n",
        "clean_avg",
        "clean_level",
    ) == [
        ("hidden", 1, "normal", 19, 103.0, "elevated"),
        ("raised", 1, "elevated", 19, 98.0, "normal"),
        ("true", 0, "critical", 20, 130.0, "critical"),
    ]


def test_alert_artifact_counts_match_detector_on_full_dataset(spark, data_dir):
    artifacts = jobs.detect_sensor_artifacts(spark, data_dir).filter("is_artifact")
    expected = Counter(
        bed
        for bed, ts in rows_of(artifacts, "bed_number", "ts")
        if at(-86400) <= ts < at(0)
    )
    alerts = jobs.artifact_free_alerts(spark, data_dir, range_label="24h").filter(
        "n_artifacts > 0"
    )
    assert dict(rows_of(alerts, "bed_number", "n_artifacts")) == expected


@pytest.mark.parametrize("n_cases", [1, 5])
def test_forecast_trains_on_few_examples(spark, tmp_path, n_cases):
    rising_readings = [
        (hour, "501", at(3600 * hour), 60 + 5 * hour) for hour in range(n_cases + 2)
    ]
    forecasts = jobs.heart_rate_forecast(
        spark,
        write_tables(tmp_path, readings=rising_readings),
        learn_before=rising_readings[-1][2],
    )
    assert rows_of(forecasts, "predicted_hr") == [
        (pytest.approx(rising_readings[-1][3]),)
    ]


def test_detector_accuracy_uses_latest_conclusive_review_of_deduplicated_readings(
    spark, tmp_path
):
    readings = [
        (seq, "501", at(5 * min(seq, 5)), rate)
        for seq, rate in enumerate([80, 300, 80, 0, 80, 300, 80])
    ]
    labels = [
        (1, "genuine"),
        (1, "fault"),
        (1, "unsure"),
        (3, "genuine"),
        (2, "fault"),
        (5, "fault"),
        (99, "fault"),
    ]
    reviews = [(review_id, *label) for review_id, label in enumerate(labels)]
    accuracy = jobs.fault_detector_accuracy(
        spark, write_tables(tmp_path, readings=readings, reading_reviews=reviews)
    )
    assert rows_of(accuracy) == [
        ("impossible", 2, 1, 0, 1, 0.5, 1.0),
        ("normal", 1, 0, 1, 0, None, 0.0),
    ]
