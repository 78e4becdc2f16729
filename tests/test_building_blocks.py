"""Test sliced operators against plain Python references on skewed keys. Results must not depend on slicing."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseward.functions.times import DAY, SECOND, floor_time
from pulseward.operators import lookups, ordered
from pulseward.operators.frames import collect_settings, expand_range
from pulseward.operators.lookups import join_dimension
from pulseward.operators.ordered import (
    as_of_join,
    sum_over_ranges,
    with_preceding_aggregates,
)
from pulseward.operators.stretches import (
    first_measure,
    max_measure,
    sessions,
    sessionize,
    total,
)
from pulseward.operators.trailing import with_bounded_window_columns, with_trailing_sums
from tests.support import at, make_df, get_physical_plan, rows_of

SCHEMA = "key string, ts timestamp, id bigint, value int"
WIDTHS = [SECOND, 17 * SECOND, DAY]


def events(seed: int, count: int = 300) -> list[tuple]:
    rng = Random(seed)
    return sorted(
        (rng.choice("hhhhhab"), at(rng.randint(-300, 300)), row_id, rng.randint(0, 2))
        for row_id in range(count)
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("width", [*WIDTHS, None])
def test_preceding_aggregates_cover_only_earlier_rows(spark, width, descending):
    rows = sorted(events(1), reverse=descending)
    expected = []
    for index, (key, _, row_id, _) in enumerate(rows):
        preceding = [row[3] for row in rows[:index] if row[0] == key]
        expected.append(
            (
                row_id,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
    result = with_preceding_aggregates(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["ts", "id"],
        slice_by=floor_time("ts", width) if width else None,
        descending=descending,
        so_far=(F.sum, "value"),
        peak=(F.max, "value"),
    )
    assert rows_of(result, "id", "so_far", "peak") == sorted(expected)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("width", WIDTHS)
def test_as_of_join_matches_nearest_event(spark, width, forward, strict):
    left_rows = [*events(2), ("without events", at(0), -1, 0)]
    right_rows = events(3, 200)

    def find_nearest_id(key, ts):
        candidates = [
            row
            for row in right_rows
            if row[0] == key and (row[1] >= ts if forward else row[1] <= ts)
        ]
        matching_ids = [row[2] for row in candidates if not strict or row[1] != ts]
        return matching_ids[0 if forward else -1] if matching_ids else None

    joined = as_of_join(
        make_df(spark, SCHEMA, left_rows),
        make_df(spark, SCHEMA, right_rows).select(
            "key", "ts", "id", F.col("id").alias("found")
        ),
        ["key"],
        "ts",
        tie_break="id",
        forward=forward,
        strict=strict,
        slice_width=width,
    )
    assert rows_of(joined, "id", "found") == sorted(
        (row_id, find_nearest_id(key, ts)) for key, ts, row_id, _ in left_rows
    )


@pytest.mark.parametrize("width", WIDTHS)
def test_range_sums_include_start_and_exclude_end(spark, width):
    event_rows = events(4)
    range_rows = [
        (key, ts, ts - 100 * SECOND, ts - value * SECOND, row_id)
        for key, ts, row_id, value in events(5, 80)
    ]
    result = sum_over_ranges(
        make_df(
            spark,
            "key string, until timestamp, long timestamp, short timestamp, id bigint",
            range_rows,
        ),
        make_df(spark, SCHEMA, event_rows),
        ["key"],
        ["long", "short"],
        "until",
        slice_width=width,
        amount=F.col("value"),
    )
    expected = [
        (
            row_id,
            sum(
                row[3]
                for start in starts
                for row in event_rows
                if row[0] == key and start <= row[1] < until
            ),
        )
        for key, until, *starts, row_id in range_rows
    ]
    assert rows_of(result, "id", "amount") == sorted(expected)


def test_slice_size_is_bounded_when_rows_fall_within_one_second(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_SLICE", 16)
    df = make_df(
        spark,
        SCHEMA,
        [("hab"[row_id % 3], at(row_id / 1000), row_id, 0) for row_id in range(300)],
    )
    assert max(
        rows_of(
            ordered.with_row_slices(df, ["key"], ["ts"]).groupBy("_slice").count(),
            "count",
        )
    ) == (16,)

    def build_columns(window):
        slice_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lag_id = F.lag("id", 2).over(window)
        lead_id = F.lead("id", 2).over(window)
        return {"back": lag_id, "ahead": lead_id, "n": F.count("*").over(slice_window)}

    result = with_bounded_window_columns(df, ["key"], "ts", 2, build_columns)
    expected = [
        (n, n - 6 if n >= 6 else None, n + 6 if n < 294 else None) for n in range(300)
    ]
    assert rows_of(result, "id", "back", "ahead") == expected
    assert max(rows_of(result, "n")) == (20,)


@pytest.mark.parametrize("width", [17 * SECOND, None, 21 * SECOND, 100 * SECOND])
def test_trailing_sums_exclude_start_and_include_end(spark, monkeypatch, width):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_SLICE", 16)
    rows, spans = events(6), [20 * SECOND, 3 * SECOND]
    result = with_trailing_sums(
        make_df(spark, SCHEMA, rows),
        ["key"],
        "ts",
        spans,
        {"amount": F.col("value")},
        width,
    )
    expected = [
        (
            row_id,
            sum(
                row[3]
                for span in spans
                for row in rows
                if row[0] == key and ts - span < row[1] <= ts
            ),
        )
        for key, ts, row_id, _ in rows
    ]
    assert rows_of(result, "id", "amount") == sorted(expected)


def reference_state_intervals(
    rows: list[tuple], get_state, max_gap: timedelta
) -> list[tuple]:
    intervals = []
    for key, group in groupby(rows, lambda row: row[0]):
        runs = []
        for row in group:
            if (
                not runs
                or get_state(row) != get_state(runs[-1][-1])
                or row[1] - runs[-1][-1][1] > max_gap
            ):
                runs.append([])
            runs[-1].append(row)
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            intervals.append(
                (
                    key,
                    run[0][1],
                    run[-1][1],
                    next_run and next_run[0][1],
                    len(run),
                    max(row[3] for row in run),
                    run[0][2],
                )
            )
    return intervals


@pytest.mark.parametrize("max_gap", [4 * SECOND, None])
@pytest.mark.parametrize("width", WIDTHS)
def test_sessionize_merges_intervals_across_slices(spark, width, max_gap):
    rows = events(7)
    result = sessionize(
        make_df(spark, SCHEMA, rows),
        ["key"],
        state=F.when(F.col("value") > 0, "busy"),
        max_gap=max_gap,
        tie_break="id",
        slice_width=width,
        n=total(F.lit(1)),
        peak=max_measure("value"),
        first_id=first_measure("id"),
    )
    expected = reference_state_intervals(rows, lambda row: row[3] > 0, max_gap or DAY)
    assert set(
        rows_of(
            result, "key", "first_ts", "last_ts", "next_ts", "n", "peak", "first_id"
        )
    ) == set(expected)


@pytest.mark.parametrize("max_gap", [SECOND, 5 * SECOND])
def test_gap_equal_to_max_gap_does_not_end_session(spark, max_gap):
    rows = events(8)
    result = sessions(make_df(spark, SCHEMA, rows), ["key"], max_gap, n=total(F.lit(1)))
    assert rows_of(result) == [
        interval[:5]
        for interval in reference_state_intervals(rows, lambda _: True, max_gap)
    ]


def test_expand_range_spans_blocks_and_reaches_max_bigint(spark):
    max_bigint = 2**63 - 1
    ranges = make_df(
        spark,
        "lo bigint, hi bigint",
        [(-2, 9000), (5, 4), (max_bigint - 1, max_bigint)],
    )
    assert [n for (n,) in rows_of(expand_range(ranges, "lo", "hi", "n"), "n")] == [
        *range(-2, 9001),
        max_bigint - 1,
        max_bigint,
    ]


def test_collect_settings_rejects_table_over_row_limit(spark):
    assert len(collect_settings(spark.range(3), at_most=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_settings(spark.range(4), at_most=3)


@pytest.mark.parametrize(
    ("how", "reread"), [("inner", False), ("left", True), ("left_semi", False)]
)
def test_join_dimension_matches_plain_join_when_broadcast_or_salted(
    spark, monkeypatch, how, reread
):
    facts = make_df(
        spark, SCHEMA, [*events(9), (None, at(0), -1, 0), ("h", at(0), None, 0)]
    )
    dimension = make_df(
        spark,
        "key string, label string",
        [("h", "x" * 500), ("h", "twice"), ("a", None), (None, "")],
    )
    for limit, strategy in [(1000, "BroadcastHashJoin"), (500, "SortMergeJoin")]:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
        joined = join_dimension(
            facts, dimension, ["key"], how, salt="id", reread=reread
        )
        assert strategy in get_physical_plan(joined)
        assert rows_of(joined) == rows_of(facts.join(dimension, "key", how))


def test_aqe_splits_partitions_that_remain_skewed_after_salting(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 400)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts = session.range(600_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 997)")
    )
    joined = join_dimension(
        facts, facts.groupBy("key").agg(F.min("id").alias("first")), ["key"], salt="id"
    )
    result = joined.groupBy("key").agg(F.sum(F.expr("id - first")))
    assert len(result.collect()) == 997
    assert "skew=true" in get_physical_plan(result)
