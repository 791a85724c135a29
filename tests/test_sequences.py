"""Tests for ordered operations on hot keys: results match a sequential loop, and each hot key is split across tasks."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from siteloom.operators import slices
from siteloom.operators.joins import as_of_join
from siteloom.operators.locks import accept_under_lock
from siteloom.operators.sequences import (
    Sequences,
    next_value,
    running_max,
    latest,
    place,
    remaining_sum,
    total,
    next_non_null,
)
from siteloom.session import HOT_KEY_ROWS, PARTITION_ROWS, SLICE_ROWS, changed_settings
from tests.support.spark import get_physical_plan
from tests.support.tables import assert_same_rows


@pytest.fixture(params=[1, 5, 60, 100_000], ids="slices of {}".format)
def slice_size(request, spark):
    with changed_settings(
        spark, dict.fromkeys([HOT_KEY_ROWS, SLICE_ROWS], str(request.param))
    ):
        yield request.param


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), lambda row: row[0])]


def test_running_aggregates_match_sequential_reference(spark, slice_size):
    rng = Random(1)
    values = [None] * 40 + [-3, 1, 8]
    rows = [
        (rng.choice("aaab" + chr(100 + i % 20)), i // 7, i, rng.choice(values))
        for i in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, at int, id int, value int")
    value_col = F.col("value")

    sequences = Sequences.of(df, ["key"], ["at", "id"])
    result = sequences.running(
        place=place(),
        so_far=total(value_col),
        to_come=remaining_sum(value_col),
        top=running_max(value_col),
        last=latest(value_col),
    ).running(
        before=latest(value_col, inclusive=False),
        after=next_non_null(value_col),
        next_id=next_value(F.col("id")),
    )

    expected = []
    for group in group_by_key(rows):
        for i, row in enumerate(group):
            windows = (group[:i], group[: i + 1], group[i + 1 :])
            preceding, cumulative, following = (
                [r[3] for r in window if r[3] is not None] for window in windows
            )
            neighbours = (
                [None, *cumulative][-1],
                [None, *preceding][-1],
                [*following, None][0],
            )
            next_id = group[i + 1][2] if i + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    i,
                    sum(cumulative),
                    sum(following),
                    max(cumulative, default=None),
                    *neighbours,
                    next_id,
                )
            )
    assert (sequences.hot is not None) == (slice_size < len(rows))
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("share_of_closes", [0.0, 0.5, 0.95])
def test_lock_matches_sequential_reference_without_idle_gaps(
    spark, slice_size, share_of_closes
):
    rng, lock_duration = Random(2), 25
    timestamps = accumulate(rng.choice([0, 1, 1, 2, 3]) for _ in range(4000))
    rows = [
        (rng.choice("aab"), ts, i, rng.random() < share_of_closes, i % 11 > 0)
        for i, ts in enumerate(timestamps)
    ]
    df = spark.createDataFrame(
        rows, "key string, at bigint, id int, closes boolean, competes boolean"
    )
    request_ts = F.when(F.col("competes"), F.col("at"))

    result = accept_under_lock(
        Sequences.of(df, ["key"], ["at", "id"]),
        request_ts,
        request_ts + lock_duration,
        F.col("closes"),
    )

    expected = []
    for group in group_by_key(rows):
        locked_until, is_open = 0, False
        for _, ts, row_id, is_close, requests_lock in group:
            if requests_lock and ts >= locked_until and (is_open or not is_close):
                locked_until = ts + lock_duration
                is_open = not is_close
                expected.append((row_id, locked_until))
    assert_same_rows(
        result.rows.where("accepted").select("id", "locked_until"), expected
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(90_000).select(key.alias("key"), F.lit(0).alias("at"), "id")
    with changed_settings(spark, {HOT_KEY_ROWS: "10000", SLICE_ROWS: "2000"}):
        sequences = Sequences.of(df, ["key"], ["at", "id"])
    max_slice_rows = (
        sequences.sliced_rows.groupBy(*sequences.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 4000
    assert sequences.hot.count() == 30_000


def test_slice_size_grows_to_limit_slice_count(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 10)
    df = spark.range(50_000).select(F.lit(1).alias("key"), "id")
    with changed_settings(spark, {HOT_KEY_ROWS: "100", SLICE_ROWS: "100"}):
        numbered = Sequences.of(df, ["key"], ["id"]).running(place=place())
    assert 5 <= numbered.hot.select(slices.SLICE_COLUMN).distinct().count() <= 15
    assert numbered.rows.where("place = id").count() == 50_000


def test_deduplicates_log_skewed_by_one_repeated_row(spark):
    row_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    log_df = spark.range(9000).select((row_id % 100).alias("key"), row_id.alias("id"))
    with changed_settings(spark, {HOT_KEY_ROWS: "1000", SLICE_ROWS: "200"}):
        sequences = Sequences.of_log(log_df, ["key"], ["id"])
    assert sequences.hot.count() == 61
    assert_same_rows(sequences.rows, log_df.distinct().collect())


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_rows):
    log_df = spark.range(n_rows).select(F.floor(F.col("id") / 5).alias("key"), "id")
    with changed_settings(
        spark, {HOT_KEY_ROWS: "1000", SLICE_ROWS: "200", PARTITION_ROWS: "1000"}
    ):
        raw, deduplicated = (
            factory(log_df, ["key"], ["id"])
            for factory in (Sequences.of, Sequences.of_log)
        )
    with_totals = deduplicated.running(place=place()).running(
        so_far=total(F.col("place"))
    )
    with_locks = accept_under_lock(with_totals, F.col("id"), F.col("id") + 2)
    for result in (
        raw.running(place=place()),
        with_totals,
        with_locks,
        with_locks.materialized().running(again=place()),
    ):
        assert result.rows.rdd.glom().map(len).max() < 1500
    assert get_physical_plan(with_locks.rows).count("Exchange") == 1


def test_as_of_join_returns_latest_state_at_probe_time(spark, slice_size):
    rng = Random(3)
    probes, states = (
        [(rng.choice(keys), rng.randrange(50), i) for i in range(150)]
        for keys in ("aabc", "aabd")
    )
    probes_df, states_df = (
        spark.createDataFrame(rows, "key string, at int, id int")
        for rows in (probes, states)
    )

    def get_state_as_of(key, ts, _):
        return max(
            (state for state in states if state[0] == key and state[1] <= ts),
            default=None,
        )

    joined_df = as_of_join(probes_df, ["at", "id"], states_df, ["at", "id"], ["key"])
    assert_same_rows(joined_df, [(*probe, get_state_as_of(*probe)) for probe in probes])
