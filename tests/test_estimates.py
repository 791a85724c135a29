"""Test approximate jobs: sketches against exact counts, clustering against the optimum, models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from siteloom.operators import prediction
from siteloom.operators.clustering import cluster_ranges
from siteloom.operators.statistics import frequent_values
from siteloom.plans import models, traffic, viewports
from siteloom.plans.sql import get_sql_statements
from tests.support.tables import assert_same_rows, grouped

HOLDOUT_START = datetime(2025, 3, 24)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_visitors_per_breakpoint(spark, tables):
    labelled_views = f"({get_sql_statements()['breakpoint_lookup']}) JOIN page_views USING (view_id) WHERE visitor_id IS NOT NULL"
    exact_counts = dict(
        tables.sql(
            f"SELECT bp_name, count(DISTINCT visitor_id) FROM {labelled_views} GROUP BY ALL"
        )[1]
    )
    estimates = dict(
        viewports.approx_breakpoint_visitors(spark, tables.folder).collect()
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        is_within_tolerance(estimates[name], exact_counts[name])
        for name in exact_counts
    )


def test_rolling_reach(spark, tables):
    visitors = defaultdict(set)
    for view in (
        view for view in tables.rows("page_views") if view.visitor_id is not None
    ):
        visitors[view.site_id, view.started_at.date()].add(view.visitor_id)
    rows = traffic.approx_rolling_reach(spark, tables.folder).collect()
    assert_same_rows([row[:2] for row in rows], visitors)
    for site_id, date, daily_reach, weekly_reach in rows:
        weekly_visitors = set().union(
            *[
                visitors.get((site_id, date - timedelta(days=lag)), ())
                for lag in range(7)
            ]
        )
        assert is_within_tolerance(
            daily_reach, len(visitors[site_id, date])
        ) and is_within_tolerance(weekly_reach, len(weekly_visitors))


def test_viewport_quantiles(spark, tables):
    views = grouped(
        (view for view in tables.rows("page_views") if (view.width or 0) > 0),
        "site_id",
        "width",
    )
    rows = viewports.approx_viewport_quantiles(spark, tables.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, p, len(views[s])) for s in views for p in (5, 25, 50, 75, 95)],
    )
    for site_id, percentile, n, width in rows:
        ranks = [
            rank for rank, view in enumerate(views[site_id], 1) if view.width == width
        ]
        assert min(abs(rank - percentile * n / 100) for rank in ranks) <= 0.01 * n + 1


def assert_frequent_items(rows, values):
    exact_counts, n = Counter(values), len(values)
    assert {value for value, count in exact_counts.items() if count >= 0.002 * n} <= {
        row[0] for row in rows
    }
    for value, estimate, n_total in rows:
        assert (
            exact_counts[value] >= 0.001 * n
            and abs(estimate - exact_counts[value]) <= 0.001 * n
            and n_total == n
        )


def test_frequent_links(spark, tables):
    clicks = [
        e
        for e in tables.rows("ui_events")
        if e.kind == "click" and (e.area or "").endswith("_link")
    ]
    hrefs = [click.href for click in clicks if click.href is not None]
    assert_frequent_items(
        traffic.approx_frequent_links(spark, tables.folder).collect(), hrefs
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, floor(sqrt(id % 30011)), -id)) AS value"
    )
    assert_frequent_items(
        frequent_values(df, "value", 0.002).collect(), df.toArrow()["value"].to_pylist()
    )


def min_clustering_cost(values, k):
    points, weights = np.unique(np.log(values), return_counts=True)
    points -= points.mean()
    min_cost = np.append(0.0, np.full(len(points), np.inf))
    for _ in range(k):
        for end in range(len(points), 0, -1):
            counts, sums, sum_squares = (
                np.cumsum((weights * points**p)[:end][::-1])[::-1] for p in range(3)
            )
            min_cost[end] = min(
                min_cost[end], (min_cost[:end] + sum_squares - sums**2 / counts).min()
            )
    return min_cost[-1]


def assert_near_optimal_ranges(rows, values):
    rows = sorted(rows)
    clusters = [
        np.log([value for value in values if lo <= value <= hi])
        for _, lo, hi, _, _ in rows
    ]
    assert [row[0] for row in rows] == list(range(1, min(len(set(values)), 7) + 1))
    assert all(prev[2] < curr[1] for prev, curr in pairwise(rows))
    assert [row[3] for row in rows] == [len(cluster) for cluster in clusters] and sum(
        map(len, clusters)
    ) == len(values)
    assert [row[4] for row in rows] == pytest.approx(
        [math.exp(cluster.mean()) for cluster in clusters]
    )
    assert (
        not values
        or sum(cluster.var() * len(cluster) for cluster in clusters)
        <= 1.1 * min_clustering_cost(values, 7) + 1e-9
    )


def test_learned_breakpoints(spark, tables):
    widths = [view.width for view in tables.rows("page_views") if (view.width or 0) > 0]
    assert_near_optimal_ranges(
        viewports.learned_breakpoints(spark, tables.folder).collect(), widths
    )


@pytest.mark.parametrize(
    "values",
    [
        [5.0, 5.0, 7.5],
        [1e-3, 1e9, *[1000 + Random(n).random() * 5 for n in range(2500)]],
        [math.exp(Random(n).gauss(6, 1)) for n in range(3000)],
    ],
    ids=[
        "fewer values than ranges",
        "one tight clump between outliers",
        "more values than bins",
    ],
)
def test_clustering_edge_cases(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "width double")
    assert_near_optimal_ranges(cluster_ranges(df, "width", 7).collect(), values)


def area_under_curve(rows):
    negatives = sorted(probability for _, label, probability in rows if not label)
    ranks = [
        bisect_left(negatives, p) + bisect_right(negatives, p)
        for _, label, p in rows
        if label
    ]
    return sum(ranks) / (2 * len(ranks) * len(negatives))


def test_gallery_model_predicts_holdout_views(spark, tables, sample):
    _, labels = tables.sql(f"""
        SELECT DISTINCT view_id, view_id IN (
            SELECT view_id FROM ui_events
            WHERE kind = 'click' AND area = 'gallery_link' AND right(href, 4) IN ('.jpg', '.gif', '.png', '.mp4'))
        FROM page_views WHERE started_at >= '{HOLDOUT_START}'""")
    rows = models.gallery_open_model(spark, tables.folder).collect()
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert tables is not sample or area_under_curve(rows) >= 0.8


def test_swipe_model_predicts_holdout_gestures(spark, tables, sample):
    _, labels = tables.sql(
        f"""
        SELECT DISTINCT start_event, swipe_event IS NOT NULL
        FROM ({get_sql_statements()["swipe_gestures"]}) JOIN ui_events ON event_id = start_event
        WHERE n_moves > 0 AND side IN ('left', 'right', 'top', 'bottom') AND ts >= '{HOLDOUT_START}'"""
    )
    rows = models.swipe_intent_model(spark, tables.folder).collect()
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert tables is not sample or area_under_curve(rows) >= 0.85


def test_model_is_reproducible_and_scores_new_rows_after_reload(
    spark, sample, tmp_path
):
    first_run, second_run = (
        sorted(models.swipe_intent_model(spark, sample.folder, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert first_run == second_run
    moves_df = spark.createDataFrame(
        [("left", 30.0, 1.0), ("left", -5.0, 25.0)], "side string, dx double, dy double"
    )
    model = LogisticRegressionModel.load(str(tmp_path / "swipe_intent_model"))
    on_axis, off_axis = prediction.with_probability(
        moves_df, prediction.swipe_features(), model
    ).collect()
    assert on_axis.probability > 0.5 > off_axis.probability


def test_next_page_suggestions_cover_holdout_transitions(spark, tables, sample):
    transitions = [
        view
        for view in tables.rows("page_views")
        if None not in (view.path, view.referrer_path)
    ]
    training = [t for t in transitions if t.started_at < HOLDOUT_START]
    by_referrer = grouped(training, "site_id referrer_path", "path")
    destinations = grouped(training, "site_id path")
    suggestions = grouped(
        models.next_page_model(spark, tables.folder).collect(),
        "site_id from_path",
        "place",
    )
    assert suggestions.keys() == by_referrer.keys()
    for rows in suggestions.values():
        probabilities = [row.probability for row in rows]
        assert [row.place for row in rows] == [1, 2, 3][
            : len({row.next_path for row in rows})
        ]
        assert all((row.site_id, row.next_path) in destinations for row in rows)
        assert (
            probabilities == sorted(probabilities, reverse=True)
            and probabilities[-1] > 0
            and sum(probabilities) <= 1
        )

    holdout_counts = Counter(
        (t.site_id, t.referrer_path, t.path)
        for t in transitions
        if t.started_at >= HOLDOUT_START
    )
    most_frequent = {
        page: Counter(t.path for t in rows).most_common(3)
        for page, rows in by_referrer.items()
    }
    baseline_hits = sum(
        holdout_counts[*page, path]
        for page, top_paths in most_frequent.items()
        for path, _ in top_paths
    )
    model_hits = sum(
        holdout_counts[*page, row.next_path]
        for page, rows in suggestions.items()
        for row in rows
    )
    assert tables is not sample or model_hits >= baseline_hits
