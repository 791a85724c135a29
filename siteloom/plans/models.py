"""Jobs that train models on visitor behavior before a cutoff date and predict behavior from that date onward."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteloom.functions.times import timestamp_literal
from siteloom.operators import prediction
from siteloom.operators.gestures import classify_gestures, filter_panel_touches
from siteloom.sources.scratch import materialize
from siteloom.sources.tables import (
    load_pages,
    resolve_output_dir,
    read_table,
    read_views,
    overwrite_table,
)

TRAIN_BEFORE = "2025-03-24"


def gallery_open_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each holdout view's gallery image open probability, for prefetching, and save ``gallery_open_model``."""
    views = read_views(
        spark,
        data_dir,
        "site_id",
        "path",
        "referrer_path",
        "started_at",
        "load_ms",
        "width",
        "mobile",
    )
    pages = load_pages(spark, data_dir, "site_id", "path")
    examples = prediction.build_gallery_examples(
        views, read_table(spark, data_dir, "ui_events"), pages
    )
    model_dir = f"{resolve_output_dir(spark, out_dir)}/gallery_open_model"
    scored = _train_and_score(
        examples, prediction.gallery_features(), "opened", train_before, model_dir
    )
    return scored.select("view_id", "opened", "probability")


def swipe_intent_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict each holdout gesture's panel close probability from its first move, and save ``swipe_intent_model``."""
    touches = filter_panel_touches(read_table(spark, data_dir, "ui_events"))
    examples = prediction.build_swipe_examples(
        classify_gestures(touches, read_table(spark, data_dir, "sites"))
    )
    model_dir = f"{resolve_output_dir(spark, out_dir)}/swipe_intent_model"
    scored = _train_and_score(
        examples, prediction.swipe_features(), "swiped", train_before, model_dir
    )
    return scored.select("start_event", "swiped", "probability")


def next_page_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the three most likely next pages for each page and write them to ``next_pages``."""
    transitions = (
        read_views(spark, data_dir, "site_id", "referrer_path", "path", "started_at")
        .where(
            (F.col("started_at") < timestamp_literal(train_before))
            & F.isnotnull("referrer_path")
            & F.isnotnull("path")
        )
        .withColumnsRenamed({"referrer_path": "from_path", "path": "next_path"})
    )
    return overwrite_table(prediction.next_pages(transitions), out_dir, "next_pages")


def _train_and_score(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    train_before: str,
    model_dir: str,
) -> DataFrame:
    materialized = materialize(examples)
    is_training = F.col("started_at") < timestamp_literal(train_before)
    model = prediction.fit_outcome_model(
        materialized.where(is_training), features, label_col
    )
    model.write().overwrite().save(model_dir)
    return prediction.with_probability(
        materialized.where(~is_training), features, model
    )
