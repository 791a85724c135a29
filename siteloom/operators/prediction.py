"""Models that predict a visitor's next action: opening a gallery image, completing a swipe or following a link."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteloom.functions.events import (
    PANEL_SIDES,
    displacement_towards,
    cross_axis_drift,
    is_image_request,
    is_swipe,
)
from siteloom.operators.content import media_links
from siteloom.operators.joins import skew_join
from siteloom.sources.scratch import materialize


def build_gallery_examples(
    views: DataFrame, events: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add to each view its page's ``tiles`` count (null for unknown pages) and whether an image was ``opened``."""
    keys = ["site_id", "path"]
    tiles = media_links(pages.select(*keys, "content")).select(
        *keys, F.lit(1).alias("n")
    )
    known_pages = tiles.unionByName(pages.select(*keys, F.lit(0).alias("n")))
    positive_labels = (
        events.where(is_image_request())
        .select("view_id", F.lit(True).alias("opened"))
        .distinct()
    )
    return (
        skew_join(
            views,
            known_pages.groupBy(*keys).agg(F.sum("n").alias("tiles")),
            keys,
            "left",
        )
        .join(positive_labels, "view_id", "left")
        .fillna({"opened": False})
    )


def gallery_features() -> list[Column]:
    """Return the binary features available at page load for ``build_gallery_examples`` rows."""
    return [
        F.col("tiles").isNull(),
        *[F.col("tiles") >= n for n in (1, 2, 4, 8)],
        F.col("mobile"),
        F.col("referrer_path").isNull(),
        F.col("load_ms").isNull(),
        *[F.col("load_ms") > ms for ms in (1000, 2000, 4000)],
        *[F.col("width") > px for px in (480, 1152)],
    ]


def build_swipe_examples(gestures: DataFrame) -> DataFrame:
    """Select classified gestures with at least one move and a known panel side, and add the ``swiped`` label."""
    return gestures.where(
        F.col("side").isin(*PANEL_SIDES) & (F.col("n_moves") > 0)
    ).select(
        F.col("start.event_id").alias("start_event"),
        F.col("start.ts").alias("started_at"),
        "side",
        "first_move.dx",
        "first_move.dy",
        F.col("swipe").isNotNull().alias("swiped"),
    )


def swipe_features() -> list[Column]:
    """Return binary features of the first move's displacement and drift for ``build_swipe_examples`` rows."""
    first_move = (F.col("side"), F.col("dx"), F.col("dy"))
    displacement = displacement_towards(*first_move)
    drift = cross_axis_drift(*first_move)
    return [
        displacement.isNull(),
        drift.isNull(),
        is_swipe(*first_move),
        *[displacement > px for px in (-10, 0, 5, 10, 15, 20, 30, 40, 50)],
        *[drift >= px for px in (2, 5, 10, 15, 20, 30)],
        *[displacement > drift * ratio for ratio in (1, 2.5, 5, 10)],
    ]


def fit_outcome_model(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from binary ``features``.

    The features are thresholds on a few measurements, so there are only a few thousand combinations regardless of
    input size. These are counted in one pass, and the optimizer iterates over the counts in a fixed order, which also
    makes the model reproducible. One all-zero example per class keeps the fit defined for single-class or empty data.
    """
    label = F.col(label_col).cast("double").alias("label")
    padding = examples.sparkSession.range(0, 2, 1, 1).select(
        _binary_feature_array([F.lit(False)] * len(features)),
        F.col("id").cast("double").alias("label"),
    )
    counts = (
        examples.select(_binary_feature_array(features), label)
        .unionByName(padding)
        .groupBy("flags", "label")
        .count()
    )
    training_data = materialize(
        counts.repartition(1).sortWithinPartitions("flags", "label")
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.002, maxIter=25)
    return estimator.fit(training_data.withColumn("features", array_to_vector("flags")))


def with_probability(
    examples: DataFrame, features: Sequence[Column], model: LogisticRegressionModel
) -> DataFrame:
    """Add the model's positive-class ``probability`` as a native column expression that also works in streaming."""
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        F.when(feature, weight).otherwise(0.0)
        for feature, weight in zip(features, weights, strict=True)
    )
    return examples.withColumn(
        "probability", 1 / (1 + F.exp(-(log_odds + model.intercept)))
    )


def next_pages(transitions: DataFrame, n: int = 3) -> DataFrame:
    """Return each page's top ``n`` next pages with probabilities, from transitions (site_id, from_path, next_path).

    Each page's counts are smoothed with one pseudocount: half follows the site-wide destination distribution and half
    is reserved for unseen pages. This breaks ties in favor of popular pages and provides fallback candidates for
    pages with few outgoing transitions.
    """
    source_keys = ["site_id", "from_path"]
    dest_keys = ["site_id", "next_path"]
    counts = materialize(
        transitions.groupBy(*source_keys, "next_path").agg(F.count("*").alias("n"))
    )
    inbound = counts.groupBy(*dest_keys).agg(F.sum("n").alias("n_arrivals"))
    popularity = skew_join(
        inbound, counts.groupBy("site_id").agg(F.sum("n").alias("n_site")), ["site_id"]
    ).select(*dest_keys, (F.col("n_arrivals") / F.col("n_site")).alias("share"))
    outbound = counts.groupBy(*source_keys).agg(F.sum("n").alias("n_departures"))
    fallbacks = skew_join(
        outbound, _top_n_per_key(popularity, ["site_id"], "share", n), ["site_id"]
    )
    candidates = (
        counts.unionByName(fallbacks.withColumn("n", F.lit(0)).select(*counts.columns))
        .groupBy(*source_keys, "next_path")
        .agg(F.max("n").alias("n"))
    )
    scored = skew_join(
        skew_join(candidates, popularity, dest_keys), outbound, source_keys
    )
    smoothed = scored.withColumn(
        "probability", (F.col("n") + F.col("share") / 2) / (F.col("n_departures") + 1)
    )
    return _top_n_per_key(smoothed, source_keys, "probability", n).select(
        *source_keys, "place", "next_path", "probability"
    )


def _binary_feature_array(features: Sequence[Column]) -> Column:
    return (
        F.array(*[feature.eqNullSafe(True) for feature in features])
        .cast("array<double>")
        .alias("flags")
    )


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``score_col``. Spark prunes the rest map-side, before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(F.desc(score_col), "next_path")
    return df.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= n
    )
