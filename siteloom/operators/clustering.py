"""Cluster positive values using 1D k-means in log space, with an approximation guarantee.

Spark aggregates the values into a few thousand bins, which are clustered optimally by dynamic programming. The
within-bin sum of squared errors (SSE) bounds the binning error, and bins are refined until that bound is tight enough.
"""

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.sources.scratch import materialize

BINS_PER_PASS = 1024


def cluster_ranges(
    df: DataFrame, value_col: str, k: int, tolerance: float = 1.1
) -> DataFrame:
    """Return ``k`` ranges (range_no, lo, hi, n, centre) whose SSE is at most ``tolerance`` times the optimum.

    If there are fewer than ``k`` distinct values, each gets its own range. ``centre`` is the geometric mean.
    """
    histogram = materialize(
        df.groupBy(F.col(value_col).alias("value")).agg(F.count("*").alias("n"))
    )
    edges = np.array([])
    while True:
        bins = (
            _summarize_bins(histogram, edges)
            .toPandas()
            .sort_values("bin", ignore_index=True)
        )
        cluster_starts, between_bin_sse = _find_optimal_clusters(
            bins["mean"].to_numpy(), bins["n"].to_numpy(), k
        )
        within_bin_sse = bins["spread"].sum()
        lower_bound = max(np.sqrt(between_bin_sse) - np.sqrt(within_bin_sse), 0) ** 2
        splittable_bins = bins[bins["lo"] < bins["hi"]]
        if splittable_bins.empty or (
            len(bins) >= k
            and between_bin_sse + within_bin_sse <= tolerance * lower_bound
        ):
            break
        edges = np.union1d(edges, _refine_bin_edges(splittable_bins))
    ranges = _summarize_bins(histogram, bins["lo"].to_numpy()[cluster_starts[1:]])
    return ranges.select(
        (F.col("bin") + 1).alias("range_no"),
        "lo",
        "hi",
        "n",
        F.exp("mean").alias("centre"),
    )


def _summarize_bins(histogram: DataFrame, edges: np.ndarray) -> DataFrame:
    """Return each non-empty bin's min, max and count, plus the mean and SSE of its log values."""
    bucketizer = Bucketizer(
        splits=[-np.inf, 0.0, *edges.tolist(), np.inf],
        inputCol="value",
        outputCol="bin",
    )
    log_value, weight = F.log("value"), F.col("n")
    mean = F.sum(log_value * weight) / F.sum(weight)
    sse = F.greatest(
        F.sum(log_value * log_value * weight) - mean * mean * F.sum(weight), F.lit(0.0)
    )
    return (
        bucketizer.transform(histogram)
        .groupBy((F.col("bin").cast("int") - 1).alias("bin"))
        .agg(
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.sum(weight).alias("n"),
            mean.alias("mean"),
            F.when(F.count("*") > 1, sse).otherwise(0.0).alias("spread"),
        )
    )


def _refine_bin_edges(bins: pd.DataFrame) -> np.ndarray:
    """Return new edges for bins with multiple distinct values, allocating more to wide, high-count bins."""
    priority = np.cbrt(bins["n"] * (1 - bins["lo"] / bins["hi"]) ** 2)
    n_splits = np.ceil(
        BINS_PER_PASS * priority.nlargest(BINS_PER_PASS) / priority.sum()
    ).astype(int)
    return np.concatenate(
        [
            np.geomspace(bins["lo"][i], bins["hi"][i], n + 2)[1:]
            for i, n in n_splits.items()
        ]
    )


def _find_optimal_clusters(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Split sorted, weighted points into at most ``k`` optimal clusters. Return their start indices and total SSE."""
    n = len(points)
    if n <= k:
        return list(range(n)), 0.0
    # Round away floating-point noise from distributed sums to keep the clustering deterministic.
    centred = np.round(points - points[n // 2], 10)
    cum_w, cum_wx, cum_wx2 = (
        np.append(0.0, np.cumsum(weights * centred**power)) for power in range(3)
    )
    min_sse = np.full((k + 1, n + 1), np.inf)
    min_sse[0, 0] = 0.0
    backpointers = np.zeros((k, n + 1), int)
    for end in range(1, n + 1):
        segment_sse = (
            cum_wx2[end]
            - cum_wx2[:end]
            - (cum_wx[end] - cum_wx[:end]) ** 2 / (cum_w[end] - cum_w[:end])
        )
        candidate_sse = min_sse[:-1, :end] + segment_sse
        min_sse[1:, end], backpointers[:, end] = candidate_sse.min(
            axis=1
        ), candidate_sse.argmin(axis=1)
    bounds = [n]
    for cluster in reversed(range(k)):
        bounds.insert(0, int(backpointers[cluster, bounds[0]]))
    return bounds[:-1], max(float(min_sse[k, n]), 0.0)
