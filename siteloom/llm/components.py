"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.operators.joins import skew_join
from siteloom.session import get_max_task_rows
from siteloom.sources.scratch import IterationCheckpoint, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, label) for the edge list (``a``, ``b``), where connected nodes share a label.

    Each label is a node id from its component. Every iteration contracts each node into its lowest-hash neighbour,
    which shrinks even a long chain by a constant factor. Once the remaining edges fit in one task, it solves the rest.
    """
    checkpoint, mappings = IterationCheckpoint(), []
    edges, n_edges = checkpoint.store_counting(_normalize_edges(input_edges))
    while n_edges > get_max_task_rows(input_edges.sparkSession):
        mappings.append(materialize(_label_by_min_neighbour(edges, salt=len(mappings))))
        for end in ("a", "b"):
            edges = (
                skew_join(edges, mappings[-1].toDF(end, "label"), [end])
                .drop(end)
                .withColumnRenamed("label", end)
            )
        edges, n_edges = checkpoint.store_counting(_normalize_edges(edges))
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "node bigint, label bigint"
        )
    )
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("label", "later"), ["label"], "left")
        labels = materialize(
            joined.select("node", F.coalesce("later", "label").alias("label"))
        )
    return labels


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node with the smallest node in its component, preserving connectivity with one edge per node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_by_min_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    min_node = F.least(
        *[
            F.struct(F.xxhash64(end, F.lit(salt)).alias("draw"), F.col(end).alias("id"))
            for end in "ab"
        ]
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.draw").alias("label")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            [*compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())],
            ["node", "label"],
        )
