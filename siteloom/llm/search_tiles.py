"""Shared search utilities: tile query blocks against candidate blocks and merge the top-k hits per query."""

import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siteloom.operators.groups import fold_groups
from siteloom.session import run_concurrently
from siteloom.sources.scratch import materialize

# Queries and candidates per tile. Larger tiles shuffle each vector fewer times but need more memory per task.
TILE_SHAPE = (4096, 16384)
# Vectors with more entries than this are weighted by length, so that long vectors do not inflate the tile size.
_ENTRIES_PER_VECTOR = 128

Hits = tuple[np.ndarray, np.ndarray]
TileSearch = Callable[[pa.Table, pa.Table, int], Iterable[Hits]]


def is_finite_vector(vector: Column) -> Column:
    """Return whether ``vector`` is non-null and all its components are non-null and finite."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def top_k_hits(ids: np.ndarray, scores: np.ndarray, k: int) -> Hits:
    """Return the top ``k`` ids and scores, best first. ``ids`` must be ascending so that ties go to the smaller id."""
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    indices = indices[np.argsort(-scores[indices], kind="stable")[:k]]
    return ids[indices], scores[indices]


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search_fn: TileSearch,
    score_type: str,
    shape: tuple[int, int],
) -> DataFrame:
    """Return the top ``k`` candidates per query across all tiles as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``vector``. Blocks are hash-partitioned by id, so duplicate vectors cause no skew.
    ``search_fn`` receives a tile's queries and its id-sorted candidates, and yields the hits for each query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    (queries, n_queries), (candidates, n_candidates) = run_concurrently(
        spark,
        partial(_materialize_unique_vectors, queries),
        partial(_materialize_unique_vectors, candidates),
    )
    n_query_blocks = max(1, ceil(n_queries / shape[0]))
    n_candidate_blocks = max(
        1,
        ceil(n_candidates / shape[1]),
        spark.sparkContext.defaultParallelism // n_query_blocks,
    )
    schema = StructType.fromDDL(
        f"query_id bigint, ids array<bigint>, scores array<{score_type}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not candidate_block.num_rows:
            return arrow_schema.empty_table()
        ids, scores = zip(*search_fn(query_block, candidate_block.sort_by("vec_id"), k))
        return pa.table(
            [query_block["vec_id"], list(ids), list(scores)], schema=arrow_schema
        )

    keys = ["query_block", "candidate_block"]
    query_groups = _replicate_to_tiles(
        queries, keys[0], n_query_blocks, keys[1], n_candidate_blocks
    ).groupBy(*keys)
    candidate_groups = _replicate_to_tiles(
        candidates, keys[1], n_candidate_blocks, keys[0], n_query_blocks
    ).groupBy(*keys)
    hits = query_groups.cogroup(candidate_groups).applyInArrow(search_tile, schema)
    output_schema = f"rank int, vec_id bigint, score {score_type}"
    return fold_groups(
        hits, ["query_id"], ["ids", "scores"], partial(_merge_hits, k=k), output_schema
    )


def _materialize_unique_vectors(vectors: DataFrame) -> tuple[DataFrame, float]:
    """Deduplicate vectors by id and return the materialized result with its length-weighted count."""
    non_null = vectors.select(F.col("vec_id").cast("bigint"), "vector").dropna()
    observation = Observation()
    deduplicated = non_null.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    weighted_count = F.zeroifnull(
        F.sum(F.greatest(F.size("vector") / _ENTRIES_PER_VECTOR, F.lit(1)))
    )
    return (
        materialize(deduplicated.observe(observation, weighted_count.alias("n"))),
        observation.get["n"],
    )


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash-partition vectors into blocks and replicate each vector once per block of the other input."""
    block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(block_col)
    )
    return vectors.select(
        "*",
        block_id,
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )


def _merge_hits(lists: Iterator[Hits], k: int) -> Iterator[tuple]:
    """Heap-merge a query's sorted hit lists one at a time, so that only ``2k`` hits are held in memory."""
    top_hits = []
    for ids, scores in lists:
        top_hits = list(
            islice(heapq.merge(top_hits, zip((-scores).tolist(), ids.tolist())), k)
        )
    return (
        (rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(top_hits, 1)
    )
