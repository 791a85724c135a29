"""Exact top-k search over sparse integer vectors, by exhaustive term-at-a-time accumulation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.llm.search_tiles import (
    TILE_SHAPE,
    Hits,
    top_k_hits,
    is_finite_vector,
    search_in_tiles,
)

# Queries per pass over the postings, sized so that their score arrays fit in the CPU cache.
_QUERY_BATCH_SIZE = 16
# Terms in at least this fraction of rows are stored densely, as adding a full row is cheaper than indexed updates.
_FREQUENT_TERM_RATIO = 0.1
_MAX_SCORE = 2**63 - 1

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize_to_sparse(vector: Column, scale: float) -> Column:
    """Quantize a dense vector to a map of index to ``floor(scale * x)``, omitting zeros; null unless all are finite."""
    entries = F.transform(
        vector,
        lambda value, term: F.struct(
            term.alias("term"), F.floor(value.cast("double") * scale).alias("weight")
        ),
    )
    return F.when(
        is_finite_vector(vector),
        F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)),
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vector_col: str = "terms",
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and a ``vector_col`` that maps integer terms to integer weights. Each task builds an
    inverted index of its candidate block, accumulates each query term's weighted postings into a dense score array,
    and selects the top hits with a partial sort. Every candidate is scored, including those that share no terms
    (score 0) or have a negative score.

    Ranks start at 1 and ties go to the smaller id. A query never matches its own id, and gets fewer rows if there are
    fewer candidates. Rows with a null id or vector are dropped, null weights count as 0, and rows that share an id are
    deduplicated to the one with the smallest entries. Scores are clamped to the 64-bit range.
    Other columns are ignored, and empty input returns no rows.
    """
    entries = F.filter(
        F.map_entries(F.col(vector_col).cast("map<bigint, bigint>")),
        lambda entry: entry["value"] != 0,
    )
    inputs = [
        df.select("vec_id", entries.alias("vector")) for df in (queries, candidates)
    ]
    return search_in_tiles(*inputs, k, _search_tile, "bigint", tile_shape)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[Hits]:
    query_vectors = queries["vector"].combine_chunks()
    candidate_vectors = candidates["vector"].combine_chunks()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    dtype = _smallest_exact_dtype(
        _max_norm(query_vectors) * _max_norm(candidate_vectors)
    )
    postings = _build_inverted_index(candidate_vectors, dtype)
    for batch_start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = query_vectors[batch_start : batch_start + _QUERY_BATCH_SIZE]
        scores = np.zeros((len(batch), len(candidate_ids)), dtype)
        for term, (rows, query_weights) in _build_inverted_index(batch, dtype).items():
            if term in postings:
                columns, weights = postings[term]
                both_sparse = not isinstance(rows, slice) and not isinstance(
                    columns, slice
                )
                scores[
                    np.ix_(rows, columns) if both_sparse else (rows, columns)
                ] += np.outer(query_weights, weights)
        if dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        for query_id, query_scores in zip(
            query_ids[batch_start:], scores.astype(np.int64)
        ):
            not_self = candidate_ids != query_id
            yield top_k_hits(candidate_ids[not_self], query_scores[not_self], k)


def _to_coo(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to coordinate (COO) arrays of row, term and weight."""
    terms, weights = vectors.flatten().flatten()
    return (
        np.repeat(np.arange(len(vectors)), vectors.value_lengths()),
        terms.to_numpy(),
        weights.to_numpy(),
    )


def _max_norm(vectors: pa.ListArray) -> float:
    rows, _, weights = _to_coo(vectors)
    return np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=1))


def _smallest_exact_dtype(bound: float) -> type:
    """Return the narrowest dtype that holds every sum up to ``bound``, with headroom against overflow."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if 2 * bound < np.iinfo(dtype).max
        ),
        object,
    )


def _build_inverted_index(vectors: pa.ListArray, dtype: type) -> Postings:
    """Map each term to its postings: the rows that contain it and their weights."""
    rows, terms, weights = _to_coo(vectors)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entry_indices in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        postings[term] = rows[entry_indices], weights[entry_indices].astype(dtype)
        if len(entry_indices) >= _FREQUENT_TERM_RATIO * len(vectors):
            dense_weights = np.zeros(len(vectors), dtype)
            dense_weights[rows[entry_indices]] = postings[term][1]
            postings[term] = slice(None), dense_weights
    return postings
