"""Nearest neighbour search by a block matrix join on int8 codes, using error bounds to select pairs for rescoring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.llm.search_tiles import (
    TILE_SHAPE,
    Hits,
    top_k_hits,
    is_finite_vector,
    search_in_tiles,
)

_MAX_CODE = 127
_QUERY_BATCH_SIZE = 32
# Widens the bounds well beyond the double-precision rounding error of an inner product.
_ROUNDING_TOLERANCE = 1e-9


class QuantizedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with the L2 norms of each vector and its quantization error."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vector_col: str = "embedding",
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: (query_id, rank, vec_id, score).

    Both inputs must have ``vec_id`` and a dense vector in ``vector_col``. Each task multiplies the int8 codes of a
    query block and a candidate block to bound every true inner product. Only pairs whose upper bound reaches the
    k-th best lower bound are rescored from the original vectors, in double precision. The bounds always hold, so
    quantization does not reduce recall.

    Ranks start at 1 and ties go to the smaller id. A query never matches its own id, and returns fewer than ``k`` rows
    if there are too few candidates. Rows with a null id, and vectors that are null, empty, zero or have a null or
    non-finite component, are dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    values = F.col(vector_col)
    is_valid = is_finite_vector(values) & F.exists(values, lambda value: value != 0)
    inputs = [
        df.where(is_valid).select("vec_id", values.alias("vector"))
        for df in (queries, candidates)
    ]
    return search_in_tiles(*inputs, k, _search_tile, "double", tile_shape)


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Quantize each row to int8, scaling its largest absolute value to ``_MAX_CODE``."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / _MAX_CODE, np.finfo(float).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    return QuantizedVectors(
        codes,
        scales,
        norms,
        np.linalg.norm(scaled - codes, axis=1) * scales + _ROUNDING_TOLERANCE * norms,
    )


def inner_product_bounds(
    queries: QuantizedVectors, candidates: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on every inner product, using the Cauchy-Schwarz inequality."""
    # NumPy matrix multiplication is only fast for floats; float32 sums of code products are exact up to 2**24.
    dtype = np.float32 if queries.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    max_error = np.outer(queries.errors, candidates.norms) + np.outer(
        queries.norms + queries.errors, candidates.errors
    )
    return estimates - max_error, estimates + max_error


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[Hits]:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    query_vectors = _to_matrix(queries["vector"], dim)
    vectors = _to_matrix(candidates["vector"], dim)
    indices = _limit_duplicates(vectors, k + 1)
    vectors = vectors[indices]
    ids = candidates["vec_id"].to_numpy()[indices]
    query_ids = queries["vec_id"].to_numpy()
    quantized = quantize(vectors)
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = query_vectors[start : start + _QUERY_BATCH_SIZE]
        for query_id, query, lower, upper in zip(
            query_ids[start:], batch, *inner_product_bounds(quantize(batch), quantized)
        ):
            rescore_mask = ids != query_id
            if rescore_mask.sum() > k:
                rescore_mask &= ~(upper < np.partition(lower[rescore_mask], -k)[-k])
            # Sum in component order so that identical vectors get identical scores in every tile.
            scores = np.cumsum(vectors[rescore_mask] * query, axis=1)[:, -1]
            yield top_k_hits(ids[rescore_mask], scores, k)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _limit_duplicates(vectors: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` occurrences of each vector. Later duplicates always rank below them."""
    row_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    order = np.argsort(row_bytes, kind="stable")
    excess_indices = order[n:][row_bytes[order[n:]] == row_bytes[order[:-n]]]
    return np.delete(np.arange(len(vectors)), excess_indices)
