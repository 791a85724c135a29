"""Test exact sparse search and quantized search against brute-force results."""

import math
from random import Random

import numpy as np
import pytest

from siteloom.llm import jobs, sql
from siteloom.llm.quantized_search import (
    nearest_neighbours,
    inner_product_bounds,
    quantize,
)
from siteloom.llm.sparse_search import exact_top_k
from tests.llm.corpus import assert_equals_sql, with_conflicting_columns
from tests.support.tables import assert_same_rows

SEARCH_CASES = [
    (jobs.exact_top_matches, sql.EXACT_TOP_MATCHES),
    (jobs.embedding_neighbours, sql.EMBEDDING_NEIGHBOURS),
]
parametrize_searches = pytest.mark.parametrize(
    ("job", "statement"), SEARCH_CASES, ids=["exact", "quantized"]
)
SPARSE_VECTOR_SCHEMA = "vec_id bigint, terms map<bigint, bigint>"
DENSE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k, score_fn):
    for query_id, query in queries:
        scored = sorted(
            (-score_fn(query, candidate), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@parametrize_searches
def test_search_has_full_recall_on_sample(spark, sample, job, statement):
    assert_equals_sql(job(spark, sample.folder), statement, sample.folder)


@parametrize_searches
def test_handles_ties_zeros_and_invalid_vectors(spark, corpus, job, statement):
    vectors = [
        [1.0, 0.5],
        [0.0, 0.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [-0.001, 0.001],
    ]
    folder = corpus(
        embeddings=[(10 * n - 40, vector) for n, vector in enumerate(vectors * 4)]
    )
    assert_equals_sql(job(spark, folder), statement, folder)


@parametrize_searches
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "lone query"])
def test_returns_no_rows_without_candidates(spark, corpus, job, statement, rows):
    assert job(spark, corpus(embeddings=rows)).collect() == []


def test_sparse_search_handles_rare_and_frequent_terms_across_tiles(spark):
    rng = Random(1)
    vectors = [
        (
            n,
            {
                int(rng.paretovariate(0.4)): rng.randint(-300, 300)
                for _ in range(rng.randint(0, 12))
            },
        )
        for n in range(400)
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors, SPARSE_VECTOR_SCHEMA), "score", "query_id"
    )

    def inner_product(query, candidate):
        return sum(weight * candidate.get(term, 0) for term, weight in query.items())

    matches_df = exact_top_k(
        vectors_df.where("vec_id < 90"), vectors_df, k=7, tile_shape=(40, 100)
    )
    assert_same_rows(
        matches_df, brute_force_top_k(vectors[:90], vectors, 7, inner_product)
    )


def test_sparse_search_deduplicates_ids_and_clamps_scores_to_bigint_range(spark):
    vectors = [
        (1, {5: 2**40}),
        (1, {5: 2**40}),
        (2, {5: 2**40}),
        (3, {5: 3, 6: None}),
        (3, {5: 4}),
        (None, {5: 9}),
    ]
    vectors_df = spark.createDataFrame(
        [*vectors, (4, None), (5, {5: -(2**62)})], SPARSE_VECTOR_SCHEMA
    )
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 3, 3 * 2**40), (1, 3, 5, 1 - 2**63)]
    assert_same_rows(
        exact_top_k(vectors_df.where("vec_id = 1"), vectors_df, k=9), expected
    )


def test_quantized_search_handles_duplicates_near_duplicates_and_mixed_dimensions_across_tiles(
    spark,
):
    rng = np.random.default_rng(2)
    base_vector = rng.normal(size=6)
    vectors = [base_vector] * 150 + [
        base_vector + rng.normal(size=6) * 1e-5 for _ in range(100)
    ]
    vectors += [
        rng.normal(size=rng.integers(1, 7)) * 10.0 ** rng.integers(-8, 1)
        for _ in range(150)
    ]
    vectors = [
        (int(n), vector.tolist()) for n, vector in zip(rng.permutation(400), vectors)
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors * 2 + [(None, [9.0])], DENSE_VECTOR_SCHEMA),
        "score",
        "query_id",
    )

    def inner_product(query, candidate):
        return float(np.cumsum([a * b for a, b in zip(query, candidate)])[-1])

    matches_df = nearest_neighbours(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=4, tile_shape=(30, 150)
    )
    assert_same_rows(
        matches_df,
        brute_force_top_k(
            [row for row in vectors if row[0] % 5 == 0], vectors, 4, inner_product
        ),
    )


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_inner_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    queries, candidates = (
        rng.normal(size=(n, width)) * rng.lognormal(0, 5, (n, 1)) for n in (30, 200)
    )
    lower, upper = inner_product_bounds(quantize(queries), quantize(candidates))
    products = queries @ candidates.T
    assert ((lower <= products) & (products <= upper)).all()
    assert (
        upper - lower
        < 0.06
        * np.outer(
            *[np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates)]
        )
    ).all()
