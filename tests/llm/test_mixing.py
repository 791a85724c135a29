from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteloom.llm import jobs, mixing
from siteloom.session import changed_settings
from tests.llm.corpus import assert_input_columns_preserved, with_conflicting_columns
from tests.support.tables import assert_same_rows, grouped

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def min_budget_error(sizes, budget):
    """Return the smallest absolute difference between the budget and any subset sum of the sizes."""
    subset_sums = {0}
    for size in sizes:
        subset_sums |= {subtotal + size for subtotal in subset_sums}
    return min(abs(total - budget) for total in subset_sums)


def test_sample_mix_minimizes_budget_error_per_source(spark, sample, sample_documents):
    rows = jobs.source_mix(spark, sample.folder).collect()
    sizes = {
        doc_id: len(doc["text"].encode().split())
        for doc_id, doc in sample_documents.items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    source_groups = grouped(rows, "source").values()
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for group in source_groups:
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        budget = round(group[0].target)
        assert abs(sum(row.taken for row in group) - budget) == min_budget_error(
            [row.size for row in group] * 2, budget
        )
        assert max(row.copies for row in group) <= min(
            2, 1 + min(row.copies for row in group)
        )


def test_redistributes_excess_budget_and_includes_edge_case_rows(spark, corpus):
    # Source weights, in code point order: Z 3, a 1, b 2, é 3, null 1. The total budget is 1.5 * 170 = 255 words.
    docs = [
        (1, "a\xa0b c\td\ne\vf\fg\rh i j k", "Z"),
        *[(n, "w", "a") for n in range(10, 70)],
        (2, "w " * 60, "b"),
    ]
    docs += [(3, None, "é"), (4, " ", "é"), *[(None, "w " * 10, None)] * 4]
    folder = corpus(
        documents=[(doc_id, text, None, source) for doc_id, text, source in docs]
    )
    rows_by_source = grouped(jobs.source_mix(spark, folder).collect(), "source")
    totals = {
        name: (len(rows), rows[0].target, sum(row.taken for row in rows))
        for name, rows in rows_by_source.items()
    }
    expected = {
        "Z": (1, 20, 20),
        "a": (60, 58.75, 59),
        "b": (1, 117.5, 120),
        "é": (2, 0, 0),
        None: (4, 58.75, 60),
    }
    assert totals == expected


def test_empty_input_returns_no_rows(spark, corpus):
    assert jobs.source_mix(spark, corpus()).collect() == []


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = [(n, "hot" if n % 3 else "cold", 7 if n % 2 else n % 50) for n in range(900)]
    docs_df = spark.createDataFrame(
        [*docs, (-1, "unweighted", 5), (-2, "hot", None)], DOC_SIZE_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("cold", 0.5), ("cold", 0.5), ("absent", 9.0)], WEIGHT_SCHEMA
    )

    def mix_and_explode(df, seed):
        return mixing.explode_copies(
            mixing.mix(df, weights_df, volume=0.9, max_epochs=3, seed=seed)
        )

    mixed_df = mix_and_explode(with_conflicting_columns(docs_df, "target"), seed=0)
    assert_input_columns_preserved(mixed_df)
    sampled_rows = mixed_df.select("doc_id", "epoch").collect()
    source_budget = round(0.45 * (5 + sum(size for _, _, size in docs)))
    assert dict(mixed_df.groupBy("source").sum("size").collect()) == {
        "hot": source_budget,
        "cold": source_budget,
    }
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(
            mix_and_explode(docs_df.repartition(7), seed=0).select("doc_id", "epoch"),
            sampled_rows,
        )
    assert set(
        mix_and_explode(docs_df, seed=1).select("doc_id", "epoch").collect()
    ) != set(sampled_rows)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), max_size=6), st.floats(0, 1)
)
def test_fit_budget_minimizes_budget_error(histogram, share):
    sizes = list(Counter(histogram).elements())
    budget = round(share * sum(sizes))
    quotas = mixing.fit_budget(histogram, budget)
    assert all(0 <= quotas[size] <= count for size, count in histogram.items())
    assert abs(sum(Counter(quotas).elements()) - budget) == min_budget_error(
        sizes, budget
    )


@pytest.mark.parametrize("share", [0.001, 0.37, 0.999999])
def test_fit_budget_is_exact_at_scale_and_preserves_length_distribution(share):
    histogram = {size: 10**10 // size for size in range(1, 20_000)}
    budget = int(share * sum(size * count for size, count in histogram.items()))
    quotas = mixing.fit_budget(histogram, budget)
    assert sum(size * count for size, count in quotas.items()) == budget
    assert np.allclose(
        [quotas[size] / count for size, count in histogram.items()], share, atol=1e-4
    )


def test_sampling_with_duplicate_ids_is_order_independent(spark):
    docs = [(7, "web", 1, f"word{n}") for n in range(40)]
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")

    def collect_sampled_texts(rows):
        docs_df = spark.createDataFrame(
            rows, "doc_id bigint, source string, size bigint, text string"
        )
        return {
            row.text
            for row in mixing.mix(docs_df, weights_df, volume=0.5)
            .where("copies > 0")
            .collect()
        }

    sampled_texts = collect_sampled_texts(docs)
    assert len(sampled_texts) == 20 and sampled_texts == collect_sampled_texts(
        docs[::-1]
    )
