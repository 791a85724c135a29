import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from siteloom.llm import jobs, simhash
from siteloom.llm.components import connected_components
from tests.llm.corpus import (
    assert_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, grouped


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[src] | component_by_node[dst], merged
                )
            )
    return component_by_node


def reference_groups(docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    component_by_doc = components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component_by_doc[doc_id]))
        for doc_id, _ in docs
    ]


def test_near_duplicate_groups_match_brute_force_on_sample(
    spark, corpus, sample_documents
):
    docs = [(doc_id, doc["text"]) for doc_id, doc in sample_documents.items()]
    docs += [(-1 - n, f"{text} more") for n, (_, text) in enumerate(docs[:100])]
    expected = reference_groups(docs)
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(expected)
    )
    assert_same_rows(
        jobs.near_duplicate_groups(spark, corpus(documents=docs)), expected
    )


def test_handles_edge_case_texts(spark, corpus):
    long_text = generate_text(1, 150_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE\t",
        "É a",
        "é a",
        "a\xa0b\x1cc d",
        "a b c d",
        "a\vb\fc\rd",
        long_text,
        f"{long_text} x",
    ]
    docs = [*enumerate(texts, -3), (0, "One")]
    assert_same_rows(
        jobs.near_duplicate_groups(spark, corpus(documents=docs)),
        reference_groups(docs),
    )


def test_empty_input_returns_no_rows(spark, corpus):
    assert jobs.near_duplicate_groups(spark, corpus()).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 3000) for seed in range(4))
    docs = [
        (5, a),
        (2, f"{a} more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string")
    deduplicated_df = simhash.drop_near_duplicates(with_conflicting_columns(docs_df))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, f"{a} more"), (7, b), (7, c), (None, d), (8, None)],
    )
    assert_input_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(
    ("radius", "group_rows"), [(3, 10_000), (3, 40), (1, 40), (0, 40)]
)
def test_small_tiles_and_groups_preserve_connectivity(spark, radius, group_rows):
    rng = Random(4)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(100)]]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint bigint")
    edges = simhash.build_similarity_edges(
        fingerprints_df, len(signed), radius, tile_rows=8, group_rows=group_rows
    ).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert components(signed, edges) == components(signed, expected_edges)


def test_group_mask_count_grows_with_fingerprint_count():
    assert [
        len(simhash._group_masks(n, 3, simhash.GROUP_ROWS))
        for n in (10**5, 10**9, 10**11)
    ] == [1, 4, 10]


@pytest.mark.usefixtures("tiny_tasks")
def test_contracts_chain_and_star_graphs_exceeding_task_size(spark):
    chain = Random(5).sample(range(1000), 300)
    edges = [
        *pairwise(chain),
        *[(-1, leaf) for leaf in range(2000, 2200)],
        (5000, 5001),
        (5001, 5000),
    ]
    rows_by_label = grouped(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect(),
        "label",
    )
    actual = {frozenset(row.node for row in rows) for rows in rows_by_label.values()}
    assert actual == set(
        map(frozenset, [chain, [-1, *range(2000, 2200)], [5000, 5001]])
    )
