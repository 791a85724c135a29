"""Property-based tests comparing executor-side algorithms with brute-force references. No Spark session is needed."""

from itertools import accumulate, batched

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siteloom.operators import graphs, locks, ordering
from tests.expected.links import shortest_path_lengths

thorough_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@thorough_settings
@given(
    steps=st.lists(
        st.tuples(st.integers(0, 4), st.booleans()), min_size=8, max_size=60
    ),
    lock=st.integers(1, 9),
    slice_size=st.integers(1, 12),
    batch_size=st.integers(1, 20),
)
def test_propagating_chunk_summaries_yields_initial_lock_state_per_slice(
    steps, lock, slice_size, batch_size
):
    timestamps = accumulate(gap for gap, _ in steps)
    slices = list(
        batched(
            [(ts, ts + lock, is_close) for ts, (_, is_close) in zip(timestamps, steps)],
            slice_size,
        )
    )
    expected = []
    locked_until = locks._UNLOCKED
    is_open = False
    for slice_no, rows in enumerate(slices):
        expected.append((slice_no, locked_until, is_open))
        for ts, expires_at, is_close in rows:
            if ts >= locked_until and (is_open or not is_close):
                locked_until, is_open = expires_at, not is_close

    requests = [
        (slice_no, *row) for slice_no, rows in enumerate(slices) for row in rows
    ]
    batches = [
        pa.record_batch([*zip(*batch)], ["slice", *locks._REQUEST_COLUMNS])
        for batch in batched(requests, batch_size)
    ]
    summaries = [
        tuple(row.values())
        for batch in locks._summarize_chunks(["slice"], batches)
        for row in batch.to_pylist()
    ]
    summaries.sort(key=lambda summary: (summary[1], summary[3]))
    assert list(locks._propagate_lock_state(iter(summaries))) == expected


@thorough_settings
@given(
    calls=st.lists(st.tuples(st.booleans(), st.integers(0, 9)), min_size=1, max_size=30)
)
def test_replay_sibling_moves_matches_list_based_reference(calls):
    blocks, anchors = list(range(12)), {}
    for to_front, block in calls:
        if to_front and block not in anchors and blocks[0] != block:
            anchors[block] = blocks[blocks.index(block) - 1]
            blocks.remove(block)
            blocks.insert(0, block)
        elif not to_front and block in anchors:
            blocks.remove(block)
            blocks.insert(blocks.index(anchors.pop(block)) + 1, block)

    runs = list(
        ordering._replay_sibling_moves(
            (to_front, pos, pos, pos - 1 if pos else None, None, None)
            for to_front, pos in calls
        )
    )
    positions = [
        block + max(run for run in runs if run[0] <= block)[1] for block in range(12)
    ]
    assert positions == [blocks.index(block) for block in range(12)]
    assert {
        start: anchor for start, _, _, anchor in runs if anchor is not None
    } == anchors


@thorough_settings
@given(
    edges=st.sets(
        st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=5, max_size=25
    )
)
def test_nodes_share_scc_iff_mutually_reachable(edges):
    adjacency = {node: {dst for src, dst in edges if src == node} for node in range(10)}
    reachable = {
        node: {node, *shortest_path_lengths(adjacency, node)} for node in adjacency
    }
    labels = dict(
        graphs._kosaraju_scc(iter([*edges, *[(node, None) for node in adjacency]]))
    )
    for node in adjacency:
        mutually_reachable = {
            other for other in reachable[node] if node in reachable[other]
        }
        assert {
            other for other in adjacency if labels[other] == labels[node]
        } == mutually_reachable
