"""Lock-based throttling: an accepted row locks out subsequent rows, and rejected rows do not extend the lock.

Acceptance depends on the last accepted row, so it cannot be expressed as a window function. Instead, Spark sorts
each sequence and a short loop scans it. Hot keys are processed in parallel even if their events have no gaps: each
slice first computes its exit state for every possible entry state, these compact transition tables are chained to
find each slice's actual entry state, and then all slices are scanned in parallel.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from siteloom.functions.events import EVENT_ORDER, LOCK_MS
from siteloom.functions.times import epoch_micros
from siteloom.operators.groups import fold_groups, python_values
from siteloom.operators.sequences import Sequences
from siteloom.operators.slices import SLICE_COLUMN

# Sentinel for rows that do not request the lock. It is below even the initial lock expiry, so they are never accepted.
_NO_REQUEST = -(2**63)
_UNLOCKED = _NO_REQUEST + 1
_REQUEST_COLUMNS = ["_at", "_until", "_closes"]
_ENTRY_STATE_COLUMNS = ["_entry_until", "_entry_open"]
_TRANSITION_SCHEMA = pa.struct(
    {"piece_no": pa.int64(), "if_open": pa.bool_(), "up_to": pa.int64()}
    | {"exit_until": pa.int64(), "exit_open": pa.bool_()}
)


def accept_under_lock(
    sequences: Sequences, arrival: Column, expiry: Column, closes: Column | bool = False
) -> Sequences:
    """Add an ``accepted`` flag and ``locked_until``, the ``expiry`` of the most recently accepted row.

    A row is accepted if its ``arrival`` is at or after the last accepted row's ``expiry``. Both must be integers
    that are non-decreasing within a sequence; rows with a null ``arrival`` pass through unaccepted. A row with
    ``closes`` set also requires the last accepted row to be a non-closing row.
    """
    requests = sequences.with_columns(_at=arrival, _until=expiry, _closes=F.lit(closes))
    unsliced_df = _evaluate_requests(
        requests,
        requests.whole.withColumns(dict.fromkeys(_ENTRY_STATE_COLUMNS, F.lit(None))),
        requests.keys,
    )
    if requests.hot is None:
        return replace(sequences, whole=unsliced_df)
    hot_df = _evaluate_requests(
        requests,
        requests.hot_with(_compute_entry_states(requests)),
        requests.slice_keys,
    )
    return replace(sequences, whole=unsliced_df, hot=hot_df)


def accept_with_fixed_lock(
    sequences: Sequences, ts: Column, lock_ms: int, closes: Column | bool = False
) -> Sequences:
    """Apply ``accept_under_lock`` with each accepted event holding the lock for ``lock_ms`` from its ``ts``."""
    if lock_ms < 1:
        raise ValueError("A lock must last at least 1 ms")
    ts_micros = epoch_micros(ts)
    return accept_under_lock(sequences, ts_micros, ts_micros + lock_ms * 1000, closes)


def throttle(
    events: DataFrame, keys: Sequence[str], lock_ms: int = LOCK_MS
) -> DataFrame:
    """Deduplicate events and flag each as ``accepted`` if at least ``lock_ms`` after its key's last accepted event.

    All events covered by one lock, including the event that acquired it, share the same ``locked_until``.
    """
    return accept_with_fixed_lock(
        Sequences.of_log(events, keys, EVENT_ORDER), F.col("ts"), lock_ms
    ).rows


def _evaluate_requests(
    requests: Sequences, df: DataFrame, parts: Sequence[str]
) -> DataFrame:
    """Sort and scan each group keyed by ``parts``, starting from its entry state (unlocked by default)."""
    sorted_df = requests.shuffled(df, parts).sortWithinPartitions(
        *parts, *requests.order
    )
    defaults = {
        "_at": _NO_REQUEST,
        "_until": 0,
        "_closes": 0,
        "_entry_until": _UNLOCKED,
        "_entry_open": 0,
    }
    bigint_cols = {
        name: F.coalesce(F.col(name).cast("bigint"), F.lit(default))
        for name, default in defaults.items()
    }
    decision_schema = StructType.fromDDL("accepted boolean, locked_until bigint")
    schema = StructType(
        sorted_df.drop(*bigint_cols).schema.fields + decision_schema.fields
    )
    return sorted_df.withColumns(bigint_cols).mapInArrow(
        partial(_evaluate_partition, parts), schema
    )


def _evaluate_partition(
    parts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accept or reject a partition's sorted rows, carrying only the current group's lock state between batches."""
    current_key = None
    locked_until = _UNLOCKED
    is_open = False
    for batch in batches:
        row_keys = zip(*(python_values(batch[name]) for name in parts))
        columns = (
            batch[name].to_numpy().tolist()
            for name in _REQUEST_COLUMNS + _ENTRY_STATE_COLUMNS
        )
        accepted, lock_expiries = [], []
        for key, arrival, expiry, closes, entry_until, entry_open in zip(
            row_keys, *columns
        ):
            if key != current_key:
                current_key = key
                locked_until = entry_until
                is_open = bool(entry_open)
            is_accepted = arrival >= locked_until and (is_open or not closes)
            if is_accepted:
                locked_until, is_open = expiry, not closes
            accepted.append(is_accepted)
            lock_expiries.append(locked_until)
        output_batch = batch.drop_columns(
            _REQUEST_COLUMNS + _ENTRY_STATE_COLUMNS
        ).append_column("accepted", pa.array(accepted, pa.bool_()))
        yield output_batch.append_column(
            "locked_until", pa.array(lock_expiries, pa.int64())
        )


def _compute_entry_states(requests: Sequences) -> DataFrame:
    """Compute the lock state at the start of each slice."""
    slice_keys = requests.slice_keys
    hot_requests = requests.shuffled(
        requests.hot.where(F.col("_at").isNotNull()), slice_keys
    )
    sorted_df = hot_requests.sortWithinPartitions(*slice_keys, *requests.order).select(
        *slice_keys, *_REQUEST_COLUMNS
    )
    schema = StructType(
        sorted_df.select(*slice_keys).schema.fields
        + from_arrow_type(_TRANSITION_SCHEMA).fields
    )
    return fold_groups(
        sorted_df.mapInArrow(partial(_summarize_chunks, slice_keys), schema),
        requests.keys,
        [SLICE_COLUMN, *_TRANSITION_SCHEMA.names],
        _propagate_lock_state,
        f"{SLICE_COLUMN} int, _entry_until bigint, _entry_open boolean",
        order=[SLICE_COLUMN, "piece_no", "up_to"],
    )


def _summarize_chunks(
    parts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield state transitions for each chunk of a sorted slice, holding one batch in memory for any slice size."""
    chunk_counter = count()
    for batch in batches:
        offset = 0
        for _, rows in groupby(zip(*(python_values(batch[name]) for name in parts))):
            chunk, chunk_no = batch.slice(offset, sum(1 for _ in rows)), next(
                chunk_counter
            )
            exit_states = _compute_exit_states(
                *(
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in _REQUEST_COLUMNS
                )
            )
            transitions = pa.array(
                [(chunk_no, *exit_state) for exit_state in exit_states],
                _TRANSITION_SCHEMA,
            )
            keys = [pa.repeat(chunk[name][0], len(transitions)) for name in parts]
            yield pa.record_batch(
                [*keys, *transitions.flatten()], [*parts, *_TRANSITION_SCHEMA.names]
            )
            offset += len(chunk)


def _compute_exit_states(
    arrivals: np.ndarray, expiries: np.ndarray, closes: np.ndarray
) -> Iterator[tuple]:
    """Yield a chunk's exit state for each entry state, given as ``if_open`` and a maximum lock expiry ``up_to``.

    Only a row within one lock duration of the start can be accepted first, and the acceptance chains from those
    rows converge quickly, so the output is much smaller than the chunk.
    """
    n = len(arrivals)
    index = np.arange(n)
    next_opening = np.minimum.accumulate(
        np.append(np.where(closes, n, index), n)[::-1]
    )[::-1]
    next_unlocked = np.maximum(np.searchsorted(arrivals, expiries), index + 1)
    successor = np.where(closes, next_opening[next_unlocked], next_unlocked)
    chain_end = np.where(successor == n, index, successor)
    for _ in range(n.bit_length()):
        chain_end = chain_end[chain_end]
    entry_arrivals, entry_indices = np.unique(
        arrivals[: next_unlocked[0] + 1], return_index=True
    )
    for entry_open, first_accepted in (
        (True, entry_indices),
        (False, next_opening[entry_indices]),
    ):
        last_accepted = chain_end[first_accepted[first_accepted < n]]
        for run_end in np.flatnonzero(np.diff(last_accepted, append=-1)):
            exit_index = last_accepted[run_end]
            yield entry_open, int(entry_arrivals[run_end]), int(
                expiries[exit_index]
            ), not closes[exit_index]


def _propagate_lock_state(reports: Iterator[tuple]) -> Iterator[tuple]:
    """Chain a key's transitions to yield each slice's entry state. Chunks that accept no rows leave it unchanged."""
    locked_until, is_open = _UNLOCKED, False
    for slice_no, slice_transitions in groupby(
        reports, lambda transition: transition[0]
    ):
        yield slice_no, locked_until, is_open
        for _, chunk_transitions in groupby(
            slice_transitions, lambda transition: transition[1]
        ):
            for (
                *_,
                entry_open,
                max_entry_until,
                exit_until,
                exit_open,
            ) in chunk_transitions:
                if entry_open == is_open and locked_until <= max_entry_until:
                    locked_until, is_open = exit_until, exit_open
                    break
