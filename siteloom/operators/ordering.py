"""Reorder sibling blocks: move them to the front, restore their order, or replay a log of moves.

Siblings share a ``parent_id`` and their saved order is ``pos``, then ``block_id``. Root blocks have no siblings and
are excluded from the output. Positions are zero-based.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.times import epoch_micros
from siteloom.operators.groups import fold_groups
from siteloom.operators.joins import skew_join
from siteloom.operators.sequences import (
    Sequences,
    next_value,
    latest,
    place,
    remaining_sum,
)
from siteloom.session import get_max_task_rows
from siteloom.sources.scratch import materialize

SAVED_ORDER = ("pos", "block_id")
CALL_ORDER = ("ts", "call_id")


def prioritize(blocks: DataFrame, condition: Column) -> DataFrame:
    """Move blocks matching ``condition`` to the front one at a time, which reverses their relative order.

    Returns each block's ``old_pos`` and ``new_pos``. A block ends up behind every later sibling that is moved.
    """
    siblings = _filter_child_blocks(blocks).select(
        "parent_id", *SAVED_ORDER, condition.eqNullSafe(True).alias("moves")
    )
    ranked = Sequences.of(siblings, ["parent_id"], SAVED_ORDER).running(
        old_pos=place(), overtaken_by=remaining_sum(F.col("moves"))
    )
    old_pos = F.col("old_pos").cast("int")
    new_pos = F.col("overtaken_by").cast("int") + F.when(F.col("moves"), 0).otherwise(
        old_pos
    )
    return ranked.rows.select(
        "block_id", "parent_id", old_pos, new_pos.alias("new_pos")
    )


def restore_order(blocks: DataFrame, calls: DataFrame) -> DataFrame:
    """Restore the saved order, keeping blocks ``raised`` by their last call at the front, most recent first."""
    last_calls = calls.groupBy("block_id").agg(
        F.max(F.struct(*CALL_ORDER, "to_front")).alias("last_call")
    )
    is_raised = F.col("last_call.to_front").eqNullSafe(True)

    def to_descending_key(value: Column) -> Column:
        return F.when(is_raised, F.bitwise_not(value)).otherwise(0)

    siblings = (
        _filter_child_blocks(blocks)
        .join(last_calls, "block_id", "left")
        .select(
            "parent_id",
            (~is_raised).alias("resting"),
            to_descending_key(epoch_micros(F.col("last_call.ts"))).alias("age"),
            to_descending_key(F.col("last_call.call_id")).alias("call_age"),
            *SAVED_ORDER,
        )
    )
    ordered = Sequences.of(
        materialize(siblings),
        ["parent_id"],
        ["resting", "age", "call_age", *SAVED_ORDER],
    )
    ranked = ordered.running(new_pos=place()).rows
    return ranked.select(
        "block_id",
        "parent_id",
        (~F.col("resting")).alias("raised"),
        F.col("new_pos").cast("int"),
    )


def replay_moves(blocks: DataFrame, calls: DataFrame) -> DataFrame:
    """Replay a log of moves and return each block's ``final_pos`` and remaining ``anchor_id``.

    Moving a block to the front records its previous sibling as its anchor. Moving it back reinserts it after the
    anchor's current position. Each move depends on earlier ones, so a single task replays each parent's calls in
    order. That task receives only the calls, never the full sibling list, and at most ``get_max_task_rows`` of them.
    Longer logs are compacted and applied in sequential batches, each rewriting only the sibling lists it affects.
    """
    siblings = _filter_child_blocks(blocks).select(
        "parent_id", *SAVED_ORDER, F.lit(None).cast("bigint").alias("anchor_id")
    )
    distinct_calls = (
        calls.select("block_id", *CALL_ORDER, "to_front")
        .fillna({"to_front": False})
        .distinct()
    )
    moves = materialize(
        skew_join(
            distinct_calls, siblings.select("block_id", "parent_id"), ["block_id"]
        )
    )
    first_batch, *remaining_batches = _split_into_batches(moves)
    finalized = []
    state = _apply_move_batch(siblings, first_batch)
    for batch in remaining_batches:
        snapshot = materialize(state)
        affected_parents = batch.select("parent_id").distinct()
        finalized.append(
            skew_join(snapshot, affected_parents, ["parent_id"], "left_anti")
        )
        state = _apply_move_batch(
            skew_join(snapshot, affected_parents, ["parent_id"], "left_semi"), batch
        )
    final_state = reduce(DataFrame.unionByName, [*finalized, state])
    return final_state.select(
        "block_id",
        "parent_id",
        F.col("pos").cast("int").alias("final_pos"),
        "anchor_id",
    )


def _filter_child_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("parent_id").isNotNull())


def _split_into_batches(moves: DataFrame) -> list[DataFrame]:
    """Split moves into sequential batches with at most ``get_max_task_rows`` moves per parent."""
    size = get_max_task_rows(moves.sparkSession)
    if _max_moves_per_parent(moves) <= size:
        return [moves]
    numbered = materialize(
        _compact_moves(Sequences.of(moves, ["parent_id"], CALL_ORDER))
        .running(turn=place())
        .rows
    )
    offsets = range(0, _max_moves_per_parent(numbered), size)
    return [
        numbered.where(F.col("turn").between(start, start + size - 1)).select(
            *moves.columns
        )
        for start in offsets
    ]


def _max_moves_per_parent(moves: DataFrame) -> int:
    return (
        moves.groupBy("parent_id").count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )


def _compact_moves(moves: Sequences) -> Sequences:
    """Compact consecutive calls on a block to the last move back and the final call; the rest cancel out."""
    next_call = next_value(F.struct("block_id", "to_front"))
    is_same_block = F.col("next_call.block_id").eqNullSafe(F.col("block_id"))
    return (
        moves.running(next_call=next_call)
        .where(~(is_same_block & F.col("to_front")))
        .running(next_call=next_call)
        .where(~is_same_block | F.col("next_call.to_front"))
    )


def _apply_move_batch(siblings: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply a batch of moves and return the siblings with updated ``pos`` and ``anchor_id``."""
    ranked = Sequences.of(siblings, ["parent_id"], SAVED_ORDER).running(
        place=place(), before_id=latest(F.col("block_id"), inclusive=False)
    )
    positions = materialize(ranked.rows.drop("pos"))
    anchors = positions.select(
        F.col("block_id").alias("anchor_id"), F.col("place").alias("anchor_place")
    )
    enriched = skew_join(
        skew_join(moves.drop("parent_id"), positions, ["block_id"]),
        anchors,
        ["anchor_id"],
        "left",
    )
    run_shifts = fold_groups(
        enriched,
        ["parent_id"],
        ["to_front", "place", "block_id", "before_id", "anchor_place", "anchor_id"],
        _replay_sibling_moves,
        "place bigint, shift bigint, was_called boolean, new_anchor_id bigint",
        order=CALL_ORDER,
    )
    joined = positions.join(run_shifts, ["parent_id", "place"], "left")
    shifted = Sequences.of(joined, ["parent_id"], ["place"], like=positions).running(
        run_shift=latest(F.col("shift"))
    )
    return shifted.rows.select(
        "parent_id",
        (F.col("place") + F.zeroifnull("run_shift")).alias("pos"),
        "block_id",
        F.when(F.col("was_called"), F.col("new_anchor_id"))
        .otherwise(F.col("anchor_id"))
        .alias("anchor_id"),
    )


def _replay_sibling_moves(calls: Iterator[tuple]) -> Iterator[tuple]:
    """Replay one parent's calls on a doubly linked list of contiguous block runs and yield each run's shift.

    A run ends at a block targeted by a call, at that block's predecessor or at an anchor, and is keyed by its end
    position. Blocks after the last run never move.
    """
    head = -1
    moves, id_by_pos, anchors = [], {head: None}, {}
    for to_front, pos, block_id, prev_id, anchor_pos, anchor_id in calls:
        moves.append((to_front, pos))
        id_by_pos.update({pos: block_id, pos - 1: prev_id})
        anchors[pos] = anchor_pos
        if anchor_pos is not None:
            id_by_pos[anchor_pos] = anchor_id
    run_ends = sorted(id_by_pos)
    next_run = dict(pairwise([*run_ends, None]))
    prev_run = {successor: predecessor for predecessor, successor in next_run.items()}
    start_pos = {
        successor: predecessor + 1 for predecessor, successor in next_run.items()
    }

    for to_front, run in moves:
        if to_front and anchors[run] is None and prev_run[run] != head:
            anchors[run], insert_after = prev_run[run], head
        elif not to_front and anchors[run] is not None:
            anchors[run], insert_after = None, anchors[run]
        else:
            continue
        next_run[prev_run[run]], prev_run[next_run[run]] = next_run[run], prev_run[run]
        prev_run[run], next_run[run] = insert_after, next_run[insert_after]
        prev_run[next_run[run]] = next_run[insert_after] = run

    run, new_pos = next_run[head], 0
    while run is not None:
        yield start_pos[run], new_pos - start_pos[run], run in anchors, id_by_pos.get(
            anchors.get(run)
        )
        run, new_pos = next_run[run], new_pos + run - start_pos[run] + 1
    yield new_pos, 0, False, None
