"""Compute roots, depths, subtree sizes and document order for forests stored as parent pointers.

A site usually has few blocks, which only reference each other, so a single task can traverse them after one shuffle by
site. This is checked first. The remaining sites use distributed pointer doubling, which never collects a tree into one
task: each join doubles a pointer's distance, so the iteration count is logarithmic in depth, regardless of tree size.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteloom.operators.groups import fold_groups
from siteloom.operators.joins import skew_join
from siteloom.operators.ordering import SAVED_ORDER
from siteloom.operators.sequences import Sequences, total
from siteloom.session import get_max_task_rows
from siteloom.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_count,
)

_ORDER_SCHEMA = "block_id bigint, attached boolean, root_id bigint, depth int, subtree_size bigint, doc_order bigint"


def compute_tree_order(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``root_id``, ``depth``, ``subtree_size`` and ``doc_order`` (preorder index in its tree).

    If a block's ancestor chain leads to a missing block or a cycle, ``attached`` is false and all four are null.
    """
    multi_task_sites, n_sites = materialize_and_count(_find_multi_task_sites(blocks))
    if not n_sites:
        return _order_per_site(blocks)
    single_task_order = _order_per_site(
        skew_join(blocks, multi_task_sites, ["site_id"], "left_anti")
    )
    multi_task_blocks = skew_join(
        blocks, multi_task_sites, ["site_id"], "left_semi"
    ).select("parent_id", *SAVED_ORDER)
    return single_task_order.unionByName(
        _order_by_pointer_doubling(materialize(multi_task_blocks))
    )


def _find_multi_task_sites(blocks: DataFrame) -> DataFrame:
    """Return sites that have too many blocks for a single task or share a tree with another site."""
    parents = blocks.select(
        F.col("block_id").alias("parent_id"), F.col("site_id").alias("parent_site")
    )
    parent_refs = blocks.select("site_id", "parent_id").dropna().distinct()
    cross_site = skew_join(parent_refs, parents, ["parent_id"]).where(
        F.col("site_id") != F.col("parent_site")
    )
    oversized = (
        blocks.groupBy("site_id")
        .count()
        .where(F.col("count") > get_max_task_rows(blocks.sparkSession))
    )
    return (
        oversized.select("site_id")
        .union(cross_site.select(F.explode(F.array("site_id", "parent_site"))))
        .distinct()
    )


def _order_per_site(blocks: DataFrame) -> DataFrame:
    ordered = fold_groups(
        blocks,
        ["site_id"],
        ["block_id", "parent_id"],
        _traverse_trees,
        _ORDER_SCHEMA,
        order=SAVED_ORDER,
    )
    return ordered.drop("site_id")


def _traverse_trees(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Traverse each tree depth-first, yielding blocks in postorder, then yield unreachable blocks as detached."""
    children = defaultdict(list)
    for block_id, parent_id in blocks:
        children[parent_id].append(block_id)
    for root_id in children.pop(None, ()):
        stack = [(root_id, 0, iter(children.pop(root_id, ())))]
        n_visited = 1
        while stack:
            block_id, doc_order, unvisited = stack[-1]
            if (child_id := next(unvisited, None)) is None:
                stack.pop()
                yield block_id, True, root_id, len(
                    stack
                ), n_visited - doc_order, doc_order
            else:
                stack.append((child_id, n_visited, iter(children.pop(child_id, ()))))
                n_visited += 1
    yield from (
        (block_id, False, None, None, None, None)
        for siblings in children.values()
        for block_id in siblings
    )


def _order_by_pointer_doubling(blocks: DataFrame) -> DataFrame:
    tree_stats, n_iterations = _compute_tree_stats(blocks)
    is_attached = F.col("root_id").isNotNull()
    roots = tree_stats.where(F.col("parent_id").isNull()).withColumn(
        "doc_order", F.lit(0).cast("bigint")
    )
    ordered = _compute_descendant_order(
        tree_stats.where(is_attached & F.col("parent_id").isNotNull()), n_iterations
    )
    attached = roots.unionByName(ordered, allowMissingColumns=True).select(
        "block_id",
        is_attached.alias("attached"),
        "root_id",
        F.col("depth").cast("int"),
        "subtree_size",
        "doc_order",
    )
    detached = tree_stats.where(~is_attached).select(
        "block_id", is_attached.alias("attached")
    )
    return attached.unionByName(detached, allowMissingColumns=True)


def _compute_tree_stats(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return roots, depths and subtree sizes, along with the number of pointer doubling iterations used.

    After k iterations, ``jump`` is the ancestor 2^k levels up, the root is known for blocks with depth below 2^k, and
    ``subtree_size`` counts blocks less than 2^k levels down. Cycles never reach a root and need no special handling.
    """
    is_root = F.col("parent_id").isNull()
    state = blocks.select(
        "parent_id",
        *SAVED_ORDER,
        F.col("parent_id").alias("jump"),
        F.when(is_root, F.col("block_id")).alias("root_id"),
        (~is_root).cast("bigint").alias("depth"),
        F.lit(1).cast("bigint").alias("subtree_size"),
    )
    checkpoint = IterationCheckpoint()
    n_iterations = 0
    should_continue = True
    while should_continue:
        n_iterations += 1
        size_deltas = state.groupBy(F.col("jump").alias("block_id")).agg(
            F.sum("subtree_size").alias("further_down")
        )
        joined = _join_jump_ancestor(state, "root_id", "depth").join(
            size_deltas, "block_id", "left"
        )
        state, should_continue = checkpoint.store_counting(
            joined.select(
                "parent_id",
                *SAVED_ORDER,
                "above.jump",
                F.coalesce("root_id", "above.root_id").alias("root_id"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
                (F.col("subtree_size") + F.zeroifnull("further_down")).alias(
                    "subtree_size"
                ),
            ),
            F.col("root_id").isNotNull() & (F.col("depth") == 2**n_iterations - 1),
        )
    return state, n_iterations


def _compute_descendant_order(children: DataFrame, n_iterations: int) -> DataFrame:
    """Compute ``doc_order`` by summing offsets up to the root, each being 1 + the preceding siblings' subtree sizes."""
    offsets = Sequences.of(children, ["parent_id"], SAVED_ORDER).running(
        skipped=total(F.col("subtree_size"), inclusive=False)
    )
    tree_cols = ["block_id", "root_id", "depth", "subtree_size"]
    jump = F.when(F.col("depth") > 1, F.col("parent_id"))
    state = offsets.rows.select(
        *tree_cols, jump.alias("jump"), (F.col("skipped") + 1).alias("doc_order")
    )
    checkpoint = IterationCheckpoint()
    for _ in range(n_iterations):
        doc_order = (F.col("doc_order") + F.zeroifnull("above.doc_order")).alias(
            "doc_order"
        )
        state = _join_jump_ancestor(checkpoint.store(state), "doc_order").select(
            *tree_cols, "above.jump", doc_order
        )
    return state


def _join_jump_ancestor(state: DataFrame, *columns: str) -> DataFrame:
    """Add the ancestor referenced by ``jump`` as the ``above`` struct. Rows with a null ``jump`` skip the join."""
    ancestors = state.select(
        F.col("block_id").alias("jump"), F.struct("jump", *columns).alias("above")
    )
    joined = skew_join(
        state.where(F.col("jump").isNotNull()), ancestors, ["jump"], "left"
    )
    return joined.unionByName(
        state.where(F.col("jump").isNull()), allowMissingColumns=True
    )
