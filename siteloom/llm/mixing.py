"""Mix sources to target weights by sampling whole documents to fill each source's token budget."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.text import null_to_empty
from siteloom.llm.frames import nest_columns, unnest_columns
from siteloom.llm.ranking import SeededOrder
from siteloom.operators.groups import fold_groups
from siteloom.operators.sequences import Sequences, place
from siteloom.sources.scratch import materialize

# Tokens of each budget reserved for the knapsack step. The rest is allocated proportionally across document sizes.
KNAPSACK_TOKENS = 2**16


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "unnamed": F.col("source").isNull()})
    )
    numbered = (
        Sequences.of(materialize(sources), ["all"], ["unnamed", "source"])
        .running(place=place())
        .rows
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``source`` and a ``size`` in tokens, and is scanned twice. The overall budget,
    ``volume`` times the total size, is split across sources by their ``weight`` in ``weights``. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source is repeated for as
    many full epochs as fit its target. For the remainder, ``fit_budget`` sets a quota per document size, and documents
    are sampled in a seeded order.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for
    one source are summed. A null or negative size counts as 0; such documents appear only in full epochs. Rows with
    null or duplicate ids are separate documents. The result is deterministic regardless of row order or partitioning.
    The three output columns are overwritten if present, others are preserved, and empty input gives empty output.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    order = SeededOrder.of(
        docs,
        F.struct(source_key, size.alias("size")),
        F.xxhash64(F.lit(seed), "doc_id"),
    )
    histogram = order.histogram().select("cell.*", "n_rows")
    source_sizes = histogram.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight")
    )
    cells = histogram.join(
        _with_source_targets(sources, volume, max_epochs), "origin"
    ).select("origin.source", "*")
    quotas = fold_groups(
        cells,
        ["source", "source_size", "target", "epochs"],
        ["size", "n_rows", "budget"],
        partial(_compute_quotas, seed=seed),
        "size bigint, quota bigint",
    )
    ranked = order.ranked(quotas.withColumn("cell", F.struct(source_key, "size")))
    copies = F.col("epochs") + (F.col("rank") < F.col("quota")).cast("int")
    return unnest_columns(
        ranked.withColumn("copies", copies), "source_size", "target", "copies"
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return unnest_columns(
        nest_columns(mixed.where("copies > 0"), epoch=epochs), "epoch"
    )


def fit_budget(histogram: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """Return how many documents of each size to sample from ``histogram`` so that their sizes sum to ``budget``.

    All but ``KNAPSACK_TOKENS`` of the budget is filled by sampling every size at the same rate, which preserves the
    length distribution. A bounded knapsack fills the rest exactly, or as closely as the remaining documents allow.
    """
    total_tokens = sum(size * count for size, count in histogram.items())
    proportional_budget = max(0, budget - KNAPSACK_TOKENS)
    carry = 0
    quotas = dict.fromkeys(histogram, 0)
    sizes = sorted(filter(None, histogram), reverse=True)
    for size in sizes:
        carry += proportional_budget * size * histogram[size]
        quotas[size] = min(histogram[size], carry // (size * total_tokens))
        carry -= quotas[size] * size * total_tokens
    bundles = [
        (size, count)
        for size in sizes
        for count in _binary_split(histogram[size] - quotas[size])
    ]
    np.random.default_rng(seed).shuffle(bundles)
    remaining_budget = budget - sum(size * count for size, count in quotas.items())
    for index in _closest_subset_sum(
        [size * count for size, count in bundles], remaining_budget
    ):
        size, count = bundles[index]
        quotas[size] += count
    return quotas


def _with_source_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add each source's token ``target``, split into full ``epochs`` and a remaining ``budget``."""
    max_tokens = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= max_tokens
        remaining_tokens = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, max_tokens).otherwise(0)
        )
        next_rate = sources.select(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= tokens_per_weight:
            break
        tokens_per_weight = next_rate
    targets = sources.withColumn(
        "target", F.least(weight * tokens_per_weight, max_tokens)
    )
    tokens = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    return targets.withColumns(
        {
            "epochs": ((tokens - tokens % size) / size).cast("int"),
            "budget": tokens % size,
        }
    )


def _compute_quotas(cells: Iterator[tuple], seed: int) -> Iterator[tuple]:
    """Compute one source's quotas. The input is small: n tokens give fewer than sqrt(2n) distinct sizes."""
    sizes, counts, budgets = zip(*cells)
    return iter(fit_budget(dict(zip(sizes, counts)), budgets[0], seed).items())


def _binary_split(count: int) -> Iterator[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, so that every smaller number is a subset sum."""
    part = 1
    while count > 0:
        yield min(part, count)
        count -= part
        part *= 2


def _closest_subset_sum(values: list[int], target: int) -> Iterator[int]:
    """Yield the indices of the values whose sum is closest to ``target``, preferring the smaller sum on ties."""
    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for index, value in enumerate(values):
        if reachable[target]:
            break
        new_sums = np.flatnonzero(reachable[:-value] & ~reachable[value:]) + value
        reachable[new_sums], backpointers[new_sums] = True, index
    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - target).argmin()]
    while remaining:
        yield int(backpointers[remaining])
        remaining -= values[backpointers[remaining]]
