"""Detect hot keys (keys with too many rows for one task) and range-partition their rows into evenly sized slices."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteloom.session import get_hot_key_rows, get_slice_rows
from siteloom.sources.scratch import materialize, materialize_and_count
from siteloom.sources.tables import estimate_size_bytes

SLICE_COLUMN = "_slice"

# Slice size is scaled up to stay within this count, which bounds every table that has one row per slice.
MAX_SLICES = 200_000
SAMPLES_PER_SLICE = 32
# Approximate minimum on-disk size of a row's key and order columns. Inputs too small for a hot key are not sampled.
BYTES_PER_POSITION = 4


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return regular-key rows, hot-key rows with their slice number (None if no key is hot) and an estimated row count.

    Hot keys are detected by sampling. If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``like`` with
    the same key and order columns, such as the source scan. Sampling affects load balancing only, never results.
    The count is 0 if the input is too small to be sampled.
    """
    boundaries, n_rows = _sample_slice_boundaries(
        (rows if like is None else like).select(*keys, *order), keys, order
    )
    boundaries_arrow = None if boundaries is None else boundaries.toArrow()
    if not boundaries_arrow:
        return rows, None, n_rows
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(boundaries_arrow, boundaries.schema)
    )
    max_boundaries = pc.max(pc.list_value_length(boundaries_arrow["_cuts"])).as_py()
    source = rows if like is None else materialize(rows)
    hot_rows = _assign_slice_numbers(
        source.join(hot_keys, list(keys)), order, max_boundaries
    )
    regular_rows = source.join(hot_keys, list(keys), "left_anti")
    return (
        regular_rows.select(*rows.columns),
        hot_rows.select(*rows.columns, SLICE_COLUMN),
        n_rows,
    )


def _sample_slice_boundaries(
    positions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries (``_cuts``) for each hot key and the estimated total row count.

    The boundaries are None if the input is too small to contain a hot key.
    """
    hot_key_threshold = get_hot_key_rows(positions.sparkSession)
    rows_per_slice = get_slice_rows(positions.sparkSession)
    if estimate_size_bytes(positions) < hot_key_threshold * BYTES_PER_POSITION:
        return None, 0
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample, n_samples = materialize_and_count(
        positions.sample(samples_per_slice / rows_per_slice, seed=0)
    )
    n_slices = n_samples / samples_per_slice
    n_rows = int(n_slices * rows_per_slice)
    if n_rows < hot_key_threshold:
        return None, n_rows
    scale_factor = max(1.0, n_slices / MAX_SLICES)
    boundaries = (
        sample.sample(1 / scale_factor, seed=1)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .where(F.col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .where(F.size("_cuts") * (rows_per_slice * scale_factor) >= hot_key_threshold)
    )
    return boundaries, n_rows


def _assign_slice_numbers(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Set each row's slice number to the count of ``_cuts`` boundaries at or before it, using binary search."""
    sliced_rows = rows.withColumn(SLICE_COLUMN, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        at_or_after_boundary = F.get(
            "_cuts", F.col(SLICE_COLUMN) + (2**power - 1)
        ) <= F.struct(*order)
        sliced_rows = sliced_rows.withColumn(
            SLICE_COLUMN,
            F.col(SLICE_COLUMN) + F.when(at_or_after_boundary, 2**power).otherwise(0),
        )
    return sliced_rows
