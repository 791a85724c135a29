"""Compute percentiles, distinct counts and frequent values, exactly or from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteloom.functions.collections import literal_array
from siteloom.operators.sequences import Sequences, remaining_sum, total
from siteloom.operators.variants import fan_out
from siteloom.sources.scratch import materialize

# 2^14 registers: a standard error of 0.8% in at most 16 kB, and only a few bytes at low cardinality.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return nearest-rank percentiles (``p50`` etc.) and non-null/null counts (``n_known``, ``n_unknown``) per key.

    Uses a sorted histogram because Spark's built-in exact percentile holds all of a key's values in memory.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("n")).otherwise(0)
    histogram = materialize(df.groupBy(key_col, value_col).agg(F.count("*").alias("n")))
    cumulative_counts = Sequences.of(histogram, [key_col], [value_col]).running(
        up_to=total(non_null_count), above=remaining_sum(non_null_count)
    )

    def compute_percentile(percentile: int) -> Column:
        at_or_above_rank = (
            F.col("up_to") * 100 >= (F.col("up_to") + F.col("above")) * percentile
        )
        return F.min(F.when(at_or_above_rank, F.col(value_col))).alias(f"p{percentile}")

    return cumulative_counts.rows.groupBy(key_col).agg(
        F.sum(non_null_count).alias("n_known"),
        F.sum(F.col("n") - non_null_count).alias("n_unknown"),
        *map(compute_percentile, percentiles),
    )


def approx_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per key and ``percentile`` with the exact non-null count ``n`` and an observed value near that rank."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = df.groupBy(key_col).agg(
        F.count(value_col).alias("n"), estimates.alias(value_col)
    )
    return summary.select(
        key_col,
        "n",
        F.inline(F.arrays_zip(literal_array(percentiles), value_col)).alias(
            "percentile", value_col
        ),
    )


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Duplicate values have no effect."""
    return F.hll_sketch_agg(value_col, DISTINCT_SKETCH_BITS)


def rolling_distinct(
    sketches: DataFrame, key_col: str, date_col: str, days: int
) -> DataFrame:
    """Estimate daily (``on_date``) and trailing (``in_window``) distinct counts from one ``sketch`` per key and date."""
    exploded = fan_out(sketches, "age", range(days)).withColumn(
        date_col, F.date_add(date_col, F.col("age"))
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        exploded.groupBy(key_col, date_col)
        .agg(
            F.max(daily_estimate).alias("on_date"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_window"),
        )
        .dropna(subset="on_date")
    )


def frequent_values(df: DataFrame, value_col: str, min_support: float) -> DataFrame:
    """Return (value, n, n_total) for all values with a relative frequency of at least ``min_support``, none below half that.

    Runs in one pass with a fixed number of counters per task. The error in ``n`` is below ``min_support * n_total / 4``.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col(value_col),
        F.lit(round(2 / min_support)),
        F.lit(round(20 / min_support)),
    )
    summary = df.dropna(subset=value_col).agg(
        sketch.alias("top"), F.count("*").alias("n_total")
    )
    estimates = summary.select(F.inline("top").alias(value_col, "n"), "n_total")
    return estimates.where(F.col("n") >= 0.75 * min_support * F.col("n_total"))
