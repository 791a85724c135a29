"""Helpers for passing input columns through an operator and feeding text to Python UDFs in bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, NumericType, StructType

from siteloom.functions.text import null_to_empty
from siteloom.sources.tables import use_all_cores

MAX_CHUNK_BYTES = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes across all cores. Larger scans have enough splits and are unchanged."""
    return use_all_cores(df, bytes_per_core=4 * MAX_CHUNK_BYTES)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model together with its class definition, so executors need not import it."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in the struct ``row``, so their names cannot collide with the added ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``result_cols``, replacing any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column."""
    nested = nest_columns(df, added=struct)
    return unnest_columns(
        nested.select("row", "added.*"), *nested.schema["added"].dataType.names
    )


def align_key_type(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Cast ``key`` in ``df`` to its exact type in ``stored_df``, where all struct fields are nullable.

    Otherwise a join would cast the key implicitly and could not share its shuffle with a window or aggregation on it.
    """
    return df.withColumn(key, F.col(key).cast(stored_df.schema[key].dataType))


def content_hash(value: Column, dtype: DataType) -> Column:
    """Return a 64-bit hash of a value of any type. Unlike ``xxhash64``, it accepts maps and encodes null positions."""
    if isinstance(dtype, StructType):
        return F.xxhash64(
            value.isNull(),
            *[content_hash(value[field.name], field.dataType) for field in dtype]
        )
    return F.xxhash64(
        value.isNull(),
        value if isinstance(dtype, BinaryType | NumericType) else value.cast("string"),
    )


def sanitize_utf8(text: Column) -> Column:
    """Replace null with '' and invalid UTF-8 bytes with U+FFFD, so Python can decode ``text``."""
    return F.make_valid_utf8(null_to_empty(text))


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` after ``sanitize_utf8``. It must return one value per input text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate this expensive call in a downstream filter.
    return apply_in_chunks.asNondeterministic()(sanitize_utf8(text))
