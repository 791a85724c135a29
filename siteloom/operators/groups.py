"""Apply a lightweight Python function to a large number of small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def python_values(column: pa.Array) -> list:
    """Convert a numeric, boolean or string Arrow array to a list; many times faster than ``to_pylist``."""
    non_null_values = column.drop_null().to_numpy(zero_copy_only=False)
    if not column.null_count:
        return non_null_values.tolist()
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = non_null_values
    return values.tolist()


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    fold_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fold_fn`` to each group's ``input_cols`` tuples, sorted by ``order``; return the keys and its output.

    Spark handles the shuffle and sort. Data is sent to Python in whole Arrow batches, avoiding the per-group
    DataFrame overhead of ``applyInPandas``, and no group is held in memory unless ``fold_fn`` buffers it.
    Callers are responsible for bounding group size.
    """
    schema = StructType(
        df.select(*keys).schema.fields + StructType.fromDDL(output_ddl).fields
    )
    row_type = pa.struct(to_arrow_schema(schema))
    n_keys = len(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(python_values, batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(records, lambda record: record[:n_keys])
            for result in fold_fn(record[n_keys:] for record in group)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.select(*keys, *input_cols).mapInArrow(fold_partition, schema)
