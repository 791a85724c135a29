"""Rank the rows of each group in a seeded order, without sending a whole group to a single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteloom.llm.frames import (
    nest_columns,
    content_hash,
    get_shuffle_partitions,
    align_key_type,
)
from siteloom.sources.scratch import materialize


@dataclass(frozen=True)
class SeededOrder:
    """Rows grouped by a key (``cell``) and ordered within each group by a 64-bit hash (``draw``).

    The leading bits of the hash split each group into roughly one bucket per shuffle partition. A row's rank is its
    position in its bucket plus the sizes of the preceding buckets, so it is independent of the bucket count.
    Hash ties are broken by row content, so ranks are stable across task retries.
    """

    rows: DataFrame
    buckets: DataFrame

    @classmethod
    def of(cls, df: DataFrame, group_key: Column, sort_hash: Column) -> SeededOrder:
        """Bucket and count rows by ``group_key``, which must not be null. Scans ``df`` now and again in ``ranked``."""
        bits = get_shuffle_partitions(df.sparkSession).bit_length()
        keyed = nest_columns(df, cell=group_key, draw=sort_hash).withColumn(
            "bucket", F.shiftright("draw", 64 - bits)
        )
        buckets = materialize(
            keyed.groupBy("cell", "bucket").agg(F.count("*").alias("n_rows"))
        )
        return cls(align_key_type(keyed, buckets, "cell"), buckets)

    def histogram(self) -> DataFrame:
        """Return the row count (``n_rows``) for each ``cell``."""
        return self.buckets.groupBy("cell").agg(F.sum("n_rows").alias("n_rows"))

    def ranked(self, group_metadata: DataFrame | None = None) -> DataFrame:
        """Return the nested rows with their ``cell`` and zero-based ``rank``, joined to ``group_metadata`` if given.

        Exact duplicates get consecutive ranks, and ``copy_no`` numbers them from 0.
        """
        n_preceding = F.sum("n_rows").over(
            Window.partitionBy("cell").orderBy("bucket")
        ) - F.col("n_rows")
        offsets = self.buckets.select("cell", "bucket", n_preceding.alias("passed"))
        if group_metadata is not None:
            offsets = offsets.join(group_metadata, "cell")
        row_hash = content_hash(F.col("row"), self.rows.schema["row"].dataType)
        bucket_window = Window.partitionBy("cell", "bucket").orderBy("draw", "content")
        row_number = F.row_number().over(bucket_window)
        rank_columns = {
            "rank": F.col("passed") + row_number - 1,
            "copy_no": row_number - F.rank().over(bucket_window),
        }
        return (
            self.rows.join(offsets, ["cell", "bucket"])
            .withColumn("content", row_hash)
            .withColumns(rank_columns)
        )
