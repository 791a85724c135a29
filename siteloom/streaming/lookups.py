"""Look up a micro-batch's keys in a stream's keyed table at a cost independent of the number of idle keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteloom.session import get_max_scan_bytes
from siteloom.sources.keyed_table import VERSION, KeyedTable
from siteloom.sources.scratch import new_scratch_path
from siteloom.sources.tables import estimate_size_bytes, read_table_or_empty


class StreamLookup:
    """Serves key lookups from a cache in Spark's state store once the table is too large to scan in every batch.

    The cache is an update-mode streaming aggregation that holds the latest row per key. Each lookup sends it the
    requested keys and the table's changes since the previous lookup, and it returns only the requested rows. Requests
    are deduplicated by key, so processing a hot key's events is left to the caller, which can split the work. The table
    remains the source of truth: the cache is rebuilt in a run's second batch at the earliest and needs no recovery.
    """

    def __init__(self, table: KeyedTable):
        self.table = table
        self.query: StreamingQuery | None = None
        self._folder = new_scratch_path(table.spark, "lookup")
        self._answers: str | None = None
        self._copied_before = 0

    def rows(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``keys`` prior to version ``before``, which must increase with each call."""
        table = self.table
        is_first_call = self._answers is None
        self._answers = new_scratch_path(table.spark, "answers")
        changes = table.history(self._copied_before, before)
        if self.query is None and (
            is_first_call
            or estimate_size_bytes(changes) <= get_max_scan_bytes(table.spark)
        ):
            return table.read(before, only=keys)
        requested_keys = keys.select(
            *table.keys, F.lit(before).cast("bigint").alias("asked_before")
        ).distinct()
        requests = changes.unionByName(requested_keys, allowMissingColumns=True)
        self._copied_before = before
        requests.write.mode("append").parquet(f"{self._folder}/requests")
        self.query = self.query or self._start(requests)
        self.query.processAllAvailable()
        return table.latest(
            read_table_or_empty(table.spark, self._answers, changes.schema)
        )

    def _start(self, requests: DataFrame) -> StreamingQuery:
        def write_results(batch_df: DataFrame, _: int) -> None:
            results = batch_df.where(
                (F.col("asked_before") == self._copied_before) & F.isnotnull("row")
            )
            results.select("row.*").write.mode("append").parquet(self._answers)

        reader = self.table.spark.readStream.schema(requests.schema).option(
            "cleanSource", "delete"
        )
        latest_row = F.max_by(
            F.struct(*requests.drop("asked_before").columns), VERSION
        ).alias("row")
        return (
            reader.parquet(f"{self._folder}/requests")
            .groupBy(*self.table.keys)
            .agg(latest_row, F.max("asked_before").alias("asked_before"))
            .writeStream.foreachBatch(write_results)
            .trigger(processingTime="200 milliseconds")
            .start(outputMode="update", checkpointLocation=f"{self._folder}/state")
        )


@contextmanager
def looking_up(table: KeyedTable) -> Iterator[StreamLookup]:
    """Yield a ``StreamLookup`` for ``table`` and stop its query on exit."""
    lookup = StreamLookup(table)
    try:
        yield lookup
    finally:
        if lookup.query:
            lookup.query.stop()
