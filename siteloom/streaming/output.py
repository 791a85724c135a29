"""Output tables and checkpoints for streaming jobs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siteloom.session import run_concurrently
from siteloom.sources.keyed_table import KeyedTable
from siteloom.sources.scratch import new_scratch_path, scratch_scope
from siteloom.sources.tables import read_table_or_empty
from siteloom.streaming.feeds import (
    ARRIVED_COL,
    IS_END_COL,
    is_rejected_arrival,
    untimely_rows,
)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOutput:
    """The output directory of a streaming job.

    The query's checkpoint is stored in this directory. Writes are idempotent: a batch replayed after a restart
    overwrites its previous attempt, so no rows are lost or duplicated. If the trigger interval ``every`` is set (such
    as '1 minute'), the job runs until stopped; otherwise it processes the available data and returns.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        """Run the job's query, resuming after its last completed batch."""
        query = writer.trigger(
            **{"processingTime": self.every} if self.every else {"availableNow": True}
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def into_table(self, stream: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends the stream to a table using Spark's file sink."""
        return (
            self._writer(stream, table)
            .format("parquet")
            .option("path", f"{self.folder}/{table}")
        )

    def in_steps(
        self,
        stream: DataFrame,
        process_batch: BatchHandler,
        on_end: Callable[[int], None] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` with each batch's rows and id, and ``on_end`` if the feed ends.

        Both callbacks must version their writes by batch id, using ``append`` or a ``keyed_table``. If the stream was
        built with ``union_with_arrivals``, rejected rows are appended to ``untimely_rows``.
        """
        is_end = F.col(IS_END_COL) if IS_END_COL in stream.columns else F.lit(False)
        is_arrival = (
            F.isnotnull(ARRIVED_COL) if ARRIVED_COL in stream.columns else F.lit(False)
        )
        predicates = {
            "rows": ~is_arrival & ~is_end,
            "asides": is_arrival,
            "ends": is_end,
        }

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if ARRIVED_COL in batch_df.columns:
                batch_df = batch_df.where(
                    ~is_arrival | is_rejected_arrival(self._watermark_ms(batch_id))
                )
            # Stage the batch so its stateful operators run only once and it is read back in a session with AQE enabled.
            with scratch_scope(self.spark):
                path = new_scratch_path(self.spark, "batch")
                observation = Observation()
                batch_df.observe(
                    observation,
                    *[
                        F.count_if(predicate).alias(kind)
                        for kind, predicate in predicates.items()
                    ],
                ).write.parquet(path)
                staged_df = self.spark.read.schema(batch_df.schema).parquet(path)
                counts = observation.get
                actions = {
                    "rows": lambda: process_batch(
                        staged_df.where(predicates["rows"]).drop(
                            IS_END_COL, ARRIVED_COL
                        ),
                        batch_id,
                    ),
                    "asides": lambda: self.append(
                        "untimely_rows",
                        untimely_rows(staged_df.where(is_arrival)),
                        batch_id,
                    ),
                }
                run_concurrently(
                    self.spark,
                    *[action for kind, action in actions.items() if counts[kind]],
                )
                if counts["ends"] and on_end:
                    on_end(batch_id)

        return self._writer(stream, "steps").foreachBatch(stage_and_process)

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table idempotently by overwriting that batch's partition."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={batch_id}")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read all rows appended to a table so far."""
        return read_table_or_empty(self.spark, f"{self.folder}/{table}", schema)

    def keyed_table(self, table: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table with one row per key, for upserts versioned by batch id."""
        return KeyedTable(self.spark, f"{self.folder}/{table}", schema, keys)

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )

    def _watermark_ms(self, batch_id: int) -> int:
        """Return the watermark Spark uses to drop this batch's late rows, from the previous batch's offset log."""
        if not batch_id:
            return 0
        log_entry = self.spark.read.text(
            f"{self.folder}/checkpoints/steps/offsets/{batch_id - 1}", wholetext=True
        ).first()
        return json.loads(log_entry.value.splitlines()[1])["batchWatermarkMs"]
