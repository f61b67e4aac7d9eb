"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmatch.plans.staging import scratch_scope, stage
from starmatch.sources.store import StoredTable


class StreamJob(ABC):
    """A streaming job that stores its output tables and its checkpoint under ``folder``.

    To resume, create the job with the same folder and start it on the same source. Spark replays the interrupted
    micro-batch with the same rows and batch id. Writes are idempotent: tables that already committed it skip it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    def receive(self, batch_df: DataFrame) -> DataFrame:
        """Materialize one micro-batch of :meth:`transform`, computing it exactly once.

        Spark only commits a batch's state while computing it, so a replayed batch must run even if every table skips it.
        The staged copy is bound to the job's own session, which uses adaptive query execution (AQE), unlike the session
        of a stateful stream.
        """
        return stage(batch_df, self.spark)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one materialized micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``); if omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_release)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", keys, schema)

    def _store_and_release(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(self.receive(batch_df), batch_id)
