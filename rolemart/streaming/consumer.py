"""Base class for streaming jobs: reads the topic, checkpoints progress and assigns each micro-batch a load ID."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rolemart.plans.messages import to_bronze_messages
from rolemart.sources.log import POSTINGS_TOPIC, Log
from rolemart.sources.tables import Table
from rolemart.sources.warehouse import Warehouse


@dataclass
class LogConsumer(ABC):
    """A streaming job that writes a topic to the warehouse in micro-batches.

    On restart, Spark replays the uncommitted batch with the same rows, ingestion timestamp and ``load_id``,
    so ``store`` must be idempotent.
    """

    name: ClassVar[str]

    warehouse: Warehouse
    log: Log
    _: KW_ONLY
    topic: str = POSTINGS_TOPIC
    checkpoint: str | None = None
    # Overrides the per-batch ingestion timestamp for backfills. A restart must use the same value.
    ingested_at: datetime | None = None

    def drain(self) -> None:
        """Process all currently available records, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new records at the given trigger interval until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    @abstractmethod
    def tables(self) -> Sequence[Table]:
        """Return the job's output tables. Missing tables are created before the query starts."""

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch, which has the Bronze schema."""

    def _writer(self) -> DataStreamWriter:
        for table in self.tables():
            self.warehouse.recover(table)
        ingested_at = lit(self.ingested_at) if self.ingested_at else current_timestamp()
        messages = to_bronze_messages(
            self.log.stream(self.warehouse.spark, self.topic)
        ).withColumn("ingested_at", ingested_at)
        checkpoint_location = self.checkpoint or self.warehouse.checkpoint(self.name)
        return messages.writeStream.option(
            "checkpointLocation", checkpoint_location
        ).foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so prefix them with the query ID, which is unique per checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.store(batch_df, f"{query_id}-{batch_id}")
