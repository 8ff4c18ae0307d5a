"""Message log backed by Kafka or Parquet files. Both backends read and write the same schema."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from rolemart.sources.scratch import materialize
from rolemart.sources.tables import VACANCY_LOG

POSTINGS_TOPIC = "vacancies.raw"
ERRORS_TOPIC = "vacancies.errors"

# Treat the log as unavailable once it rejects more than this many individual records with no successful write.
_REFUSALS_OF_A_DEAD_LOG = 16
# Kafka request overhead for a record's key, headers and framing, and the default producer buffer size.
_ENVELOPE_BYTES = 64 << 10
_PRODUCER_BUFFER_BYTES = 32 << 20
# Maps log column names to those of Spark's Kafka connector.
_CONNECTOR_COLUMNS = {
    "topic": "topic",
    "record_partition": "partition",
    "record_offset": "offset",
    "record_timestamp": "timestamp",
    "timestamp_type": "timestampType",
    "record_key": "key",
    "record_value": "value",
    "headers": "headers",
}


@dataclass(frozen=True, kw_only=True)
class Log(ABC):
    """Base class for message logs. Records whose value exceeds ``max_record_bytes`` are rejected before sending."""

    max_record_bytes: int | None = None

    @abstractmethod
    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the topic as a streaming DataFrame with the ``VACANCY_LOG`` schema."""

    @abstractmethod
    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Return all records currently in the topics as a batch DataFrame."""

    @abstractmethod
    def write(self, records: DataFrame) -> None:
        """Append records with the ``VACANCY_LOG`` schema, raising if any record is rejected."""

    def probe(self, records: DataFrame) -> None:
        """Check connectivity, raising if the log is unreachable."""
        self.write(records.limit(0))

    def publish(self, records: DataFrame) -> DataFrame:
        """Append records to the log and return the rejected ones with an ``error`` column.

        The result re-evaluates ``records``, so materialize them first. Spark's writers don't report which record
        failed, so a failed write is bisected to isolate the bad records; the retries may send duplicates to a broker.
        Raises if the log is unreachable or keeps rejecting records without accepting any.
        """
        limit = self.max_record_bytes
        is_oversized = (
            zeroifnull(octet_length("record_value")) > limit if limit else lit(False)
        )
        rejected = records.filter(is_oversized).withColumn(
            "error", lit(f"the value is longer than {limit} bytes")
        )
        if self._attempt(records.filter(~is_oversized)):
            self.probe(records)
            return rejected.unionByName(
                self._publish_in_parts(records.filter(~is_oversized))
            )
        return rejected

    def _publish_in_parts(self, records: DataFrame) -> DataFrame:
        indexed_df = materialize(
            records.withColumn("record_no", monotonically_increasing_id())
        )
        pending_batches = [indexed_df]
        errors = {}
        any_succeeded = False
        while pending_batches:
            batch_df = pending_batches.pop()
            min_id, max_id = batch_df.agg(
                F.min("record_no"), F.max("record_no")
            ).first()
            if not (error := self._attempt(batch_df)):
                any_succeeded = True
            elif min_id != max_id:
                id_ranges = ((min_id + max_id) // 2 + 1, max_id), (
                    min_id,
                    (min_id + max_id) // 2,
                )
                pending_batches += [
                    indexed_df.filter(col("record_no").between(*id_range))
                    for id_range in id_ranges
                ]
            elif min_id is None or (
                len(errors) == _REFUSALS_OF_A_DEAD_LOG and not any_succeeded
            ):
                raise error
            else:
                errors[min_id] = _extract_root_cause(error)
        errors_df = records.sparkSession.createDataFrame(
            list(errors.items()), "record_no long, error string"
        )
        return indexed_df.join(errors_df, "record_no").drop("record_no")

    def _attempt(self, records: DataFrame) -> Exception | None:
        try:
            self.write(records)
        except Exception as error:
            return error
        return None


@dataclass(frozen=True)
class KafkaLog(Log):
    """Kafka-backed message log. Requires Spark's Kafka connector on the classpath.

    By default, offsets that have expired on the broker are skipped; the offset gap audit detects them later.
    ``max_record_bytes`` also sets the producer's maximum request size, which defaults to about 1 MB.
    """

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_records_per_batch: int | None = None

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._load(spark, spark.readStream, self.read_options(topic))

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return self._load(
            spark,
            spark.read,
            self.read_options(",".join(topics)) | {"startingOffsets": "earliest"},
        )

    def write(self, records: DataFrame) -> None:
        to_connector(records).write.format("kafka").options(
            **self.write_options()
        ).save()

    def probe(self, records: DataFrame) -> None:
        # Probe with a read, because an empty write never contacts the broker.
        for (topic,) in records.select("topic").take(1):
            self.read(records.sparkSession, topic).isEmpty()

    def write_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
        }
        if self.max_record_bytes:
            request_bytes = self.max_record_bytes + _ENVELOPE_BYTES
            options["kafka.max.request.size"] = str(request_bytes)
            options["kafka.buffer.memory"] = str(
                max(request_bytes, _PRODUCER_BUFFER_BYTES)
            )
        return options

    def read_options(self, topic: str) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "includeHeaders": "true",
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        options: dict,
    ) -> DataFrame:
        # Split offsets into ranges so that even a single-partition topic is read by all cores.
        reader = reader.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_connector(reader.options(**options).load())


@dataclass(frozen=True)
class ParquetLog(Log):
    """Message log backed by a single Parquet file or an append-only directory of them."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        # Don't skip files that are much older than the latest one: an archive may be backfilled later.
        reader = spark.readStream.schema(VACANCY_LOG.schema).option(
            "maxFileAge", "36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}").filter(
            col("topic") == topic
        )

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return (
            spark.read.schema(VACANCY_LOG.schema)
            .parquet(self.path)
            .filter(col("topic").isin(*topics))
        )

    def write(self, records: DataFrame) -> None:
        records.selectExpr(*VACANCY_LOG.columns).write.mode("append").parquet(self.path)


def from_connector(messages: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the log schema."""
    return messages.select(
        *(
            col(kafka_col).alias(log_col)
            for log_col, kafka_col in _CONNECTOR_COLUMNS.items()
        )
    )


def to_connector(records: DataFrame) -> DataFrame:
    """Convert log records to the Kafka sink schema; Kafka assigns the partition, offset and timestamp."""
    sink_columns = ("topic", "record_key", "record_value", "headers")
    return records.select(
        *(col(name).alias(_CONNECTOR_COLUMNS[name]) for name in sink_columns)
    )


def _extract_root_cause(error: Exception) -> str:
    """Return a one-line root cause from an error that may contain a full Java stack trace."""
    causes = re.findall(r"^Caused by: (.+)", str(error), re.MULTILINE)
    return (
        causes[-1]
        if causes
        else f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
    )
