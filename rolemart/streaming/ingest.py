"""Exactly-once ingestion of raw messages from the postings topic into Bronze."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rolemart.functions import literal
from rolemart.functions.dates import utc_date
from rolemart.operators.columns import with_columns
from rolemart.sources.concurrency import ensure_parallelism
from rolemart.sources.tables import VACANCIES_RAW, Table
from rolemart.sources.warehouse import Warehouse
from rolemart.streaming.consumer import LogConsumer


@dataclass(kw_only=True)
class BronzeIngestion(LogConsumer):
    """Appends each micro-batch to Bronze, partitioned by ingestion date."""

    table: Table = VACANCIES_RAW

    @property
    def name(self) -> str:
        return self.table.name

    def tables(self) -> list[Table]:
        return [self.table]

    def store(self, batch: DataFrame, load_id: str) -> None:
        self.warehouse.replace_partitions(self.table, with_load_columns(batch, load_id))


def import_bronze(warehouse: Warehouse, df: DataFrame, load_id: str = "import") -> None:
    """Import externally ingested Bronze rows, preserving their ingestion timestamps."""
    warehouse.replace_partitions(
        VACANCIES_RAW,
        ensure_parallelism(with_load_columns(df, load_id), "ingested_date"),
    )


def with_load_columns(
    df: DataFrame, load_id: str, ingested_at_col: str = "ingested_at"
) -> DataFrame:
    """Add the partition columns. Each load has its own partitions, so overwriting them is an idempotent append."""
    return with_columns(
        df, {"ingested_date": utc_date(ingested_at_col), "load_id": literal(load_id)}
    )
