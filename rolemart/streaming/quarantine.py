"""Streaming validation for consumers that can't wait for the daily Silver run."""

from functools import partial

from pyspark.sql import DataFrame

from rolemart.plans.payloads import IS_ACCEPTED, flatten, identify_records
from rolemart.plans.silver import to_quarantine_records
from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.scratch import staged
from rolemart.sources.tables import (
    LOAD_COLUMNS,
    POSTING_EXTRA_COLUMNS,
    REJECTED_VACANCIES,
    VACANCIES,
    Table,
)
from rolemart.streaming.consumer import LogConsumer
from rolemart.streaming.ingest import with_load_columns

ACCEPTED_RECORDS = Table(
    "live",
    "accepted_records",
    VACANCIES.content | POSTING_EXTRA_COLUMNS | LOAD_COLUMNS,
    partition_by=tuple(LOAD_COLUMNS),
)
QUARANTINED_RECORDS = Table(
    "live",
    "quarantined_records",
    REJECTED_VACANCIES.content | LOAD_COLUMNS,
    partition_by=tuple(LOAD_COLUMNS),
)


class Validation(LogConsumer):
    """Appends valid parsed records to the accepted table and quarantines the rest with reject reason and payload."""

    name = "validation"

    def tables(self) -> list[Table]:
        return [ACCEPTED_RECORDS, QUARANTINED_RECORDS]

    def store(self, batch: DataFrame, load_id: str) -> None:
        records_df = flatten(identify_records(batch, descriptions=True))
        columns = (
            *VACANCIES.content,
            *POSTING_EXTRA_COLUMNS,
            "reject_reason",
            "is_corrupt",
        )
        with staged(
            records_df.selectExpr(
                *columns, f"IF({IS_ACCEPTED}, NULL, bronze_payload) AS bronze_payload"
            )
        ) as parsed_df:
            routes = {
                ACCEPTED_RECORDS: parsed_df.filter(IS_ACCEPTED),
                QUARANTINED_RECORDS: to_quarantine_records(parsed_df),
            }
            run_concurrently(
                self.warehouse.spark,
                (partial(self._append, *route, load_id) for route in routes.items()),
            )

    def _append(self, table: Table, df: DataFrame, load_id: str) -> None:
        self.warehouse.replace_partitions(
            table, with_load_columns(df, load_id, "bronze_ingested_at")
        )
