"""Maintain a table of the latest posting versions directly from the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rolemart.plans.payloads import IS_ACCEPTED, flatten, identify_records
from rolemart.sources.tables import LINEAGE_COLUMNS, POSTING_DOCUMENT, VACANCIES, Table
from rolemart.streaming.state import PostingState

# Sort key for selecting the latest record. Excludes ingestion time, which depends on micro-batch boundaries.
RECORD_ORDER = (
    "bronze_kafka_timestamp",
    "bronze_kafka_offset",
    "bronze_kafka_partition",
)


class LatestVacancies(PostingState):
    """Maintains the latest version and the accepted record count of each posting."""

    name = "latest_vacancies"
    state = Table(
        "live",
        "latest_vacancies",
        VACANCIES.content | {"records_count": "bigint", "load_id": "string"},
    )

    def summarize(self, batch: DataFrame) -> DataFrame:
        accepted_df = identify_records(batch, descriptions=True).filter(IS_ACCEPTED)
        columns = (
            "vacancy_uid",
            "vacancy_id",
            *POSTING_DOCUMENT,
            *LINEAGE_COLUMNS,
            "1 AS records_count",
        )
        return flatten(self.fold(accepted_df.selectExpr(*columns)))

    def fold(self, df: DataFrame) -> DataFrame:
        version_columns = ", ".join(
            name for name in df.columns if name not in ("vacancy_uid", "records_count")
        )
        latest_version = expr(
            f"max_by(struct({version_columns}), struct({', '.join(RECORD_ORDER)})) AS newest"
        )
        aggregated_df = df.groupBy("vacancy_uid").agg(
            latest_version, F.sum("records_count").alias("records_count")
        )
        return aggregated_df.select("vacancy_uid", "newest.*", "records_count")
