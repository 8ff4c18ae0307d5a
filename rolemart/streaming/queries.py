"""Run each streaming job to completion on the log in a folder of Parquet tables, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rolemart.operators.stacking import union_with_label
from rolemart.sources.folder import Folder
from rolemart.sources.tables import MESSAGE_COLUMNS
from rolemart.sources.warehouse import ParquetWarehouse
from rolemart.streaming.arrivals import DailyArrivals
from rolemart.streaming.consumer import LogConsumer
from rolemart.streaming.demand import SkillDemand
from rolemart.streaming.ingest import BronzeIngestion
from rolemart.streaming.latest import LatestVacancies
from rolemart.streaming.quarantine import (
    ACCEPTED_RECORDS,
    QUARANTINED_RECORDS,
    Validation,
)

_POSITION_EXPRS = (
    "bronze_kafka_partition AS record_partition",
    "bronze_kafka_offset AS record_offset",
)


def ingest_log_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the postings topic into an empty Bronze table and return its messages."""
    job = _run_to_completion(BronzeIngestion, spark, folder)
    return job.warehouse.read(job.table).select(*MESSAGE_COLUMNS)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic through validation and return each record's destination."""
    warehouse = _run_to_completion(Validation, spark, folder).warehouse
    dfs_by_destination = {
        "accepted": warehouse.read(ACCEPTED_RECORDS),
        "quarantine": warehouse.read(QUARANTINED_RECORDS),
    }
    return union_with_label("destination", dfs_by_destination).selectExpr(
        *_POSITION_EXPRS,
        "destination",
        "reject_reason",
        "vacancy_uid",
        "bronze_payload AS payload",
    )


def stream_latest_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return the main columns of each posting's latest version."""
    job = _run_to_completion(LatestVacancies, spark, folder)
    posting_columns = (
        "vacancy_uid",
        "source",
        "vacancy_id",
        "title",
        "company_key",
        "date_posted",
        "remote",
    )
    salary_columns = ("salary_from", "salary_to", "salary_currency")
    return job.warehouse.read(job.state).selectExpr(
        *posting_columns,
        *salary_columns,
        *_POSITION_EXPRS,
        "bronze_kafka_timestamp AS record_timestamp",
        "records_count",
    )


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and count records, postings and first-seen postings per day and source."""
    return _run_to_completion(DailyArrivals, spark, folder).result()


def stream_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and count postings per skill, using each posting's latest version."""
    return _run_to_completion(SkillDemand, spark, folder).result()


def _run_to_completion[Job: LogConsumer](
    job_class: type[Job], spark: SparkSession, folder: str
) -> Job:
    job = job_class(ParquetWarehouse.scratch(spark), Folder(spark, folder).log())
    job.drain()
    return job
