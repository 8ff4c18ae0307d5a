"""Entry points for running each audit against a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rolemart.audits import bronze, dead_letters, silver
from rolemart.sources.folder import Folder
from rolemart.sources.tables import VACANCIES_RAW, VACANCY_LOG


def bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, superseded and current Bronze rows per ingestion date."""
    return bronze.reconciliation(Folder(spark, folder).read(VACANCIES_RAW))


def bronze_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find log offsets missing from Bronze. Ingestion skips these without failing."""
    return bronze.offset_gaps(Folder(spark, folder).read(VACANCIES_RAW))


def bronze_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingestion lag and out-of-order message counts."""
    return bronze.ingest_lag(Folder(spark, folder).read(VACANCIES_RAW))


def bronze_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check message headers and keys against their payloads."""
    return bronze.audit_headers(Folder(spark, folder).read(VACANCIES_RAW))


def dead_letter_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """List failed posting URLs and whether each was later published successfully."""
    return dead_letters.backlog(Folder(spark, folder).read(VACANCY_LOG))


def silver_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys and incorrect hash keys across the Silver tables."""
    return silver.find_integrity_violations(Folder(spark, folder))


def silver_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fill rate of each posting field per source and month."""
    return silver.field_coverage(Folder(spark, folder))
