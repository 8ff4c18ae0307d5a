"""Reader for tables stored as plain Parquet in a single folder, such as an export from another deployment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rolemart.sources.log import ParquetLog
from rolemart.sources.tables import VACANCY_LOG, Table


@dataclass(frozen=True)
class Folder:
    """Read-only source that loads table ``t`` from ``<path>/t.parquet``, which may be a file or a directory."""

    spark: SparkSession
    path: str

    def location(self, table: Table) -> str:
        return f"{self.path.rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def log(self) -> ParquetLog:
        return ParquetLog(self.location(VACANCY_LOG))
