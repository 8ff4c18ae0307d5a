"""Read and write Parquet tables as lists of dictionaries without Spark, and query them with DuckDB."""

from collections.abc import Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolemart.definitions import load_sql_definition
from rolemart.sources.tables import Table

Rows = list[dict]


@cache
def read_rows(folder: str, table: Table) -> Rows:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def write_tables(folder: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write each table to Parquet with its declared schema, filling missing columns with nulls."""
    for table, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, statement: str) -> Rows:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_sql_definition(folder: str, name: str) -> Rows:
    return run_sql(folder, load_sql_definition(name))
