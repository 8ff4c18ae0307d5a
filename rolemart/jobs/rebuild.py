"""Full rebuilds of the Silver and Gold layers from their upstream layers."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame

from rolemart.functions import literal
from rolemart.operators.stacking import union_by_name
from rolemart.plans.gold import GoldViews, gold_build, posting_count_sql
from rolemart.plans.silver import get_current_and_rejected, table_content
from rolemart.sources.scratch import staged
from rolemart.sources.tables import GOLD_TABLES, SILVER_TABLES, Table, TableReader
from rolemart.sources.warehouse import Warehouse


def rebuild_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Rebuild all nine Silver tables from ``bronze``, which is read, parsed and shuffled only once."""
    with staged(get_current_and_rejected(bronze)) as records:
        warehouse.replace_all(SILVER_TABLES, partial(table_content, records))


def rebuild_gold(
    warehouse: Warehouse, silver: TableReader, tables: Sequence[Table] = GOLD_TABLES
) -> None:
    """Rebuild the Gold tables from ``silver``, sharing scans and joins when building more than one."""
    with (
        gold_build(silver) if len(tables) > 1 else nullcontext(GoldViews(silver))
    ) as gold:
        warehouse.replace_all(tables, gold.read)


def count_table_rows(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count and the number of postings those rows represent."""
    return union_by_name(
        warehouse.read(table).selectExpr(
            f"{literal(table.layer)} AS layer",
            f"{literal(table.name)} AS table_name",
            "count(*) AS row_count",
            f"zeroifnull(sum({posting_count_sql(table)})) AS vacancies_total",
        )
        for table in tables
    )
