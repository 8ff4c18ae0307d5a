"""Row ranking and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def build_sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert column names to sort keys: ascending by default, descending for ``-name``, always with nulls last."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order
    ]


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` per key. Each key is processed by a single task, so groups must be small."""
    return df.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*keys).orderBy(*build_sort_keys(order))),
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based ``row_no``.

    Spark applies a row number limit both before and after the shuffle, so each input partition shuffles at most
    ``limit`` rows per key, regardless of group size.
    """
    return add_row_number(df, keys, order).filter(col("row_no") <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``recency_cols`` values. Nulls rank lowest."""
    return top_per_key(df, keys, [f"-{name}" for name in recency_cols], 1).drop(
        "row_no"
    )
