"""Helpers for adding columns from SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, like ``withColumns``.

    An expression can reference columns added before it. References to replaced columns use their original values.
    """
    replaced_cols = expressions.keys() & df.columns
    passthrough_sql = (
        f"* EXCEPT ({', '.join(sorted(replaced_cols))})" if replaced_cols else "*"
    )
    return df.selectExpr(
        passthrough_sql,
        *(f"{expression} AS {name}" for name, expression in expressions.items()),
    )


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines projected expressions into filters, so an expensive parse would run once per
    reference. Wrapping the expression in a generator prevents this, since Spark does not push a filter below the
    generator that produces its column.
    """
    return with_columns(
        with_columns(df, {name: f"array({expression})"}),
        {name: f"explode_outer({name})"},
    )
