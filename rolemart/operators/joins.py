"""Join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a summary aggregated by ``keys``, using a null-safe, skew-tolerant join.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle, and a plain join
    would reuse the aggregate's partitioning instead. A null-safe join reshuffles the aggregated summary, which
    also exposes its actual size so that it can be broadcast if it is small.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, which shuffles both sides.

    The planner underestimates exploded data because it assumes the row count is unchanged by the explode.
    """
    return rows.hint("merge")
