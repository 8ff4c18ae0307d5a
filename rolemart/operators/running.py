"""Order-dependent aggregations over groups of any size: running totals, consecutive runs and exact quantiles.

A window function processes an entire group in one task. These operators instead split each group into ordered
blocks, aggregate each block independently and accumulate the small set of partial aggregates. The window then runs
per block, starting from the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from rolemart.operators.joins import join_summary
from rolemart.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` that excludes the current row.

    Covers the preceding rows by default, or the following rows if ``later`` is true.
    """

    aggregate: Callable[[str], Column]
    value: Column
    later: bool = False


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **folds: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate in ``folds``. The result is null where the window frame is empty.

    ``rows`` is scanned twice and must have a ``block`` column that is non-decreasing when sorted by ``order``.
    """
    rows = rows.withColumns({name: spec.value for name, spec in folds.items()})

    def build_window_exprs(
        partition_cols: Sequence[str],
        sort_prefix: Sequence[Column],
        order_cols: Sequence[str],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = window.orderBy(*sort_prefix, *order_cols)
        desc_window = window.orderBy(*sort_prefix, *map(desc, order_cols))
        return {
            name: spec.aggregate(name).over(desc_window if spec.later else asc_window)
            for name, spec in folds.items()
        }

    # Add the other blocks' aggregates to each block as a carry-in row that sorts first in both directions.
    carry_in_rows = (
        rows.groupBy(*keys, "block")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in folds.items()))
        .withColumns(build_window_exprs(keys, [], ["block"]))
        .dropna(how="all", subset=list(folds))
        .withColumn("_carried", lit(True))
    )
    return (
        rows.withColumn("_carried", lit(False))
        .unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(build_window_exprs([*keys, "block"], [desc("_carried")], order))
        .filter(~col("_carried"))
        .drop("block", "_carried")
    )


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column of roughly equal-sized range partitions, for orderings with no natural blocks.

    The result is materialized because Spark would otherwise recompute the range boundaries for each consumer.
    """
    return materialize(_partition_by_range(rows, keys, order))


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named exact quantiles and the non-null ``values_count`` for each key.

    Quantile p of n values is the value at rank ceil(p * n) in ascending order.
    """
    histogram = (
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("here"))
    )
    cumulative_histogram = with_running_aggregates(
        with_range_blocks(histogram, keys, [value_col]),
        keys,
        [value_col],
        below=RunningAggregate(F.sum, col("here")),
        above=RunningAggregate(F.sum, col("here"), later=True),
    ).fillna(0, ["below", "above"])
    running_count = expr("below + here")
    total = expr("below + here + above")
    return cumulative_histogram.groupBy(*keys).agg(
        F.sum("here").alias("values_count"),
        *(
            F.min(when(running_count >= total * p, col(value_col))).alias(name)
            for name, p in quantiles.items()
        ),
    )


def collapse_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run (gaps and islands).

    Comparison is null-safe. Each run has a 1-based ``run_no`` and a ``rows_count``. ``run_start`` is the first
    ``order`` column of its first row, and ``run_end`` is the start of the next run. ``order`` must uniquely
    identify rows within a key.
    """
    partial_runs = materialize(
        _collapse_runs_within_blocks(
            _partition_by_range(rows, keys, order), keys, order, value_cols
        )
    )
    blocks = partial_runs.groupBy(*keys, "block").agg(
        count("*").alias("pieces"),
        min_by("tracked", "piece_no").alias("opening"),
        max_by("tracked", "piece_no").alias("closing"),
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    continues_run = (
        col("opening").eqNullSafe(lag("closing").over(key_window)).cast("int")
    )
    runs_before = F.sum(col("pieces") - continues_run).over(key_window) - col("pieces")
    run_offsets = blocks.select(
        *keys, "block", runs_before.alias("runs_before")
    ).filter("runs_before > 0")
    # Emit two rows per partial run: its contribution to its own run and an upper bound on the previous run's end.
    run_contributions = expr("""stack(2,
            own_run, tracked, rows_count, run_start, NULL,
            own_run - 1, NULL, NULL, NULL, run_start
        ) AS (run_no, tracked, rows_count, run_start, run_end)""")
    return (
        join_summary(partial_runs, run_offsets, [*keys, "block"], "left")
        .withColumn("own_run", col("piece_no") + zeroifnull("runs_before"))
        .select(*keys, run_contributions)
        .filter("run_no > 0")
        .groupBy(*keys, "run_no")
        .agg(
            F.sum("rows_count").alias("rows_count"),
            *(F.min(name).alias(name) for name in ("tracked", "run_start", "run_end")),
        )
        .select(*keys, "run_no", "tracked.*", "run_start", "run_end", "rows_count")
    )


def _partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order).withColumn(
        "block", spark_partition_id()
    )


def _collapse_runs_within_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    is_new_run = ~col("tracked").eqNullSafe(lag("tracked").over(block_window))
    return (
        rows.withColumn("tracked", struct(*value_cols))
        .withColumn(
            "piece_no",
            count_if(is_new_run).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "block", "piece_no", "tracked")
        .agg(count("*").alias("rows_count"), F.min(order[0]).alias("run_start"))
    )
