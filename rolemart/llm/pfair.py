"""Proportionate-fair (Pfair) scheduling of source blocks, computed in parallel over intervals of slots.

For a source with a fraction ``w`` of the total weight, block ``j`` is released at slot ``floor(j / w)`` and has deadline
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so after any number of slots
each source deviates from its target share by less than one block.

An interval depends on earlier intervals only for the blocks they left pending, at most one per source. The queue length
at any slot follows from the release times alone, and when only ``n`` blocks are pending, they are the ``n`` with the
latest deadlines. The running minimum of the queue length since each block's release therefore determines which blocks
carry over into an interval.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    when,
)

# Number of slots a task schedules at a time. Does not affect the resulting schedule.
SLOTS_PER_INTERVAL = 1 << 14

_INTERVALS_PER_TASK = 64
_BLOCK_COLUMNS = ["source_no", "block_no", "release", "deadline"]


def pfair_schedule(
    sources: DataFrame,
    total_weight: int,
    num_slots: int,
    slots_per_interval: int = SLOTS_PER_INTERVAL,
) -> DataFrame:
    """Assign a block (``source_no``, ``block_no``, ``release``, ``deadline``) to each ``slot`` below ``num_slots``.

    Each row of ``sources`` must have a unique ``source_no`` and a positive integer ``weight``, and the weights must sum
    to ``total_weight``. Deadline ties go to the smaller ``source_no``.
    """
    interval_window = Window.partitionBy("start")
    arrival_index = (
        row_number().over(interval_window.orderBy("release", "source_no")) - 1
    )
    queue_length = when(
        col("release") >= col("start"), col("done") + arrival_index - col("release")
    )
    later_arrivals = interval_window.orderBy(
        desc("release"), desc("source_no")
    ).rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy("source_no", "block_no").orderBy("start")
    return (
        _eligible_blocks(sources, total_weight, num_slots, slots_per_interval)
        .withColumn(
            "done",
            F.sum(when(col("block_no") == col("due"), col("due"))).over(
                interval_window
            ),
        )
        .withColumn("queue", queue_length)
        .withColumn("shortest_queue", F.min("queue").over(later_arrivals))
        .withColumn(
            "room",
            F.min("shortest_queue").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("start", "end", "done", "room", *_BLOCK_COLUMNS)
        .groupBy("start")
        .applyInArrow(
            _earliest_deadline_first,
            ", ".join(f"{name} long" for name in (*_BLOCK_COLUMNS, "slot")),
        )
    )


def _eligible_blocks(
    sources: DataFrame, total_weight: int, num_slots: int, slots_per_interval: int
) -> DataFrame:
    """Return the blocks released before each interval's ``end``, excluding those ``due`` by its ``start``."""
    interval_starts = sequence(
        lit(0).cast("long"), lit(num_slots), lit(slots_per_interval)
    )
    return (
        sources.select(
            col("source_no").cast("long"), "weight", lit(total_weight).alias("total")
        )
        .withColumn("start", explode(interval_starts))
        .filter(col("start") < num_slots)
        .repartition(
            max(1, -(-num_slots // (slots_per_interval * _INTERVALS_PER_TASK))), "start"
        )
        .withColumn("end", least(col("start") + slots_per_interval, lit(num_slots)))
        .withColumn("due", _mul_div_floor("start", "weight", "total"))
        .withColumn(
            "block_no",
            explode(sequence("due", _mul_div_ceil("`end`", "weight", "total") - 1)),
        )
        .withColumn("release", _mul_div_floor("block_no", "total", "weight"))
        .withColumn("deadline", _mul_div_ceil("block_no + 1", "total", "weight"))
    )


def _earliest_deadline_first(blocks: pa.Table) -> pa.Table:
    """Schedule one interval. A carried-over block is still pending only if the queue always had ``room`` for it."""
    blocks = blocks.sort_by([("release", "ascending"), ("source_no", "ascending")])
    start, end, num_completed = (
        blocks[name][0].as_py() for name in ("start", "end", "done")
    )
    arrivals = zip(
        *(
            blocks[name].to_pylist()
            for name in ("release", "deadline", "source_no", "room")
        ),
        strict=True,
    )
    ready_queue, scheduled = [], []
    for row, (release, deadline, source_no, capacity) in enumerate(arrivals):
        while num_completed + len(scheduled) < release:
            scheduled.append(heapq.heappop(ready_queue))
        heapq.heappush(ready_queue, (deadline, source_no, row))
        while capacity is not None and len(ready_queue) > capacity:
            scheduled.append(heapq.heappop(ready_queue))
    interval_rows = [
        row
        for _, _, row in (scheduled + sorted(ready_queue))[
            start - num_completed : end - num_completed
        ]
    ]
    return (
        blocks.select(_BLOCK_COLUMNS)
        .take(interval_rows)
        .append_column("slot", pa.array(np.arange(start, end)))
    )


def _mul_div_floor(value: str, multiplier: str, divisor: str) -> Column:
    """Compute ``floor(value * multiplier / divisor)`` using decimals, since the product can overflow 64 bits."""
    return expr(f"CAST({value} AS decimal(19)) * {multiplier} DIV {divisor}")


def _mul_div_ceil(value: str, multiplier: str, divisor: str) -> Column:
    return expr(
        f"(CAST({value} AS decimal(19)) * {multiplier} + {divisor} - 1) DIV {divisor}"
    )
