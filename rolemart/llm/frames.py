"""Shared DataFrame helpers for preserving input columns, applying text UDFs and filtering rows by key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
)

from rolemart.llm.ragged import batch_slices
from rolemart.operators.joins import never_broadcast
from rolemart.operators.running import RunningAggregate, with_running_aggregates

# Approximate limit on the text a task processes per batch. A single long text may exceed it.
_MAX_BATCH_BYTES = 2 << 20
# Maximum number of document keys to broadcast, about 50 MB as a hash table.
_MOST_BROADCAST_KEYS = 500_000
# Running totals are split into this many ranges per shuffle partition to keep the partitions balanced.
_RANGES_PER_PARTITION = 4


def stash_columns(rows: DataFrame, **own: Column) -> DataFrame:
    """Add the operator's ``own`` columns and give the input columns temporary names to avoid collisions."""
    return rows.select("*", *own.values()).toDF(*_stashed_column_names(rows), *own)


def restore_columns(
    stashed_df: DataFrame, original: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo ``stash_columns`` and keep ``result_columns``, each replacing any original column with the same name."""
    pending = {name.lower(): name for name in result_columns}
    replaced, columns = set(pending), []
    for stashed_name, name in zip(
        _stashed_column_names(original), original.columns, strict=True
    ):
        if name.lower() not in replaced:
            columns.append(col(stashed_name).alias(name))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()))
    return stashed_df.select(*columns, *pending.values())


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even when filtering on a field."""
    stashed_df = stash_columns(rows, result=result)
    return restore_columns(
        stashed_df.select("*", inline(array("result"))),
        rows,
        *stashed_df.schema["result"].dataType.names,
    )


def apply_text_udf(
    function: Callable[..., pa.Array], result_type: str, *extra_columns: str
) -> Column:
    """Apply ``function`` as an Arrow UDF to ``text`` and ``extra_columns``, in batches bounded by text size.

    Null texts are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(
                np.asarray(pc.binary_length(batch.field(0))) + 1, _MAX_BATCH_BYTES
            ):
                yield function(*batch[batch_slice].flatten())

    return process_batches(
        struct(make_valid_utf8(coalesce("text", lit(""))), *extra_columns)
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": F.hash("text")}


def split_by_key(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into matched and unmatched rows by joining to the materialized ``keys`` on ``document_key``.

    The keys are counted and broadcast only if there are few enough, which avoids shuffling the text.
    """
    keys = keys.select(
        col("doc_id").alias("wanted_id"), col("text_hash").alias("wanted_hash")
    )
    keys = (
        broadcast(keys)
        if keys.count() <= _MOST_BROADCAST_KEYS
        else never_broadcast(keys)
    )
    join_condition = expr("doc_id <=> wanted_id AND text_hash <=> wanted_hash")
    return docs.join(keys, join_condition, "semi"), docs.join(
        keys, join_condition, "anti"
    )


def with_cumulative_offsets(
    rows: DataFrame, keys: list[str], size: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over preceding rows per key, ordered by ``draw`` (a 64-bit hash) and ``doc_id``.

    Each key is distributed across all tasks by ranges of ``draw``. ``rows`` is read twice.
    """
    bits = (get_shuffle_partitions(rows) * _RANGES_PER_PARTITION).bit_length()
    bucketed = rows.withColumn("block", shiftright("draw", 64 - bits))
    return with_running_aggregates(
        bucketed, keys, ["draw", "doc_id"], offset=RunningAggregate(F.sum, size)
    ).fillna(0, ["offset"])


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stashed_column_names(rows: DataFrame) -> list[str]:
    return [f"_aside_{index}" for index in range(len(rows.columns))]
