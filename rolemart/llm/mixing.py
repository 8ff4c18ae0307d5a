"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into equal-sized blocks. ``pfair_schedule`` assigns every block a slot, and documents
are mapped to blocks by their offset within the source. The weights are honoured exactly, however large the corpus or
small a source. Only one total per source is collected to the driver.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    length,
    lit,
    md5,
    try_mod,
    unhex,
    when,
    xxhash64,
)

from rolemart.llm.frames import restore_columns, stash_columns, with_cumulative_offsets
from rolemart.llm.pfair import SLOTS_PER_INTERVAL, pfair_schedule
from rolemart.operators.joins import never_broadcast
from rolemart.operators.ranking import top_per_key
from rolemart.sources.scratch import materialize

type Weights = Mapping[str | None, int]

BLOCK_CHARS = 8192
# Bounds the only table that is collected and broadcast. Exceeding it raises an error.
MAX_SOURCES = 1 << 17


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_chars: int = BLOCK_CHARS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents into a stream where each ``source`` appears in proportion to the integer ``weights``.

    Adds the source's ``target_share``, the ``epoch``, the ``block_no`` within the source, that block's ``release``,
    ``deadline`` and ``slot``, and the character ``position`` in the stream, which is the sort key. The stream ends when
    a source would have to be read more than ``epochs`` times. A document gets one row each time it is read; one that
    is never scheduled, or whose source has no weight, gets a single row with nulls in all added columns.

    A document belongs to the block in which it starts, and a long one also consumes the following blocks. Null or
    empty text counts as one character. Null is treated as a regular source, and duplicate rows are separate documents.
    Deadline ties go to the source that sorts first. Other columns pass through unless an output column has the same name.
    """
    positioned = _assign_stream_positions(
        stash_columns(docs, **_placement_columns(seed)), weights, block_chars, epochs
    )
    return restore_columns(
        positioned,
        docs,
        "target_share",
        "epoch",
        "block_no",
        "release",
        "deadline",
        "slot",
        "position",
    )


def interleave_sources(
    docs: DataFrame,
    weights: Weights,
    block_chars: int = BLOCK_CHARS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``mix_sources`` schedules, in stream order, with the columns of ``docs``.

    Rows are keyed by a digest of all their columns, which keeps the text out of the shuffles that compute the order.
    """
    placement_cols = _placement_columns(seed)
    df = stash_columns(docs, **placement_cols)
    hashes = array(
        *(
            xxhash64(col(name).cast("string"))
            for name in df.drop(*placement_cols).columns
        )
    )
    df = df.withColumn("digest", unhex(md5(hashes.cast("string"))))
    positioned = _assign_stream_positions(
        materialize(df.select("digest", *placement_cols)), weights, block_chars, epochs
    )
    positions = positioned.filter("position IS NOT NULL").select("digest", "position")
    distinct_docs = top_per_key(df.drop(*placement_cols), ["digest"], ["digest"], 1)
    return restore_columns(
        distinct_docs.join(never_broadcast(positions), "digest").orderBy("position"),
        docs,
    )


def capped_weights(
    docs: DataFrame, max_share: float, block_chars: int = BLOCK_CHARS
) -> Weights:
    """Return weights proportional to source size, capped at ``max_share`` times the corpus size.

    The cap is never below the mean source size. A stream with these weights fully includes every source under the cap.
    """
    block_counts = _count_source_blocks(
        docs.select(_source_column().alias("source"), _char_count().alias("chars")),
        block_chars,
    )
    max_blocks = math.ceil(
        sum(block_counts.values()) * max(max_share, 1 / max(len(block_counts), 1))
    )
    return {source: min(blocks, max_blocks) for source, blocks in block_counts.items()}


def _assign_stream_positions(
    df: DataFrame, weights: Weights, block_chars: int, epochs: int
) -> DataFrame:
    """Return each row once per stream position, or once with nulls if unscheduled. Requires ``_placement_columns``."""
    if block_chars < 1 or epochs < 1:
        raise ValueError("block_chars and epochs must be positive")
    if len(weights) > MAX_SOURCES or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            f"weights can't be negative, and there can be {MAX_SOURCES} at most"
        )
    weights = {source: weight for source, weight in weights.items() if weight}
    block_counts = _count_source_blocks(
        df.filter(_source_isin(list(weights))), block_chars
    )
    schedule = _schedule_blocks(df.sparkSession, weights, block_counts, epochs)
    return (
        with_cumulative_offsets(df, ["source"], col("chars"))
        .join(
            never_broadcast(schedule),
            expr(f"source <=> name AND `offset` DIV {block_chars:d} = own_block"),
            "left",
        )
        .withColumn("position", col("slot") * block_chars + col("offset") % block_chars)
    )


def _count_source_blocks(df: DataFrame, block_chars: int) -> dict[str | None, int]:
    """Count the blocks in each source. Raise ``ValueError`` if there are more than ``MAX_SOURCES`` sources."""
    totals = df.groupBy("source").agg(F.sum("chars")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return {source: -(-chars // block_chars) for source, chars in totals}


def _schedule_blocks(
    spark: SparkSession,
    weights: Weights,
    block_counts: Mapping[str | None, int],
    epochs: int,
) -> DataFrame:
    """Schedule blocks until a source runs out, each with its source ``name`` and index in that source (``own_block``)."""
    names = sorted(weights, key=lambda name: (name is None, name))
    total_weight = sum(weights.values())
    columns = {
        "name": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "weight": pa.array([weights[name] for name in names], pa.int64()),
        "blocks": pa.array([block_counts.get(name, 0) for name in names], pa.int64()),
    }
    sources = spark.createDataFrame(pa.table(columns))
    exhaustion_deadlines = (
        -(-(block_counts.get(name, 0) * epochs + 1) * total_weight // weights[name])
        for name in names
    )
    schedule = pfair_schedule(
        sources,
        total_weight,
        min(exhaustion_deadlines, default=0),
        max(SLOTS_PER_INTERVAL, len(names)),
    )
    schedule = materialize(schedule).join(broadcast(sources), "source_no")
    end_slot = (
        schedule.filter(col("block_no") >= col("blocks") * epochs)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    return schedule.filter(col("slot") < end_slot).withColumns(
        {
            "target_share": col("weight") / total_weight,
            "epoch": expr("int(block_no DIV blocks)"),
            "own_block": try_mod("block_no", "blocks"),
        }
    )


def _placement_columns(seed: int) -> dict[str, Column]:
    """Return the columns that fully determine a document's position in the stream."""
    shuffle_hash = xxhash64(lit(seed), "doc_id", "text")
    return {
        "doc_id": col("doc_id"),
        "source": _source_column(),
        "chars": _char_count(),
        "draw": shuffle_hash,
    }


def _source_column() -> Column:
    return col("source").cast("string")


def _char_count() -> Column:
    return greatest(length("text"), lit(1)).cast("long")


def _source_isin(sources: list[str | None]) -> Column:
    return when(isnull("source"), None in sources).otherwise(
        _source_column().isin(sources)
    )
