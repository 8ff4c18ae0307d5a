"""Block-partitioned document/n-gram incidence matrix, with the corpus-wide document frequency of each n-gram.

Row blocks are hash partitions of the documents, and column blocks are ranges of n-gram hashes. A row block sends each
column block its distinct n-grams and their counts, packed into one row at five bytes each, and receives one byte per
n-gram in response. This pre-aggregation prevents hot keys, however many documents contain an n-gram. Beyond about 30 GB
of text there are so many blocks that the packed rows would be nearly empty, so the n-grams are instead shuffled in
multiple hops and repacked at each hop.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from rolemart.llm.frames import document_key, get_shuffle_partitions, split_by_key
from rolemart.llm.ragged import segment_ids, run_offsets
from rolemart.llm.words import from_utf8, to_utf8
from rolemart.operators.ranking import top_per_key
from rolemart.sources.scratch import materialize

_BLOCK_BYTES = 4 << 20
# Per-document overhead added to the text size when sizing blocks.
_ROW_BYTES = 64
# Maximum number of blocks that one block sends its n-grams to.
_MOST_FAN_OUT = 8192
# Maps each quantized frequency to a count. Whole numbers make sums order-independent, so task retries are deterministic.
_DECODED_COUNTS = np.rint(np.exp2(np.arange(256) / 8))
_REQUEST_SCHEMA = "from_block long, to_block long, grams binary, counts binary"
_RESPONSE_SCHEMA = "from_block long, to_block long, commonness binary"


class Incidence(NamedTuple):
    """A sparse row block: its sorted distinct n-gram hashes, and the ``row`` and ``column`` of each nonzero cell."""

    grams: np.ndarray
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Incidence":
        grams, column = np.unique(hashes, return_inverse=True)
        cells = np.sort(segment_ids(offsets) << 32 | column)
        cells = cells[run_offsets(cells)[:-1]]
        return cls(grams, cells >> 32, cells & 0xFFFFFFFF)


def map_with_ngram_frequencies(
    docs: DataFrame,
    build_incidence: Callable[[pa.ChunkedArray], Incidence],
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    every_repeat: bool = True,
) -> DataFrame:
    """Call ``process_block`` on each row block (``doc_id``, ``text_hash``, ``text``) with the frequencies of its ``grams``.

    Frequencies are log-quantized counts of the rows containing each n-gram. They are consistent across blocks, and are
    0 only if no other row contains the n-gram. Occasional hash collisions inflate them.

    Rows with the same id and text share a block unless they would overflow it. In that case they are salted across all
    blocks, or deduplicated to one row if ``every_repeat`` is false.
    """
    rows, total_bytes = _prepare_salted_rows(docs, every_repeat)
    route = _Route.among(
        max(get_shuffle_partitions(docs), -(-total_bytes // _BLOCK_BYTES))
    )

    def build_requests(block: pa.Table) -> pa.Table:
        incidence = build_incidence(block["text"])
        return route.questions(
            0,
            block["row_block"][0].as_py(),
            incidence.grams,
            np.bincount(incidence.column),
        )

    row_block = pmod(xxhash64(*document_key(), "salt"), route.blocks)
    row_blocks = (
        rows.withColumn("row_block", row_block).drop("salt").groupBy("row_block")
    )
    grouped_responses = _resolve_frequency_requests(
        row_blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), route, hop=0
    ).groupBy("from_block")
    return row_blocks.cogroup(grouped_responses).applyInArrow(
        lambda block, responses: process_block(block, _concat_responses(responses)),
        schema,
    )


def _prepare_salted_rows(docs: DataFrame, every_repeat: bool) -> tuple[DataFrame, int]:
    """Return the keyed texts and their total size in bytes. Duplicates that would overflow a block each get a ``salt``."""
    key = list(document_key())
    rows = docs.select(
        *(value.alias(name) for name, value in document_key().items()), "text"
    )
    rows = rows.withColumn("salt", lit(None).cast("long"))
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    key_sizes = rows.groupBy(*key).agg(
        count("*").alias("repeats"), F.sum(row_bytes).alias("bytes")
    )
    is_skewed = (col("repeats") > 1) & (col("bytes") > _BLOCK_BYTES)
    total_bytes, has_skew = key_sizes.select(
        zeroifnull(F.sum("bytes")), bool_or(is_skewed)
    ).first()
    if not has_skew:
        return rows, total_bytes
    skewed_rows, other_rows = split_by_key(
        rows, materialize(key_sizes.filter(is_skewed))
    )
    if not every_repeat:
        skewed_rows = top_per_key(skewed_rows, key, key, 1).drop("row_no")
    # Materialize the salts so that a retried task assigns each row to the same block.
    return (
        other_rows.unionByName(
            materialize(skewed_rows.withColumn("salt", monotonically_increasing_id()))
        ),
        total_bytes,
    )


class _Route(NamedTuple):
    """Multi-hop routing. Block ids have ``hops`` digits in base ``fan_out``; each hop sets one to match the destination."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, min_blocks: int) -> "_Route":
        hops = max(1, math.ceil(math.log(min_blocks, _MOST_FAN_OUT)))
        return cls(math.ceil(min_blocks ** (1 / hops)), hops)

    @property
    def blocks(self) -> int:
        return self.fan_out**self.hops

    def hash_type(self, hop: int) -> type:
        """Return the hash dtype for a hop. On the last hop, 32 bits suffice to distinguish a column block's n-grams."""
        return np.uint32 if hop == self.hops - 1 else np.uint64

    def questions(
        self, hop: int, block: int, grams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        column_block = ((grams >> np.uint64(32)).view(np.int64) * self.blocks) >> 32
        stride = self.fan_out ** (self.hops - 1 - hop)
        offsets = run_offsets(column_block // stride)
        digit = column_block[offsets[:-1]] // stride % self.fan_out
        return pa.table(
            {
                "from_block": np.full(len(digit), block),
                "to_block": block + (digit - block // stride % self.fan_out) * stride,
                "grams": _pack_binary(grams.astype(self.hash_type(hop)), offsets),
                "counts": _pack_binary(_quantize_counts(counts), offsets),
            }
        )


def _resolve_frequency_requests(
    requests_df: DataFrame, route: _Route, hop: int
) -> DataFrame:
    """Return the quantized n-gram frequencies for each request. Intermediate blocks aggregate and forward requests."""

    def aggregate_counts(
        requests: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams, inverse = np.unique(
            to_utf8(requests["grams"])[0].view(route.hash_type(hop)),
            return_inverse=True,
        )
        return (
            grams,
            np.bincount(inverse, _DECODED_COUNTS[to_utf8(requests["counts"])[0]]),
            inverse,
        )

    def build_responses(requests: pa.Table, responses: pa.Table | None) -> pa.Table:
        _, totals, inverse = aggregate_counts(requests)
        frequencies = (
            _quantize_counts(totals)
            if responses is None
            else _concat_responses(responses)
        )
        packed = _pack_binary(frequencies[inverse], to_utf8(requests["counts"])[1])
        return requests.select(["from_block", "to_block"]).append_column(
            "commonness", packed
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        return route.questions(
            hop + 1, requests["to_block"][0].as_py(), *aggregate_counts(requests)[:2]
        )

    blocks = requests_df.groupBy("to_block")
    if hop == route.hops - 1:
        return blocks.applyInArrow(
            lambda requests: build_responses(requests, None), _RESPONSE_SCHEMA
        )
    responses_df = _resolve_frequency_requests(
        blocks.applyInArrow(forward_requests, _REQUEST_SCHEMA), route, hop + 1
    )
    return blocks.cogroup(responses_df.groupBy("from_block")).applyInArrow(
        build_responses, _RESPONSE_SCHEMA
    )


def _concat_responses(responses: pa.Table) -> np.ndarray:
    """Concatenate the responses to one block's requests in n-gram order."""
    return to_utf8(responses.sort_by("to_block")["commonness"])[0]


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to one byte on a log scale, with eight steps per doubling."""
    return np.minimum(np.rint(8 * np.log2(counts.astype(np.float32))), 255).astype(
        np.uint8
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_utf8(values.view(np.uint8), offsets * values.itemsize).cast(pa.binary())
