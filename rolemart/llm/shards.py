"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Rows are numbered once, in an order that depends only on their content. A seed selects a permutation of those
numbers, so the mapping from a row to its shard and slot, and its inverse, can be computed for any epoch without sorting.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from rolemart.llm.frames import restore_columns, stash_columns, with_cumulative_offsets
from rolemart.llm.ragged import splitmix64

_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A seeded, invertible permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = np.full(_ROUNDS, self.seed % 2**64, np.uint64)
        return splitmix64(
            splitmix64(seeds) + np.arange(1, _ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network, cycle-walking out-of-range results. Its domain is at most four times ``size``."""
        values = np.array(indices, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} can be permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (splitmix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Shard sizes differ by at most one row, and the result doesn't depend on how ``docs`` is partitioned.
    Every row gets its own slot, even with a null id or text; only rows with the same id and text may swap slots between
    runs. Other columns pass through unless an output column has the same name. ``docs`` is scanned three times.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = Permutation(docs.count(), seed)

    @arrow_udf("long")
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(np.asarray(indices)))

    hashed = stash_columns(docs, doc_id=col("doc_id"), draw=xxhash64("doc_id", "text"))
    sharded = (
        with_cumulative_offsets(hashed, [], lit(1))
        .withColumns({"row_no": col("offset"), "position": permute("offset")})
        .withColumns(
            {
                "shard": (col("position") % num_shards).cast("int"),
                "slot": expr(f"position DIV {num_shards:d}"),
            }
        )
    )
    return restore_columns(sharded, docs, "row_no", "shard", "slot")


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write the output of ``assign_shards`` to a new directory ``path``, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks. An empty input produces no ``shard=N`` directories.
    """
    sharded = assign_shards(docs, num_shards, seed).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
