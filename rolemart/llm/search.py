"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Candidates and queries are hash-partitioned into blocks. Each candidate block has one list per dimension, sorted by
descending magnitude, and all lists are scanned in lockstep. A list's next entry bounds its unread entries, which gives
every candidate, seen or not, a lower and an upper bound on its score. A query terminates early once no candidate
outside its top k has an upper bound that reaches the k-th lower bound. Exact scores are then computed only for the
top k, and Spark merges the per-block results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from rolemart.llm.ragged import to_matrix
from rolemart.operators.ranking import top_per_key

_QUERY_BATCH_SIZE = 64
# The inner product of two vectors with squared norms below this limit fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or too large for 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector_col, quantize_component)


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties go to the smaller id,
    and candidates with the query's own id are excluded. Shorter vectors are zero-padded. Rows are dropped if their id,
    vector or any component is null, or if their norm is large enough to overflow a score. Duplicate candidates are
    ranked separately, while duplicate queries are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    query_blocks, candidate_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, candidates)
    )

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        return df.withColumn(block_col, pmod("row_hash", num_blocks)).withColumn(
            other_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )

    blocked_queries = assign_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    blocked_candidates = assign_blocks(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    local_top_k = (
        blocked_queries.withColumn("is_query", lit(True))
        .unionByName(blocked_candidates.withColumn("is_query", lit(False)))
        .groupBy("query_block", "candidate_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k),
            "query_id long, query_hash long, vec_id long, score long",
        )
    )
    ranked = top_per_key(
        local_top_k, ["query_id", "query_hash"], ["-score", "vec_id"], k
    )
    return ranked.select("query_id", col("row_no").alias("rank"), "vec_id", "score")


class SortedLists:
    """Per-dimension sorted lists for a block. ``depth[c, d]`` is the position of candidate ``c`` in list ``d``."""

    def __init__(self, candidates: np.ndarray):
        order = np.argsort(-np.abs(candidates), axis=0)
        self.values = candidates
        self.magnitudes = np.vstack(
            [
                np.take_along_axis(np.abs(candidates), order, 0),
                np.zeros_like(candidates[:1]),
            ]
        )
        self.depth = np.argsort(order, axis=0)

    def winners(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield paired query and top-k candidate indices, with the scan depth, as the queries terminate.

        To break ties, each score is multiplied by the number of candidates and reduced by the candidate's index.
        """
        size = len(self.values)
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(size)
        scan_depth = 0
        weights = queries * size
        partial_scores = np.where(
            excluded, -np.inf, -active_candidates.astype(queries.dtype)
        )
        while len(active_queries) and scan_depth < size:
            prev_depth = scan_depth
            scan_depth = (scan_depth + size + 1) // 2
            depth = self.depth[active_candidates]
            partial_scores += (
                weights
                @ (
                    self.values[active_candidates]
                    * ((depth >= prev_depth) & (depth < scan_depth))
                ).T
            )
            error_bound = (np.abs(weights) * self.magnitudes[scan_depth]) @ (
                depth >= scan_depth
            ).T.astype(weights.dtype)
            kth_idx = max(len(active_candidates) - k, 0)
            kth_lower_bound = np.partition(
                partial_scores - error_bound, kth_idx, axis=1
            )[:, kth_idx, None]
            may_qualify = (partial_scores + error_bound >= kth_lower_bound) & (
                partial_scores > -np.inf
            )
            done = may_qualify.sum(axis=1) <= k
            query_idx, candidate_idx = np.nonzero(may_qualify[done])
            yield active_queries[done][query_idx], active_candidates[
                candidate_idx
            ], scan_depth
            keep_mask = may_qualify[~done].any(axis=0)
            active_queries = active_queries[~done]
            weights = weights[~done]
            active_candidates = active_candidates[keep_mask]
            partial_scores = partial_scores[~done].compress(keep_mask, axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
        .filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
        .withColumn("row_hash", xxhash64("vec_id", "embedding"))
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    vectors = to_matrix(tile["embedding"], np.int64)
    ids = np.asarray(tile["vec_id"])
    query_rows = np.flatnonzero(tile["is_query"])
    candidate_rows = np.flatnonzero(~np.asarray(tile["is_query"]))
    # Doubles represent every bound exactly unless the components are huge; in that case, fall back to Python integers.
    largest_bound = (int(np.abs(vectors).max()) ** 2 * vectors.shape[1] + 1) * len(
        candidate_rows
    )
    exact_vectors = vectors.astype(float if largest_bound < 2**53 else object)
    lists = SortedLists(exact_vectors[candidate_rows])
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        for query_idx, candidate_idx, _ in lists.winners(
            exact_vectors[batch], ids[batch, None] == ids[candidate_rows], k
        ):
            pairs.append(np.stack([batch[query_idx], candidate_rows[candidate_idx]]))
    query_idx, candidate_idx = np.concatenate(pairs, axis=1)
    return pa.table(
        {
            "query_id": ids[query_idx],
            "query_hash": tile["row_hash"].take(query_idx),
            "vec_id": ids[candidate_idx],
            "score": np.einsum("ij,ij->i", vectors[query_idx], vectors[candidate_idx]),
        }
    )
