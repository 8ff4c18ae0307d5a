"""Near-duplicate embedding detection using Euclidean p-stable LSH, verified by exact cosine similarity.

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2c)`` apart. Each hash table buckets them by several Gaussian
projections, quantised so that similar vectors often collide and unrelated ones rarely do. Only vectors in the same
bucket are compared. Identical vectors are hashed once, and oversized buckets are split into slices compared pairwise.

To reduce shuffle volume, a 16-byte sketch (the signs of additional projections) is sent to each bucket first. The full
vector is shuffled only to buckets where another sketch is close enough to justify computing the exact cosine.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    concat,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    unhex,
    when,
    xxhash64,
)

from rolemart.llm.frames import get_shuffle_partitions, with_struct_fields
from rolemart.llm.links import EDGE_SUMMARY_SCHEMA, summarize_edges, with_clusters
from rolemart.llm.ragged import run_offsets, splitmix64, to_lists, to_matrix, to_structs
from rolemart.operators.joins import never_broadcast
from rolemart.sources.scratch import materialize, materialize_with_count

# The width of a quantisation step, in multiples of the distance at the similarity threshold.
_STEP_RADII = 4
# The number of projections per table is chosen so that a vector collides with about this many unrelated vectors.
_TARGET_BUCKET_SIZE = 256
# Small buckets are compared in batches of about this many rows.
_BATCH_ROWS = 8192
_SKETCH_COLUMNS = ("signs_0", "signs_1")
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
# The fraction of the false-negative budget (1 - recall) allocated to the sketches. The hash tables get the rest.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01
_TILE_MEMBER_TYPES = {
    "vector_no": "long",
    "tile": "long",
    "side": "int",
    "table_no": "int",
}


@dataclass(frozen=True)
class HashTables:
    tables: int
    projections: int
    step: float
    most_unlike_signs: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "HashTables":
        """Size the tables so that a pair at the threshold reaches exact verification with probability ``recall``."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        step = _STEP_RADII * radius
        target_buckets = max(num_vectors / _TARGET_BUCKET_SIZE, 2)
        projections = math.ceil(
            math.log(target_buckets)
            / -math.log(collision_probability(math.sqrt(2), step))
        )
        recall_per_table = collision_probability(radius, step) ** projections
        tables = math.ceil(
            math.log((1 - recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE))
            / math.log(1 - recall_per_table)
        )
        return cls(
            tables,
            projections,
            step,
            _max_hamming_distance(
                min_cosine, (1 - recall) * _SKETCH_FALSE_NEGATIVE_RATE
            ),
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket id for each vector and table. Zero-padding a vector doesn't change its buckets."""
        rng = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        shifts = rng.random(count)
        projected = vectors @ rng.standard_normal((vectors.shape[1], count))
        cells = np.floor(
            projected / (self.step * _l2_norms(vectors)[:, None]) + shifts
        ).astype(np.int64)
        hashed = splitmix64(cells * count + np.arange(count))
        return (
            hashed.reshape(len(vectors), self.tables, self.projections)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash sketch as 64-bit words, using projections independent of the hash tables."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(vectors @ directions > 0, axis=1).view(np.int64)


def collision_probability(distance: float, step: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantised Gaussian projection."""
    ratio = step / distance
    return math.erf(ratio / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * ratio) * (
        1 - math.exp(-(ratio**2) / 2)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    slice_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its connected component's smallest id) and ``kept``.

    Pairs below ``min_cosine`` never match. Pairs at the threshold are found with probability ``recall``, closer pairs
    more often, and identical vectors always. A vector that is null, empty or zero, or has a null or non-finite element,
    matches nothing. Shorter vectors are zero-padded. Duplicate rows match like any identical vectors and share the same
    ``kept`` value; a null id is never the smallest. Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    hash_parts = (
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in range(2)
    )
    keyed = vectors.select(
        "vec_id", "embedding", when(is_valid, unhex(concat(*hash_parts))).alias("key")
    )
    distinct = (
        keyed.filter("key IS NOT NULL")
        .groupBy("key", "embedding")
        .agg(F.count("*").alias("copies"))
    )
    numbered = distinct.withColumn("vector_no", monotonically_increasing_id())
    distinct, count = materialize_with_count(numbered, lit(True))
    lsh = HashTables.sized_for(count, min_cosine, recall, seed)

    def group_into_batches(members: DataFrame, num_rows: int) -> GroupedData:
        num_batches = max(4 * get_shuffle_partitions(vectors), num_rows // _BATCH_ROWS)
        return members.withColumn("batch", pmod("tile", num_batches)).groupBy("batch")

    sketches = group_into_batches(
        _assign_tiles(distinct, lsh, slice_rows), count * lsh.tables
    )
    member_schema = ", ".join(map(" ".join, _TILE_MEMBER_TYPES.items()))
    candidates = sketches.applyInArrow(
        lambda tiles: _filter_candidates_by_sketch(tiles, lsh), member_schema
    )
    candidates, count = materialize_with_count(candidates, lit(True))
    summaries = group_into_batches(
        never_broadcast(candidates).join(distinct, "vector_no"), count
    ).applyInArrow(
        lambda tiles: _verify_candidate_pairs(tiles, lsh, min_cosine),
        EDGE_SUMMARY_SCHEMA,
    )
    clustered = with_clusters(materialize(keyed.drop("embedding")), "vec_id", summaries)
    return clustered.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _max_hamming_distance(cosine: float, false_negative_rate: float) -> int:
    """Return the smallest sketch distance exceeded at this cosine with probability at most ``false_negative_rate``."""
    p_flip = math.acos(cosine) / math.pi
    bits = _SKETCH_BITS
    pmf = [
        math.comb(bits, distance) * p_flip**distance * (1 - p_flip) ** (bits - distance)
        for distance in range(bits + 1)
    ]
    return next(
        distance
        for distance in range(bits + 1)
        if sum(pmf[distance + 1 :]) <= false_negative_rate
    )


def _assign_tiles(vectors: DataFrame, lsh: HashTables, slice_rows: int) -> DataFrame:
    """Emit each sketch once per ``tile``: a single bucket slice (``side`` 0) or a pair of slices (sides -1 and 1)."""

    @arrow_udf(
        ", ".join(
            ["buckets array<long>", *(f"{name} long" for name in _SKETCH_COLUMNS)]
        )
    )
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        scaled = _rescale_vectors(embeddings)
        buckets = to_lists(
            lsh.buckets(scaled).ravel(), np.arange(len(scaled) + 1) * lsh.tables
        )
        return to_structs(
            buckets=buckets,
            **dict(zip(_SKETCH_COLUMNS, lsh.sketches(scaled).T, strict=True)),
        )

    entries = with_struct_fields(vectors, hash_embeddings("embedding")).select(
        "vector_no",
        *_SKETCH_COLUMNS,
        posexplode_outer("buckets").alias("table_no", "bucket"),
    )
    oversized = (
        entries.groupBy("bucket")
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    return (
        entries.join(materialize(oversized), "bucket", "left")
        .fillna(1, ["slices"])
        .withColumn("own", pmod(xxhash64("vector_no", "bucket"), "slices"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .withColumn(
            "tile", expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .withColumn("side", expr("int(sign(own - other))"))
        .select(*_TILE_MEMBER_TYPES, *_SKETCH_COLUMNS)
    )


def _filter_candidates_by_sketch(tiles: pa.Table, lsh: HashTables) -> pa.Table:
    """Keep rows whose sketch is within the Hamming distance threshold of another sketch in the same tile."""
    tiles = tiles.sort_by("tile")
    words = [np.asarray(tiles[name]).view(np.uint64) for name in _SKETCH_COLUMNS]
    is_candidate = np.zeros(len(tiles), bool)

    def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(np.bitwise_count(word[left, None] ^ word[right]) for word in words)
            <= lsh.most_unlike_signs
        )

    for left, right, _ in _iter_close_pairs(tiles, sketches_match):
        is_candidate[left] = is_candidate[right] = True
    return tiles.select(list(_TILE_MEMBER_TYPES)).filter(is_candidate)


def _verify_candidate_pairs(
    tiles: pa.Table, lsh: HashTables, min_cosine: float
) -> pa.Table:
    """Verify pairs by exact cosine and summarise the edges. A pair counts only in the first table where it collides."""
    tiles = tiles.sort_by("tile")
    vectors = _rescale_vectors(tiles["embedding"])
    table_no = np.asarray(tiles["table_no"])
    norms = _l2_norms(vectors)
    empty_indices = np.empty(0, np.int64)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )

    summaries = [summarize_edges(tiles[:0], empty_indices, empty_indices)]
    for left, right, is_close in _iter_close_pairs(tiles, meets_threshold):
        members = np.concatenate([left, right])
        for earlier_buckets in lsh.buckets(vectors[members]).T[: table_no[left[0]]]:
            is_close &= (
                earlier_buckets[: len(left), None] != earlier_buckets[len(left) :]
            )
        if is_close.any():
            (left_idx, right_idx), start = np.nonzero(is_close), members.min()
            tile = tiles[start : members.max() + 1]
            summaries.append(
                summarize_edges(tile, left[left_idx] - start, right[right_idx] - start)
            )
    return pa.concat_tables(summaries).combine_chunks()


def _iter_close_pairs(
    tiles: pa.Table, are_close: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left and right row indices and match mask of each tile with close pairs. Input must be sorted by tile."""
    side = np.asarray(tiles["side"])
    for start, end in pairwise(run_offsets(np.asarray(tiles["tile"])).tolist()):
        if end - start == 1:
            continue
        left = start + np.flatnonzero(side[start:end] <= 0)
        right = start + np.flatnonzero(side[start:end] >= 0)
        is_close = (
            np.triu(are_close(left, right), 1)
            if side[start] == 0
            else are_close(left, right)
        )
        if is_close.any():
            left_mask = is_close.any(axis=1)
            right_mask = is_close.any(axis=0)
            yield left[left_mask], right[right_mask], is_close[left_mask][:, right_mask]


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to doubles and scale each vector by a power of two, which keeps squares in range without rounding."""
    vectors = to_matrix(embeddings, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
