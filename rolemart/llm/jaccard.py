"""Exact Jaccard self-join on word shingles, as a blocked sparse product of the incidence matrix and its transpose.

A set of ``n`` shingles needs an overlap of at least ``ceil(t * n)`` to reach similarity ``t`` with any other set. The
join uses that bound to prune candidates:

1. Drop columns with a single entry, which add nothing to the product, then drop rows left with too few entries.
2. Sort the remaining rows so that similar ones are close together, and split them into blocks of bounded size.
3. Apply prefix and positional filters: two rows can only match if they share one of their ``n - ceil(t * n) + 1``
   rarest columns, early enough for their sizes. A row is sent to a tile (a pair of blocks) only if the other block may
   contain such a candidate.
4. Accumulate overlap counts within each tile and keep the pairs that reach the threshold.

Each pair is compared in at most one tile, and a group of near-duplicates is spread over as many tiles as it needs.
Counting its links requires all of those tiles. When only the clusters are needed, such a hot group is first connected
through a single pivot block, and the pairs within it are skipped.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
)

from rolemart.llm.frames import (
    document_key,
    restore_columns,
    stash_columns,
    split_by_key,
)
from rolemart.llm.incidence import Incidence, map_with_ngram_frequencies
from rolemart.llm.links import (
    EDGE_SUMMARY_SCHEMA,
    components_from_summaries,
    summarize_edges,
    with_clusters,
)
from rolemart.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    batch_slices,
    to_lists,
)
from rolemart.llm.words import ngram_hashes, split_words
from rolemart.operators.joins import join_summary, never_broadcast
from rolemart.operators.ranking import top_per_key
from rolemart.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from rolemart.operators.stacking import union_by_name
from rolemart.sources.scratch import materialize, materialize_with_count, staged

# Maximum number of matrix entries per block, excluding those of its last row.
_BLOCK_ENTRIES = 1 << 19
# Maximum number of cells or pairs that a tile holds in one array.
_CELLS_AT_A_TIME = 1 << 21
# Approximate number of cells a dense product computes in the time the sparse path takes to count one pair.
_DENSE_SPEEDUP = 400
# Rows are sorted by this many of their smallest hashes, which similar sets mostly share.
_NUM_ANCHOR_COLUMNS = 3
# A column that appears in the prefixes of more blocks than this indicates a hot group of near-duplicates.
_HOT_GROUP_BLOCKS = 16


def jaccard_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (its number of direct matches).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than a shingle yields one
    shingle; null or blank text yields none and matches nothing. Shingles are compared by 64-bit hashes. Two rows are
    linked if their similarity is at least the threshold, and ``component_id`` is the minimum id in their connected
    component. Duplicate rows and rows with a null id are linked like any others, but a null id is never the minimum.
    """
    with _staged_clusters(
        docs, shingle_words, threshold, block_rows, count_links=True
    ) as clusters:
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``jaccard_clusters``, with all columns of ``docs``.

    Duplicate rows are reduced to one. Rows without words are singleton clusters, so they are all kept.
    """
    key_columns = list(document_key())
    with _staged_clusters(
        docs, shingle_words, threshold, block_rows, count_links=False
    ) as clusters:
        linked = materialize(
            clusters.filter("n_links > 0").select("component", *key_columns)
        )
    representatives = materialize(top_per_key(linked, ["component"], key_columns, 1))
    keyed = stash_columns(docs, **document_key())
    deduplicated = top_per_key(
        split_by_key(keyed, representatives)[0], key_columns, key_columns, 1
    ).drop("row_no")
    return restore_columns(
        split_by_key(keyed, linked)[1].unionByName(deduplicated), docs
    )


@contextmanager
def _staged_clusters(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    count_links: bool,
) -> Iterator[DataFrame]:
    """Yield each row's cluster, valid only inside the context. Without ``count_links``, ``n_links`` may undercount."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with staged(_build_shingle_sets(docs, shingle_words, min_similarity)) as rows:
        summaries = _compute_edge_summaries(
            rows, min_similarity, block_rows, count_links
        )
        yield with_clusters(
            rows.select("doc_id", "text_hash", "n_shingles", "key"), "doc_id", summaries
        )


def _compute_edge_summaries(
    rows: DataFrame, min_similarity: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    candidates = rows.filter("key IS NOT NULL")
    shared_shingles = top_per_key(
        candidates.select("key", "n_shingles", "shared"), ["key"], ["key"], 1
    ).drop("row_no")

    def summarize_tiles(members: DataFrame) -> DataFrame:
        tiles = (
            never_broadcast(members)
            .join(shared_shingles, "key")
            .groupBy("low_block", "high_block")
        )
        return tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, min_similarity), EDGE_SUMMARY_SCHEMA
        )

    distinct_sets = candidates.groupBy("key", "n_shingles", "anchor", "rarest").agg(
        count("*").alias("copies")
    )
    sets = _assign_blocks(
        distinct_sets.withColumn("crowd", lit(None).cast("binary")), block_rows
    )
    summaries = []
    if not count_links and (pivot_members := _assign_pivot_tiles(sets)) is not None:
        summaries.append(materialize(summarize_tiles(pivot_members)))
        hot_groups = components_from_summaries(summaries[0]).toDF("key", "crowd")
        sets = _assign_blocks(
            sets.select(distinct_sets.columns).join(hot_groups, "key", "left"),
            block_rows,
        )
    return union_by_name(
        [*summaries, summarize_tiles(_assign_tiles(sets, min_similarity))]
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Compute each row's set size and, if it can match, its ``key``, ``shared`` shingles and prefix (``rarest``)."""

    def build_incidence(texts: pa.ChunkedArray) -> Incidence:
        words = split_words(texts)
        return Incidence.of(*ngram_hashes(words.hashes(), words.offsets, shingle_words))

    def prune_block(block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        ngrams, row, column = build_incidence(block["text"])
        sizes = np.bincount(row, minlength=len(block))
        is_shared = frequencies[column] > 0
        n_shared = np.bincount(row[is_shared], minlength=len(block))
        min_overlap = -(-sizes * min_similarity.numerator // min_similarity.denominator)
        is_candidate = (sizes > 0) & (n_shared >= min_overlap)
        keys = iter(
            _set_digests(
                ngrams[column[is_candidate[row]]],
                lengths_to_offsets(sizes[is_candidate]),
            )
        )
        row, column = row[keep_mask := is_shared & is_candidate[row]], column[keep_mask]
        values = ngrams[column].view(np.int64)
        offsets = lengths_to_offsets(n_shared * is_candidate)

        def take_prefixes(ordered: np.ndarray, counts: np.ndarray) -> pa.Array:
            return to_lists(
                ordered[concat_ranges(offsets[:-1], counts * is_candidate)],
                lengths_to_offsets(counts * is_candidate),
            )

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sizes,
                "key": pa.array(
                    [next(keys) if can_link else None for can_link in is_candidate],
                    pa.binary(),
                ),
                "shared": to_lists(values, offsets),
                "anchor": take_prefixes(
                    values, np.minimum(n_shared, _NUM_ANCHOR_COLUMNS)
                ),
                "rarest": take_prefixes(
                    values[np.argsort(row << 8 | frequencies[column], stable=True)],
                    n_shared - min_overlap + 1,
                ),
            }
        )

    array_fields = "shared array<long>, anchor array<long>, rarest array<long>"
    schema = f"doc_id long, text_hash int, n_shingles long, key binary, {array_fields}"
    return map_with_ngram_frequencies(docs, build_incidence, prune_block, schema)


def _set_digests(shingle_hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    halves = [
        np.add.reduceat(hashes, offsets[:-1])
        for hashes in (shingle_hashes, splitmix64(shingle_hashes))
    ]
    return [digest.tobytes() for digest in np.column_stack(halves)]


def _assign_blocks(sets: DataFrame, block_rows: int) -> DataFrame:
    """Assign each set a ``block`` and a unique ``bit`` in a ``lane``, a bitmask covering up to 64 adjacent sets."""
    n_slots = ceil(col("n_shingles") / (_BLOCK_ENTRIES // block_rows))
    order_by = ["crowd", "anchor", "key"]
    positioned = with_running_aggregates(
        with_range_blocks(sets, [], order_by),
        [],
        order_by,
        seat=RunningAggregate(F.sum, n_slots),
    ).fillna(0, ["seat"])
    block_exprs = (
        f"seat DIV {block_rows:d} AS block",
        "seat DIV 64 AS lane",
        "shiftleft(1L, int(seat % 64)) AS bit",
    )
    return materialize(positioned.selectExpr("* EXCEPT (seat)", *block_exprs))


def _assign_tiles(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Replicate each set to every tile where it may have a match outside its hot group (``crowd``).

    Sets of sizes ``m`` and ``n`` need an overlap of ``t / (1 + t) * (m + n)``, all at or after their rarest common
    shingle. Each shingle of a set therefore has a ``reach``: the largest set size the remaining shingles could match.
    Sets containing a shingle are packed into one bitmask row per lane, then joined to the blocks that also contain it.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    n_remaining_sql = f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator} + size(rarest) - 1 - place"
    max_match_size = expr(
        f"({n_remaining_sql}) * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    size_bounds = F.min("n_shingles").alias("smallest"), F.max(max_match_size).alias(
        "reach"
    )
    prefix_entries = sets.select("*", posexplode("rarest").alias("place", "gram"))
    lane_stats = prefix_entries.groupBy("gram", "crowd", "block", "lane").agg(
        bit_or("bit").alias("bits"), *size_bounds
    )
    block_stats = prefix_entries.groupBy("gram", "crowd", "block").agg(
        count("*"), *size_bounds
    )
    block_stats = block_stats.toDF(
        "gram", "other_crowd", "other_block", "holders", "other_smallest", "other_reach"
    )
    shingle_groups = never_broadcast(
        block_stats.select("gram", "other_crowd").distinct()
    )
    cross_group_lanes = lane_stats.join(shingle_groups, "gram").filter(
        "(crowd = other_crowd) IS NOT TRUE"
    )
    tile_masks = (
        join_summary(
            cross_group_lanes, never_broadcast(block_stats), ["gram", "other_crowd"]
        )
        .filter("other_block != block OR holders > 1")
        .filter("other_smallest <= reach AND smallest <= other_reach")
        .groupBy("block", "lane", "other_block")
        .agg(bit_or("bits").alias("bits"))
    )
    return _in_tiles(
        sets.join(never_broadcast(tile_masks), ["block", "lane"]).filter(
            "bits & bit != 0"
        )
    )


def _assign_pivot_tiles(sets: DataFrame) -> DataFrame | None:
    """Pair each block that shares a prefix shingle with many blocks with the first of them; return None if none do.

    These few tiles connect most of a large group of near-duplicates, whose remaining pairs can then be skipped.
    """
    shingle_blocks = sets.select(explode("rarest").alias("gram"), "block").distinct()
    shingle_stats = shingle_blocks.groupBy("gram").agg(
        F.min("block").alias("first_block"), count("*").alias("blocks")
    )
    hot_shingles, n_hot = materialize_with_count(
        shingle_stats.filter(col("blocks") > _HOT_GROUP_BLOCKS), lit(True)
    )
    if not n_hot:
        return None
    pivots = (
        shingle_blocks.join(hot_shingles, "gram")
        .groupBy("block")
        .agg(F.min("first_block").alias("pivot"))
    )
    block_pairs = pivots.selectExpr(
        "stack(2, block, pivot, pivot, block) AS (block, other_block)"
    ).distinct()
    return _in_tiles(sets.join(never_broadcast(block_pairs), "block"))


def _in_tiles(visiting: DataFrame) -> DataFrame:
    tile_exprs = (
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
    )
    return visiting.selectExpr("key", "copies", "block", *tile_exprs)


def _find_tile_edges(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    block = np.asarray(tile["block"])
    sizes = np.asarray(tile["n_shingles"])
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    overlap = overlap_counts(tile["shared"].take(left), tile["shared"].take(right))
    is_match = (
        overlap * min_similarity.denominator
        >= (sizes[left, None] + sizes[right] - overlap) * min_similarity.numerator
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    return summarize_edges(tile, left[left_idx], right[right_idx])


def overlap_counts(
    left_sets: pa.Array | pa.ChunkedArray, right_sets: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Multiply one sparse binary matrix, given as each row's nonzero columns, by the transpose of another.

    Frequent columns are multiplied as dense panels. The rest add their pairs to the accumulator individually.
    """
    (left_values, left_offsets), (right_values, right_offsets) = from_lists(
        left_sets
    ), from_lists(right_sets)
    unique_values, column = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_column, right_column = np.split(column, [len(left_values)])
    left_row = segment_ids(left_offsets)
    right_row = segment_ids(right_offsets)
    right_counts = np.bincount(right_column, minlength=len(unique_values))
    overlap = np.zeros((len(left_sets), len(right_sets)), np.int64)

    is_dense = (
        np.bincount(left_column, minlength=len(unique_values))
        * right_counts
        * _DENSE_SPEEDUP
        > overlap.size
    )
    panel_width = max(
        1, min(is_dense.sum(), _CELLS_AT_A_TIME // max(*overlap.shape, 1))
    )
    panel, panel_column = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), panel_width
    )

    def build_panel(
        rows: int, row: np.ndarray, column: np.ndarray, panel_no: int
    ) -> np.ndarray:
        cells = np.zeros((rows, panel_width), np.float32)
        in_panel = panel[column] == panel_no
        cells[row[in_panel], panel_column[column[in_panel]]] = 1
        return cells

    for panel_no in range(panel.max(initial=-1) + 1):
        left_panel = build_panel(len(left_sets), left_row, left_column, panel_no)
        overlap += (
            left_panel
            @ build_panel(len(right_sets), right_row, right_column, panel_no).T
        ).astype(np.int64)

    rows_by_column = right_row[np.argsort(right_column)]
    column_starts = lengths_to_offsets(right_counts)
    pair_counts = np.where(is_dense, 0, right_counts)[left_column]
    for batch in batch_slices(pair_counts, _CELLS_AT_A_TIME):
        cells = np.repeat(left_row[batch] * len(right_sets), pair_counts[batch])
        cells += rows_by_column[
            concat_ranges(column_starts[left_column[batch]], pair_counts[batch])
        ]
        overlap += np.bincount(cells, minlength=overlap.size).reshape(overlap.shape)
    return overlap
