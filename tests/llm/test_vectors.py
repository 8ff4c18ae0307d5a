import math
from collections import Counter

import numpy as np
import pytest

from rolemart.llm import queries, vector_dedup
from rolemart.llm.search import SortedLists, quantize_vector, top_k_search
from rolemart.llm.vector_dedup import HashTables, find_near_duplicate_vectors
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support.compare import assert_rows
from tests.support.stored import run_sql_definition

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def embeddings(spark, rows, element_type: str = "float"):
    rows = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    )
    return with_conflicting_columns(vectors_df, "score", "rank", "key", "row_hash")


def brute_force_top_k(rows, query_stride: int, k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector, *_ in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    results = []
    for query_id, query in {row for row in valid_rows if row[0] % query_stride == 0}:
        scores = [
            (-sum(map(int.__mul__, query, other)), vec_id)
            for vec_id, other in valid_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input vector, return a random unit vector with exactly the given cosine similarity to it."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.mark.parametrize(("k", "block_rows"), [(5, 16), (500, 8192)])
def test_search_matches_brute_force_with_ties_and_edge_cases(
    spark, many_tasks, k, block_rows
):
    rng = np.random.default_rng(0)
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * 6,
        [0.5],
        [3e6] * 6,
        [3e6] * 5 + [2.9e6],
        [1e30] * 6,
    ]
    vectors = [
        *rng.standard_normal((90, 6)),
        *rng.integers(-1, 2, (60, 6)) / 256,
        *edge_cases * 3,
    ]
    vectors_df = embeddings(
        spark,
        [*enumerate(vectors), (3, vectors[3]), (4, vectors[4]), (None, vectors[0])],
    )
    quantized_df = vectors_df.withColumn("embedding", quantize_vector("embedding", 256))
    actual_df = top_k_search(
        quantized_df.filter("vec_id % 3 = 0"), quantized_df, k, block_rows
    )
    assert sorted(actual_df.collect()) == brute_force_top_k(vectors_df.collect(), 3, k)


def test_sample_search_matches_sql_definition(spark, sample_folder):
    assert_rows(
        queries.nearest_vectors(spark, sample_folder),
        run_sql_definition(sample_folder, "nearest_vectors"),
    )


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    candidates = np.random.default_rng(0).integers(-3, 4, (1000, 4)).astype(float)
    candidates[[10, 20]] = 100
    ((_, top_indices, depth),) = SortedLists(candidates).winners(
        np.ones((1, 4)), np.zeros((1, 1000), bool), 2
    )
    assert top_indices.tolist() == [10, 20] and depth < 1000


def test_near_duplicate_components_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    dense_cluster = base[0] + 0.25 * rng.standard_normal((80, 16))
    above_threshold = rotate_vectors(base[:30], 0.901, rng)
    below_threshold = rotate_vectors(base[30:], 0.899, rng)
    valid_vectors = np.vstack(
        [base, 7 * above_threshold, below_threshold, dense_cluster, base[[1] * 9]]
    )
    vectors = [
        *valid_vectors[:-1],
        valid_vectors[-1] * 2.0**900,
        *[*INVALID_VECTORS, [], [0.0] * 16] * 2,
    ]
    ids = [5, 5, None, *range(3, len(vectors))]
    unit = valid_vectors / np.linalg.norm(valid_vectors, axis=1, keepdims=True)
    expected = brute_force_components(
        ids, lambda a, b: b < len(unit) and unit[a] @ unit[b] >= 0.9
    )
    vectors_df = embeddings(spark, zip(ids, vectors, strict=True), "double")
    actual = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-9, slice_rows=32
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in zip(ids, expected, strict=True)
    )


@pytest.mark.parametrize("size", [100, 10**5, 10**8])
def test_lsh_tables_reach_target_recall_at_threshold_with_small_buckets(size):
    rng = np.random.default_rng(1)
    lsh = HashTables.sized_for(size, 0.9, 0.99)
    vectors = rng.standard_normal((2000, 64))
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(rotate_vectors(vectors, 0.9, rng))).any(
        axis=1
    ).mean() > 0.97
    assert (buckets[1:] == buckets[:-1]).mean() * size < 1000


@pytest.mark.parametrize("cosine", [0.8, 0.9, 0.99])
def test_sketch_filter_accepts_pairs_at_threshold_with_few_false_positives(cosine):
    rng = np.random.default_rng(2)
    lsh = HashTables.sized_for(10**5, cosine, 0.99)
    vectors = rng.standard_normal((20_000, 64))
    sketches, rotated_sketches = (
        lsh.sketches(batch).view(np.uint64)
        for batch in (vectors, rotate_vectors(vectors, cosine, rng))
    )
    assert (
        np.bitwise_count(sketches ^ rotated_sketches).sum(axis=1)
        <= lsh.most_unlike_signs
    ).mean() > 0.999
    assert (
        np.bitwise_count(sketches[1:] ^ sketches[:-1]).sum(axis=1)
        <= lsh.most_unlike_signs
    ).mean() < 0.01


def test_only_vectors_passing_sketch_filter_are_shuffled(spark, monkeypatch):
    rng = np.random.default_rng(3)
    captured_dfs = []
    original_hint = vector_dedup.never_broadcast
    monkeypatch.setattr(
        vector_dedup,
        "never_broadcast",
        lambda df: captured_dfs.append(df) or original_hint(df),
    )
    unrelated = rng.standard_normal((2000, 64))
    vectors_df = embeddings(
        spark, enumerate([*unrelated, *rotate_vectors(unrelated[:200], 0.901, rng)])
    )
    dropped = find_near_duplicate_vectors(vectors_df).filter("NOT kept").collect()
    assert len(dropped) >= 194 and all(
        row.component_id == row.vec_id - 2000 for row in dropped
    )
    assert captured_dfs[0].select("vector_no").distinct().count() < 800
