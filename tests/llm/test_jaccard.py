import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rolemart.llm import frames, jaccard, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    apply_random_edits,
    generate_words,
    shingles,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows
from tests.support.stored import run_sql_definition


def brute_force_shingle_classes(rows, n: int, threshold_percent: int) -> Counter:
    ids = [row.doc_id for row in rows]
    shingle_sets = [shingles(row.text, n) for row in rows]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    results = zip(
        ids, shingle_sets, brute_force_components(ids, is_linked), strict=True
    )
    return Counter(
        (doc_id, len(doc_shingles), *component_and_degree)
        for doc_id, doc_shingles, component_and_degree in results
    )


@pytest.fixture(scope="module")
def corpus(spark):
    edit_chain = [generate_words("chain", 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *edit_chain,
        *(
            apply_random_edits(generate_words("crowd", 120), i % 5, i)
            for i in range(70)
        ),
        *(generate_words("header", 60) + generate_words(i, i % 20) for i in range(30)),
        *(generate_words(i, 40, vocabulary=2) for i in range(20)),
        *(generate_words(i, 80) for i in range(20)),
        *(generate_words("edge", length) for length in (11, 12, 14)),
        generate_words("long", 60_000),
        apply_random_edits(generate_words("long", 60_000), 200, 1),
    ]
    random.Random(1).shuffle(texts)
    duplicate_id_rows = [
        (5, texts[5]),
        (6, generate_words("other text, same id", 30)),
        (None, generate_words("crowd", 120)),
        (None, "alone"),
    ]
    return with_conflicting_columns(
        documents(spark, [*enumerate(texts), *duplicate_id_rows]),
        "key",
        "text_hash",
        "component",
        "row_no",
    )


@pytest.mark.parametrize(("n", "percent", "block_rows"), [(3, 90, 512), (5, 80, 8)])
def test_clusters_match_brute_force(corpus, many_tasks, n, percent, block_rows):
    clusters_df = jaccard.jaccard_clusters(corpus, n, percent / 100, block_rows)
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_shingle_classes(
        corpus.collect(), n, percent
    )


def test_sample_shingle_classes_match_sql_definition(spark, sample_folder):
    assert_rows(
        queries.shingle_classes(spark, sample_folder),
        run_sql_definition(sample_folder, "shingle_classes"),
    )


def test_keeps_one_row_per_cluster_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MOST_BROADCAST_KEYS", 0)
    text = generate_words("kept", 100)
    rows = [
        (4, apply_random_edits(text, 1, 0)),
        (2, text),
        (2, text),
        (None, text),
        (3, "unique"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component", "text_hash", "wanted_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id, row.component) for row in deduplicated_df.collect()) == [
        (n, "component") for n in (2, 3, 7, 8, 9)
    ]


def test_deduplicates_large_cluster_and_boilerplate_exactly_with_bounded_tile_input(
    spark, monkeypatch
):
    near_duplicates = [
        apply_random_edits(generate_words("crowd", 200), 1, i) for i in range(400)
    ]
    outliers = [apply_random_edits(near_duplicates[i], i, -i) for i in range(12)]
    templated = [
        generate_words("template", 89) + generate_words(i, 15 if i % 100 else 5)
        for i in range(200)
    ]
    docs = documents(spark, enumerate(near_duplicates + outliers + templated))
    tile_inputs = []
    original_in_tiles = jaccard._in_tiles
    monkeypatch.setattr(
        jaccard, "_in_tiles", lambda df: tile_inputs.append(df) or original_in_tiles(df)
    )
    retained_ids = [
        row.doc_id for row in jaccard.drop_near_duplicates(docs, block_rows=8).collect()
    ]
    assert sorted(retained_ids) == sorted(
        {
            component
            for _, _, component, _ in brute_force_shingle_classes(docs.collect(), 5, 80)
        }
    )
    assert len(retained_ids) > 1 and sum(df.count() for df in tile_inputs) < 6 * len(
        near_duplicates
    )


def test_overlap_counts_sum_across_dense_panels_and_sparse_columns(monkeypatch):
    monkeypatch.setattr(jaccard, "_CELLS_AT_A_TIME", 500)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 400)) < np.linspace(0, 0.7, 400) ** 4
        for num_rows in (60, 45)
    )
    index_sets = (
        pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right)
    )
    assert (jaccard.overlap_counts(*index_sets) == left.astype(int) @ right.T).all()
