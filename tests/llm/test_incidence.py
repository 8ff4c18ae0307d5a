import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rolemart.llm import incidence
from rolemart.llm.incidence import Incidence
from rolemart.llm.jaccard import jaccard_clusters
from rolemart.llm.passages import remove_repeated_passages
from rolemart.llm.words import ngram_hashes, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    shingles,
    words_of,
)


def incidence_of(texts) -> Incidence:
    words = split_words(texts)
    return Incidence.of(words.hashes(), words.offsets)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("aAb\0É \n", max_size=60)),
    st.integers(1, 4),
)
def test_ngram_hash_overlaps_match_shingle_overlaps(texts, n):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    assert [
        word.encode().lower().decode() for word in words.strings().to_pylist()
    ] == sum(map(words_of, texts), [])
    _, row_indices, col_indices = Incidence.of(
        *ngram_hashes(words.hashes(), words.offsets, n)
    )
    actual = [set(col_indices[row_indices == i]) for i in range(len(texts))]
    expected = [shingles(text, n) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("fan_out", [2, 3, 100])
def test_log_frequencies_approximate_document_counts_for_any_fan_out(
    spark, monkeypatch, fan_out
):
    def build_frequency_table(block, log_frequencies):
        ngrams, _, col_indices = incidence_of(block["text"])
        return pa.table(
            {
                "gram": ngrams[col_indices].view("int64"),
                "commonness": log_frequencies[col_indices].astype("int32"),
            }
        )

    monkeypatch.setattr(incidence, "_MOST_FAN_OUT", fan_out)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ["everywhere", *generate_words(n, 20, vocabulary=5 + n**2)]
            for n in range(200)
        ),
    ]
    docs = documents(spark, enumerate(texts))
    counts = Counter(
        incidence.map_with_ngram_frequencies(
            docs, incidence_of, build_frequency_table, "gram long, commonness int"
        ).collect()
    )
    assert len(counts) == len(
        {
            word
            for text in texts
            for word in (text if isinstance(text, list) else words_of(text))
        }
    )
    for (_, log_frequency), count in counts.items():
        assert (log_frequency == 0) == (count == 1) and log_frequency == pytest.approx(
            8 * math.log2(count), abs=2
        )


@pytest.fixture
def one_row_repeated(spark, monkeypatch):
    """Build a skewed corpus: one row duplicated far beyond the block size, a near-duplicate, and many null rows."""
    monkeypatch.setattr(incidence, "_BLOCK_BYTES", 10_000)
    text = generate_words("repeated", 100)
    unique_rows = [(doc_id, generate_words(doc_id, 100)) for doc_id in range(3, 50)]
    return documents(
        spark,
        [*[(1, text)] * 300, (2, [*text, "more"]), *unique_rows, *[(None, None)] * 300],
    )


def test_duplicate_rows_are_distributed_across_blocks(one_row_repeated):
    block_sizes_df = incidence.map_with_ngram_frequencies(
        one_row_repeated,
        incidence_of,
        lambda block, _: pa.table({"size": [len(block)]}),
        "size long",
    )
    sizes = [row.size for row in block_sizes_df.collect()]
    assert sum(sizes) == one_row_repeated.count() and max(sizes) < 60


def test_duplicates_in_different_blocks_cluster_together(one_row_repeated):
    cluster_counts = Counter(
        jaccard_clusters(one_row_repeated)
        .select("doc_id", "component_id", "n_links")
        .collect()
    )
    assert cluster_counts == {
        (1, 1, 300): 300,
        (2, 1, 300): 1,
        (None, None, 0): 300,
    } | {(n, n, 0): 1 for n in range(3, 50)}


def test_passage_deduplication_treats_duplicates_across_blocks_as_one_document(
    one_row_repeated,
):
    rows = remove_repeated_passages(one_row_repeated).collect()
    assert len(rows) == one_row_repeated.count()
    assert [tuple(row) for row in rows if row.removed_words] == [
        (2, "more", 100, [(0, 100, 1)])
    ]
