import random
from collections import Counter

import pytest

from rolemart.llm import queries
from rolemart.llm.chaining import MaxFenwickTree, find_aligned_passages, chain_anchors
from rolemart.llm.passages import PassageMatchConfig, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    words_of,
)

PASSAGE = generate_words("passage", 50)
LONG = generate_words("long passage", 300)
SPLIT = generate_words("split", 54)
CASES = {
    "first": generate_words(1, 30) + PASSAGE + generate_words(2, 30) + LONG,
    "exact": generate_words(3, 20) + PASSAGE + generate_words(4, 20),
    "one word short": generate_words(5, 20) + PASSAGE[:-1] + generate_words(6, 20),
    "twice": PASSAGE + generate_words(7, 30) + PASSAGE,
    "recased": "Intro\n" + "\t ".join(PASSAGE).upper() + "\nOutro é",
    "fuzzy": generate_words(8, 40)
    + LONG[:20]
    + apply_random_edits(LONG[20:-20], 12, 0)
    + LONG[-20:]
    + generate_words(9, 40),
    "new middle": LONG[:150] + generate_words(10, 25) + LONG[150:],
    "repeats itself": generate_words(11, 80) * 3,
    "front fragment": generate_words(12, 20) + SPLIT[:45],
    "back fragment": SPLIT[9:] + generate_words(13, 20),
    "whole after fragments": generate_words(14, 20) + SPLIT + generate_words(15, 20),
    "whole again": generate_words(16, 20) + SPLIT + generate_words(17, 20),
    "stutter": ["la"] * 70 + generate_words(18, 10),
    "stutter again": generate_words(19, 10) + ["la"] * 200,
    "refrain": generate_words(21, 10) + ["tra", "la", "li"] * 20,
    "refrain again": ["la", "li", "tra"] * 300 + generate_words(22, 10),
    "huge": generate_words("huge", 100_000),
    "huge again": generate_words(20, 5) + generate_words("huge", 100_000),
    **{f"crowd {i}": generate_words(("own", i), 15) + PASSAGE for i in range(60)},
    **{f"odd {i}": text for i, text in enumerate(EDGE_CASE_TEXTS * 2)},
}
CASE_IDS = {name: doc_id for doc_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def cut(spark) -> list:
    rows = [
        *enumerate(CASES.values()),
        (CASE_IDS["exact"], CASES["exact"]),
        (0, CASES["first"]),
        (None, LONG),
    ]
    return remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "cut", "passages", "text_hash")
    ).collect()


def get_case_result(rows: list, name: str):
    return next(row for row in rows if row.doc_id == CASE_IDS[name])


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("exact", generate_words(3, 20) + generate_words(4, 20)),
        ("twice", generate_words(7, 30)),
        ("fuzzy", generate_words(8, 40) + generate_words(9, 40)),
        ("new middle", generate_words(10, 25)),
        ("whole again", generate_words(16, 20) + generate_words(17, 20)),
        ("stutter again", generate_words(19, 10)),
        ("refrain again", generate_words(22, 10)),
        ("huge again", generate_words(20, 5)),
        *((f"crowd {i}", generate_words(("own", i), 15)) for i in (0, 59)),
    ],
)
def test_removes_only_repeated_passages(cut, name, left):
    row = get_case_result(cut, name)
    assert (row.text, row.removed_words) == (
        " ".join(left),
        len(CASES[name]) - len(left),
    )


def test_first_occurrences_and_clean_documents_are_unchanged(cut):
    edge_cases = [name for name in CASES if name.startswith("odd")]
    for name in (
        "first",
        "one word short",
        "repeats itself",
        "whole after fragments",
        "stutter",
        "huge",
        *edge_cases,
    ):
        text = " ".join(CASES[name]) if isinstance(CASES[name], list) else CASES[name]
        row = get_case_result(cut, name)
        assert (row.text, row.removed_words, row.passages) == (text, 0, [])


def test_records_span_source_and_preserves_formatting(cut):
    row = get_case_result(cut, "recased")
    assert (row.text, row.passages) == ("Intro\nOutro é", [(1, 51, CASE_IDS["first"])])


def test_preserves_all_rows_and_input_columns(cut):
    assert len(cut) == len(CASES) + 3
    assert [row.removed_words for row in cut if row.doc_id == CASE_IDS["exact"]] == [
        50,
        50,
    ]
    assert [row.removed_words for row in cut if row.doc_id in (0, None)] == [0, 0, 0]
    assert {(row.cut, row.text_hash, row["a.b"]) for row in cut} == {
        ("cut", "text_hash", "a.b")
    }


def test_deduplicated_sample_has_no_shared_fifty_word_passages(
    spark, sample_folder, many_tasks
):
    original_words = {
        row.doc_id: words_of(row.text)
        for row in queries.read_table(spark, sample_folder, "documents").collect()
    }
    doc_frequency, first_doc_by_trigram = Counter(), {}
    for doc_id, words in sorted(original_words.items(), reverse=True):
        first_doc_by_trigram |= dict.fromkeys(
            zip(words, words[1:], words[2:], strict=False), doc_id
        )
    for row in queries.passage_dedup(spark, sample_folder).collect():
        words = list(original_words[row.doc_id])
        for start, end, source_id in row.passages:
            seen_earlier = [
                first_doc_by_trigram[tuple(words[i : i + 3])] < row.doc_id
                for i in range(start, end - 2)
            ]
            assert (
                source_id < row.doc_id
                and end - start >= 50
                and sum(seen_earlier) > len(seen_earlier) / 2
            )
            words[start:end] = [None] * (end - start)
        assert words_of(row.text) == [word for word in words if word]
        windows = (words[start : start + 50] for start in range(len(words) - 49))
        doc_frequency.update(
            {hash(tuple(window)) for window in windows if None not in window}
        )
    assert max(doc_frequency.values()) == 1


def test_fenwick_tree_returns_prefix_maxima():
    rng = random.Random(0)
    tree = MaxFenwickTree(37)
    entries = []
    for entry_id in range(200):
        entries.append((rng.randrange(37), rng.random(), entry_id))
        tree.offer(*entries[-1])
        limit = rng.randrange(38)
        prefix = [
            (score, candidate_id)
            for position, score, candidate_id in entries
            if position < limit
        ]
        assert tree.best_before(limit) == max(prefix, default=(-float("inf"), -1))


def test_chaining_skips_out_of_order_anchors_and_splits_at_large_gaps():
    collinear = [(0, 100), (10, 110), (25, 126), (40, 140), (50, 150)]
    distant = [(900, 1001), (910, 1011)]
    assert chain_anchors(sorted([*collinear, (18, 5), (33, 700), *distant]), 7) == [
        collinear,
        distant,
    ]


def test_alignment_rejects_chain_with_low_similarity_between_seeds():
    words = list(range(100))
    source = [word if word % 20 < 7 else -1 for word in words]
    chain = [(start, start) for start in range(0, 100, 20)]
    assert list(find_aligned_passages(words, source, chain, 50, 0.8)) == []
    assert list(find_aligned_passages(words, words, chain, 50, 0.8)) == [(0, 100)]


def test_config_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError):
        PassageMatchConfig(min_words=10)
