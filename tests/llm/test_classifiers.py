import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from rolemart.llm import language, quality, queries
from rolemart.llm.crf import forward_backward
from rolemart.llm.rules import fit_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

# Syllables for two synthetic languages, which also share the word "o".
SYLLABLES = {"ka": ["ka", "tu", "ri", "mok"], "же": ["же", "ло", "ны", "вэ"]}


def generate_text(lang: str, seed: object, length: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    )
    return " ".join("o" if i % 5 == 2 else word for i, word in enumerate(words))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 4, 9, 11])
    scores = 3 * rng.standard_normal((3, 11))
    transitions = rng.standard_normal((3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[p, range(start, end)].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, range(start, end)] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_code_switched_text_is_labelled_word_by_word(spark):
    training_rows = [
        (generate_text(lang, seed, 40), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    dirty_rows = [(None, "ka"), ("123", "xx"), ("kaka", None), training_rows[0]]
    model = language.fit_language_model(
        spark.createDataFrame(training_rows + dirty_rows, "text string, lang string")
    )
    mixed_text = f"{generate_text('ka', 'a', 10)} 42 {generate_text('же', 'b', 30).upper()}, {generate_text('ka', 'c', 10)}"
    long_text = (
        generate_text("ka", "d", 10_000) + " " + generate_text("же", "e", 90_000)
    )
    texts = [mixed_text, long_text, None, "", "12 ?! 😀", "x" * 100_000]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "result"
    )
    mixed_row, long_row, *non_alpha_rows, unknown_row = language.identify_languages(
        docs, model
    ).collect()

    assert mixed_row.lang_spans == [(0, 10, "ka"), (10, 40, "же"), (40, 50, "ka")]
    assert (mixed_row.lang_pred, mixed_row.score, mixed_row.result) == (
        "же",
        pytest.approx(0.6, abs=0.02),
        "result",
    )
    assert (long_row.lang_pred, long_row.score) == ("же", pytest.approx(0.9, abs=0.01))
    assert [(row.lang_pred, row.score, row.lang_spans) for row in non_alpha_rows] == [
        ("und", 0, [])
    ] * 3
    assert unknown_row.lang_pred in SYLLABLES and 0.5 <= unknown_row.score <= 1


def test_model_without_training_data_predicts_undetermined(spark):
    model = language.fit_language_model(
        spark.createDataFrame([("words", None)], "text string, lang string")
    )
    predictions_df = language.identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("und", 0)
    }


def test_language_accuracy_on_held_out_set(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "documents")
    rows = (
        queries.document_languages(spark, sample_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.96


def test_computes_quality_features(spark):
    features_df = quality.with_quality_features(
        documents(spark, [(1, "Go go go go #1!\nstop."), (2, None)])
    )
    text_features, null_features = features_df.select(*quality.FEATURE_NAMES).collect()
    assert text_features == pytest.approx(
        (6, 16 / 6, 3, 5 / 6, 0, 1 / 6, 3 / 6, 4 / 6, 3 / 6, 1 / 6, *[1 / 16] * 5)
    )
    assert not any(null_features)


def test_sparse_rule_model_learns_noisy_conjunction_and_scores_in_spark(spark):
    rng = np.random.default_rng(0)
    feature_names = list("abcdef")
    x_train, x_test = rng.random((2, 3000, 6))

    def compute_labels(features: np.ndarray) -> np.ndarray:
        return (features[:, 0] > 0.3) & (features[:, 1] <= 0.6)

    model = fit_rules(
        feature_names,
        x_train,
        (compute_labels(x_train) ^ (rng.random(3000) < 0.03)).astype(int),
    )
    scores = (
        spark.createDataFrame(x_test.tolist(), feature_names)
        .select(model.probability())
        .collect()
    )
    assert len(model.weights) < 60
    assert np.mean((np.ravel(scores) >= 0.7) == compute_labels(x_test)) > 0.97


def test_quality_handles_invalid_labels_and_edge_case_texts(spark):
    high_quality = [generate_words(n, 30 + n) for n in range(40)]
    low_quality = [[f"w{n}"] * (30 + n) for n in range(40)]
    docs = documents(
        spark,
        [
            *enumerate(high_quality + low_quality + EDGE_CASE_TEXTS),
            (0, high_quality[0]),
            (None, generate_words("long", 200_000)),
        ],
    )
    labels = [
        *((n, int(n < 40)) for n in range(0, 80, 2)),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), sample_size=30
    )
    conflicting_df = with_conflicting_columns(docs, "score", "words")
    scores = {
        row.doc_id: row.score
        for row in quality.score_quality(conflicting_df, model).collect()
    }
    assert all(0 < score < 1 for score in scores.values()) and scores[80] == scores[81]
    assert [scores[n] >= 0.7 for n in range(80)] == [True] * 40 + [False] * 40
    filtered_df = quality.drop_low_quality(
        conflicting_df.filter("doc_id < 80"), model, 0.7
    )
    assert filtered_df.dtypes == conflicting_df.dtypes and filtered_df.count() == 41


@pytest.mark.parametrize(
    ("labels", "accepted"), [([], True), ([(0, 1), (1, 1)], True), ([(0, 0)], False)]
)
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, labels, accepted):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    (score,) = {row.score for row in quality.score_quality(docs, model).collect()}
    assert (score >= 0.7) == accepted


def test_quality_recall_per_class_on_held_out_set(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    rows = (
        queries.quality_scores(spark, sample_folder).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )
