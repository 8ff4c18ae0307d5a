import re
import textwrap
from itertools import pairwise

import pytest

from rolemart.llm.licence_templates import TEMPLATES, LicenceTemplate
from rolemart.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def best_dice_score(words: list[str], template: list[str]) -> float:
    """Return the best Dice score over all template-length windows starting with a template bigram, without pruning."""
    template_bigrams = set(pairwise(template))
    bigrams = list(pairwise(words))
    windows = (
        set(bigrams[start : start + len(template) - 1])
        for start, bigram in enumerate(bigrams)
        if bigram in template_bigrams
    )
    return max(
        (
            2 * len(window & template_bigrams) / (len(window) + len(template_bigrams))
            for window in windows
        ),
        default=0,
    )


def test_each_template_matches_only_itself_in_wrapped_comment(spark):
    def wrap_in_comment(text: str) -> str:
        lines = textwrap.wrap(text.upper(), 30, break_long_words=False)
        return "\n * ".join([" ".join(generate_words(text, 40)), *lines, "more words"])

    docs = documents(
        spark, enumerate(wrap_in_comment(template.text) for template in TEMPLATES)
    )
    actual = [
        [match[:3] for match in row.licence_matches]
        for row in scan_licences(docs).collect()
    ]
    assert actual == [[(template.licence, 1.0, 40)] for template in TEMPLATES]


def test_scan_handles_edited_licences_multiple_licences_and_edge_cases(spark):
    edited_text = (
        TEMPLATES[0]
        .text.replace("THE AUTHORS", "SOME PEOPLE")
        .replace("sublicense", "sublicence")
    )
    dual_licence_text = f"All rights reserved. {' '.join(generate_words(0, 100_000))} Released under the MIT licence."
    texts = [
        edited_text,
        dual_licence_text,
        dual_licence_text,
        "The rights of the license holder are reserved for all.",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "words", "known", "dice"
    )
    edited_row, dual_licence_row, duplicate_row, *unmatched_rows = scan_licences(
        docs
    ).collect()
    assert (
        edited_row.licence == "MIT"
        and 0.9 < edited_row.dice < 1
        and edited_row.words == "words"
    )
    assert [match.licence for match in dual_licence_row.licence_matches] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]
    assert duplicate_row.licence_matches == dual_licence_row.licence_matches
    assert all(
        (row.licence, row.dice, row.licence_matches) == (None, None, [])
        for row in unmatched_rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    template = generate_words("terms", 30, vocabulary=12)
    texts = [
        generate_words(n, n % 9, vocabulary=12)
        + apply_random_edits(template, n % 11, n)[: 12 + n % 23]
        for n in range(200)
    ]
    rows = scan_licences(
        documents(spark, enumerate(texts)),
        [LicenceTemplate("own", " ".join(template))],
        threshold,
    ).collect()
    expected = [best_dice_score(text, template) for text in texts]
    assert [row.dice for row in rows] == [
        dice if dice >= threshold else None for dice in expected
    ]


def test_scan_runs_in_jvm_without_shuffle(spark, sample_folder, capsys):
    scan_licences(spark.read.parquet(f"{sample_folder}/documents.parquet")).explain()
    assert not re.search(
        "Python|Arrow|Exchange|Join|from_json", capsys.readouterr().out
    )
