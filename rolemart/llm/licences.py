"""Finding licence texts and notices by the Dice coefficient of word bigrams, in built-in expressions alone.

A text is normalised to lower-case words. A template is compared with every stretch of the text that is as long as
the template and begins with one of its bigrams, so it is found wherever it stands and however its lines are wrapped.
A coefficient of ``t`` with ``n`` bigrams takes ``t * n / (2 - t)`` of them at least, and that size bound rules out
nearly all templates before any stretch is looked at. All work stays within the row: there is no join or shuffle.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit

from rolemart.llm.frames import restore_columns, stash_columns
from rolemart.llm.licence_templates import TEMPLATES, LicenceTemplate
from rolemart.operators.columns import with_column_evaluated_once

_TEMPLATES_SCHEMA = (
    "array<struct<licence string, bigrams array<string>, length int, least_shared int>>"
)
_WORDS_SQL = r"array_remove(split(replace(lower(coalesce(text, '')), 'licenc', 'licens'), r'[^\p{L}\p{N}]+'), '')"
_BIGRAMS_SQL = (
    "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
)
_CANDIDATES_SQL = """
    filter(templates, t -> size(known) >= t.least_shared AND size(array_intersect(t.bigrams, known)) >= t.least_shared)
"""
# Structs compare field by field: the higher coefficient is better, then the longer template, then the earlier place.
_BEST_SPANS_SQL = """
    transform(candidates, t -> array_max(transform(bigrams, (bigram, i) -> if(
        array_contains(t.bigrams, bigram),
        named_struct(
            'dice', 2 * size(array_intersect(slice(bigrams, i + 1, t.length), t.bigrams))
                / (size(array_distinct(slice(bigrams, i + 1, t.length))) + size(t.bigrams)),
            'length', t.length,
            'earliness', -i,
            'licence', t.licence,
            'start_word', i,
            'end_word', least(i + t.length, size(bigrams)) + 1
        ),
        NULL
    ))))
"""
_NON_OVERLAPPING_MATCHES_SQL = """
    transform(
        filter(found, a -> NOT exists(found, b -> b > a AND b.start_word < a.end_word AND a.start_word < b.end_word)),
        a -> named_struct('licence', a.licence, 'dice', a.dice, 'start_word', a.start_word, 'end_word', a.end_word)
    )
"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``licence_matches``, best first, and the ``licence`` and ``dice`` of the best, which are null without one.

    A match is a template's best stretch, from ``start_word`` up to ``end_word`` of the normalised words, if its
    ``dice`` reaches the threshold and no better match overlaps it. Ties go to the longer template, then to the earlier
    stretch, then to the licence that sorts last. A null text, or one of under two words, has no matches. Every row is
    scanned whole and on its own, repeated or not, and other columns pass through unless a result has their name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled = [
        _compile_template(template, Fraction(str(threshold))) for template in templates
    ]
    vocabulary = ", ".join(
        f"'{bigram}'"
        for bigram in sorted({b for entry in compiled for b in entry["bigrams"]})
    )
    known = (
        f"array_distinct(filter(bigrams, bigram -> bigram IN ({vocabulary or 'NULL'})))"
    )
    found = f"sort_array(filter({_BEST_SPANS_SQL}, stretch -> stretch.dice >= {float(threshold)}D), false)"
    work = stash_columns(docs, text=col("text"))
    for name, expression in {
        "words": _WORDS_SQL,
        "bigrams": _BIGRAMS_SQL,
        "known": known,
    }.items():
        work = with_column_evaluated_once(work, name, expression)
    # Added only now, so that it folds into its one use as a constant and isn't copied into every row.
    work = work.withColumn(
        "templates", from_json(lit(json.dumps(compiled)), _TEMPLATES_SCHEMA)
    )
    for name, expression in {
        "candidates": _CANDIDATES_SQL,
        "found": found,
        "licence_matches": _NON_OVERLAPPING_MATCHES_SQL,
    }.items():
        work = with_column_evaluated_once(work, name, expression)
    best = get("licence_matches", 0)
    work = work.withColumns({"licence": best["licence"], "dice": best["dice"]})
    return restore_columns(work, docs, "licence", "dice", "licence_matches")


def _compile_template(template: LicenceTemplate, threshold: Fraction) -> dict:
    words = re.findall(r"[^\W_]+", template.text.lower().replace("licenc", "licens"))
    if len(words) < 2:
        raise ValueError(f"a template of {template.licence} has fewer than two words")
    bigrams = sorted({" ".join(pair) for pair in pairwise(words)})
    least_shared = math.ceil(threshold * len(bigrams) / (2 - threshold))
    return {
        "licence": template.licence,
        "bigrams": bigrams,
        "length": len(words) - 1,
        "least_shared": least_shared,
    }
