"""Test Spark expressions against Python's standard library on the same input. All malformed input is synthetic."""

import html
import itertools
import json
import re
import time
from datetime import UTC, date, datetime
from html.entities import html5
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import array, col

from rolemart.functions import documents, literal
from rolemart.functions.dates import iso_date, iso_instant, utc_date
from rolemart.functions.html import (
    decode_entities,
    has_link,
    html_to_text,
    extract_hrefs,
    script_content,
    scripts,
)
from rolemart.functions.postings import salary_band
from rolemart.functions.text import clean_text, hash_key
from rolemart.functions.urls import absolute_url
from rolemart.operators.columns import with_columns
from rolemart.serving.batching import contains_pattern
from tests.support.compare import collect_rows
from tests.support.one_by_one import digest, tidy


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over a ``text`` column, with any intermediate columns passed as keyword arguments."""

    def evaluate_expression(expression, texts, **columns):
        df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(
            1
        )
        return [
            row["value"]
            for row in collect_rows(
                with_columns(df, columns | {"value": expression}).select("value")
            )
        ]

    return evaluate_expression


def generate_all_strings(tokens, max_tokens):
    return [
        "".join(parts)
        for length in range(max_tokens + 1)
        for parts in itertools.product(tokens, repeat=length)
    ]


def test_literal_preserves_special_characters(evaluate):
    text = "it's \\' \\% \\u0041 ${env:HOME} \"\n🙂\\"
    assert evaluate(literal(text), [""]) == [text]


def test_clean_text_and_hash_key_match_reference(evaluate):
    texts = [
        None,
        *generate_all_strings([" ", "\v", "\r\n", "\N{NO-BREAK SPACE}", "Ж"], 4),
    ]
    assert evaluate(clean_text("text"), texts) == list(map(tidy, texts))
    assert evaluate(hash_key("'a'", "text"), texts) == [
        digest("a", text) for text in texts
    ]


def test_parses_iso_dates_and_timestamps(evaluate):
    cases = {
        "2026-05": (date(2026, 5, 1), datetime(2026, 5, 1, tzinfo=UTC)),
        "2026-05-02 01:30": (date(2026, 5, 2), datetime(2026, 5, 2, 1, 30, tzinfo=UTC)),
        "2026-05-02T01:30+03": (
            date(2026, 5, 2),
            datetime(2026, 5, 1, 22, 30, tzinfo=UTC),
        ),
        "2026-05-02T23:00:00.5-0530": (
            date(2026, 5, 2),
            datetime(2026, 5, 3, 4, 30, 0, 500_000, UTC),
        ),
        "1969-12-31T23:59:59.9Z": (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, 59, 59, 900_000, UTC),
        ),
        "20260502T101010Z": (
            date(2026, 5, 2),
            datetime(2026, 5, 2, 10, 10, 10, tzinfo=UTC),
        ),
        "20260502T10+0300": (date(2026, 5, 2), datetime(2026, 5, 2, 7, tzinfo=UTC)),
        "20260502": (date(2026, 5, 2), datetime(2026, 5, 2, tzinfo=UTC)),
        "2026-05-02T10:10:10,1234567": (
            date(2026, 5, 2),
            datetime(2026, 5, 2, 10, 10, 10, 123_456, UTC),
        ),
    } | dict.fromkeys(
        [None, "", "today", "12:00:00", "2026-02-30", "2026-5-2", "2026-05-02 soon"],
        (None, None),
    )
    cases |= dict.fromkeys(
        ["2026-05-02T99:99:99", "2026-05-02T10:00:00+99:00", "2026-0502", "202605"],
        (None, None),
    )
    assert evaluate(iso_date("text"), cases) == [day for day, _ in cases.values()]
    assert evaluate(iso_instant("text"), cases) == [
        timestamp for _, timestamp in cases.values()
    ]
    utc_dates = evaluate(utc_date("instant"), cases, instant=iso_instant("text"))
    assert utc_dates == [
        timestamp and timestamp.date() for _, timestamp in cases.values()
    ]


def test_salary_band_lower_bound_is_inclusive(evaluate):
    cases = {
        "-1": "<50k",
        "49999.9": "<50k",
        "50000": "50k-100k",
        "399999": "300k-400k",
        "4e5": "400k+",
        None: None,
    }
    assert evaluate(salary_band("double(text)"), cases) == list(cases.values())


def test_decodes_html_entities(evaluate):
    numeric_entities = [
        "&#65",
        "&#x1F642;",
        "&#150;",
        "&#0;",
        "&#xD800;",
        "&#99999999999;",
        "&#xFEFF;",
        "&#;",
    ]
    texts = (
        [f"a&{name} b" for name in html5]
        + numeric_entities
        + ["&amp;lt;", "&", "&&zzz;", "R&D"]
    )
    assert evaluate(decode_entities("text"), texts) == list(map(html.unescape, texts))


def test_extract_hrefs_preserves_entity_like_query_params(evaluate):
    page = """<a class=x href="?a=1&copy=2&amp;b='3'"><a class=x href = 'say "hi"'><a class=x href><a class=X href=y>"""
    assert evaluate(extract_hrefs("text", "x"), [page]) == [
        ["?a=1&copy=2&b='3'", 'say "hi"', ""]
    ]


def test_parses_large_pages_without_truncation(evaluate):
    filler = "<li title='a > b'>item &amp; more<!-- <b> -->" * 40_000
    (text,) = evaluate(html_to_text("text"), [f"{filler}<p>the end"])
    assert text == "item & more\n" * 40_000 + "the end"
    content = "1 < 2 " * 200_000
    assert evaluate(
        script_content(scripts("text"), {"id": "x"}),
        [f"{filler}<script id=x>{content}"],
    ) == [content]


@pytest.mark.parametrize(
    ("start", "repeated"), [("", "<a b="), ("<a", ' p="<a q"'), ('<a class="', "x ")]
)
def test_parses_large_unclosed_tags_within_time_limit_without_losing_text(
    evaluate, start, repeated
):
    malformed_html = start + repeated * (1_000_000 // len(repeated))
    page = f"{malformed_html} end <a class=x href=y>link<script id=x>content"
    expressions = (
        html_to_text("text"),
        extract_hrefs("text", "x"),
        has_link("text", "x"),
    )
    start_time = time.monotonic()
    (result,) = evaluate(
        f"struct({', '.join(expressions)}, {script_content(scripts('text'), {'id': 'x'})})",
        [page],
    )
    assert time.monotonic() - start_time < 60
    assert list(result.values()) == [
        f"{malformed_html} end\nlink",
        ["y"],
        True,
        "content",
    ]


def test_resolves_links_to_absolute_urls(evaluate):
    site = "https://board.example"
    links = [
        "/a",
        "a/b",
        "/a/../b/./c",
        "../a/..",
        "?q=/../",
        "#top",
        "//cdn.example/a",
        "http://b.example",
        "/.x/y",
    ]
    assert evaluate(absolute_url(site, "text"), [*links, "", None]) == [
        *(urljoin(site, x) for x in links),
        None,
        None,
    ]


def test_document_status_matches_python_json_parser(evaluate):
    def get_status(text):
        try:
            return "ok" if isinstance(json.loads(text), dict) else "not_object"
        except ValueError:
            return "malformed"

    tokens = ["{", "}", "[", "]", ",", '"a":', '"end"', "null", " ", "\\", '"']
    texts = [
        *generate_all_strings(tokens, 4),
        '{},{"end":true}]}',
        '{}],"items":[{}',
        '{"a":"\t"}',
        '{"a":01}',
        '{"a":[1,]}',
    ]
    columns = {
        "json": documents.marked("text"),
        "reading": documents.parse_json_object("json", {"a": {"b": None}}),
    }
    assert evaluate(
        documents.document_status("json", "reading"), texts, **columns
    ) == list(map(get_status, texts))


def test_as_text_round_trips_marked_strings_and_returns_null_for_other_types(evaluate):
    values = [
        *generate_all_strings(['"', "\\", " ", "7"], 4),
        "\\u0022",
        7,
        True,
        ["a"],
        {"a": "b"},
        None,
    ]
    field_expr = documents.object_fields(documents.marked("text"), "a") + ".a"
    actual = evaluate(
        documents.as_text(field_expr), [json.dumps({"a": value}) for value in values]
    )
    assert actual == [value if isinstance(value, str) else None for value in values]


def test_search_patterns(spark):
    texts = generate_all_strings(["a", "\\", "\n", "🙂"], 4)
    patterns = ["", "%", "_", "a_a", "\\%a", "a%🙂_", "%a%a%", "."]
    matches_col = array(
        *(contains_pattern(col("text"), pattern) for pattern in patterns)
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, matches in df.select("text", matches_col).collect():
        regexes = (
            re.escape(pattern).replace("%", ".*").replace("_", ".")
            for pattern in patterns
        )
        assert matches == [bool(re.search(regex, text, re.DOTALL)) for regex in regexes]


def test_very_long_search_patterns_match(spark):
    df = spark.createDataFrame([("ab" * 5000,), ("ab" * 4999,)], "text string")
    matches_df = df.select(
        *(contains_pattern(col("text"), pattern * 5000) for pattern in ("a%", "_b"))
    )
    assert matches_df.collect() == [(True, True), (False, False)]
