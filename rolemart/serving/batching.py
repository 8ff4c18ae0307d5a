"""Helpers for serving a batch of requests with a single table scan.

Every Spark scan and job adds overhead, so requests aren't run sequentially. Each row is tagged with the numbers of
the requests it matches, and the request number is then used as the grouping and ranking key.
"""

import json
import operator
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    element_at,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    split,
    when,
)

from rolemart.operators.ranking import add_row_number, build_sort_keys, top_per_key

DEFAULT_DAYS, MAX_DAYS = 30, 365
NEWEST_FIRST = ("-vacancy_date", "-published_at", "vacancy_uid")
_CHARS_PER_GROUP = 50


def clamp(value: int, max_value: int) -> int:
    return max(1, min(value, max_value))


def in_last_days(days: int, today: date | None) -> Column:
    """Match posting dates on or after ``today`` minus ``days``. The bound is a literal to enable partition pruning."""
    start_date = (today or datetime.now(UTC).date()) - timedelta(clamp(days, MAX_DAYS))
    return col("vacancy_date") >= expr(f"DATE '{start_date}'")


def optional_equals(column: str, value: str | bool | None) -> Column:
    """Build an equality filter that matches all rows when ``value`` is None or an empty string."""
    return lit(True) if value in (None, "") else col(column) == lit(value)


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` contains the wildcard ``pattern``.

    ``%`` matches any sequence of characters, ``_`` matches a single character, and everything else is literal.

    A byte-level search for the longest literal substring runs first and rules out most rows. Each ``%``-delimited
    segment is then matched at its first occurrence and never revisited, so no pattern can cause backtracking.
    Segments are matched in short chunks, so long patterns don't overflow the stack.
    """
    if not set(pattern) & {"%", "_"}:
        return text.contains(pattern)
    segment_regexes = [
        _segment_to_regex(segment) for segment in pattern.split("%") if segment
    ]

    def text_after_match(remainder: Column, regex: Column) -> Column:
        return get(split(remainder, regex, 2), 1)

    remainder = aggregate(
        from_json(lit(json.dumps(segment_regexes)), "array<string>"),
        text,
        text_after_match,
    )
    return text.contains(max(re.split("[%_]", pattern), key=len)) & isnotnull(remainder)


def _segment_to_regex(segment: str) -> str:
    """Convert a pattern segment to a regex of nested atomic groups.

    Java's matcher recurses once per token, but unwinds the stack at the end of an atomic group.
    """
    tokens = ["." if char == "_" else f"\\x{{{ord(char):x}}}" for char in segment]
    while len(tokens) > 1:
        tokens = [
            f"(?>{''.join(chunk)})" for chunk in batched(tokens, _CHARS_PER_GROUP)
        ]
    return f"(?s){tokens[0]}"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def tag_by_conditions(
    df: DataFrame, tag_col: str, conditions: Sequence[Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's 1-based index in ``tag_col``."""
    tags = array(
        *(when(condition, index) for index, condition in enumerate(conditions, start=1))
    )
    matched_df = df.filter(reduce(operator.or_, conditions))
    return matched_df.withColumn(tag_col, explode(tags)).filter(isnotnull(tag_col))


def rank_per_request(
    df: DataFrame, tag_col: str, order_by: Sequence[str], limits: Sequence[int] = ()
) -> DataFrame:
    """Add a per-request ``row_no`` and apply each request's limit. Without limits, ``df`` must be pre-aggregated."""
    if not limits:
        return add_row_number(df, [tag_col], order_by)
    if len(limits) == 1:
        return add_row_number(
            df.orderBy(*build_sort_keys(order_by)).limit(limits[0]), [tag_col], order_by
        )
    request_limit = element_at(lit(list(limits)), col(tag_col))
    return top_per_key(df, [tag_col], order_by, max(limits)).filter(
        col("row_no") <= request_limit
    )
