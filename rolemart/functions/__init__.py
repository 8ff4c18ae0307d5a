"""Spark SQL expression builders. All expressions run in the JVM, independent of session time zone and ANSI mode.

Each function takes column names or expressions as SQL strings and returns a SQL string for ``selectExpr``, ``where``
or ``F.expr``. Building ``Column`` objects would cost several JVM calls per expression node, which adds up to seconds
for the page parser.
"""

from collections.abc import Mapping


def literal(text: str) -> str:
    """Quote text as a SQL string literal. Escaping the brace prevents Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the label of the first true condition, or null if none matches."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(label)}' for label, condition in conditions.items())} END"
