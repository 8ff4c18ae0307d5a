"""Test that every query with a SQL definition returns the same result as that definition."""

import importlib
from pathlib import Path

import pytest

import rolemart
from rolemart.audits import queries as audits
from rolemart.insights import queries as insights
from rolemart.plans import queries as plans
from rolemart.serving import queries as serving
from tests.support.compare import assert_rows
from tests.support.result_columns import EXPECTED_COLUMNS
from tests.support.stored import run_sql_definition

SQL_DEFINED_QUERIES = [
    getattr(package, path.stem)
    for path in sorted(Path(rolemart.__file__).parent.glob("*/sql/*.sql"))
    for package in (plans, serving, audits, insights)
    if hasattr(package, path.stem)
]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, folder, query):
    result_df = query(spark, folder)
    expected = run_sql_definition(folder, query.__name__)
    assert result_df.columns == list(expected[0])
    assert_rows(result_df, expected)


@pytest.mark.parametrize("package", EXPECTED_COLUMNS.sections())
def test_every_query_has_schema_check(package):
    module = importlib.import_module(f"rolemart.{package}.queries")
    members = {
        name: obj
        for name, obj in vars(module).items()
        if getattr(obj, "__module__", "") == module.__name__
    }
    assert {name for name in members if not name.startswith("_")} == set(
        EXPECTED_COLUMNS[package]
    )
    assert all(members[name].__wrapped__ for name in EXPECTED_COLUMNS[package])
