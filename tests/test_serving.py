"""Tests for calling tools by name and from SQL. Panel and tool results are validated against their SQL definitions."""

import json
from datetime import date, datetime

import pytest

from rolemart.plans.gold import GoldViews
from rolemart.serving import queries as serving
from rolemart.serving.catalog import TOOLS
from rolemart.serving.dashboard import Dashboard, Request
from rolemart.serving.sql_functions import call_sql_function, register_tools
from rolemart.serving.tools import ToolCall, ToolExecutor
from rolemart.sources.folder import Folder
from rolemart.sources.scratch import Snapshot
from rolemart.sources.tables import GOLD_TABLES
from tests.support.compare import assert_rows, is_close, collect_rows
from tests.support.one_by_one import group_rows
from tests.support.stored import run_sql_definition

# Synthetic SQL injection attempt used as test input.
SQL_INJECTION_PAYLOAD = "' OR '1' = '1' ${env:HOME} \\"


@pytest.fixture(scope="module")
def gold(spark, odd_folder):
    return Snapshot(GoldViews(Folder(spark, odd_folder)), GOLD_TABLES)


@pytest.fixture(scope="module")
def toolbox(gold):
    register_tools(gold, serving.EXAMPLE_DAY)
    return ToolExecutor(gold, serving.EXAMPLE_DAY)


def parse_dates(row):
    column_types = {name: date for name in row if name.endswith("_date")} | {
        "published_at": datetime
    }
    return row | {
        name: column_type.fromisoformat(row[name])
        for name, column_type in column_types.items()
        if row.get(name)
    }


def test_rows_round_trip_through_json(spark, folder):
    enriched = {
        row["vacancy_uid"]: row
        for row in run_sql_definition(folder, "gold_vacancies_enriched")
    }
    exported = dict(serving.tool_rows_as_json(spark, folder).collect())
    assert exported.keys() == enriched.keys()
    for uid, row_json in exported.items():
        expected = [
            (name, enriched[uid][name]) for name in TOOLS["search_vacancies"].columns
        ]
        assert list(parse_dates(json.loads(row_json)).items()) == expected
    assert not "".join(exported.values()).isascii()


def test_batched_tool_calls_return_json_responses(spark, odd_folder, toolbox):
    responses = sorted(serving.agent_tool_calls(spark, odd_folder).collect())
    assert [row.status for row in responses] == ["ok"] * 7 + ["unknown_tool", "failed"]
    assert [row.row_count for row in responses[1:]] == [
        20,
        10,
        10,
        0,
        5,
        20,
        None,
        None,
    ]
    assert all(json.loads(row.result)["error"] for row in responses[7:])
    normalized_arguments = [
        *(
            {"days": 1},
            {"limit": 20},
            {"source": "tamsi_remote"},
            {},
            {"source": "nowhere"},
        ),
        *({"query": "vexo", "limit": 5}, {}),
    ]
    for response, arguments in zip(responses[:7], normalized_arguments, strict=True):
        response_rows = (
            parse_dates(row) | {"row_no": index + 1}
            for index, row in enumerate(json.loads(response.result))
        )
        assert_rows(
            toolbox.rows(response.tool, arguments).drop("call_no"), response_rows
        )


def test_invalid_arguments_fail_only_the_affected_call(toolbox):
    argument_sets = [
        {"limit": "many"},
        {"limit": True},
        {"colour": "red"},
        ["limit"],
        {"limit": None},
        {"limit": "3"},
    ]
    responses = sorted(
        toolbox.answers(
            [ToolCall("get_top_skills", arguments) for arguments in argument_sets]
        ).collect()
    )
    assert [(row.status, row.row_count) for row in responses] == [
        ("failed", None)
    ] * 4 + [("ok", 10), ("ok", 3)]


def test_pathological_inputs_do_not_affect_other_calls(toolbox):
    calls = [
        *(
            ToolCall("search_vacancies", {"query": query * 2500})
            for query in ("a_", "a%")
        ),
        *(
            ToolCall("get_top_skills", arguments)
            for arguments in ({"source": "\ud800"}, {1: 2}, {"\ud800": 1})
        ),
        *(ToolCall(name) for name in ("\ud800", None, ["get_top_skills"])),
        ToolCall("search_vacancies", {"query": "%" * 5000 + "v_xo", "limit": 2}),
    ]
    actual = [
        (row.status, row.row_count) for row in sorted(toolbox.answers(calls).collect())
    ]
    assert actual == [("ok", 0)] * 2 + [("failed", None)] * 3 + [
        ("unknown_tool", None)
    ] * 3 + [("ok", 2)]


def test_arguments_are_safe_from_sql_injection(gold, toolbox):
    assert toolbox.call("get_top_skills", {"source": SQL_INJECTION_PAYLOAD}) == "[]"
    assert (
        toolbox.call("search_vacancies", {"query": f"%{SQL_INJECTION_PAYLOAD}"}) == "[]"
    )
    assert (
        SQL_INJECTION_PAYLOAD
        in json.loads(toolbox.call(SQL_INJECTION_PAYLOAD, {}))["error"]
    )
    assert (
        Dashboard(gold, [Request(source=SQL_INJECTION_PAYLOAD)])
        .metrics()
        .first()
        .vacancies_count
        == 0
    )


@pytest.mark.parametrize(
    ("name", "arguments"),
    [
        ("get_market_overview", {"days": 0, "source": ""}),
        ("get_top_skills", {"limit": 50}),
        ("get_top_specializations", {}),
        ("get_top_locations", {"limit": -1, "source": "venko_board"}),
        ("get_top_companies", {"limit": 3}),
        ("search_vacancies", {"query": "KELVO\\do_k%", "remote_only": False}),
        (
            "get_salary_distribution",
            {"currency": "RUR", "period": "MONTH", "remote_only": True},
        ),
    ],
)
def test_sql_functions_match_tool_results(spark, toolbox, name, arguments):
    expected = collect_rows(toolbox.rows(name, arguments))
    assert expected
    assert_rows(call_sql_function(spark, name, arguments), expected)


def test_sql_functions_match_definitions_for_all_example_calls(spark, odd_folder):
    rows_by_tool = group_rows(
        collect_rows(serving.sql_tool_functions(spark, odd_folder)), "tool"
    )
    for name in TOOLS:
        expected = group_rows(
            run_sql_definition(odd_folder, f"tool_{name.removeprefix('get_')}"),
            "call_no",
            "row_no",
        )
        assert len(rows_by_tool[name,]) == len(expected)
        for row in rows_by_tool[name,]:
            (expected_row,), actual_row = expected[
                row["call_no"], row["row_no"]
            ], json.loads(row["row_json"])
            assert (
                tuple(actual_row) == TOOLS[name].columns
                and row["label"] in actual_row.values()
            )
            assert all(
                is_close(value, expected_row[column])
                for column, value in parse_dates(actual_row).items()
            )
            assert all(
                row[column] == actual_row.get(column)
                for column in ("source", "vacancies_count", "salary_avg")
            )


def test_dashboard_loads_rows_in_display_order(gold):
    panels = Dashboard(gold, [Request(limit=3)], serving.EXAMPLE_DAY).load()
    assert [
        len(panels[name]) for name in ("metrics", "skills", "companies", "vacancies")
    ] == [1, 3, 3, 20]
    for name in panels.keys() - {"metrics"}:
        assert [row["row_no"] for row in panels[name]] == list(
            range(1, len(panels[name]) + 1)
        )
