"""Entry points for running dashboard and tool queries against a folder of Silver tables.

Each function takes the requests or tool calls to run. The default values are examples that exercise filtering,
argument defaults and clamping, with 2026-03-01 as the reference date.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from rolemart.operators.stacking import union_by_name, union_with_label
from rolemart.plans.gold import GoldViews, gold_build, posting_count_sql
from rolemart.serving.catalog import TOOLS, Tool
from rolemart.serving.dashboard import Dashboard, Request
from rolemart.serving.sql_functions import call_sql_function, register_tools
from rolemart.serving.tools import Arguments, ToolCall, ToolExecutor, row_json
from rolemart.sources.folder import Folder
from rolemart.sources.scratch import Snapshot
from rolemart.sources.tables import (
    GOLD_TABLES,
    ITEM_KINDS,
    VACANCIES_ENRICHED,
    TableReader,
)

EXAMPLE_DAY = date(2026, 3, 1)

Requests = Sequence[Request]
Calls = Sequence[Arguments]

EXAMPLES: Mapping[str, Calls] = {
    "get_market_overview": ({}, {"days": 1000, "source": "venko_board"}),
    "get_top_skills": ({}, {"limit": 50, "source": "pelo_gigs"}),
    "get_top_specializations": ({"limit": 20}, {"limit": 0, "source": "tamsi_remote"}),
    "get_top_locations": (
        {"limit": 15, "source": ""},
        {"limit": -3, "source": "venko_board"},
    ),
    "get_top_companies": ({}, {"limit": 25, "source": "venko_board"}),
    "search_vacancies": (
        {"query": "VEXO"},
        {"query": "zyl++", "remote_only": True, "limit": 50},
        {"query": "kelvo\\dock", "remote_only": False, "limit": 0},
        {"query": "tarn_db", "source": "venko_board"},
        {"query": "senior%УЧЁТ", "limit": 5},
    ),
    "get_salary_distribution": (
        {},
        {"currency": "RUR", "period": "MONTH", "remote_only": True, "limit": 5},
        {
            "source": "orla_jobs",
            "currency": "USD",
            "period": "",
            "remote_only": False,
            "limit": 0,
        },
    ),
}
# The column used to label each tool's result rows.
_LABEL_COLUMNS = {
    "get_market_overview": "vacancy_date",
    **{f"get_top_{kind.plural}": kind.label for kind in ITEM_KINDS},
    "get_top_companies": "company_name",
    "search_vacancies": "vacancy_uid",
    "get_salary_distribution": "salary_bucket",
}


def dashboard_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the dashboard's source filter."""
    return Dashboard(_get_gold_views(spark, folder)).sources()


def dashboard_metrics(
    spark: SparkSession,
    folder: str,
    requests: Requests = (
        Request(),
        Request(days=365, source="venko_board"),
        Request(days=7, source="nowhere"),
    ),
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Return headline metrics for the lookback window."""
    return Dashboard(_get_gold_views(spark, folder), requests, today).metrics()


def dashboard_overview(
    spark: SparkSession,
    folder: str,
    requests: Requests = (Request(), Request(days=0, source="orla_jobs")),
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Return daily market metrics for the lookback window, oldest first."""
    return Dashboard(_get_gold_views(spark, folder), requests, today).overview()


def dashboard_chart_series(
    spark: SparkSession, folder: str, days: int = 90, today: date = EXAMPLE_DAY
) -> DataFrame:
    """Return time series of posting count, remote percentage and median salary per source."""
    return (
        Dashboard(_get_gold_views(spark, folder), [Request(days)], today)
        .chart_series()
        .drop("request_no")
    )


def dashboard_top_items(
    spark: SparkSession,
    folder: str,
    requests: Requests = (Request(), Request(source="tamsi_remote", limit=99)),
) -> DataFrame:
    """Return the top skills, specializations and locations."""
    dashboard = Dashboard(_get_gold_views(spark, folder), requests)
    top_items_df = union_with_label(
        "kind", {kind.name: dashboard.top_items(kind) for kind in ITEM_KINDS}
    )
    return top_items_df.selectExpr("request_no", "* EXCEPT (request_no)")


def dashboard_top_companies(
    spark: SparkSession,
    folder: str,
    requests: Requests = (Request(), Request(source="orla_jobs", limit=99)),
) -> DataFrame:
    """Return the top companies, aggregated by name."""
    return Dashboard(_get_gold_views(spark, folder), requests).top_companies()


def dashboard_salary_bands(
    spark: SparkSession,
    folder: str,
    requests: Requests = (Request(), Request(source="venko_board")),
) -> DataFrame:
    """Return the salary histogram."""
    return Dashboard(_get_gold_views(spark, folder), requests).salary_bands()


def dashboard_recent_vacancies(
    spark: SparkSession,
    folder: str,
    requests: Requests = (Request(), Request(days=7, source="kuzo_careers")),
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Return the 20 most recent postings per request."""
    return Dashboard(_get_gold_views(spark, folder), requests, today).recent_vacancies()


def dashboard_bundle(
    spark: SparkSession,
    folder: str,
    requests: Requests = (
        Request(),
        Request(days=9999, source="venko_board", limit=99),
    ),
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Materialize Gold, build all eight panels from it, and count rows and postings per request and panel."""
    panels = Dashboard(_materialize_gold(spark, folder), requests, today).panels()
    posting_counts = {
        name: df.selectExpr("request_no", f"{posting_count_sql(df)} AS n")
        for name, df in panels.items()
    }
    request_panels_df = spark.range(1, len(requests) + 1, 1, 1).select(
        col("id").cast("int").alias("request_no"),
        explode(lit(list(panels))).alias("panel"),
    )
    return (
        union_by_name([request_panels_df, union_with_label("panel", posting_counts)])
        .groupBy("request_no", "panel")
        .agg(
            count("n").alias("row_count"),
            zeroifnull(F.sum("n")).alias("vacancies_total"),
        )
    )


def tool_market_overview(
    spark: SparkSession,
    folder: str,
    calls: Calls = EXAMPLES["get_market_overview"],
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Return daily market metrics for the lookback window, newest first."""
    return ToolExecutor(_get_gold_views(spark, folder), today).rows(
        "get_market_overview", *calls
    )


def tool_top_skills(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["get_top_skills"]
) -> DataFrame:
    """Return the most in-demand skills per source."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows("get_top_skills", *calls)


def tool_top_specializations(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["get_top_specializations"]
) -> DataFrame:
    """Return the most in-demand specializations per source."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows(
        "get_top_specializations", *calls
    )


def tool_top_locations(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["get_top_locations"]
) -> DataFrame:
    """Return the locations with the most postings per source."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows(
        "get_top_locations", *calls
    )


def tool_top_companies(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["get_top_companies"]
) -> DataFrame:
    """Return the companies with the most postings."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows(
        "get_top_companies", *calls
    )


def tool_search_vacancies(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["search_vacancies"]
) -> DataFrame:
    """Return the latest postings that match a search query."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows("search_vacancies", *calls)


def tool_salary_distribution(
    spark: SparkSession, folder: str, calls: Calls = EXAMPLES["get_salary_distribution"]
) -> DataFrame:
    """Return the salary groups with the most postings."""
    return ToolExecutor(_get_gold_views(spark, folder)).rows(
        "get_salary_distribution", *calls
    )


def sql_tool_functions(
    spark: SparkSession,
    folder: str,
    calls: Mapping[str, Calls] = EXAMPLES,
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Materialize Gold, register the tools as SQL table functions, run each call in SQL and union the results."""
    register_tools(_materialize_gold(spark, folder), today)

    def run_tool(tool: Tool, arguments: Arguments) -> DataFrame:
        metrics = (
            name for name in ("vacancies_count", "salary_avg") if name in tool.columns
        )
        label = col(_LABEL_COLUMNS[tool.name]).cast("string").alias("label")
        return call_sql_function(spark, tool.name, arguments).select(
            "row_no", "source", label, *metrics, row_json(tool)
        )

    results = {
        name: union_with_label(
            "call_no",
            {
                call_no: run_tool(TOOLS[name], call)
                for call_no, call in enumerate(tool_calls, start=1)
            },
        )
        for name, tool_calls in calls.items()
    }
    return union_with_label("tool", results)


def tool_rows_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize every enriched posting to JSON in the search tool's output format."""
    return (
        _get_gold_views(spark, folder)
        .read(VACANCIES_ENRICHED)
        .select("vacancy_uid", row_json(TOOLS["search_vacancies"]))
    )


def agent_tool_calls(
    spark: SparkSession,
    folder: str,
    calls: Sequence[ToolCall] = (
        ToolCall("get_market_overview", {"days": 0}),
        ToolCall("get_top_skills", {"limit": 50}),
        ToolCall("get_top_specializations", {"limit": 0, "source": "tamsi_remote"}),
        ToolCall("get_top_locations", {"source": ""}),
        ToolCall("get_top_companies", {"source": "nowhere"}),
        ToolCall("search_vacancies", {"query": "Vexo", "limit": 5}),
        ToolCall("get_salary_distribution", {"limit": -1}),
        ToolCall("get_weather"),
        ToolCall("search_vacancies"),
    ),
    today: date = EXAMPLE_DAY,
) -> DataFrame:
    """Materialize Gold and return a JSON response per call. An invalid call gets an error without failing the batch."""
    return ToolExecutor(_materialize_gold(spark, folder), today).answers(calls)


def _get_gold_views(spark: SparkSession, folder: str) -> TableReader:
    return GoldViews(Folder(spark, folder))


def _materialize_gold(spark: SparkSession, folder: str) -> TableReader:
    with gold_build(Folder(spark, folder)) as gold:
        return Snapshot(gold, GOLD_TABLES)
