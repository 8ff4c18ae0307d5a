"""Execution of the analytics tools that an LLM assistant or other client calls by name."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from rolemart.functions.documents import to_json_text
from rolemart.operators.stacking import union_by_name
from rolemart.serving.batching import (
    all_of,
    contains_pattern,
    optional_equals,
    in_last_days,
    rank_per_request,
    tag_by_conditions,
)
from rolemart.serving.catalog import ARGUMENTS, MAX_ROWS, TOOLS, Tool
from rolemart.sources.tables import TableReader

Arguments = Mapping[str, object]


class ToolCall(NamedTuple):
    tool: str
    arguments: Arguments = {}


class ToolQuery(NamedTuple):
    """The filter condition and row limit of a validated tool call."""

    condition: Column
    limit: int | None


class UnknownToolError(ValueError):
    pass


@dataclass(frozen=True)
class ToolExecutor:
    """Runs tool calls against the Gold tables. Arguments are always passed as literals, never as raw SQL."""

    gold: TableReader
    today: date | None = None

    def rows(self, name: str, *calls: Arguments) -> DataFrame:
        """Run one or more calls to a tool and return the result rows, with 1-based ``call_no`` and ``row_no``."""
        tool = _get_tool(name)
        return self._selected(
            tool, [self._selection(tool, arguments) for arguments in calls or [{}]]
        )

    def answers(self, calls: Sequence[ToolCall]) -> DataFrame:
        """Return one row per call. ``result`` is a JSON array of rows, or an error object if the call is invalid."""
        status_rows, valid_queries = [], defaultdict(dict)
        for call_no, (name, arguments) in enumerate(calls, start=1):
            try:
                query = self._selection(_get_tool(name), arguments)
            except Exception as error:
                status = (
                    "unknown_tool" if isinstance(error, UnknownToolError) else "failed"
                )
                sanitized_name = str(name).encode(errors="replace").decode()
                status_rows.append(
                    (
                        call_no,
                        sanitized_name,
                        status,
                        None,
                        json.dumps({"error": str(error), "tool": sanitized_name}),
                    )
                )
            else:
                status_rows.append((call_no, name, "ok", 0, "[]"))
                valid_queries[name][call_no] = query
        status_df = _create_literal_df(self.gold.spark, status_rows)
        if not valid_queries:
            return status_df
        json_rows_df = union_by_name(
            self._json_rows(name, queries_by_call)
            for name, queries_by_call in valid_queries.items()
        )
        sorted_json = sort_array(collect_list(struct("row_no", "row_json")))["row_json"]
        results_df = json_rows_df.groupBy("call_no").agg(
            count("*").alias("found"),
            concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("array"),
        )
        return status_df.join(results_df, "call_no", "left").selectExpr(
            "call_no",
            "tool",
            "status",
            "coalesce(found, row_count) AS row_count",
            "coalesce(array, result) AS result",
        )

    def call(self, name: str, arguments: Arguments) -> str:
        """Run a single tool call and return its JSON response."""
        return self.answers([ToolCall(name, arguments)]).first()["result"]

    def _selection(self, tool: Tool, arguments: Arguments) -> ToolQuery:
        bound_args = tool.bind(arguments)
        limit = (
            _resolve_row_limit(tool, bound_args["limit"])
            if "limit" in bound_args
            else None
        )
        return ToolQuery(
            all_of(self._filter(*argument) for argument in bound_args.items()), limit
        )

    def _selected(self, tool: Tool, queries: Sequence[ToolQuery]) -> DataFrame:
        matched_df = tag_by_conditions(
            self.gold.read(tool.table),
            "call_no",
            [condition for condition, _ in queries],
        )
        limits = [limit for _, limit in queries if limit]
        return rank_per_request(matched_df, "call_no", tool.order, limits).selectExpr(
            "call_no", "row_no", *tool.columns
        )

    def _filter(self, argument: str, value: object) -> Column:
        if argument == "days":
            return in_last_days(value, self.today)
        if argument == "query":
            return contains_pattern(col("search_text"), value.lower())
        column = ARGUMENTS[argument].equals
        return optional_equals(column, value) if column else lit(True)

    def _json_rows(
        self, name: str, queries_by_call: Mapping[int, ToolQuery]
    ) -> DataFrame:
        call_no = element_at(lit(list(queries_by_call)), col("call_no")).alias(
            "call_no"
        )
        return self._selected(TOOLS[name], list(queries_by_call.values())).select(
            call_no, "row_no", row_json(TOOLS[name])
        )


def row_json(tool: Tool) -> Column:
    """Serialize the tool's output columns to one JSON object per row."""
    return expr(to_json_text(f"struct({', '.join(tool.columns)})")).alias("row_json")


def _get_tool(name: str) -> Tool:
    if not isinstance(name, str) or name not in TOOLS:
        raise UnknownToolError(f"there is no tool named {name}")
    return TOOLS[name]


def _resolve_row_limit(tool: Tool, limit: int) -> int:
    return min(limit, MAX_ROWS) if limit > 0 else tool.defaults["limit"]


def _create_literal_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    schema = "array<struct<call_no: int, tool: string, status: string, row_count: bigint, result: string>>"
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(inline(structs.cast(schema)))
