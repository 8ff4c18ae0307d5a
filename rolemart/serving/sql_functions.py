"""Analytics tools exposed as SQL table functions, for querying Gold from a notebook or BI tool.

SELECT * FROM get_top_skills(`limit` => 5, source => 'orla_jobs')
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rolemart.functions.dates import utc_date
from rolemart.serving.batching import MAX_DAYS
from rolemart.serving.catalog import ARGUMENTS, MAX_ROWS, TOOLS, Tool
from rolemart.sources.tables import TableReader

_SQL_TYPES = {int: "INT", str: "STRING", bool: "BOOLEAN"}


def register_tools(gold: TableReader, today: date | None = None) -> None:
    """Register a SQL function for each tool and a ``gold_<table>`` temp view of each Gold table's current state."""
    for tool in TOOLS.values():
        gold.read(tool.table).createOrReplaceTempView(f"gold_{tool.table.name}")
        gold.spark.sql(
            _create_function_sql(
                tool, f"DATE '{today}'" if today else utc_date("current_timestamp()")
            )
        )


def call_sql_function(
    spark: SparkSession, name: str, arguments: Mapping[str, object]
) -> DataFrame:
    """Call a registered table function. Argument values are bound as parameters, never interpolated into SQL."""
    TOOLS[name].bind(arguments)
    named_args = ", ".join(
        f"`{argument}` => :{argument}_value" for argument in arguments
    )
    return spark.sql(
        f"SELECT * FROM {name}({named_args})",
        {f"{key}_value": value for key, value in arguments.items()},
    )


def _create_function_sql(tool: Tool, today_sql: str) -> str:
    parameters = (
        f"`{name}` {_SQL_TYPES[ARGUMENTS[name].type]}{'' if name in tool.required else ' DEFAULT NULL'}"
        for name in tool.arguments
    )
    order_by = (
        f"{name.lstrip('-')} {'DESC' if name.startswith('-') else 'ASC'} NULLS LAST"
        for name in tool.order
    )
    conditions = {
        name: _argument_filter_sql(tool, name, today_sql) for name in tool.arguments
    }
    limit_condition = conditions.pop("limit", "true")
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {tool.name}({", ".join(parameters)}) RETURNS TABLE RETURN
        SELECT * FROM (
            SELECT row_number() OVER (ORDER BY {", ".join(order_by)}) AS row_no, {", ".join(tool.columns)}
            FROM gold_{tool.table.name}
            WHERE {" AND ".join(conditions.values())}
        )
        WHERE {limit_condition}
    """


def _argument_filter_sql(tool: Tool, argument: str, today_sql: str) -> str:
    value = f"{tool.name}.`{argument}`"
    default = tool.defaults.get(argument)
    match argument:
        case "limit":
            return f"row_no <= {MAX_ROWS} AND row_no <= IF({value} > 0, {value}, {default})"
        case "days":
            return f"vacancy_date >= date_sub({today_sql}, greatest(1, least(coalesce({value}, {default}), {MAX_DAYS})))"
        case "query":
            return (
                rf"search_text LIKE '%' || replace(lower({value}), '\\', '\\\\') || '%'"
            )
        case _:
            return f"(nullif(string({value}), '') IS NULL OR {ARGUMENTS[argument].equals} = {value})"
