"""Analytics tool definitions: arguments, source table, output columns and sort order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from rolemart.serving.batching import DEFAULT_DAYS, MAX_DAYS, NEWEST_FIRST
from rolemart.sources.tables import (
    COMPANY_DEMAND,
    ITEM_KINDS,
    OVERVIEW_DAILY,
    SALARY_DISTRIBUTION,
    SALARY_GROUP_COLUMNS,
    VACANCIES_ENRICHED,
    ItemKind,
    Table,
)

DEFAULT_ROWS, MAX_ROWS = 10, 20


class Argument(NamedTuple):
    type: type
    meaning: str
    equals: str | None = None


ARGUMENTS = {
    "days": Argument(int, f"How many days to look back, from 1 to {MAX_DAYS}."),
    "limit": Argument(
        int,
        f"How many rows to return, at most {MAX_ROWS}; 0 or less means the default.",
    ),
    "query": Argument(
        str,
        "Text to find, in any case; % stands for any run of characters and _ for any one.",
    ),
    "source": Argument(str, "Only this source.", equals="source"),
    "currency": Argument(
        str, "Only salaries in this currency.", equals="salary_currency"
    ),
    "period": Argument(str, "Only salaries for this period.", equals="salary_period"),
    "remote_only": Argument(
        bool,
        "Only remote postings if true, only on-site ones if false.",
        equals="remote",
    ),
}
_JSON_TYPES = {int: "integer", str: "string", bool: "boolean"}


@dataclass(frozen=True)
class Tool:
    name: str
    purpose: str
    table: Table
    columns: tuple[str, ...]
    order: tuple[str, ...]
    defaults: Mapping[str, object]
    required: tuple[str, ...] = ()

    @property
    def arguments(self) -> tuple[str, ...]:
        return (*self.required, *self.defaults)

    def bind(self, arguments: Mapping[str, object]) -> dict[str, object]:
        """Validate a call's arguments and fill in defaults for any that are omitted or None."""
        if not isinstance(arguments, Mapping) or not all(
            isinstance(name, str) for name in arguments
        ):
            raise ValueError("arguments must be given by name")
        if unknown := sorted(arguments.keys() - self.arguments):
            raise ValueError(f"{self.name} takes no argument {', '.join(unknown)}")
        provided = {
            name: value for name, value in arguments.items() if value is not None
        }
        if missing := sorted(self.required - provided.keys()):
            raise ValueError(f"{self.name} needs the argument {', '.join(missing)}")
        return {
            **self.defaults,
            **{
                name: _validate_argument(name, value)
                for name, value in provided.items()
            },
        }

    def describe(self) -> dict:
        """Return the tool definition for function-calling APIs, including a JSON Schema of its arguments."""
        properties = {
            name: {
                "type": _JSON_TYPES[ARGUMENTS[name].type],
                "description": ARGUMENTS[name].meaning,
            }
            for name in self.arguments
        }
        parameters = {
            "type": "object",
            "properties": properties,
            "required": list(self.required),
        }
        return {
            "name": self.name,
            "description": self.purpose,
            "parameters": parameters,
        }


def _validate_argument(name: str, value: object) -> object:
    """Type-check and return an argument value. LLM assistants often quote integers, so those are coerced to int."""
    expected_type = ARGUMENTS[name].type
    if (
        expected_type is int
        and isinstance(value, str)
        and value.removeprefix("-").isdecimal()
    ):
        return int(value)
    if type(value) is not expected_type:
        raise ValueError(f"{name} must be of type {_JSON_TYPES[expected_type]}")
    if expected_type is str and re.search("[\ud800-\udfff]", value):
        raise ValueError(f"{name} holds half of a surrogate pair")
    return value


_TOP_LIST_DEFAULTS = {"limit": DEFAULT_ROWS, "source": None}
_REMOTE_AND_SALARY_COLUMNS = (
    "remote_count",
    "remote_share",
    "salary_count",
    "salary_avg",
    "salary_median",
)
_SEEN_DATE_COLUMNS = ("first_seen_date", "last_seen_date")


def _build_top_items_tool(kind: ItemKind) -> Tool:
    return Tool(
        f"get_top_{kind.plural}",
        f"The {kind.plural} with the most postings, per source, with their employers, remote share and pay.",
        kind.demand,
        columns=(
            "source",
            kind.label,
            "vacancies_count",
            "demand_share",
            "companies_count",
            *_REMOTE_AND_SALARY_COLUMNS,
            *_SEEN_DATE_COLUMNS,
        ),
        order=("-vacancies_count", "-demand_share", "source", kind.key),
        defaults=_TOP_LIST_DEFAULTS,
    )


# Each sort order ends with the table's key as a tiebreaker, so results are deterministic.
TOOLS = {
    tool.name: tool
    for tool in (
        Tool(
            "get_market_overview",
            "Postings, companies, remote share and pay per day and source, newest first.",
            OVERVIEW_DAILY,
            columns=tuple(OVERVIEW_DAILY.content),
            order=("-vacancy_date", "-vacancies_count", "source"),
            defaults={"days": DEFAULT_DAYS, "source": None},
        ),
        *map(_build_top_items_tool, ITEM_KINDS),
        Tool(
            "get_top_companies",
            "The companies with the most postings, with their pay and the breadth of what they ask for.",
            COMPANY_DEMAND,
            columns=(
                *(
                    "source",
                    "company_name",
                    "company_url",
                    "company_site",
                    "vacancies_count",
                ),
                *_REMOTE_AND_SALARY_COLUMNS,
                *("skills_count", "specializations_count", "locations_count"),
                *_SEEN_DATE_COLUMNS,
            ),
            order=("-vacancies_count", "source", "company_key"),
            defaults=_TOP_LIST_DEFAULTS,
        ),
        Tool(
            "search_vacancies",
            "The newest postings whose title, company, terms, place, skills or description hold a text.",
            VACANCIES_ENRICHED,
            columns=(
                *(
                    "vacancy_uid",
                    "source",
                    "title",
                    "company_name",
                    "url",
                    "vacancy_date",
                    "published_at",
                ),
                *("employment_type_text", "remote", "qualification"),
                *(
                    "salary_from",
                    "salary_to",
                    "salary_midpoint",
                    "salary_currency",
                    "salary_period",
                ),
                *("skills", "specializations", "human_city_names", "short_geo"),
            ),
            order=NEWEST_FIRST,
            required=("query",),
            defaults={"limit": DEFAULT_ROWS, "remote_only": None, "source": None},
        ),
        Tool(
            "get_salary_distribution",
            "The largest groups of salaried postings by pay band and terms, with their pay figures.",
            SALARY_DISTRIBUTION,
            columns=tuple(SALARY_DISTRIBUTION.content),
            order=("-vacancies_count", *SALARY_GROUP_COLUMNS),
            defaults={
                "limit": MAX_ROWS,
                "source": None,
                "currency": None,
                "period": None,
                "remote_only": None,
            },
        ),
    )
}
