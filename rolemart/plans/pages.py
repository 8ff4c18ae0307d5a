"""Parse each posting page into a typed posting or a failure reason.

A page embeds two JSON documents: the board's own ``state`` and a schema.org ``JobPosting`` in JSON-LD, ``ld``.
Each field is extracted from these and then converted to its target type; a value that is present but can't be
converted fails the page. Parsing is row-wise and runs in a single pass with no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rolemart.functions import documents as doc
from rolemart.functions import first_matching_label, literal
from rolemart.functions.html import html_to_text, script_content, scripts
from rolemart.functions.urls import absolute_url, last_segment
from rolemart.operators.columns import with_columns, with_column_evaluated_once
from rolemart.plans.board import DEFAULT_BOARD, FETCH_SUCCEEDED, Board

# Attributes that identify the script element containing each document.
_JSON_BLOCK_ATTRIBUTES = {
    "ld": {"type": "application/ld+json"},
    "state": {"type": "application/json", "data-ssr-state": "true"},
}

# Scalar fields as (parser, *source paths). A blank value falls back to the next path.
_FIELDS = {
    "id": (doc.as_identifier, "state.vacancy.id", "ld.identifier.value", "NULL"),
    "title": (doc.as_text, "state.vacancy.title", "ld.title", "NULL"),
    "company_id": (doc.as_integer, "state.vacancy.company.id"),
    "company_name": (doc.as_text, "state.company.name", "ld.hiringOrganization.name"),
    "company_url": (doc.as_text, "state.company.href", "NULL"),
    "company_site": (
        doc.as_text,
        "state.company.url.href",
        "ld.hiringOrganization.sameAs",
    ),
    "description_html": (doc.as_text, "state.vacancy.description", "ld.description"),
    "date_posted": (doc.as_date, "ld.datePosted"),
    "valid_through": (doc.as_date, "ld.validThrough"),
    "employment_type_schema": (doc.as_text, "ld.employmentType"),
    "job_location_type": (doc.as_text, "ld.jobLocationType"),
    "published_at": (doc.as_instant, "state.vacancy.publishedDate.date"),
    "published_title": (doc.as_text, "state.vacancy.publishedDate.title"),
    "employment": (doc.as_text, "state.vacancy.employment"),
    "employment_type_text": (doc.as_text, "state.vacancy.employmentType"),
    "remote": (doc.as_boolean, "state.vacancy.remoteWork"),
    "human_city_names": (doc.as_text, "state.vacancy.humanCityNames"),
    "short_geo": (doc.as_text, "state.vacancy.shortGeo"),
    "qualification": (doc.as_text, "state.vacancy.qualification"),
    "salary_qualification": (doc.as_text, "state.vacancy.salaryQualification.title"),
    "banner_description": (doc.as_text, "state.vacancy.bannerDescription"),
}
# Arrays of objects to extract titles from.
_TITLE_LIST_PATHS = {
    "skills": "state.vacancy.skills",
    "specializations": "state.vacancy.divisions",
}
# Fields that must be JSON objects when present.
_OBJECT_PATHS = ("state.vacancy", "state.company", "ld.hiringOrganization")
# Salary object paths in priority order, followed by the parser for each salary field.
_SALARY_PATHS = ("state.vacancy.salary", "ld.baseSalary")
_SALARY_FIELDS = {
    "salary_from": doc.as_amount,
    "salary_to": doc.as_amount,
    "currency": doc.as_text,
    "formatted": doc.as_text,
    "period": doc.as_text,
}
# Salaries in the board's state document are monthly.
_STATE_SALARY_PERIOD = "MONTH"
_JOB_LOCATION_PATH = "ld.jobLocation"
_ADDRESS_PARTS = ("addressLocality", "addressRegion", "addressCountry")
_PAGE_COLUMNS = ("page_id", "crawl_id", "fetched_at", "url")


def extract_json_blocks(pages: DataFrame) -> DataFrame:
    """Add each JSON document's raw text, parse status and parsed fields: ``ld_text``, ``ld_status``, ``ld``, etc."""
    shapes = _build_document_shapes()
    columns = {"scripts": scripts("html")}
    for block, attributes in _JSON_BLOCK_ATTRIBUTES.items():
        columns |= {
            f"{block}_text": script_content("scripts", attributes),
            f"{block}_json": doc.marked(f"{block}_text"),
            f"{block}_read": doc.parse_json_object(f"{block}_json", shapes[block]),
            f"{block}_status": doc.document_status(f"{block}_json", f"{block}_read"),
            block: f"get({block}_read.items, 0)",
        }
    return with_columns(pages, columns)


def parse_pages(pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Parse each page into one row of posting fields, setting ``reason`` and ``error`` on failure."""
    parsers = {name: parser for name, (parser, *_) in _FIELDS.items()} | _SALARY_FIELDS
    raw_values = _extract_raw_values(
        extract_json_blocks(with_columns(pages, {"fetched": FETCH_SUCCEEDED}))
    )
    typed = with_columns(
        raw_values,
        {name: parser(f"stated_{name}") for name, parser in parsers.items()}
        | {name: _non_empty_texts_sql(f"stated_{name}") for name in _TITLE_LIST_PATHS},
    )
    base_columns = (*_PAGE_COLUMNS, "error", "origin", *parsers, *_TITLE_LIST_PATHS)
    columns = {name: name for name in base_columns} | {
        "reason": "substring_index(error, ':', 1)",
        "source": literal(board.source),
        "id": f"coalesce(id, {last_segment('url')})",
        "title": "coalesce(title, '')",
        "company_url": absolute_url(board.base_url, "company_url"),
        "description_text": html_to_text("description_html"),
        "locations": _location_names_sql("stated_locations"),
        "period": f"IF(origin = 'state', '{_STATE_SALARY_PERIOD}', period)",
    }
    validated = with_column_evaluated_once(
        typed, "error", f"coalesce(document_error, {_value_error_sql(parsers)})"
    )
    return validated.selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def _build_document_shapes() -> dict[str, doc.Shape]:
    """Build each document's parsing schema from the paths of the extracted fields."""
    value_paths = [
        *(path for _, *paths in _FIELDS.values() for path in paths),
        *_SALARY_PATHS,
        _JOB_LOCATION_PATH,
    ]
    shapes = {}
    for path, shape in (
        dict.fromkeys(value_paths)
        | dict.fromkeys(_TITLE_LIST_PATHS.values(), [{"title": None}])
    ).items():
        *parent_keys, name = path.split(".")
        parent = shapes
        for key in parent_keys:
            parent = parent.setdefault(key, {})
        parent[name] = shape
    return shapes


def _extract_raw_values(pages: DataFrame) -> DataFrame:
    """Extract each field's raw value. All salary fields come from the first non-empty salary object."""
    state_salary, ld_salary = (
        doc.first_truthy(doc.member(path), "NULL") for path in _SALARY_PATHS
    )
    salary_exprs = {
        "own": doc.object_fields(state_salary, "from", "to", "currency", "formatted"),
        "listed": f"IF(own IS NULL, {doc.object_fields(ld_salary, 'currency', 'value')}, NULL)",
        "amounts": doc.object_fields(
            "listed.value", "minValue", "maxValue", "value", "unitText"
        ),
    }
    field_exprs = {
        **{
            name: doc.first_truthy(*map(doc.member, paths))
            for name, (_, *paths) in _FIELDS.items()
        },
        **{
            name: doc.member(f"{path}.title")
            for name, path in _TITLE_LIST_PATHS.items()
        },
        "locations": doc.member(_JOB_LOCATION_PATH),
        "salary_from": f"coalesce(own.from, {doc.first_truthy('amounts.minValue', 'amounts.value')})",
        "salary_to": "coalesce(own.to, amounts.maxValue)",
        "currency": "coalesce(own.currency, listed.currency)",
        "formatted": "own.formatted",
        "period": "amounts.unitText",
    }
    return with_columns(pages, salary_exprs).selectExpr(
        *_PAGE_COLUMNS,
        f"{_document_error_sql()} AS document_error",
        "CASE WHEN own IS NOT NULL THEN 'state' WHEN listed IS NOT NULL THEN 'json_ld' ELSE 'none' END AS origin",
        *(f"{expr} AS stated_{name}" for name, expr in field_exprs.items()),
    )


def _non_empty_texts_sql(values: str) -> str:
    non_empty = f"filter({values}, entry -> {doc.is_truthy('entry')})"
    return f"coalesce(transform({non_empty}, entry -> {doc.as_text('entry')}), array())"


def _location_names_sql(job_location: str) -> str:
    """Return SQL for each location's address (a string or concatenated parts), falling back to the location name."""
    entries = f"coalesce({doc.array_elements(job_location)}, array({job_location}))"
    locations = f"transform({entries}, entry -> {doc.object_fields('entry', 'address', 'name')})"
    name = f"coalesce({doc.as_text('place.address')}, {_format_address_sql('place.address')}, {doc.as_text('place.name')})"
    return f"filter(transform({locations}, place -> {name}), name -> name != '')"


def _format_address_sql(address: str) -> str:
    """Return SQL that concatenates address parts (strings or objects with a name); null for a non-object address."""
    part_name = doc.as_text(f"{doc.object_fields('part', 'name')}.name")
    parts = f"array({', '.join(f'found.{part}' for part in _ADDRESS_PARTS)})"
    names = f"transform({parts}, part -> coalesce({doc.as_text('part')}, nullif({part_name}, '')))"
    # Bind the address to a lambda variable through a zero- or one-element array, so it is parsed only once.
    address_array = (
        f"array_compact(array({doc.object_fields(address, *_ADDRESS_PARTS)}))"
    )
    return f"get(transform({address_array}, found -> array_join({names}, ', ')), 0)"


def _document_error_sql() -> str:
    """Return SQL for a ``reason: detail`` error when the fetch failed or a JSON document is invalid."""

    def type_mismatch_sql(path: str) -> str:
        block, _, field_path = path.partition(".")
        return f"{doc.member(path)} IS NULL AND {doc.has_field(f'{block}_json', field_path)}"

    return first_matching_label(
        {
            "fetch_failed: the board gave no page": "NOT fetched",
            **{
                f"bad_json: {block} is no valid JSON": f"{block}_status = 'malformed'"
                for block in _JSON_BLOCK_ATTRIBUTES
            },
            **{
                f"bad_shape: {block} is no object": f"{block}_status = 'not_object'"
                for block in _JSON_BLOCK_ATTRIBUTES
            },
            **{
                f"bad_shape: {path} is no object": type_mismatch_sql(path)
                for path in _OBJECT_PATHS
            },
            **{
                f"bad_shape: {path} is no list of objects": f"{type_mismatch_sql(path)} OR {_contains_null_sql(doc.member(path))}"
                for path in _TITLE_LIST_PATHS.values()
            },
        }
    )


def _value_error_sql(fields: Iterable[str]) -> str:
    """Return SQL for a ``reason: detail`` error when a raw value can't be converted to its target type."""
    return first_matching_label(
        {
            f"bad_value: {name} is unreadable": f"{name} IS NULL AND stated_{name} IS NOT NULL"
            for name in fields
        }
        | {
            f"bad_value: a title in {name} is no text": _contains_null_sql(name)
            for name in _TITLE_LIST_PATHS
        }
    )


def _contains_null_sql(array_expr: str) -> str:
    return f"size({array_expr}) > 0 AND get(sort_array({array_expr}), 0) IS NULL"
