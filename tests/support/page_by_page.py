"""Reference implementation for the Spark plans that parses each page with Python's built-in HTML and JSON parsers."""

import itertools
import json
from datetime import UTC, date, datetime
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support.stored import Rows

SITE = "https://orla-jobs.example"


class ParsedPage(HTMLParser):
    """Parse HTML into ``anchors``, ``scripts`` with their content, and visible text ``nodes``."""

    def __init__(self, html: str):
        super().__init__()
        self.anchors = []
        self.scripts = []
        self.nodes = [""]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.nodes.append("")
        {"a": self.anchors, "script": self.scripts}.get(tag, []).append(
            dict(attrs) | {"content": ""}
        )

    def handle_endtag(self, tag):
        self.nodes.append("")

    handle_comment = handle_decl = handle_endtag

    def handle_data(self, data):
        if self.cdata_elem == "script":
            self.scripts[-1]["content"] += data
        elif not self.cdata_elem:
            self.nodes[-1] += data

    def targets(self, css_class: str) -> list[str]:
        return [
            a["href"] or ""
            for a in self.anchors
            if "href" in a and css_class in (a.get("class") or "").split()
        ]

    def script(self, attributes: dict[str, str]) -> str | None:
        return next(
            (
                tag["content"] or None
                for tag in self.scripts
                if attributes.items() <= tag.items()
            ),
            None,
        )


class InvalidPageError(Exception):
    pass


def plain_text(html: str | None) -> str | None:
    return (
        "\n".join(filter(None, map(str.strip, ParsedPage(html).nodes)))
        if html
        else None
    )


def fetch_succeeded(page: dict | None) -> bool:
    return bool(page) and page["html"] is not None and page["http_status"] in range(400)


def links(page: dict) -> list[str]:
    hrefs = (
        ParsedPage(page["html"]).targets("vacancy-card__title-link")
        if fetch_succeeded(page)
        else []
    )
    return [
        SITE + href
        for href in sorted(set(hrefs), key=hrefs.index)
        if href.startswith("/vacancies/")
    ]


def simulate_crawl(pages: Rows, max_pages: int = 0) -> dict:
    """Return a crawl's stop page, stop reason and link count, with ``found`` mapping each link to its first page."""
    pages_by_no, link_pages = {page["page_no"]: page for page in pages}, {}
    for page_no in itertools.count(1):
        if not fetch_succeeded(page := pages_by_no.get(page_no)):
            return {
                "stop_page": page_no,
                "stop_reason": "fetch_failed",
                "links_count": 0,
                "found": {},
            }
        link_pages |= {link: page_no for link in links(page) if link not in link_pages}
        stop_conditions = {
            "no_new_links": page_no not in link_pages.values(),
            "max_pages": page_no == max_pages,
            "no_next_page": not ParsedPage(page["html"]).targets("next_page"),
        }
        for reason in filter(stop_conditions.get, stop_conditions):
            return {
                "stop_page": page_no,
                "stop_reason": reason,
                "links_count": len(link_pages),
                "found": link_pages,
            }


def blocks(html: str) -> dict:
    page, result = ParsedPage(html), {}
    selectors = {
        "ld": {"type": "application/ld+json"},
        "state": {"type": "application/json", "data-ssr-state": "true"},
    }
    for name, attributes in selectors.items():
        text = page.script(attributes)
        try:
            value = json.loads(text or "{}")
            status = (
                "missing"
                if text is None
                else "ok" if isinstance(value, dict) else "not_object"
            )
        except ValueError:
            value, status = None, "malformed"
        result |= {name: value, f"{name}_text": text, f"{name}_status": status}
    return result


def outcome(page: dict) -> dict:
    """Return the page with its parsed posting fields, or with a failure ``reason`` if parsing fails."""
    try:
        fields = _parse_posting(page) | {"reason": None}
    except InvalidPageError as error:
        fields = {"stage": "parse", "reason": str(error)}
    return page | fields | {"source": "orla_jobs"}


def _parse_posting(page: dict) -> dict:
    if not fetch_succeeded(page):
        raise InvalidPageError("fetch_failed")
    context = blocks(page["html"])
    if "malformed" in (context["ld_status"], context["state_status"]):
        raise InvalidPageError("bad_json")
    array_keys = {"skills": "skills", "specializations": "divisions"}
    arrays = {
        name: _get_by_path(context, f"state.vacancy.{key}", [])
        for name, key in array_keys.items()
    }
    object_paths = (
        "ld",
        "state",
        "state.vacancy",
        "state.company",
        "ld.hiringOrganization",
    )
    objects = [_get_by_path(context, path, {}) for path in object_paths]
    for entries in [objects, *arrays.values()]:
        if not isinstance(entries, list) or {type(entry) for entry in entries} - {dict}:
            raise InvalidPageError("bad_shape")

    def get_field(expected_type: type, *paths: str) -> object:
        values = [_get_by_path(context, path) for path in paths]
        return _validate_type(next(filter(None, values), values[-1]), expected_type)

    context |= {
        "job": objects[2],
        "segment": page["url"].rstrip("/").rpartition("/")[2],
        "empty": "",
        "month": "MONTH",
    }
    salaries = {
        "state": _get_by_path(context, "job.salary"),
        "json_ld": _get_by_path(context, "ld.baseSalary"),
    }
    origin = next(
        (
            name
            for name, salary in salaries.items()
            if salary and isinstance(salary, dict)
        ),
        "none",
    )
    context["pay"] = salaries.get(origin)
    salary_paths = {
        "state": (["pay.from"], "pay.to", "pay.formatted", "month"),
        "json_ld": (
            ["pay.value.minValue", "pay.value.value"],
            "pay.value.maxValue",
            "nowhere",
            "pay.value.unitText",
        ),
    }
    min_paths, max_path, formatted_path, period_path = salary_paths.get(
        origin, salary_paths["json_ld"]
    )
    href = get_field(str, "state.company.href", "nowhere")
    html = get_field(str, "job.description", "ld.description")
    places = _get_by_path(context, "ld.jobLocation")
    text_field_paths = {
        "title": ["job.title", "ld.title", "empty"],
        "company_name": ["state.company.name", "ld.hiringOrganization.name"],
        "company_site": ["state.company.url.href", "ld.hiringOrganization.sameAs"],
        "published_title": ["job.publishedDate.title"],
        "employment_type_schema": ["ld.employmentType"],
        "employment": ["job.employment"],
        "employment_type_text": ["job.employmentType"],
        "job_location_type": ["ld.jobLocationType"],
        "human_city_names": ["job.humanCityNames"],
        "short_geo": ["job.shortGeo"],
        "qualification": ["job.qualification"],
        "salary_qualification": ["job.salaryQualification.title"],
        "banner_description": ["job.bannerDescription"],
        "currency": ["pay.currency"],
        "formatted": [formatted_path],
        "period": [period_path],
    }
    return {
        **{name: get_field(str, *paths) for name, paths in text_field_paths.items()},
        **{
            name: [
                _validate_type(item["title"], str)
                for item in arrays[name]
                if item.get("title")
            ]
            for name in arrays
        },
        "id": str(
            get_field(str | int | float, "job.id", "ld.identifier.value", "segment")
        ),
        "company_id": get_field(int, "job.company.id"),
        "company_url": href and urljoin(SITE, href),
        "description_html": html,
        "description_text": plain_text(html),
        "date_posted": get_field(date, "ld.datePosted"),
        "valid_through": get_field(date, "ld.validThrough"),
        "published_at": get_field(datetime, "job.publishedDate.date"),
        "remote": get_field(bool, "job.remoteWork"),
        "origin": origin,
        "salary_from": get_field(float, *min_paths),
        "salary_to": get_field(float, max_path),
        "locations": list(
            filter(
                None,
                map(
                    _get_location_name, places if isinstance(places, list) else [places]
                ),
            )
        ),
    }


def _get_by_path(value: object, path: str, default: object = None) -> object:
    for key in path.split("."):
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def _validate_type(value: object, expected_type: type) -> object:
    if value is None:
        return None
    if expected_type in (date, datetime):
        try:
            parsed = expected_type.fromisoformat(value)
        except (TypeError, ValueError):
            raise InvalidPageError("bad_value") from None
        return (
            parsed.replace(tzinfo=parsed.tzinfo or UTC)
            if expected_type is datetime
            else parsed
        )
    value = float(value) if expected_type is float and type(value) is int else value
    out_of_range = (
        isinstance(value, int) and expected_type is int and abs(value) >= 2**63
    )
    if (
        out_of_range
        or not isinstance(value, expected_type)
        or isinstance(value, bool) != (expected_type is bool)
    ):
        raise InvalidPageError("bad_value")
    return value


def _get_location_name(place: object) -> str | None:
    match place:
        case {"address": str(name)}:
            return name
        case {"address": dict(address)}:
            parts = (
                address.get(f"address{suffix}")
                for suffix in ("Locality", "Region", "Country")
            )
            return ", ".join(
                text
                for part in parts
                if isinstance(text := _get_by_path(part, "name") or part, str)
            )
        case {"name": str(name)}:
            return name
    return None
