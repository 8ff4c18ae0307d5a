"""Row-by-row Python reference implementation of the Bronze and Silver layers, used to verify the Spark jobs."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from rolemart.sources.tables import (
    COMPANIES,
    ITEM_KINDS,
    POSTING_DOCUMENT,
    REJECTED_VACANCIES,
    VACANCIES,
    Table,
)
from tests.support.stored import Rows

INGESTED_AT = datetime(2026, 6, 15, 3, tzinfo=UTC)
LOG_PARTITION = ("bronze_kafka_partition", "bronze_kafka_topic")
PAYLOAD_SCHEMA = dict.fromkeys(POSTING_DOCUMENT, str) | {
    "company": {"id": int, "name": str, "url": str, "site": str},
    "salary": {
        "salary_from": float,
        "salary_to": float,
        "currency": str,
        "formatted": str,
        "period": str,
    },
    "remote": bool,
    **{kind.plural: list for kind in ITEM_KINDS},
}


def digest(*parts: str | None) -> str | None:
    return (
        None if None in parts else hashlib.sha256("||".join(parts).encode()).hexdigest()
    )


def tidy(text: str | None) -> str | None:
    return " ".join(re.findall(r"[^ \t\n\v\f\r]+", text or "")) or None


def normalize_name(text: str | None) -> str | None:
    return tidy((text or "").lower())


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def nulls_first_key(*columns: str) -> Callable[[dict], list]:
    """Return a sort key that orders rows by the given columns, nulls first."""
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


age = nulls_first_key(
    "bronze_kafka_timestamp",
    "bronze_ingested_at",
    "bronze_kafka_offset",
    *LOG_PARTITION,
)


def to_bronze_rows(kafka_records: Rows, topic: str = "vacancies.raw") -> Rows:
    def decode_utf8(data: bytes | None) -> str | None:
        return None if data is None else data.decode(errors="replace")

    return [
        {
            f"kafka_{name}": record[f"record_{name}"]
            for name in ("partition", "offset", "timestamp")
        }
        | {
            "kafka_topic": topic,
            "kafka_timestamp_type": record["timestamp_type"],
            "ingested_at": INGESTED_AT,
        }
        | {
            "event_key": decode_utf8(record["record_key"]),
            "payload": decode_utf8(record["record_value"]),
        }
        | {
            "headers": record["headers"]
            and [
                header | {"value": decode_utf8(header["value"])}
                for header in record["headers"]
            ]
        }
        for record in kafka_records
        if record["topic"] == topic
    ]


def parsed(message: dict) -> dict:
    row = (
        {f"bronze_{name}": value for name, value in message.items()}
        | dict.fromkeys(PAYLOAD_SCHEMA)
        | {"is_corrupt": False}
    )
    if text := (message["payload"] or "").strip(" \t\n\v\f\r"):
        try:
            document, _ = json.JSONDecoder().raw_decode(
                text.replace("'", '"') if text.startswith("{'") else text
            )
            row |= _conform_to_schema(
                [] if document is None else document, PAYLOAD_SCHEMA
            )
        except ValueError:
            row["is_corrupt"] = True
    return row


def flattened(message: dict) -> dict:
    row = parsed(message)
    company, salary = (
        row[name] or dict.fromkeys(PAYLOAD_SCHEMA[name])
        for name in ("company", "salary")
    )
    row |= {
        name: tidy(row[name])
        for name, field_type in PAYLOAD_SCHEMA.items()
        if field_type is str
    }
    row |= {f"company_{name}": tidy(company[name]) for name in ("name", "url", "site")}
    row |= {
        f"salary_{name}": tidy(salary[name])
        for name in ("currency", "formatted", "period")
    }
    row |= {
        name: (timestamp := _parse_timestamp(row[name])) and timestamp.date()
        for name in ("date_posted", "valid_through")
    }
    source = normalize_name(row["source"])
    identity = next(
        filter(
            None,
            (
                normalize_name(str(part))
                for part in company.values()
                if part is not None
            ),
        ),
        None,
    )
    failures = {
        "invalid_json": row["is_corrupt"],
        "missing_source": not source,
        "missing_vacancy_id": not row["id"],
    }
    return row | {
        "source": source,
        "vacancy_id": row["id"],
        "vacancy_uid": digest(source, row["id"]),
        "source_company_id": company["id"],
        "company_identity": identity,
        "company_key": digest(source or "", identity),
        "published_at": _parse_timestamp(row["published_at"]),
        "salary_from": salary["salary_from"],
        "salary_to": salary["salary_to"],
        "reject_reason": next(
            (reason for reason, applies in failures.items() if applies), None
        ),
        "corrupt_record": message["payload"] if row["is_corrupt"] else None,
    }


def accepted(bronze: Rows) -> Rows:
    return [row for row in map(flattened, bronze) if not row["reject_reason"]]


def rejected(bronze: Rows) -> Rows:
    return [row for row in map(flattened, bronze) if row["reject_reason"]]


def get_current_postings(bronze: Rows) -> Rows:
    return [
        max(versions, key=age)
        for versions in group_rows(accepted(bronze), "vacancy_uid").values()
    ]


def companies(postings: Rows) -> Rows:
    latest_postings = (
        max(group, key=age)
        for (key,), group in group_rows(postings, "company_key").items()
        if key
    )
    return [
        row
        | {name: row[f"company_{name}"] for name in ("name", "url", "site")}
        | {"last_seen_at": row["bronze_ingested_at"]}
        for row in latest_postings
    ]


def links(postings: Rows) -> Rows:
    link_rows = []
    for posting in postings:
        for kind in ITEM_KINDS:
            raw_names = posting[kind.plural] or []
            normalized_names = [normalize_name(raw_name) for raw_name in raw_names]
            for name in set(normalized_names) - {None}:
                position = normalized_names.index(name)
                item = {
                    "kind": kind.name,
                    "normalized_name": name,
                    "name": tidy(raw_names[position]),
                }
                keys = dict.fromkeys(["item_key", kind.key], digest(name))
                link_rows.append(
                    posting
                    | item
                    | keys
                    | dict.fromkeys(["item_position", kind.position], position)
                )
    return link_rows


def names(link_rows: Rows) -> Rows:
    return [
        min(group, key=nulls_first_key("name"))
        for group in group_rows(link_rows, "kind", "item_key").values()
    ]


def build_silver_tables(bronze: Rows) -> dict[Table, Rows]:
    postings = get_current_postings(bronze)
    rows_by_table = {
        VACANCIES: postings,
        COMPANIES: companies(postings),
        REJECTED_VACANCIES: rejected(bronze),
    }
    for kind in ITEM_KINDS:
        link_rows = [link for link in links(postings) if link["kind"] == kind.name]
        rows_by_table |= {kind.links: link_rows, kind.dimension: names(link_rows)}
    return rows_by_table


def _conform_to_schema(value: object, schema: object) -> object:
    if value is None:
        return None
    if schema is str:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: _conform_to_schema(value.get(name), field_type)
            for name, field_type in schema.items()
        }
    if schema is list and isinstance(value, list):
        return [_conform_to_schema(element, str) for element in value]
    if type(value) is schema or (schema is float and type(value) is int):
        return schema(value)
    raise ValueError("wrong type")


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(
            f"{text}-01" if len(text or "") == len("YYYY-MM") else text or ""
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
