"""Serialize postings and failures as message log records, and map consumed records to the Bronze schema."""

from pyspark.sql import DataFrame

from rolemart.functions import documents as doc
from rolemart.functions import literal
from rolemart.operators.columns import with_columns, with_column_evaluated_once
from rolemart.sources.tables import POSTING_DOCUMENT

# Headers added to every message after the source header.
_FORMAT_HEADERS = {"schema_version": "1", "content_type": "application/json"}
_NESTED_FIELDS = {
    "company": "struct(company_id AS id, company_name AS name, company_url AS url, company_site AS site)",
    "salary": "struct(salary_from, salary_to, currency, formatted, period)",
}


def posting_document_sql() -> str:
    """Return SQL that serializes a parsed page to JSON, with every field present."""
    field_exprs = (
        f"{_NESTED_FIELDS.get(name, name)} AS {name}" for name in POSTING_DOCUMENT
    )
    return doc.to_json_text(f"struct({', '.join(field_exprs)})")


def to_posting_records(postings: DataFrame, topic: str) -> DataFrame:
    """Convert each ``document`` to a log record, keyed by posting ID to preserve version order."""
    return _records(postings, topic, key="id", value="document")


def to_dead_letter_records(failures: DataFrame, topic: str) -> DataFrame:
    """Convert failures to dead-letter records with null keys. Only parsed postings include a ``vacancy_id``."""
    payload = "struct(stage, source, IF(stage = 'publish', id, NULL) AS vacancy_id, url, error)"
    return _records(
        failures,
        topic,
        key="NULL",
        value=f"to_json({payload}, map('ignoreNullFields', 'true'))",
    )


def rejections_to_dead_letters(rejected: DataFrame, topic: str) -> DataFrame:
    """Build a dead-letter record for each posting record that the log rejected with an ``error``."""
    posting_expr = "from_json(string(record_value), 'source string, id string, url string') AS posting"
    failures = rejected.selectExpr(
        "record_offset AS page_id",
        "record_timestamp AS fetched_at",
        "error",
        posting_expr,
    )
    return to_dead_letter_records(
        failures.selectExpr("*", "posting.*", "'publish' AS stage"), topic
    )


def parse_dead_letters(records: DataFrame) -> DataFrame:
    """Parse ``url``, ``stage`` and ``error`` from dead letters, keeping only JSON objects with a non-empty ``url``."""
    shape = dict.fromkeys(["url", "stage", "error"])
    decoded = with_columns(
        records, {"json": doc.marked("try_validate_utf8(string(record_value))")}
    )
    parsed = with_column_evaluated_once(
        decoded, "reading", doc.parse_json_object("json", shape)
    )
    field_exprs = {name: doc.as_text(doc.member(f"letter.{name}")) for name in shape}
    return with_columns(
        parsed, {"letter": "get(reading.items, 0)"} | field_exprs
    ).filter(f"url != '' AND {doc.document_status('json', 'reading')} = 'ok'")


def to_bronze_messages(records: DataFrame) -> DataFrame:
    """Map log records to the Bronze schema. Bytes are decoded as UTF-8, replacing invalid sequences with U+FFFD."""
    header_expr = f"IF(header IS NULL, NULL, named_struct('key', header.key, 'value', {_text('header.value')}))"
    return records.selectExpr(
        "topic AS kafka_topic",
        "record_partition AS kafka_partition",
        "record_offset AS kafka_offset",
        "record_timestamp AS kafka_timestamp",
        "timestamp_type AS kafka_timestamp_type",
        f"{_text('record_key')} AS event_key",
        f"{_text('record_value')} AS payload",
        f"transform(headers, header -> {header_expr}) AS headers",
    )


def _records(df: DataFrame, topic: str, key: str, value: str) -> DataFrame:
    """Build log records. A broker assigns its own offsets and timestamps; a file log uses the page ID and fetch time.

    A failure with no page ID gets a negative, hash-based offset. Gaps in these offsets do not indicate data loss.
    """
    header_values = {"source": "source"} | {
        name: literal(text) for name, text in _FORMAT_HEADERS.items()
    }
    headers = (
        f"named_struct('key', '{name}', 'value', binary({expr}))"
        for name, expr in header_values.items()
    )
    return df.selectExpr(
        f"{literal(topic)} AS topic",
        "0 AS record_partition",
        "coalesce(page_id, -1 - shiftrightunsigned(xxhash64(url, fetched_at), 1)) AS record_offset",
        "fetched_at AS record_timestamp",
        "IF(fetched_at IS NULL, -1, 0) AS timestamp_type",
        f"binary({key}) AS record_key",
        f"binary({value}) AS record_value",
        f"array({', '.join(headers)}) AS headers",
    )


def _text(binary_expr: str) -> str:
    return f"make_valid_utf8(string({binary_expr}))"
