"""Parse and validate Bronze payloads, then clean the postings, convert their types and derive their keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, rank

from rolemart.functions import first_matching_label
from rolemart.functions.dates import iso_date, iso_instant
from rolemart.functions.text import clean_text, hash_key, normalize
from rolemart.operators.columns import with_columns, with_column_evaluated_once
from rolemart.operators.ranking import get_latest_per_key
from rolemart.sources.tables import POSTING_DOCUMENT

# Sort key for a posting's versions: greater is newer, and nulls sort lowest.
VERSION_ORDER = (
    "bronze_kafka_timestamp",
    "bronze_ingested_at",
    "bronze_kafka_offset",
    "bronze_kafka_partition",
    "bronze_kafka_topic",
)
# Reject reasons and their conditions; the first match is reported.
REJECT_REASONS = {
    "invalid_json": "is_corrupt",
    "missing_source": "source IS NULL",
    "missing_vacancy_id": "vacancy_id IS NULL",
}
IS_ACCEPTED = "reject_reason IS NULL"
DESCRIPTION_COLUMNS = ("description_html", "description_text")

_PARSER_OPTIONS = "map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', 'unread', 'allowNonNumericNumbers', 'false')"
_TEMPORAL_FIELDS = {
    "date_posted": iso_date,
    "valid_through": iso_date,
    "published_at": iso_instant,
}


def parse_payloads(bronze: DataFrame, descriptions: bool = False) -> DataFrame:
    """Parse payloads into raw posting fields and an ``is_corrupt`` flag, prefixing the input columns with ``bronze_``.

    A non-blank payload is corrupt if it isn't a JSON object or has a field of the wrong type; all its fields are
    then null. Descriptions make up half of a payload and can't cause a type mismatch, so parsing them is opt-in.
    """
    fields = [
        name
        for name in POSTING_DOCUMENT
        if descriptions or name not in DESCRIPTION_COLUMNS
    ]
    schema = ", ".join(f"{name} {POSTING_DOCUMENT[name]}" for name in fields)
    renamed = bronze.toDF(*(f"bronze_{name}" for name in bronze.columns))
    parse_expr = (
        f"from_json(bronze_payload, '{schema}, unread string', {_PARSER_OPTIONS})"
    )
    return with_column_evaluated_once(renamed, "parsed", parse_expr).selectExpr(
        "* EXCEPT (parsed)",
        r"(parsed.unread RLIKE r'\S') IS TRUE AS is_corrupt",
        *(
            f"IF(parsed.unread IS NULL, parsed.{name}, NULL) AS {name}"
            for name in fields
        ),
    )


def identify_records(bronze: DataFrame, descriptions: bool = False) -> DataFrame:
    """Parse payloads and add the posting key columns, with a ``reject_reason`` for invalid records."""
    key_exprs = {"source": normalize("source"), "vacancy_id": clean_text("id")}
    derived_exprs = {
        "vacancy_uid": hash_key("source", "vacancy_id"),
        "reject_reason": first_matching_label(REJECT_REASONS),
    }
    return with_columns(
        with_columns(parse_payloads(bronze, descriptions), key_exprs), derived_exprs
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten company and salary fields of identified records, clean text, parse dates and add the company key.

    A company is identified by its source ID, falling back to its name, profile URL or website, in that order.
    """
    text_columns = [
        name
        for name in records.columns
        if POSTING_DOCUMENT.get(name) == "string" and name != "source"
    ]
    cleaned = with_columns(
        records,
        {name: clean_text(name) for name in text_columns}
        | {
            f"company_{name}": clean_text(f"company.{name}")
            for name in ("name", "url", "site")
        }
        | {
            f"salary_{name}": clean_text(f"salary.{name}")
            for name in ("currency", "formatted", "period")
        }
        | {
            "salary_from": "salary.salary_from",
            "salary_to": "salary.salary_to",
            "source_company_id": "company.id",
        },
    )
    company_exprs = {
        "company_identity": "coalesce(string(company.id), lower(coalesce(company_name, company_url, company_site)))",
        "company_key": hash_key("coalesce(source, '')", "company_identity"),
    }
    return with_columns(
        cleaned,
        {name: parser(name) for name, parser in _TEMPORAL_FIELDS.items()}
        | company_exprs,
    )


def get_accepted_versions(bronze: DataFrame, descriptions: bool = False) -> DataFrame:
    """Return all valid posting versions, flattened."""
    return flatten(identify_records(bronze, descriptions).filter(IS_ACCEPTED))


def get_latest_versions(bronze: DataFrame, descriptions: bool = False) -> DataFrame:
    """Return the latest valid version of each posting, flattened. Older versions are dropped before text cleaning."""
    return flatten(
        get_latest_per_key(
            identify_records(bronze, descriptions).filter(IS_ACCEPTED),
            ["vacancy_uid"],
            VERSION_ORDER,
        )
    )


def get_latest_and_rejected(bronze: DataFrame) -> DataFrame:
    """Return ``get_latest_versions`` plus all rejected records in one parse. Only rejected records keep their payload.

    Rejected records are partitioned by log position instead of UID, so they can only tie with their own duplicates.
    Duplicates of a valid record get a unique tiebreaker, so exactly one of them ranks first.
    """
    log_position = "array(bronze_kafka_offset, bronze_kafka_partition, unix_micros(bronze_ingested_at), spark_partition_id())"
    records = with_columns(
        identify_records(bronze, descriptions=True),
        {
            "vacancy_uid": f"coalesce(vacancy_uid, string({log_position}) || bronze_kafka_topic)",
            "bronze_payload": f"IF({IS_ACCEPTED}, NULL, bronze_payload)",
            "copy": f"IF({IS_ACCEPTED}, monotonically_increasing_id(), 0)",
        },
    )
    version_window = Window.partitionBy("vacancy_uid").orderBy(
        *map(desc_nulls_last, VERSION_ORDER), "copy"
    )
    return flatten(
        records.withColumn("standing", rank().over(version_window)).filter(
            "standing = 1"
        )
    )
