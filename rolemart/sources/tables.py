"""Name, schema and partitioning of every table. Schemas are always explicit, never inferred."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    layer: str
    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    # Whether each partition holds only a few aggregated rows, regardless of the number of postings.
    is_roll_up: bool = False
    # Bucketing column: the join key shared with other large tables.
    bucket_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def stamp(self) -> str:
        """Name of the processing timestamp column."""
        return f"{self.layer}_processed_at"

    @property
    def content(self) -> dict[str, str]:
        """All columns except the processing timestamp."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != self.stamp
        }


class TableReader(Protocol):
    """A source of tables, such as a warehouse, a Parquet directory or marts computed on demand."""

    @property
    def spark(self) -> SparkSession: ...

    def read(self, table: Table) -> DataFrame: ...


def _define_silver_table(name: str, columns: dict[str, str]) -> Table:
    bucket_by = "vacancy_uid" if "vacancy_uid" in columns else None
    return Table(
        "silver",
        name,
        columns | {"silver_processed_at": "timestamp"},
        bucket_by=bucket_by,
    )


def _define_gold_table(
    name: str,
    columns: dict[str, str],
    partition_by: tuple[str, ...] = (),
    is_roll_up: bool = False,
) -> Table:
    return Table(
        "gold",
        name,
        columns | {"gold_processed_at": "timestamp"},
        partition_by,
        is_roll_up,
    )


# Inputs: fetched pages and broker messages.

_FETCH_COLUMNS = {
    "url": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "html": "string",
}
LISTING_PAGES = Table(
    "input",
    "listing_pages",
    {"page_id": "bigint", "crawl_id": "bigint", "page_no": "int"} | _FETCH_COLUMNS,
)
VACANCY_PAGES = Table(
    "input",
    "vacancy_pages",
    {"page_id": "bigint", "crawl_id": "bigint"} | _FETCH_COLUMNS,
)
VACANCY_LOG = Table(
    "input",
    "vacancy_log",
    {
        "topic": "string",
        "record_partition": "int",
        "record_offset": "bigint",
        "record_timestamp": "timestamp",
        "timestamp_type": "int",
        "record_key": "binary",
        "record_value": "binary",
        "headers": "array<struct<key: string, value: binary>>",
    },
)

# Schema of a posting's JSON payload in the message log. All fields are optional.
POSTING_DOCUMENT = {
    "source": "string",
    "id": "string",
    "url": "string",
    "title": "string",
    "company": "struct<id: bigint, name: string, url: string, site: string>",
    "date_posted": "string",
    "published_at": "string",
    "published_title": "string",
    "valid_through": "string",
    "employment_type_schema": "string",
    "employment": "string",
    "employment_type_text": "string",
    "remote": "boolean",
    "job_location_type": "string",
    "locations": "array<string>",
    "human_city_names": "string",
    "short_geo": "string",
    "qualification": "string",
    "salary_qualification": "string",
    "specializations": "array<string>",
    "skills": "array<string>",
    "salary": "struct<salary_from: double, salary_to: double, currency: string, formatted: string, period: string>",
    "description_html": "string",
    "description_text": "string",
    "banner_description": "string",
}

# Bronze: all raw messages, as received.

MESSAGE_COLUMNS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "kafka_timestamp_type": "int",
    "event_key": "string",
    "payload": "string",
    "headers": "array<struct<key: string, value: string>>",
}
# Each load writes to its own partitions, so a retry overwrites them instead of creating duplicates.
LOAD_COLUMNS = {"ingested_date": "date", "load_id": "string"}
VACANCIES_RAW = Table(
    "bronze",
    "vacancies_raw",
    MESSAGE_COLUMNS | {"ingested_at": "timestamp"} | LOAD_COLUMNS,
    partition_by=tuple(LOAD_COLUMNS),
)
# Superseded versions. Like a Bronze load, each archive run writes to its own partitions.
VACANCIES_ARCHIVE = Table(
    "bronze",
    "vacancies_archive",
    VACANCIES_RAW.columns | {"move_id": "string"},
    ("ingested_date", "move_id"),
)
ERASED_POSTINGS = Table(
    "bronze",
    "erased_postings",
    dict.fromkeys(["company_key", "vacancy_uid", "vacancy_id"], "string"),
)
FAILED_PAGES = Table(
    "bronze",
    "failed_pages",
    {"page_id": "bigint"}
    | dict.fromkeys(["stage", "source", "url", "reason", "error"], "string"),
)

# Silver: the latest version of each posting, normalized.

LINEAGE_COLUMNS = {
    "bronze_event_key": "string",
    "bronze_kafka_topic": "string",
    "bronze_kafka_partition": "int",
    "bronze_kafka_offset": "bigint",
    "bronze_kafka_timestamp": "timestamp",
    "bronze_ingested_at": "timestamp",
}
# Bronze rows that match on these columns are duplicates.
LOG_POSITION = (
    "bronze_kafka_topic",
    "bronze_kafka_partition",
    "bronze_kafka_offset",
    "bronze_ingested_at",
)
POSTING_KEY = {"vacancy_uid": "string", "source": "string", "vacancy_id": "string"}
# Posting attributes that are normalized into the companies, dimension and link tables.
POSTING_EXTRA_COLUMNS = (
    {"source_company_id": "bigint"}
    | dict.fromkeys(["company_name", "company_url", "company_site"], "string")
    | dict.fromkeys(["skills", "specializations", "locations"], "array<string>")
)

VACANCIES = _define_silver_table(
    "vacancies",
    POSTING_KEY
    | {
        "url": "string",
        "title": "string",
        "company_key": "string",
        "date_posted": "date",
        "published_at": "timestamp",
        "published_title": "string",
        "valid_through": "date",
        "employment_type_schema": "string",
        "employment": "string",
        "employment_type_text": "string",
        "remote": "boolean",
        "job_location_type": "string",
        "human_city_names": "string",
        "short_geo": "string",
        "qualification": "string",
        "salary_qualification": "string",
        "salary_from": "double",
        "salary_to": "double",
        "salary_currency": "string",
        "salary_formatted": "string",
        "salary_period": "string",
        "description_html": "string",
        "description_text": "string",
        "banner_description": "string",
    }
    | LINEAGE_COLUMNS,
)
COMPANIES = _define_silver_table(
    "companies",
    {
        "company_key": "string",
        "source": "string",
        "source_company_id": "bigint",
        "name": "string",
        "url": "string",
        "site": "string",
        "last_seen_at": "timestamp",
    },
)
REJECTED_VACANCIES = _define_silver_table(
    "rejected_vacancies",
    LINEAGE_COLUMNS
    | {
        "reject_reason": "string",
        "corrupt_record": "string",
        "bronze_payload": "string",
    },
)

# Gold: one wide table and six marts.

_REMOTE_COLUMNS = {"remote_count": "bigint", "remote_share": "double"}
_SALARY_COLUMNS = {
    "salary_count": "bigint",
    "salary_avg": "double",
    "salary_median": "double",
}
_SALARY_RANGE_COLUMNS = {"salary_min": "double", "salary_max": "double"}
_SEEN_DATE_COLUMNS = {"first_seen_date": "date", "last_seen_date": "date"}
_COMPANY_COLUMNS = {
    "company_key": "string",
    "company_name": "string",
    "company_url": "string",
    "company_site": "string",
}

VACANCIES_ENRICHED = _define_gold_table(
    "vacancies_enriched",
    POSTING_KEY
    | {"url": "string", "title": "string"}
    | _COMPANY_COLUMNS
    | {
        "vacancy_date": "date",
        "published_at": "timestamp",
        "valid_through": "date",
        "employment": "string",
        "employment_type_text": "string",
        "remote": "boolean",
        "job_location_type": "string",
        "qualification": "string",
        "salary_qualification": "string",
        "salary_from": "double",
        "salary_to": "double",
        "salary_midpoint": "double",
        "salary_currency": "string",
        "salary_period": "string",
        "skills": "array<string>",
        "specializations": "array<string>",
        "locations": "array<string>",
        "human_city_names": "string",
        "short_geo": "string",
        "description_text": "string",
        "search_text": "string",
    },
    partition_by=("vacancy_date",),
)
OVERVIEW_DAILY = _define_gold_table(
    "vacancy_overview_daily",
    {
        "vacancy_date": "date",
        "source": "string",
        "vacancies_count": "bigint",
        "companies_count": "bigint",
    }
    | _REMOTE_COLUMNS
    | _SALARY_COLUMNS
    | _SALARY_RANGE_COLUMNS,
    partition_by=("vacancy_date",),
    is_roll_up=True,
)
COMPANY_DEMAND = _define_gold_table(
    "company_demand",
    {"source": "string"}
    | _COMPANY_COLUMNS
    | {"vacancies_count": "bigint"}
    | _REMOTE_COLUMNS
    | _SALARY_COLUMNS
    | _SEEN_DATE_COLUMNS
    | {
        "skills_count": "bigint",
        "specializations_count": "bigint",
        "locations_count": "bigint",
    },
)
SALARY_GROUP_COLUMNS = {
    "source": "string",
    "salary_currency": "string",
    "salary_period": "string",
    "qualification": "string",
    "employment": "string",
    "remote": "boolean",
    "salary_bucket": "string",
}
SALARY_DISTRIBUTION = _define_gold_table(
    "salary_distribution",
    SALARY_GROUP_COLUMNS
    | {"vacancies_count": "bigint"}
    | _SALARY_RANGE_COLUMNS
    | {"salary_avg": "double", "salary_median": "double"},
)


class ItemKind:
    """A multi-valued posting attribute (e.g. skills), with its dimension table, link table and demand mart."""

    def __init__(self, name: str):
        self.name = name
        self.plural = f"{name}s"
        self.key = f"{name}_key"
        self.position = f"{name}_position"
        self.label = f"{name}_name"
        self.dimension = _define_silver_table(
            self.plural,
            {self.key: "string", "normalized_name": "string", "name": "string"},
        )
        self.links = _define_silver_table(
            f"vacancy_{self.plural}",
            POSTING_KEY | {self.key: "string", self.position: "int"},
        )
        self.demand = _define_gold_table(
            f"{name}_demand",
            {
                "source": "string",
                self.key: "string",
                self.label: "string",
                "normalized_name": "string",
                "vacancies_count": "bigint",
                "source_vacancies_count": "bigint",
                "demand_share": "double",
                "companies_count": "bigint",
            }
            | _REMOTE_COLUMNS
            | _SALARY_COLUMNS
            | _SEEN_DATE_COLUMNS,
        )

    def __repr__(self) -> str:
        return self.name


SKILL, SPECIALIZATION, LOCATION = ITEM_KINDS = (
    ItemKind("skill"),
    ItemKind("specialization"),
    ItemKind("location"),
)

SILVER_TABLES = (
    VACANCIES,
    COMPANIES,
    *(table for kind in ITEM_KINDS for table in (kind.dimension, kind.links)),
    REJECTED_VACANCIES,
)
GOLD_TABLES = (
    VACANCIES_ENRICHED,
    OVERVIEW_DAILY,
    *(kind.demand for kind in ITEM_KINDS),
    COMPANY_DEMAND,
    SALARY_DISTRIBUTION,
)
