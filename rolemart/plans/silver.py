"""Silver layer: normalized posting, company, item dimension and link tables, plus the quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, min_by

from rolemart.functions.text import hash_key, normalize_whitespace
from rolemart.operators.ranking import get_latest_per_key
from rolemart.plans.payloads import (
    IS_ACCEPTED,
    VERSION_ORDER,
    identify_records,
    get_latest_and_rejected,
)
from rolemart.sources.tables import (
    COMPANIES,
    ITEM_KINDS,
    POSTING_EXTRA_COLUMNS,
    POSTING_KEY,
    REJECTED_VACANCIES,
    VACANCIES,
    ItemKind,
    Table,
)

# Maps companies table columns to their source posting columns, where the names differ.
_COMPANY_COLUMNS = {
    "name": "company_name",
    "url": "company_url",
    "site": "company_site",
    "last_seen_at": "bronze_ingested_at",
}
# The key depends only on the normalized name, so it is the same across sources.
_ITEM_KEY_SQL = f"{hash_key('normalized_name')} AS item_key"


def get_rejected_records(bronze: DataFrame) -> DataFrame:
    """Return records that fail validation, with the reject reason and everything needed to replay them."""
    return to_quarantine_records(identify_records(bronze))


def get_current_and_rejected(bronze: DataFrame) -> DataFrame:
    """Return current postings and rejected records together, so a job that needs both reads Bronze only once."""
    output_columns = (
        *VACANCIES.content,
        *POSTING_EXTRA_COLUMNS,
        "reject_reason",
        "is_corrupt",
        "bronze_payload",
    )
    return get_latest_and_rejected(bronze).selectExpr(*output_columns)


def table_content(sifted: DataFrame, table: Table) -> DataFrame:
    """Build one of the nine Silver tables from the output of ``get_current_and_rejected``."""
    postings = sifted.filter(IS_ACCEPTED)
    if table is REJECTED_VACANCIES:
        return to_quarantine_records(sifted)
    if table is VACANCIES:
        return postings.selectExpr(*VACANCIES.content)
    if table is COMPANIES:
        return companies(postings)
    (kind,) = (kind for kind in ITEM_KINDS if table in (kind.dimension, kind.links))
    df = (item_links if table is kind.links else item_names)(
        get_first_mentions(postings, [kind])
    )
    return df.withColumnsRenamed(
        {"item_key": kind.key, "item_position": kind.position}
    ).selectExpr(*table.content)


def companies(postings: DataFrame) -> DataFrame:
    """Return one row per company, with attributes from its most recently sent posting."""
    latest = get_latest_per_key(
        postings.filter(isnotnull("company_key")), ["company_key"], VERSION_ORDER
    )
    return latest.selectExpr(
        *(f"{_COMPANY_COLUMNS.get(name, name)} AS {name}" for name in COMPANIES.content)
    )


def get_first_mentions(
    postings: DataFrame, kinds: Sequence[ItemKind] = ITEM_KINDS
) -> DataFrame:
    """Return one row per posting, ``kind`` and normalized name, with the spelling and position of its first mention.

    Each array is sorted and deduplicated within its row to avoid a shuffle.
    """
    stack_args = ", ".join(f"'{kind.name}', {kind.plural}" for kind in kinds)
    cleaned_names = f"transform(names, name -> {normalize_whitespace('name')})"
    entry = "named_struct('normalized_name', lower(name), 'item_position', place, 'name', name)"
    is_first = "entry.name != '' AND NOT entry.normalized_name <=> get(entries, place - 1).normalized_name"
    return (
        postings.selectExpr(
            *POSTING_KEY, f"stack({len(kinds)}, {stack_args}) AS (kind, names)"
        )
        .selectExpr(
            "*",
            f"sort_array(transform({cleaned_names}, (name, place) -> {entry})) AS entries",
        )
        .selectExpr(
            "kind",
            *POSTING_KEY,
            f"inline(filter(entries, (entry, place) -> {is_first}))",
        )
    )


def item_names(mentions: DataFrame) -> DataFrame:
    """Return a key and display name per normalized name, using the spelling that sorts first for deterministic reruns."""
    # Deduplicate first with a hash aggregation; taking the minimum string directly would sort all mentions.
    spellings = mentions.select("kind", "normalized_name", "name").distinct()
    names = spellings.groupBy("kind", "normalized_name").agg(
        min_by("name", "name").alias("name")
    )
    return names.selectExpr("kind", _ITEM_KEY_SQL, "normalized_name", "name")


def item_links(mentions: DataFrame) -> DataFrame:
    return mentions.selectExpr("kind", *POSTING_KEY, _ITEM_KEY_SQL, "item_position")


def to_quarantine_records(records: DataFrame) -> DataFrame:
    """Filter to records with a ``reject_reason`` and map them to the quarantine table schema."""
    rejected = records.filter("reject_reason IS NOT NULL")
    with_corrupt_record = rejected.selectExpr(
        "*", "IF(is_corrupt, bronze_payload, NULL) AS corrupt_record"
    )
    return with_corrupt_record.selectExpr(*REJECTED_VACANCIES.content)
