"""Referential integrity and field completeness audits for the Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
)

from rolemart.functions.postings import POSTING_MONTH
from rolemart.functions.text import hash_key
from rolemart.operators.stacking import union_by_name, union_with_label
from rolemart.plans.gold import union_link_tables
from rolemart.sources.tables import (
    COMPANIES,
    ITEM_KINDS,
    POSTING_KEY,
    VACANCIES,
    Table,
    TableReader,
)

_COVERAGE_COLUMNS = (
    "title",
    "company_key",
    "date_posted",
    "published_at",
    "valid_through",
    "remote",
    "qualification",
    "description_text",
)


def find_integrity_violations(silver: TableReader) -> DataFrame:
    """Find orphaned foreign keys and incorrect hash keys, e.g. after a refresh that updated only some tables."""
    vacancies_df = silver.read(VACANCIES)
    link_dfs = {
        kind: _with_violation_columns(
            kind.links, silver.read(kind.links), "vacancy_uid", kind.key
        )
        for kind in ITEM_KINDS
    }
    with_company_df = _with_violation_columns(
        VACANCIES,
        vacancies_df.filter(isnotnull("company_key")),
        "vacancy_uid",
        "company_key",
    )
    key_check_dfs = [
        _with_violation_columns(
            VACANCIES, vacancies_df, "vacancy_uid", hash_key("source", "vacancy_id")
        ),
        *(
            _with_violation_columns(
                kind.dimension,
                silver.read(kind.dimension),
                kind.key,
                hash_key("normalized_name"),
            )
            for kind in ITEM_KINDS
        ),
    ]
    checks = {
        "missing_company": with_company_df.join(
            silver.read(COMPANIES), "company_key", "anti"
        ),
        "missing_vacancy": union_by_name(link_dfs.values()).join(
            vacancies_df, list(POSTING_KEY), "anti"
        ),
        "missing_name": union_by_name(
            df.join(silver.read(kind.dimension), kind.key, "anti")
            for kind, df in link_dfs.items()
        ),
        "wrong_key": union_by_name(key_check_dfs).filter("NOT row_key <=> other_key"),
    }
    return union_with_label("check_name", checks).select(
        "check_name", "table_name", "row_key", "other_key"
    )


def field_coverage(silver: TableReader) -> DataFrame:
    """Compute each field's fill rate per source and month. A sudden drop indicates that a job board has changed."""
    has_links = (
        bool_or(col("kind") == kind.name).alias(kind.plural) for kind in ITEM_KINDS
    )
    link_flags_df = union_link_tables(silver).groupBy("vacancy_uid").agg(*has_links)
    postings_df = silver.read(VACANCIES).join(link_flags_df, "vacancy_uid", "left")
    is_filled = (
        {name: isnotnull(name) for name in _COVERAGE_COLUMNS}
        | {"salary": isnotnull(coalesce("salary_from", "salary_to"))}
        | {kind.plural: col(kind.plural) for kind in ITEM_KINDS}
    )
    return (
        postings_df.groupBy("source", expr(POSTING_MONTH).alias("month_start"))
        .agg(
            count("*").alias("vacancies_count"),
            *(count_if(cond).alias(name) for name, cond in is_filled.items()),
        )
        .unpivot(
            ["source", "month_start", "vacancies_count"],
            list(is_filled),
            "field_name",
            "filled_count",
        )
        .selectExpr(
            *("source", "month_start", "field_name", "vacancies_count", "filled_count"),
            "filled_count / vacancies_count AS filled_share",
        )
    )


def _with_violation_columns(
    table: Table, df: DataFrame, row_key: str, other_key: str
) -> DataFrame:
    """Add the columns that identify a row in the violation report."""
    return df.selectExpr(
        "*",
        f"'{table.name}' AS table_name",
        f"{row_key} AS row_key",
        f"{other_key} AS other_key",
    )
