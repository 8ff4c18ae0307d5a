"""Detection of duplicates that inflate mart counts: reposted jobs and employers with multiple company keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    zeroifnull,
)

from rolemart.functions.postings import POSTING_DATE
from rolemart.functions.text import normalize
from rolemart.operators.components import connected_components
from rolemart.operators.joins import join_summary
from rolemart.operators.running import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from rolemart.sources.scratch import materialize
from rolemart.sources.tables import COMPANIES, VACANCIES, TableReader

_MATCH_FIELDS = ("name", "url", "site")


def reposts(vacancies: DataFrame) -> DataFrame:
    """Find postings with the same company, title and full description (ignoring case), numbered in posting order.

    Text is compared by SHA-256 digest, so it is read once and never shuffled.
    """
    # Prefix the field lengths so that field boundaries stay unambiguous after concatenation.
    lengths = "octet_length(company_key), octet_length(lower(title))"
    hash_input = f"{lengths}, company_key, lower(title), lower(description_text)"
    digest = f"unhex(sha2(concat_ws(' ', {hash_input}), 256)) AS job"
    complete = vacancies.dropna(subset=["company_key", "title", "description_text"])
    postings = materialize(
        complete.selectExpr(
            digest, f"{POSTING_DATE} AS vacancy_date", "vacancy_uid", "company_key"
        )
    )
    duplicates = (
        postings.groupBy("job")
        .agg(count("*").alias("postings_count"))
        .filter("postings_count > 1")
    )
    order_by = ["vacancy_date", "vacancy_uid"]
    return with_running_aggregates(
        with_range_blocks(
            join_summary(postings, duplicates, ["job"]), ["job"], order_by
        ),
        ["job"],
        order_by,
        earlier=RunningAggregate(F.sum, lit(1)),
        original=RunningAggregate(F.min, struct(*order_by)),
        previous_date=RunningAggregate(F.max, col("vacancy_date")),
    ).selectExpr(
        "vacancy_uid",
        "coalesce(original.vacancy_uid, vacancy_uid) AS original_uid",
        "company_key",
        "int(zeroifnull(earlier) + 1) AS posting_no",
        "postings_count",
        "vacancy_date",
        "datediff(vacancy_date, previous_date) AS days_since_previous",
    )


def resolve_employers(silver: TableReader) -> DataFrame:
    """Map each company key to its employer: the connected component of keys linked by a matching name, url or site."""
    companies = silver.read(COMPANIES)
    unpivot_expr = f"posexplode(array({', '.join(map(normalize, _MATCH_FIELDS))})) AS (field, value)"
    match_keys = companies.selectExpr("company_key AS vertex", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    # Link company keys that share a value to the group's minimum key instead of generating all pairs.
    hubs = match_keys.groupBy("value", "field").agg(
        F.min("vertex").alias("neighbour"), count("*").alias("sharers")
    )
    edges = join_summary(
        match_keys, hubs.filter("sharers > 1"), ["value", "field"]
    ).filter("vertex != neighbour")
    components = connected_components(edges.select("vertex", "neighbour").distinct())

    posting_counts = (
        silver.read(VACANCIES).groupBy("company_key").agg(count("*").alias("postings"))
    )
    members = companies.join(
        components.withColumnRenamed("vertex", "company_key"), "company_key", "left"
    ).select(
        "company_key", "source", coalesce("component", "company_key").alias("component")
    )
    employers = (
        members.join(posting_counts, "company_key", "left")
        .groupBy("component")
        .agg(
            F.min("company_key").alias("group_key"),
            count("*").alias("keys_count"),
            count_distinct("source").alias("sources_count"),
            zeroifnull(F.sum("postings")).alias("vacancies_count"),
        )
    )
    return join_summary(members, employers, ["component"]).drop("source", "component")
