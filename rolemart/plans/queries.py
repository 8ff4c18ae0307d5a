"""Standalone queries for each pipeline step, from pages to marts, over a folder of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from rolemart.plans import crawl, pages, payloads, silver
from rolemart.plans.gold import GoldViews, vacancies_enriched
from rolemart.sources import tables
from rolemart.sources.concurrency import ensure_parallelism
from rolemart.sources.folder import Folder


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each listing page's posting links as deduplicated absolute URLs, in page order."""
    return crawl.extract_page_links(
        ensure_parallelism(Folder(spark, folder).read(tables.LISTING_PAGES))
    )


def link_frontier(
    spark: SparkSession, folder: str, max_pages: int = crawl.NO_PAGE_CAP
) -> DataFrame:
    """Return the posting links each crawl collects before pagination stops, in order."""
    return crawl.rank_links(_walk(spark, folder), max_pages)


def crawl_stop_reasons(
    spark: SparkSession, folder: str, page_caps: Sequence[int] = (0, 1, 5)
) -> DataFrame:
    """Report where and why each crawl stops under several page caps, to show the impact of each cap."""
    return crawl.count_crawl_links(_walk(spark, folder), page_caps)


def page_json_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the two JSON documents embedded in each posting page, with their parse status."""
    pages_with_html = ensure_parallelism(
        Folder(spark, folder).read(tables.VACANCY_PAGES)
    ).filter(isnotnull("html"))
    return pages.extract_json_blocks(pages_with_html).select(
        "page_id", "ld_status", "state_status", "ld_text", "state_text"
    )


def extract_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract posting identifiers, company, description, skills and specializations from each valid page."""
    identity = ("source", "id", "url", "title")
    company = ("company_id", "company_name", "company_url", "company_site")
    return _select_page_fields(
        spark,
        folder,
        *identity,
        *company,
        "description_html",
        "skills",
        "specializations"
    )


def extract_posting_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract posting dates, employment terms, location and seniority from each valid page."""
    dates = ("date_posted", "valid_through", "published_at", "published_title")
    employment = ("employment_type_schema", "employment", "employment_type_text")
    location = ("remote", "job_location_type", "human_city_names", "short_geo")
    seniority = ("qualification", "salary_qualification")
    return _select_page_fields(
        spark, folder, *dates, *employment, *location, *seniority, "banner_description"
    )


def extract_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract location names from each valid page, regardless of how its job location is structured."""
    return _select_page_fields(spark, folder, "locations")


def extract_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the salary from each valid page, along with which JSON document it came from."""
    return _select_page_fields(
        spark,
        folder,
        "origin",
        "salary_from",
        "salary_to",
        "currency",
        "formatted",
        "period",
    )


def description_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the description on each valid page to plain text."""
    return _select_page_fields(spark, folder, "description_text")


def parse_bronze_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the main fields of each Bronze payload without cleaning them, and flag corrupt payloads."""
    fields = (
        "source",
        "id",
        "title",
        "company",
        "date_posted",
        "published_at",
        "remote",
    )
    array_fields = (kind.plural for kind in tables.ITEM_KINDS)
    parsed = payloads.parse_payloads(_read_bronze(spark, folder))
    return parsed.select(
        *tables.LOG_POSITION, "is_corrupt", *fields, *array_fields, "salary"
    )


def flatten_bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned, typed key, company and date columns of each non-corrupt Bronze record."""
    posting = ("source", "vacancy_id", "vacancy_uid", "title")
    company = (
        "source_company_id",
        "company_name",
        "company_url",
        "company_site",
        "company_identity",
        "company_key",
    )
    dates = ("date_posted", "published_at", "valid_through")
    well_formed = payloads.identify_records(_read_bronze(spark, folder)).filter(
        ~col("is_corrupt")
    )
    return payloads.flatten(well_formed).select(
        *tables.LOG_POSITION, *posting, *company, *dates
    )


def silver_rejected_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze records that fail validation, each with its reject reason."""
    return silver.get_rejected_records(_read_bronze(spark, folder))


def silver_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each posting in Bronze."""
    return payloads.get_latest_versions(
        _read_bronze(spark, folder), descriptions=True
    ).selectExpr(*tables.VACANCIES.content)


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company in Bronze, with attributes from its most recently sent posting."""
    return silver.companies(_read_current_postings(spark, folder))


def silver_item_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skills, specializations and locations in current postings, each with a key and display name."""
    return silver.item_names(
        silver.get_first_mentions(_read_current_postings(spark, folder))
    )


def silver_item_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link each current posting to its skills, specializations and locations, with their list positions."""
    return silver.item_links(
        silver.get_first_mentions(_read_current_postings(spark, folder))
    )


def gold_vacancies_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per posting with its company, item name arrays, date, salary and search text."""
    return vacancies_enriched(Folder(spark, folder))


def gold_overview_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posting count, company count, remote share and salary by day and source."""
    return _read_gold(spark, folder, tables.OVERVIEW_DAILY)


def gold_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, company count, remote share and salary by source and skill."""
    return _read_gold(spark, folder, tables.SKILL.demand)


def gold_specialization_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, company count, remote share and salary by source and specialization."""
    return _read_gold(spark, folder, tables.SPECIALIZATION.demand)


def gold_location_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, company count, remote share and salary by source and location."""
    return _read_gold(spark, folder, tables.LOCATION.demand)


def gold_company_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posting count, remote share, salary and distinct item counts by company."""
    return _read_gold(spark, folder, tables.COMPANY_DEMAND)


def gold_salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate postings with a salary by bucket, source, currency, period, qualification, employment and remote flag."""
    return _read_gold(spark, folder, tables.SALARY_DISTRIBUTION)


def _walk(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.build_crawl_pages(
        ensure_parallelism(Folder(spark, folder).read(tables.LISTING_PAGES))
    )


def _select_page_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    parsed = pages.parse_pages(
        ensure_parallelism(Folder(spark, folder).read(tables.VACANCY_PAGES))
    )
    return parsed.filter(isnull("reason")).select("page_id", *fields)


def _read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return Folder(spark, folder).read(tables.VACANCIES_RAW)


def _read_current_postings(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.get_latest_versions(_read_bronze(spark, folder))


def _read_gold(spark: SparkSession, folder: str, table: tables.Table) -> DataFrame:
    return GoldViews(Folder(spark, folder)).read(table)
