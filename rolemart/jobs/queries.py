"""Entry points that run each batch job on a folder of Parquet tables, write to scratch space and report the output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    try_element_at,
    when,
    zeroifnull,
)

from rolemart.functions import literal
from rolemart.functions.text import hash_key
from rolemart.jobs.collect import Collector
from rolemart.jobs.daily import run_daily
from rolemart.jobs.merge import UNTOUCHED, UPDATED, Merge, merge_companies
from rolemart.jobs.rebuild import rebuild_gold, rebuild_silver, count_table_rows
from rolemart.jobs.retention import archive_versions, erase_companies
from rolemart.operators.stacking import union_with_label
from rolemart.plans.gold import get_item_labels
from rolemart.plans.messages import (
    to_bronze_messages,
    posting_document_sql,
    to_posting_records,
)
from rolemart.plans.pages import parse_pages
from rolemart.plans.payloads import get_latest_versions
from rolemart.sources import tables
from rolemart.sources.concurrency import ensure_parallelism
from rolemart.sources.folder import Folder
from rolemart.sources.log import ERRORS_TOPIC, POSTINGS_TOPIC, ParquetLog
from rolemart.sources.scratch import materialize, new_scratch_path
from rolemart.sources.warehouse import ParquetWarehouse
from rolemart.streaming.ingest import BronzeIngestion, import_bronze


def collector_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all posting pages and store those that fail to parse, with the failure reason."""
    warehouse = ParquetWarehouse.scratch(spark)
    failed = parse_pages(
        ensure_parallelism(Folder(spark, folder).read(tables.VACANCY_PAGES))
    ).filter(isnotnull("reason"))
    warehouse.replace(tables.FAILED_PAGES, failed.withColumn("stage", lit("parse")))
    return warehouse.read(tables.FAILED_PAGES)


def publish_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a posting for each valid page and return the log records decoded as text."""
    log = _create_temp_log(spark)
    postings = parse_pages(
        ensure_parallelism(Folder(spark, folder).read(tables.VACANCY_PAGES))
    ).filter(isnull("reason"))
    log.write(
        to_posting_records(
            postings.withColumn("document", expr(posting_document_sql())),
            POSTINGS_TOPIC,
        )
    )
    return to_bronze_messages(log.read(spark, POSTINGS_TOPIC)).selectExpr(
        "kafka_offset AS page_id",
        "kafka_topic AS topic",
        "event_key AS record_key",
        "payload AS record_value",
        "headers",
    )


def publish_dead_letters(
    spark: SparkSession, folder: str, max_record_bytes: int = 16_384
) -> DataFrame:
    """Publish valid postings to a log with a record size limit and return the published and dead-letter records."""
    postings_log = ParquetLog(
        new_scratch_path(spark, "log"), max_record_bytes=max_record_bytes
    )
    collector = Collector(postings_log, errors_log=_create_temp_log(spark))
    postings = parse_pages(
        ensure_parallelism(Folder(spark, folder).read(tables.VACANCY_PAGES))
    ).filter(isnull("reason"))
    documents = postings.selectExpr(
        "page_id",
        "fetched_at",
        "source",
        "id",
        "url",
        f"{posting_document_sql()} AS document",
    )
    collector.publish(materialize(documents))
    records = postings_log.read(spark, POSTINGS_TOPIC).union(
        collector.errors_log.read(spark, ERRORS_TOPIC)
    )
    value_schema = ", ".join(
        f"{name} string"
        for name in ("source", "id", "vacancy_id", "url", "stage", "error")
    )
    return records.withColumn(
        "value", from_json(col("record_value").cast("string"), value_schema)
    ).selectExpr(
        *(
            "record_offset AS page_id",
            "topic",
            "string(record_key) AS record_key",
            "value.source",
        ),
        *(
            "coalesce(value.id, value.vacancy_id) AS vacancy_id",
            "value.url",
            "value.stage",
            "value.error",
        ),
    )


def collect_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collector over all crawls and count their links, published postings and failures."""
    return _run_collector(Folder(spark, folder), _create_temp_log(spark))


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine Silver tables from Bronze and count their rows."""
    warehouse = ParquetWarehouse.scratch(spark)
    rebuild_silver(warehouse, Folder(spark, folder).read(tables.VACANCIES_RAW))
    return count_table_rows(warehouse, tables.SILVER_TABLES).select(
        "table_name", "row_count"
    )


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seven Gold tables from Silver and count their rows and postings."""
    warehouse = ParquetWarehouse.scratch(spark)
    rebuild_gold(warehouse, Folder(spark, folder))
    return count_table_rows(warehouse, tables.GOLD_TABLES).drop("layer")


def daily_run(
    spark: SparkSession,
    folder: str,
    run_at: datetime = datetime(2026, 6, 15, 3, tzinfo=UTC),
) -> DataFrame:
    """Ingest the log into the existing Bronze table, rebuild Silver and Gold, and return the new daily mart."""
    inputs = Folder(spark, folder)
    warehouse = ParquetWarehouse.scratch(spark)
    import_bronze(warehouse, inputs.read(tables.VACANCIES_RAW))
    run_daily(BronzeIngestion(warehouse, inputs.log(), ingested_at=run_at))
    return warehouse.read(tables.OVERVIEW_DAILY).selectExpr(
        *tables.OVERVIEW_DAILY.content
    )


def pages_to_skill_demand(
    spark: SparkSession,
    folder: str,
    run_at: datetime = datetime(2026, 6, 30, 3, tzinfo=UTC),
) -> DataFrame:
    """Run the pipeline end to end, from crawled pages through the log, Bronze and Silver to the skill mart."""
    log = _create_temp_log(spark)
    warehouse = ParquetWarehouse.scratch(spark)
    mart = tables.SKILL.demand
    _run_collector(Folder(spark, folder), log)
    run_daily(BronzeIngestion(warehouse, log, ingested_at=run_at), [mart])
    return warehouse.read(mart).selectExpr(*mart.content)


def upsert_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert postings from Bronze and return each posting with its merge outcome."""
    merge = _merge_into(Folder(spark, folder), tables.VACANCIES)
    merge.run(kinds=(), companies=False)
    posting_columns = (
        "source",
        "vacancy_id",
        "title",
        "company_key",
        "date_posted",
        "remote",
    )
    salary_columns = ("salary_from", "salary_to", "salary_currency")
    version_columns = (
        "bronze_kafka_offset",
        "bronze_kafka_timestamp",
        "bronze_ingested_at",
    )
    return (
        merge.warehouse.read(tables.VACANCIES)
        .join(merge.postings.select("vacancy_uid", "outcome"), "vacancy_uid", "left")
        .fillna({"outcome": UNTOUCHED})
        .select(
            "vacancy_uid",
            "outcome",
            *posting_columns,
            *salary_columns,
            *version_columns,
        )
    )


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert companies from Bronze and return each company with its merge outcome."""
    inputs = Folder(spark, folder)
    warehouse = ParquetWarehouse.scratch(spark)
    warehouse.load(inputs, tables.COMPANIES)
    merge_results = merge_companies(
        warehouse, get_latest_versions(inputs.read(tables.VACANCIES_RAW))
    )
    is_renamed = (col("outcome") == UPDATED) & ~col("name").eqNullSafe(
        col("stored_name")
    )
    outcomes = merge_results.select(
        "company_key",
        "outcome",
        when(is_renamed, col("stored_name")).alias("previous_name"),
    )
    key, *attributes = tables.COMPANIES.content
    return (
        warehouse.read(tables.COMPANIES)
        .join(outcomes, key, "left")
        .fillna({"outcome": UNTOUCHED})
        .select(key, "outcome", *attributes, "previous_name")
    )


def upsert_skills_and_links(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert skills and their posting links from Bronze and return each link with an ``is_new`` flag."""
    skill = tables.SKILL
    merge = _merge_into(
        Folder(spark, folder), tables.VACANCIES, skill.links, skill.dimension
    )
    merge.run(kinds=[skill], companies=False)
    return (
        merge.warehouse.read(skill.links)
        .join(get_item_labels(merge.warehouse, skill), skill.key, "left")
        .join(
            merge.applied.select("vacancy_uid", lit(True).alias("is_new")),
            "vacancy_uid",
            "left",
        )
        .fillna({"is_new": False})
        .select(
            "vacancy_uid",
            skill.key,
            "source",
            "vacancy_id",
            skill.position,
            skill.label,
            "is_new",
        )
    )


def upsert_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert Bronze into all existing Silver tables in one run and return the resulting row counts."""
    target_tables = (
        table
        for table in tables.SILVER_TABLES
        if table is not tables.REJECTED_VACANCIES
    )
    merge = _merge_into(Folder(spark, folder), *target_tables)
    merge.run()
    return count_table_rows(merge.warehouse, tables.SILVER_TABLES).select(
        "table_name", "row_count"
    )


def refresh_overview_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily mart, upsert postings from Bronze, and incrementally refresh only the affected days."""
    inputs = Folder(spark, folder)
    mart = tables.OVERVIEW_DAILY
    merge = _merge_into(inputs, tables.VACANCIES)
    rebuild_gold(merge.warehouse, inputs, [mart])
    merge.run(kinds=(), companies=False, overview=True)
    rewritten_days = merge.affected_days.withColumn("rewritten", lit(True))
    overview = merge.warehouse.read(mart).selectExpr(*mart.content)
    return overview.join(rewritten_days, "vacancy_date", "left").fillna(
        {"rewritten": False}
    )


def archive_bronze_versions(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2026, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Archive superseded Bronze versions ingested before ``cutoff`` and report which table holds each message."""
    warehouse = ParquetWarehouse.scratch(spark)
    import_bronze(warehouse, Folder(spark, folder).read(tables.VACANCIES_RAW))
    archive_versions(warehouse, cutoff)
    rows_by_location = {
        "bronze": warehouse.read(tables.VACANCIES_RAW),
        "archive": warehouse.read(tables.VACANCIES_ARCHIVE),
    }
    return (
        union_with_label("stored_in", rows_by_location)
        .groupBy(
            "kafka_topic", "kafka_partition", "kafka_offset", "ingested_at", "stored_in"
        )
        .agg(
            F.count("*").alias("copies_count"),
            F.max(octet_length("payload")).cast("long").alias("payload_bytes"),
        )
    )


def erase_company(
    spark: SparkSession, folder: str, source: str = "orla_jobs", identity: str = "1001"
) -> DataFrame:
    """Erase a company from Bronze and Silver, rebuild Gold, and report deleted and remaining row counts per table."""
    inputs = Folder(spark, folder)
    warehouse = ParquetWarehouse.scratch(spark)
    silver_tables = [
        table
        for table in tables.SILVER_TABLES
        if table is not tables.REJECTED_VACANCIES
    ]
    import_bronze(warehouse, inputs.read(tables.VACANCIES_RAW))
    warehouse.load(inputs, *silver_tables)
    company_keys = spark.sql(
        f"SELECT {hash_key(literal(source), literal(identity))}"
    ).first()
    deleted_counts = {
        table.name: count
        for table, count in erase_companies(warehouse, company_keys).items()
    }
    counts_map = map_from_arrays(
        lit(list(deleted_counts)),
        lit(list(deleted_counts.values())).cast("array<long>"),
    )
    row_counts = count_table_rows(
        warehouse, [tables.VACANCIES_RAW, *silver_tables, *tables.GOLD_TABLES]
    )
    is_gold = col("layer") == "gold"
    deleted_count = when(
        ~is_gold, zeroifnull(try_element_at(counts_map, "table_name"))
    ).alias("deleted_count")
    vacancies_total = when(is_gold, col("vacancies_total")).alias("vacancies_total")
    return row_counts.select(
        "layer", "table_name", "row_count", deleted_count, vacancies_total
    )


def _create_temp_log(spark: SparkSession) -> ParquetLog:
    return ParquetLog(new_scratch_path(spark, "log"))


def _run_collector(inputs: Folder, postings_log: ParquetLog) -> DataFrame:
    collector = Collector(postings_log, errors_log=_create_temp_log(inputs.spark))
    return collector.run(inputs)


def _merge_into(inputs: Folder, *target_tables: tables.Table) -> Merge:
    warehouse = ParquetWarehouse.scratch(inputs.spark)
    warehouse.load(inputs, *target_tables)
    return Merge(warehouse, inputs.read(tables.VACANCIES_RAW))
