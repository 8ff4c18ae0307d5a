"""Tests for the jobs that write tables: stored output and recovery on rerun after a failure."""

from datetime import UTC, date, datetime, timedelta

import pytest

from rolemart.audits.silver import find_integrity_violations
from rolemart.jobs import queries as jobs
from rolemart.jobs.daily import StageFailed, run_daily
from rolemart.jobs.merge import Merge
from rolemart.jobs.rebuild import rebuild_gold, rebuild_silver
from rolemart.sources import tables
from rolemart.sources.folder import Folder
from rolemart.sources.tables import (
    COMPANIES,
    OVERVIEW_DAILY,
    SKILL,
    VACANCIES,
    VACANCIES_RAW,
)
from rolemart.sources.warehouse import ParquetWarehouse
from rolemart.streaming.ingest import BronzeIngestion
from tests.support import one_by_one, page_by_page
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import make_bronze_row, posting
from tests.support.one_by_one import group_rows, build_silver_tables
from tests.support.stored import run_sql_definition, read_rows, write_tables


class FailOnTableWarehouse(ParquetWarehouse):
    """A warehouse over the same tables that simulates a write failure for one of them."""

    def __init__(self, warehouse, failing_table):
        super().__init__(warehouse.spark, warehouse.location, prefix=warehouse.prefix)
        self.broken = failing_table

    def replace(self, table, df):
        if table is self.broken:
            raise OSError("no space left")
        super().replace(table, df)


def simulate_merge(target_rows, changes, key, version_key):
    """Return the merged rows, each with its merge outcome and its previous version in ``before``."""
    rows = {
        row[key]: row | {"outcome": "untouched", "before": row} for row in target_rows
    }
    for change in changes:
        existing = rows.get(change[key])
        if existing and version_key(change) <= version_key(existing):
            existing["outcome"] = "stale"
        else:
            rows[change[key]] = change | {
                "outcome": "updated" if existing else "inserted",
                "before": existing or change,
            }
    return list(rows.values())


def simulate_postings_merge(folder):
    changes = one_by_one.get_current_postings(read_rows(folder, VACANCIES_RAW))
    postings = simulate_merge(
        read_rows(folder, VACANCIES), changes, "vacancy_uid", one_by_one.age
    )
    return postings, [
        row for row in postings if row["outcome"] in ("inserted", "updated")
    ]


def test_rebuild_fully_overwrites_silver(spark, odd_folder, warehouse):
    source = Folder(spark, odd_folder)
    warehouse.load(source, VACANCIES, SKILL.links, SKILL.dimension)
    rebuild_silver(warehouse, source.read(VACANCIES_RAW).repartition(3))
    for table, expected in build_silver_tables(
        read_rows(odd_folder, VACANCIES_RAW)
    ).items():
        assert warehouse.read(table).columns == list(table.columns)
        assert_rows(
            warehouse.read(table).dropna(subset=table.stamp).drop(table.stamp), expected
        )
    assert find_integrity_violations(warehouse).isEmpty()


def test_silver_report(spark, sample_folder):
    expected = build_silver_tables(read_rows(sample_folder, VACANCIES_RAW))
    row_counts = (
        {"table_name": table.name, "row_count": len(rows)}
        for table, rows in expected.items()
    )
    assert_rows(jobs.bronze_to_silver(spark, sample_folder), row_counts)


def test_gold_report(spark, odd_folder):
    expected = []
    for table in tables.GOLD_TABLES:
        rows = run_sql_definition(
            odd_folder, f"gold_{table.name.removeprefix('vacancy_')}"
        )
        posting_count = sum(row.get("vacancies_count", 1) for row in rows)
        expected.append(
            {
                "table_name": table.name,
                "row_count": len(rows),
                "vacancies_total": posting_count,
            }
        )
    assert_rows(jobs.silver_to_gold(spark, odd_folder), expected)


def test_daily_pipeline_processes_existing_and_new_messages(spark, folder, tmp_path):
    bronze = read_rows(folder, VACANCIES_RAW) + one_by_one.to_bronze_rows(
        read_rows(folder, tables.VACANCY_LOG)
    )
    silver_folder = write_tables(
        tmp_path, {VACANCIES: one_by_one.get_current_postings(bronze)}
    )
    assert_rows(
        jobs.daily_run(spark, folder),
        run_sql_definition(silver_folder, "gold_overview_daily"),
    )


def test_daily_pipeline_stops_on_stage_failure_and_completes_on_rerun(
    spark, odd_folder, warehouse, tmp_path
):
    log = Folder(spark, odd_folder).log()
    with pytest.raises(StageFailed, match="silver"):
        run_daily(
            BronzeIngestion(
                FailOnTableWarehouse(warehouse, SKILL.links),
                log,
                ingested_at=one_by_one.INGESTED_AT,
            )
        )
    assert warehouse.read(SKILL.demand).isEmpty()

    run_daily(BronzeIngestion(warehouse, log), [SKILL.demand])
    bronze = one_by_one.to_bronze_rows(read_rows(odd_folder, tables.VACANCY_LOG))
    assert warehouse.read(VACANCIES_RAW).count() == len(bronze)
    expected = run_sql_definition(
        write_tables(tmp_path, build_silver_tables(bronze)), "gold_skill_demand"
    )
    assert_rows(warehouse.read(SKILL.demand).drop("gold_processed_at"), expected)


def test_builds_skill_mart_from_crawled_pages(spark, folder, tmp_path):
    crawls = group_rows(read_rows(folder, tables.LISTING_PAGES), "crawl_id")
    discovered_links = {
        (crawl_id, link)
        for (crawl_id,), pages in crawls.items()
        for link in page_by_page.simulate_crawl(pages)["found"]
    }
    bronze = []
    for page in map(page_by_page.outcome, read_rows(folder, tables.VACANCY_PAGES)):
        if (page["crawl_id"], page["url"]) in discovered_links and not page["reason"]:
            document = {
                name: page[name] for name in ("source", "id", "remote", "skills")
            }
            document |= {
                name: page[name] and page[name].isoformat()
                for name in ("date_posted", "published_at")
            }
            document["company"] = {
                name: page[f"company_{name}"] for name in ("id", "name", "url", "site")
            }
            document["salary"] = {
                name: page[name] for name in ("salary_from", "salary_to")
            }
            timestamps = {
                "kafka_timestamp": page["fetched_at"],
                "ingested_at": datetime(2026, 6, 30, 3, tzinfo=UTC),
            }
            bronze.append(
                make_bronze_row(0, document, kafka_offset=page["page_id"], **timestamps)
            )
    expected = run_sql_definition(
        write_tables(tmp_path, build_silver_tables(bronze)), "gold_skill_demand"
    )
    assert_rows(jobs.pages_to_skill_demand(spark, folder), expected)


def test_upserts_only_newer_postings(spark, folder):
    assert_rows(
        jobs.upsert_vacancies(spark, folder), simulate_postings_merge(folder)[0]
    )


def test_upserts_only_more_recently_seen_companies(spark, folder):
    changes = one_by_one.companies(
        one_by_one.get_current_postings(read_rows(folder, VACANCIES_RAW))
    )
    rows = simulate_merge(
        read_rows(folder, COMPANIES),
        changes,
        "company_key",
        one_by_one.nulls_first_key("last_seen_at"),
    )
    expected = (
        row
        | {
            "previous_name": (
                old_name if (old_name := row["before"]["name"]) != row["name"] else None
            )
        }
        for row in rows
    )
    assert_rows(jobs.upsert_companies(spark, folder), expected)


def test_upsert_updates_skill_links_and_names_for_merged_postings(spark, folder):
    _, upserted = simulate_postings_merge(folder)
    upserted_uids = {row["vacancy_uid"] for row in upserted}
    new_links = [link for link in one_by_one.links(upserted) if link["kind"] == "skill"]
    retained_links = [
        link
        for link in read_rows(folder, SKILL.links)
        if link["vacancy_uid"] not in upserted_uids
    ]
    name_variants = group_rows(
        read_rows(folder, SKILL.dimension) + new_links, "skill_key"
    )
    skill_names = {
        key: min(row["name"] for row in rows) for (key,), rows in name_variants.items()
    }
    expected = (
        link
        | {
            "skill_name": skill_names.get(link["skill_key"]),
            "is_new": link["vacancy_uid"] in upserted_uids,
        }
        for link in retained_links + new_links
    )
    assert_rows(jobs.upsert_skills_and_links(spark, folder), expected)


def test_merge_keeps_all_silver_tables_consistent(spark, odd_folder):
    postings, upserted = simulate_postings_merge(odd_folder)
    rebuilt = build_silver_tables(read_rows(odd_folder, VACANCIES_RAW))
    upserted_uids = {row["vacancy_uid"] for row in upserted}
    companies = group_rows(
        read_rows(odd_folder, COMPANIES) + rebuilt[COMPANIES], "company_key"
    )
    expected = rebuilt | {VACANCIES: postings, COMPANIES: companies}
    for kind in tables.ITEM_KINDS:
        new_links = [
            link for link in one_by_one.links(upserted) if link["kind"] == kind.name
        ]
        retained_links = [
            link
            for link in read_rows(odd_folder, kind.links)
            if link["vacancy_uid"] not in upserted_uids
        ]
        name_variants = group_rows(
            read_rows(odd_folder, kind.dimension) + new_links, kind.key
        )
        expected |= {
            kind.links: retained_links + new_links,
            kind.dimension: name_variants,
        }
    row_counts = (
        {"table_name": table.name, "row_count": len(rows)}
        for table, rows in expected.items()
    )
    assert_rows(jobs.upsert_silver(spark, odd_folder), row_counts)


def test_incremental_merges_match_full_rebuild_for_postings_and_links(
    spark, odd_folder, warehouse
):
    warehouse.buckets = 3
    for batch_filter in ("ingested_at > '2026-04-15'", "ingested_at <= '2026-04-15'"):
        Merge(
            warehouse,
            Folder(spark, odd_folder).read(VACANCIES_RAW).filter(batch_filter),
        ).run([SKILL], companies=False)
    rebuilt = build_silver_tables(read_rows(odd_folder, VACANCIES_RAW))
    for table in (VACANCIES, SKILL.links, tables.REJECTED_VACANCIES):
        assert_rows(warehouse.read(table).drop(table.stamp), rebuilt[table])


def test_incremental_mart_refresh_matches_full_rebuild(spark, folder, tmp_path):
    postings, upserted = simulate_postings_merge(folder)
    versions = (version for row in upserted for version in (row, row["before"]))
    affected_dates = {
        row["date_posted"] or (row["published_at"] or row["bronze_ingested_at"]).date()
        for row in versions
    }
    rebuilt = run_sql_definition(
        write_tables(tmp_path, {VACANCIES: postings}), "gold_overview_daily"
    )
    expected = (
        row | {"rewritten": row["vacancy_date"] in affected_dates} for row in rebuilt
    )
    assert_rows(jobs.refresh_overview_changed_days(spark, folder), expected)


def test_merge_recovers_from_failure_and_is_idempotent(spark, warehouse):
    unchanged_date, old_date, new_date = (
        date(2026, 2, 1) + timedelta(days) for days in range(3)
    )
    initial_rows = [
        posting("still", date_posted=unchanged_date),
        posting("moved", date_posted=old_date),
    ]
    warehouse.replace(VACANCIES, spark.createDataFrame(initial_rows, VACANCIES.schema))
    rebuild_gold(warehouse, warehouse, [OVERVIEW_DAILY])
    unchanged_files = {
        path
        for path in warehouse.read(OVERVIEW_DAILY).inputFiles()
        if str(unchanged_date) in path
    }
    updated_payload = {
        "source": "orla_jobs",
        "id": "moved",
        "date_posted": str(new_date),
        "skills": ["Vexo"],
        "company": {"id": 1},
    }
    # The truncated payload is synthetic test data.
    bronze_df = spark.createDataFrame(
        [
            make_bronze_row(1, updated_payload),
            make_bronze_row(2, "{"),
            make_bronze_row(2, "{"),
        ],
        VACANCIES_RAW.schema,
    )
    checked_tables = (
        VACANCIES,
        COMPANIES,
        SKILL.links,
        SKILL.dimension,
        OVERVIEW_DAILY,
    )

    with pytest.raises(OSError, match="no space"):
        Merge(FailOnTableWarehouse(warehouse, SKILL.dimension), bronze_df).run(
            [SKILL], overview=True
        )
    assert {row.date_posted for row in warehouse.read(VACANCIES).collect()} == {
        unchanged_date,
        old_date,
    }

    Merge(warehouse, bronze_df).run([SKILL], overview=True)
    snapshot = {table: collect_rows(warehouse.read(table)) for table in checked_tables}
    assert [len(rows) for rows in snapshot.values()] == [2, 1, 1, 1, 2]
    assert initial_rows[0]["silver_processed_at"] in {
        row["silver_processed_at"] for row in snapshot[VACANCIES]
    }
    assert unchanged_files < set(warehouse.read(OVERVIEW_DAILY).inputFiles())
    reopened_warehouse = ParquetWarehouse(
        spark, warehouse.location, prefix=f"{warehouse.prefix}next_"
    )
    assert {
        row.vacancy_date for row in reopened_warehouse.read(OVERVIEW_DAILY).collect()
    } == {unchanged_date, new_date}

    Merge(warehouse, bronze_df).run([SKILL], overview=True)
    for table, rows in snapshot.items():
        assert_rows(warehouse.read(table), rows)
    assert warehouse.read(tables.REJECTED_VACANCIES).count() == 2
