"""Tests for archival and erasure: rows removed from each table and failure recovery without data loss."""

from datetime import UTC, datetime, timedelta

import pytest

from rolemart.jobs import queries as jobs
from rolemart.jobs.rebuild import rebuild_silver
from rolemart.jobs.retention import archive_versions, erase_companies
from rolemart.sources import tables
from rolemart.sources.tables import VACANCIES, VACANCIES_ARCHIVE, VACANCIES_RAW
from rolemart.sources.warehouse import ParquetWarehouse
from rolemart.streaming.ingest import import_bronze
from tests.support import one_by_one
from tests.support.compare import assert_rows
from tests.support.made_up import STORED_AT, make_bronze_row
from tests.support.one_by_one import digest, group_rows
from tests.support.stored import run_sql_definition, read_rows, write_tables

POSITION_COLUMNS = ("kafka_topic", "kafka_partition", "kafka_offset", "ingested_at")


class FailDuringOverwriteWarehouse(ParquetWarehouse):
    """A warehouse that simulates a crash between deleting Bronze partitions and rewriting them."""

    def replace_partitions(self, table, df):
        if table is not VACANCIES_RAW:
            return super().replace_partitions(table, df)
        self.remove_partitions(
            table, df.select(*table.partition_by).distinct().collect()
        )
        raise OSError("lost the machine")


@pytest.fixture
def dying(spark, warehouse):
    """Load three days of Bronze data and return a warehouse over the same tables that fails mid-overwrite."""

    def make_version(offset, day, posting_id, company_id):
        document = {
            "source": "a",
            "id": posting_id,
            "company": {"id": company_id},
            "skills": ["Vexo"],
        }
        return make_bronze_row(offset, document, ingested_at=STORED_AT + timedelta(day))

    # The truncated payloads are synthetic test data.
    rejected = [
        make_bronze_row(offset, "{", event_key=key)
        for offset, key in ((7, "moved"), (8, "other"))
    ]
    versions = [
        make_version(1, 0, "moved", 1),
        *[make_version(2, 1, "moved", 2)] * 2,
        make_version(5, 1, "moved", 2),
        make_version(3, 2, "moved", 2),
    ]
    bronze_df = spark.createDataFrame(
        [*versions, make_version(6, 1, "other", 2), *rejected], VACANCIES_RAW.schema
    )
    import_bronze(warehouse, bronze_df)
    return FailDuringOverwriteWarehouse(
        spark, warehouse.location, prefix=warehouse.prefix
    )


def offsets(warehouse, table, column="kafka_offset"):
    return sorted(row[column] for row in warehouse.read(table).collect())


def test_only_old_superseded_versions_are_archived(spark, folder):
    bronze = read_rows(folder, VACANCIES_RAW)
    referenced_positions = group_rows(
        one_by_one.get_current_postings(bronze) + one_by_one.rejected(bronze),
        *(f"bronze_{column}" for column in POSITION_COLUMNS),
    )
    expected = (
        rows[0]
        | {
            "stored_in": (
                "bronze"
                if key in referenced_positions
                or key[3] >= datetime(2026, 5, 1, tzinfo=UTC)
                else "archive"
            )
        }
        | {
            "copies_count": len(rows),
            "payload_bytes": (
                None
                if (payload := rows[0]["payload"]) is None
                else len(payload.encode())
            ),
        }
        for key, rows in group_rows(bronze, *POSITION_COLUMNS).items()
    )
    assert_rows(jobs.archive_bronze_versions(spark, folder), expected)


def test_interrupted_archival_resumes_without_data_loss_or_duplicates(warehouse, dying):
    cutoff = STORED_AT + timedelta(2)
    recent_files = {
        path
        for path in warehouse.read(VACANCIES_RAW).inputFiles()
        if str(cutoff.date()) in path
    }
    with pytest.raises(OSError, match="lost the machine"):
        archive_versions(dying, cutoff)
    assert archive_versions(warehouse, cutoff) == 0
    reopened_warehouse = ParquetWarehouse(
        warehouse.spark, warehouse.location, prefix=f"{warehouse.prefix}next_"
    )
    assert (
        offsets(reopened_warehouse, VACANCIES_RAW),
        offsets(reopened_warehouse, VACANCIES_ARCHIVE),
    ) == ([3, 5, 6, 7, 8], [1, 2, 2])
    assert recent_files and recent_files < set(
        reopened_warehouse.read(VACANCIES_RAW).inputFiles()
    )


def test_interrupted_erasure_resumes_and_cascades_to_archive_and_quarantine(
    warehouse, dying
):
    rebuild_silver(warehouse, warehouse.read(VACANCIES_RAW))
    archive_versions(warehouse, STORED_AT + timedelta(1))
    with pytest.raises(OSError, match="lost the machine"):
        erase_companies(dying, [digest("a", "1")])
    erase_companies(warehouse, [digest("a", "1")])
    assert (
        offsets(warehouse, VACANCIES_RAW),
        offsets(warehouse, VACANCIES_ARCHIVE),
    ) == ([6, 8], [])
    assert offsets(warehouse, tables.REJECTED_VACANCIES, "bronze_kafka_offset") == [8]
    for table in (VACANCIES, tables.SKILL.links, tables.VACANCIES_ENRICHED):
        assert offsets(warehouse, table, "vacancy_id") == ["other"]
    assert not any(erase_companies(warehouse, [digest("a", "1")]).values())


def test_erasure_report(spark, sample_folder, tmp_path):
    company_key = digest("orla_jobs", "1001")
    initial_rows = {
        table: read_rows(sample_folder, table)
        for table in (VACANCIES_RAW, *tables.SILVER_TABLES[:-1])
    }
    keyed_bronze = [
        row | one_by_one.flattened(row) for row in initial_rows[VACANCIES_RAW]
    ]
    company_rows = [
        row
        for row in initial_rows[VACANCIES] + keyed_bronze
        if row["company_key"] == company_key and row["vacancy_uid"]
    ]
    erased_uids, erased_ids = (
        {row[name] for row in company_rows} for name in ("vacancy_uid", "vacancy_id")
    )

    def is_retained(row):
        matches_event_key = (
            not row.get("vacancy_uid") and row.get("event_key") in erased_ids
        )
        return not (
            row.get("company_key") == company_key
            or row.get("vacancy_uid") in erased_uids
            or matches_event_key
        )

    retained_rows = {
        table: list(filter(is_retained, rows))
        for table, rows in (initial_rows | {VACANCIES_RAW: keyed_bronze}).items()
    }
    counts = {
        table: (len(rows), len(initial_rows[table]) - len(rows), None)
        for table, rows in retained_rows.items()
    }
    write_tables(tmp_path, retained_rows)
    for table in tables.GOLD_TABLES:
        rows = run_sql_definition(
            str(tmp_path), f"gold_{table.name.removeprefix('vacancy_')}"
        )
        counts[table] = (
            len(rows),
            None,
            sum(row.get("vacancies_count", 1) for row in rows),
        )
    expected = sorted(
        (table.layer, table.name, *metrics) for table, metrics in counts.items()
    )
    assert (
        company_rows
        and sorted(jobs.erase_company(spark, sample_folder).collect()) == expected
    )
