import pytest

from rolemart.plans import queries as plans
from rolemart.sources.tables import VACANCIES_RAW
from tests.support import one_by_one
from tests.support.compare import assert_rows
from tests.support.made_up import make_bronze_row
from tests.support.stored import read_rows, write_tables


@pytest.fixture
def bronze(folder):
    return read_rows(folder, VACANCIES_RAW)


def test_payloads_are_parsed_or_flagged(spark, folder, bronze):
    assert_rows(
        plans.parse_bronze_payloads(spark, folder), map(one_by_one.parsed, bronze)
    )


def test_parseable_records_are_cleaned_and_keyed(spark, folder, bronze):
    parseable_rows = (
        row for row in map(one_by_one.flattened, bronze) if not row["is_corrupt"]
    )
    assert_rows(plans.flatten_bronze_records(spark, folder), parseable_rows)


def test_invalid_records_are_quarantined(spark, folder, bronze):
    assert_rows(
        plans.silver_rejected_vacancies(spark, folder), one_by_one.rejected(bronze)
    )


def test_keeps_latest_version_of_each_posting(spark, folder, bronze):
    assert_rows(
        plans.silver_vacancies(spark, folder), one_by_one.get_current_postings(bronze)
    )


def test_companies(spark, folder, bronze):
    assert_rows(
        plans.silver_companies(spark, folder),
        one_by_one.companies(one_by_one.get_current_postings(bronze)),
    )


def test_links_and_dimensions(spark, folder, bronze):
    links = one_by_one.links(one_by_one.get_current_postings(bronze))
    assert_rows(plans.silver_item_links(spark, folder), links)
    assert_rows(plans.silver_item_dimensions(spark, folder), one_by_one.names(links))


def test_deduplicates_item_names_keeping_first_occurrence(spark, tmp_path):
    document = {
        "source": "a",
        "id": "1",
        "skills": ["vexo", " VEXO ", "", None, "Gribbix"],
    }
    folder = write_tables(tmp_path, {VACANCIES_RAW: [make_bronze_row(0, document)]})
    assert sorted(
        row.item_position for row in plans.silver_item_links(spark, folder).collect()
    ) == [0, 4]
    assert sorted(
        row.name for row in plans.silver_item_dimensions(spark, folder).collect()
    ) == ["Gribbix", "vexo"]


def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, odd_folder, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    configure("spark.sql.ansi.enabled", False)
    assert_rows(
        plans.silver_vacancies(spark, odd_folder),
        one_by_one.get_current_postings(read_rows(odd_folder, VACANCIES_RAW)),
    )
