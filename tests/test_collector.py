import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from rolemart.audits.dead_letters import backlog
from rolemart.jobs import queries as jobs
from rolemart.jobs.collect import Collector
from rolemart.plans import crawl
from rolemart.plans import queries as plans
from rolemart.plans.board import Board
from rolemart.sources.folder import Folder
from rolemart.sources.log import ParquetLog
from rolemart.sources.tables import (
    LISTING_PAGES,
    POSTING_DOCUMENT,
    VACANCY_LOG,
    VACANCY_PAGES,
)
from tests.support import page_by_page
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import STORED_AT
from tests.support.one_by_one import group_rows, parsed
from tests.support.stored import read_rows, write_tables

HEADERS = {
    "source": "orla_jobs",
    "schema_version": "1",
    "content_type": "application/json",
}
SMALL_BOARD = Board("small", "http://small.example/", "job", "/j/", "more")


class FailOnKeyLog(ParquetLog):
    """Log that fails any write containing the key ``banned``, raising inside the Spark task that processes it."""

    def write(self, records):
        super().write(
            records.filter(
                "assert_true(string(record_key) != 'banned', 'against policy') IS NULL"
            )
        )


@pytest.fixture(scope="session")
def outcomes(folder):
    return [page_by_page.outcome(page) for page in read_rows(folder, VACANCY_PAGES)]


@pytest.fixture(scope="session")
def crawls(folder):
    return {
        crawl_id: pages
        for (crawl_id,), pages in group_rows(
            read_rows(folder, LISTING_PAGES), "crawl_id"
        ).items()
    }


def listing(page_no, job_ids, more=True, status=200):
    html = (
        "".join(f"<a class=job href=/j/{job_id}>" for job_id in job_ids)
        + "<a class=more href>" * more
    )
    return (page_no * 1000 + status, 1, page_no, "list", STORED_AT, status, html)


def test_listing_links(spark, folder):
    expected = (
        page | {"link_no": link_no, "link": link}
        for page in read_rows(folder, LISTING_PAGES)
        for link_no, link in enumerate(page_by_page.links(page), start=1)
    )
    assert_rows(plans.listing_links(spark, folder), expected)


def test_link_frontier_matches_sequential_crawl(spark, folder, crawls):
    expected = (
        {"crawl_id": crawl_id, "link": link, "page_no": page_no, "link_rank": rank}
        for crawl_id, pages in crawls.items()
        for rank, (link, page_no) in enumerate(
            page_by_page.simulate_crawl(pages)["found"].items(), start=1
        )
    )
    assert_rows(plans.link_frontier(spark, folder), expected)


def test_stop_reasons(spark, folder, crawls):
    expected = (
        {"crawl_id": crawl_id, "max_pages": max_pages}
        | page_by_page.simulate_crawl(pages, max_pages)
        for crawl_id, pages in crawls.items()
        for max_pages in (0, 1, 5)
    )
    assert_rows(plans.crawl_stop_reasons(spark, folder), expected)


def test_ranks_links_of_long_crawl_across_partitions(spark, many_tasks):
    pages = [
        listing(n, ["pinned", n, n - 1], more=n != 900) for n in range(-1, 1000)
    ] + [listing(5, [], status=503)]
    crawl_pages_df = crawl.build_crawl_pages(
        spark.createDataFrame(pages, LISTING_PAGES.schema), SMALL_BOARD
    )
    ranked_links = [
        row.link
        for row in crawl.rank_links(crawl_pages_df).orderBy("link_rank").collect()
    ]
    assert ranked_links == [
        f"http://small.example/j/{job_id}"
        for job_id in ["pinned", 1, 0, *range(2, 901)]
    ]


def test_extracts_embedded_json_blocks(spark, folder):
    pages = (
        page for page in read_rows(folder, VACANCY_PAGES) if page["html"] is not None
    )
    assert_rows(
        plans.page_json_blocks(spark, folder),
        (page | page_by_page.blocks(page["html"]) for page in pages),
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.extract_postings,
        plans.extract_posting_details,
        plans.extract_locations,
        plans.extract_salaries,
        plans.description_to_text,
    ],
)
def test_extracts_fields_from_valid_pages(spark, folder, outcomes, query):
    assert_rows(query(spark, folder), (page for page in outcomes if not page["reason"]))


def test_invalid_pages_become_dead_letters(spark, folder, outcomes):
    dead_letters_df = jobs.collector_dead_letters(spark, folder)
    assert_rows(
        dead_letters_df.filter("error != ''").drop("error"),
        (page for page in outcomes if page["reason"]),
    )


def test_published_records_contain_all_posting_fields(spark, folder, outcomes):
    valid_pages = {page["page_id"]: page for page in outcomes if not page["reason"]}
    records = collect_rows(jobs.publish_log_records(spark, folder))
    assert sorted(record["page_id"] for record in records) == sorted(valid_pages)
    for record in records:
        page, document = valid_pages[record["page_id"]], json.loads(
            record["record_value"]
        )
        assert (record["topic"], record["record_key"]) == ("vacancies.raw", page["id"])
        assert [tuple(header.values()) for header in record["headers"]] == list(
            HEADERS.items()
        )
        assert document.keys() == POSTING_DOCUMENT.keys()
        assert not parsed({"payload": record["record_value"]})["is_corrupt"]
        document |= document.pop("salary")
        document |= {
            f"company_{name}": value for name, value in document.pop("company").items()
        }
        for name, field_type in {
            "date_posted": date,
            "valid_through": date,
            "published_at": datetime,
        }.items():
            document[name] = document[name] and field_type.fromisoformat(document[name])
        assert document == {name: page[name] for name in document}


def test_oversized_postings_become_dead_letters(spark, folder, outcomes):
    sizes = {
        row.page_id: len(row.record_value.encode())
        for row in jobs.publish_log_records(spark, folder).collect()
    }
    limit = sorted(sizes.values())[len(sizes) // 2]
    dead_letter_fields = {
        "topic": "vacancies.errors",
        "record_key": None,
        "stage": "publish",
        "error": True,
    }
    expected = (
        page
        | {
            "vacancy_id": page["id"],
            "topic": "vacancies.raw",
            "record_key": page["id"],
            "stage": None,
            "error": None,
        }
        | (dead_letter_fields if sizes[page["page_id"]] > limit else {})
        for page in outcomes
        if not page["reason"]
    )
    assert_rows(
        jobs.publish_dead_letters(spark, folder, limit).withColumn(
            "error", expr("error != ''")
        ),
        expected,
    )


def test_publish_raises_when_log_rejects_all_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rolemart.sources.log._REFUSALS_OF_A_DEAD_LOG", 1)
    banned_rows = [("t", 0, n, None, -1, b"banned", b"", None) for n in range(3)]
    records_df = spark.createDataFrame(banned_rows, VACANCY_LOG.schema)
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory|Mkdirs"):
        ParquetLog(f"{tmp_path}/file/log").publish(records_df)
    with pytest.raises(Exception, match="against policy"):
        FailOnKeyLog(f"{tmp_path}/log").publish(records_df.coalesce(1))


def test_crawl_counters(spark, folder, crawls, outcomes):
    valid_page_keys = {
        (page["crawl_id"], page["url"]) for page in outcomes if not page["reason"]
    }
    expected = []
    for crawl_id, pages in crawls.items():
        result = page_by_page.simulate_crawl(pages)
        published = sum((crawl_id, link) in valid_page_keys for link in result["found"])
        failed = len(result["found"]) - published
        counts = {
            "parsed_count": published,
            "published_count": published,
            "failed_count": failed,
        }
        expected.append(
            result
            | counts
            | {"crawl_id": crawl_id, "aborted": result["stop_reason"] == "fetch_failed"}
        )
    assert_rows(jobs.collect_vacancies(spark, folder), expected)


def test_routes_each_link_to_posting_log_or_error_log(spark, tmp_path):
    def make_page(page_id, job_id, content):
        html = f"<script type=application/ld+json>{content}</script>"
        return (page_id, 1, f"http://small.example/j/{job_id}", STORED_AT, 200, html)

    listings = [
        listing(1, ["fine", "huge", "banned"]),
        listing(2, ["broken", "absent", "gone", "retried"]),
    ]
    listings.append(listing(3, ["capped"]))
    # The truncated JSON documents are synthetic test data.
    pages = [
        *(
            make_page(1, "fine", "{}"),
            make_page(2, "huge", json.dumps({"title": "x" * 2000})),
            make_page(3, "broken", "{"),
        ),
        *(
            make_page(4, "retried", "{}"),
            make_page(5, "retried", "{"),
            make_page(6, "capped", "{}"),
            make_page(7, "unlinked", "{}"),
        ),
        make_page(8, "banned", "{}"),
    ]
    posting_log = FailOnKeyLog(f"{tmp_path}/postings", max_record_bytes=1500)
    error_log = ParquetLog(f"{tmp_path}/errors")
    inputs = {LISTING_PAGES: listings, VACANCY_PAGES: pages}
    rows = {
        table: [dict(zip(table.columns, row, strict=True)) for row in inputs[table]]
        for table in inputs
    }
    counters_df = Collector(posting_log, error_log, SMALL_BOARD, max_pages=2).run(
        Folder(spark, write_tables(tmp_path, rows))
    )

    assert [tuple(row) for row in counters_df.collect()] == [(1, False, 7, 4, 2, 5)]
    assert sorted(
        row.record_key for row in posting_log.read(spark, "vacancies.raw").collect()
    ) == [b"fine", b"retried"]
    error_records = error_log.read(spark, "vacancies.errors").collect()
    assert {row.record_key for row in error_records} == {None}
    dead_letters = [json.loads(row.record_value) for row in error_records]
    assert all(entry["error"] and entry["source"] == "small" for entry in dead_letters)
    failures = (
        (entry["stage"], entry["url"].rpartition("/")[2], entry.get("vacancy_id"))
        for entry in dead_letters
    )
    assert Counter(failures) == {
        ("publish", "huge", "huge"): 1,
        ("parse", "broken", None): 1,
        ("parse", "absent", None): 1,
        ("parse", "gone", None): 1,
        ("publish", "banned", "banned"): 1,
    }
    assert sum("against policy" in entry["error"] for entry in dead_letters) == 1
    assert len({row.record_offset for row in error_records}) == len(error_records)

    document = json.dumps(
        {"source": "small", "id": "absent", "url": "http://small.example/j/absent"}
    ).encode()
    later_record = (
        "vacancies.raw",
        0,
        9,
        STORED_AT + timedelta(1),
        0,
        b"absent",
        document,
        None,
    )
    recovered_df = backlog(
        spark.createDataFrame([*error_records, later_record], VACANCY_LOG.schema)
    ).filter("recovered")
    assert [row.url for row in recovered_df.collect()] == [
        "http://small.example/j/absent"
    ]
