"""Collector job: parse fetched pages, publish postings to the message log and route failures to the errors topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rolemart.operators.ranking import get_latest_per_key
from rolemart.plans.board import DEFAULT_BOARD, Board
from rolemart.plans.crawl import (
    FETCH_FAILED,
    NO_PAGE_CAP,
    get_collected_links,
    find_crawl_stops,
    build_crawl_pages,
)
from rolemart.plans.messages import (
    to_dead_letter_records,
    posting_document_sql,
    to_posting_records,
    rejections_to_dead_letters,
)
from rolemart.plans.pages import parse_pages
from rolemart.sources.concurrency import ensure_parallelism
from rolemart.sources.log import ERRORS_TOPIC, POSTINGS_TOPIC, Log
from rolemart.sources.scratch import materialize
from rolemart.sources.tables import LISTING_PAGES, VACANCY_PAGES, TableReader


@dataclass(frozen=True)
class Collector:
    """Publishes postings from a job board's pages. A rerun republishes them, and Silver treats them as new versions."""

    postings_log: Log
    errors_log: Log
    board: Board = DEFAULT_BOARD
    max_pages: int = NO_PAGE_CAP
    postings_topic: str = POSTINGS_TOPIC
    errors_topic: str = ERRORS_TOPIC

    def run(self, reader: TableReader) -> DataFrame:
        """Publish a posting or a dead-letter record for each link in each crawl, and return per-crawl metrics."""
        listing_pages, vacancy_pages = (
            ensure_parallelism(reader.read(table))
            for table in (LISTING_PAGES, VACANCY_PAGES)
        )
        crawl_pages = build_crawl_pages(listing_pages, self.board)
        crawls = find_crawl_stops(crawl_pages, [self.max_pages])
        outcomes = materialize(
            self._outcomes(get_collected_links(crawl_pages, crawls), vacancy_pages)
        )
        has_error = isnotnull("error")
        parse_failures = outcomes.filter(has_error).withColumn("stage", lit("parse"))
        self.errors_log.write(to_dead_letter_records(parse_failures, self.errors_topic))
        rejected = self.publish(outcomes.filter(~has_error))
        metrics = (
            outcomes.join(
                rejected.selectExpr("record_offset AS page_id", "true AS refused"),
                "page_id",
                "left",
            )
            .groupBy("crawl_id")
            .agg(
                count("*").alias("links_count"),
                count_if(~has_error).alias("parsed_count"),
                (count_if(~has_error) - count("refused")).alias("published_count"),
                (count_if(has_error) + count("refused")).alias("failed_count"),
            )
        )
        is_aborted = (col("stop_reason") == FETCH_FAILED).alias("aborted")
        return (
            crawls.select("crawl_id", is_aborted)
            .join(metrics, "crawl_id", "left")
            .fillna(0)
        )

    def publish(self, postings: DataFrame) -> DataFrame:
        """Publish each materialized ``document``, then dead-letter and return the records that the log rejects."""
        rejected = self.postings_log.publish(
            to_posting_records(postings, self.postings_topic)
        )
        self.errors_log.write(rejections_to_dead_letters(rejected, self.errors_topic))
        return rejected

    def _outcomes(self, links: DataFrame, vacancy_pages: DataFrame) -> DataFrame:
        """Return the parsed ``document`` or the ``error`` for each link.

        Pages are parsed before the join to links, so the shuffle moves documents rather than full pages. If a link
        was fetched more than once, the latest successfully parsed fetch is used.
        """
        join_keys = ["url", "crawl_id"]
        is_valid = isnull("reason")
        pages = parse_pages(vacancy_pages, self.board).withColumns(
            {"good": is_valid, "document": when(is_valid, expr(posting_document_sql()))}
        )
        return (
            links.selectExpr("crawl_id", "link AS url", "listed_at")
            .join(
                get_latest_per_key(pages, join_keys, ["good", "fetched_at", "page_id"]),
                join_keys,
                "left",
            )
            .select(
                *join_keys,
                "page_id",
                coalesce("fetched_at", "listed_at").alias("fetched_at"),
                "id",
                "document",
                lit(self.board.source).alias("source"),
                when(isnull("page_id"), "the page wasn't fetched")
                .otherwise(col("error"))
                .alias("error"),
            )
        )
