"""Posting link discovery from a job board's paginated listings.

A crawler reads pages sequentially from page 1 until a page has no new links or no next page. This module processes
all pages of all crawls at once: a link counts as new on the lowest-numbered page that contains it, and a crawl stops
on the lowest-numbered page that meets a stop condition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, min_by, size

from rolemart.functions import first_matching_label, literal
from rolemart.functions.html import has_link, extract_hrefs
from rolemart.functions.urls import origin
from rolemart.operators.columns import with_columns
from rolemart.operators.joins import join_summary
from rolemart.operators.ranking import get_latest_per_key
from rolemart.operators.running import RunningAggregate, with_running_aggregates
from rolemart.operators.stacking import union_by_name
from rolemart.plans.board import DEFAULT_BOARD, FETCH_SUCCEEDED, Board
from rolemart.sources.scratch import materialize

NO_PAGE_CAP = 0
FETCH_FAILED = "fetch_failed"
# Stop conditions in priority order; the first match is reported as the reason.
_STOP_REASONS = {
    FETCH_FAILED: "NOT fetched",
    "no_new_links": "size(new_links) = 0",
    "max_pages": "page_no = max_pages",
    "no_next_page": "NOT has_next",
}
_PAGES_PER_BLOCK = 256


def extract_page_links(pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Extract the distinct posting links from each fetched page, numbered from 1 in order of appearance."""
    links = pages.selectExpr(
        "*", f"posexplode({_posting_links_sql(board)}) AS (place, link)"
    )
    return links.selectExpr(
        "page_id", "crawl_id", "page_no", "place + 1 AS link_no", "link"
    )


def build_crawl_pages(pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Build one row per crawl and page, with ``fetched``, ``listed_at`` (fetch time), ``has_next`` and ``new_links``.

    Page 1 and the page after each input page get a row even if they are missing, since a crawler may request them.
    """
    parsed_pages = _parse_listing_pages(pages, board)
    first_occurrences = (
        parsed_pages.selectExpr(
            "crawl_id", "page_no", "posexplode(links) AS (place, link)"
        )
        .groupBy("link", "crawl_id")
        .agg(
            F.min("page_no").alias("page_no"), min_by("place", "page_no").alias("place")
        )
        .selectExpr("crawl_id", "page_no", "struct(place, link) AS sighting")
    )
    expected_pages = pages.selectExpr(
        "crawl_id", "explode(array(1, try_add(page_no, 1))) AS page_no"
    ).filter("page_no > 0")
    return materialize(
        union_by_name([parsed_pages, first_occurrences, expected_pages])
        .groupBy("crawl_id", "page_no")
        .agg(
            expr("bool_or(fetched IS TRUE) AS fetched"),
            expr("max(fetched_at) AS listed_at"),
            expr("bool_or(has_next IS TRUE) AS has_next"),
            expr("sort_array(collect_list(sighting)).link AS new_links"),
        )
    )


def find_crawl_stops(
    crawl_pages: DataFrame, page_caps: Sequence[int] = (NO_PAGE_CAP,)
) -> DataFrame:
    """Find the stop page and stop reason for each crawl and page cap. Reaching a missing page aborts the crawl."""
    return (
        crawl_pages.withColumn("max_pages", explode(lit(list(page_caps))))
        .withColumn("reason", expr(first_matching_label(_STOP_REASONS)))
        .filter("reason IS NOT NULL")
        .groupBy("crawl_id", "max_pages")
        .agg(
            F.min("page_no").alias("stop_page"),
            min_by("reason", "page_no").alias("stop_reason"),
        )
    )


def count_crawl_links(crawl_pages: DataFrame, page_caps: Sequence[int]) -> DataFrame:
    """Return the result of ``find_crawl_stops`` with each crawl's collected link count, or 0 if it was aborted."""
    stops = find_crawl_stops(crawl_pages, page_caps)
    links_count = expr(
        f"sum(IF(stop_reason = '{FETCH_FAILED}', 0, size(new_links))) AS links_count"
    )
    return (
        _filter_visited_pages(crawl_pages, stops)
        .groupBy(*stops.columns)
        .agg(links_count)
    )


def get_collected_links(crawl_pages: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per collected ``link``, excluding aborted crawls.

    Each row includes its page's columns and ``place``, the link's 0-based position in ``new_links``.
    """
    completed_crawls = stops.filter(col("stop_reason") != FETCH_FAILED)
    return _filter_visited_pages(crawl_pages, completed_crawls).selectExpr(
        "*", "posexplode(new_links) AS (place, link)"
    )


def rank_links(crawl_pages: DataFrame, max_pages: int = NO_PAGE_CAP) -> DataFrame:
    """Rank each crawl's collected links in discovery order, starting from 1."""
    pages_with_blocks = crawl_pages.selectExpr(
        "*", f"page_no DIV {_PAGES_PER_BLOCK} AS block"
    )
    pages_with_offsets = with_running_aggregates(
        pages_with_blocks,
        ["crawl_id"],
        ["page_no"],
        links_before=RunningAggregate(F.sum, size("new_links")),
    )
    links = get_collected_links(
        pages_with_offsets, find_crawl_stops(crawl_pages, [max_pages])
    )
    return links.selectExpr(
        "crawl_id",
        "link",
        "page_no",
        "zeroifnull(links_before) + place + 1 AS link_rank",
    )


def _filter_visited_pages(crawl_pages: DataFrame, stops: DataFrame) -> DataFrame:
    return join_summary(crawl_pages, stops, ["crawl_id"]).filter("page_no <= stop_page")


def _posting_links_sql(board: Board) -> str:
    hrefs = extract_hrefs("html", board.posting_link_class)
    paths = f"array_distinct(filter({hrefs}, href -> startswith(href, {literal(board.posting_path)})))"
    return f"IF({FETCH_SUCCEEDED}, transform({paths}, path -> {literal(origin(board.base_url))} || path), array())"


def _parse_listing_pages(pages: DataFrame, board: Board) -> DataFrame:
    """Parse listing pages and deduplicate by crawl and page number, preferring the latest successful fetch."""
    parsed_pages = with_columns(
        pages.filter("page_no > 0"),
        {
            "fetched": FETCH_SUCCEEDED,
            "has_next": has_link("html", board.next_page_class),
            "links": _posting_links_sql(board),
        },
    )
    return get_latest_per_key(
        parsed_pages, ["crawl_id", "page_no"], ["fetched", "fetched_at", "page_id"]
    )
