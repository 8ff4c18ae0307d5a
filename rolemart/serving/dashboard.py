"""Queries for the market dashboard panels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnotnull, lit

from rolemart.functions.postings import salary_band_rank
from rolemart.operators.ranking import add_row_number
from rolemart.operators.stacking import merge_summaries
from rolemart.plans.gold import count_companies, aggregate_posting_metrics
from rolemart.serving.batching import (
    DEFAULT_DAYS,
    NEWEST_FIRST,
    clamp,
    optional_equals,
    in_last_days,
    rank_per_request,
    tag_by_conditions,
)
from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.tables import (
    COMPANY_DEMAND,
    ITEM_KINDS,
    OVERVIEW_DAILY,
    SALARY_DISTRIBUTION,
    VACANCIES_ENRICHED,
    ItemKind,
    Table,
    TableReader,
)

DEFAULT_LIST_SIZE, MAX_LIST_SIZE = 10, 30
RECENT_VACANCIES_LIMIT = 20

_HEADLINE_METRICS = (
    "vacancies_count",
    "companies_count",
    "remote_count",
    "remote_share",
    "salary_count",
    "salary_avg",
    "salary_median",
)
# Aggregations that roll up each metric across mart rows. Averages are unweighted, and companies aren't deduplicated.
_ROLLUP_EXPRS = {
    "company_url": "min(company_url)",
    "vacancies_count": "sum(vacancies_count)",
    "companies_count": "sum(companies_count)",
    "remote_count": "sum(remote_count)",
    "remote_share": "try_divide(sum(remote_count), sum(vacancies_count))",
    "salary_count": "sum(salary_count)",
    "salary_min": "min(salary_min)",
    "salary_max": "max(salary_max)",
    "salary_avg": "avg(salary_avg)",
    "salary_median": "avg(salary_median)",
    "last_seen_date": "max(last_seen_date)",
}
_TOP_LIST_METRICS = ("remote_share", "salary_count", "salary_avg", "last_seen_date")


@dataclass(frozen=True)
class Request:
    """Dashboard filter settings. ``days`` is clamped to 1..365 and ``limit`` to 1..30."""

    days: int = DEFAULT_DAYS
    source: str | None = None
    limit: int = DEFAULT_LIST_SIZE


@dataclass(frozen=True)
class Dashboard:
    """Builds each panel for all ``requests`` in one batch, with ``request_no`` identifying each row's request."""

    gold: TableReader
    requests: Sequence[Request] = (Request(),)
    today: date | None = None

    def panels(self) -> dict[str, DataFrame]:
        """Return all panel DataFrames, keyed by panel name."""
        return {
            "metrics": self.metrics(),
            "overview": self.overview(),
            **{kind.plural: self.top_items(kind) for kind in ITEM_KINDS},
            "companies": self.top_companies(),
            "salaries": self.salary_bands(),
            "vacancies": self.recent_vacancies(),
        }

    def load(self) -> dict[str, list[dict]]:
        """Collect all panels concurrently and return their rows in display order.

        Each panel is a top-N list or an aggregate, so it is small enough to collect to the driver.
        """

        def collect_panel(panel_df: DataFrame) -> list[dict]:
            rows = [row.asDict() for row in panel_df.collect()]
            return sorted(rows, key=lambda row: (row["request_no"], row.get("row_no")))

        panels = self.panels()
        results = run_concurrently(
            self.gold.spark,
            (partial(collect_panel, panel_df) for panel_df in panels.values()),
        )
        return dict(zip(panels, results, strict=True))

    def sources(self) -> DataFrame:
        """Return the source filter options, numbered in sort order."""
        sources_df = (
            self.gold.read(OVERVIEW_DAILY)
            .select("source")
            .filter(col("source") != "")
            .distinct()
        )
        return add_row_number(sources_df, [], ["source"]).select("row_no", "source")

    def metrics(self) -> DataFrame:
        """Compute headline metrics over postings that have a company. A request with no matches still gets a row."""
        postings_df = self._matching(VACANCIES_ENRICHED)
        requests_df = postings_df.sparkSession.range(
            1, len(self.requests) + 1, 1, 1
        ).selectExpr("int(id) AS request_no")
        summaries = [
            requests_df,
            aggregate_posting_metrics(postings_df, ["request_no"]),
            count_companies(postings_df, ["request_no"]),
        ]
        return (
            merge_summaries(summaries, ["request_no"])
            .fillna(0, ["vacancies_count", "companies_count", "salary_count"])
            .select(
                "request_no", *_HEADLINE_METRICS, "first_seen_date", "last_seen_date"
            )
        )

    def overview(self) -> DataFrame:
        """Return daily metrics per source, oldest first."""
        daily_df = rank_per_request(
            self._matching(OVERVIEW_DAILY), "request_no", ["vacancy_date", "source"]
        )
        return daily_df.select(
            "request_no", "row_no", "vacancy_date", "source", *_HEADLINE_METRICS
        )

    def chart_series(self) -> DataFrame:
        """Return the data points for the three trend charts. The salary chart omits days with a null median."""
        points = expr("""stack(3,
                'vacancies', vacancies_count, NULL, NULL,
                'remote', NULL, coalesce(remote_share, 0) * 100, NULL,
                'salary', NULL, NULL, salary_median
            ) AS (chart, vacancies_count, remote_pct, salary_median)""")
        return (
            self._matching(OVERVIEW_DAILY)
            .select("request_no", "vacancy_date", "source", points)
            .filter("chart != 'salary' OR salary_median IS NOT NULL")
            .select(
                "request_no",
                "chart",
                "vacancy_date",
                "source",
                "vacancies_count",
                "remote_pct",
                "salary_median",
            )
        )

    def top_items(self, kind: ItemKind) -> DataFrame:
        """Return the most in-demand skills, specializations or locations, aggregated by name across sources."""
        items_df = self._matching(kind.demand).withColumnRenamed(kind.label, "name")
        return self._top_list(
            items_df, "name", ("vacancies_count", "companies_count", *_TOP_LIST_METRICS)
        )

    def top_companies(self) -> DataFrame:
        """Return the companies with the most postings, aggregated by name across company keys and sources."""
        metrics = ("company_url", "vacancies_count", "remote_count", *_TOP_LIST_METRICS)
        return self._top_list(self._matching(COMPANY_DEMAND), "company_name", metrics)

    def salary_bands(self) -> DataFrame:
        """Return the salary histogram per currency and period, in ascending band order."""
        unit_cols = ["salary_currency", "salary_period"]
        metrics = (
            "vacancies_count",
            "salary_min",
            "salary_max",
            "salary_avg",
            "salary_median",
        )
        bands_df = (
            self._matching(SALARY_DISTRIBUTION)
            .filter(isnotnull("salary_bucket"))
            .fillna("unknown", unit_cols)
            .groupBy("request_no", "salary_bucket", *unit_cols)
            .agg(*map(_roll_up_metric, metrics))
            .withColumn("band_place", expr(salary_band_rank("salary_bucket")))
        )
        ranked_df = rank_per_request(
            bands_df, "request_no", ["band_place", "-vacancies_count", *unit_cols]
        )
        return ranked_df.select(
            "request_no", "row_no", "salary_bucket", *unit_cols, *metrics
        )

    def recent_vacancies(self) -> DataFrame:
        """Return the latest postings, formatted for display.

        The small set of UIDs is collected first, so only those postings are enriched.
        """
        limits = [RECENT_VACANCIES_LIMIT] * len(self.requests)
        postings_df = self._matching(VACANCIES_ENRICHED)
        latest_uid_rows = (
            rank_per_request(postings_df, "request_no", NEWEST_FIRST, limits)
            .select("vacancy_uid")
            .collect()
        )
        latest_df = postings_df.filter(
            col("vacancy_uid").isin([uid for (uid,) in latest_uid_rows])
        )
        return rank_per_request(latest_df, "request_no", NEWEST_FIRST, limits).select(
            *(
                "request_no",
                "row_no",
                "vacancy_date",
                "source",
                "title",
                "company_name",
                "remote",
            ),
            *("salary_from", "salary_to", "salary_currency", "salary_period"),
            *(
                concat_ws(", ", column).alias(column)
                for column in ("skills", "specializations")
            ),
            coalesce("human_city_names", "short_geo", lit("")).alias("location"),
            "url",
        )

    def _matching(self, table: Table) -> DataFrame:
        """Read and tag the rows matching each request. The lookback window applies to tables with a posting date."""
        conditions = [
            optional_equals("source", request.source) for request in self.requests
        ]
        if "vacancy_date" in table.columns:
            date_filters = (
                in_last_days(request.days, self.today) for request in self.requests
            )
            conditions = [
                source_filter & date_filter
                for source_filter, date_filter in zip(
                    conditions, date_filters, strict=True
                )
            ]
        return tag_by_conditions(self.gold.read(table), "request_no", conditions)

    def _top_list(
        self, df: DataFrame, name_col: str, metrics: Sequence[str]
    ) -> DataFrame:
        aggregated_df = (
            df.filter(isnotnull(name_col))
            .groupBy(name_col, "request_no")
            .agg(*map(_roll_up_metric, metrics))
        )
        limits = [clamp(request.limit, MAX_LIST_SIZE) for request in self.requests]
        top_df = rank_per_request(
            aggregated_df, "request_no", ["-vacancies_count", name_col], limits
        )
        return top_df.select("request_no", "row_no", name_col, *metrics)


def _roll_up_metric(figure: str) -> Column:
    return expr(f"{_ROLLUP_EXPRS[figure]} AS {figure}")
