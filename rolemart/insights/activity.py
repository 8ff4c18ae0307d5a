"""Daily hiring activity metrics that can't be derived by summing counts by posting date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from rolemart.operators.stacking import union_by_name
from rolemart.plans.gold import build_posting_facts
from rolemart.sources.tables import SPECIALIZATION, VACANCIES, ItemKind, TableReader

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def open_postings(vacancies: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count open postings and hiring companies per source and day.

    A posting is open from its posting date through ``valid_through``, or indefinitely if that is null. To avoid
    exploding postings by day, counts are running sums of the start and end events of each posting and of each
    company's hiring intervals.
    """
    intervals = build_posting_facts(vacancies).withColumns(
        {
            "since": greatest("vacancy_date", lit(first_day)),
            "through": least("valid_through", lit(last_day)),
        }
    )
    events = expr("""stack(2,
            since, 1, 0, int(since = vacancy_date), 0,
            through, 0, 1, 0, int(through <=> valid_through)
        ) AS (open_date, starts, ends, opened_count, closing_count)""")
    counters = ["starts", "ends", "opened_count", "closing_count"]
    still_open = expr("sum(starts - ends)").over(
        Window.partitionBy("company_key", "source").orderBy("open_date")
    )
    company_daily_counts = (
        intervals.filter("since <= through")
        .select("company_key", "source", events)
        .groupBy("company_key", "source", "open_date")
        .agg(*map(_sum_or_zero, counters))
        .withColumn("left_open", when(isnotnull("company_key"), still_open))
        .selectExpr(
            "*",
            "int(left_open = starts - ends) AS company_starts",
            "int(left_open = 0) AS company_ends",
        )
    )
    all_dates = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = (
        vacancies.select("source").distinct().withColumn("open_date", all_dates)
    )
    daily_counts = (
        union_by_name([company_daily_counts, date_spine])
        .groupBy("open_date", "source")
        .agg(*map(_sum_or_zero, [*counters, "company_starts", "company_ends"]))
    )

    def count_active(starts: str, ends: str) -> Column:
        return F.sum(col(starts) - col(ends)).over(
            Window.partitionBy("source").orderBy("open_date")
        ) + col(ends)

    return daily_counts.select(
        "open_date",
        "source",
        count_active("starts", "ends").alias("open_count"),
        "opened_count",
        "closing_count",
        count_active("company_starts", "company_ends").alias("companies_count"),
    )


def rolling_company_counts(
    silver: TableReader,
    first_day: date,
    last_day: date,
    lookback_days: int = 30,
    kind: ItemKind = SPECIALIZATION,
) -> DataFrame:
    """Count postings and approximate distinct companies per day and item over a rolling lookback window.

    Postings are pre-aggregated to one HyperLogLog sketch per day and item, so only sketches are exploded per window.
    """
    facts = build_posting_facts(silver.read(VACANCIES))
    facts_in_range = facts.filter(
        col("vacancy_date").between(first_day - timedelta(lookback_days), last_day)
    )
    as_of_dates = sequence(
        greatest("vacancy_date", lit(first_day)),
        least(date_add("vacancy_date", lookback_days), lit(last_day)),
    )
    # A sketch's estimate depends on input order until it is merged with a full sketch, so union it with itself.
    estimate = hll_sketch_estimate(hll_union("companies", "companies"))
    return (
        silver.read(kind.links)
        .join(facts_in_range, "vacancy_uid")
        .groupBy(kind.key, "vacancy_date")
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("company_key", _HLL_LG_CONFIG_K).alias("companies"),
        )
        .withColumn("as_of", explode(as_of_dates))
        .groupBy(kind.key, "as_of")
        .agg(
            F.sum("postings").alias("vacancies_count"),
            hll_union_agg("companies").alias("companies"),
        )
        .select(
            "as_of", kind.key, "vacancies_count", estimate.alias("companies_estimate")
        )
    )


def _sum_or_zero(counter: str) -> Column:
    return zeroifnull(F.sum(counter)).alias(counter)
