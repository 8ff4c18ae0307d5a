"""Salary statistics grouped by currency and pay period, which the demand marts don't distinguish."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    percentile_approx,
    when,
)

from rolemart.operators.running import compute_exact_quantiles
from rolemart.operators.stacking import union_by_name
from rolemart.plans.gold import get_item_labels, build_posting_facts
from rolemart.sources.tables import SKILL, VACANCIES, ItemKind, TableReader

_SALARY_UNIT_COLUMNS = ("salary_currency", "salary_period")
_QUARTILES = {"salary_p25": 0.25, "salary_median": 0.5, "salary_p75": 0.75}
_PERCENTILES = (10, 25, 50, 75, 90)
# Limits the relative rank error of each approximate percentile to 1 / 1,000.
_PERCENTILE_ACCURACY = 1_000


def salary_quartiles_by_item(silver: TableReader, kind: ItemKind = SKILL) -> DataFrame:
    """Compute exact salary quartiles per item, currency and period, with ``premium`` as item median / market median."""
    salaries = _postings_with_salary(silver.read(VACANCIES)).select(
        "vacancy_uid", *_SALARY_UNIT_COLUMNS, "salary_midpoint"
    )
    item_salaries = (
        silver.read(kind.links)
        .select("vacancy_uid", kind.key)
        .join(salaries, "vacancy_uid")
    )
    # Include the overall market as an extra group with a null item key.
    quartiles = compute_exact_quantiles(
        union_by_name([item_salaries, salaries]),
        [kind.key, *_SALARY_UNIT_COLUMNS],
        "salary_midpoint",
        _QUARTILES,
    )
    # The window runs over aggregated quartiles, one row per item.
    market_median = F.max(when(isnull(kind.key), col("salary_median"))).over(
        Window.partitionBy(*_SALARY_UNIT_COLUMNS)
    )
    return (
        quartiles.withColumn("market_median", market_median)
        .filter(isnotnull(kind.key))
        .join(get_item_labels(silver, kind), kind.key, "left")
        .selectExpr(
            *(
                kind.key,
                *_SALARY_UNIT_COLUMNS,
                kind.label,
                "values_count AS salary_count",
                *_QUARTILES,
                "market_median",
            ),
            "try_divide(salary_median, market_median) AS premium",
        )
    )


def salary_percentiles(vacancies: DataFrame) -> DataFrame:
    """Estimate salary percentiles per currency and period in one pass: overall, by qualification and by source."""
    breakdowns = expr(
        "stack(3, 'all', NULL, 'qualification', qualification, 'source', source) AS (breakdown, group_value)"
    )
    probabilities = [percent / 100 for percent in _PERCENTILES]
    return (
        _postings_with_salary(vacancies)
        .select(breakdowns, *_SALARY_UNIT_COLUMNS, "salary_midpoint")
        .groupBy("breakdown", "group_value", *_SALARY_UNIT_COLUMNS)
        .agg(
            count("*").alias("salary_count"),
            F.min("salary_midpoint").alias("salary_min"),
            F.max("salary_midpoint").alias("salary_max"),
            percentile_approx(
                "salary_midpoint", probabilities, _PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .withColumns(
            {
                f"p{percent}": col("found")[index]
                for index, percent in enumerate(_PERCENTILES)
            }
        )
        .drop("found")
    )


def _postings_with_salary(vacancies: DataFrame) -> DataFrame:
    return build_posting_facts(vacancies).filter(isnotnull("salary_midpoint"))
