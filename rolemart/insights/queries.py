"""Entry points that run each analysis on a folder of Parquet tables. Default dates are examples for H1 2026."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rolemart.insights import activity, duplicates, history, pay, skills
from rolemart.sources.folder import Folder
from rolemart.sources.tables import VACANCIES, VACANCIES_RAW


def vacancy_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's title, remote flag and salary changes, with a validity interval per version."""
    return history.change_history(Folder(spark, folder).read(VACANCIES_RAW))


def market_as_of(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] = (date(2026, 4, 1), date(2026, 5, 1), date(2026, 6, 1)),
) -> DataFrame:
    """Return point-in-time market totals as of the start of each given day."""
    return history.market_snapshots(Folder(spark, folder).read(VACANCIES_RAW), days)


def vacancy_lifetimes(
    spark: SparkSession, folder: str, today: date = date(2026, 6, 1)
) -> DataFrame:
    """Return the posting survival curve per job board, treating still-listed postings as right-censored."""
    return history.lifetimes(Folder(spark, folder).read(VACANCIES_RAW), today)


def open_vacancies_daily(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2026, 3, 1),
) -> DataFrame:
    """Count open postings and hiring companies per source and day."""
    return activity.open_postings(
        Folder(spark, folder).read(VACANCIES), first_day, last_day
    )


def approx_rolling_companies(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 9, 1),
    last_day: date = date(2026, 3, 1),
) -> DataFrame:
    """Estimate distinct hiring companies per specialization and day over a rolling 30-day lookback."""
    return activity.rolling_company_counts(Folder(spark, folder), first_day, last_day)


def skill_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each skill's monthly demand share, rank and month-over-month change."""
    return skills.monthly_trend(Folder(spark, folder))


def top_skills_per_specialization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten skills by demand per specialization, with their lift over the overall market."""
    return skills.leading_skills(Folder(spark, folder))


def related_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five related skills for each skill, ranked by Jaccard similarity."""
    return skills.related_skills(Folder(spark, folder))


def frequent_skill_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of two to four skills that frequently co-occur in postings."""
    return skills.frequent_skill_sets(Folder(spark, folder))


def similar_vacancies(
    spark: SparkSession, folder: str, since: date = date(2026, 2, 22)
) -> DataFrame:
    """Return each recent posting's top five matches from other companies, ranked by skill similarity."""
    return skills.similar_postings(Folder(spark, folder), since)


def skill_salary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact salary quartiles per skill, currency and period, with the premium over the market median."""
    return pay.salary_quartiles_by_item(Folder(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary percentiles per currency and period: overall, by qualification and by source."""
    return pay.salary_percentiles(Folder(spark, folder).read(VACANCIES))


def reposted_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs that a company reposted under a new ID."""
    return duplicates.reposts(Folder(spark, folder).read(VACANCIES))


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each company key to its resolved employer, with that employer's totals."""
    return duplicates.resolve_employers(Folder(spark, folder))
