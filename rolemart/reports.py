"""Registry of audit, analysis and model reports by name. Each takes a warehouse table reader and an as-of date."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from rolemart.audits import bronze, silver
from rolemart.insights import activity, duplicates, history, pay, skills
from rolemart.models.salary import estimate_salaries
from rolemart.models.segments import assign_segments, segment_profiles
from rolemart.models.seniority import estimate_seniority
from rolemart.sources.tables import VACANCIES, VACANCIES_RAW, TableReader

_WEEK = timedelta(7)
_HALF_YEAR = timedelta(181)
_YEAR = timedelta(365)

REPORTS: dict[str, Callable[[TableReader, date], DataFrame]] = {
    "reconciliation": lambda reader, _: bronze.reconciliation(
        reader.read(VACANCIES_RAW)
    ),
    "offset-gaps": lambda reader, _: bronze.offset_gaps(reader.read(VACANCIES_RAW)),
    "ingest-lag": lambda reader, _: bronze.ingest_lag(reader.read(VACANCIES_RAW)),
    "headers": lambda reader, _: bronze.audit_headers(reader.read(VACANCIES_RAW)),
    "integrity": lambda reader, _: silver.find_integrity_violations(reader),
    "field-coverage": lambda reader, _: silver.field_coverage(reader),
    "change-history": lambda reader, _: history.change_history(
        reader.read(VACANCIES_RAW)
    ),
    "market-as-of": lambda reader, as_of: history.market_snapshots(
        reader.read(VACANCIES_RAW), [as_of]
    ),
    "lifetimes": lambda reader, as_of: history.lifetimes(
        reader.read(VACANCIES_RAW), as_of
    ),
    "open-postings": lambda reader, as_of: activity.open_postings(
        reader.read(VACANCIES), as_of - _YEAR, as_of
    ),
    "hiring-companies": lambda reader, as_of: activity.rolling_company_counts(
        reader, as_of - _HALF_YEAR, as_of
    ),
    "skill-trend": lambda reader, _: skills.monthly_trend(reader),
    "leading-skills": lambda reader, _: skills.leading_skills(reader),
    "related-skills": lambda reader, _: skills.related_skills(reader),
    "skill-sets": lambda reader, _: skills.frequent_skill_sets(reader),
    "similar-postings": lambda reader, as_of: skills.similar_postings(
        reader, as_of - _WEEK
    ),
    "skill-salaries": lambda reader, _: pay.salary_quartiles_by_item(reader),
    "salary-percentiles": lambda reader, _: pay.salary_percentiles(
        reader.read(VACANCIES)
    ),
    "reposts": lambda reader, _: duplicates.reposts(reader.read(VACANCIES)),
    "employers": lambda reader, _: duplicates.resolve_employers(reader),
    "salary-estimates": lambda reader, _: estimate_salaries(reader).rows,
    "seniority-estimates": lambda reader, _: estimate_seniority(
        reader.read(VACANCIES)
    ).rows,
    "segments": lambda reader, _: segment_profiles(reader, assign_segments(reader)),
}
