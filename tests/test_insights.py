"""Tests for insight queries that parse payloads, return approximate results, or split groups across partitions."""

import bisect
import itertools
from datetime import UTC, date, datetime
from statistics import fmean

import pytest

from rolemart.insights import queries as insights
from rolemart.sources.tables import SPECIALIZATION, VACANCIES, VACANCIES_RAW
from tests.support import one_by_one
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import posting
from tests.support.one_by_one import group_rows
from tests.support.stored import run_sql_definition, read_rows, write_tables


def get_salary_midpoints(postings):
    salary_bounds = (
        [row[name] for name in ("salary_from", "salary_to") if row[name] is not None]
        for row in postings
    )
    return sorted(fmean(bounds) for bounds in salary_bounds if bounds)


def test_change_history(spark, folder, many_tasks):
    events = (
        row
        for row in one_by_one.accepted(read_rows(folder, VACANCIES_RAW))
        if row["bronze_kafka_timestamp"]
    )
    deduplicated = {tuple(one_by_one.age(row)): row for row in events}
    change_key = one_by_one.nulls_first_key(
        "title", "remote", "salary_from", "salary_to", "salary_currency"
    )
    expected = []
    for records in group_rows(deduplicated.values(), "vacancy_uid").values():
        versions = [
            list(group)
            for _, group in itertools.groupby(
                sorted(records, key=one_by_one.age), change_key
            )
        ]
        start_times = [group[0]["bronze_kafka_timestamp"] for group in versions] + [
            None
        ]
        for index, group in enumerate(versions):
            period = {
                "valid_from": start_times[index],
                "valid_to": start_times[index + 1],
            }
            expected.append(
                group[0]
                | period
                | {"version_no": index + 1, "records_count": len(group)}
            )
    assert_rows(insights.vacancy_change_history(spark, folder), expected)


def test_market_as_of_uses_only_rows_ingested_before_cutoff(spark, folder):
    expected = []
    for cutoff in (datetime(2026, month, 1, tzinfo=UTC) for month in (4, 5, 6)):
        snapshot_rows = [
            row
            for row in read_rows(folder, VACANCIES_RAW)
            if row["ingested_at"] < cutoff
        ]
        for (source,), rows in group_rows(
            one_by_one.get_current_postings(snapshot_rows), "source"
        ).items():
            salaries = get_salary_midpoints(rows)
            expected.append(
                {"as_of": cutoff.date(), "source": source, "vacancies_count": len(rows)}
                | {
                    "companies_count": len(
                        {row["company_key"] for row in rows} - {None}
                    )
                }
                | {"remote_count": sum(row["remote"] is True for row in rows)}
                | {
                    "salary_count": len(salaries),
                    "salary_avg": fmean(salaries) if salaries else None,
                }
            )
    assert_rows(insights.market_as_of(spark, folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        insights.reposted_vacancies,
        insights.skill_salary_by_currency,
        insights.company_identity_groups,
        insights.frequent_skill_sets,
        insights.similar_vacancies,
    ],
)
def test_results_are_exact_when_groups_span_partitions(
    spark, odd_folder, many_tasks, query
):
    assert_rows(
        query(spark, odd_folder), run_sql_definition(odd_folder, query.__name__)
    )


def test_percentile_rank_error_is_within_one_percent(spark, data_root, odd_folder):
    for folder in (str(data_root / "sf0.1"), odd_folder):
        postings = [row | {"all": None} for row in read_rows(folder, VACANCIES)]
        salaries_by_group = {
            (breakdown, *key): salaries
            for breakdown in ("all", "qualification", "source")
            for key, rows in group_rows(
                postings, breakdown, "salary_currency", "salary_period"
            ).items()
            if (salaries := get_salary_midpoints(rows))
        }
        actual = insights.approx_salary_quantiles(spark, folder).collect()
        assert len(actual) == len(salaries_by_group)
        for row in actual:
            salaries = salaries_by_group[tuple(row[:4])]
            assert (row.salary_count, row.salary_min, row.salary_max) == (
                len(salaries),
                salaries[0],
                salaries[-1],
            )
            for percent in (10, 25, 50, 75, 90):
                min_rank = bisect.bisect_left(salaries, row[f"p{percent}"]) + 1
                max_rank = bisect.bisect(salaries, row[f"p{percent}"])
                tolerance = len(salaries) / 100 + 1
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= len(salaries) * percent / 100
                    <= max_rank + tolerance
                )


def assert_close_estimates(estimates, folder):
    exact_by_key = group_rows(
        run_sql_definition(folder, "exact_rolling_companies"),
        "as_of",
        "specialization_key",
    )
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        (expected,) = exact_by_key[row["as_of"], row["specialization_key"]]
        assert row["vacancies_count"] == expected["vacancies_count"]
        assert (
            abs(row["companies_estimate"] - expected["companies_count"])
            <= 0.05 * expected["companies_count"]
        )


def test_rolling_company_estimates(spark, folder):
    assert_close_estimates(
        collect_rows(insights.approx_rolling_companies(spark, folder)), folder
    )


def test_high_cardinality_estimates_do_not_depend_on_row_order(spark, tmp_path_factory):
    postings = [
        posting(n, company_key=f"c{n}", specialization_key="s") for n in range(20_000)
    ]
    estimates = []
    for rows in (postings, postings[::-1]):
        folder = write_tables(
            tmp_path_factory.mktemp("order"),
            {VACANCIES: rows, SPECIALIZATION.links: rows},
        )
        estimates.append(collect_rows(insights.approx_rolling_companies(spark, folder)))
        assert_close_estimates(estimates[-1], folder)
    assert estimates[0] == estimates[1]


def test_vacancy_lifetimes_treat_active_postings_as_censored(spark, folder):
    events = (
        row
        for row in one_by_one.accepted(read_rows(folder, VACANCIES_RAW))
        if row["bronze_kafka_timestamp"]
    )
    expected = []
    for (source,), rows in group_rows(events, "source").items():
        event_dates = (
            [row["bronze_kafka_timestamp"].date() for row in group]
            for group in group_rows(rows, "vacancy_id").values()
        )
        lifetimes = [
            (
                (max(dates) - min(dates)).days + 1,
                (date(2026, 6, 1) - max(dates)).days > 14,
            )
            for dates in event_dates
        ]
        survival = 1.0
        for duration in sorted({days for days, _ in lifetimes}):
            at_risk = sum(days >= duration for days, _ in lifetimes)
            closed = lifetimes.count((duration, True))
            survival *= 1 - closed / at_risk
            expected.append(
                {
                    "source": source,
                    "days_listed": duration,
                    "at_risk_count": at_risk,
                    "closed_count": closed,
                }
                | {
                    "still_listed_count": lifetimes.count((duration, False)),
                    "survival_share": survival,
                }
            )
    assert_rows(insights.vacancy_lifetimes(spark, folder), expected)
