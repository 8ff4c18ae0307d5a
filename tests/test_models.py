import math
from collections import Counter
from statistics import fmean, median

import pytest

from rolemart.models import queries as models
from rolemart.models.salary import estimate_salaries
from rolemart.models.segments import assign_segments, segment_profiles
from rolemart.models.seniority import estimate_seniority
from rolemart.sources.folder import Folder
from rolemart.sources.tables import ITEM_KINDS, SKILL, VACANCIES
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import posting
from tests.support.one_by_one import group_rows
from tests.support.stored import read_rows, write_tables

EMPTY_ITEM_TABLES = {
    table: [] for kind in ITEM_KINDS for table in (kind.links, kind.dimension)
}


@pytest.fixture
def large(spark, data_root):
    return Folder(spark, str(data_root / "sf0.1"))


def is_held_out(row):
    return row["vacancy_uid"][-1] in "012"


def split_train_test(estimates):
    splits = group_rows(collect_rows(estimates.rows), "role")
    train, test = splits["train",], splits["test",]
    assert all(map(is_held_out, test))
    assert not any(map(is_held_out, train))
    return train, test


def test_salary_model_outperforms_median_baseline(large):
    estimates = estimate_salaries(large)
    train, test = split_train_test(estimates)
    median_salary = median(row["stated_salary"] for row in train)
    model_error = fmean(
        abs(math.log(row["estimated_salary"] / row["stated_salary"])) for row in test
    )
    baseline_error = fmean(
        abs(math.log(median_salary / row["stated_salary"])) for row in test
    )
    assert model_error <= 0.6 * baseline_error
    assert (
        estimates.score.model_error,
        estimates.score.baseline_error,
    ) == pytest.approx((model_error, baseline_error), rel=0.01)
    assert (
        estimates.rows.schema["estimated_salary"].metadata["model_error"]
        == estimates.score.model_error
    )


def test_rare_skills_increase_salary_estimate_cumulatively(spark, tmp_path, capsys):
    def make_salary_posting(posting_id, skills, uid_suffix="f"):
        amount = (
            100 * 2 ** sum(skill.startswith("rare") for skill in skills)
            if uid_suffix == "f"
            else None
        )
        salary_fields = {
            "salary_from": amount,
            "salary_currency": "RUR",
            "salary_period": "MONTH",
        }
        return posting(
            posting_id,
            vacancy_uid=f"{posting_id}{uid_suffix}",
            skills=skills,
            **salary_fields,
        )

    rare_skills = {n: [f"rare {n % 2}"] for n in range(0, 1500, 63)}
    train = [
        make_salary_posting(
            n,
            [f"common {(n + step * 50) % 500}" for step in range(10)]
            + rare_skills.get(n, []),
        )
        for n in range(1500)
    ]
    unlabelled = [
        make_salary_posting(n, ["common 1", "rare 0", "rare 1"][: n + 1], "x")
        for n in range(3)
    ]
    links = [
        row | {"skill_key": skill}
        for row in train + unlabelled
        for skill in row["skills"]
    ]
    folder = write_tables(
        tmp_path,
        EMPTY_ITEM_TABLES | {VACANCIES: train + unlabelled, SKILL.links: links},
    )
    estimates_df = models.salary_estimates(spark, folder).filter("role = 'unlabelled'")
    base_salary, one_rare_salary, two_rare_salary = (
        row.estimated_salary for row in sorted(estimates_df.collect())
    )
    assert one_rare_salary > 1.2 * base_salary and two_rare_salary > 200
    assert "baseline error" in capsys.readouterr().err


def test_seniority_model_outperforms_majority_class_baseline(large):
    estimates = estimate_seniority(large.read(VACANCIES))
    train, test = split_train_test(estimates)
    ((majority_level, _),) = Counter(row["stated_level"] for row in train).most_common(
        1
    )
    model_error = fmean(row["estimated_level"] != row["stated_level"] for row in test)
    baseline_error = fmean(majority_level != row["stated_level"] for row in test)
    assert model_error <= 0.4 * baseline_error
    assert (
        estimates.score.model_error,
        estimates.score.baseline_error,
    ) == pytest.approx((model_error, baseline_error))


def test_estimates_cover_edge_case_postings_and_ignore_held_out_labels_and_text_case(
    spark, odd_folder, tmp_path
):
    modified_postings = [
        row
        | {
            name: row[name] and row[name].upper()
            for name in ("title", "description_text")
        }
        | (
            {"salary_from": float("nan"), "qualification": "Intern"}
            if is_held_out(row)
            else {}
        )
        for row in read_rows(odd_folder, VACANCIES)
    ]
    links = {kind.links: read_rows(odd_folder, kind.links) for kind in ITEM_KINDS}
    modified_folder = write_tables(tmp_path, {VACANCIES: modified_postings} | links)

    levels = collect_rows(models.qualification_estimates(spark, odd_folder))
    assert {row["estimated_level"] for row in levels} <= {"junior", "senior"}
    assert_rows(
        models.qualification_estimates(spark, modified_folder).select(
            "vacancy_uid", "estimated_level"
        ),
        levels,
    )

    salaries = collect_rows(models.salary_estimates(spark, odd_folder))
    assert len(salaries) == len(levels) == len(modified_postings)
    assert all(0 < row["estimated_salary"] < math.inf for row in salaries)
    non_holdout_df = models.salary_estimates(spark, modified_folder).filter(
        "right(vacancy_uid, 1) > '2'"
    )
    assert_rows(non_holdout_df, (row for row in salaries if not is_held_out(row)))


@pytest.mark.parametrize(
    ("uid", "salary", "level"), [("a0", None, None), ("af", 100.0, "lead")]
)
def test_models_handle_zero_or_one_training_label(spark, tmp_path, uid, salary, level):
    salary_fields = {
        "salary_from": 100.0,
        "salary_currency": "RUR",
        "salary_period": "MONTH",
    }
    folder = write_tables(
        tmp_path,
        EMPTY_ITEM_TABLES
        | {
            VACANCIES: [
                posting(1, vacancy_uid=uid, qualification="LEAD", **salary_fields)
            ]
        },
    )
    assert models.salary_estimates(
        spark, folder
    ).first().estimated_salary == pytest.approx(salary)
    assert (
        models.qualification_estimates(spark, folder).first().estimated_level == level
    )
    (segment,) = models.vacancy_segments(spark, folder).collect()
    assert (segment.segment_no, segment.leading_skills) == (0, [])


def test_segments_recover_synthetic_clusters_and_ignore_shared_skill(
    spark, tmp_path, capsys
):
    occupations = ["cook", "smith", "pilot"]
    postings = [posting(n, remote=n % 3 == 0) for n in range(91)]
    links = [
        row | {"skill_key": skill}
        for n, row in enumerate(postings[:90])
        for skill in [
            "common",
            *(
                f"{occupations[n % 3]} {skill_index}"
                for skill_index in range(5)
                if skill_index != n % 5
            ),
        ]
    ]
    dimension_rows = [
        {"skill_key": key, "name": key} for (key,) in group_rows(links, "skill_key")
    ]
    silver = Folder(
        spark,
        write_tables(
            tmp_path,
            {VACANCIES: postings, SKILL.links: links, SKILL.dimension: dimension_rows},
        ),
    )
    profiles = segment_profiles(silver, assign_segments(silver, segments=3)).collect()
    actual = {
        (frozenset(row.leading_skills), row.vacancies_count, row.remote_share)
        for row in profiles
    }
    expected = {
        (
            frozenset(f"{occupation} {skill_index}" for skill_index in range(5)),
            30,
            float(occupation == "cook"),
        )
        for occupation in occupations
    }
    assert actual == expected | {(frozenset(), 1, 1.0)}
    assert "settled" in capsys.readouterr().err
    underclustered_df = assign_segments(silver, segments=2, max_passes=1)
    assert "stopped by max_passes" in capsys.readouterr().err
    assert underclustered_df.first().silhouette < 0.7 < profiles[0].silhouette


def test_segments_cover_every_posting(spark, folder):
    profiles = models.vacancy_segments(spark, folder).collect()
    assert sum(row.vacancies_count for row in profiles) == len(
        read_rows(folder, VACANCIES)
    )
    assert sum(row.market_share for row in profiles) == pytest.approx(1)
    assert len(profiles) > 5
