import itertools
import json

import pyarrow.parquet as pq
import pytest

from rolemart.cli import main
from rolemart.serving.catalog import TOOLS
from rolemart.session import build_rest_catalog_settings
from rolemart.sources.tables import VACANCIES_RAW, VACANCY_LOG
from tests.support import one_by_one
from tests.support.stored import read_rows

RUN_COUNTER = itertools.count()


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run each CLI command in fresh namespaces so that, like a new process, it sees only the state on disk."""

    def run_command(*args, status=0):
        assert (
            main(
                [
                    "--warehouse",
                    f"{tmp_path}/lake",
                    "--prefix",
                    f"cli{next(RUN_COUNTER)}_",
                    *args,
                ]
            )
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, data_root, tmp_path, run):
    log_args = ["--log", f"{tmp_path}/log"]
    run(
        "collect",
        str(data_root / "sf0.001"),
        *log_args,
        "--output",
        f"{tmp_path}/crawls",
    )
    crawl_totals = (
        spark.read.parquet(f"{tmp_path}/crawls")
        .groupBy()
        .sum("published_count", "failed_count")
        .first()
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/log").groupBy("topic").count().collect()
    ) == {
        "vacancies.raw": crawl_totals[0],
        "vacancies.errors": crawl_totals[1],
    }
    run("daily", *log_args)
    run("ingest", *log_args)

    run("report", "reconciliation", "--output", f"{tmp_path}/audit")
    assert spark.read.parquet(f"{tmp_path}/audit").first().rows_count == crawl_totals[0]
    (top_skill,) = json.loads(run("tool", "get_top_skills", '{"limit": 1}'))
    panels = json.loads(run("dashboard", "--today", "2026-06-30", "--limit", "1"))
    assert [row["vacancies_count"] for row in panels["skills"]] == [
        top_skill["vacancies_count"]
    ]
    assert "https://orla-jobs.example/vacancies/" in run("backlog", *log_args)
    assert run("obsolete") == ""
    assert json.loads(run("sources")) == ["orla_jobs"]
    points = json.loads(run("charts", "--today", "2026-06-30"))
    counts = [
        point["vacancies_count"] for point in points if point["chart"] == "vacancies"
    ]
    assert counts == [row["vacancies_count"] for row in panels["overview"]]


def test_bronze_import_processing_and_maintenance_commands(data_root, tmp_path, run):
    def count_rows(table):
        latest_version_dir = max((tmp_path / "lake" / table).glob("v*"))
        return sum(
            pq.read_metadata(path).num_rows
            for path in latest_version_dir.rglob("*.parquet")
        )

    folder = str(data_root / "sf0.001")
    postings = one_by_one.get_current_postings(read_rows(folder, VACANCIES_RAW))
    run("import", folder)
    run("merge", "--since", "2026-05-01")
    assert 0 < count_rows("silver/vacancies") < len(postings)
    run("archive", "--before", "2026-05-01")
    run("silver")
    assert count_rows("bronze/vacancies_archive") > 0 and count_rows(
        "silver/vacancies"
    ) == len(postings)
    run("gold")
    assert count_rows("gold/vacancies_enriched") == sum(
        row["company_key"] is not None for row in postings
    )
    assert (
        json.loads(run("erase", max(row["company_key"] or "" for row in postings)))[
            "companies"
        ]
        == 1
    )
    run("stream", "latest_vacancies", "--log", f"{folder}/vacancy_log.parquet")
    streamed_postings = one_by_one.get_current_postings(
        one_by_one.to_bronze_rows(read_rows(folder, VACANCY_LOG))
    )
    assert count_rows("live/latest_vacancies") == len(streamed_postings)


def test_rest_catalog_settings_are_prefixed_with_catalog_name():
    settings = build_rest_catalog_settings(
        "lake", "http://catalog.example", "s3://tables", "http://store.example"
    )
    assert {
        name.removeprefix("spark.sql.catalog.lake"): value
        for name, value in settings.items()
    } == {
        "": "org.apache.iceberg.spark.SparkCatalog",
        ".type": "rest",
        ".uri": "http://catalog.example",
        ".warehouse": "s3://tables",
        ".s3.endpoint": "http://store.example",
        ".s3.path-style-access": "true",
    }
    assert len(build_rest_catalog_settings("lake", "http://catalog.example")) == 3


def test_failed_pipeline_returns_nonzero_exit_code(tmp_path, run, caplog):
    # Deliberately write an invalid Parquet file.
    (tmp_path / "log.parquet").write_text("not a log")
    run("daily", "--log", f"{tmp_path}/log.parquet", status=1)
    assert "the bronze stage failed" in caplog.text


def test_tool_command_lists_parameter_schemas(run):
    tool_schemas = {
        tool["name"]: tool["parameters"] for tool in json.loads(run("tool"))
    }
    assert tool_schemas.keys() == TOOLS.keys()
    assert tool_schemas["search_vacancies"]["required"] == ["query"]
