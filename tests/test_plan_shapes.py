"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from rolemart.audits import queries as audits
from rolemart.insights import queries as insights
from rolemart.jobs.rebuild import rebuild_gold
from rolemart.plans import gold
from rolemart.plans import queries as plans
from rolemart.plans.gold import GoldViews
from rolemart.plans.silver import get_current_and_rejected
from rolemart.serving import queries as serving
from rolemart.serving.tools import ToolExecutor
from rolemart.sources.folder import Folder
from rolemart.sources.scratch import staged
from rolemart.sources.tables import (
    GOLD_TABLES,
    OVERVIEW_DAILY,
    SKILL,
    VACANCIES,
    VACANCIES_ENRICHED,
    VACANCIES_RAW,
)
from rolemart.sources.warehouse import ParquetWarehouse
from tests.support.compare import assert_rows
from tests.support.stored import run_sql_definition

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 5000)
    configure("spark.sql.debug.maxToStringFields", 500)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [plans.listing_links, plans.extract_postings, plans.silver_rejected_vacancies],
)
def test_parsing_many_splits_avoids_python_udfs_and_shuffles(
    spark, sample_folder, plan_of, configure, query
):
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert not re.search(
        "Exchange|EvalPython|InArrow|InPandas", plan_of(query(spark, sample_folder))
    )


def test_single_input_split_is_repartitioned_to_default_parallelism(
    spark, sample_folder
):
    assert (
        plans.listing_links(spark, sample_folder).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_silver_parses_once_and_drops_old_versions_before_its_only_shuffle(
    spark, sample_folder, plan_of
):
    plan = plan_of(
        get_current_and_rejected(Folder(spark, sample_folder).read(VACANCIES_RAW))
    )
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        plans.gold_skill_demand,
        plans.gold_company_demand,
        serving.dashboard_metrics,
        serving.dashboard_recent_vacancies,
        audits.bronze_ingest_lag,
        audits.silver_integrity_check,
        insights.open_vacancies_daily,
        insights.top_skills_per_specialization,
    ],
)
def test_prunes_large_text_columns_and_avoids_broadcast_and_cartesian_joins(
    spark, sample_folder, plan_of, query
):
    assert not re.search(
        "description_|payload|Broadcast|Cartesian", plan_of(query(spark, sample_folder))
    )


def test_dashboard_metrics_skip_enrichment_joins(spark, sample_folder, plan_of):
    assert "Join" not in plan_of(serving.dashboard_metrics(spark, sample_folder))


def test_hot_company_key_triggers_adaptive_skew_join(
    spark, odd_folder, plan_of, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)

    class RepartitionedFolder(Folder):
        def read(self, table):
            return super().read(table).repartition(4)

    enriched_df = GoldViews(RepartitionedFolder(spark, odd_folder)).read(
        VACANCIES_ENRICHED
    )
    enriched_df.collect()
    assert re.search(r"Join\(skew=true\) \[company_key", plan_of(enriched_df))


def test_bucketed_silver_join_avoids_shuffle_across_sessions(
    spark, odd_folder, warehouse, plan_of
):
    writer = ParquetWarehouse(
        spark, warehouse.location, prefix=f"{warehouse.prefix}writer_", buckets=4
    )
    writer.load(Folder(spark, odd_folder), VACANCIES, SKILL.links, SKILL.dimension)
    mart_df = GoldViews(warehouse).read(SKILL.demand)
    assert "hashpartitioning(vacancy_uid" not in plan_of(mart_df)
    assert_rows(mart_df, run_sql_definition(odd_folder, "gold_skill_demand"))


def test_lookback_query_prunes_partitions(spark, odd_folder, warehouse, plan_of):
    rebuild_gold(warehouse, Folder(spark, odd_folder), [OVERVIEW_DAILY])
    overview_df = ToolExecutor(warehouse, serving.EXAMPLE_DAY).rows(
        "get_market_overview", {"days": 7, "source": "orla_jobs"}
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2026-02-22.*EqualTo\(source,orla_jobs\)",
        plan_of(overview_df),
    )


def test_item_mart_joins_links_to_postings_once(spark, sample_folder, plan_of):
    assert (
        len(
            re.findall(
                r"Join \[vacancy_uid",
                plan_of(plans.gold_skill_demand(spark, sample_folder)),
            )
        )
        == 1
    )


def test_gold_build_matches_sql_definitions_with_three_postings_scans(
    spark, odd_folder, plan_of, monkeypatch
):
    staging_inputs = []
    monkeypatch.setattr(
        gold, "staged", lambda df: staging_inputs.append(df) or staged(df)
    )
    with gold.gold_build(Folder(spark, odd_folder)) as build:
        gold_dfs = [build.read(table) for table in GOLD_TABLES]
        combined_plans = "".join(map(plan_of, staging_inputs + gold_dfs))
        for table, df in zip(GOLD_TABLES, gold_dfs, strict=True):
            assert_rows(
                df,
                run_sql_definition(
                    odd_folder, f"gold_{table.name.removeprefix('vacancy_')}"
                ),
            )
    assert (
        combined_plans.count("/vacancies.parquet"),
        combined_plans.count("/vacancy_skills.parquet"),
    ) == (3, 2)


def test_recent_vacancies_panel_pushes_uid_filter_down_to_link_scans(
    spark, sample_folder, plan_of
):
    plan = plan_of(serving.dashboard_recent_vacancies(spark, sample_folder))
    scans = re.findall(r".*/vacancy_\w+\.parquet.*", plan)
    assert scans and all("In(vacancy_uid" in scan for scan in scans)


def test_reading_tables_does_not_modify_session_config(spark, sample_folder):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Folder(session, sample_folder).read(VACANCIES)
    ParquetWarehouse.scratch(session).read(VACANCIES)
    assert session.conf.getAll == original_conf
