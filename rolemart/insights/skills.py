"""Skill demand trends and co-occurrence analyses. Orphaned links (with no matching posting) are excluded."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    rank,
    sort_array,
    when,
)

from rolemart.functions.postings import POSTING_DATE, POSTING_MONTH
from rolemart.operators.baskets import (
    build_baskets,
    find_frequent_itemsets,
    encode_items,
)
from rolemart.operators.joins import join_summary, never_broadcast
from rolemart.operators.ranking import top_per_key
from rolemart.operators.similarity import JaccardMatcher
from rolemart.operators.stacking import union_by_name
from rolemart.plans.gold import get_item_labels
from rolemart.sources.tables import (
    SKILL,
    SPECIALIZATION,
    VACANCIES,
    ItemKind,
    TableReader,
)

SIMILAR_POSTINGS = JaccardMatcher(limit=5, least_shared=3, least_jaccard=0.25)


def monthly_trend(silver: TableReader, kind: ItemKind = SKILL) -> DataFrame:
    """Compute each item's monthly posting count, share and rank, with the previous calendar month's count and share."""
    posting_months = silver.read(VACANCIES).selectExpr(
        "vacancy_uid", f"{POSTING_MONTH} AS month_start"
    )
    totals = posting_months.groupBy("month_start").agg(count("*").alias("total"))
    totals = totals.join(
        totals.selectExpr(
            "add_months(month_start, 1) AS month_start", "total AS previous_total"
        ),
        "month_start",
        "left",
    )
    # Both windows run over aggregated counts, one row per item and month.
    by_item = Window.partitionBy(kind.key).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(by_item), 1) == col(
        "month_start"
    )
    counts = (
        silver.read(kind.links)
        .join(posting_months, "vacancy_uid")
        .groupBy(kind.key, "month_start")
        .agg(count("*").alias("vacancies_count"))
        .withColumn(
            "previous_count",
            when(is_consecutive, lag("vacancies_count").over(by_item)).otherwise(0),
        )
        .withColumn(
            "demand_rank",
            rank().over(
                Window.partitionBy("month_start").orderBy(desc("vacancies_count"))
            ),
        )
    )
    return (
        counts.join(totals, "month_start")
        .join(get_item_labels(silver, kind), kind.key, "left")
        .selectExpr(
            *("month_start", kind.key, kind.label, "vacancies_count"),
            "vacancies_count / total AS demand_share",
            "demand_rank",
            "previous_count",
            "previous_count / previous_total AS previous_share",
            "vacancies_count - previous_count AS count_change",
        )
    )


def leading_skills(
    silver: TableReader, group_kind: ItemKind = SPECIALIZATION, limit: int = 10
) -> DataFrame:
    """Return the top skills by demand per specialization or location, with their ``lift`` over the overall market."""
    skill_links = _mentions(silver, SKILL)
    group_links = _mentions(silver, group_kind)
    pairs = group_links.join(skill_links, "vacancy_uid")
    pair_counts = pairs.groupBy(group_kind.key, SKILL.key).agg(
        count("*").alias("vacancies_count")
    )
    top = top_per_key(
        pair_counts, [group_kind.key], ["-vacancies_count", SKILL.key], limit
    )
    for kind, links, total_column in (
        (group_kind, group_links, "group_total"),
        (SKILL, skill_links, "skill_total"),
    ):
        top = top.join(
            links.groupBy(kind.key).agg(count("*").alias(total_column)), kind.key
        )
        top = top.join(get_item_labels(silver, kind), kind.key, "left")
    share = col("vacancies_count") / col("group_total")
    market_share = (
        col("skill_total") / silver.read(VACANCIES).select(count("*")).scalar()
    )
    return top.select(
        *(
            group_kind.key,
            "row_no",
            group_kind.label,
            SKILL.key,
            SKILL.label,
            "vacancies_count",
        ),
        share.alias("skill_share"),
        (share / market_share).alias("lift"),
    )


def related_skills(
    silver: TableReader, limit: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """Return the top related skills for each skill, ranked by the Jaccard similarity of their sets of postings."""
    links = silver.read(SKILL.links)
    codes = encode_items(links, SKILL.key, min_cooccurrences)
    itemsets_by_size = find_frequent_itemsets(
        _build_skill_baskets(silver, links, codes), min_cooccurrences, largest=2
    )
    skill_counts = (
        itemsets_by_size[1]
        .selectExpr("subset[0] AS code", "baskets_count AS postings")
        .join(codes, "code")
        .join(get_item_labels(silver, SKILL), SKILL.key, "left")
        .select("code", "postings", SKILL.key, SKILL.label)
    )
    pairs = itemsets_by_size[2].selectExpr(
        "baskets_count AS together_count",
        "stack(2, subset[0], subset[1], subset[1], subset[0]) AS (code, partner)",
    )
    related_counts = skill_counts.toDF(
        "partner", "partner_postings", "related_key", "related_name"
    )
    for join_key, lookup in (("code", skill_counts), ("partner", related_counts)):
        pairs = join_summary(never_broadcast(pairs), lookup, [join_key])
    scored = pairs.selectExpr(
        "*",
        "together_count / (postings + partner_postings - together_count) AS jaccard",
    )
    top = top_per_key(
        scored, [SKILL.key], ["-jaccard", "-together_count", "related_key"], limit
    )
    return top.select(
        SKILL.key,
        "row_no",
        SKILL.label,
        "related_key",
        "related_name",
        "together_count",
        "jaccard",
    )


def frequent_skill_sets(
    silver: TableReader,
    min_support: Fraction = Fraction(2, 1000),
    min_count: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more named skills that meet both ``min_support`` and ``min_count``."""
    total_postings = silver.read(VACANCIES).count()
    threshold = max(min_count, math.ceil(min_support * total_postings))
    names = silver.read(SKILL.dimension).select(SKILL.key, "normalized_name")
    links = silver.read(SKILL.links).join(names, SKILL.key, "semi")
    codes = encode_items(links, SKILL.key, threshold)
    itemsets_by_size = find_frequent_itemsets(
        _build_skill_baskets(silver, links, codes), threshold, max_size
    )
    return (
        union_by_name(
            itemsets for size, itemsets in itemsets_by_size.items() if size > 1
        )
        .withColumn("code", explode("subset"))
        .join(codes, "code")
        .join(names, SKILL.key)
        .groupBy("subset", "baskets_count")
        .agg(sort_array(collect_list("normalized_name")).alias("skill_names"))
        .selectExpr(
            "skill_names",
            "size(subset) AS set_size",
            "baskets_count AS vacancies_count",
        )
        .withColumn("support", col("vacancies_count") / total_postings)
    )


def similar_postings(
    silver: TableReader, since: date, matcher: JaccardMatcher = SIMILAR_POSTINGS
) -> DataFrame:
    """Match each posting dated ``since`` or later to other companies' postings, of any date, by skill similarity."""
    links = silver.read(SKILL.links)
    skill_sets = _build_skill_baskets(
        silver, links, encode_items(links, SKILL.key, least_count=2)
    ).select(
        col("vacancy_uid").alias("id"),
        # A posting without a company excludes only itself. Prefixes stop company and posting keys from colliding.
        expr("coalesce('c' || company_key, 'p' || vacancy_uid) AS owner"),
        (expr(POSTING_DATE) >= lit(since)).alias("wanted"),
        "size",
        "codes",
    )
    return matcher.search(skill_sets).withColumnsRenamed(
        {"id": "vacancy_uid", "match_id": "similar_uid"}
    )


def _mentions(silver: TableReader, kind: ItemKind) -> DataFrame:
    return (
        silver.read(kind.links)
        .select("vacancy_uid", kind.key)
        .join(silver.read(VACANCIES), "vacancy_uid", "semi")
    )


def _build_skill_baskets(
    silver: TableReader, links: DataFrame, codes: DataFrame
) -> DataFrame:
    return build_baskets(links, codes, "vacancy_uid", SKILL.key).join(
        silver.read(VACANCIES), "vacancy_uid"
    )
