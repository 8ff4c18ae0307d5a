"""Test the generic operators against brute-force results, using groups that span many tasks."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from rolemart.operators import similarity
from rolemart.operators.baskets import find_frequent_itemsets
from rolemart.operators.components import connected_components
from rolemart.operators.ranking import top_per_key
from rolemart.operators.running import (
    RunningAggregate,
    collapse_consecutive_runs,
    compute_exact_quantiles,
    with_range_blocks,
    with_running_aggregates,
)
from rolemart.operators.similarity import JaccardMatcher

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def series():
    """Return ordered values per key, skewed towards the null key, which has a run longer than any block."""
    rng = random.Random(1)
    hot_key_values = [
        *rng.choices([None, 1, 2], k=150),
        *[7] * 400,
        *rng.choices(range(100), k=150),
    ]
    return {
        None: hot_key_values,
        "one": [5],
        **{f"key {n}": rng.choices([None, 1, 2], k=9) for n in range(10)},
    }


@pytest.fixture
def rows(spark, series):
    records = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(records[::-1], "key string, place int, value int")


def test_running_aggregates(series, rows):
    blocks_df = with_range_blocks(rows, ["key"], ["place"])
    assert (
        blocks_df.groupBy("block").count().agg(F.max("count")).first()[0]
        < len(series[None]) / 3
    )
    aggregates = {
        "before": RunningAggregate(F.sum, col("value")),
        "after": RunningAggregate(F.max, col("value"), later=True),
    }
    actual = with_running_aggregates(
        blocks_df, ["key"], ["place"], **aggregates
    ).collect()
    assert len(actual) == sum(map(len, series.values()))
    for key, position, _, preceding_sum, following_max in actual:
        assert preceding_sum == (sum(filter(None, series[key][:position])) or None)
        assert following_max == max(
            filter(None, series[key][position + 1 :]), default=None
        )


def test_runs_continue_across_blocks(series, rows):
    expected = []
    for key, values in series.items():
        start = 0
        for run_no, (value, run) in enumerate(itertools.groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    run_no,
                    value,
                    start,
                    end if end < len(values) else None,
                    end - start,
                )
            )
            start = end
    assert Counter(
        collapse_consecutive_runs(rows, ["key"], ["place"], ["value"]).collect()
    ) == Counter(expected)


def test_exact_quantiles(series, rows):
    probabilities = {"low": 0.125, "middle": 0.5, "high": 0.875, "top": 1.0}
    actual = compute_exact_quantiles(rows, ["key"], "value", probabilities).collect()
    assert len(actual) == len(series)
    for key, count, *quantiles in actual:
        values = sorted(value for value in series[key] if value is not None)
        assert (count, quantiles) == (
            len(values),
            [values[math.ceil(p * count) - 1] for p in probabilities.values()],
        )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = range(600)
    star = range(1000, 1400)
    pairs = [(n, n + 1) for n in range(2000, 2100, 2)]
    edges = [
        *itertools.pairwise(random.Random(2).sample(chain, len(chain))),
        *((1200, n) for n in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "vertex bigint, neighbour bigint")
    )
    members = (
        labels_df.groupBy("component").agg(sort_array(collect_list("vertex"))).collect()
    )
    assert sorted(vertices for _, vertices in members) == [
        list(group) for group in (chain, star, *pairs)
    ]
    assert all(component in vertices for component, vertices in members)


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "vertex string, neighbour string")
    ).isEmpty()


def test_frequent_itemset_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(3)
    baskets = [
        list(range(200)),
        *(sorted(rng.sample(range(200), size)) for size in (0, 1, 30, 70, 130)),
        [5, 9],
        [5, 9],
    ]
    itemsets_by_size = find_frequent_itemsets(
        spark.createDataFrame([(codes,) for codes in baskets], "codes array<bigint>"),
        3,
        largest=3,
    )
    for size, itemsets_df in itemsets_by_size.items():
        counts = Counter(
            itemset
            for codes in baskets
            for itemset in itertools.combinations(codes, size)
        )
        expected = {itemset: count for itemset, count in counts.items() if count >= 3}
        assert {
            tuple(itemset): count for itemset, count in itemsets_df.collect()
        } == expected


def assert_nearest(spark, matcher, item_sets, owners):
    """Query every second set and assert that its matches equal those of a brute-force search."""
    records = [
        (n, owners[n], n % 2 == 0, len(items), sorted(items))
        for n, items in enumerate(item_sets)
    ]
    expected = []
    for n in range(0, len(item_sets), 2):
        scores = (
            (-overlap / len(item_sets[n] | candidate), -overlap, match_id)
            for match_id, candidate in enumerate(item_sets)
            if owners[match_id] != owners[n]
            and (overlap := len(item_sets[n] & candidate)) >= matcher.least_shared
        )
        top_matches = sorted(
            score for score in scores if -score[0] >= matcher.least_jaccard
        )[: matcher.limit]
        expected += [
            (n, index + 1, match_id, -overlap, -jaccard)
            for index, (jaccard, overlap, match_id) in enumerate(top_matches)
        ]
    schema = "id int, owner string, wanted boolean, size bigint, codes array<bigint>"
    assert (
        sorted(matcher.search(spark.createDataFrame(records, schema)).collect())
        == expected
    )


def test_similarity_search_handles_duplicates_large_sets_and_owner_skew(spark):
    rng = random.Random(4)
    matcher = JaccardMatcher(
        limit=3, least_shared=2, least_jaccard=0.3, longest_listed=5
    )
    item_sets = [
        {1, 2, 3} if n % 3 == 0 else set(rng.sample(range(14), rng.randint(1, 10)))
        for n in range(150)
    ]
    assert_nearest(
        spark,
        matcher,
        item_sets,
        [rng.choice(["agency", "agency", "firm", str(n)]) for n in range(150)],
    )


def test_similarity_search_prunes_candidate_pairs_for_large_sets(spark, monkeypatch):
    rng = random.Random(5)
    candidate_dfs = []
    get_candidate_pairs = JaccardMatcher._hopeful_pairs
    item_sets = [set(rng.sample(range(100), rng.randint(13, 60))) for _ in range(400)]
    monkeypatch.setattr(
        JaccardMatcher,
        "_hopeful_pairs",
        lambda *args: candidate_dfs.append(get_candidate_pairs(*args))
        or candidate_dfs[-1],
    )
    assert_nearest(
        spark, JaccardMatcher(5, 3, 0.25), item_sets, [str(n % 150) for n in range(400)]
    )
    qualifying_count = sum(
        len(a & b) >= len(a | b) / 4 for a in item_sets[::2] for b in item_sets
    )
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) < qualifying_count / 3


def test_small_sets_are_matched_without_shuffling_subsets(spark, monkeypatch):
    rng, ranking_inputs = random.Random(6), []
    item_sets = [set(rng.sample(range(16), 12)) for _ in range(40)]
    monkeypatch.setattr(
        similarity,
        "top_per_key",
        lambda df, *args: ranking_inputs.append(df) or top_per_key(df, *args),
    )
    assert_nearest(
        spark, JaccardMatcher(5, 3, 0.25), item_sets, [str(n % 15) for n in range(40)]
    )
    assert max(df.count() for df in ranking_inputs) < 5 * sum(map(len, item_sets))


def test_similarity_search_is_exact_when_hot_item_is_split_across_groups(
    spark, monkeypatch
):
    rng = random.Random(7)
    item_sets = [
        set(rng.sample(range(12), rng.randint(0, 7))) | {20, 21, 1 << 33}
        for _ in range(200)
    ]
    item_sets += [set(rng.sample(range(30), size)) for size in (14, 15, 20, 30)]
    item_sets += [
        set(range(100, 116)),
        set(range(100, 104)),
        set(range(200, 204)),
        set(range(200, 216)),
    ]
    monkeypatch.setattr(similarity, "_TAILS_PER_GROUP", 20)
    monkeypatch.setattr(similarity, "_SUBSETS_AT_A_TIME", 16)
    owners = [
        rng.choice(["agency", "agency", "firm", str(n)]) for n in range(len(item_sets))
    ]
    assert_nearest(spark, JaccardMatcher(5, 3, 0.25), item_sets, owners)
