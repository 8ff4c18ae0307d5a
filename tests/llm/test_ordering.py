import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, posexplode

from rolemart.llm import mixing, queries, shards
from rolemart.llm.pfair import pfair_schedule
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def make_source_documents(spark, counts_by_source: dict):
    """Create the given number of ten-character documents for each source."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    rows = [(doc_id, f"{doc_id:010}", source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def assert_fair(schedule: list, weights: dict) -> None:
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] * total_weight - weight * num_slots) < total_weight
            for name, weight in weights.items()
        )


def brute_force_schedule(weights: list[int], num_slots: int) -> list[tuple[int, int]]:
    """Return the (source, block) for each slot, scanning all sources for the released block with the earliest deadline."""
    total_weight = sum(weights)
    block_counts = [0] * len(weights)
    schedule = []
    for slot in range(num_slots):
        eligible_sources = [
            source
            for source, weight in enumerate(weights)
            if block_counts[source] * total_weight // weight <= slot
        ]
        source = min(
            eligible_sources,
            key=lambda source: -(
                -(block_counts[source] + 1) * total_weight // weights[source]
            ),
        )
        schedule.append((source, block_counts[source]))
        block_counts[source] += 1
    return schedule


@pytest.mark.parametrize(
    ("weights", "stretch_slots"),
    [
        ([1], 7),
        ([3, 3, 3], 2),
        ([700, 90, 89, 31, 7, 3, 2, 1, 1, 1], 1),
        ([700, 90, 89, 31, 7, 3, 2, 1, 1, 1], 13),
        ([400, 399, *[1] * 30], 50),
        ([int(1.3**power) for power in range(25)], 17),
        ([10**17 + 1, 3 * 10**17, 10**15 - 1], 100),
    ],
)
def test_partitioned_schedule_matches_sequential_schedule(
    spark, many_tasks, weights, stretch_slots
):
    sources_df = spark.createDataFrame(
        list(enumerate(weights)), "source_no long, weight long"
    )
    rows = (
        pfair_schedule(sources_df, sum(weights), 2000, stretch_slots)
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(2000))
    assert [(row.source_no, row.block_no) for row in rows] == brute_force_schedule(
        weights, 2000
    )
    assert_fair([row.source_no for row in rows], dict(enumerate(weights)))


@settings(deadline=None, database=None, max_examples=20)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12), st.integers(2, 30))
def test_schedule_lag_stays_below_one_block_over_two_periods(
    spark, weights, stretch_slots
):
    sources_df = spark.range(1).select(
        posexplode(lit(weights)).alias("source_no", "weight")
    )
    rows = sorted(
        pfair_schedule(
            sources_df, sum(weights), 2 * sum(weights), stretch_slots
        ).collect(),
        key=lambda r: r.slot,
    )
    assert [row.slot for row in rows] == list(range(2 * sum(weights)))
    assert [(row.source_no, row.block_no) for row in rows] == brute_force_schedule(
        weights, len(rows)
    )
    assert_fair([row.source_no for row in rows], dict(enumerate(weights)))


def test_low_weight_source_is_scheduled_among_many_blocks(spark):
    rows = [*((n, f"{n:01000}", "ab"[n % 2]) for n in range(300)), (300, "x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.capped_weights(docs, 0.5, block_chars=1)
    assert weights == {"a": 150_000, "b": 150_000, "tiny": 1}
    assert mixing.mix_sources(docs, weights, block_chars=1).filter(
        "slot IS NOT NULL"
    ).count() == len(rows)


def test_stream_ends_at_first_slot_of_empty_weighted_source(spark):
    rows = mixing.mix_sources(
        make_source_documents(spark, {"a": 10}), {"a": 3, "absent": 1}, block_chars=10
    ).collect()
    assert Counter(row.slot for row in rows) == {0: 1, 1: 1, 2: 1, None: 7}


def test_interleaving_preserves_duplicate_rows(spark, many_tasks):
    rows = [(1, "same", "s", {"k": 1})] * 3 + [
        (1, "same", "s", {"k": 2}),
        *[(None, None, "s", None)] * 2,
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, digest map<string, int>"
    )
    assert Counter(
        map(str, mixing.interleave_sources(docs, {"s": 1}).collect())
    ) == Counter(map(str, docs.collect()))


def test_stream_is_fair_until_a_source_is_exhausted(spark, many_tasks):
    weights = {"web": 10, "books": 6, None: 4, "muted": 0}
    docs = with_conflicting_columns(
        make_source_documents(
            spark, {"web": 300, "books": 30, None: 50, "muted": 3, "other": 2}
        ),
        "slot",
        "weight",
    )
    rows = mixing.mix_sources(docs, weights, block_chars=20, epochs=2).collect()
    stream = sorted(
        (row for row in rows if row.slot is not None), key=lambda row: row.position
    )

    assert [row.position for row in stream] == list(range(0, 10 * len(stream), 10))
    assert_fair([row.source for row in stream[::2]], weights)
    assert all(row.release <= row.slot < row.deadline for row in stream)
    assert Counter(row.epoch for row in stream if row.source == "books") == {
        0: 30,
        1: 30,
    }
    assert sorted(row.doc_id for row in rows if not row.epoch) == list(range(385))
    assert {row.weight for row in rows} == {"weight"}
    assert Counter(
        mixing.mix_sources(docs.repartition(3), weights, 20, 2).collect()
    ) == Counter(rows)


def test_capped_weights_reduce_only_the_dominant_source(spark):
    docs = make_source_documents(
        spark, {"hot": 500, "a": 100, "b": 99, "tiny": 1, None: 100}
    )
    weights = mixing.capped_weights(docs, 0.25, block_chars=10)
    assert weights == {"hot": 200, "a": 100, "b": 99, "tiny": 1, None: 100}
    schedule = [
        row.source
        for row in mixing.interleave_sources(docs, weights, block_chars=10).collect()
    ]
    assert Counter(schedule[:500]) == weights and len(schedule) < 505
    assert_fair(schedule, weights)


def test_edge_case_documents_get_unique_positions(spark):
    rows = [(None, text, "only") for text in [*EDGE_CASE_TEXTS * 2, "long " * 50_000]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stream = (
        mixing.mix_sources(docs, {"only": 1}, block_chars=16)
        .orderBy("position")
        .collect()
    )
    assert len(stream) == len(rows) and stream[0].position == 0
    assert all(
        b.position - a.position == max(len(a.text or ""), 1)
        for a, b in pairwise(stream)
    )
    assert mixing.mix_sources(docs, {}).filter("slot IS NULL").count() == len(rows)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = shards.Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (np.sort(positions) == indices).all() and (
        permutation.inverse(positions) == indices
    ).all()


def test_different_seeds_give_uncorrelated_permutations_on_large_domain():
    indices = np.arange(5000)
    permuted_indices = [
        shards.Permutation(10**15, seed).forward(indices) for seed in range(3)
    ]
    assert np.abs(np.corrcoef([indices, *permuted_indices]) - np.eye(4)).max() < 0.06


def test_shards_are_balanced_contiguous_and_deterministic(spark, many_tasks):
    rows = [
        *((n, f"text {n}") for n in range(200)),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
        (1, "long " * 99_999),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "draw", "block", "offset"
    )
    sharded_rows = shards.assign_shards(docs, 7, seed=5).collect()
    assert sorted(row.slot * 7 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    positions = shards.Permutation(len(rows), 5).forward(
        [row.row_no for row in sharded_rows]
    )
    assert [divmod(position, 7) for position in positions] == [
        (row.slot, row.shard) for row in sharded_rows
    ]
    assert Counter(
        shards.assign_shards(docs.repartition(3), 7, seed=5).collect()
    ) == Counter(sharded_rows)
    assert {(row.draw, row.offset) for row in sharded_rows} == {("draw", "offset")}


def test_written_shards_are_sorted_by_slot(spark, tmp_path, many_tasks):
    shards.write_shards(
        documents(spark, ((n, f"text {n}") for n in range(100))),
        str(tmp_path / "out"),
        3,
    )
    for shard, size in enumerate((34, 33, 33)):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_sample_shard_records(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    rows = queries.shuffled_shards(spark, sample_folder).join(docs, "doc_id").collect()
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(
        range(docs.count())
    )
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
        )
