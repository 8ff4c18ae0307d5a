"""Exact top-k Jaccard similarity search that avoids pairing all sets that share a frequent item.

For a fixed intersection, the smallest candidate sets have the highest similarity. Each subset therefore keeps a
shortlist of its smallest supersets, and a probe (query set) finds its top matches in the shortlists of its own
subsets. A match found through only part of the intersection has its score underestimated, but a true top match is
also found through the full intersection. The work per set is bounded regardless of item frequency.

Subsets far outnumber sets, so they are never shuffled. Instead, each set is shuffled as one suffix per item that can
start a subset, and the task that receives that item enumerates the subsets from the suffixes.

Sets that are too long for subset enumeration are matched by prefix filtering: sufficiently similar sets must share
two of their rarest items. A first pass uses a shortlist per item pair to find a lower bound on each probe's k-th best
score. The exact pass then considers only the item pairs and candidates whose sizes and bitmaps allow them to reach
that threshold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from rolemart.operators.baskets import extend_itemsets
from rolemart.operators.columns import with_column_evaluated_once
from rolemart.operators.joins import join_summary, never_broadcast
from rolemart.operators.ranking import top_per_key
from rolemart.operators.stacking import union_with_label
from rolemart.sources.scratch import materialize

_MATCH_ORDER = ("-jaccard", "-shared_count", "match_id")
_SIZE_BAND_RATIO = 1.5
# To limit skew, an item that starts more suffixes than this is split across groups by its subsets' second item.
_TAILS_PER_GROUP = 100_000
_SUBSETS_AT_A_TIME = 100_000
# Number of 64-bit words in a set's bitmap. Each item sets one bit; codes are ranks, so frequent items don't collide.
_BITMAP_WORDS = 8
_BITMAP_SQL = f"""transform(sequence(0, {_BITMAP_WORDS - 1}), word -> aggregate(codes, 0L, (bits, code) ->
    IF(code DIV 64 % {_BITMAP_WORDS} = word, bits | shiftleft(1L, int(code % 64)), bits)
))"""
_TAIL_MATCH_SCHEMA = """probe_size bigint, codes array<bigint>,
    matches array<struct<match_id bigint, owner bigint, size bigint, shared_count int>>"""


@dataclass(frozen=True)
class JaccardMatcher:
    """Finds up to ``limit`` matches per set by Jaccard similarity.

    A match must share at least ``least_shared`` items (two or more) and score at least ``least_jaccard``.
    """

    limit: int
    least_shared: int
    least_jaccard: float
    longest_listed: int = 12

    def __post_init__(self) -> None:
        if self.least_shared < 2:
            raise ValueError("matches must share at least two items")

    def search(self, sets: DataFrame) -> DataFrame:
        """Return the top matches for each ``wanted`` set among other owners' sets, ranked best first by ``row_no``.

        ``sets`` must have an ``id``, a non-null ``owner``, a ``wanted`` flag, and a basket's ``size`` and ``codes``.
        """
        eligible = sets.filter(
            F.size("codes") >= self._least_overlap(self.least_jaccard)
        )
        # IDs and owners may be long strings, so shuffle numeric surrogate keys instead. The ID keys preserve order.
        sorted_sets = (
            materialize(eligible)
            .orderBy("id")
            .withColumn("number", monotonically_increasing_id())
        )
        keyed_sets = materialize(
            sorted_sets.withColumn(
                "number", F.min("number").over(Window.partitionBy("id"))
            )
        )
        owner_lookup = never_broadcast(
            keyed_sets.groupBy("owner").agg(F.min("number").alias("owner_number"))
        )
        basket_exprs = ("bigint(size) AS size", "CAST(codes AS array<bigint>) AS codes")
        select_exprs = (
            "number AS id",
            "owner_number AS owner",
            "wanted",
            *basket_exprs,
        )
        matches = self._search_numbered(
            materialize(
                join_summary(keyed_sets, owner_lookup, ["owner"]).selectExpr(
                    *select_exprs
                )
            )
        )
        id_lookup = never_broadcast(keyed_sets.select("number", "id").distinct())
        for id_col in ("id", "match_id"):
            matches = join_summary(
                matches.withColumnRenamed(id_col, "number"),
                id_lookup.toDF("number", id_col),
                ["number"],
            )
            matches = matches.drop("number")
        return matches.select("id", "row_no", "match_id", "shared_count", "jaccard")

    def _search_numbered(self, sets: DataFrame) -> DataFrame:
        """Run ``search`` on integer IDs and owners.

        Identical ``wanted`` sets are deduplicated into one probe, identified by ``content``.
        """
        basket_cols = ["size", "codes"]
        all_candidates = sets.select(col("id").alias("match_id"), "owner", *basket_cols)
        candidates = materialize(
            self._short_lists(all_candidates, basket_cols, ["match_id"])
        )
        probes = materialize(
            sets.filter("wanted")
            .groupBy(*basket_cols)
            .agg(F.min("id").alias("content"))
        )
        queries = join_summary(sets.filter("wanted"), probes, basket_cols).selectExpr(
            "id", "content", "owner AS asker"
        )

        def build_shortlists(matches: DataFrame) -> DataFrame:
            max_scores = (
                F.max(name).alias(name) for name in ("shared_count", "jaccard")
            )
            deduplicated = matches.groupBy("content", "match_id", "owner").agg(
                *max_scores
            )
            return self._short_lists(deduplicated, ["content"], _MATCH_ORDER)

        def get_top_matches(listed: DataFrame) -> DataFrame:
            cross_owner_matches = join_summary(
                queries, never_broadcast(listed), ["content"]
            ).filter("owner != asker")
            return top_per_key(cross_owner_matches, ["id"], _MATCH_ORDER, self.limit)

        sampled_matches = self._by_rare_pairs(
            probes.withColumn("floor", lit(self.least_jaccard)), candidates, listed=True
        )
        initial_matches = self._scored(
            self._by_subsets(probes, candidates).unionByName(sampled_matches)
        )
        shortlists = materialize(
            build_shortlists(initial_matches.repartition("content"))
        )
        kth_scores = (
            get_top_matches(shortlists)
            .filter(col("row_no") == self.limit)
            .select("id", "jaccard")
        )
        threshold = F.min(coalesce("jaccard", lit(self.least_jaccard))).alias("floor")
        thresholds = (
            queries.join(kth_scores, "id", "left").groupBy("content").agg(threshold)
        )
        prefix_matches = self._by_rare_pairs(
            materialize(probes.join(thresholds, "content")), candidates, listed=False
        )
        return get_top_matches(
            build_shortlists(shortlists.unionByName(self._scored(prefix_matches)))
        )

    def _scored(self, matches: DataFrame) -> DataFrame:
        return (
            matches.withColumn(
                "jaccard", expr("shared_count / (probe_size + size - shared_count)")
            )
            .filter(
                (col("jaccard") >= self.least_jaccard)
                & (col("shared_count") >= self.least_shared)
            )
            .drop("probe_size", "size")
        )

    def _short_lists(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Keep enough rows per key to preserve the top ``limit`` after excluding any single owner."""
        top_per_owner = top_per_key(rows, [*keys, "owner"], order, self.limit)
        return top_per_key(top_per_owner, keys, order, 2 * self.limit).drop("row_no")

    def _least_overlap(self, threshold: Column | float) -> Column:
        """Return the minimum overlap for a Jaccard threshold. The epsilon keeps float error from rounding it up."""
        return greatest(ceil(col("size") * threshold - 1e-6), lit(self.least_shared))

    def _by_subsets(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match short sets by subset enumeration.

        Frequent items produce identical suffixes, which are deduplicated for probes and shortlisted for candidates.
        """
        suffix_cols = ["size", "codes"]

        def explode_suffixes(rows: DataFrame) -> DataFrame:
            short_sets = rows.filter(
                F.size("codes").between(self.least_shared, self.longest_listed)
            )
            exploded = short_sets.withColumn(
                "start",
                expr(f"explode(sequence(1, size(codes) - {self.least_shared - 1}))"),
            )
            return exploded.withColumn(
                "codes", expr("slice(codes, start, size(codes))")
            ).drop("start")

        candidate_suffixes = self._short_lists(
            explode_suffixes(candidates), suffix_cols, ["match_id"]
        )
        suffixes = union_with_label(
            "asks",
            {
                0: candidate_suffixes,
                1: explode_suffixes(probes).select(*suffix_cols).distinct(),
            },
        )
        suffixes = materialize(suffixes.withColumn("first", col("codes")[0]))
        skewed_items = (
            suffixes.groupBy("first")
            .agg(ceil(count("*") / _TAILS_PER_GROUP).alias("lanes"))
            .filter("lanes > 1")
        )
        second_items_sql = f"slice(codes, 2, size(codes) - {self.least_shared - 1})"
        suffix_matches = (
            suffixes.join(materialize(skewed_items), "first", "left")
            .fillna({"lanes": 1, "match_id": 0, "owner": 0})
            .withColumn(
                "lane",
                expr(
                    f"explode(array_distinct(transform({second_items_sql}, code -> pmod(code, lanes))))"
                ),
            )
            .groupBy("first", "lane")
            .applyInArrow(self._tail_matcher(), _TAIL_MATCH_SCHEMA)
        )
        probe_suffixes = explode_suffixes(probes).withColumnRenamed(
            "size", "probe_size"
        )
        matched = join_summary(
            probe_suffixes, never_broadcast(suffix_matches), ["probe_size", "codes"]
        )
        return matched.select("content", "probe_size", inline("matches"))

    def _tail_matcher(self) -> Callable[[pa.Table], pa.Table]:
        """Build an ``applyInArrow`` function that shortlists candidate ``matches`` for each probe suffix in a group."""
        limit = self.limit
        min_overlap = self.least_shared
        min_jaccard = self.least_jaccard

        # Nested so that they are serialized by value and executors don't need this package installed.
        def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
                counts.sum()
            )

        def build_top_n_mask(n: int, sorted_keys: np.ndarray) -> np.ndarray:
            mask = np.ones(len(sorted_keys), bool)
            mask[n:] = sorted_keys[n:] != sorted_keys[: max(len(mask) - n, 0)]
            return mask

        def get_shortlist_indices(
            sorted_keys: np.ndarray, owners: np.ndarray
        ) -> np.ndarray:
            composite_keys = sorted_keys << 32 | owners
            order = np.argsort(composite_keys, kind="stable")
            top_per_owner = np.sort(
                order[build_top_n_mask(limit, composite_keys[order])]
            )
            return top_per_owner[
                build_top_n_mask(2 * limit, sorted_keys[top_per_owner])
            ]

        def match_suffixes(group: pa.Table) -> pa.Table:
            # Later sorts are stable, so the rows containing each subset stay in this order.
            group = group.sort_by([("size", "ascending"), ("match_id", "ascending")])
            is_probe = group["asks"].to_numpy() == 1
            size = group["size"].to_numpy()
            match_id = group["match_id"].to_numpy()
            owner = np.unique(group["owner"].to_numpy(), return_inverse=True)[1]
            suffixes = group["codes"].combine_chunks()
            codes, item_ids = np.unique(
                suffixes.flatten().to_numpy(), return_inverse=True
            )
            in_bucket = codes % group["lanes"][0].as_py() == group["lane"][0].as_py()
            lengths = suffixes.value_lengths().to_numpy()
            row_idx = np.repeat(np.arange(len(group)), lengths)
            end_offsets = np.cumsum(lengths)

            def extend_subsets(
                subset_size: int, subset_ids: np.ndarray, last_pos: np.ndarray
            ) -> tuple[int, np.ndarray, np.ndarray]:
                """Extend subsets by one item, keeping those that occur in both a probe and a candidate.

                ``last_pos`` is the flattened position of a subset's last item in each suffix that contains it.
                """
                extension_counts = end_offsets[row_idx[last_pos]] - last_pos - 1
                last_pos = concat_ranges(last_pos + 1, extension_counts)
                subset_keys = (
                    np.repeat(subset_ids, extension_counts) * len(codes)
                    + item_ids[last_pos]
                )
                order = np.argsort(subset_keys, kind="stable")
                subset_ids = np.cumsum(build_top_n_mask(1, subset_keys[order]))
                last_pos = last_pos[order]
                present_by_side = np.zeros((2, len(subset_ids) + 1), bool)
                present_by_side[is_probe[row_idx[last_pos]].astype(int), subset_ids] = (
                    True
                )
                mask = present_by_side.all(axis=0)[subset_ids] & (
                    subset_size > 1 or in_bucket[item_ids[last_pos]]
                )
                return subset_size + 1, subset_ids[mask], last_pos[mask]

            def update_top_matches(
                top_matches: np.ndarray,
                subset_size: int,
                subset_ids: np.ndarray,
                rows: np.ndarray,
            ) -> np.ndarray:
                """Merge the shortlists of a batch of subsets into the top (probe, candidate, overlap) matches."""
                probe_idx = np.flatnonzero(is_probe[rows])
                candidate_idx = np.flatnonzero(~is_probe[rows])
                shortlist = candidate_idx[
                    get_shortlist_indices(
                        subset_ids[candidate_idx], owner[rows[candidate_idx]]
                    )
                ]
                start, end = (
                    np.searchsorted(subset_ids[shortlist], subset_ids[probe_idx], side)
                    for side in ("left", "right")
                )
                probe = np.repeat(rows[probe_idx], end - start)
                candidate = rows[shortlist[concat_ranges(start, end - start)]]
                probe, candidate, overlap = all_matches = np.hstack(
                    [top_matches, [probe, candidate, np.full(len(probe), subset_size)]]
                )
                jaccard = overlap / (size[probe] + size[candidate] - overlap)
                valid = np.flatnonzero(jaccard >= min_jaccard)
                valid = valid[
                    np.lexsort(
                        (
                            match_id[candidate[valid]],
                            -overlap[valid],
                            -jaccard[valid],
                            probe[valid],
                        )
                    )
                ]
                valid = valid[
                    np.sort(
                        np.unique(
                            probe[valid] << 32 | candidate[valid], return_index=True
                        )[1]
                    )
                ]
                return all_matches[
                    :,
                    valid[get_shortlist_indices(probe[valid], owner[candidate[valid]])],
                ]

            top_matches, stack = np.empty((3, 0), np.int64), [
                (1, np.zeros(len(group), np.int64), end_offsets - lengths)
            ]
            while stack:
                subset_size, subset_ids, last_pos = extend_subsets(*stack.pop())
                starts = np.unique(
                    np.searchsorted(subset_ids, subset_ids[::_SUBSETS_AT_A_TIME])
                )
                for batch_ids, batch_pos in zip(
                    np.split(subset_ids, starts)[1:],
                    np.split(last_pos, starts)[1:],
                    strict=True,
                ):
                    if subset_size >= min_overlap:
                        top_matches = update_top_matches(
                            top_matches, subset_size, batch_ids, row_idx[batch_pos]
                        )
                    stack.append((subset_size, batch_ids, batch_pos))
            probe, candidate, overlap = top_matches
            starts = np.flatnonzero(build_top_n_mask(1, probe))
            candidate_table = group.select(["match_id", "owner", "size"]).take(
                candidate
            )
            fields = [column.combine_chunks() for column in candidate_table.columns] + [
                pa.array(overlap, pa.int32())
            ]
            matches = pa.StructArray.from_arrays(
                fields, [*candidate_table.column_names, "shared_count"]
            )
            probe_table = (
                group.select(["size", "codes"])
                .take(probe[starts])
                .rename_columns(["probe_size", "codes"])
            )
            return probe_table.append_column(
                "matches",
                pa.ListArray.from_arrays(np.append(starts, len(probe)), matches),
            )

        return match_suffixes

    def _by_rare_pairs(
        self, probes: DataFrame, candidates: DataFrame, listed: bool
    ) -> DataFrame:
        """Use prefix filtering to find matches that involve a long set and may reach the probe's ``floor`` threshold.

        Returns only a shortlist if ``listed`` is true, and all such matches otherwise.
        """
        return (
            self._hopeful_pairs(probes, candidates, listed)
            .join(
                probes.selectExpr(
                    "content", "size AS probe_size", "codes AS probe_codes"
                ),
                "content",
            )
            .join(candidates, "match_id")
            .withColumn("shared_count", F.size(array_intersect("probe_codes", "codes")))
            .drop("probe_codes", "codes")
        )

    def _hopeful_pairs(
        self, probes: DataFrame, candidates: DataFrame, listed: bool
    ) -> DataFrame:
        """Generate candidate pairs for exact comparison. Two short sets never get the same join key."""
        is_long = F.size("codes") > self.longest_listed

        def explode_prefix_pairs(
            rows: DataFrame, threshold: Column | float, other_side: DataFrame
        ) -> DataFrame:
            # Short sets are only matched to long sets here, and the required overlap grows with the long set's size.
            (min_long_size,) = other_side.filter(is_long).agg(F.min("size")).first()
            min_long_overlap = (col("size") + lit(min_long_size)) * threshold / (
                1 + threshold
            ) - 1e-6
            min_overlap = greatest(
                self._least_overlap(threshold), when(~is_long, min_long_overlap)
            )
            rows = rows.filter(is_long | lit(min_long_size is not None)).withColumn(
                "needed", min_overlap
            )
            rows = rows.withColumn("coded", F.size("codes")).filter("coded >= needed")
            rows = with_column_evaluated_once(rows, "digest", _BITMAP_SQL)
            pairs = extend_itemsets(
                extend_itemsets(rows.withColumnRenamed("codes", "rest"), "rarest"),
                "second",
            )
            pairs = pairs.withColumn("room", F.size("rest") + 2).filter(
                "room >= needed"
            )
            # Shortlists give the best initial threshold when their sets are close in size to the probe.
            size_band = floor(log(_SIZE_BAND_RATIO, "size")) if listed else lit(0)
            return pairs.withColumn(
                "pair", xxhash64("rarest", "second", "probe_is_long", size_band)
            )

        probe_prefixes = explode_prefix_pairs(
            probes.withColumn("probe_is_long", is_long), col("floor"), candidates
        )
        probe_is_long_values = when(is_long, lit([True, False])).otherwise(lit([True]))
        candidate_prefixes = explode_prefix_pairs(
            candidates.withColumn("probe_is_long", explode(probe_is_long_values)),
            self.least_jaccard,
            probes,
        )
        if listed:
            hashed_prefixes = candidate_prefixes.withColumn(
                "draw", xxhash64("pair", "match_id")
            )
            candidate_prefixes = top_per_key(
                hashed_prefixes, ["pair"], ["draw"], 2 * self.limit
            )
        # Each bit that differs between the bitmaps implies an item that is in only one of the two sets.
        hamming_sql = " + ".join(
            f"bit_count(digest[{word}] ^ probe_digest[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        max_overlap = expr(
            f"least(room, probe_room, (coded + probe_coded - ({hamming_sql})) DIV 2)"
        )
        probe_exprs = (
            f"{name} AS probe_{name}" for name in ("size", "room", "coded", "digest")
        )
        candidate_pairs = (
            probe_prefixes.selectExpr("pair", "content", "floor", *probe_exprs)
            .join(never_broadcast(candidate_prefixes), "pair")
            .withColumn(
                "bound", max_overlap / (col("probe_size") + col("size") - max_overlap)
            )
            .filter("bound >= floor")
            .groupBy("content", "match_id")
            .agg(F.max("bound").alias("bound"))
        )
        if listed:
            candidate_pairs = top_per_key(
                candidate_pairs, ["content"], ["-bound", "match_id"], 3 * self.limit
            )
        return candidate_pairs.select("content", "match_id")
