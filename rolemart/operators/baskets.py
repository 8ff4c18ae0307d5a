"""Frequent itemset mining over baskets stored as arrays of numeric item codes, in ascending order of frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)

from rolemart.sources.scratch import materialize

# Long baskets are split into rows that each start itemsets from this many items, so that no row causes a straggler task.
_FIRST_ITEMS_PER_ROW = 64


def encode_items(links: DataFrame, item_col: str, least_count: int) -> DataFrame:
    """Assign a ``code`` to every item with at least ``least_count`` links. Less frequent items get lower codes."""
    counts = links.groupBy(item_col).count().filter(col("count") >= least_count)
    return materialize(
        counts.orderBy("count", item_col).select(
            item_col, monotonically_increasing_id().alias("code")
        )
    )


def build_baskets(
    links: DataFrame, codes: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Return each basket's total item count, ``size``, and the sorted ``codes`` of its encoded items.

    Links must be distinct, so a basket is never longer than the list of codes.
    """
    encoded = links.join(codes, item_col, "left")
    return encoded.groupBy(basket_col).agg(
        count("*").alias("size"), sort_array(collect_list("code")).alias("codes")
    )


def extend_itemsets(
    df: DataFrame, item_col: str, max_candidates: int | None = None
) -> DataFrame:
    """Extend itemsets by one item: explode ``rest`` into ``item_col`` and keep the subsequent codes as ``rest``."""
    candidates = F.slice("rest", 1, max_candidates) if max_candidates else "rest"
    exploded = df.select("*", posexplode(candidates).alias("_place", item_col))
    return exploded.withColumn(
        "rest", expr("slice(rest, _place + 2, size(rest))")
    ).drop("_place")


def find_frequent_itemsets(
    baskets: DataFrame, least_count: int, largest: int
) -> dict[int, DataFrame]:
    """Return itemsets (``subset``, ``baskets_count``) found in at least ``least_count`` baskets, keyed by size.

    Identical baskets are collapsed into one weighted row. Only frequent itemsets are extended, and only with more
    frequent items, so starting from rare items prunes most branches early. Only partial counts are shuffled.
    """
    starts = explode(sequence(lit(1), F.size("codes"), lit(_FIRST_ITEMS_PER_ROW)))
    suffixes = baskets.filter("size(codes) > 0").withColumn("start", starts)
    weighted = materialize(
        suffixes.groupBy(expr("slice(codes, start, size(codes)) AS rest")).count()
    )

    itemsets_by_size, item_cols = {}, []
    for size in range(1, largest + 1):
        item_cols.append(f"item_{size}")
        weighted = extend_itemsets(
            weighted, item_cols[-1], _FIRST_ITEMS_PER_ROW if size == 1 else None
        )
        support_counts = weighted.groupBy(*item_cols).agg(
            F.sum("count").alias("baskets_count")
        )
        frequent = support_counts.filter(col("baskets_count") >= least_count)
        if 1 < size < largest:
            frequent = materialize(frequent)
            weighted = weighted.join(frequent, item_cols, "semi")
        itemsets_by_size[size] = frequent.select(
            array(*item_cols).alias("subset"), "baskets_count"
        )
    return itemsets_by_size
