"""Training data pipeline: quality filtering, document and passage deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, when

from rolemart.llm import jaccard, mixing, passages, pieces, quality, queries
from rolemart.llm.frames import restore_columns, stash_columns
from rolemart.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id in each group.

    Documents with no words never match and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is recomputed for modified documents. Rows with a null id or text pass through unchanged.
    """
    stashed_df = stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "n_chars")}
    )
    n_chars = when(col("removed_words") > 0, length("text")).otherwise(col("n_chars"))
    deduped_df = passages.remove_repeated_passages(stashed_df).filter(
        "removed_words = 0 OR text != ''"
    )
    return restore_columns(
        deduped_df.withColumn("n_chars", n_chars), docs, "text", "n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, downsampling those that exceed the share cap. No document is repeated.

    Rows are returned in stream order, so each output file has a representative mix of sources. A null source is
    treated as its own source.
    """
    return mixing.interleave_sources(
        docs, mixing.capped_weights(docs, queries.SOURCE_SHARE_CAP)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Null text is encoded as an empty string.
    """
    encoded_df = pieces.encode(
        stash_columns(docs, text=col("text")),
        pieces.PieceModel.load(),
        with_decoded=True,
    )
    metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": expr("decoded = coalesce(text, '')"),
    }
    return restore_columns(
        encoded_df.withColumns(metrics), docs, "token_ids", *metrics
    ).drop("text")


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
