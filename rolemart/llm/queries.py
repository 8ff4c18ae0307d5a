"""Queries that run each operator with its production settings on a folder of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
)

from rolemart.llm import (
    jaccard,
    language,
    licences,
    mixing,
    passages,
    pieces,
    quality,
    search,
    shards,
    vector_dedup,
)
from rolemart.llm.rules import RuleEnsemble

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.7
# Each source's share of the corpus is capped at this value when computing mixture weights.
SOURCE_SHARE_CAP = 0.05


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.jaccard_clusters(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = pieces.encode(
        read_table(spark, folder, "documents"),
        pieces.PieceModel.load(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for each vector whose id is divisible by 50.

    Vectors are quantized in steps of 1/256.
    """
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", search.quantize_vector("embedding", 256)
    )
    return search.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language and code-switched spans. One of five folds is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=5, fold=0)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. One of four folds is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(folds=4, fold=2)
    )
    scored = quality.score_quality(docs, train_quality_model(spark, folder)).drop(
        "text"
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(folds=4, fold=2))
    return quality.fit_quality_model(read_table(spark, folder, "documents"), labels)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words duplicated from an earlier document, and report the removed passages."""
    return passages.remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to training stream slots using capped source weights. Excess documents get a null slot."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.capped_weights(docs, SOURCE_SHARE_CAP))
    return mixed.drop("text").withColumn("selected", isnotnull("slot"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, record size and checksum. Shards are balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        "text",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return shards.assign_shards(records, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "row_no",
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licences.scan_licences(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster, edge count and keep flag at a cosine similarity threshold of 0.9."""
    return vector_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")
