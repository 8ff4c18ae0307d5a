"""Market segmentation: clustering postings that require similar skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from rolemart.functions.postings import DEFAULT_CURRENCY, monthly_salary
from rolemart.models.holdout import report
from rolemart.operators.ranking import top_per_key
from rolemart.plans.gold import (
    get_item_labels,
    aggregate_market_metrics,
    build_posting_facts,
)
from rolemart.sources.scratch import materialize, materialize_with_count
from rolemart.sources.tables import SKILL, VACANCIES, TableReader

NO_SKILLS_SEGMENT = 0
_SKILL_BUCKETS = 2**13
# A skill listed by every posting has an IDF of zero, and cosine distance is undefined for a zero vector.
_MIN_WEIGHT = 0.01


def assign_segments(
    silver: TableReader, segments: int = 12, seed: int = 1, max_passes: int = 100
) -> DataFrame:
    """Assign a ``segment_no`` between 1 and ``segments`` to each posting that lists known skills.

    Uses k-means with cosine distance, since Euclidean distance puts most of these sparse vectors in one cluster.
    Skills are IDF-weighted so that very common ones don't dominate the clustering. Training runs until the
    centroids converge, and reports if it reaches ``max_passes`` first.

    ``silhouette`` scores the whole segmentation: 0 if postings are as close to another segment as to their own, and 1
    if the segments have nothing in common and each is uniform.
    """
    valid_links = silver.read(SKILL.links).join(
        silver.read(SKILL.dimension), SKILL.key, "semi"
    )
    skill_lists = valid_links.groupBy("vacancy_uid").agg(
        collect_list(F.hash(SKILL.key)).alias("skills")
    )
    postings, num_postings = materialize_with_count(
        skill_lists.join(silver.read(VACANCIES), "vacancy_uid", "semi"), lit(True)
    )
    if not num_postings:
        return postings.selectExpr(
            "vacancy_uid", f"{NO_SKILLS_SEGMENT} AS segment_no", "0D AS silhouette"
        )
    term_freqs = HashingTF(
        inputCol="skills", outputCol="listed", numFeatures=_SKILL_BUCKETS
    ).transform(postings)
    idf_weights = IDF(inputCol="listed").fit(term_freqs).idf + _MIN_WEIGHT
    vectors = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="listed", outputCol="features"
    ).transform(term_freqs)
    model = KMeans(
        k=segments, seed=seed, maxIter=max_passes, distanceMeasure="cosine"
    ).fit(vectors)
    clustered = model.transform(vectors)
    summary = model.summary
    has_multiple_clusters = max(summary.clusterSizes) < num_postings
    silhouette = (
        ClusteringEvaluator(distanceMeasure="cosine").evaluate(clustered)
        if has_multiple_clusters
        else 0
    )
    stop_reason = "settled" if summary.numIter < max_passes else "stopped by max_passes"
    report(
        f"segments {stop_reason} after {summary.numIter} passes: silhouette {silhouette:.3f}"
    )
    return materialize(
        clustered.selectExpr(
            "vacancy_uid", "prediction + 1 AS segment_no", f"{silhouette}D silhouette"
        )
    )


def segment_profiles(
    silver: TableReader,
    assignments: DataFrame,
    top_n: int = 5,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Return each segment's size, top skills, remote share and monthly salary. Postings without skills are segment 0.

    The ranking favours skills that are both frequent in the segment and specific to it: a skill's posting count in the
    segment is weighted by the square of the segment's share of all postings with that skill.
    """
    vacancies = silver.read(VACANCIES)
    postings = (
        build_posting_facts(vacancies)
        .withColumn("salary_midpoint", expr(monthly_salary(currency)))
        .join(assignments, "vacancy_uid", "left")
        .fillna({"segment_no": NO_SKILLS_SEGMENT})
    )
    skill_counts = (
        silver.read(SKILL.links)
        .join(assignments, "vacancy_uid")
        .groupBy(SKILL.key, "segment_no")
        .count()
    )
    weight = (
        col("count")
        * (col("count") / F.sum("count").over(Window.partitionBy(SKILL.key))) ** 2
    )
    weighted_skills = skill_counts.withColumn("weight", weight).join(
        get_item_labels(silver, SKILL), SKILL.key
    )
    sorted_labels = sort_array(collect_list(struct("row_no", SKILL.label)))[SKILL.label]
    top_skills = top_per_key(
        weighted_skills, ["segment_no"], ["-weight", SKILL.key], top_n
    )
    skills_by_segment = top_skills.groupBy("segment_no").agg(
        sorted_labels.alias("names")
    )
    return (
        aggregate_market_metrics(postings, ["segment_no"])
        .join(skills_by_segment, "segment_no", "left")
        .select(
            "segment_no",
            "vacancies_count",
            (col("vacancies_count") / vacancies.select(count("*")).scalar()).alias(
                "market_share"
            ),
            coalesce("names", array()).alias("leading_skills"),
            *(
                "companies_count",
                "remote_share",
                lit(currency).alias("salary_currency"),
            ),
            *("salary_count", "salary_median"),
            assignments.select(F.max("silhouette")).scalar().alias("silhouette"),
        )
    )
