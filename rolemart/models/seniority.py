"""Seniority classification for all postings, trained on the text of those labelled by their job board."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, lower, when

from rolemart.functions.text import words
from rolemart.models.holdout import TRAIN, Estimates, role, attach_holdout_score

# Seniority levels used by job boards, in ascending order.
LEVELS = ["intern", "junior", "middle", "senior", "lead"]
_WORD_BUCKETS = 2**12
# The weight of a title word relative to a description word.
_TITLE_WEIGHT = 3


def estimate_seniority(vacancies: DataFrame) -> Estimates:
    """Predict seniority from the title and full description using Naive Bayes, which trains in a single pass.

    The metric is the misclassification rate. The baseline always predicts the most frequent level.
    """
    level = lower("qualification")
    # Prefix title words to separate them from description words, and repeat them under several prefixes to upweight them.
    title_exprs = (
        f"transform(title_words, word -> 'title {i} ' || word)"
        for i in range(_TITLE_WEIGHT)
    )
    postings = (
        vacancies.withColumn("stated_level", when(level.isin(LEVELS), level))
        .withColumn("role", role("stated_level"))
        .selectExpr("*", f"{words('title')} AS title_words")
        .selectExpr(
            "*",
            f"concat({', '.join(title_exprs)}, {words('description_text')}) AS terms",
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    postings = hashing_tf.transform(postings)
    output_cols = ("vacancy_uid", "role", "stated_level")
    train = postings.filter(col("role") == TRAIN)
    counts = dict(train.groupBy("stated_level").count().collect())
    if not counts:
        return Estimates(
            postings.selectExpr(*output_cols, "string(NULL) AS estimated_level")
        )

    levels_by_frequency = sorted(counts, key=lambda name: (-counts[name], name))
    labels = lit(levels_by_frequency)
    model = NaiveBayes().fit(
        train.withColumn("label", array_position(labels, col("stated_level")) - 1)
    )
    predictions = model.transform(postings).select(
        *output_cols, labels[col("prediction").cast("int")].alias("estimated_level")
    )
    actual = col("stated_level")
    model_error = actual != col("estimated_level")
    baseline_error = actual != levels_by_frequency[0]
    return attach_holdout_score(
        "seniority", predictions, model_error.cast("int"), baseline_error.cast("int")
    )
