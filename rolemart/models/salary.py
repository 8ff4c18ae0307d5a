"""Monthly salary estimation for all postings, trained on those with a stated salary."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log, stddev_pop

from rolemart.functions.postings import DEFAULT_CURRENCY, monthly_salary
from rolemart.functions.text import words
from rolemart.models.holdout import TRAIN, Estimates, role, attach_holdout_score
from rolemart.operators.columns import with_columns
from rolemart.plans.gold import union_link_tables
from rolemart.sources.scratch import materialize_with_count
from rolemart.sources.tables import VACANCIES, TableReader

_OUTPUT_COLUMNS = ("vacancy_uid", "role", "stated_salary")
_CATEGORICAL_COLUMNS = (
    "source",
    "qualification",
    "salary_qualification",
    "employment",
    "remote",
)
# Labels are clipped to these quantiles so that a salary that is off by a factor of 1,000 can't distort the fit.
_OUTLIER_QUANTILES = (0.01, 0.99)
# The ridge penalty on the summed loss. It shrinks features seen in only one or two postings, regardless of table size.
_RIDGE_PENALTY = 3.0


def estimate_salaries(
    silver: TableReader, currency: str = DEFAULT_CURRENCY, num_features: int = 2**16
) -> Estimates:
    """Estimate salaries by ridge regression of log salary on categorical columns, title words, skills, fields and locations.

    Features are hashed into ``num_features`` buckets, which should far exceed the number of common features. The metric
    is the mean absolute error of log salary. The baseline always predicts the median.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
    raw_features, train_count = materialize_with_count(
        _build_features(silver, currency), col("role") == TRAIN
    )
    postings = hashing_tf.transform(raw_features)
    if not train_count:
        return Estimates(
            postings.selectExpr(*_OUTPUT_COLUMNS, "double(NULL) AS estimated_salary")
        )

    train = postings.filter(col("role") == TRAIN)
    log_salary = log("stated_salary")
    quantiles = train.approxQuantile("stated_salary", [*_OUTLIER_QUANTILES, 0.5], 0.001)
    lower_bound, upper_bound, median = (lit(math.log(amount)) for amount in quantiles)
    train = train.withColumn(
        "label", least(greatest(log_salary, lower_bound), upper_bound)
    )
    # Rescale the penalty because Spark applies it to the mean loss and divides it by the label standard deviation.
    penalty = _RIDGE_PENALTY * train.agg(stddev_pop("label")).first()[0] / train_count
    model = LinearRegression(
        solver="l-bfgs", regParam=penalty, standardization=False, tol=1e-4
    ).fit(train)
    predictions = model.transform(postings).select(
        *_OUTPUT_COLUMNS, exp("prediction").alias("estimated_salary")
    )
    return attach_holdout_score(
        "salary",
        predictions,
        F.abs(log("estimated_salary") - log_salary),
        F.abs(median - log_salary),
    )


def _build_features(silver: TableReader, currency: str) -> DataFrame:
    """Build each posting's label and raw features (``traits``), excluding stated pay to avoid target leakage."""
    categories = ", ".join(
        f"concat_ws(' ', '{name}', lower(string({name})))"
        for name in _CATEGORICAL_COLUMNS
    )
    column_exprs = {
        "stated_salary": monthly_salary(currency),
        "traits": f"array({categories}) || {words('title')}",
    }
    postings = with_columns(silver.read(VACANCIES), column_exprs).withColumn(
        "role", role("stated_salary")
    )
    items = (
        union_link_tables(silver)
        .groupBy("vacancy_uid")
        .agg(expr("collect_list(hex(xxhash64(kind, item_key))) items"))
    )
    return postings.join(items, "vacancy_uid", "left").selectExpr(
        *_OUTPUT_COLUMNS, "traits || nvl(items, array()) AS traits"
    )
