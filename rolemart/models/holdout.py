"""Train/test splitting and holdout evaluation of models against a naive baseline."""

import sys
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, isnull, lit, right, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# A uid is a hash, so splitting on its last hex digit deterministically holds out 3/16 of the postings.
_HOLDOUT_HASH_DIGITS = ["0", "1", "2"]


@dataclass(frozen=True)
class HoldoutScore:
    """Mean errors on the holdout set. The errors are ``None`` if the set is empty or no model was trained."""

    test_rows: int = 0
    model_error: float | None = None
    baseline_error: float | None = None


@dataclass(frozen=True)
class Estimates:
    rows: DataFrame
    score: HoldoutScore = HoldoutScore()


def role(label_col: str) -> Column:
    is_holdout = right("vacancy_uid", lit(1)).isin(_HOLDOUT_HASH_DIGITS)
    return when(isnull(label_col), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)


def attach_holdout_score(
    model_name: str, df: DataFrame, model_error: Column, baseline_error: Column
) -> Estimates:
    """Return the rows with their holdout score, which is also printed and stored in the last column's metadata."""
    metrics = (
        df.filter(col("role") == TEST)
        .agg(count("*"), avg(model_error), avg(baseline_error))
        .first()
    )
    report(
        f"{model_name} model on {metrics[0]} test rows: error {metrics[1]}, baseline error {metrics[2]}"
    )
    score = HoldoutScore(*metrics)
    return Estimates(df.withMetadata(df.columns[-1], asdict(score)), score)


def report(message: str) -> None:
    """Print an evaluation result to stderr so that it is visible regardless of the logging configuration."""
    print(message, file=sys.stderr)
