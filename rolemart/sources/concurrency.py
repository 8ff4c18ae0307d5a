"""Parallelism helpers for jobs or inputs that are too small to use all cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Repartitioning is only worth the shuffle if it increases parallelism by at least this factor.
_MIN_PARALLELISM_GAIN = 2


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` ahead of expensive work if it has too few partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.select().rdd.getNumPartitions() * _MIN_PARALLELISM_GAIN <= parallelism
        else df
    )


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently. Once all finish, raise the first failure in submission order, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
