"""Entry points that train and apply each model on a folder of Silver tables."""

from pyspark.sql import DataFrame, SparkSession

from rolemart.models.salary import estimate_salaries
from rolemart.models.segments import assign_segments, segment_profiles
from rolemart.models.seniority import estimate_seniority
from rolemart.sources.folder import Folder
from rolemart.sources.tables import VACANCIES


def salary_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's stated and estimated monthly salary, and print the model and baseline holdout errors."""
    return estimate_salaries(Folder(spark, folder)).rows


def qualification_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's stated and estimated seniority, and print the model and baseline holdout errors."""
    return estimate_seniority(Folder(spark, folder).read(VACANCIES)).rows


def vacancy_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster postings by skills and return each segment's size, top skills, remote share and salary."""
    silver = Folder(spark, folder)
    return segment_profiles(silver, assign_segments(silver))
