"""Analyses of posting version history, which is retained in Bronze but not in Silver."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from rolemart.functions.dates import utc_date
from rolemart.functions.postings import SALARY_MIDPOINT
from rolemart.operators.running import collapse_consecutive_runs
from rolemart.plans.payloads import (
    IS_ACCEPTED,
    VERSION_ORDER,
    get_accepted_versions,
    identify_records,
)

TRACKED_FIELDS = ("title", "remote", "salary_from", "salary_to", "salary_currency")


def change_history(
    bronze: DataFrame, tracked_fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of each posting's tracked fields, with a validity interval per version.

    Records are ordered by Kafka timestamp, so those without one are excluded.
    """
    versions = get_accepted_versions(bronze.filter(isnotnull("kafka_timestamp")))
    records = versions.select("vacancy_uid", *VERSION_ORDER, *tracked_fields).distinct()
    return collapse_consecutive_runs(
        records, ["vacancy_uid"], VERSION_ORDER, tracked_fields
    ).selectExpr(
        "vacancy_uid",
        "int(run_no) AS version_no",
        *tracked_fields,
        "run_start AS valid_from",
        "run_end AS valid_to",
        "rows_count AS records_count",
    )


def market_snapshots(bronze: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute point-in-time totals per source, as if Silver had been rebuilt at the start of each day.

    Bronze is read and shuffled once for all days: each posting keeps one candidate version per day.
    """
    cutoffs = {day: datetime.combine(day, time.min, UTC) for day in days}
    version = struct(
        *VERSION_ORDER,
        "source",
        "company_key",
        "remote",
        expr(f"{SALARY_MIDPOINT} AS pay"),
    )
    before_last_cutoff = bronze.filter(col("ingested_at") < max(cutoffs.values()))
    versions = get_accepted_versions(before_last_cutoff).select(
        "vacancy_uid", version.alias("version")
    )
    latest_per_cutoff = (
        struct(
            lit(day).alias("as_of"),
            F.max(
                when(col("version.bronze_ingested_at") < cutoff, col("version"))
            ).alias("version"),
        )
        for day, cutoff in cutoffs.items()
    )
    return (
        versions.groupBy("vacancy_uid")
        .agg(array(*latest_per_cutoff).alias("known"))
        .select(inline("known"))
        .filter(isnotnull("version"))
        .select("as_of", "version.*")
        .groupBy("as_of", "source")
        .agg(
            count("*").alias("vacancies_count"),
            count_distinct("company_key").alias("companies_count"),
            count_if("remote").alias("remote_count"),
            count("pay").alias("salary_count"),
            avg("pay").alias("salary_avg"),
        )
    )


def lifetimes(bronze: DataFrame, today: date, inactivity_days: int = 14) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per source: the share of postings that outlast each listing duration.

    A posting is listed from its first Kafka timestamp date through its last. It counts as closed after more than
    ``inactivity_days`` without a record; until then it is right-censored.
    """
    observations = identify_records(bronze.filter(isnotnull("kafka_timestamp"))).filter(
        IS_ACCEPTED
    )
    first, last = (
        expr(utc_date(f"{agg_func}(bronze_kafka_timestamp)"))
        for agg_func in ("min", "max")
    )
    postings = observations.groupBy("source", "vacancy_id").agg(
        (date_diff(last, first) + 1).alias("days_listed"),
        (last < today - timedelta(inactivity_days)).alias("closed"),
    )
    durations = postings.groupBy("source", "days_listed").agg(
        count_if("closed").alias("closed_count"),
        count_if(~col("closed")).alias("still_listed_count"),
    )
    # There is one row per source and duration, so window partitions are bounded by the number of days covered.
    by_source = Window.partitionBy("source")
    at_risk = F.sum(expr("closed_count + still_listed_count")).over(
        by_source.orderBy(desc("days_listed"))
    )
    survival = product(expr("1 - closed_count / at_risk_count")).over(
        by_source.orderBy("days_listed")
    )
    count_columns = at_risk.alias("at_risk_count"), "closed_count", "still_listed_count"
    return durations.select("source", "days_listed", *count_columns).withColumn(
        "survival_share", survival
    )
