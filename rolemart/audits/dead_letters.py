"""Dead-letter audit that identifies collector failures still needing a retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from rolemart.functions.text import clean_text
from rolemart.plans.messages import to_bronze_messages, parse_dead_letters
from rolemart.plans.payloads import IS_ACCEPTED, identify_records
from rolemart.sources.log import ERRORS_TOPIC, POSTINGS_TOPIC


def backlog(
    log_df: DataFrame,
    postings_topic: str = POSTINGS_TOPIC,
    errors_topic: str = ERRORS_TOPIC,
) -> DataFrame:
    """Return each failed URL with its latest failure and whether a valid posting for it was published afterwards."""
    failure_struct = struct(
        "record_timestamp", "record_offset", "record_partition", "stage", "error"
    )
    failures_df = (
        parse_dead_letters(log_df.filter(col("topic") == errors_topic))
        .groupBy("url")
        .agg(count("*").alias("failures_count"), F.max(failure_struct).alias("newest"))
    )
    successes_df = (
        identify_records(
            to_bronze_messages(log_df.filter(col("topic") == postings_topic))
        )
        .filter(IS_ACCEPTED)
        .groupBy(expr(clean_text("url")).alias("url"))
        .agg(F.max("bronze_kafka_timestamp").alias("last_published_at"))
    )
    return failures_df.join(successes_df, "url", "left").selectExpr(
        "url",
        "failures_count",
        "newest.stage AS last_stage",
        "newest.error AS last_error",
        "newest.record_timestamp AS last_failed_at",
        "last_published_at",
        "(last_published_at > newest.record_timestamp) IS TRUE AS recovered",
    )
