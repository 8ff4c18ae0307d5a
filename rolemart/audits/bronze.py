"""Bronze ingestion audits for completeness, latency and consistency with message headers and keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    min_by,
    shiftright,
    try_element_at,
    unix_micros,
    when,
)

from rolemart.functions.dates import utc_date
from rolemart.operators.ranking import add_row_number
from rolemart.operators.running import RunningAggregate, with_running_aggregates
from rolemart.plans.payloads import REJECT_REASONS, identify_records

_KAFKA_PARTITION_COLUMNS = ("kafka_topic", "kafka_partition")
# A topic may have only one partition, so offsets are processed in blocks of 2 ** 14 for parallelism.
_OFFSET_BLOCK_BITS = 14


def reconciliation(bronze_df: DataFrame) -> DataFrame:
    """Count rejected rows (by reason) and current and superseded posting versions per ingestion date."""
    daily_counts_df = (
        identify_records(bronze_df)
        .groupBy(
            "vacancy_uid",
            "reject_reason",
            expr(utc_date("bronze_ingested_at")).alias("ingested_date"),
        )
        .agg(
            count("*").alias("rows"), F.max("bronze_kafka_timestamp").alias("last_sent")
        )
    )
    # After aggregation each posting has one row per day, regardless of how often it was sent.
    ranked_df = add_row_number(
        daily_counts_df, ["vacancy_uid"], ["-last_sent", "-ingested_date"]
    )

    def count_with_reason(reason: str | None) -> Column:
        return F.sum(
            when(col("reject_reason").eqNullSafe(reason), col("rows")).otherwise(0)
        )

    current_count = expr("count_if(reject_reason IS NULL AND row_no = 1)")
    return ranked_df.groupBy("ingested_date").agg(
        F.sum("rows").alias("rows_count"),
        *(
            count_with_reason(reason).alias(f"{reason}_count")
            for reason in REJECT_REASONS
        ),
        current_count.alias("current_count"),
        (count_with_reason(None) - current_count).alias("superseded_count"),
    )


def offset_gaps(bronze_df: DataFrame) -> DataFrame:
    """Find gaps between the stored offsets of each Kafka partition, with the time ingestion resumed after each."""
    return (
        _with_running_aggregates(
            bronze_df, previous=RunningAggregate(F.max, col("kafka_offset"))
        )
        .filter("previous + 1 < kafka_offset")
        .selectExpr(
            *_KAFKA_PARTITION_COLUMNS,
            "previous + 1 AS first_missing",
            "kafka_offset - 1 AS last_missing",
            "kafka_offset - previous - 1 AS missing_count",
            "ingested_at AS resumed_at",
        )
    )


def ingest_lag(bronze_df: DataFrame) -> DataFrame:
    """Compute ingestion lag and out-of-order and duplicate counts, grouped by each message's first ingestion date."""
    messages_df = _with_running_aggregates(
        bronze_df, latest_before=RunningAggregate(F.max, col("kafka_timestamp"))
    )
    lag_seconds = (unix_micros("ingested_at") - unix_micros("kafka_timestamp")) / 1e6
    return messages_df.groupBy(
        expr(utc_date("ingested_at")).alias("ingested_date")
    ).agg(
        count("*").alias("messages_count"),
        expr("sum(copies - 1) AS extra_rows_count"),
        expr("count_if(kafka_timestamp IS NULL) AS no_timestamp_count"),
        expr("count_if(kafka_timestamp < latest_before) AS out_of_order_count"),
        avg(lag_seconds).alias("avg_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def audit_headers(bronze_df: DataFrame) -> DataFrame:
    """Count rejected rows, and accepted rows with a header or key mismatch, per header source and schema version."""
    headers_df = identify_records(bronze_df).withColumns(
        {
            "header_source": _last_header_value("source"),
            "schema_version": _last_header_value("schema_version"),
        }
    )
    return headers_df.groupBy("header_source", "schema_version").agg(
        count("*").alias("rows_count"),
        count("reject_reason").alias("rejected_count"),
        expr(
            "count_if(reject_reason IS NULL AND NOT header_source <=> source) AS source_mismatch_count"
        ),
        expr(
            "count_if(reject_reason IS NULL AND NOT bronze_event_key <=> vacancy_id) AS key_mismatch_count"
        ),
        F.max("bronze_ingested_at").alias("last_ingested_at"),
    )


def _with_running_aggregates(
    bronze_df: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Keep the first ingested copy of each message and add running aggregates over prior offsets in its partition."""
    messages_df = bronze_df.groupBy(*_KAFKA_PARTITION_COLUMNS, "kafka_offset").agg(
        count("*").alias("copies"),
        F.min("ingested_at").alias("ingested_at"),
        min_by("kafka_timestamp", "ingested_at").alias("kafka_timestamp"),
    )
    with_block_df = messages_df.withColumn(
        "block", shiftright("kafka_offset", _OFFSET_BLOCK_BITS)
    )
    return with_running_aggregates(
        with_block_df, _KAFKA_PARTITION_COLUMNS, ["kafka_offset"], **aggregates
    )


def _last_header_value(key: str) -> Column:
    return try_element_at(
        F.filter("bronze_headers", lambda header: header["key"] == key), lit(-1)
    )["value"]
