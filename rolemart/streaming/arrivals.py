"""Streaming daily arrival counts per source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rolemart.functions.dates import utc_date
from rolemart.operators.columns import with_columns
from rolemart.plans.payloads import get_accepted_versions
from rolemart.sources.tables import Table
from rolemart.streaming.state import PostingTotals

_DAILY_COLUMNS = {"event_date": "date", "source": "string", "records_count": "bigint"}


class DailyArrivals(PostingTotals):
    """Count records, distinct postings and new postings per event date and source.

    A late record can move a posting's first-seen date earlier.
    """

    name = "daily_arrivals"
    state = Table(
        "live",
        "posting_days",
        {"vacancy_uid": "string"} | _DAILY_COLUMNS | {"load_id": "string"},
    )
    state_keys = ("vacancy_uid", "event_date", "source")
    totals = Table(
        "live",
        "daily_arrivals",
        _DAILY_COLUMNS
        | {
            "postings_count": "bigint",
            "new_postings_count": "bigint",
            "load_id": "string",
        },
    )
    totals_keys = ("event_date", "source")

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        valid_df = get_accepted_versions(batch_df.filter("kafka_timestamp IS NOT NULL"))
        return self.fold(
            with_columns(
                valid_df,
                {
                    "event_date": utc_date("bronze_kafka_timestamp"),
                    "records_count": "1",
                },
            )
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.state_keys).agg(
            F.sum("records_count").alias("records_count")
        )

    def tally(self, state_df: DataFrame) -> DataFrame:
        # The state has one row per posting per day, regardless of how many times the posting was sent.
        is_first_day = col("event_date") == F.min("event_date").over(
            Window.partitionBy("vacancy_uid")
        )
        is_new = is_first_day.cast("int").alias("new_postings_count")
        return state_df.select(*_DAILY_COLUMNS, lit(1).alias("postings_count"), is_new)

    def result(self) -> DataFrame:
        return self.warehouse.read(self.totals).drop("load_id")
