"""Streaming results match a batch run over the full log, regardless of micro-batch boundaries or restarts."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from rolemart.sources.folder import Folder
from rolemart.sources.log import KafkaLog, ParquetLog, from_connector, to_connector
from rolemart.sources.tables import MESSAGE_COLUMNS, VACANCIES_RAW, VACANCY_LOG
from rolemart.sources.warehouse import ParquetWarehouse
from rolemart.streaming import queries as streams
from rolemart.streaming.arrivals import DailyArrivals
from rolemart.streaming.demand import SkillDemand
from rolemart.streaming.ingest import BronzeIngestion
from rolemart.streaming.latest import LatestVacancies
from rolemart.streaming.quarantine import (
    ACCEPTED_RECORDS,
    QUARANTINED_RECORDS,
    Validation,
)
from tests.support import one_by_one
from tests.support.compare import assert_rows, collect_rows
from tests.support.one_by_one import group_rows
from tests.support.stored import read_rows


class FailAfterWriteWarehouse(ParquetWarehouse):
    """Warehouse that raises after each write to simulate a crash before the micro-batch is committed."""

    def replace(self, table, df):
        super().replace(table, df)
        raise OSError("lost the machine")

    def replace_matching(self, table, df, keys):
        super().replace_matching(table, df, keys)
        raise OSError("lost the machine")

    def replace_partitions(self, table, df):
        super().replace_partitions(table, df)
        raise OSError("lost the machine")


def read_expected_messages(folder):
    return one_by_one.to_bronze_rows(read_rows(folder, VACANCY_LOG))


def with_record_columns(row):
    return row | {
        f"record_{name}": row[f"bronze_kafka_{name}"]
        for name in ("partition", "offset", "timestamp")
    }


def latest(folder):
    vacancy_groups = group_rows(
        one_by_one.accepted(read_expected_messages(folder)), "vacancy_uid"
    ).values()
    return [
        with_record_columns(max(rows, key=one_by_one.age))
        | {"records_count": len(rows)}
        for rows in vacancy_groups
    ]


def arrivals(folder):
    accepted = one_by_one.accepted(read_expected_messages(folder))
    dated_rows = [
        row | {"event_date": ts.date()}
        for row in accepted
        if (ts := row["bronze_kafka_timestamp"])
    ]
    earliest_rows = (
        min(rows, key=one_by_one.nulls_first_key("event_date"))
        for rows in group_rows(dated_rows, "vacancy_uid").values()
    )
    new_postings = group_rows(earliest_rows, "event_date", "source")
    return [
        rows[0]
        | {
            "records_count": len(rows),
            "postings_count": len(group_rows(rows, "vacancy_uid")),
        }
        | {"new_postings_count": len(new_postings[group_key])}
        for group_key, rows in group_rows(dated_rows, "event_date", "source").items()
    ]


def demand(folder):
    postings = latest(folder)
    source_counts = Counter(row["source"] for row in postings)
    return [
        rows[0]
        | {
            "vacancies_count": len(rows),
            "remote_count": sum(row["remote"] is True for row in rows),
        }
        | {
            "source_vacancies_count": source_counts[source],
            "demand_share": len(rows) / source_counts[source],
        }
        for (kind, source, _), rows in group_rows(
            one_by_one.links(postings), "kind", "source", "item_key"
        ).items()
        if kind == "skill"
    ]


@pytest.fixture
def run_with_a_stop(spark, odd_folder, warehouse, tmp_path):
    """Return a runner that processes the later offsets, fails on the earlier ones, then restarts the job twice."""

    def run(job_class, **job_kwargs):
        records_df = Folder(spark, odd_folder).read(VACANCY_LOG)
        log = ParquetLog(f"{tmp_path}/log")
        job = job_class(warehouse, log, **job_kwargs)
        log.publish(records_df.filter("record_offset >= 120"))
        job.drain()
        log.publish(records_df.filter("record_offset < 120"))
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            replace(
                job,
                warehouse=FailAfterWriteWarehouse(
                    spark, warehouse.location, prefix=warehouse.prefix
                ),
            ).drain()
        job.drain()
        job.drain()
        return job

    return run


def test_ingestion_stores_messages_unchanged(spark, folder):
    assert_rows(
        streams.ingest_log_to_bronze(spark, folder), read_expected_messages(folder)
    )


def test_each_record_is_accepted_or_quarantined(spark, folder):
    accepted = one_by_one.accepted(read_expected_messages(folder))
    rejected = one_by_one.rejected(read_expected_messages(folder))
    expected = [
        *(
            with_record_columns(row) | {"destination": "accepted", "payload": None}
            for row in accepted
        ),
        *(
            with_record_columns(row)
            | {"destination": "quarantine", "payload": row["bronze_payload"]}
            for row in rejected
        ),
    ]
    assert_rows(streams.stream_quarantine(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_latest_vacancies, latest),
        (streams.stream_daily_arrivals, arrivals),
        (streams.stream_skill_demand, demand),
    ],
)
def test_streaming_queries_match_batch_results(spark, sample_folder, query, expected):
    assert_rows(query(spark, sample_folder), expected(sample_folder))


def test_ingestion_is_idempotent_on_batch_replay(odd_folder, run_with_a_stop):
    job = run_with_a_stop(BronzeIngestion)
    assert_rows(
        job.warehouse.read(VACANCIES_RAW).select(*MESSAGE_COLUMNS),
        read_expected_messages(odd_folder),
    )


def test_validation_is_idempotent_on_batch_replay(odd_folder, run_with_a_stop):
    warehouse = run_with_a_stop(
        Validation, ingested_at=one_by_one.INGESTED_AT
    ).warehouse
    for table, get_expected in (
        (ACCEPTED_RECORDS, one_by_one.accepted),
        (QUARANTINED_RECORDS, one_by_one.rejected),
    ):
        assert_rows(
            warehouse.read(table).drop(*table.partition_by),
            get_expected(read_expected_messages(odd_folder)),
        )


def test_upsert_is_idempotent_on_batch_replay(odd_folder, run_with_a_stop):
    job = run_with_a_stop(LatestVacancies)
    assert_rows(
        job.warehouse.read(job.state).drop("load_id", "bronze_ingested_at"),
        latest(odd_folder),
    )


@pytest.mark.parametrize(
    ("kind", "expected"), [(DailyArrivals, arrivals), (SkillDemand, demand)]
)
def test_recovers_from_failure_between_aggregate_and_state_writes(
    odd_folder, run_with_a_stop, kind, expected
):
    assert_rows(run_with_a_stop(kind).result(), expected(odd_folder))


def test_single_record_batch_writes_one_state_row(
    spark, odd_folder, warehouse, tmp_path
):
    log = ParquetLog(f"{tmp_path}/log")
    job = LatestVacancies(warehouse, log)
    log.publish(Folder(spark, odd_folder).read(VACANCY_LOG))
    job.drain()
    files_before = set(warehouse.read(job.state).inputFiles())
    record = (
        "vacancies.raw",
        0,
        10**6,
        None,
        -1,
        None,
        b'{"source": "new", "id": "1"}',
        None,
    )
    log.publish(spark.createDataFrame([record], VACANCY_LOG.schema))
    job.drain()
    files_after = set(warehouse.read(job.state).inputFiles())
    assert (
        files_before < files_after
        and warehouse.read(job.state).count() == len(latest(odd_folder)) + 1
    )
    assert (
        spark.read.parquet(
            *(path for path in files_after - files_before if "part=rows" in path)
        ).count()
        == 1
    )


def test_running_ingestion_stores_invalid_utf8_records_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    def publish_record(offset, value):
        record = ("vacancies.raw", 0, offset, None, -1, None, value, None)
        log.publish(spark.createDataFrame([record], VACANCY_LOG.schema).coalesce(1))

    log = ParquetLog(f"{tmp_path}/log", max_files_per_batch=1)
    # The invalid UTF-8 payload is synthetic test data.
    publish_record(0, b"a\xffb")
    query = BronzeIngestion(warehouse, log).follow("100 milliseconds")
    try:
        query.processAllAvailable()
        (first_row,) = collect_rows(warehouse.read(VACANCIES_RAW))
        publish_record(1, b"")
        query.processAllAvailable()
    finally:
        query.stop()
    stored_rows = collect_rows(warehouse.read(VACANCIES_RAW).orderBy("kafka_offset"))
    assert [row["payload"] for row in stored_rows] == [
        "a\N{REPLACEMENT CHARACTER}b",
        "",
    ]
    assert stored_rows[0] == first_row
    assert first_row["ingested_date"] == first_row["ingested_at"].date()


def test_kafka_columns_and_options(spark):
    position_fields = "topic string, partition int, offset bigint"
    schema = f"key binary, value binary, {position_fields}, timestamp timestamp, timestampType int"
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "t", 1, 2, None, -1)], schema
    ).selectExpr("*", "array() AS headers")
    records_df = from_connector(kafka_df)
    assert records_df.columns == list(VACANCY_LOG.columns)
    assert to_connector(records_df).first().asDict() == {
        "topic": "t",
        "key": b"k",
        "value": b"v",
        "headers": [],
    }
    assert KafkaLog("broker.example:9092").read_options("t") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "t",
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert (
        "kafka.max.request.size" not in KafkaLog("broker.example:9092").write_options()
    )
    large_record_log = KafkaLog("broker.example:9092", max_record_bytes=5_000_000)
    assert int(large_record_log.write_options()["kafka.max.request.size"]) > 5_000_000
