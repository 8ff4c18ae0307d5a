"""Tests for audits that parse payloads. The other audits are tested against their SQL definitions."""

import json
from collections import Counter
from contextlib import suppress

from rolemart.audits import queries as audits
from rolemart.plans.payloads import REJECT_REASONS
from rolemart.sources.tables import VACANCIES_RAW, VACANCY_LOG
from tests.support import one_by_one
from tests.support.compare import assert_rows
from tests.support.one_by_one import group_rows
from tests.support.stored import read_rows


def test_bronze_reconciliation_accounts_for_every_row(spark, folder):
    bronze_rows = read_rows(folder, VACANCIES_RAW)
    current_counts = Counter(
        row["bronze_ingested_at"].date()
        for row in one_by_one.get_current_postings(bronze_rows)
    )
    records = (
        one_by_one.flattened(row) | {"day": row["ingested_at"].date()}
        for row in bronze_rows
    )
    expected = []
    for (day,), rows in group_rows(records, "day").items():
        reason_counts = Counter(row["reject_reason"] for row in rows)
        expected.append(
            {"ingested_date": day, "rows_count": len(rows)}
            | {f"{reason}_count": reason_counts[reason] for reason in REJECT_REASONS}
            | {
                "current_count": current_counts[day],
                "superseded_count": reason_counts[None] - current_counts[day],
            }
        )
    assert_rows(audits.bronze_reconciliation(spark, folder), expected)


def test_header_audit_counts_payload_mismatches(spark, folder):
    records = []
    for row in read_rows(folder, VACANCIES_RAW):
        headers = {header["key"]: header["value"] for header in row["headers"] or []}
        header_fields = {
            "header_source": headers.get("source"),
            "schema_version": headers.get("schema_version"),
        }
        records.append(one_by_one.flattened(row) | header_fields)
    expected = []
    for rows in group_rows(records, "header_source", "schema_version").values():
        valid_rows = [row for row in rows if not row["reject_reason"]]
        metrics = {
            "rows_count": len(rows),
            "rejected_count": len(rows) - len(valid_rows),
            "source_mismatch_count": sum(
                row["header_source"] != row["source"] for row in valid_rows
            ),
            "key_mismatch_count": sum(
                row["bronze_event_key"] != row["vacancy_id"] for row in valid_rows
            ),
            "last_ingested_at": max(row["bronze_ingested_at"] for row in rows),
        }
        expected.append(rows[0] | metrics)
    assert_rows(audits.bronze_header_audit(spark, folder), expected)


def test_dead_letter_backlog(spark, folder):
    log_rows = read_rows(folder, VACANCY_LOG)
    dead_letters = []
    for record in one_by_one.to_bronze_rows(log_rows, topic="vacancies.errors"):
        with suppress(ValueError):
            match json.loads(record["payload"] or ""):
                case {"url": str(url)} as payload if url:
                    dead_letters.append(record | payload)
    published = group_rows(
        one_by_one.accepted(one_by_one.to_bronze_rows(log_rows)), "url"
    )
    expected = []
    for url, failures in group_rows(dead_letters, "url").items():
        latest = max(
            failures,
            key=one_by_one.nulls_first_key(
                "kafka_timestamp", "kafka_offset", "kafka_partition"
            ),
        )
        failed_at = latest["kafka_timestamp"]
        published_at = max(
            filter(None, (row["bronze_kafka_timestamp"] for row in published[url])),
            default=None,
        )
        expected.append(
            latest
            | {
                "failures_count": len(failures),
                "last_stage": latest.get("stage"),
                "last_error": latest.get("error"),
            }
            | {"last_failed_at": failed_at, "last_published_at": published_at}
            | {
                "recovered": bool(
                    published_at and failed_at and published_at > failed_at
                )
            }
        )
    assert_rows(audits.dead_letter_backlog(spark, folder), expected)
