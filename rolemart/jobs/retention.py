"""Data retention jobs: archive superseded Bronze versions and erase companies on request."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, when, xxhash64

from rolemart.jobs.rebuild import rebuild_gold
from rolemart.operators.joins import join_summary
from rolemart.operators.stacking import union_by_name
from rolemart.plans.payloads import (
    IS_ACCEPTED,
    VERSION_ORDER,
    flatten,
    identify_records,
)
from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.scratch import materialize, materialize_with_count
from rolemart.sources.tables import (
    COMPANIES,
    ERASED_POSTINGS,
    ITEM_KINDS,
    LOG_POSITION,
    REJECTED_VACANCIES,
    VACANCIES,
    VACANCIES_ARCHIVE,
    VACANCIES_RAW,
    Table,
)
from rolemart.sources.warehouse import Warehouse

# Rows that share this key are duplicates and are removed together.
_ROW_KEY = (*(name.removeprefix("bronze_") for name in LOG_POSITION), "payload_hash")


def archive_versions(
    warehouse: Warehouse,
    cutoff: datetime,
    bronze: Table = VACANCIES_RAW,
    archive: Table = VACANCIES_ARCHIVE,
) -> int:
    """Archive accepted rows that were ingested before ``cutoff`` and have been superseded, and return the row count.

    This does not affect Silver. Rejected rows and each posting's latest version are retained regardless of age.
    """
    deleter = _PartitionRowDeleter(warehouse, bronze, archive)
    records = identify_records(deleter.rows()).filter(IS_ACCEPTED)
    versions = materialize(
        records.selectExpr(
            *deleter.row_key, "vacancy_uid", f"struct({', '.join(VERSION_ORDER)}) age"
        )
    )
    latest_versions = versions.groupBy("vacancy_uid").agg(F.max("age").alias("newest"))
    candidates = join_summary(
        versions.filter(col("ingested_at") < cutoff), latest_versions, ["vacancy_uid"]
    )
    return deleter.remove(candidates.filter("age < newest"), archived=True)


def erase_companies(
    warehouse: Warehouse,
    company_keys: Sequence[str],
    bronze: Table = VACANCIES_RAW,
    archive: Table = VACANCIES_ARCHIVE,
) -> dict[Table, int]:
    """Delete companies and all postings ever linked to them, rebuild Gold, and return deleted row counts per table.

    A rejected message is deleted if it references one of the companies or is keyed by one of their posting ids. The
    postings are recorded first, so a rerun can still find those whose only link to a company has been deleted. Previous
    versions of the Silver and Gold tables retain the rows until an operator deletes the ``obsolete_folders``.
    """
    is_requested = col("company_key").isin(list(company_keys))
    deleters = [
        _PartitionRowDeleter(warehouse, table, archive) for table in (bronze, archive)
    ]
    messages = [
        materialize(_with_erasure_keys(deleter.rows(), *deleter.row_key))
        for deleter in deleters
    ]

    matched = union_by_name([warehouse.read(VACANCIES), *messages]).filter(
        is_requested & isnotnull("vacancy_uid")
    )
    erasure_log = (
        union_by_name([warehouse.read(ERASED_POSTINGS), matched])
        .select(*ERASED_POSTINGS.columns)
        .distinct()
    )
    warehouse.replace(ERASED_POSTINGS, erasure_log)
    postings = warehouse.read(ERASED_POSTINGS).filter(is_requested)
    erasure_keys = materialize(
        postings.selectExpr(
            "explode(array(vacancy_uid, 'id ' || vacancy_id)) AS mark"
        ).distinct()
    )

    def flag_erased(keyed_df: DataFrame) -> DataFrame:
        joined = keyed_df.join(
            erasure_keys.withColumn("marked", lit(True)), "mark", "left"
        )
        return joined.withColumn(
            "erased", (is_requested | col("marked")).eqNullSafe(True)
        )

    def overwrite_if_changed(table: Table, retained_df: DataFrame) -> int:
        if deleted_count := warehouse.read(table).count() - retained_df.count():
            warehouse.replace(table, retained_df)
        return deleted_count

    deleted_counts = {
        deleter.table: deleter.remove(
            flag_erased(keyed_df).filter("erased"), archived=False
        )
        for deleter, keyed_df in zip(deleters, messages, strict=True)
    }
    rejected = warehouse.read(REJECTED_VACANCIES)
    rejected_messages = rejected.selectExpr(
        "struct(*) AS row", "bronze_payload AS payload", "bronze_event_key AS event_key"
    )
    retained = {
        COMPANIES: warehouse.read(COMPANIES).filter(~is_requested),
        REJECTED_VACANCIES: flag_erased(
            _with_erasure_keys(rejected_messages, "bronze_row")
        )
        .filter("NOT erased")
        .select("bronze_row.*"),
        **{
            table: warehouse.read(table).join(
                erasure_keys.toDF("vacancy_uid"), "vacancy_uid", "anti"
            )
            for table in (VACANCIES, *(kind.links for kind in ITEM_KINDS))
        },
    }
    deleted_counts |= zip(
        retained,
        run_concurrently(
            warehouse.spark,
            (partial(overwrite_if_changed, *entry) for entry in retained.items()),
        ),
        strict=True,
    )
    rebuild_gold(warehouse, warehouse)
    return deleted_counts


def _with_erasure_keys(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each message's company and erasure key, ``mark``: the posting uid, or the prefixed event key if rejected."""
    erasure_key_sql = "coalesce(vacancy_uid, 'id ' || bronze_event_key) AS mark"
    return flatten(identify_records(messages)).selectExpr(
        *extra_columns, *ERASED_POSTINGS.columns, erasure_key_sql
    )


class _PartitionRowDeleter:
    """Deletes rows from a partitioned table by rewriting only the affected partitions.

    Overwriting a partition isn't atomic, so the full new contents are first saved to a write-ahead journal. A journal
    left by an interrupted run is replayed before the table is read again.
    """

    def __init__(self, warehouse: Warehouse, table: Table, archive: Table):
        self.warehouse = warehouse
        self.table = table
        self.archive = archive
        columns = table.columns | {"stays": "boolean", "archived_by": "string"}
        self._journal = replace(
            table, name=f"{table.name}_journal", columns=columns, partition_by=()
        )
        # Expressions that map a parsed message back to the key of its source row.
        key_exprs = (
            f"bronze_{name} AS {name}" for name in (*_ROW_KEY[:-1], *table.partition_by)
        )
        self.row_key = (*key_exprs, "xxhash64(bronze_payload) AS payload_hash")

    def rows(self) -> DataFrame:
        self.warehouse.recover(self._journal)
        self._play_journal()
        return self.warehouse.read(self.table)

    def remove(self, delete_keys: DataFrame, archived: bool) -> int:
        """Delete the rows that match ``delete_keys`` on ``row_key`` and return the row count."""
        delete_keys, count = materialize_with_count(
            delete_keys.select(*_ROW_KEY, *self.table.partition_by), lit(True)
        )
        if not count:
            return 0
        partition_columns = list(self.table.partition_by)
        days = [
            day for (day,) in delete_keys.select("ingested_date").distinct().collect()
        ]
        partition_rows = (
            self.warehouse.read(self.table)
            .filter(col("ingested_date").isin(days))
            .join(
                materialize(delete_keys.select(partition_columns).distinct()),
                partition_columns,
                "semi",
            )
            .withColumn("payload_hash", xxhash64("payload"))
        )
        delete_markers = delete_keys.select(
            *_ROW_KEY, lit(False).alias("stays")
        ).distinct()
        journal_rows = join_summary(
            partition_rows, delete_markers, _ROW_KEY, "left"
        ).fillna({"stays": True})
        if not archived:
            # Keep only the partition columns of erased rows, which are needed to detect empty partitions.
            data_columns = (
                name for name in self.table.columns if name not in partition_columns
            )
            journal_rows = journal_rows.withColumns(
                {name: when(col("stays"), col(name)) for name in data_columns}
            )
        move_id = when(~col("stays") & lit(archived), uuid.uuid4().hex)
        self.warehouse.replace(
            self._journal, journal_rows.withColumn("archived_by", move_id)
        )
        self._play_journal()
        return count

    def _play_journal(self) -> None:
        journal = self.warehouse.read(self._journal)
        partition_columns = self.table.partition_by
        if journal.isEmpty():
            return
        archived_rows = journal.filter("archived_by IS NOT NULL").withColumn(
            "move_id", col("archived_by")
        )
        self.warehouse.replace_partitions(self.archive, archived_rows)
        self.warehouse.replace_partitions(
            self.table, journal.filter("stays").hint("rebalance", *partition_columns)
        )
        empty_partitions = (
            journal.groupBy(*partition_columns)
            .agg(bool_or("stays").alias("stays"))
            .filter("NOT stays")
        )
        self.warehouse.remove_partitions(self.table, empty_partitions.collect())
        self.warehouse.replace(self._journal, journal.limit(0))
