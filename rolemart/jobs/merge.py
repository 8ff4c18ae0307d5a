"""Incrementally merge new Bronze records into existing tables without a full rebuild.

Changes are detected by comparing against the stored postings table, so that table is written last.
Until then, a rerun detects the same changes and repeats the other writes, each of which is idempotent.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rolemart.functions import first_matching_label
from rolemart.functions.postings import POSTING_DATE
from rolemart.operators.stacking import union_by_name
from rolemart.plans import gold, silver
from rolemart.plans.payloads import IS_ACCEPTED, VERSION_ORDER
from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.scratch import materialize, staged
from rolemart.sources.tables import (
    COMPANIES,
    ITEM_KINDS,
    LOG_POSITION,
    OVERVIEW_DAILY,
    REJECTED_VACANCIES,
    VACANCIES,
    ItemKind,
    Table,
)
from rolemart.sources.warehouse import Warehouse, with_processed_at

INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"
UNTOUCHED = "untouched"


class Merge:
    """Merges a batch of Bronze rows into a warehouse. The constructor reads and classifies them; ``run`` writes."""

    def __init__(self, warehouse: Warehouse, bronze: DataFrame):
        self.warehouse = warehouse
        changes = silver.get_current_and_rejected(bronze)
        target = warehouse.read(VACANCIES)
        self._records = materialize(
            _classify_changes(
                changes, target, "vacancy_uid", VERSION_ORDER, stored_date=POSTING_DATE
            )
        )
        self.postings = self._records.filter(IS_ACCEPTED)
        self.applied = self.postings.filter(col("outcome") != STALE)

    def run(
        self,
        kinds: Sequence[ItemKind] = ITEM_KINDS,
        companies: bool = True,
        overview: bool = False,
    ) -> None:
        """Write the quarantine table and the selected dependent tables, then upsert the postings."""
        write_tasks = [
            partial(step, kind)
            for kind in kinds
            for step in (self._replace_links, self._merge_names)
        ]
        if companies:
            write_tasks.append(partial(merge_companies, self.warehouse, self.postings))
        if overview:
            write_tasks.append(self._refresh_overview)
        run_concurrently(self.warehouse.spark, [self._quarantine, *write_tasks])
        self.warehouse.upsert(
            VACANCIES, _build_incoming_rows(self.applied, VACANCIES), ["vacancy_uid"]
        )

    @cached_property
    def affected_days(self) -> DataFrame:
        """The distinct old and new posting dates of the inserted and updated postings."""
        days = self.applied.selectExpr(
            f"explode(array({POSTING_DATE}, stored_date)) AS vacancy_date"
        )
        # Materialize so the optimizer knows the result is small and can filter postings without shuffling by date.
        return materialize(days.dropna().distinct())

    def _quarantine(self) -> None:
        """Write this batch's rejected records, replacing any that a previous attempt wrote for the same rows."""
        rejected = _build_incoming_rows(self._records, REJECTED_VACANCIES)
        self.warehouse.replace_matching(
            REJECTED_VACANCIES, rejected, rejected.select(*LOG_POSITION).distinct()
        )

    def _replace_links(self, kind: ItemKind) -> None:
        links = _build_incoming_rows(self.applied, kind.links)
        self.warehouse.replace_matching(
            kind.links, links, self.applied.select("vacancy_uid")
        )

    def _merge_names(self, kind: ItemKind) -> None:
        """Upsert dimension rows that are new or whose name sorts before the stored name."""
        target = self.warehouse.read(kind.dimension).selectExpr(
            kind.key, "name AS stored_name"
        )
        names = _build_incoming_rows(self.applied, kind.dimension).join(
            target, kind.key, "left"
        )
        with staged(
            names.filter("stored_name IS NULL OR name < stored_name")
        ) as changes:
            self.warehouse.upsert(kind.dimension, changes, [kind.key])

    def _refresh_overview(self) -> None:
        """Recompute the affected partitions of the daily mart from the post-merge state of the postings."""
        days = self.affected_days
        unchanged = self.warehouse.read(VACANCIES).join(
            self.applied, "vacancy_uid", "anti"
        )
        merged = union_by_name([unchanged, self.applied]).join(
            days, F.expr(f"{POSTING_DATE} = vacancy_date"), "semi"
        )
        with staged(
            gold.build_overview_daily(gold.build_posting_facts(merged))
        ) as daily_metrics:
            self.warehouse.replace_partitions(
                OVERVIEW_DAILY, with_processed_at(OVERVIEW_DAILY, daily_metrics)
            )
            # Safe to collect: at most one row per partition of the mart.
            empty_partitions = days.join(
                daily_metrics, "vacancy_date", "anti"
            ).collect()
        self.warehouse.remove_partitions(OVERVIEW_DAILY, empty_partitions)


def merge_companies(warehouse: Warehouse, postings: DataFrame) -> DataFrame:
    """Upsert new or more recently seen companies; return every company in ``postings`` with its ``outcome``."""
    changes = silver.companies(postings)
    target = warehouse.read(COMPANIES)
    classified = materialize(
        _classify_changes(
            changes, target, "company_key", ["last_seen_at"], stored_name="name"
        )
    )
    warehouse.upsert(
        COMPANIES,
        with_processed_at(COMPANIES, classified.filter(col("outcome") != STALE)),
        ["company_key"],
    )
    return classified


def _build_incoming_rows(records: DataFrame, table: Table) -> DataFrame:
    return with_processed_at(table, silver.table_content(records, table))


def _classify_changes(
    changes: DataFrame,
    target: DataFrame,
    key: str,
    version_columns: Sequence[str],
    **target_exprs: str,
) -> DataFrame:
    """Add each change's ``outcome`` and the ``target_exprs`` of its target row. Only a newer version is an update."""
    version = f"struct({', '.join(version_columns)})"
    target_columns = (f"{expr} AS {alias}" for alias, expr in target_exprs.items())
    existing = target.selectExpr(key, f"{version} AS stored_age", *target_columns)
    outcome = first_matching_label(
        {
            INSERTED: "stored_age IS NULL",
            UPDATED: f"{version} > stored_age",
            STALE: "true",
        }
    )
    return changes.join(existing, key, "left").selectExpr(
        "* EXCEPT (stored_age)", f"{outcome} AS outcome"
    )
