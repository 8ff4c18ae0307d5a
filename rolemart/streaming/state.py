"""Base classes for streaming jobs that maintain per-posting state and aggregates over it.

State is stored in a table rather than Spark's state store: no watermark could ever expire it, and a table can be
queried. Each micro-batch is pre-aggregated first, which collapses hot keys (frequently resent postings), and then
only the postings in that batch are updated.

Each row records the ID of the load that last wrote it. Writes are atomic, so any load ID found in a table is fully committed there.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from rolemart.operators.stacking import union_with_label
from rolemart.sources.scratch import staged
from rolemart.sources.tables import Table
from rolemart.streaming.consumer import LogConsumer


class PostingState(LogConsumer):
    """Incrementally maintains the ``state`` table as a summary of all records processed so far."""

    state: ClassVar[Table]
    state_keys: ClassVar[tuple[str, ...]] = ("vacancy_uid",)

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate a single micro-batch into state rows, ignoring existing state."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge state rows into one row per key. Must be commutative and associative."""

    def on_change(
        self, before_df: DataFrame, after_df: DataFrame, load_id: str
    ) -> None:
        """Hook called with the old and new state of the affected postings, before the new state is written."""

    def tables(self) -> list[Table]:
        return [self.state]

    def store(self, batch: DataFrame, load_id: str) -> None:
        if self.has_load(self.state, load_id):
            return
        state_df = self.warehouse.read(self.state).drop("load_id")
        with staged(self.summarize(batch).selectExpr(*state_df.columns)) as updates_df:
            before_df = state_df.join(updates_df, "vacancy_uid", "semi")
            with staged(self.fold(before_df.unionByName(updates_df))) as after_df:
                self.on_change(before_df, after_df, load_id)
                self.warehouse.upsert(
                    self.state,
                    after_df.withColumn("load_id", lit(load_id)),
                    self.state_keys,
                )

    def has_load(self, table: Table, load_id: str) -> bool:
        return (
            not self.warehouse.read(table).filter(col("load_id") == load_id).isEmpty()
        )


class PostingTotals(PostingState):
    """Also maintains ``totals`` as the summed ``tally`` of the state, retracting updated postings' old contributions.

    Totals are written first so that the old state, which is needed to compute the delta, survives an interruption.
    """

    totals: ClassVar[Table]
    totals_keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def tally(self, state: DataFrame) -> DataFrame:
        """Return the state rows' contributions to the totals, as any number of rows with key and counter columns."""

    def tables(self) -> list[Table]:
        return [self.state, self.totals]

    def on_change(
        self, before_df: DataFrame, after_df: DataFrame, load_id: str
    ) -> None:
        if self.has_load(self.totals, load_id):
            return
        totals_df = self.warehouse.read(self.totals).drop("load_id")
        counter_columns = [
            name for name in totals_df.columns if name not in self.totals_keys
        ]
        sign = when(col("part") == "before", -1).otherwise(1)
        updated_totals_df = (
            union_with_label(
                "part",
                {
                    "stored": totals_df,
                    "before": self.tally(before_df),
                    "after": self.tally(after_df),
                },
            )
            .groupBy(*self.totals_keys)
            .agg(
                bool_or(col("part") != "stored").alias("touched"),
                *(F.sum(sign * col(name)).alias(name) for name in counter_columns),
            )
            .filter("touched")
        )
        self.warehouse.upsert(
            self.totals,
            updated_totals_df.withColumn("load_id", lit(load_id)),
            self.totals_keys,
        )
