"""Live skill demand per source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, expr, lit

from rolemart.functions.text import normalize
from rolemart.operators.ranking import get_latest_per_key
from rolemart.plans.payloads import get_latest_versions
from rolemart.sources.tables import LINEAGE_COLUMNS, Table
from rolemart.streaming.latest import RECORD_ORDER
from rolemart.streaming.state import PostingTotals

# Sentinel key for a source's total posting count. It cannot collide because normalized names are never empty.
_ANY_SKILL = ""


class SkillDemand(PostingTotals):
    """Counts postings per skill. A newer version of a posting retracts the previous version's skills."""

    name = "skill_demand"
    state = Table(
        "live",
        "posting_skills",
        {
            "vacancy_uid": "string",
            "source": "string",
            "remote": "boolean",
            "skills": "array<string>",
        }
        | {name: LINEAGE_COLUMNS[name] for name in RECORD_ORDER}
        | {"load_id": "string"},
    )
    totals = Table(
        "live",
        "skill_counts",
        {"source": "string", "normalized_name": "string"}
        | {"vacancies_count": "bigint", "remote_count": "bigint", "load_id": "string"},
    )
    totals_keys = ("normalized_name", "source")

    def summarize(self, batch: DataFrame) -> DataFrame:
        skills_expr = f"array_distinct(array_compact(transform(skills, name -> {normalize('name')})))"
        return get_latest_versions(batch).withColumn(
            "skills", expr(f"coalesce({skills_expr}, array())")
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.state_keys, RECORD_ORDER)

    def tally(self, state: DataFrame) -> DataFrame:
        return state.select(
            "source",
            explode(array_append("skills", _ANY_SKILL)).alias("normalized_name"),
            lit(1).alias("vacancies_count"),
            col("remote").eqNullSafe(True).cast("int").alias("remote_count"),
        )

    def result(self) -> DataFrame:
        """Return each currently listed skill with its share of the source's postings."""
        counts_df = self.warehouse.read(self.totals).drop("load_id")
        is_total = col("normalized_name") == _ANY_SKILL
        source_totals_df = counts_df.filter(is_total).select(
            "source", col("vacancies_count").alias("source_vacancies_count")
        )
        return (
            counts_df.filter(~is_total & (col("vacancies_count") > 0))
            .join(source_totals_df, "source")
            .withColumn(
                "demand_share", col("vacancies_count") / col("source_vacancies_count")
            )
        )
