"""Gold layer: a denormalized postings table and six aggregate marts.

Salary metrics are computed from salary midpoints. Only the salary mart groups by currency and pay period; the
other marts aggregate across them without conversion.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
)

from rolemart.functions.postings import POSTING_DATE, SALARY_MIDPOINT, salary_band
from rolemart.operators.columns import with_columns
from rolemart.operators.stacking import union_with_label
from rolemart.sources.scratch import staged
from rolemart.sources.tables import (
    COMPANIES,
    COMPANY_DEMAND,
    ITEM_KINDS,
    OVERVIEW_DAILY,
    POSTING_KEY,
    SALARY_DISTRIBUTION,
    SALARY_GROUP_COLUMNS,
    VACANCIES,
    VACANCIES_ENRICHED,
    ItemKind,
    Table,
    TableReader,
)

# Columns concatenated into search_text, in order.
_SEARCH_COLUMNS = (
    "title",
    "company_name",
    "qualification",
    "employment",
    "employment_type_text",
    "human_city_names",
    "short_geo",
    "skills",
    "specializations",
    "locations",
    "description_text",
    "banner_description",
)
_METRIC_INPUT_COLUMNS = ("company_key", "remote", "salary_midpoint", "vacancy_date")
_SALARY_DIMENSIONS = ("salary_currency", "salary_period", "qualification", "employment")
# salary_median is the lower median. The sketch is exact up to 5,000 values; beyond that, rank error is within 0.01%.
_METRIC_EXPRS = {
    "vacancies_count": "count(*)",
    "remote_count": "count_if(remote)",
    "remote_share": "count_if(remote) / count(*)",
    "salary_count": "count(salary_midpoint)",
    "salary_avg": "avg(salary_midpoint)",
    "salary_median": "percentile_approx(salary_midpoint, 0.5, 10000)",
    "salary_min": "min(salary_midpoint)",
    "salary_max": "max(salary_midpoint)",
    "first_seen_date": "min(vacancy_date)",
    "last_seen_date": "max(vacancy_date)",
}


def build_posting_facts(vacancies: DataFrame) -> DataFrame:
    """Add the ``vacancy_date`` and ``salary_midpoint`` columns used in aggregations to Silver postings."""
    return vacancies.selectExpr(
        "*", f"{POSTING_DATE} AS vacancy_date", f"{SALARY_MIDPOINT} AS salary_midpoint"
    )


def aggregate_posting_metrics(
    facts: DataFrame, keys: Sequence[str], **extra_metrics: str
) -> DataFrame:
    """Aggregate count, salary and date metrics per group. Spark prunes any metric the caller doesn't select."""
    return facts.groupBy(*keys).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in (_METRIC_EXPRS | extra_metrics).items()
        )
    )


def count_companies(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count_distinct("company_key").alias("companies_count")
    )


def aggregate_market_metrics(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``aggregate_posting_metrics`` plus the distinct company count. Grouping keys must be non-null.

    In a single aggregation, the distinct count would make Spark build and shuffle a median sketch per company per
    group. Computed separately, both sides pre-aggregate well and reach the join already partitioned by the keys.
    """
    return aggregate_posting_metrics(facts, keys).join(
        count_companies(facts, keys), list(keys), "left"
    )


def posting_count_sql(rows: DataFrame | Table) -> str:
    """Return SQL for the number of postings per row: ``vacancies_count`` for aggregated rows, otherwise 1."""
    return "vacancies_count" if "vacancies_count" in rows.columns else "1"


def union_link_tables(
    silver: TableReader, kinds: Sequence[ItemKind] = ITEM_KINDS
) -> DataFrame:
    """Union the link tables, with a ``kind`` label and a common ``item_key`` column."""
    links = {
        kind.name: silver.read(kind.links).withColumnRenamed(kind.key, "item_key")
        for kind in kinds
    }
    return union_with_label("kind", links).selectExpr("kind", *POSTING_KEY, "item_key")


def get_item_labels(silver: TableReader, kind: ItemKind) -> DataFrame:
    """Return a dimension's keys and display names."""
    return silver.read(kind.dimension).selectExpr(kind.key, f"name AS {kind.label}")


def vacancies_enriched(silver: TableReader, read_in_part: bool = False) -> DataFrame:
    """Enrich each posting that has a company with company details, item name arrays and search text.

    Added columns are keyed by posting before the join, so large text columns are shuffled only once. ``read_in_part``
    costs an extra aggregation but proves to Spark that no join adds rows, so it can prune joins a query doesn't need.
    """
    postings = build_posting_facts(silver.read(VACANCIES)).filter(
        isnotnull("company_key")
    )
    employers = postings.select("vacancy_uid", "company_key").join(
        _get_company_labels(silver), "company_key"
    )
    if read_in_part:
        employers = employers.dropDuplicates(["vacancy_uid"])
    enriched = postings.join(employers.drop("company_key"), "vacancy_uid", "left")
    for kind in ITEM_KINDS:
        enriched = enriched.join(
            _collect_item_names(silver, kind), "vacancy_uid", "left"
        )
    array_exprs = {
        kind.plural: f"coalesce({kind.plural}, array())" for kind in ITEM_KINDS
    }
    search_text = f"lower(concat_ws(' ', {', '.join(_SEARCH_COLUMNS)}))"
    return with_columns(
        enriched, array_exprs | {"search_text": search_text}
    ).selectExpr(*VACANCIES_ENRICHED.content)


def build_overview_daily(facts: DataFrame) -> DataFrame:
    """Aggregate market metrics by posting date and source."""
    return aggregate_market_metrics(facts, ["vacancy_date", "source"]).selectExpr(
        *OVERVIEW_DAILY.content
    )


def salary_distribution(facts: DataFrame) -> DataFrame:
    """Aggregate postings that have a salary by salary bucket and the dimensions that make salaries comparable."""
    with_salary = facts.filter(isnotnull("salary_midpoint"))
    bucketed = with_salary.withColumn(
        "salary_bucket", F.expr(salary_band("salary_midpoint"))
    )
    return aggregate_posting_metrics(bucketed, list(SALARY_GROUP_COLUMNS)).selectExpr(
        *SALARY_DISTRIBUTION.content
    )


class GoldViews:
    """Views over Silver that compute on read the same tables that the Gold job materializes."""

    _read_in_part = True

    def __init__(self, silver: TableReader):
        self.silver = silver
        self.spark = silver.spark

    def read(self, table: Table) -> DataFrame:
        builders = {
            VACANCIES_ENRICHED: partial(
                vacancies_enriched, self.silver, self._read_in_part
            ),
            OVERVIEW_DAILY: lambda: build_overview_daily(self._facts()),
            **{kind.demand: partial(self._item_demand, kind) for kind in ITEM_KINDS},
            COMPANY_DEMAND: self._company_demand,
            SALARY_DISTRIBUTION: lambda: salary_distribution(self._facts()),
        }
        return builders[table]()

    def _facts(self) -> DataFrame:
        """Return posting facts with only the columns the marts need."""
        return build_posting_facts(self.silver.read(VACANCIES)).selectExpr(
            *POSTING_KEY, *_METRIC_INPUT_COLUMNS, *_SALARY_DIMENSIONS
        )

    def _mentions(self, kinds: Sequence[ItemKind]) -> DataFrame:
        """Inner-join item links to posting measures on the full posting key."""
        joined = union_link_tables(self.silver, kinds).join(
            self._facts(), list(POSTING_KEY)
        )
        return joined.selectExpr("kind", "item_key", "source", *_METRIC_INPUT_COLUMNS)

    def _item_figures(self, mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``aggregate_market_metrics`` in one aggregation, which is cheaper than computing mentions twice."""
        return aggregate_posting_metrics(
            mentions, keys, companies_count="count(DISTINCT company_key)"
        )

    def _item_demand(self, kind: ItemKind) -> DataFrame:
        """Aggregate metrics by source and skill, specialization or location, with its share of the source's postings."""
        totals = (
            self._facts()
            .groupBy("source")
            .agg(count("*").alias("source_vacancies_count"))
        )
        return (
            self._item_figures(
                self._mentions([kind]).withColumnRenamed("item_key", kind.key),
                [kind.key, "source"],
            )
            .join(totals, "source", "left")
            .join(
                self.silver.read(kind.dimension).withColumnRenamed("name", kind.label),
                kind.key,
                "left",
            )
            .withColumn(
                "demand_share", col("vacancies_count") / col("source_vacancies_count")
            )
            .selectExpr(*kind.demand.content)
        )

    def _company_demand(self) -> DataFrame:
        """Aggregate metrics and distinct item counts by company. Postings with no company share one row per source."""
        keys = ["company_key", "source"]
        count_exprs = {
            f"{kind.plural}_count": count_if(col("kind") == kind.name)
            for kind in ITEM_KINDS
        }
        distinct_item_counts = (
            self._mentions(ITEM_KINDS)
            .select(*keys, "kind", "item_key")
            .distinct()
            .groupBy(*keys)
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        return (
            aggregate_posting_metrics(self._facts(), keys)
            .join(distinct_item_counts, keys, "left")
            .fillna(0, list(count_exprs))
            .join(_get_company_labels(self.silver), "company_key", "left")
            .selectExpr(*COMPANY_DEMAND.content)
        )


class _StagedGoldViews(GoldViews):
    """Gold views for full, concurrent reads. The first mart stages the facts and their links for all marts to reuse."""

    _read_in_part = False

    def __init__(self, silver: TableReader, exit_stack: ExitStack):
        super().__init__(silver)
        self._stages = exit_stack
        self._staging = Lock()
        self._staged: DataFrame | None = None

    def _facts(self) -> DataFrame:
        with self._staging:
            if self._staged is None:
                items = collect_list(struct("kind", "item_key")).alias("items")
                links = union_link_tables(self.silver).groupBy(*POSTING_KEY).agg(items)
                facts_with_items = (
                    super()
                    ._facts()
                    .join(links, list(POSTING_KEY), "left")
                    .drop("vacancy_uid", "vacancy_id")
                )
                self._staged = self._stages.enter_context(staged(facts_with_items))
            return self._staged

    def _mentions(self, kinds: Sequence[ItemKind]) -> DataFrame:
        mentions = self._facts().selectExpr(
            "inline(items)", "source", *_METRIC_INPUT_COLUMNS
        )
        return mentions.filter(col("kind").isin([kind.name for kind in kinds]))

    def _item_figures(self, mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
        return aggregate_market_metrics(mentions, keys)


@contextmanager
def gold_build(silver: TableReader) -> Iterator[TableReader]:
    """Yield a reader for a job that writes the Gold tables inside the ``with`` block.

    Building all seven scans the postings three times (large text columns once) and joins links to postings once.
    """
    with ExitStack() as exit_stack:
        yield _StagedGoldViews(silver, exit_stack)


def _get_company_labels(silver: TableReader) -> DataFrame:
    labels = (f"{name} AS company_{name}" for name in ("name", "url", "site"))
    return silver.read(COMPANIES).selectExpr("company_key", *labels)


def _collect_item_names(silver: TableReader, kind: ItemKind) -> DataFrame:
    """Collect each posting's item names in position order. Names are unique, so the dimension size bounds each array."""
    labeled_links = silver.read(kind.links).join(
        get_item_labels(silver, kind), kind.key
    )
    sorted_names_expr = f"sort_array(collect_list(struct({kind.position}, {kind.label}))).{kind.label} AS {kind.plural}"
    return labeled_links.groupBy("vacancy_uid").agg(F.expr(sorted_names_expr))
