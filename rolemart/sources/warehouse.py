"""Warehouse backends that manage a deployment's catalog tables and the write operations on them."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, MergeIntoWriter, Row, SparkSession
from pyspark.sql.functions import expr, lit

from rolemart.functions import literal
from rolemart.operators.stacking import union_with_label
from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.files import (
    to_absolute_uri,
    delete_folder,
    glob_paths,
    get_folder_size,
)
from rolemart.sources.scratch import new_scratch_path
from rolemart.sources.tables import LOAD_COLUMNS, Table, TableReader

log = logging.getLogger(__name__)

# The _SUCCESS marker distinguishes a complete version from the partial output of an interrupted job.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_BUCKETS_MARKER = "-buckets-"
# Subdirectory holding a version's changesets. The leading underscore excludes it from scans of the version.
_CHANGES_DIR = "_changes"
_KEYS_DIR = "_keys"
_CHANGE_COLUMNS = {"change_no": "int", "part": "string"}


class Warehouse(ABC):
    """Tables named ``<catalog>.<prefix><layer>.<table>``, created on first use. Each allows one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog: str = "spark_catalog",
        prefix: str = "",
    ):
        self.spark = spark
        self.location = to_absolute_uri(spark, location)
        self.catalog = catalog
        self.prefix = prefix
        self._creating: dict[str, Lock] = defaultdict(Lock)

    def name(self, table: Table) -> str:
        return f"{self._namespace(table)}.`{table.name}`"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's default checkpoint location, under the warehouse root."""
        return f"{self.location}/checkpoints/{stream_name}"

    def create(self, table: Table) -> str:
        """Create the table and its namespace if they don't exist, and return the qualified table name."""
        with self._creating[table.name]:
            if not self.spark.catalog.tableExists(self.name(table)):
                self._declare(table)
        return self.name(table)

    def recover(self, table: Table) -> None:
        """Create the table if needed and publish any write that an interrupted job completed but didn't register."""
        self.create(table)

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.create(table)).selectExpr(*table.columns)

    def load(self, source: TableReader, *tables: Table) -> None:
        """Copy tables from ``source`` unchanged, preserving their processing timestamps."""
        run_concurrently(
            self.spark,
            (partial(self.replace, table, source.read(table)) for table in tables),
        )

    def replace_all(
        self, tables: Iterable[Table], build_df: Callable[[Table], DataFrame]
    ) -> None:
        """Overwrite several tables concurrently, using the same processing timestamp for all rows."""
        now = datetime.now(UTC)

        def replace_table(table: Table) -> None:
            self.replace(table, with_processed_at(table, build_df(table), now))

        run_concurrently(
            self.spark, (partial(replace_table, table) for table in tables)
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded version directories, which an operator must expire unless the table format does so."""
        return []

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite the whole table. ``df`` may be derived from the table itself."""

    @abstractmethod
    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Atomically upsert ``df`` on ``keys``. ``df`` must have at most one row per key."""

    @abstractmethod
    def replace_matching(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete all rows that match ``keys_df`` and insert ``df``. Idempotent."""

    @abstractmethod
    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite). Idempotent."""

    @abstractmethod
    def remove_partitions(self, table: Table, partitions: Sequence[Row]) -> None:
        """Drop the given partitions, each identified by its partition column values."""

    @abstractmethod
    def _declare(self, table: Table) -> object: ...

    def _namespace(self, table: Table) -> str:
        return f"`{self.catalog}`.`{self.prefix}{table.layer}`"

    def _written(self, table: Table, physical_name: str | None = None) -> None:
        # A streaming query writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(physical_name or self.name(table))
        log.info("wrote %s.%s", table.layer, table.name)


class ParquetWarehouse(Warehouse):
    """Plain Parquet tables under ``location``, with no dependencies beyond Spark.

    A full overwrite never happens in place. The data is written to a new version directory, which is registered as
    its own table. The public table name is a view that is then swapped atomically, so readers see either the old
    data or the new, even if the job is interrupted.

    Upserts are merge-on-read: each appends a changeset of rows and keys, and the view filters out older rows with
    those keys. Once changesets reach ``max_changes`` or half the base version's size, the next upsert compacts them
    into a new version.

    If ``buckets`` is set, Silver postings and link tables are bucketed by uid into that many buckets. This costs one
    shuffle when a version is written and avoids one in every join until the table is modified. The bucket count is
    encoded in the directory name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog: str = "spark_catalog",
        prefix: str = "",
        buckets: int = 0,
        max_changes: int = 100,
    ):
        super().__init__(spark, location, catalog, prefix)
        self.buckets = buckets
        self.max_changes = max_changes
        self._own_versions: dict[str, list[str]] = defaultdict(list)
        self._declared_versions: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ParquetWarehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            prefix=f"run_{uuid.uuid4().hex[:12]}_",
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        path = f"{self._stem(table)}{max(self._numbered(self._stem(table)), default=0) + 1}"
        df = _prepare_for_write(table, df, table.columns)
        if self.buckets and table.bucket_by:
            path += f"{_BUCKETS_MARKER}{self.buckets}"
            self._create_namespace(table)
            writer = df.repartition(self.buckets, table.bucket_by).write.bucketBy(
                self.buckets, table.bucket_by
            )
            writer.saveAsTable(
                self._version_name(table, path),
                "parquet",
                path=path,
                **_SUCCESS_MARKER_OPTIONS,
            )
        else:
            df.write.partitionBy(*table.partition_by).options(
                **_SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        self._point_to(table, path, changes={})
        log.info("wrote %s.%s", table.layer, table.name)
        # Retain the last two versions written by this run, as in-flight readers may still use the previous one.
        written_paths = self._own_versions[self.name(table)]
        written_paths.append(path)
        if len(written_paths) > 2:
            for suffix in ("", _CHANGES_DIR, _KEYS_DIR):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._version_name(table, written_paths[0], suffix)}"
                )
            delete_folder(self.spark, written_paths.pop(0))

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        self.replace_matching(table, df, df.select(*keys))

    def replace_matching(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        version_path = self._newest_version(table)
        df = df.selectExpr(*table.columns)
        if table.partition_by or not self._takes_change(version_path, keys_df.columns):
            self.replace(
                table,
                self.read(table).join(keys_df, keys_df.columns, "anti").unionByName(df),
            )
            return
        path_prefix = _get_change_prefix(version_path)
        path = "-".join(
            [
                f"{path_prefix}{max(self._numbered(path_prefix), default=0) + 1}",
                *keys_df.columns,
            ]
        )
        change_df = union_with_label("part", {"rows": df, "keys": keys_df}).selectExpr(
            "part", *_build_cast_exprs(table, table.columns)
        )
        change_df.write.partitionBy("part").options(**_SUCCESS_MARKER_OPTIONS).parquet(
            path
        )
        self._declare(table)
        log.info("changed %s.%s", table.layer, table.name)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        # The writer API only reads the overwrite mode from the session config; SQL can set it per statement.
        physical_name = self._declare(table)
        statement = f"INSERT OVERWRITE {physical_name} WITH ('partitionOverwriteMode' = 'dynamic')"
        column_order = sorted(table.columns, key=table.partition_by.__contains__)
        df.sparkSession.sql(
            f"{statement} SELECT * FROM {{rows}}",
            rows=_prepare_for_write(table, df, column_order),
        )
        self._written(table, physical_name)

    def remove_partitions(self, table: Table, partitions: Sequence[Row]) -> None:
        if not partitions:
            return
        physical_name = self._declare(table)
        specs = [
            f"PARTITION ({_format_partition_spec(table, row, ', ')})"
            for row in partitions
        ]
        empty_query = f"SELECT {', '.join('NULL' for name in table.columns if name not in table.partition_by)} WHERE false"
        # Empty each partition first: dropping it leaves the files behind, and a later session would rediscover them.
        for spec in specs:
            self.spark.sql(f"INSERT OVERWRITE {physical_name} {spec} {empty_query}")
        self.spark.sql(f"ALTER TABLE {physical_name} DROP IF EXISTS {', '.join(specs)}")

    def recover(self, table: Table) -> None:
        self._declare(table)

    def obsolete_folders(self) -> list[str]:
        obsolete = []
        for table_path in glob_paths(self.spark, f"{self.location}/*/*"):
            table = Table(*table_path.split("/")[-2:], columns={})
            current = self._version_in_use(table)
            obsolete += [
                path
                for version, path in self._numbered(self._stem(table)).items()
                if version < current
            ]
        return obsolete

    def _declare(self, table: Table) -> str:
        """Publish the latest complete version and its changesets, and return the version's table name.

        State is discovered from storage, so no metastore is required.
        """
        version_path = self._newest_version(table)
        self._point_to(
            table,
            version_path,
            self._numbered(_get_change_prefix(version_path), complete=True),
        )
        return self._version_name(table, version_path)

    def _point_to(
        self, table: Table, version_path: str, changes: dict[int, str]
    ) -> None:
        view_name = self.name(table)
        physical_name = self._version_name(table, version_path)
        exists = self.spark.catalog.tableExists(view_name)
        if exists and self.spark.catalog.getTable(view_name).tableType != "VIEW":
            raise RuntimeError(
                f"{view_name} exists and doesn't belong to this warehouse"
            )
        if version_path not in self._declared_versions:
            buckets = version_path.rpartition("/")[2].partition(_BUCKETS_MARKER)[2]
            clustering = (
                f"CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
                if buckets
                else ""
            )
            self._create_namespace(table)
            self.spark.sql(
                f"{_create_table_sql(physical_name, table, 'parquet')} {clustering} LOCATION {literal(version_path)}"
            )
            if table.partition_by and glob_paths(self.spark, version_path):
                self.spark.catalog.recoverPartitions(physical_name)
            self._declared_versions.add(version_path)
        relation = (
            self._with_changes(table, version_path, changes)
            if changes
            else physical_name
        )
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {view_name} AS SELECT * FROM {relation}"
        )

    def _with_changes(
        self, table: Table, version_path: str, changes: dict[int, str]
    ) -> str:
        """Register a version's changesets and return SQL selecting the rows that no later changeset supersedes.

        The keys are registered as a separate, key-only table. Spark estimates a column's size from its share of the
        schema, so with the full schema it would greatly underestimate the size of the keys and broadcast them.
        """
        keys = _parse_change_keys(changes[max(changes)])

        def register_change_table(
            suffix: str,
            part: str,
            columns: dict[str, str],
            partition_by: tuple[str, ...],
        ) -> str:
            name = self._version_name(table, version_path, suffix)
            columns = columns | {
                column: _CHANGE_COLUMNS[column] for column in partition_by
            }
            change_table = Table(table.layer, table.name, columns, partition_by)
            self.spark.sql(
                f"{_create_table_sql(name, change_table, 'parquet')} LOCATION {literal(f'{version_path}/{_CHANGES_DIR}')}"
            )
            partitions = (
                f"PARTITION ({_format_partition_spec(change_table, Row(change_no=change_no, part=part), ', ')}) "
                f"LOCATION {literal(f'{path}/part={part}')}"
                for change_no, path in changes.items()
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
            return f"SELECT * FROM {name} WHERE change_no <= {max(changes)}"

        changes_query = register_change_table(
            _CHANGES_DIR, "rows", table.columns, tuple(_CHANGE_COLUMNS)
        )
        keys_query = register_change_table(
            _KEYS_DIR, "keys", {key: table.columns[key] for key in keys}, ("change_no",)
        )
        columns = ", ".join(table.columns)
        join_condition = " AND ".join(f"own.{key} = later.{key}" for key in keys)
        anti_join = f"AS own ANTI JOIN ({keys_query}) AS later ON {join_condition}"
        return f"""(
            SELECT {columns} FROM {self._version_name(table, version_path)} {anti_join}
            UNION ALL
            SELECT {columns} FROM ({changes_query} AND part = 'rows') {anti_join} AND later.change_no > own.change_no
        )"""

    def _takes_change(self, version_path: str, keys: list[str]) -> bool:
        changes = self._numbered(
            _get_change_prefix(version_path), complete=True
        ).values()
        changed_bytes = get_folder_size(self.spark, f"{version_path}/{_CHANGES_DIR}")
        under_size_limit = (
            2 * changed_bytes
            < get_folder_size(self.spark, version_path) - changed_bytes
        )
        return (
            under_size_limit
            and len(changes) < self.max_changes
            and all(_parse_change_keys(path) == keys for path in changes)
        )

    def _create_namespace(self, table: Table) -> None:
        location = literal(f"{self.location}/{table.layer}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(table)} LOCATION {location}"
        )

    def _stem(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}/v"

    def _version_name(self, table: Table, version_path: str, suffix: str = "") -> str:
        return f"{self._namespace(table)}.`{table.name}__v{_parse_folder_number(version_path)}{suffix}`"

    def _numbered(self, path_prefix: str, complete: bool = False) -> dict[int, str]:
        """Return the directories matching ``<path_prefix><number>*``, keyed by number."""
        success_marker = "/_SUCCESS" if complete else ""
        paths = (
            path.removesuffix(success_marker)
            for path in glob_paths(self.spark, f"{path_prefix}[0-9]*{success_marker}")
        )
        return {_parse_folder_number(path): path for path in paths}

    def _newest_version(self, table: Table) -> str:
        complete = self._numbered(self._stem(table), complete=True)
        return complete[max(complete)] if complete else f"{self._stem(table)}0"

    def _version_in_use(self, table: Table) -> int:
        """Return the active version number. The catalog is authoritative, as a job may stop before the view swap."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return _parse_folder_number(self._newest_version(table))
        (statement,) = self.spark.sql(f"SHOW CREATE TABLE {self.name(table)}").first()
        return int(re.search(r"__v(\d+)`", statement)[1])


class CatalogWarehouse(Warehouse):
    """Catalog-managed tables in a transactional format. ``location`` is only used for checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog: str,
        prefix: str = "",
        table_format: str = "iceberg",
    ):
        super().__init__(spark, location, catalog, prefix)
        self.table_format = table_format

    def replace(self, table: Table, df: DataFrame) -> None:
        _prepare_for_write(table, df, table.columns).writeTo(
            self.create(table)
        ).overwrite(lit(True))
        self._written(table)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        merge = self._merge_into(
            table, _prepare_for_write(table, df, table.columns), keys
        )
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
        self._written(table)

    def replace_matching(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        self._merge_into(
            table, keys_df.distinct(), keys_df.columns
        ).whenMatched().delete().merge()
        _prepare_for_write(table, df, table.columns).writeTo(self.name(table)).append()
        self._written(table)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        _prepare_for_write(table, df, table.columns).writeTo(
            self.create(table)
        ).overwritePartitions()
        self._written(table)

    def remove_partitions(self, table: Table, partitions: Sequence[Row]) -> None:
        if predicate := " OR ".join(
            _format_partition_spec(table, row, " AND ") for row in partitions
        ):
            self.spark.sql(f"DELETE FROM {self.create(table)} WHERE {predicate}")

    def _merge_into(
        self, table: Table, changes: DataFrame, keys: Sequence[str]
    ) -> MergeIntoWriter:
        merge_condition = expr(
            " AND ".join(f"changes.{key} = `{table.name}`.{key}" for key in keys)
        )
        return changes.alias("changes").mergeInto(self.create(table), merge_condition)

    def _declare(self, table: Table) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(table)}")
        self.spark.sql(_create_table_sql(self.name(table), table, self.table_format))


def with_processed_at(
    table: Table, df: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the table's processing timestamp column, defaulting to the current time."""
    return df.withColumn(table.stamp, lit(processed_at or datetime.now(UTC)))


def _create_table_sql(name: str, table: Table, table_format: str) -> str:
    partitioning = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    return f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING {table_format} {partitioning}"


def _format_partition_spec(table: Table, partition: Row, separator: str) -> str:
    return separator.join(
        f"{name} = {literal(str(partition[name]))}" for name in table.partition_by
    )


def _get_change_prefix(version_path: str) -> str:
    return f"{version_path}/{_CHANGES_DIR}/c"


def _parse_folder_number(path: str) -> int:
    return int(path.rpartition("/")[2][1:].partition("-")[0])


def _parse_change_keys(change_path: str) -> list[str]:
    return change_path.rpartition("/")[2].split("-")[1:]


def _build_cast_exprs(table: Table, column_order: Iterable[str]) -> list[str]:
    return [f"CAST({name} AS {table.columns[name]}) AS {name}" for name in column_order]


def _prepare_for_write(
    table: Table, df: DataFrame, column_order: Iterable[str]
) -> DataFrame:
    """Cast ``df`` to the table schema and repartition it to limit the number of files per partition.

    A load targets a single partition and is not shuffled. A roll-up is repartitioned explicitly, as it is so small
    that Spark would write all its files in one task. Other partitioned tables are rebalanced, which colocates each
    partition's rows and splits large partitions.
    """
    typed_df = df.selectExpr(*_build_cast_exprs(table, column_order))
    if table.partition_by in ((), tuple(LOAD_COLUMNS)):
        return typed_df
    if table.is_roll_up:
        return typed_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.partition_by
        )
    return typed_df.hint("rebalance", *table.partition_by)
