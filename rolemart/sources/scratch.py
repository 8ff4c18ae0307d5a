"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from rolemart.sources.concurrency import run_concurrently
from rolemart.sources.files import delete_folder
from rolemart.sources.tables import Table, TableReader

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_open_scopes: list[str] = []


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be set unless running in local mode."""
    parent = (
        _open_scopes[-1] if _open_scopes else _get_checkpoint_dir(spark).rstrip("/")
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put all scratch files this process creates in the ``with`` block in one new directory, deleted on exit."""
    _open_scopes.append(new_scratch_path(spark, "run"))
    try:
        yield
    finally:
        delete_folder(spark, _open_scopes.pop())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, avoids recomputation across consumers, and gives the optimizer accurate size
    statistics, so that it only broadcasts the data if it is small.
    """
    return _write_and_read_back(new_scratch_path(rows.sparkSession, "rows"), rows)


def materialize_with_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count_if(condition).alias("rows"))),
        observation.get["rows"],
    )


class Snapshot:
    """A set of tables materialized once, concurrently, for repeated reads."""

    def __init__(self, source: TableReader, tables: Sequence[Table]):
        def materialize_table(table: Table) -> DataFrame:
            return materialize(source.read(table))

        self.spark = source.spark
        materialized_dfs = run_concurrently(
            self.spark, (partial(materialize_table, table) for table in tables)
        )
        self._contents = dict(zip(tables, materialized_dfs, strict=True))

    def read(self, table: Table) -> DataFrame:
        return self._contents[table]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    path = new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(path, rows)
    finally:
        delete_folder(rows.sparkSession, path)


def _write_and_read_back(path: str, rows: DataFrame) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rolemart-"))
    return sc.getCheckpointDir()
