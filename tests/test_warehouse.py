import itertools
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Catalog, Row, SparkSession

from rolemart.sources.scratch import materialize, new_scratch_path, staged
from rolemart.sources.tables import Table
from rolemart.sources.warehouse import ParquetWarehouse

NOTES = Table("silver", "notes", {"day": "date", "text": "string"})
PARTITIONED_NOTES = Table("gold", "diary", NOTES.columns, partition_by=("day",))


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory: one row per letter on consecutive days, with columns out of schema order."""
    return lambda letters: spark.range(len(letters)).selectExpr(
        f"substr('{letters}', int(id) + 1, 1) AS text",
        "DATE '2026-01-01' + int(id) AS day",
    )


def read_concatenated_text(warehouse, table):
    return "".join(
        row.text for row in warehouse.read(table).orderBy("day", "text").collect()
    )


def reopen_warehouse(warehouse):
    return ParquetWarehouse(
        warehouse.spark, warehouse.location, prefix=f"{warehouse.prefix}next_"
    )


@pytest.mark.parametrize("table", [NOTES, PARTITIONED_NOTES])
def test_replace_is_atomic(warehouse, rows, table):
    assert read_concatenated_text(warehouse, table) == ""
    warehouse.replace(table, rows("abc"))
    with pytest.raises((PySparkException, OSError), match="bad row"):
        warehouse.replace(
            table,
            rows("xyz").selectExpr(
                "day", "IF(text = 'z', raise_error('bad row'), text) AS text"
            ),
        )
    assert read_concatenated_text(warehouse, table) == "abc"

    reopened = reopen_warehouse(warehouse)
    assert read_concatenated_text(reopened, table) == "abc"
    reopened.replace(table, reopened.read(table).filter("text = 'b'"))
    assert read_concatenated_text(reopened, table) == "b"
    active_paths = " ".join(reopened.read(table).inputFiles())
    version_dirs = Path(
        urlsplit(reopened.location).path, table.layer, table.name
    ).iterdir()
    unused_versions = sorted(
        version.name
        for version in version_dirs
        if f"/{version.name}/" not in active_paths
    )
    assert "v1" in unused_versions
    assert [
        folder.rpartition("/")[2] for folder in reopened.obsolete_folders()
    ] == unused_versions


def test_partition_overwrite_removal_and_upsert(warehouse, rows):
    warehouse.replace(PARTITIONED_NOTES, rows("abcd"))
    warehouse.replace_partitions(PARTITIONED_NOTES, rows("xy"))
    warehouse.remove_partitions(
        PARTITIONED_NOTES, [Row(day=date(2026, 1, 3)), Row(day=date(2030, 1, 1))]
    )
    assert (
        read_concatenated_text(warehouse, PARTITIONED_NOTES)
        == read_concatenated_text(reopen_warehouse(warehouse), PARTITIONED_NOTES)
        == "xyd"
    )
    warehouse.upsert(PARTITIONED_NOTES, rows("z"), ["day"])
    assert read_concatenated_text(warehouse, PARTITIONED_NOTES) == "zyd"


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_write_is_atomic_when_any_catalog_operation_fails(
    spark, rows, monkeypatch, write
):
    table, write_args = (
        (PARTITIONED_NOTES, ()) if write == "replace" else (NOTES, (["day"],))
    )

    def inject_failure(func, allowed_calls):
        def wrapper(*args):
            if next(allowed_calls, None) is None:
                raise OSError("stopped")
            return func(*args)

        return wrapper

    for max_calls in itertools.count():
        warehouse, allowed_calls = ParquetWarehouse.scratch(spark), iter(
            range(max_calls)
        )
        warehouse.replace(table, rows("abc"))
        try:
            with monkeypatch.context() as patch:
                patch.setattr(
                    SparkSession, "sql", inject_failure(SparkSession.sql, allowed_calls)
                )
                patch.setattr(
                    Catalog,
                    "recoverPartitions",
                    inject_failure(Catalog.recoverPartitions, allowed_calls),
                )
                getattr(warehouse, write)(table, rows("xyz"), *write_args)
        except OSError:
            assert (
                read_concatenated_text(warehouse, table),
                read_concatenated_text(reopen_warehouse(warehouse), table),
            ) == ("abc", "xyz")
        else:
            break
    assert max_calls > 2 and read_concatenated_text(warehouse, table) == "xyz"


def test_upserts_reuse_base_files_until_compaction(spark, warehouse, rows):
    warehouse.max_changes = 3
    padding_df = spark.range(20_000).selectExpr(
        "date(NULL) AS day", "sha1(string(id)) AS text"
    )
    warehouse.replace(NOTES, rows("abcd").unionByName(padding_df))
    base_files = set(warehouse.read(NOTES).inputFiles())

    def query_dated_text(source_warehouse):
        df = spark.sql(
            f"SELECT text FROM {source_warehouse.create(NOTES)} WHERE day IS NOT NULL ORDER BY day"
        )
        return "".join(text for (text,) in df.collect())

    warehouse.upsert(NOTES, rows("xy"), ["day"])
    warehouse.upsert(NOTES, rows("z"), ["day"])
    warehouse.replace_matching(
        NOTES, rows(""), rows("abc").filter("text > 'a'").select("day")
    )
    assert (
        query_dated_text(warehouse)
        == query_dated_text(reopen_warehouse(warehouse))
        == "zd"
    )
    assert base_files < set(warehouse.read(NOTES).inputFiles())

    warehouse.upsert(NOTES, rows("pq"), ["day"])
    assert (query_dated_text(warehouse), warehouse.read(NOTES).count()) == (
        "pqd",
        20_003,
    )
    assert all("/v2/part-" in path for path in warehouse.read(NOTES).inputFiles())


@pytest.mark.parametrize(("changed", "is_broadcast"), [(50, True), (5000, False)])
def test_wide_table_changed_keys_are_broadcast_only_below_threshold(
    spark, warehouse, configure, capsys, changed, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    text_columns = [f"text_{n}" for n in range(30)]
    wide_table = Table(
        "silver", "wide", dict.fromkeys(["uid", *text_columns], "string")
    )

    def make_wide_df(text, count):
        return spark.range(count).selectExpr(
            "sha2(string(id), 256) AS uid",
            *(f"'{text}' AS {name}" for name in text_columns),
        )

    warehouse.replace(wide_table, make_wide_df("old", 6000))
    warehouse.upsert(wide_table, make_wide_df("new", changed), ["uid"])
    warehouse.read(wide_table).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert dict(warehouse.read(wide_table).groupBy("text_0").count().collect()) == {
        "old": 6000 - changed,
        "new": changed,
    }


def test_cleanup_removes_only_versions_written_by_current_run(warehouse, rows):
    warehouse.replace(NOTES, rows("a"))
    reopened = reopen_warehouse(warehouse)
    for letter in "bcd":
        reopened.replace(NOTES, rows(letter))
    assert [folder.rpartition("/")[2] for folder in reopened.obsolete_folders()] == [
        "v1",
        "v3",
    ]


def test_current_catalog_version_is_never_obsolete(warehouse, rows):
    warehouse.replace(NOTES, rows("a"))
    rows("b").write.parquet(f"{warehouse.location}/silver/notes/v2")
    assert (read_concatenated_text(warehouse, NOTES), warehouse.obsolete_folders()) == (
        "a",
        [],
    )


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, rows):
    spark.sql(f"CREATE NAMESPACE {warehouse.prefix}silver")
    rows("own").write.saveAsTable(warehouse.name(NOTES))
    with pytest.raises(RuntimeError, match="doesn't belong"):
        warehouse.replace(NOTES, rows("new"))
    assert read_concatenated_text(warehouse, NOTES) == "own"


def test_scratch_files_use_checkpoint_dir_and_staged_files_are_removed(spark, rows):
    scratch_root = Path(urlsplit(new_scratch_path(spark, "probe")).path).parent
    with staged(rows("a")) as staged_df:
        materialized_file, staged_file = (
            Path(urlsplit(df.inputFiles()[0]).path)
            for df in (materialize(staged_df), staged_df)
        )
    assert materialized_file.is_relative_to(scratch_root)
    assert (materialized_file.exists(), staged_file.exists()) == (True, False)
