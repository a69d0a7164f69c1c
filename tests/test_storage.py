"""Tests for atomic table writes, minimal rewrites on merge, and exclusive warehouse locking."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from mintmark.execution import create_literal_dataframe, workspace
from mintmark.session import new_scratch_path
from mintmark.storage.warehouse import Warehouse, WarehouseBusyError
from mintmark.storage.writes import Disposition, merge, upsert_by_key, write
from tests.support import day, collect_sorted_rows

JAN, FEB_1, FEB_2, MAR = map(
    day, ["2024-01-31", "2024-02-01", "2024-02-02", "2024-03-01"]
)


def list_data_files(folders: list[str]) -> set[Path]:
    paths = [Path(folder.removeprefix("file://")) for folder in folders]
    return {
        file
        for path in paths
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    }


@pytest.fixture
def dated(spark):
    return lambda *rows: create_literal_dataframe(spark, rows, "day date, size int")


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    warehouse.table("gold", "t").replace(spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.table("gold", "t").replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('disk full')) id")
        )
    assert collect_sorted_rows(warehouse.table("gold", "t").read()) == [(0,), (1,)]


def test_reads_are_snapshot_isolated_and_table_can_be_overwritten_from_itself(
    spark, warehouse
):
    table = warehouse.table("gold", "t")
    table.replace(spark.range(2))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert warehouse.unused_folders() == previous_folders


@pytest.mark.parametrize(
    ("disposition", "expected"),
    [
        (
            Disposition.APPEND,
            [(JAN, 1), (JAN, 1), (FEB_1, 1), (FEB_1, 2), (FEB_1, 9), (MAR, 9)],
        ),
        (Disposition.REPLACE, [(FEB_1, 9), (MAR, 9)]),
        (Disposition.MERGE, [(JAN, 1), (JAN, 1), (FEB_1, 9), (MAR, 9)]),
        (Disposition.SKIP, [(JAN, 1), (JAN, 1), (FEB_1, 1), (FEB_1, 2)]),
    ],
)
def test_writes_to_shallow_clone_leave_source_files_unchanged(
    warehouse, dated, tmp_path, disposition, expected
):
    source_path = tmp_path / "original"
    dated((JAN, 1), (JAN, 1), (FEB_1, 1), (FEB_1, 2)).write.parquet(str(source_path))
    source_contents = {path: path.read_bytes() for path in source_path.iterdir()}
    table = warehouse.table("landed", "t")
    table.create("day date, size int", copy_of=str(source_path))
    write(
        table,
        dated((FEB_1, 9), (MAR, 9)),
        disposition,
        ["day"],
        warehouse.filing(col("day")),
    )
    assert collect_sorted_rows(table.read()) == expected
    assert {
        path: path.read_bytes() for path in source_path.iterdir()
    } == source_contents


def test_tables_use_zstd_compression(warehouse, dated):
    table = warehouse.table("landed", "t")
    for partitioning in (None, warehouse.filing(col("day"))):
        write(table, dated((JAN, 1)), Disposition.APPEND, filing=partitioning)
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(table.folders())
    ]
    assert codecs == ["ZSTD", "ZSTD"]


def test_merge_requires_key(warehouse, dated):
    with pytest.raises(ValueError, match="needs a key"):
        write(warehouse.table("landed", "t"), dated((JAN, 1)), Disposition.MERGE)


def test_merge_rewrites_only_affected_partitions_even_when_grain_changes(
    spark, warehouse, dated
):
    by_month, by_day = (
        Warehouse(spark, warehouse.location, grain).filing(col("day"))
        for grain in ("month", "day")
    )
    table = warehouse.table("landed", "t")
    merge(table, dated((None, 1), (JAN, 1), (FEB_1, 1), (FEB_2, 1)), ["day"], by_month)
    jan_folders = table.folders(["2024-01"])

    merge(table, dated((FEB_1, 2)), ["day"], by_day)
    feb_1_folders = [
        folder for folder in table.folders() if folder.endswith("2024-02-01")
    ]
    merge(table, dated((FEB_2, 3)), ["day"], by_day)

    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        (JAN, 1),
        (FEB_1, 2),
        (FEB_2, 3),
    ]
    assert collect_sorted_rows(spark.sql(table.as_sql())) == collect_sorted_rows(
        table.read()
    )
    assert (table.folders(["2024-01"]), table.folders(["2024-02-01"])) == (
        jan_folders,
        feb_1_folders,
    )
    active_files = list_data_files(table.read().inputFiles())
    unused_files = list_data_files(table.unused_folders())
    assert unused_files and unused_files == list_data_files([table.path]) - active_files


@pytest.mark.parametrize(
    "layout", ["own files", "borrowed files", "borrowed partitions"]
)
def test_merge_rewrites_only_files_with_matching_keys(
    spark, warehouse, dated, tmp_path, layout
):
    existing_rows = [(date, size) for date in (JAN, FEB_1, FEB_2) for size in range(4)]
    source_path = str(tmp_path / "the original")
    table = warehouse.table("landed", "t")
    partitioning = warehouse.filing(col("day"))
    key_columns = ["day", "size"]
    existing_df = (
        dated(*existing_rows)
        .withColumn("note", lit("old"))
        .repartitionByRange(6, *key_columns)
    )
    if layout == "own files":
        table.replace(partitioning.label(existing_df))
    else:
        existing_df.write.partitionBy(
            *["day"][: layout == "borrowed partitions"]
        ).parquet(source_path)
        table.create("day date, size int, note string", copy_of=source_path)

    def merge_and_count_rewrites(*rows: tuple) -> int:
        files_before = set(table.read().inputFiles())
        merge(
            table,
            dated(*rows).withColumn("note", lit("new")),
            key_columns,
            partitioning,
        )
        return len(files_before - set(table.read().inputFiles()))

    assert [
        merge_and_count_rewrites((JAN, 9), (FEB_2, 9)),
        merge_and_count_rewrites((FEB_1, 0)),
        merge_and_count_rewrites((FEB_2, 3)),
        merge_and_count_rewrites(),
    ] == [0, 1, 1, 0]
    expected = dict.fromkeys(existing_rows, "old") | dict.fromkeys(
        [(JAN, 9), (FEB_2, 9), (FEB_1, 0), (FEB_2, 3)], "new"
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.as_sql()))
        == sorted((*key, expected[key]) for key in expected)
    )


def test_merge_interrupted_after_first_write_leaves_table_unchanged(warehouse, dated):
    table = warehouse.table("landed", "t")
    labelled_dfs = []
    table.replace(dated((JAN, 1), (FEB_1, 1)))

    def fail_on_second_call(df):
        if labelled_dfs:
            raise OSError("disk full")
        labelled_dfs.append(df)
        return df

    with pytest.raises(OSError, match="disk full"):
        table.upsert(dated((JAN, 2)), ["day"], fail_on_second_call)
    assert collect_sorted_rows(warehouse.table("landed", "t").read()) == [
        (JAN, 1),
        (FEB_1, 1),
    ]


def test_upsert_skips_rows_that_do_not_supersede_stored_rows(warehouse, dated):
    table = warehouse.table("live", "t")
    for rows in ([(JAN, 2), (None, 2)], [(JAN, 2), (JAN, 1)], [(None, 3)]):
        upsert_by_key(
            table, dated(*rows), ["day"], ["size"], warehouse.filing(col("day"))
        )
    assert (collect_sorted_rows(table.read()), table.version) == (
        [(None, 3), (JAN, 2)],
        2,
    )


def test_workspace_deletes_temporary_tables_on_exit(spark):
    with workspace(spark, "passing") as materialize:
        assert materialize(spark.range(3)).count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("passing-*"))


def test_lock_lease_is_renewed_while_held_and_released_on_failure(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.exclusive(lease_seconds=2):
        time.sleep(3)
        with pytest.raises(WarehouseBusyError), Warehouse(
            spark, warehouse.location
        ).exclusive():
            pass
        raise ZeroDivisionError
    assert warehouse.active_run() is None


def test_expired_lock_can_be_acquired(warehouse):
    warehouse.journal("lock").append(
        {"holder": "a run that was killed", "lease_seconds": 0}
    )
    with warehouse.exclusive():
        assert warehouse.active_run() == warehouse.spark.sparkContext.applicationId


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_wide_decimals_are_stored_without_statistics_and_filter_correctly(
    spark, warehouse
):
    table = warehouse.table("gold", "amounts")
    decimal_exprs = (
        "CAST(if(id < 25000, NULL, id) AS decimal(38,18)) AS wide",
        "CAST(id AS decimal(18,6)) AS narrow",
    )
    table.replace(spark.range(0, 60_000, 1, 1).selectExpr("id", *decimal_exprs))
    (file,) = list_data_files(table.folders())
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).is_stats_set for index in range(3)] == [
        True,
        False,
        True,
    ]

    expected = {
        "wide IS NULL": 25_000,
        "wide IS NOT NULL": 35_000,
        "wide = 41000": 1,
        "wide > 59990 OR id = 3": 10,
    }
    for stored_df in (table.read(), spark.sql(table.as_sql())):
        assert {
            condition: stored_df.where(condition).count() for condition in expected
        } == expected
