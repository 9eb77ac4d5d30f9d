"""Tests for writing, loading and upserting into Parquet tables."""

import pytest

from skyalmanac.plans.columns import small_frame
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.tables import append_table, load_tables, table_path, write_table
from tests.helpers import SimulatedJobFailure, rows

SCHEMA = "key string, year int, value int"


def test_write_table_overwrites_existing_table(spark, tmp_path):
    path = table_path(str(tmp_path), "values")
    write_table(
        small_frame(spark, [("a", 2000, 1)], SCHEMA), path, partition_by=["year"]
    )
    assert rows(
        write_table(
            small_frame(spark, [("b", 2001, 2)], SCHEMA), path, partition_by=["year"]
        )
    ) == [("b", 2001, 2)]


@pytest.mark.parametrize("target", ["", "delivery.txt"])
def test_write_table_rejects_non_table_path(spark, tmp_path, target):
    (tmp_path / "delivery.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "delivery.txt").read_text() == "keep me"


def test_append_table_writes_requested_number_of_files(spark, tmp_path):
    for _ in range(2):
        append_table(spark.range(100, numPartitions=8), str(tmp_path), files=2)
    assert len(list(tmp_path.glob("part-*"))) == 4
    assert spark.read.parquet(str(tmp_path)).count() == 200


def test_load_tables_registers_views_and_caches_on_request(spark, odd_root):
    stations_df = load_tables(spark, odd_root, ["hourly_stations"], cache=True)[
        "hourly_stations"
    ]
    assert spark.catalog.isCached("hourly_stations")
    assert rows(spark.sql("SELECT count(*) FROM hourly_stations")) == [(5,)]
    stations_df.unpersist()


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "year")
    table.replace(
        small_frame(spark, [("a", 2000, 1), ("b", 2001, 2), ("c", 2001, 3)], SCHEMA)
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    unaffected_files = list(tmp_path.glob("year=2000/part-*"))
    table.upsert(small_frame(spark, [("b", 2001, 20), ("d", 2002, 4)], SCHEMA), ["key"])
    assert sorted(rows(table.read())) == [
        ("a", 2000, 1),
        ("b", 2001, 20),
        ("c", 2001, 3),
        ("d", 2002, 4),
    ]
    assert list(tmp_path.glob("year=2000/part-*")) == unaffected_files
    assert not list(tmp_path.glob("_staged/*"))


def test_failure_during_partition_overwrite_loses_no_rows(
    spark, tmp_path, table, monkeypatch
):
    def fail_during_overwrite(self, merged_df):
        for file in tmp_path.glob("year=2001/part-*"):
            file.unlink()
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_during_overwrite)
        table.upsert(small_frame(spark, [("b", 2001, 20)], SCHEMA), ["key"])

    table.upsert(small_frame(spark, [("e", 2001, 5)], SCHEMA), ["key"])
    table.recover()
    assert sorted(rows(table.read())) == [
        ("a", 2000, 1),
        ("b", 2001, 20),
        ("c", 2001, 3),
        ("e", 2001, 5),
    ]


def test_recover_does_not_publish_partially_deleted_staging_data(
    spark, tmp_path, table
):
    small_frame(spark, [("b", 2001, 2)], SCHEMA).write.parquet(
        str(tmp_path / "_staged" / "leftover")
    )
    table.recover()
    assert table.read().count() == 3


def test_upsert_rejects_unpartitioned_table(spark, tmp_path):
    stored_df = write_table(small_frame(spark, [("a", 2000, 1)], SCHEMA), str(tmp_path))
    with pytest.raises(ValueError, match="not partitioned"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, "year").upsert(
            stored_df, ["key"]
        )
