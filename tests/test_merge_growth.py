"""Tests for per-task data volume when writing and merging into a growing table. All rows are synthetic."""

import re
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyalmanac.jobs import merges
from skyalmanac.operators import merges as rules
from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.numbering import top_rows
from skyalmanac.queries import deliveries, deliveries_sql
from skyalmanac.session import unless_set
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.schemas import SCHEMAS
from skyalmanac.sources.shards import SHARD_COLUMN
from skyalmanac.sources.tables import read_table
from tests.helpers import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    make_line_rows,
    physical_plan,
    rows,
)
from tests.odd_tables import (
    KEMPTEN,
    NAN,
    month_line,
    observation_row,
    reading_row,
    reading_line,
    write_tables,
)

STATIONS, YEARS = range(40), range(1900, 2020, 10)


@pytest.fixture
def tiny_tasks_allowed(spark):
    """Disable the minimum scan and shuffle partition sizes, which large tables exceed anyway."""
    min_size_keys = (
        "spark.sql.files.openCostInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    )
    with unless_set(spark, dict.fromkeys(min_size_keys, "1")):
        yield


def max_partition_row_count(df) -> int:
    return max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))


def test_daily_obs_write_avoids_sort_fallback(
    spark, tmp_path, tiny_tasks_allowed, monkeypatch
):
    station_years = [
        (f"GM{station:09d}", year) for station, year in product(STATIONS, YEARS)
    ]
    stored = [
        observation_row(station, date(year, 1, day), "TMAX", 1)
        for station, year in station_years
        for day in range(1, 32)
    ]
    lines = make_line_rows(
        {
            "all.dly": [
                month_line(station, year, 1, "TMAX", [1, 2])
                for station, year in station_years
            ]
        }
    )
    root = write_tables(tmp_path, {"daily_obs": stored, "daily_lines": lines})
    original_write = DataFrameWriter.parquet
    writer_headroom = []

    def record_writer_headroom(writer, path, **options):
        if path.endswith("daily_obs.parquet"):
            shard_counts = rows(
                writer._df.groupBy(F.spark_partition_id()).agg(
                    F.size(F.collect_set(SHARD_COLUMN))
                )
            )
            max_writers = int(
                spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            )
            writer_headroom.append(
                max_writers - max(count for _, count in shard_counts)
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_headroom)
    monkeypatch.setattr(merges, "OBSERVATIONS_PER_TASK", 1000, raising=False)
    original_conf = spark.conf.getAll
    assert_matches_sql(
        deliveries.merge_daily_delivery(spark, root),
        root,
        deliveries_sql.MERGE_DAILY_DELIVERY,
    )
    assert len(writer_headroom) == 2 and min(writer_headroom) > 0
    assert spark.conf.getAll == original_conf


def test_rerun_after_failed_merge_handles_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    stored = [
        observation_row(KEMPTEN, day, "TMAX", value)
        for day in (day1, day2)
        for value in (5, 7, 7, None)
    ]
    stored += [
        observation_row(KEMPTEN, day3, "TMAX", None),
        observation_row(KEMPTEN, day1, None, 3),
    ]
    stored += [
        (None, *observation_row(KEMPTEN, day1, "TMAX", value)[1:]) for value in (1, 2)
    ]
    lines = make_line_rows(
        {"a.dly": [*[month_line(KEMPTEN, 2024, 1, "TMAX", [6])] * 2, "", None]}
    )
    root = write_tables(tmp_path, {"daily_obs": stored, "daily_lines": lines})
    target = str(tmp_path / "target")
    merges.store_daily_obs(read_table(spark, root, "daily_obs"), target)

    def fail_overwrite(self, df):
        raise SimulatedJobFailure

    original_conf = spark.conf.getAll
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_overwrite)
        merges.merge_daily_delivery(spark, root, target)
    assert spark.conf.getAll == original_conf
    merged_df = merges.merge_daily_delivery(spark, root, target)
    expected = [(KEMPTEN, day1, "TMAX", 6), (KEMPTEN, day2, "TMAX", 7)]
    expected += [(KEMPTEN, day1, None, 3), (None, day1, "TMAX", 2)]
    assert_same_rows(
        rows(merged_df, "station_id", "obs_date", "element_code", "obs_value"), expected
    )


def test_hourly_ranking_parallelism_scales_with_row_count(
    spark, tmp_path, tiny_tasks_allowed, monkeypatch
):
    rows_per_task = 200
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    stations = range(rows_per_task * num_tasks)
    lines = make_line_rows(
        {
            "produkt.txt": [
                reading_line(station, "2024010100", "2.0") for station in stations
            ]
        }
    )
    stored = [
        reading_row(station, date(2024, 1, 1), station % 2, 1.0) for station in stations
    ]
    root = write_tables(tmp_path, {"hourly_obs": stored, "hourly_lines": lines})
    pq.write_table(
        pq.read_table(f"{root}/hourly_obs.parquet"),
        f"{root}/hourly_obs.parquet",
        row_group_size=rows_per_task,
    )
    original_write = DataFrameWriter.parquet
    ranking_inputs = []
    max_partition_sizes = []
    plans = []

    def record_ranking_input(candidates_df, *args):
        ranking_inputs.append(candidates_df)
        return top_rows(candidates_df, *args)

    def record_plan_and_partition_sizes(writer, path, **options):
        if "obs_hour" in writer._df.columns and ranking_inputs:
            plans.append(physical_plan(writer._df))
            max_partition_sizes.extend(
                max_partition_row_count(candidates_df)
                for candidates_df in ranking_inputs
            )
            ranking_inputs.clear()
        original_write(writer, path, **options)

    monkeypatch.setattr(rules, "top_rows", record_ranking_input)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_partition_sizes)
    monkeypatch.setattr(merges, "READINGS_PER_TASK", rows_per_task, raising=False)
    original_conf = spark.conf.getAll
    assert_matches_sql(
        deliveries.merge_hourly_delivery(spark, root),
        root,
        deliveries_sql.MERGE_HOURLY_DELIVERY,
    )
    store_plan, merge_plan = plans
    assert max(max_partition_sizes) <= 3 * rows_per_task
    assert re.search(rf"hashpartitioning\(station_id.*, {num_tasks}\)", store_plan)
    assert merge_plan.partition("Union")[0].count("Exchange") == 1
    assert spark.conf.getAll == original_conf


def test_skewed_key_is_deduplicated_before_shuffle(spark, many_partitions):
    def make_readings_df(stations):
        records = [
            reading_row(station, date(2024, 1, 1), 0, float(i))
            for i, station in enumerate(stations)
        ]
        return small_frame(spark, records, SCHEMAS["hourly_obs"]).withColumn(
            SHARD_COLUMN, F.col("station_id") % 2
        )

    deduped_df = rules.best_readings(
        make_readings_df(range(1000)), make_readings_df([7] * 5000), [SHARD_COLUMN]
    )
    assert "Partial" in physical_plan(deduped_df).rpartition("Exchange")[2]
    assert rows(deduped_df.filter("origin = 'delivered'"), "station_id", "temp_c") == [
        (7, 4999.0)
    ]
    assert deduped_df.count() == 1000 and max_partition_row_count(deduped_df) < 250


def test_hourly_merge_deduplicates_readings_including_null_keys(
    spark, tmp_path, monkeypatch
):
    day = date(2024, 1, 1)
    stored = [
        reading_row(station, day, hour, 1.0)
        for station, hour in product((1, 1, None), (0, None))
    ]
    stored += [
        reading_row(None, day, 0, 9.0, quality=None),
        reading_row(2, day, 0, NAN, 5),
        reading_row(2, day, 0, -999.0, 5),
    ]
    delivered = [reading_line(station, "2024010100", "0.5") for station in (1, 1, 2)]
    lines = make_line_rows({"produkt.txt": [*delivered, "", None]})
    root = write_tables(tmp_path, {"hourly_obs": stored, "hourly_lines": lines})
    monkeypatch.setattr(merges, "READINGS_PER_TASK", 1, raising=False)
    expected = [(1, 0, 0.5, "delivered"), (2, 0, None, "stored")]
    expected += [
        (station, hour, 1.0, "stored")
        for station, hour in ((1, None), (None, 0), (None, None))
    ]
    merged_df = deliveries.merge_hourly_delivery(spark, root)
    assert_same_rows(
        rows(merged_df, "station_id", "obs_hour", "temp_c", "origin"), expected
    )
