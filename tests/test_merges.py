"""Tests for idempotent and incremental merges of deliveries into existing tables."""

from datetime import date

import pytest

from skyalmanac.jobs import merges
from skyalmanac.operators.climate import yearly_temperature
from skyalmanac.queries import deliveries_sql as sql
from skyalmanac.sources.daily import DailyObservations
from skyalmanac.sources.hourly import HourlyReadings
from skyalmanac.sources.shards import Sharding
from skyalmanac.sources.tables import read_table
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_lines_df,
    rows,
    write_files,
)
from tests.odd_tables import KEMPTEN, month_line, reading_line


@pytest.mark.parametrize(
    ("table", "store", "merge", "second_notes"),
    [
        (
            "daily_obs",
            merges.store_daily_obs,
            merges.merge_daily_delivery,
            {"unchanged"},
        ),
        (
            "daily_stations",
            merges.store_daily_stations,
            merges.merge_station_list,
            {"unchanged", "not_delivered"},
        ),
        (
            "hourly_obs",
            merges.store_hourly_obs,
            merges.merge_hourly_delivery,
            {"stored", "delivered"},
        ),
    ],
)
def test_merge_is_idempotent(
    spark, odd_root, tmp_path, table, store, merge, second_notes
):
    target = str(tmp_path)
    store(read_table(spark, odd_root, table), target)
    merge(spark, odd_root, target)
    first_merge_rows = rows(read_table(spark, target, table))
    statuses = rows(
        merge(spark, odd_root, target),
        "origin" if table == "hourly_obs" else "change_kind",
    )
    assert_same_rows(rows(read_table(spark, target, table)), first_merge_rows)
    assert {status for (status,) in statuses} == second_notes


def test_merge_creates_missing_table_then_upserts(spark, tmp_path):
    def merge_delivery(name, *lines):
        source = write_files(tmp_path / name, {f"{KEMPTEN}.dly": list(lines)})
        merged_df = merges.merge_daily_delivery(spark, source, str(tmp_path / "target"))
        return sorted(rows(merged_df, "obs_date", "obs_value", "change_kind"))

    old_date = date(2023, 1, 1)
    new_date = date(2024, 1, 1)
    first_result = merge_delivery(
        "first",
        month_line(KEMPTEN, 2023, 1, "TMAX", [10]),
        month_line(KEMPTEN, 2024, 1, "TMAX", [20]),
    )
    assert first_result == [(old_date, 10, "inserted"), (new_date, 20, "inserted")]
    second_result = merge_delivery(
        "second",
        *[month_line(KEMPTEN, 2024, 1, "TMAX", [value]) for value in (99, 5, -9999)],
    )
    assert second_result == [(old_date, 10, "unchanged"), (new_date, 5, "updated")]
    yearly_df = yearly_temperature(
        read_table(spark, str(tmp_path / "target"), "daily_obs")
    )
    assert sorted(rows(yearly_df, "obs_year", "avg_tmax_c")) == [
        (2023, 1.0),
        (2024, 0.5),
    ]


def test_incremental_frost_days_refresh_with_replay_matches_full_refresh(
    spark, odd_root, tmp_path
):
    target = tmp_path / "target"
    merges.store_frost_days(read_table(spark, odd_root, "hourly_obs"), str(target))
    unaffected_files = list(target.glob("frost_days.parquet/obs_year=2000/part-*"))
    source = write_files(tmp_path / "source", odd_tables.HOURLY_FILES)
    for file_name in ("produkt_b.txt", "produkt_a.txt", "produkt_a.txt"):
        refreshed_df = merges.refresh_frost_days(
            spark, f"{source}/{file_name}", str(target)
        )
    counts_df = refreshed_df.select(
        "station_id", "obs_year", "frost_days_before", "frost_days"
    )
    assert_matches_sql(counts_df, odd_root, sql.REFRESH_FROST_DAYS)
    assert rows(counts_df.filter("station_id = 1 AND obs_year = 2024")) == [
        (1, 2024, 3, 2)
    ]
    assert (
        list(target.glob("frost_days.parquet/obs_year=2000/part-*")) == unaffected_files
    )


@pytest.mark.parametrize(
    ("line_format", "store", "merge", "line", "sharding"),
    [
        (
            DailyObservations(),
            merges.store_daily_obs,
            merges.merge_daily_delivery,
            lambda station, year, value: month_line(
                f"GM{station:09d}", year, 1, "TMAX", [value]
            ),
            None,
        ),
        (
            HourlyReadings(),
            merges.store_hourly_obs,
            merges.merge_hourly_delivery,
            lambda station, year, value: reading_line(
                station, f"{year}010100", str(value)
            ),
            Sharding(buckets=5, years=20),
        ),
    ],
    ids=["daily", "hourly"],
)
def test_single_station_backfill_rewrites_one_bucket(
    spark, tmp_path, line_format, store, merge, line, sharding
):
    target = tmp_path / "target"
    years = range(1980, 2025)
    history_df = make_lines_df(
        spark, [line(station, year, 1) for station in range(40) for year in years]
    )
    store(line_format.records(history_df), str(target), sharding)
    files_before = set(target.glob("*/shard=*/part-*"))
    assert len(files_before) <= 40

    source = write_files(
        tmp_path / "source", {"produkt.dly": [line(7, year, 2) for year in years]}
    )
    merged_df = merge(spark, source, str(target))
    rewritten_files = files_before ^ set(target.glob("*/shard=*/part-*"))
    assert len({file.parent.name.partition("_")[0] for file in rewritten_files}) == 1
    value_col = "obs_value" if "obs_value" in merged_df.columns else "temp_c"
    assert dict(rows(merged_df.groupBy(value_col).count())) == {1: 39 * 45, 2: 45}


def test_bucket_count_scales_with_row_count():
    assert Sharding.for_rows(10**5) == Sharding(8, 10)
    assert (
        Sharding.for_rows(10**12)
        == Sharding.named("b17of10000_y1999for1")
        == Sharding(10_000, 1)
    )
