"""Test that level shifts injected into a synthetic station network are detected without false positives."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyalmanac.operators.homogenize import homogenize_tmax, homogenized_warming_rate
from skyalmanac.plans.columns import small_frame
from skyalmanac.sources.schemas import SCHEMAS
from skyalmanac.sources.tables import read_table
from tests.helpers import rows
from tests.odd_tables import observation_row

MONTHS = [date(year, month, 1) for year in range(2000, 2012) for month in range(1, 13)]
REMOTE, UNLISTED = "AU0", "ZZ0"
SHIFTS = {
    ("GM0", date(2006, 3, 1)): 2.0,
    ("GM1", date(2003, 7, 1)): -1.5,
    ("GM1", date(2009, 1, 1)): 2.5,
    (REMOTE, date(2006, 1, 1)): 3.0,
}
STATIONS_SCHEMA = "station_id string, lat double, lon double"


@pytest.fixture(scope="module")
def homogenized(spark):
    rng = random.Random(7)
    # The abrupt warming in 2005 is a region-wide weather signal and must not be detected as a breakpoint.
    regional_anomalies = {
        month: rng.gauss(0, 1.5) + 2 * (month.year >= 2005) for month in MONTHS
    }
    locations = {f"GM{i}": (50 + i / 20, 10 + i / 20) for i in range(7)} | {
        REMOTE: (-30.0, 140.0)
    }
    injected_shifts = SHIFTS | {(UNLISTED, date(2006, 1, 1)): 3.0}
    obs = []
    for i, station in enumerate([*locations, UNLISTED]):
        for month in MONTHS:
            if station == "GM2" and rng.random() < 0.5:
                continue
            level = (
                i
                - (8 + i / 2) * math.cos(month.month * math.pi / 6)
                + regional_anomalies[month]
            )
            level += sum(
                shift
                for (shifted_station, start), shift in injected_shifts.items()
                if shifted_station == station and month >= start
            )
            values = [round(10 * rng.gauss(level, 1)) for _ in range(25)]
            if station == "GM3" and month.month == 5:
                values[0] = 1500 if month.year % 2 else -values[0]
            if (station, month) == ("GM4", date(2004, 7, 1)):
                values = [0] * 25
            obs += [
                observation_row(station, month.replace(day=day), "TMAX", value)
                for day, value in enumerate(values, 1)
            ]
    stations_df = small_frame(
        spark,
        [(station_id, *coords) for station_id, coords in locations.items()],
        STATIONS_SCHEMA,
    )
    return homogenize_tmax(
        small_frame(spark, obs + obs[:500], SCHEMAS["daily_obs"]), stations_df
    )


@pytest.fixture(scope="module")
def series(homogenized):
    return homogenized.toPandas()


def test_detected_breakpoints_match_injected_shifts(series):
    breakpoints = series[series.is_break]
    assert set(zip(breakpoints.station_id, breakpoints.month_start)) == SHIFTS.keys()


def test_earlier_months_are_adjusted_to_latest_level(series):
    for row in series.itertuples():
        later_shifts = [
            shift
            for (station, start), shift in SHIFTS.items()
            if station == row.station_id and row.month_start < start
        ]
        assert row.adjustment_c == (
            pytest.approx(sum(later_shifts), abs=0.2) if later_shifts else 0
        )
        assert row.homogenized_tmax_c == row.tmax_c + row.adjustment_c


def test_adjusted_stations_match_neighbour_trend(homogenized):
    rates = dict(
        rows(
            homogenized_warming_rate(homogenized), "station_id", "warming_c_per_decade"
        )
    )
    assert [rates["GM0"], rates["GM1"]] == pytest.approx([rates["GM5"]] * 2, abs=0.2)


def test_station_without_coordinates_is_retained_and_flagged_untested(
    homogenized, series
):
    untested = series[~series.is_tested]
    assert list(untested.station_id) == [UNLISTED] * len(MONTHS)
    assert (untested.region_stations == 0).all()
    flags = rows(
        homogenized_warming_rate(homogenized),
        F.col("station_id") == UNLISTED,
        "is_tested",
        "compared_share",
    )
    assert set(flags) == {(True, False, 0), (False, True, 1)}


def test_linear_trend_has_no_breakpoint_when_many_short_series_start(spark):
    rng = random.Random(9)
    first_years = {f"GM{i}": 1985 if i < 3 else 2022 for i in range(15)}
    obs = [
        observation_row(
            station,
            date(year, month, day),
            "TMAX",
            round(rng.gauss(100 + year - 1985, 10)),
        )
        for station, first_year in first_years.items()
        for year in range(first_year, 2025)
        for month in range(1, 13)
        for day in range(1, 21)
    ]
    stations_df = small_frame(
        spark, [(station, 50.0, 10.0) for station in first_years], STATIONS_SCHEMA
    )
    assert (
        homogenize_tmax(small_frame(spark, obs, SCHEMAS["daily_obs"]), stations_df)
        .where("is_break")
        .isEmpty()
    )


def test_corrects_shift_injected_into_sample_data(spark, data_dir):
    obs_df, stations_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("daily_obs", "daily_stations")
    )
    original = (
        homogenize_tmax(obs_df, stations_df)
        .toPandas()
        .set_index(["station_id", "month_start"])
        .sort_index()
    )
    candidates = original[original.region_stations >= 5]
    station = candidates.groupby("station_id").size().idxmax()
    break_month = candidates.loc[station].index[len(candidates.loc[station]) // 2]

    is_shifted = (F.col("station_id") == station) & (F.col("obs_date") < break_month)
    shifted_df = obs_df.withColumn(
        "obs_value", F.col("obs_value") + F.when(is_shifted, 30).otherwise(0)
    )
    corrected = (
        homogenize_tmax(shifted_df, stations_df)
        .toPandas()
        .set_index(["station_id", "month_start"])
        .sort_index()
    )
    assert (corrected.homogenized_tmax_c - original.homogenized_tmax_c).loc[
        station
    ].abs().mean() < 0.3


def test_detects_shifts_across_sample_network_with_few_false_positives(spark, data_dir):
    obs_df, stations_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("daily_obs", "daily_stations")
    )
    by_station_month = obs_df.where("element_code = 'TMAX'").groupBy(
        "station_id", F.trunc("obs_date", "month").alias("month")
    )
    valid_months_df = by_station_month.agg(
        F.count_distinct("obs_date").alias("days")
    ).where("days >= 20")
    station_months = rows(
        valid_months_df.groupBy("station_id").agg(F.sort_array(F.collect_list("month")))
    )
    midpoints = sorted(
        (station, months[len(months) // 2])
        for station, months in station_months
        if len(months) >= 24
    )
    injected = dict(midpoints[::5])
    control_stations = dict(midpoints).keys() - dict(midpoints[::5])

    joined_df = obs_df.join(
        small_frame(spark, injected.items(), "station_id string, start date"),
        "station_id",
        "left",
    )
    shifted_df = joined_df.withColumn(
        "obs_value", F.expr("obs_value + if(obs_date < start, 20, 0)")
    )
    breakpoints = rows(
        homogenize_tmax(shifted_df, stations_df).where("is_break"),
        "station_id",
        "month_start",
    )
    detected = {
        station
        for station, month in breakpoints
        if station in injected and abs((month - injected[station]).days) <= 184
    }
    assert len(detected) >= 0.8 * len(injected)
    # The sample tables already contain level shifts, so this is an upper bound on false positives.
    assert len(dict(breakpoints).keys() & control_stations) <= 0.15 * len(
        control_stations
    )
