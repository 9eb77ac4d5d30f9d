"""Tests for report outputs and argument handling."""

import pytest

from skyalmanac.jobs import flights, texts, weather
from skyalmanac.operators.stations import search_stations, find_stations_by_name
from skyalmanac.queries import (
    climate_sql,
    flights_sql,
    frost_sql,
    stations_sql,
    texts_sql,
)
from skyalmanac.sources.tables import read_table
from tests import odd_tables
from tests.helpers import assert_matches_sql, rows, write_files


def assert_in_order(report, **sort_columns):
    for name, sort_column in sort_columns.items():
        keys = rows(report[name], report[name].columns[0], sort_column)
        assert keys and keys == sorted(keys), name


def test_climate_report(spark, odd_root, tmp_path):
    station_names = ["KEMPTEN", "HOHENPEISSENBERG", "ZUGSPITZE", "POLE"]
    report = weather.climate_report(
        spark, odd_root, str(tmp_path), station_names, 2024, "GM"
    )
    assert_matches_sql(
        report["stations_by_name"], odd_root, stations_sql.STATIONS_BY_NAME
    )
    assert_matches_sql(
        report["stations_per_country"], odd_root, stations_sql.STATIONS_PER_COUNTRY
    )
    assert_matches_sql(
        report["stations_in_country"], odd_root, stations_sql.STATIONS_IN_COUNTRY
    )
    assert_matches_sql(
        report["daily_temperatures"], odd_root, climate_sql.NAMED_STATION_TEMPERATURES
    )
    zugspitze_df = (
        report["seasonal_tmax"]
        .filter("station_name = 'ZUGSPITZE'")
        .orderBy("day_of_year")
    )
    assert rows(zugspitze_df, "day_of_year", "smoothed_tmax_c") == [
        (day, pytest.approx(0.7)) for day in (364, 365, 366)
    ]
    assert_in_order(
        report,
        daily_temperatures="obs_date",
        seasonal_tmax="day_of_year",
        yearly_climate="obs_year",
    )
    assert sorted(rows(report["names_without_data"])) == [
        ("HOHENPEISSENBERG",),
        ("POLE",),
    ]
    assert (
        spark.sql(
            "SELECT * FROM daily_obs JOIN daily_stations USING (station_id)"
        ).count()
        > 0
    )


def test_frost_report(spark, odd_root, tmp_path):
    report = weather.frost_report(
        spark, odd_root, str(tmp_path), 2024, ["kempten", "KEMPT", "%"]
    )
    assert_matches_sql(
        report["station_coordinates"], odd_root, stations_sql.STATION_COORDINATES
    )
    assert_matches_sql(
        report["station_duration"], odd_root, stations_sql.STATION_DURATION
    )
    assert_matches_sql(report["frost_histogram"], odd_root, frost_sql.FROST_HISTOGRAM)
    assert_matches_sql(
        report["elevation_frost_corr"], odd_root, frost_sql.ELEVATION_FROST_CORR
    )
    assert_matches_sql(report["frost_series"], odd_root, frost_sql.FROST_REPORT)
    assert_matches_sql(
        spark.table("daily_frost"), odd_root, frost_sql.DAILY_FROST_FLAGS
    )
    assert_in_order(
        report,
        frost_histogram="frost_days",
        elevation_frost_corr="obs_year",
        frost_series="obs_year",
    )
    assert rows(report["fragments_without_stations"]) == [("%",)]
    assert set(rows(report["stations_without_readings"], "station_id")) == {(4,)}


def test_station_names_are_matched_literally(spark, odd_root):
    stations_df = read_table(spark, odd_root, "daily_stations")
    assert rows(find_stations_by_name(stations_df, ["100%_o'hare", "1%"])) == [
        ("FJ000000006", "100%_o'hare")
    ]
    assert rows(search_stations(stations_df, ["_"]), "station_id") == [("FJ000000006",)]
    assert rows(search_stations(stations_df, ["ÄUß"]), "station_id") == [
        ("FJ000000005",)
    ]
    assert search_stations(stations_df, []).isEmpty()
    with pytest.raises(TypeError):
        search_stations(stations_df, "pole")


def test_aircraft_are_counted_from_files_in_time_order(spark, odd_root, tmp_path):
    source = write_files(tmp_path, odd_tables.MESSAGE_FILES, "\r\n")
    for granularity, sql in (
        ("hour", flights_sql.AIRCRAFT_PER_HOUR),
        ("day", flights_sql.AIRCRAFT_PER_DAY),
    ):
        counts_df = flights.count_aircraft(spark, source, granularity)
        assert_matches_sql(counts_df, odd_root, sql)
        assert rows(counts_df) == sorted(rows(counts_df))
    with pytest.raises(ValueError, match="granularity"):
        flights.count_aircraft(spark, source, "week")


def test_tracks_are_assembled_from_files(spark, odd_root, tmp_path):
    source = write_files(
        tmp_path / "source", odd_tables.TRACK_FILES | {"empty.txt": []}
    )
    report = flights.assemble_tracks(spark, source, str(tmp_path / "target"))
    assert_matches_sql(report["flight_tracks"], odd_root, flights_sql.FLIGHT_TRACKS)
    assert sorted(rows(report["files_without_points"])) == [
        ("empty.txt",),
        ("tracks3.txt",),
    ]


@pytest.fixture
def text_folder(tmp_path) -> str:
    return write_files(
        tmp_path / "texts",
        {name: [text] for name, text, _ in odd_tables.TEXTS},
        line_end="",
    )


def test_text_report_from_files(spark, odd_root, tmp_path, text_folder):
    report = texts.text_report(spark, text_folder, str(tmp_path / "target"), top_n=2)
    assert_matches_sql(report["text_summary"], odd_root, texts_sql.TEXT_REPORT)
    assert_matches_sql(
        report["top_chars"],
        odd_root,
        f"FROM ({texts_sql.TOP_CHARS_PER_FILE}) WHERE list_no <= 2",
    )
    assert_matches_sql(
        report["top_words"],
        odd_root,
        f"FROM ({texts_sql.TOP_WORDS_PER_FILE}) WHERE list_no <= 2",
    )


def test_languages_are_detected_from_files(spark, odd_root, tmp_path, text_folder):
    write_files(tmp_path, {"words.txt": odd_tables.LEXICON})
    report = texts.detect_languages(
        spark, text_folder, str(tmp_path / "words.txt"), str(tmp_path / "target")
    )
    assert_matches_sql(
        report["detected_languages"], odd_root, texts_sql.DETECT_LANGUAGE
    )
    assert_matches_sql(
        report["docs_per_language"], odd_root, texts_sql.DOCS_PER_LANGUAGE
    )
