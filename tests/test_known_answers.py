"""Tests on small synthetic inputs with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from skyalmanac.operators import climate, frost, language, stations, traffic
from skyalmanac.plans.columns import small_frame
from skyalmanac.sources.aircraft import parse_messages
from skyalmanac.sources.schemas import SCHEMAS
from tests.helpers import make_lines_df, rows
from tests.odd_tables import message_line, observation_row

YEARLY_FROST_SCHEMA = "station_id bigint, obs_year int, frost_days bigint"
NAN = float("nan")


def observations(spark, *records):
    return small_frame(
        spark, [observation_row(*record) for record in records], SCHEMAS["daily_obs"]
    )


def make_readings_df(spark, *records):
    schema = "station_id bigint, obs_date date, obs_hour int, temp_c double"
    return small_frame(
        spark,
        [(1, date(2024, 1, day), hour, value) for day, hour, value in records],
        schema,
    )


def test_trend_window_spans_nine_preceding_and_ten_following_years(spark):
    obs_df = observations(
        spark, *[("GM1", date(2000 + n, 7, 1), "TMAX", 10 * n) for n in range(25)]
    )
    trend = dict(rows(climate.tmax_trend(obs_df), "obs_year", "tmax_trend_c"))
    # The windows average 0 to 10, 3 to 22 and 15 to 24 degrees, respectively.
    assert [trend[year] for year in (2000, 2012, 2024)] == pytest.approx(
        [5, 12.5, 19.5]
    )


def test_frost_moving_averages_use_trailing_rows_across_missing_years(spark):
    yearly_df = small_frame(
        spark, [(1, 1950 + 2 * n, n) for n in range(22)], YEARLY_FROST_SCHEMA
    )
    means = {
        row.frost_days: (row.avg_5, row.avg_20)
        for row in frost.frost_moving_averages(yearly_df).collect()
    }
    assert [means[days] for days in (0, 2, 6, 21)] == [
        (0, 0),
        (1, 1),
        (4, 3),
        (19, 11.5),
    ]


def test_temperature_correlation_uses_only_complete_pairs(spark):
    tmin_rows = [
        ("GM1", date(2024, 1, day), "TMIN", value)
        for day, value in enumerate([10, 20, 30, 99], 1)
    ]
    tmax_rows = [
        ("GM1", date(2024, 1, day), "TMAX", value)
        for day, value in enumerate([110, 130, 120], 1)
    ]
    # Deviations from the mean are (-1, 0, 1) and (-1, 1, 0), so the correlation is 1 / 2.
    result_df = climate.yearly_temperature_corr(
        observations(spark, *tmin_rows, *tmax_rows)
    )
    assert rows(result_df, "pair_count", "tmin_tmax_corr") == [(3, pytest.approx(0.5))]


def test_elevation_correlation_excludes_zero_variance_years(spark):
    stations_df = small_frame(
        spark,
        [(1, 100.0), (2, 200.0), (3, 300.0), (4, None)],
        "station_id bigint, elevation double",
    )
    frost_counts = [
        (1, 2023, 30),
        (2, 2023, 10),
        (3, 2023, 20),
        (4, 2023, 99),
        (1, 2024, 0),
        (2, 2024, 0),
    ]
    result_df = frost.elevation_frost_corr(
        small_frame(spark, frost_counts, YEARLY_FROST_SCHEMA), stations_df
    )
    assert rows(result_df) == [(2023, pytest.approx(-0.5))]


def test_warming_rate_is_unbiased_by_shift_in_seasonal_coverage(spark):
    winter_rows = [("GM1", date(2000 + n, 1, 1), "TMAX", n) for n in range(5)]
    summer_rows = [("GM1", date(2005 + n, 7, 1), "TMAX", 250 + 3 * n) for n in range(5)]
    # The winter and summer slopes are 1 and 3 degrees per decade, weighted equally.
    result_df = climate.station_warming_rate(
        observations(spark, *winter_rows, *summer_rows)
    )
    assert rows(result_df) == [("GM1", 10, 10, pytest.approx(2))]


def test_country_anomaly_is_mean_of_station_anomalies(spark):
    yearly_tmax = {
        ("GM1", 2000): 100,
        ("GM1", 2001): 120,
        ("GM2", 2001): 200,
        ("GM2", 2002): 260,
        ("GM3", 2001): 900,
    }
    obs = [
        (station, date(year, 5, day), "TMAX", value)
        for (station, year), value in yearly_tmax.items()
        for day in range(1, 21)
    ]
    result_df = climate.country_temperature_anomaly(observations(spark, *obs))
    assert sorted(rows(result_df)) == [
        ("GM", 2000, 1, -1),
        ("GM", 2001, 2, (1 - 3) / 2),
        ("GM", 2002, 1, 3),
    ]


def test_frost_spells_end_at_thaw_or_missing_date(spark):
    thaw = [(3, 0, -9.0), (3, 9, 0.0)]
    readings_df = make_readings_df(
        spark,
        (1, 0, -1.0),
        (2, 0, -7.0),
        (2, 9, -999.0),
        *thaw,
        (4, 0, -2.0),
        (6, 0, -3.0),
    )
    spells = sorted(
        rows(
            frost.frost_spells(readings_df), "start_date", "spell_days", "lowest_temp_c"
        )
    )
    assert spells == [
        (date(2024, 1, 1), 2, -7),
        (date(2024, 1, 4), 1, -2),
        (date(2024, 1, 6), 1, -3),
    ]


def test_hourly_gaps_require_over_24_hours_without_valid_temperature(spark):
    gaps_df = frost.hourly_gaps(
        make_readings_df(spark, (1, 5, 1.0), (2, 5, 1.0), (2, 20, -999.0), (3, 6, 1.0))
    )
    assert rows(gaps_df) == [(1, datetime(2024, 1, 2, 5), datetime(2024, 1, 3, 6), 25)]


def test_aircraft_visit_ends_after_more_than_30_minutes_of_inactivity(spark):
    lines = [message_line("A1", time) for time in ("10:00:00", "10:30:00", "11:00:01")]
    visits = rows(traffic.aircraft_visits(parse_messages(make_lines_df(spark, lines))))
    assert sorted(
        (f"{start:%X}", f"{end:%X}", count) for _, start, end, count in visits
    ) == [
        ("10:00:00", "10:30:00", 2),
        ("11:00:01", "11:00:01", 1),
    ]


def test_density_cells_are_keyed_by_south_west_corner(spark):
    positions = [
        ("A1", "50.0", "-0.1"),
        ("A1", "50.24", "-0.25"),
        ("B2", "50.1", "-0.2"),
        ("B2", "50.25", "0"),
    ]
    lines = [
        message_line(aircraft, lat=lat, lon=lon) for aircraft, lat, lon in positions
    ]
    density_df = traffic.airspace_density(
        parse_messages(make_lines_df(spark, lines))
    ).drop("sent_date")
    assert sorted(rows(density_df)) == [
        (50, Decimal("-0.25"), 2, 3),
        (Decimal("50.25"), 0, 1, 1),
    ]


def test_lexicon_gaps_use_document_frequency_not_term_frequency(spark):
    texts = [
        ("1", "the cat cat cat"),
        ("2", "The dog, of der"),
        ("3", "of dog"),
        ("4", "der Hund"),
        ("5", "dog"),
    ]
    lexicon_df = small_frame(
        spark, [("the", "en"), ("of", "en"), ("der", "de")], "word string, lang string"
    )
    gaps_df = language.lexicon_gaps(
        small_frame(spark, texts, "file_name string, full_text string"), lexicon_df
    )
    assert sorted(rows(gaps_df)) == [
        ("de", 1, "hund", 1),
        ("en", 1, "dog", 2),
        ("en", 2, "cat", 1),
        ("en", 3, "der", 1),
    ]


def test_nan_coordinates_are_excluded(spark):
    positions = [(1, 50.0, 9.0), (2, NAN, 9.0), (3, 49.0, NAN)]
    stations_df = small_frame(
        spark, positions, "station_id bigint, lat double, lon double"
    )
    assert rows(stations.max_latitude(stations_df)) == [(50.0,)]
    assert rows(stations.station_coordinates(stations_df)) == [(1, 9.0, 50.0)]
