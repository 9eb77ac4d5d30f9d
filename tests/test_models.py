"""Tests for the ML models: holdout accuracy, data leakage and sparse training data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyalmanac.jobs import texts, weather
from skyalmanac.models import frost_risk, missing_tmin
from skyalmanac.models.climate_zones import PROFILE_COLUMNS, climate_zones
from skyalmanac.models.language import fit_language_model
from skyalmanac.plans.columns import small_frame
from skyalmanac.queries.climate_sql import DAILY_TEMPERATURES
from skyalmanac.queries.frost_sql import DAILY_FROST_FLAGS
from skyalmanac.sources.schemas import SCHEMAS
from skyalmanac.sources.tables import read_table, write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, rows
from tests.odd_tables import observation_row


@pytest.fixture
def altered(spark, sample_root, tmp_path):
    """Return a function that copies sample tables, replacing one column of the first table with an expression."""

    def copy_tables(table_names: list[str], column: str, expression: str) -> str:
        tables = {name: read_table(spark, sample_root, name) for name in table_names}
        tables[table_names[0]] = tables[table_names[0]].withColumn(
            column, F.expr(expression)
        )
        write_tables(tables, str(tmp_path / "altered"))
        return str(tmp_path / "altered")

    return copy_tables


def test_frost_risk_beats_baseline_without_leakage(
    spark, sample_root, tmp_path, altered
):
    report = weather.learn_frost_risk(spark, sample_root, str(tmp_path / "first"))
    holdout_sql = f"""
        SELECT station_id, obs_date, is_frost FROM ({DAILY_FROST_FLAGS}) JOIN hourly_stations USING (station_id)
        WHERE obs_year % 5 = 0 AND isfinite(max_temp_c + elevation + lat + lon)
    """
    assert_matches_sql(
        report["frost_risk"].drop("frost_probability"), sample_root, holdout_sql
    )
    metrics = report["frost_risk_errors"].first()
    assert (
        metrics.example_count > 1000
        and metrics.model_error < 0.8 * metrics.constant_error
    )

    altered_root = altered(
        ["hourly_obs", "hourly_stations"],
        "temp_c",
        "if(obs_year % 5 = 0 AND temp_c <> -999, -temp_c, temp_c)",
    )
    altered_report = weather.learn_frost_risk(
        spark, altered_root, str(tmp_path / "second")
    )
    assert sorted(rows(altered_report["frost_risk"].drop("is_frost"))) == sorted(
        rows(report["frost_risk"].drop("is_frost"))
    )


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0), ([0, 1], 0.5)]
)
def test_frost_risk_handles_degenerate_training_data(spark, outcomes, chance):
    schema = "obs_date date, is_frost int, elevation double, lat double, lon double"
    model = frost_risk.fit_frost_risk(
        small_frame(
            spark,
            [(date(2001, 1, 1), label, 9.0, 50.0, 9.0) for label in outcomes],
            schema,
        )
    )
    predictions_df = model.predict(
        small_frame(spark, [(date(2000, 6, 1), 0, float("inf"), 1e9, 0.0)], schema)
    )
    assert rows(predictions_df, "frost_probability") == [(pytest.approx(chance),)]


def test_tmin_imputation_beats_baseline_without_leakage(
    spark, sample_root, tmp_path, altered
):
    report = weather.learn_missing_tmin(spark, sample_root, str(tmp_path / "first"))
    missing_or_holdout_sql = f"""
        SELECT station_id, obs_date, tmax_c, tmin_c FROM ({DAILY_TEMPERATURES})
        WHERE tmax_c IS NOT NULL AND (tmin_c IS NULL OR day(obs_date) % 10 = 0)
    """
    assert_matches_sql(
        report["estimated_tmin"]
        .dropna(subset="predicted_tmin_c")
        .drop("predicted_tmin_c"),
        sample_root,
        missing_or_holdout_sql,
    )
    metrics = report["estimated_tmin_errors"].first()
    assert (
        metrics.day_count > 1000
        and metrics.model_error_c < 0.8 * metrics.baseline_error_c
    )

    altered_root = altered(
        ["daily_obs", "daily_stations"],
        "obs_value",
        "if(element_code = 'TMIN' AND obs_day % 10 = 0, 0, obs_value)",
    )
    altered_report = weather.learn_missing_tmin(
        spark, altered_root, str(tmp_path / "second")
    )
    assert_same_rows(
        rows(altered_report["estimated_tmin"].drop("tmin_c")),
        rows(report["estimated_tmin"].drop("tmin_c")),
    )


def test_station_without_tmin_falls_back_to_latitude_band(spark):
    schema = "station_id string, obs_date date, tmax_c double, tmin_c double"
    stations_df = small_frame(
        spark,
        [("north", 50.0), ("south", -50.0), ("new", 51.0)],
        "station_id string, lat double",
    )
    train_rows = [
        (station, date(year, 7, 1), 20.0, tmin)
        for station, tmin in (("north", 8.0), ("south", 16.0))
        for year in range(1800, 2000)
    ]
    model = missing_tmin.fit_range_model(
        small_frame(spark, train_rows, schema), stations_df
    )
    test_df = small_frame(
        spark,
        [(station, date(2024, 7, 10), 30.0, None) for station in ("new", "unlisted")],
        schema,
    )
    assert dict(
        rows(model.predict(test_df), "station_id", "predicted_tmin_c")
    ) == pytest.approx({"new": 18, "unlisted": 22}, abs=0.3)


def test_language_model_is_accurate_without_leakage(
    spark, sample_root, tmp_path, altered
):
    report = texts.learn_language(spark, sample_root, str(tmp_path / "first"))
    splits_sql = """
        SELECT file_name, CASE WHEN lang_label IS NULL THEN 'unlabelled' WHEN length(full_text) % 5 = 0 THEN 'test'
            ELSE 'train' END AS split_name
        FROM text_files
    """
    assert_matches_sql(
        report["predicted_languages"].select("file_name", "split_name"),
        sample_root,
        splits_sql,
    )
    assert report["language_accuracy"].first().accuracy >= 0.92

    altered_root = altered(
        ["text_files"],
        "lang_label",
        "if(length(full_text) % 5 = 0, concat(lang_label, '?'), lang_label)",
    )
    altered_report = texts.learn_language(spark, altered_root, str(tmp_path / "second"))
    assert sorted(
        rows(altered_report["predicted_languages"].drop("lang_label"))
    ) == sorted(rows(report["predicted_languages"].drop("lang_label")))


def test_out_of_vocabulary_text_falls_back_to_majority_language(spark):
    train_rows = [
        ("1", "the cat", "English "),
        ("2", "the dog", "English "),
        ("3", "der Hund und the Katze", "german"),
    ]
    train_df = small_frame(spark, train_rows, SCHEMAS["text_files"])
    test_df = small_frame(
        spark,
        [("a", "", None), ("b", "Der Hund!", None), ("c", "жук", None)],
        SCHEMAS["text_files"],
    )
    predictions_df = fit_language_model(train_df).predict(test_df)
    assert dict(rows(predictions_df, "file_name", "predicted_lang")) == {
        "a": "English ",
        "b": "german",
        "c": "English ",
    }
    assert (
        rows(fit_language_model(train_df.limit(0)).predict(test_df), "predicted_lang")
        == [(None,)] * 3
    )


def test_stations_are_assigned_to_nearest_zone_centroid(spark, sample_root, tmp_path):
    report = weather.learn_climate_zones(spark, sample_root, str(tmp_path))
    profiles_sql = f"""
        SELECT station_id, avg(tmax_c) AS avg_tmax_c, avg(tmin_c) AS avg_tmin_c, stddev_pop(tmax_c) AS sd_tmax_c
        FROM ({DAILY_TEMPERATURES}) WHERE tmax_c + tmin_c IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
    """
    assert_matches_sql(
        report["station_zones"].drop("zone_no"), sample_root, profiles_sql
    )
    stations = report["station_zones"].toPandas()
    centroids = report["zone_centres"].orderBy("zone_no").toPandas()
    assert (
        list(centroids.zone_no) == [0, 1, 2, 3, 4]
        and centroids.avg_tmax_c.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        stations[PROFILE_COLUMNS].to_numpy()[:, None]
        - centroids[PROFILE_COLUMNS].to_numpy(),
        axis=2,
    )
    assert list(distances.argmin(axis=1)) == list(stations.zone_no)


@pytest.mark.parametrize(
    "levels", [[100], [100, 0, 100, 200], [0] * 200 + [1, 2, 3, 4, 5, 6]]
)
def test_identical_profiles_share_zone_and_no_zone_is_empty(spark, levels):
    obs = [
        observation_row(
            f"GM{i}", date(2000, 1, 1) + timedelta(day), element, level + day
        )
        for i, level in enumerate(levels)
        for day in range(30)
        for element in ("TMAX", "TMIN")
    ]
    zones = set(
        rows(
            climate_zones(small_frame(spark, obs, SCHEMAS["daily_obs"])).stations,
            "avg_tmax_c",
            "zone_no",
        )
    )
    assert len(zones) == len(set(levels))
    assert {zone for _, zone in zones} == set(range(min(5, len(zones))))
