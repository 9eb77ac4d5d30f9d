"""Reporting and model training jobs for the weather tables stored under a ``root`` folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.models import frost_risk, missing_tmin
from skyalmanac.models.climate_zones import climate_zones
from skyalmanac.operators import climate, extremes, frost, stations
from skyalmanac.operators.merges import with_station_codes
from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.lineage import stored
from skyalmanac.sources import storage
from skyalmanac.sources.daily import Countries
from skyalmanac.sources.schemas import column_names
from skyalmanac.sources.tables import load_tables, read_table, table_path, write_tables

# Sort keys for the reports' series tables, which are small and are both written and returned in this order.
SERIES_ORDER = {
    "daily_temperatures": ["station_name", "obs_date"],
    "seasonal_tmax": ["station_name", "day_of_year"],
    "yearly_climate": ["station_name", "obs_year"],
    "frost_histogram": ["frost_days"],
    "elevation_frost_corr": ["obs_year"],
    "frost_series": ["station_id", "obs_year"],
}


def _sort_report_tables(report: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: df.orderBy(SERIES_ORDER[name]) if name in SERIES_ORDER else df
        for name, df in report.items()
    }


def load_countries(spark: SparkSession, root: str) -> DataFrame:
    """Load the ``countries`` table, falling back to the raw country list, and register it as a temp view."""
    is_imported = storage.exists(spark, table_path(root, "countries"))
    countries = (
        read_table(spark, root, "countries")
        if is_imported
        else Countries().ingest(spark, root)
    )
    countries.createOrReplaceTempView("countries")
    return countries


def climate_report(
    spark: SparkSession,
    root: str,
    target: str,
    station_names: Sequence[str],
    year: int,
    country_code: str,
) -> dict[str, DataFrame]:
    """Write the station lists and the daily, seasonal and yearly series for the given station names.

    Stations with the same name are aggregated together. ``names_without_data`` lists the names that have no series.
    """
    obs, stations_df = load_tables(
        spark, root, ["daily_obs", "daily_stations"]
    ).values()
    station_obs = stored(stations.station_observations(obs, stations_df, station_names))
    group_keys = ["station_name"]
    report = {
        "stations_by_name": stations.stations_by_name(stations_df),
        "stations_per_country": stations.stations_per_country(
            stations_df, load_countries(spark, root)
        ),
        "stations_in_country": stations.stations_in_country(stations_df, country_code),
        "daily_temperatures": climate.daily_temperature(station_obs, year, group_keys),
        "seasonal_tmax": climate.smoothed_day_of_year_tmax(station_obs, group_keys),
        "yearly_climate": climate.yearly_climate(station_obs, group_keys),
    }
    report = _sort_report_tables(write_tables(_sort_report_tables(report), target))
    requested_names = small_frame(
        spark, zip(dict.fromkeys(station_names)), "station_name string"
    )
    unmatched_names = requested_names.join(
        report["yearly_climate"], group_keys, "left_anti"
    )
    return report | write_tables({"names_without_data": unmatched_names}, target)


def frost_report(
    spark: SparkSession,
    root: str,
    target: str,
    year: int,
    name_fragments: Sequence[str],
) -> dict[str, DataFrame]:
    """Write station maps, one year's frost histogram, the elevation correlation and series for matching stations.

    The readings are scanned once to build ``yearly_frost``; all other frost outputs are derived from that table.
    """
    readings, stations_df = load_tables(
        spark, root, ["hourly_obs", "hourly_stations"]
    ).values()
    report = {
        "yearly_frost": frost.register_frost_views(readings),
        "found_stations": stations.search_stations(stations_df, name_fragments),
        "station_coordinates": stations.station_coordinates(stations_df),
        "station_duration": stations.station_duration(stations_df),
    }
    report = write_tables(report, target)
    yearly_frost = report["yearly_frost"]
    matched_stations = report["found_stations"]
    requested_fragments = small_frame(
        spark, zip(dict.fromkeys(name_fragments)), "fragment string"
    )
    derived_tables = {
        "frost_histogram": frost.frost_histogram(yearly_frost, year),
        "elevation_frost_corr": frost.elevation_frost_corr(yearly_frost, stations_df),
        "frost_series": frost.frost_for_stations(yearly_frost, matched_stations),
        "fragments_without_stations": requested_fragments.join(
            matched_stations, "fragment", "left_anti"
        ),
        "stations_without_readings": matched_stations.join(
            yearly_frost, "station_id", "left_anti"
        ),
    }
    return report | _sort_report_tables(
        write_tables(_sort_report_tables(derived_tables), target)
    )


def screen_daily_obs(
    spark: SparkSession, root: str, target: str
) -> dict[str, DataFrame]:
    """Split observations by quality flag into ``clean_daily_obs`` (``daily_obs`` schema) and ``flagged_daily_obs``."""
    screened = stored(extremes.screen_daily_obs(read_table(spark, root, "daily_obs")))
    is_ok = F.col("quality_flag") == "ok"
    obs_date = F.col("obs_date")
    date_parts = {
        "obs_year": F.year(obs_date),
        "obs_month": F.month(obs_date),
        "obs_day": F.dayofmonth(obs_date),
    }
    clean_obs = (
        with_station_codes(screened.filter(is_ok))
        .withColumns(date_parts)
        .select(column_names("daily_obs"))
    )
    return write_tables(
        {"clean_daily_obs": clean_obs, "flagged_daily_obs": screened.filter(~is_ok)},
        target,
    )


def learn_climate_zones(
    spark: SparkSession, root: str, target: str, num_zones: int = 5
) -> dict[str, DataFrame]:
    """Cluster stations into climate zones and write ``station_zones`` and ``zone_centres``."""
    clusters = climate_zones(read_table(spark, root, "daily_obs"), num_zones)
    return write_tables(
        {"station_zones": clusters.stations, "zone_centres": clusters.centres}, target
    )


def learn_frost_risk(
    spark: SparkSession, root: str, target: str
) -> dict[str, DataFrame]:
    """Fit the frost risk model and write ``frost_risk`` and ``frost_risk_errors`` for the held-out years."""
    readings = read_table(spark, root, "hourly_obs")
    stations_df = read_table(spark, root, "hourly_stations")
    examples = stored(frost_risk.build_frost_examples(readings, stations_df))
    model = frost_risk.fit_frost_risk(examples.filter(~frost_risk.is_held_out()))
    predictions = model.predict(examples.filter(frost_risk.is_held_out())).drop(
        *frost_risk.SITE_RANGES
    )
    report = write_tables({"frost_risk": predictions}, target)
    return report | write_tables(
        {"frost_risk_errors": model.errors(report["frost_risk"])}, target
    )


def learn_missing_tmin(
    spark: SparkSession, root: str, target: str
) -> dict[str, DataFrame]:
    """Fit the daily range model and write ``estimated_tmin`` and its errors for days outside the training set."""
    temperatures = climate.daily_temperature(read_table(spark, root, "daily_obs"))
    days = stored(temperatures.dropna(subset="tmax_c").drop("day_of_year"))
    training_days = days.filter(missing_tmin.is_training_day())
    model = missing_tmin.fit_range_model(
        training_days, read_table(spark, root, "daily_stations")
    )
    report = write_tables(
        {"estimated_tmin": model.predict(days.filter(~missing_tmin.is_training_day()))},
        target,
    )
    return report | write_tables(
        {"estimated_tmin_errors": model.errors(report["estimated_tmin"])}, target
    )
