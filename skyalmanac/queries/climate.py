"""Climate queries over the daily observations."""

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.jobs import weather
from skyalmanac.operators import (
    audits,
    climate,
    extremes,
    homogenize,
    interpolation,
    stations,
)
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.tables import read_table

# Default station names, year and country for the climate report.
PLACES = ("KEMPTEN", "HOHENPEISSENBERG", "ZUGSPITZE")
YEAR = 2024
COUNTRY_CODE = "GM"


def _read_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_obs")


def climate_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the full climate report and return its yearly series for the stations in ``PLACES``."""
    output_dir = new_work_dir(spark, "climate-report")
    return weather.climate_report(spark, root, output_dir, PLACES, YEAR, COUNTRY_CODE)[
        "yearly_climate"
    ]


def station_observations(spark: SparkSession, root: str) -> DataFrame:
    """Return all observations for the stations in ``PLACES``."""
    obs_df = stations.station_observations(
        _read_obs(spark, root), read_table(spark, root, "daily_stations"), PLACES
    )
    return obs_df.select(
        "station_name", "station_id", "obs_date", "element_code", "obs_value"
    )


def named_station_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Return daily maximum and minimum temperatures in ``YEAR`` for the stations in ``PLACES``."""
    return climate.daily_temperature(
        station_observations(spark, root), YEAR, by=["station_name"]
    )


def daily_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Pivot maximum and minimum temperature into one row per station and date."""
    return climate.daily_temperature(_read_obs(spark, root))


def yearly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Compute total precipitation per station and year."""
    return climate.yearly_precipitation(_read_obs(spark, root))


def day_of_year_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Compute raw and smoothed mean maximum temperature per station and day of year."""
    return climate.smoothed_day_of_year_tmax(_read_obs(spark, root))


def yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Compute mean maximum and minimum temperature per station and year."""
    return climate.yearly_temperature(_read_obs(spark, root))


def tmax_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compute each station's yearly mean maximum temperature and its 20-year moving average."""
    return climate.tmax_trend(_read_obs(spark, root))


def yearly_temperature_corr(spark: SparkSession, root: str) -> DataFrame:
    """Compute the correlation between daily minimum and maximum temperature per station and year."""
    return climate.yearly_temperature_corr(_read_obs(spark, root))


def station_warming_rate(spark: SparkSession, root: str) -> DataFrame:
    """Compute the long-term warming rate of each station with at least ten years of data."""
    return climate.station_warming_rate(_read_obs(spark, root))


def country_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Compute the maximum temperature anomaly per country and year."""
    return climate.country_temperature_anomaly(_read_obs(spark, root))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Compute approximate quantiles of maximum temperature per country and calendar month."""
    return climate.temperature_quantiles(_read_obs(spark, root))


def daily_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count duplicate, conflicting and physically impossible observations per station."""
    return audits.daily_quality_audit(
        _read_obs(spark, root), read_table(spark, root, "daily_stations")
    )


def homogenize_tmax_series(spark: SparkSession, root: str) -> DataFrame:
    """Adjust monthly maximum temperatures for level shifts from station relocations and instrument changes."""
    return homogenize.homogenize_tmax(
        _read_obs(spark, root), read_table(spark, root, "daily_stations")
    )


def homogenized_warming_rate(spark: SparkSession, root: str) -> DataFrame:
    """Compute the warming rate of each station with at least ten years of data, after removing level shifts."""
    return homogenize.homogenized_warming_rate(homogenize_tmax_series(spark, root))


def climate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Cluster stations into five climate zones and return each station's temperature profile and zone."""
    return weather.learn_climate_zones(
        spark, root, new_work_dir(spark, "climate-zones")
    )["station_zones"]


def learn_missing_tmin(spark: SparkSession, root: str) -> DataFrame:
    """Predict minimum temperature for days where it is missing and for held-out days."""
    return weather.learn_missing_tmin(spark, root, new_work_dir(spark, "missing-tmin"))[
        "estimated_tmin"
    ]


def screen_daily_obs(spark: SparkSession, root: str) -> DataFrame:
    """Split the observations into clean and quarantine tables, and return every value with its quality flag."""
    clean_df, flagged_df = weather.screen_daily_obs(
        spark, root, new_work_dir(spark, "screening")
    ).values()
    return (
        flagged_df.unionByName(clean_df, allowMissingColumns=True)
        .select(flagged_df.columns)
        .fillna({"quality_flag": "ok"})
    )


def climate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Compute hot days, warm spell days, maximum precipitation and longest dry spell per station and year."""
    return extremes.climate_extremes(_read_obs(spark, root))


def temperature_grid(spark: SparkSession, root: str) -> DataFrame:
    """Interpolate monthly mean maximum temperature onto a one-degree global grid."""
    return interpolation.temperature_grid(
        _read_obs(spark, root), read_table(spark, root, "daily_stations")
    )
