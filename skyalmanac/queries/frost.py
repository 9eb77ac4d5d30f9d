"""Frost queries over the hourly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.functions.dates import in_year
from skyalmanac.jobs import weather
from skyalmanac.operators import audits, frost, interpolation
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.tables import read_table

# Default year and station name substrings for the frost report.
YEAR = 2024
FRAGMENTS = ("kempten",)


def _read_hourly_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_obs")


def _read_hourly_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_stations")


def frost_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the full frost report and return the series for stations whose names match ``FRAGMENTS``."""
    return weather.frost_report(
        spark, root, new_work_dir(spark, "frost-report"), YEAR, FRAGMENTS
    )["frost_series"]


def daily_frost_flags(spark: SparkSession, root: str) -> DataFrame:
    """Compute the maximum temperature and frost day flag per station and date."""
    return frost.flag_frost_days(
        frost.daily_max_temperature(_read_hourly_obs(spark, root))
    )


def yearly_frost_days(spark: SparkSession, root: str) -> DataFrame:
    """Count frost days per station and year, registering each intermediate result as a SQL view."""
    return frost.register_frost_views(_read_hourly_obs(spark, root))


def frost_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count stations by their number of frost days in ``YEAR``."""
    readings_df = _read_hourly_obs(spark, root).filter(in_year(F.col("obs_date"), YEAR))
    return frost.frost_histogram(frost.yearly_frost_days(readings_df), YEAR)


def frost_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Compute each station's yearly frost days with trailing 5-year and 20-year moving averages."""
    return frost.frost_moving_averages(
        frost.yearly_frost_days(_read_hourly_obs(spark, root))
    )


def frost_with_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Join yearly frost day counts with station elevation."""
    return frost.frost_with_elevation(
        frost.yearly_frost_days(_read_hourly_obs(spark, root)),
        _read_hourly_stations(spark, root),
    )


def elevation_frost_corr(spark: SparkSession, root: str) -> DataFrame:
    """Compute the correlation between elevation and frost days for each year."""
    return frost.elevation_frost_corr(
        frost.yearly_frost_days(_read_hourly_obs(spark, root)),
        _read_hourly_stations(spark, root),
    )


def frost_spells(spark: SparkSession, root: str) -> DataFrame:
    """Find runs of consecutive frost days per station."""
    return frost.frost_spells(_read_hourly_obs(spark, root))


def hourly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find gaps of more than 24 hours in the temperature readings, which cause frost days to be undercounted."""
    return frost.hourly_gaps(_read_hourly_obs(spark, root))


def station_year_grid(spark: SparkSession, root: str) -> DataFrame:
    """Count readings for every hourly station and every year in the data, including zero counts."""
    return audits.station_year_grid(
        _read_hourly_stations(spark, root), _read_hourly_obs(spark, root)
    )


def learn_frost_risk(spark: SparkSession, root: str) -> DataFrame:
    """Return the predicted frost probability and observed outcome for each day of the held-out years."""
    return weather.learn_frost_risk(spark, root, new_work_dir(spark, "frost-risk"))[
        "frost_risk"
    ]


def regular_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Return each station's hourly temperature series, with gaps of up to twelve hours interpolated and flagged."""
    return interpolation.regular_hourly_series(_read_hourly_obs(spark, root))
