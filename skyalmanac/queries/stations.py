"""Station queries for the daily and hourly weather networks."""

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.jobs.weather import load_countries
from skyalmanac.operators import proximity, stations
from skyalmanac.queries.climate import COUNTRY_CODE, PLACES
from skyalmanac.queries.frost import FRAGMENTS
from skyalmanac.sources.tables import read_table


def _read_daily_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_stations")


def _read_hourly_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_stations")


def stations_by_name(spark: SparkSession, root: str) -> DataFrame:
    """List all daily stations, ordered by name."""
    return stations.stations_by_name(_read_daily_stations(spark, root))


def stations_in_country(spark: SparkSession, root: str) -> DataFrame:
    """List the daily stations for ``COUNTRY_CODE``, ordered by name."""
    return stations.stations_in_country(_read_daily_stations(spark, root), COUNTRY_CODE)


def stations_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Count the daily stations per country, in descending order of count."""
    return stations.stations_per_country(
        _read_daily_stations(spark, root), load_countries(spark, root)
    )


def stations_named(spark: SparkSession, root: str) -> DataFrame:
    """Find the daily stations whose name matches an entry in ``PLACES``."""
    return stations.find_stations_by_name(_read_daily_stations(spark, root), PLACES)


def search_stations(spark: SparkSession, root: str) -> DataFrame:
    """Find the hourly stations whose name contains a substring from ``FRAGMENTS``."""
    return stations.search_stations(_read_hourly_stations(spark, root), FRAGMENTS).drop(
        "fragment"
    )


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Return the coordinates of the hourly stations for plotting on a map."""
    return stations.station_coordinates(_read_hourly_stations(spark, root))


def station_duration(spark: SparkSession, root: str) -> DataFrame:
    """Return the coordinates, years in service and marker size of the hourly stations."""
    return stations.station_duration(_read_hourly_stations(spark, root))


def max_latitude(spark: SparkSession, root: str) -> DataFrame:
    """Return the latitude of the northernmost hourly station."""
    return stations.max_latitude(_read_hourly_stations(spark, root))


def station_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the daily stations into connected components, linking stations at most 10 km apart."""
    return proximity.station_clusters(_read_daily_stations(spark, root))


def nearest_daily_station(spark: SparkSession, root: str) -> DataFrame:
    """Find the nearest daily station within 25 km of each hourly station."""
    return proximity.pair_networks(
        _read_hourly_stations(spark, root), _read_daily_stations(spark, root)
    )


def compare_networks(spark: SparkSession, root: str) -> DataFrame:
    """Compare each hourly station's daily maximum temperatures with those of its nearest daily station."""
    station_pairs = nearest_daily_station(spark, root)
    hourly_obs = read_table(spark, root, "hourly_obs")
    daily_obs = read_table(spark, root, "daily_obs")
    return proximity.compare_networks(station_pairs, hourly_obs, daily_obs)
