"""List, count and search stations. Station names are compared without their whitespace padding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.plans.joins import join_selection
from skyalmanac.plans.numbering import number_rows
from skyalmanac.sources.daily import station_file_name

MARKER_SIZE_PER_YEAR = 6


def _explode_literals(values: Sequence[str]) -> Column:
    """Explode to one row per distinct string. The strings are passed as literals, so they need no escaping."""
    if isinstance(values, str):
        raise TypeError("give a list of texts, not a single one")
    return F.explode(
        F.array(*[F.lit(value) for value in dict.fromkeys(values)]).cast(
            "array<string>"
        )
    )


def stations_by_name(stations: DataFrame) -> DataFrame:
    """Return all stations with a ``list_no`` row number, ordered by trimmed name and then id."""
    return number_rows(
        stations.withColumn("station_name", F.trim("station_name")),
        ["station_name", "station_id"],
    )


def stations_in_country(stations: DataFrame, country_code: str) -> DataFrame:
    """Return the stations of one country, numbered in name order."""
    return stations_by_name(stations.filter(F.col("country_code") == country_code))


def stations_per_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank ``countries`` by descending station count, omitting those with no stations."""
    counts = stations.groupBy("country_code").agg(F.count("*").alias("station_count"))
    country_counts = (
        countries.select("country_code", "country_name")
        .distinct()
        .join(counts, "country_code")
    )
    # With one row per country, the data is small enough for an unpartitioned window.
    window = Window.orderBy(F.desc("station_count"), "country_code", "country_name")
    return country_counts.select(
        F.row_number().over(window).cast("long").alias("list_no"), "*"
    )


def find_stations_by_name(stations: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the ``station_id`` of each case-insensitive match on ``names``, with the name as it was passed in."""
    stored_name = F.trim(F.upper("station_name")).alias("_stored_name")
    pairs = stations.select("station_id", stored_name).withColumn(
        "station_name", _explode_literals(names)
    )
    return pairs.filter(F.col("_stored_name") == F.upper("station_name")).drop(
        "_stored_name"
    )


def search_stations(stations: DataFrame, fragments: Sequence[str]) -> DataFrame:
    """Return ``station_id``, trimmed ``station_name`` and ``fragment`` for each case-insensitive substring match."""
    pairs = stations.select(
        "station_id", "station_name", _explode_literals(fragments).alias("fragment")
    )
    matches = pairs.filter(F.lower("station_name").contains(F.lower("fragment")))
    return matches.withColumn("station_name", F.trim("station_name"))


def station_observations(
    obs: DataFrame, stations: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the observations of stations matching one of ``names``, with that name as ``station_name``."""
    return join_selection(obs, find_stations_by_name(stations, names), "station_id")


def station_coordinates(stations: DataFrame) -> DataFrame:
    """Return ``station_id``, ``lon`` and ``lat`` for plotting, dropping stations with null or NaN coordinates."""
    return stations.dropna(subset=["lon", "lat"]).select("station_id", "lon", "lat")


def max_latitude(stations: DataFrame) -> DataFrame:
    """Return a single row with the northernmost latitude as ``max_lat``, ignoring NaN."""
    return stations.dropna(subset="lat").agg(F.max("lat").alias("max_lat"))


def station_duration(stations: DataFrame) -> DataFrame:
    """Return the coordinates, calendar years in service and marker size of stations that have both service dates."""
    years = F.year("to_date") - F.year("from_date")
    marker_size = (F.greatest(years, F.lit(0)) + 1) * MARKER_SIZE_PER_YEAR
    return stations.filter(
        F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    ).select(
        "station_id",
        "lon",
        "lat",
        years.alias("duration_years"),
        marker_size.alias("marker_size"),
    )


def stations_without_files(stations: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``expected_file`` for stations whose file is missing from ``file_names``."""
    expected = stations.select(
        "station_id", station_file_name(F.col("station_id")).alias("expected_file")
    )
    return expected.join(
        file_names, F.col("expected_file") == F.col("file_name"), "left_anti"
    )
