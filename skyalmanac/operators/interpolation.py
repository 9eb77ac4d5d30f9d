"""Interpolate irregular temperature observations onto regular temporal and spatial grids."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import timestamp_at_hour
from skyalmanac.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_coordinate,
)
from skyalmanac.functions.measures import null_if_missing
from skyalmanac.operators.climate import PER_STATION, monthly_tmax


def regular_hourly_series(readings: DataFrame, max_gap_hours: int = 12) -> DataFrame:
    """Resample station temperatures hourly, interpolating linearly between readings up to ``max_gap_hours`` apart.

    Readings are deduplicated per station and hour, preferring the highest quality and then the highest temperature,
    so the size of each window partition is bounded by the time range.
    """
    hour = (F.unix_date("obs_date").cast("long") * 24 + F.col("obs_hour")).alias("hour")
    valid = readings.filter(F.abs(null_if_missing(F.col("temp_c"))) < math.inf)
    hourly = valid.groupBy("station_id", hour).agg(
        F.max(F.struct("quality", "temp_c"))["temp_c"].alias("temp_c")
    )
    window = Window.partitionBy("station_id").orderBy("hour")
    diffs = hourly.withColumns(
        {
            f"{name}_step": F.lead(name).over(window) - F.col(name)
            for name in ("hour", "temp_c")
        }
    )
    hours_to_fill = F.when(
        F.col("hour_step") <= max_gap_hours, F.col("hour_step") - 1
    ).otherwise(0)
    hour_offset = F.col("later")
    return diffs.withColumn(
        "later", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "station_id",
        timestamp_at_hour(
            F.date_from_unix_date(F.lit(0)), F.col("hour") + hour_offset
        ).alias("obs_time"),
        (
            F.col("temp_c")
            + F.zeroifnull(F.col("temp_c_step") * hour_offset / F.col("hour_step"))
        ).alias("temp_c"),
        (hour_offset > 0).alias("is_filled"),
    )


def _cells_within_radius(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return a ``weight`` for each station and each one-degree cell whose centre is within ``radius_km`` of it."""
    lat = F.col("lat")
    lon = F.col("lon")
    angle = radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(angle)
    dlon = F.when(
        F.abs(lat) + dlat < 90,
        F.degrees(F.asin(math.sin(angle) / F.cos(F.radians(lat)))),
    ).otherwise(180)
    grid_rows = F.sequence(
        F.greatest(F.floor(lat - dlat), F.lit(-90)),
        F.least(F.floor(lat + dlat), F.lit(89)),
    )
    grid_columns = F.sequence(
        F.floor(lon - dlon), F.least(F.floor(lon + dlon), F.floor(lon - dlon) + 359)
    )
    located = stations.filter(is_valid_coordinate(lat, lon))
    cells = located.withColumn("row", F.explode(grid_rows)).withColumn(
        "column", F.explode(grid_columns)
    )
    distance = great_circle_km(lat, lon, F.col("row") + 0.5, F.col("column") + 0.5)
    return cells.filter(distance <= radius_km).select(
        "station_id",
        F.col("row").cast("int").alias("cell_lat"),
        (F.pmod(F.col("column") + 180, F.lit(360)) - 180).cast("int").alias("cell_lon"),
        (F.greatest(distance, F.lit(1)) ** -2).alias("weight"),
    )


def temperature_grid(
    obs: DataFrame, stations: DataFrame, radius_km: float = 100, min_days: int = 20
) -> DataFrame:
    """Interpolate monthly mean maximum temperature onto one-degree cells, keyed by their south-west corner.

    Stations within ``radius_km`` of a cell's centre are weighted by inverse squared distance, clamped to at least 1 km.
    """
    monthly = monthly_tmax(obs, PER_STATION).filter(F.col("days") >= min_days)
    weighted_mean = F.sum(F.col("mean_c") * F.col("weight")) / F.sum("weight")
    return (
        monthly.join(_cells_within_radius(stations, radius_km), "station_id")
        .groupBy("obs_year", "obs_month", "cell_lat", "cell_lon")
        .agg(F.count("*").alias("station_count"), weighted_mean.alias("tmax_c"))
    )
