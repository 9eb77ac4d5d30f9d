"""Flight tracks. A track is the sequence of points for one aircraft in one file, ordered by line number.

An address shared by many transmitters can make a track as long as its file. To handle this skew, no step processes a
whole track: tracks are split into blocks of lines, and only the per-block aggregates are combined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.geo import great_circle_km, is_valid_coordinate
from skyalmanac.plans.numbering import number_by_position

TRACK_KEY = ("file_name", "aircraft")
BLOCK_LINES = 250_000


def filter_valid_points(points_df: DataFrame) -> DataFrame:
    """Keep points whose coordinates are in range."""
    return points_df.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))


def flight_tracks(points_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Assign each point a 1-based ``point_no`` within its track."""
    numbered_df = number_by_position(
        points_df, TRACK_KEY, "line_no", "point_no", block_lines
    )
    return numbered_df.select(*TRACK_KEY, "point_no", "lon", "lat")


def files_without_points(files_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return the files that contain no track points."""
    return files_df.join(
        points_df.select("file_name").distinct(), "file_name", "left_anti"
    )


def track_lengths(points_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compute each track's point count, great-circle length and bounding box, ignoring invalid coordinates."""
    valid_df = filter_valid_points(points_df).withColumn(
        "_block", F.floor(F.col("line_no") / block_lines)
    )
    block_window = Window.partitionBy(*TRACK_KEY, "_block").orderBy("line_no")
    segments_df = valid_df.withColumns(
        {f"_from_{name}": F.lag(name).over(block_window) for name in ("lat", "lon")}
    )
    blocks_df = segments_df.groupBy(*TRACK_KEY, "_block").agg(
        F.count("*").alias("point_count"),
        F.sum(
            great_circle_km(*map(F.col, ("_from_lat", "_from_lon", "lat", "lon")))
        ).alias("_inside_km"),
        *[F.min_by(name, "line_no").alias(f"_first_{name}") for name in ("lat", "lon")],
        *[F.max_by(name, "line_no").alias(f"_last_{name}") for name in ("lat", "lon")],
        *[F.min(name).alias(f"min_{name}") for name in ("lat", "lon")],
        *[F.max(name).alias(f"max_{name}") for name in ("lat", "lon")],
    )

    track_window = Window.partitionBy(*TRACK_KEY).orderBy("_block")
    boundaries_df = blocks_df.withColumns(
        {
            f"_from_{name}": F.lag(f"_last_{name}").over(track_window)
            for name in ("lat", "lon")
        }
    )
    inter_block_km = great_circle_km(
        *map(F.col, ("_from_lat", "_from_lon", "_first_lat", "_first_lon"))
    )
    return boundaries_df.groupBy(*TRACK_KEY).agg(
        F.sum("point_count").alias("point_count"),
        F.sum(F.zeroifnull("_inside_km") + F.zeroifnull(inter_block_km)).alias(
            "length_km"
        ),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )
