"""Jobs that process receiver logs and track files."""

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.operators import tracks, traffic
from skyalmanac.sources.aircraft import ingest_messages, ingest_track_points
from skyalmanac.sources.tables import write_tables
from skyalmanac.sources.text import read_file_names

GRANULARITIES = {"hour": traffic.aircraft_per_hour, "day": traffic.aircraft_per_day}


def count_aircraft(
    spark: SparkSession, source: str, granularity: str = "hour"
) -> DataFrame:
    """Count distinct aircraft per ``hour`` or ``day`` in receiver logs, ordered by time."""
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"granularity must be one of {sorted(GRANULARITIES)}, not {granularity!r}"
        )
    return GRANULARITIES[granularity](ingest_messages(spark, source))


def estimate_aircraft(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write hourly sketches to ``aircraft_sketches`` and estimate hourly, daily and total distinct counts from them."""
    tables = write_tables(
        {"aircraft_sketches": traffic.hourly_sketches(ingest_messages(spark, source))},
        target,
    )
    return traffic.estimate_aircraft(tables["aircraft_sketches"])


def assemble_tracks(
    spark: SparkSession, source: str, target: str
) -> dict[str, DataFrame]:
    """Write the ``flight_tracks`` table of numbered track points and the ``files_without_points`` table."""
    report = write_tables(
        {"flight_tracks": tracks.flight_tracks(ingest_track_points(spark, source))},
        target,
    )
    unmatched_files = tracks.files_without_points(
        read_file_names(spark, source, "track_lines"), report["flight_tracks"]
    )
    return report | write_tables({"files_without_points": unmatched_files}, target)
