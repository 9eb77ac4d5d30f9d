"""Flight queries over receiver logs and track files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs import flights
from skyalmanac.operators import corridors, sets, simplify, states, tracks, traffic
from skyalmanac.plans.joins import join_lookup
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.plans.numbering import number_rows
from skyalmanac.sources import aircraft
from skyalmanac.streaming import flights as live
from skyalmanac.streaming.feeds import Feed, await_termination


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parse the type, aircraft, date and time of each receiver message."""
    return aircraft.ingest_messages(spark, root).drop("lat", "lon")


def ingest_track_points(spark: SparkSession, root: str) -> DataFrame:
    """Parse the aircraft and position from each track file line that contains them."""
    return aircraft.ingest_track_points(spark, root).drop("date_text", "time_text")


def import_position_messages(spark: SparkSession, root: str) -> DataFrame:
    """Return the position messages that have an aircraft ID."""
    return traffic.position_messages(ingest_messages(spark, root))


def aircraft_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct aircraft per hour."""
    return flights.count_aircraft(spark, root, "hour")


def aircraft_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Count distinct aircraft per day."""
    return flights.count_aircraft(spark, root, "day")


def approx_aircraft_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct aircraft counts per hour, per day and overall from stored hourly sketches."""
    return flights.estimate_aircraft(
        spark, root, new_work_dir(spark, "aircraft-sketches")
    )


def aircraft_visits(spark: SparkSession, root: str) -> DataFrame:
    """Sessionize each aircraft's position messages into visits, splitting on gaps of more than 30 minutes."""
    return traffic.aircraft_visits(aircraft.ingest_messages(spark, root))


def airspace_density(spark: SparkSession, root: str) -> DataFrame:
    """Count messages and distinct aircraft per date and quarter-degree grid cell."""
    return traffic.airspace_density(aircraft.ingest_messages(spark, root))


def aircraft_states(spark: SparkSession, root: str) -> DataFrame:
    """Enrich each position with the aircraft's latest call sign, altitude, speed and heading."""
    return states.aircraft_states(aircraft.ingest_detailed_messages(spark, root))


def aircraft_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Find encounters where two airborne aircraft passed within ten nautical miles of each other."""
    return states.aircraft_encounters(aircraft.ingest_detailed_messages(spark, root))


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Return track points with sequence numbers per file and aircraft."""
    return flights.assemble_tracks(spark, root, new_work_dir(spark, "flight-tracks"))[
        "flight_tracks"
    ]


def track_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Compute the point count, distance flown and bounding box of each track."""
    return tracks.track_lengths(aircraft.ingest_track_points(spark, root))


def simplify_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Simplify each track with a tolerance of 0.01 degrees and return the retained points."""
    return simplify.simplify_tracks(aircraft.ingest_track_points(spark, root))


def flight_corridors(spark: SparkSession, root: str) -> DataFrame:
    """Return each flight with the main corridor it follows, if any, and that corridor's geometry."""
    result = corridors.flight_corridors(aircraft.ingest_track_points(spark, root))
    flights_df = result.flights.withColumn(
        "follows_corridor", F.col("corridor_no").isNotNull()
    )
    max_abs_offset = F.greatest(F.array_max("offsets_km"), -F.array_min("offsets_km"))
    corridors_df = result.corridors.withColumnRenamed(
        "flight_count", "corridor_flights"
    )
    corridors_df = corridors_df.withColumn("widest_offset_km", max_abs_offset).drop(
        "offsets_km"
    )
    joined_df = join_lookup(
        flights_df, corridors_df, "corridor_no", F.struct(corridors.FLIGHT_KEY), "left"
    )
    return joined_df.select(*flights_df.columns, *corridors_df.columns[1:])


def _sightings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the aircraft IDs from position messages and from track points, keeping duplicates."""
    return import_position_messages(spark, root).select(
        "aircraft"
    ), ingest_track_points(spark, root).select("aircraft")


def set_intersection(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct aircraft found in both messages and tracks, numbered in sorted order."""
    return number_rows(sets.set_intersection(*_sightings(spark, root)), ["aircraft"])


def set_union(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct aircraft found in messages or tracks, numbered in sorted order."""
    return number_rows(sets.set_union(*_sightings(spark, root)), ["aircraft"])


def set_difference(spark: SparkSession, root: str) -> DataFrame:
    """Return all sightings of aircraft that appear in only one of the two sources."""
    return sets.both_differences(*_sightings(spark, root), names=("messages", "tracks"))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Union all sightings from both sources, with file name, line number and any coordinates."""
    messages_df = traffic.position_messages(aircraft.ingest_messages(spark, root))
    points_df = ingest_track_points(spark, root)
    return sets.union_all(points_df, messages_df.select(points_df.columns))


def stream_aircraft_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stream all messages and return the final aircraft counts per hour."""
    output_dir = new_work_dir(spark, "live-aircraft")
    await_termination(live.stream_aircraft_per_hour(spark, Feed(root), output_dir))
    return (
        live.hourly_counts_table(spark, output_dir)
        .read()
        .select("hour_start", "aircraft_count")
    )


def stream_latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Stream all messages and return the latest position of each aircraft."""
    output_dir = new_work_dir(spark, "live-positions")
    await_termination(live.stream_latest_position(spark, Feed(root), output_dir))
    positions_df = live.latest_positions_table(spark, output_dir).read()
    return positions_df.select("aircraft", "sent_at", "lat", "lon", "message_count")
