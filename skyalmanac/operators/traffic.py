"""Air traffic statistics from receiver messages. Timestamps are message send times, without a time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.dates import (
    timestamp_at_hour,
    timestamp_at_second,
    parse_hour,
    parse_second_of_day,
    parse_slashed_date,
)
from skyalmanac.functions.geo import is_valid_coordinate
from skyalmanac.plans.columns import compute_once
from skyalmanac.plans.sessions import session_slots

# Message types that carry a position: surface and airborne.
POSITION_TYPES = ("2", "3")


def position_messages(messages: DataFrame) -> DataFrame:
    """Keep position messages with a non-empty aircraft identifier."""
    return messages.filter(
        F.col("msg_type").isin(*POSITION_TYPES) & (F.col("aircraft") != "")
    )


def _sent_date() -> Column:
    return parse_slashed_date(F.col("date_text"))


def sent_at() -> Column:
    """Parse a message's or track point's send time to the second; null if the date or time is incomplete or invalid."""
    return timestamp_at_second(_sent_date(), parse_second_of_day(F.col("time_text")))


def _timestamped_positions(
    messages: DataFrame, time_col: str, time_expr: Column
) -> DataFrame:
    """Add ``time_expr`` to position messages as ``time_col``, dropping rows where it is null."""
    return compute_once(position_messages(messages), **{time_col: time_expr}).filter(
        F.col(time_col).isNotNull()
    )


def hourly_sightings(messages: DataFrame) -> DataFrame:
    """Return ``hour_start`` and ``aircraft`` for each position message with a valid date and hour."""
    hour_start = timestamp_at_hour(_sent_date(), parse_hour(F.col("time_text")))
    return _timestamped_positions(messages, "hour_start", hour_start).select(
        "hour_start", "aircraft"
    )


def _count_aircraft(sightings_df: DataFrame, period_col: str) -> DataFrame:
    return (
        sightings_df.groupBy(period_col)
        .agg(F.count_distinct("aircraft").alias("aircraft_count"))
        .orderBy(period_col)
    )


def aircraft_per_hour(messages: DataFrame) -> DataFrame:
    """Return the exact count of distinct aircraft that reported a position in each hour, ordered by hour."""
    return _count_aircraft(hourly_sightings(messages), "hour_start")


def aircraft_per_day(messages: DataFrame) -> DataFrame:
    """Count distinct aircraft that reported a position on each date. The time of day is ignored and may be invalid."""
    return _count_aircraft(
        _timestamped_positions(messages, "sent_date", _sent_date()), "sent_date"
    )


def aircraft_visits(messages: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Sessionize each aircraft's position messages into visits, splitting at gaps longer than ``max_gap_s``."""
    positions_df = _timestamped_positions(messages, "sent_at", sent_at())
    slots_df = session_slots(
        positions_df,
        ["aircraft"],
        "sent_at",
        max_gap_s,
        F.count("*").alias("message_count"),
    )
    return (
        slots_df.groupBy("aircraft", "session_no")
        .agg(
            F.min("first_time").alias("visit_start"),
            F.max("last_time").alias("visit_end"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("session_no")
    )


def _filter_valid_positions(messages: DataFrame) -> DataFrame:
    """Keep messages whose coordinates are in range."""
    parsed_df = compute_once(messages, _lat=F.col("lat"), _lon=F.col("lon")).drop(
        "lat", "lon"
    )
    return parsed_df.withColumnsRenamed({"_lat": "lat", "_lon": "lon"}).filter(
        is_valid_coordinate(F.col("lat"), F.col("lon"))
    )


def airspace_density(messages: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count distinct aircraft and position messages per date and grid cell, keyed by the cell's south-west corner."""
    if cells_per_degree < 1 or 100 % cells_per_degree:
        raise ValueError(
            "cell corners have two decimals, so cells_per_degree must divide 100"
        )

    def index_to_degrees(index_col: str) -> Column:
        return (F.col(index_col) / cells_per_degree).cast("decimal(5,2)")

    cell_indices = [
        F.floor(F.col(axis) * cells_per_degree).alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        _filter_valid_positions(
            _timestamped_positions(messages, "sent_date", _sent_date())
        )
        .groupBy("sent_date", *cell_indices)
        .agg(
            F.count_distinct("aircraft").alias("aircraft_count"),
            F.count("*").alias("message_count"),
        )
        .withColumns(
            {name: index_to_degrees(name) for name in ("cell_lat", "cell_lon")}
        )
    )


def latest_positions(messages: DataFrame, log_order: Column) -> DataFrame:
    """Return each aircraft's latest position and its count of valid position messages.

    Ties within the same second are broken by the highest ``log_order``.
    """
    valid_df = _filter_valid_positions(
        _timestamped_positions(messages, "sent_at", sent_at())
    )
    return combine_positions(
        valid_df.withColumns({"logged": log_order, "message_count": F.lit(1)})
    )


def combine_positions(positions_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge :func:`latest_positions` results into one row per aircraft, using ``aggregates`` for any extra columns."""
    latest = F.max(F.struct("sent_at", "logged", "lat", "lon")).alias("_latest")
    merged_df = positions_df.groupBy("aircraft").agg(
        latest, F.sum("message_count").alias("message_count"), *aggregates
    )
    return merged_df.select("*", "_latest.*").drop("_latest")


def hourly_sketches(messages: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the aircraft seen in each hour.

    A sketch has ``2 ** precision`` one-byte registers; the default takes 16 KB and has a standard error of 0.8%.
    """
    sketch = F.hll_sketch_agg("aircraft", precision).alias("sketch")
    return hourly_sightings(messages).groupBy("hour_start").agg(sketch)


def estimate_aircraft(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per ``grain`` (hour, day, all) by rolling up hourly sketches.

    An hour may have several sketches, for example when each receiver's logs were aggregated separately.
    """
    first_hour = F.min("_hour")
    is_hour = F.grouping("hour_start") == 0
    grain = (
        F.when(is_hour, "hour").when(F.grouping("_date") == 0, "day").otherwise("all")
    )
    period_start = F.when(is_hour, first_hour).otherwise(
        first_hour.cast("date").cast("timestamp_ntz")
    )
    return (
        sketches_df.withColumns(
            {"_date": F.col("hour_start").cast("date"), "_hour": F.col("hour_start")}
        )
        .rollup("_date", "hour_start")
        .agg(
            grain.alias("grain"),
            period_start.alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
        .drop("_date", "hour_start")
    )
