"""Derive aircraft states and close encounters from messages and their detail fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import to_epoch_seconds
from skyalmanac.functions.geo import (
    AXES,
    great_circle_km,
    grid_cell,
    is_valid_coordinate,
    to_cartesian,
)
from skyalmanac.operators.traffic import POSITION_TYPES, sent_at
from skyalmanac.plans.columns import compute_once
from skyalmanac.plans.joins import join_salted
from skyalmanac.plans.lineage import stored
from skyalmanac.plans.sessions import session_slots
from skyalmanac.sources.aircraft import DETAIL_FIELDS

MESSAGE_TYPES = tuple("12345678")
AIRBORNE_TYPE = "3"
_AGES_PER_BLOCK = 12
_CUBES_PER_CELL = 4
_POINTS_PER_ROW = 256


def _timestamped_messages(messages: DataFrame, *msg_types: str) -> DataFrame:
    filtered = messages.filter(
        F.col("msg_type").isin(*msg_types) & (F.col("aircraft") != "")
    )
    timestamped = (
        compute_once(filtered, sent_at=sent_at())
        .dropna(subset="sent_at")
        .drop("date_text", "time_text")
    )
    return timestamped.withColumn("second", to_epoch_seconds(F.col("sent_at")))


def aircraft_states(messages: DataFrame, max_age_s: int = 1800) -> DataFrame:
    """Return position messages with valid coordinates, forward-filling call sign, feet, knots and heading per aircraft.

    A value expires after ``max_age_s``; within a second, the last one logged is used. Values are aggregated to one row
    per aircraft and second, then forward-filled in time blocks that each overlap the end of the previous block.
    """
    timestamped = stored(_timestamped_messages(messages, *MESSAGE_TYPES))

    def last_non_null(name: str) -> Column:
        value = F.struct("second", "file_name", "line_no", F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), value)).alias(name)

    block, end_block = (
        F.floor((F.col("second") + age) / (_AGES_PER_BLOCK * max_age_s + 1))
        for age in (0, max_age_s)
    )
    per_second = timestamped.groupBy("aircraft", "second").agg(
        *map(last_non_null, DETAIL_FIELDS)
    )
    blocks = per_second.withColumn("block", F.explode(F.sequence(block, end_block)))
    fill_window = Window.partitionBy("aircraft", "block").orderBy("second")
    filled = blocks.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(fill_window)
            for name in DETAIL_FIELDS
        }
    )
    cutoff = F.col("second") - max_age_s
    unexpired = [
        F.when(F.col(name).second >= cutoff, F.col(name).value).alias(name)
        for name in DETAIL_FIELDS
    ]
    join_key = F.struct("aircraft", "second").alias("moment")
    last_known = filled.filter(F.col("block") == block).select(
        join_key, F.struct(unexpired).alias("known")
    )

    positions = timestamped.filter(
        F.col("msg_type").isin(*POSITION_TYPES)
        & is_valid_coordinate(F.col("lat"), F.col("lon"))
    )
    details = [F.coalesce(name, f"known.{name}").alias(name) for name in DETAIL_FIELDS]
    states = join_salted(
        positions.select("*", join_key), last_known, "moment", salt="line_no"
    )
    return states.select(
        "file_name", "line_no", "aircraft", "sent_at", "lat", "lon", *details
    )


def _candidate_pairs(presences: DataFrame) -> DataFrame:
    """Self-join presences of different aircraft in the same or adjacent cubes and time slots.

    Each pair is returned once, with the points of both sides.
    """
    left = presences.toDF("one", "one_points")
    for axis in AXES:
        cell_bounds = (
            F.floor((F.col("one.cube")[axis] + step) / _CUBES_PER_CELL)
            for step in (-1, 1)
        )
        left = left.withColumn(axis, F.explode(F.sequence(*cell_bounds)))
    left = left.withColumn(
        "slot", F.explode(F.array("one.slot", F.col("one.slot") + 1))
    )
    cell = grid_cell(F.col("other.cube"), _CUBES_PER_CELL)
    right = presences.toDF("other", "other_points").select(
        "*", "other.slot", *[cell[a].alias(a) for a in AXES]
    )

    left_id = F.col("one.aircraft")
    right_id = F.col("other.aircraft")
    is_canonical_pair = F.when(
        F.col("one.slot") == F.col("slot"), left_id < right_id
    ).otherwise(left_id != right_id)
    cube_distance = F.greatest(
        *[F.abs(F.col("one.cube")[axis] - F.col("other.cube")[axis]) for axis in AXES]
    )
    # Force a sort-merge join: both sides grow with the log and are far larger in memory than on disk, so neither is
    # safe to broadcast.
    return left.join(right.hint("merge"), ["slot", *AXES]).filter(
        (cube_distance <= 1) & is_canonical_pair
    )


def aircraft_encounters(
    messages: DataFrame,
    within_km: float = 18.52,
    within_s: int = 60,
    max_gap_s: int = 1800,
) -> DataFrame:
    """Find encounters where two airborne aircraft were close in space and time, with their minimum separations.

    A *presence* is one aircraft in one grid cube during one time slot. Presences are replicated with their points to
    neighbouring cells and slots, so points are compared within the join's partitions and candidate pairs are never
    shuffled. Aircraft addresses are normalized to upper case.
    """
    lat, lon = F.col("lat"), F.col("lon")
    presence = F.struct(
        F.translate("aircraft", ascii_lowercase, ascii_uppercase).alias("aircraft"),
        F.floor(F.col("second") / within_s).alias("slot"),
        grid_cell(to_cartesian(lat, lon), within_km).alias("cube"),
    )
    airborne = (
        _timestamped_messages(messages, AIRBORNE_TYPE)
        .filter(is_valid_coordinate(lat, lon))
        .dropna(subset="feet")
    )
    point = F.struct("second", "sent_at", "lat", "lon", "feet")
    points = airborne.select(
        presence.alias("presence"), point.alias("point")
    ).distinct()
    part = F.ceil(
        F.row_number().over(Window.partitionBy("presence").orderBy("point.second"))
        / _POINTS_PER_ROW
    )
    presences = (
        points.withColumn("part", part)
        .groupBy("presence", "part")
        .agg(F.collect_list("point").alias("points"))
    )
    candidates = _candidate_pairs(stored(presences.drop("part")))

    a, b, left_id, right_id = map(F.col, ("a", "b", "one.aircraft", "other.aircraft"))
    point_pairs = candidates.withColumn("a", F.explode("one_points")).withColumn(
        "b", F.explode("other_points")
    )
    contacts = point_pairs.filter(F.abs(a.second - b.second) <= within_s).select(
        F.least(left_id, right_id).alias("aircraft_a"),
        F.greatest(left_id, right_id).alias("aircraft_b"),
        F.least(a.sent_at, b.sent_at).alias("time"),
        great_circle_km(a.lat, a.lon, b.lat, b.lon).alias("min_distance_km"),
        F.abs(a.feet - b.feet).alias("min_vertical_feet"),
    )
    pair_key = ["aircraft_a", "aircraft_b"]
    min_aggs = [F.min(n).alias(n) for n in ("min_distance_km", "min_vertical_feet")]
    slots = session_slots(
        contacts.filter(F.col("min_distance_km") <= within_km),
        pair_key,
        "time",
        max_gap_s,
        *min_aggs,
    )
    time_aggs = [
        F.min("first_time").alias("first_contact"),
        F.max("last_time").alias("last_contact"),
    ]
    return (
        slots.groupBy(*pair_key, "session_no")
        .agg(*time_aggs, *min_aggs)
        .drop("session_no")
    )
