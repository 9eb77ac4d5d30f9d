"""Detect air corridors: high-traffic lanes between locations where many flights start or end.

Flights are never compared pairwise. Each is reduced to a course: its endpoints and its cross-track offsets at fixed
fractions of the direct route. Terminals are found by counting endpoints per grid cell. Flights between two terminals
are then partitioned by their lane at the first fraction, subdivided by their lane at the second, and so on.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import to_epoch_seconds
from skyalmanac.functions.geo import AXES, grid_cell, to_cartesian
from skyalmanac.operators.tracks import TRACK_KEY, filter_valid_points
from skyalmanac.operators.traffic import sent_at
from skyalmanac.plans.columns import compute_once
from skyalmanac.plans.grid import with_neighbour_cells
from skyalmanac.plans.joins import join_lookup
from skyalmanac.plans.lineage import checkpoint
from skyalmanac.plans.numbering import number_rows

FLIGHT_KEY = [*TRACK_KEY, "flight_no"]
FRACTIONS = [eighths / 8 for eighths in range(1, 8)]


@dataclass(frozen=True)
class CorridorRules:
    """Thresholds for identifying flights, terminals and main corridors."""

    max_pause_s: int = 1800
    """A gap in a track longer than this starts a new flight."""
    terminal_km: float = 40.0
    """Flight endpoints within roughly this distance of a density peak are assigned to that terminal."""
    lane_km: float = 25.0
    """Lane width. At each route fraction, a corridor covers its busiest lane and the two adjacent lanes."""
    min_flights: int = 3
    """Minimum number of flights per corridor, regardless of traffic elsewhere."""


class Corridors(NamedTuple):
    corridors: DataFrame
    """One row per ``corridor_no``, busiest first, with its flight count, endpoint coordinates and ``offsets_km``."""
    flights: DataFrame
    """One row per flight, with its ``corridor_no``, or null if unassigned."""


def _waypoints(points: DataFrame, max_pause_s: int) -> DataFrame:
    """Keep one ``point`` per track and second, and assign ``flight_no``. Window size is bounded by the time range."""
    timed = compute_once(
        filter_valid_points(points), second=to_epoch_seconds(sent_at())
    )
    deduplicated = timed.groupBy(*TRACK_KEY, "second").agg(
        F.count("*").alias("point_count"),
        *[F.min_by(name, "line_no").alias(name) for name in ("lat", "lon")],
    )
    window = Window.partitionBy(*TRACK_KEY).orderBy("second")
    is_start = F.coalesce(
        F.col("second") - F.lag("second").over(window) > max_pause_s,
        F.col("second").isNotNull(),
    )
    flagged = deduplicated.withColumns(
        {"_opens": is_start, "point": to_cartesian(F.col("lat"), F.col("lon"))}
    )
    return flagged.withColumn("flight_no", F.count_if("_opens").over(window))


def _flight_courses(points: DataFrame, max_pause_s: int) -> DataFrame:
    """Return each flight's ``start``, ``end`` and cross-track ``offsets_km`` (positive left) at each route fraction."""
    window = Window.partitionBy(*FLIGHT_KEY).orderBy("second")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    endpoints = {
        "start": F.first("point").over(full_window),
        "end": F.last("point").over(full_window),
    }
    segments = _waypoints(points, max_pause_s).withColumns(
        endpoints | {"before": F.lag("point").over(window)}
    )

    # Cross-track offset is measured along the normal of the plane through both endpoints and the Earth's centre.
    start, end = F.col("start"), F.col("end")
    chord = {axis: end[axis] - start[axis] for axis in AXES}
    normal = {
        axis: start[j] * end[k] - start[k] * end[j]
        for axis, j, k in ("xyz", "yzx", "zxy")
    }
    for name in ("before", "point"):
        along_track = sum(
            (F.col(name)[axis] - start[axis]) * chord[axis] for axis in AXES
        )
        cross_track = sum(F.col(name)[axis] * normal[axis] for axis in AXES)
        segments = segments.withColumns(
            {
                f"{name}_along": F.try_divide(
                    along_track, sum(coord * coord for coord in chord.values())
                ),
                f"{name}_aside": F.try_divide(
                    cross_track, F.sqrt(sum(coord * coord for coord in normal.values()))
                ),
            }
        )

    def interpolate_offset(fraction: float) -> Column:
        ratio = F.try_divide(
            fraction - F.col("before_along"),
            F.col("point_along") - F.col("before_along"),
        )
        return F.avg(
            F.when(
                ratio.between(0, 1),
                (1 - ratio) * F.col("before_aside") + ratio * F.col("point_aside"),
            )
        )

    offsets = F.array(*map(interpolate_offset, FRACTIONS)).alias("offsets_km")
    return segments.groupBy(*FLIGHT_KEY, *endpoints).agg(
        F.sum("point_count").alias("point_count"), offsets
    )


def _find_terminals(counts: DataFrame) -> DataFrame:
    """Map each ``cell`` in the neighbourhood of a local maximum of the counts to that ``peak``."""

    def get_neighbourhood_max(cells: DataFrame) -> DataFrame:
        nearby = with_neighbour_cells(
            cells.select("count", "cell"), "_near", F.col("cell"), -1, 1
        )
        return (
            nearby.groupBy("_near")
            .agg(F.max(F.struct("count", "cell")).alias("_best"))
            .select("_near", "_best.*")
        )

    peaks = get_neighbourhood_max(counts).filter(F.col("cell") == F.col("_near"))
    return get_neighbourhood_max(peaks).select(
        F.col("_near").alias("cell"), F.col("cell").alias("peak")
    )


def _with_routes(flights: DataFrame, rules: CorridorRules) -> DataFrame:
    """Add ``course`` (both terminals and the lanes), normalizing direction so outbound and return flights match."""
    cells = {
        endpoint: grid_cell(F.col(endpoint), rules.terminal_km)
        for endpoint in ("start", "end")
    }
    counts = (
        flights.select(F.explode(F.array(*cells.values())).alias("cell"))
        .groupBy("cell")
        .count()
    )
    terminals = checkpoint(_find_terminals(counts))
    for endpoint, cell in cells.items():
        terminal_lookup = terminals.toDF("cell", f"_at_{endpoint}")
        flights = join_lookup(
            flights.withColumn("cell", cell),
            terminal_lookup,
            "cell",
            F.struct(FLIGHT_KEY),
            "left",
        )

    def choose_by_direction(forward: Column, backward: Column) -> Column:
        origin = F.col("_at_start")
        destination = F.col("_at_end")
        return F.when(origin < destination, forward).when(
            origin > destination, backward
        )

    offsets = choose_by_direction(
        F.col("offsets_km"),
        F.transform(F.reverse("offsets_km"), lambda offset: -offset),
    )
    route = choose_by_direction(
        F.array("_at_start", "_at_end"), F.array("_at_end", "_at_start")
    )
    lanes = F.transform(offsets, lambda offset: F.floor(offset / rules.lane_km + 0.5))
    return flights.select(
        *FLIGHT_KEY,
        "point_count",
        choose_by_direction(F.col("start"), F.col("end")).alias("a"),
        choose_by_direction(F.col("end"), F.col("start")).alias("b"),
        offsets.alias("offsets_km"),
        F.when(
            route.isNotNull(), F.struct(route.alias("route"), lanes.alias("lanes"))
        ).alias("course"),
    )


def _assign_corridors(routed: DataFrame) -> DataFrame:
    """Map each distinct ``course`` that is within one lane of a traffic peak at every fraction to its ``corridor``."""
    courses = (
        routed.dropna(subset="course")
        .groupBy("course")
        .count()
        .withColumn("route", F.col("course.route"))
    )
    courses = courses.repartition("route")
    corridor_key = ["route"]
    for step in range(len(FRACTIONS)):
        lane_window = Window.partitionBy(*corridor_key).orderBy("_lane")
        traffic = F.struct(F.sum("count").over(lane_window.rangeBetween(0, 0)), "_lane")
        is_peak = F.col("_traffic") == F.max("_traffic").over(
            lane_window.rangeBetween(-1, 1)
        )
        courses = (
            courses.withColumn("_lane", F.col("course.lanes")[step])
            .withColumn("_traffic", traffic)
            .withColumn("_peak", F.when(is_peak, F.col("_traffic")))
            .withColumn(
                f"lane_{step}",
                F.max("_peak").over(lane_window.rangeBetween(-1, 1))["_lane"],
            )
        )
        corridor_key.append(f"lane_{step}")
    return courses.dropna(subset=corridor_key).select(
        "course", F.struct(corridor_key).alias("corridor")
    )


def _mean_position(end: str) -> list[Column]:
    x, y, z = (F.avg(F.col(end)[axis]) for axis in AXES)
    return [
        F.degrees(F.atan2(z, F.hypot(x, y))).alias(f"lat_{end}"),
        F.degrees(F.atan2(y, x)).alias(f"lon_{end}"),
    ]


def flight_corridors(
    points: DataFrame, rules: CorridorRules = CorridorRules()
) -> Corridors:
    """Detect the main corridors from track points and assign flights to them.

    Tracks are sessionized into flights by timestamp. Points without a parseable timestamp form flight 0, whose
    course is unknown.
    """
    routed = checkpoint(
        _with_routes(checkpoint(_flight_courses(points, rules.max_pause_s)), rules)
    )
    flights = join_lookup(
        routed, _assign_corridors(routed), "course", F.struct(FLIGHT_KEY), "left"
    )
    offsets = F.array(
        *[F.avg(F.col("offsets_km")[step]) for step in range(len(FRACTIONS))]
    ).alias("offsets_km")
    main_corridors = (
        flights.dropna(subset="corridor")
        .groupBy("corridor")
        .agg(
            F.count("*").alias("flight_count"),
            *_mean_position("a"),
            *_mean_position("b"),
            offsets,
        )
        .filter(F.col("flight_count") >= rules.min_flights)
    )
    ranked = number_rows(
        main_corridors, [F.desc("flight_count"), "corridor"], "corridor_no"
    )
    assigned = join_lookup(
        flights,
        ranked.select("corridor", "corridor_no"),
        "corridor",
        F.struct(FLIGHT_KEY),
        "left",
    )
    return Corridors(
        ranked.drop("corridor"),
        assigned.select(*FLIGHT_KEY, "point_count", "corridor_no"),
    )
