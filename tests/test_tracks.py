"""Tests for block-wise track processing, track simplification and corridor detection.

Simplification is checked against recursive Douglas-Peucker; corridor detection uses synthetic flights.
"""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from skyalmanac.operators.corridors import flight_corridors
from skyalmanac.operators.simplify import simplify_tracks
from skyalmanac.operators.tracks import flight_tracks, track_lengths
from skyalmanac.plans.columns import small_frame
from skyalmanac.queries import flights_sql
from skyalmanac.sources.aircraft import ingest_track_points, parse_track_points
from tests.helpers import assert_matches_sql, make_lines_df, rows

POINTS_SCHEMA = (
    "file_name string, line_no bigint, aircraft string, lon double, lat double"
)


def test_block_size_does_not_affect_results(spark, sample_root):
    points_df = ingest_track_points(spark, sample_root)
    assert_matches_sql(
        flight_tracks(points_df, block_lines=7), sample_root, flights_sql.FLIGHT_TRACKS
    )
    assert_matches_sql(
        track_lengths(points_df, block_lines=7), sample_root, flights_sql.TRACK_LENGTHS
    )


def squared_distance_to_segment(point, start, end) -> Fraction:
    (x, y), (x0, y0), (x1, y1) = (
        (Fraction(str(row[3])), Fraction(str(row[4]))) for row in (point, start, end)
    )
    length_sq = (x1 - x0) ** 2 + (y1 - y0) ** 2
    projection = (
        min(1, max(0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq))
        if length_sq
        else 0
    )
    return (x - x0 - projection * (x1 - x0)) ** 2 + (
        y - y0 - projection * (y1 - y0)
    ) ** 2


def reference_simplify_track(track: list[tuple]) -> list[tuple]:
    distances_sq = [
        squared_distance_to_segment(point, track[0], track[-1]) for point in track
    ]
    if max(distances_sq) <= Fraction(1, 100) ** 2:
        return sorted({track[0], track[-1]})
    split_index = distances_sq.index(max(distances_sq))
    return (
        reference_simplify_track(track[: split_index + 1])
        + reference_simplify_track(track[split_index:])[1:]
    )


def reference_simplify_tracks(points: list[tuple]) -> list[tuple]:
    tracks = defaultdict(list)
    for point in sorted(points):
        if abs(point[3]) <= 180 and abs(point[4]) <= 90:
            tracks[point[0], point[2]].append(point)
    return sorted(
        point for track in tracks.values() for point in reference_simplify_track(track)
    )


def test_simplified_sample_tracks_match_reference(spark, sample_root):
    points_df = ingest_track_points(spark, sample_root).select(
        "file_name", "line_no", "aircraft", "lon", "lat"
    )
    assert sorted(rows(simplify_tracks(points_df))) == reference_simplify_tracks(
        rows(points_df)
    )


@pytest.fixture
def tiny_arrow_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "9")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("max_points", [40, 200, 10_000])
def test_simplified_edge_case_tracks_match_reference_for_any_chunk_size(
    spark, tiny_arrow_batches, max_points
):
    rng = random.Random(5)
    shapes = {
        "": [(1.0, 1.0)],
        "pair": [(1.0, 1.0), (1.0, 1.0)],
        "parked": [(2.0, 2.0)] * 60,
        "straight": [(step / 100, step / 50) for step in range(80)],
        "loop": [
            (
                round(math.cos(step * math.pi / 45), 4),
                round(math.sin(step * math.pi / 45), 4),
            )
            for step in range(91)
        ],
        "ties": [(step / 10, 48.1 + step % 2 / 10) for step in range(7)],
        "at tolerance": [(0.0, 48.1), (0.5, 48.11), (1.0, 48.1)],
        "overshoot": [(0.0, 0.0), (2.0, 0.0), (0.5, 999.0), (1.0, 0.0)],
        "noisy": [
            (step / 50, round(math.sin(step / 15) + rng.gauss(0, 0.01), 4))
            for step in range(150)
        ],
    }
    interleaved = sorted(
        (step, aircraft, *position)
        for aircraft, shape in shapes.items()
        for step, position in enumerate(shape)
    )
    points = [
        ("f", line_no, aircraft, lon, round(lat, 4))
        for line_no, (_, aircraft, lon, lat) in enumerate(interleaved, 1)
    ]
    simplified_df = simplify_tracks(
        small_frame(spark, points, POINTS_SCHEMA), max_points=max_points
    )
    assert sorted(rows(simplified_df)) == reference_simplify_tracks(points)


def make_flight_lines(
    aircraft: str,
    start: tuple,
    end: tuple,
    bow: float,
    hour: int = 8,
    zigzag: float = 0.0,
) -> list[str]:
    """Generate input lines for a synthetic flight whose path curves north by ``bow`` degrees of latitude."""
    lines = []
    for minute in range(21):
        progress = minute / 20
        lat = (
            start[0]
            + progress * (end[0] - start[0])
            + (bow + zigzag * (-1) ** minute) * math.sin(math.pi * progress)
        )
        lines.append(
            f"{aircraft},2024/03/31,{hour}:{minute:02d}:00,0,{lat:.4f},{start[1] + progress * (end[1] - start[1]):.4f}"
        )
    return lines


def test_corridors_are_detected_and_outliers_are_unassigned(spark):
    rng = random.Random(6)
    west = (50.0, 2.0)
    east = (50.0, 14.0)
    pacific_start = (-17.0, 177.0)
    pacific_end = (-17.0, -176.0)

    def add_jitter(position):
        return position[0] + rng.uniform(-0.1, 0.1), position[1] + rng.uniform(
            -0.1, 0.1
        )

    lines = []
    for i in range(12):
        endpoints = [add_jitter(west), add_jitter(east)][:: (-1) ** i]
        lines += make_flight_lines(f"direct{i}", *endpoints, bow=rng.gauss(0, 0.05))
    for i in range(8):
        endpoints = [add_jitter(west), add_jitter(east)][:: (-1) ** i]
        lines += make_flight_lines(f"north{i}", *endpoints, bow=rng.gauss(2.5, 0.05))
    for i in range(5):
        lines += [
            f"pacific{i},2024/03/31,9:0{step}:00,0,{lat},{lon}"
            for step, (lat, lon) in enumerate([pacific_start, pacific_end])
        ]
    lines += make_flight_lines("detour", west, east, bow=-4) + make_flight_lines(
        "zigzag", west, east, bow=0, zigzag=2
    )
    lines += make_flight_lines(
        "elsewhere", (10, 10), (15, 20), bow=0
    ) + make_flight_lines("circuit", west, west, bow=1)
    lines += make_flight_lines("direct0", east, (40, 14), bow=0, hour=15) + [
        "untimed,,,0,50,2"
    ]
    rng.shuffle(lines)

    result = flight_corridors(parse_track_points(make_lines_df(spark, lines)))
    corridor_by_flight = {
        (aircraft, flight_no): corridor
        for aircraft, flight_no, corridor in rows(
            result.flights, "aircraft", "flight_no", "corridor_no"
        )
    }
    assert corridor_by_flight == {
        **{(f"direct{i}", 1): 1 for i in range(12)},
        **{(f"north{i}", 1): 2 for i in range(8)},
        **{(f"pacific{i}", 1): 3 for i in range(5)},
        **dict.fromkeys(
            [
                ("detour", 1),
                ("zigzag", 1),
                ("elsewhere", 1),
                ("circuit", 1),
                ("direct0", 2),
                ("untimed", 0),
            ]
        ),
    }
    busiest_corridor = result.corridors.filter("corridor_no = 1").first()
    assert busiest_corridor.flight_count == 12
    assert sorted([busiest_corridor.lon_a, busiest_corridor.lon_b]) == pytest.approx(
        [2, 14], abs=0.1
    )


def get_corridors_by_aircraft(spark, tracks: dict[str, list[tuple]]) -> dict:
    """Return each aircraft's corridor number, given synthetic tracks with one position per minute."""
    lines = [
        f"{aircraft},2024/03/31,8:{minute:02d}:00,0,{lat:.4f},{lon:.4f}"
        for aircraft, track in tracks.items()
        for minute, (lat, lon) in enumerate(track)
    ]
    result = flight_corridors(parse_track_points(make_lines_df(spark, lines)))
    return dict(rows(result.flights, "aircraft", "corridor_no"))


def test_each_route_gets_own_corridor_with_skewed_traffic(spark):
    origins = [
        (-50 + 2.5 * row, -170 + 13 * column)
        for row in range(40)
        for column in range(25)
    ]
    tracks = {
        f"{n}/{k}": [(lat, lon), (lat, lon + 5)]
        for n, (lat, lon) in enumerate(origins)
        for k in range(3)
    }
    corridor_by_aircraft = get_corridors_by_aircraft(
        spark, tracks | {f"busy/{k}": [(70, 0), (70, 20)] for k in range(3000)}
    )
    routes = {
        (aircraft.partition("/")[0], corridor)
        for aircraft, corridor in corridor_by_aircraft.items()
    }
    assert sorted(corridor for _, corridor in routes) == list(range(1, 1002))


def test_tracks_with_same_endpoints_are_clustered_by_shape(spark):
    shapes = {
        "s": lambda progress: 1.5 * math.sin(2 * math.pi * progress),
        "early dog-leg": lambda progress: 2 * min(progress / 0.2, (1 - progress) / 0.8),
        "late dog-leg": lambda progress: 2 * min(progress / 0.8, (1 - progress) / 0.2),
    }
    tracks = {
        f"{name}/{i}": [(50 + shape(step / 20), 2 + 0.6 * step) for step in range(21)][
            :: (-1) ** i
        ]
        for name, shape in shapes.items()
        for i in range(20)
    }
    clusters = {
        (aircraft.partition("/")[0], corridor)
        for aircraft, corridor in get_corridors_by_aircraft(spark, tracks).items()
    }
    assert sorted(corridor for _, corridor in clusters) == [1, 2, 3]


def test_track_points_are_numbered_in_single_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    track = [("f", 2 * n, "A", 0.0, float(n)) for n in range(1, 51)]
    points_df = small_frame(spark, track, POINTS_SCHEMA).mapInArrow(
        count_rows, POINTS_SCHEMA
    )
    assert sorted(rows(flight_tracks(points_df, block_lines=7), "point_no", "lat")) == [
        (n, n) for n in range(1, 51)
    ]
    assert rows_read.value == 50
