"""Test grid-based spatial searches and connected components against brute-force implementations."""

import random

import numpy as np
import pytest

from skyalmanac.operators.components import connected_components
from skyalmanac.operators.proximity import nearest_station, station_clusters
from skyalmanac.plans.columns import small_frame
from tests.helpers import assert_same_rows, rows

SCHEMA = "station_id string, lat double, lon double"
INVALID_COORDINATE_STATIONS = [
    ("x1", None, 0.0),
    ("x2", float("nan"), 0.0),
    ("x3", 91.0, 0.0),
]


def generate_stations(seed: int) -> list[tuple]:
    """Generate synthetic stations that cover spatial edge cases.

    Includes two dense clusters just over 10 km apart, scattered stations, duplicate coordinates,
    and stations around the antimeridian and the North Pole.
    """
    rng = random.Random(seed)
    regions = [
        (50, 10, 0.003, 60),
        (50.097, 10, 0.003, 60),
        (49, 10, 0.5, 120),
        (-17, 180, 0.2, 40),
        (89.9, 0, 0.1, 10),
    ]
    positions = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread, count in regions
        for _ in range(count)
    ]
    positions += [
        *positions[::40] * 3,
        (90.0, 10.0),
        (90.0, -120.0),
        (89.95, 170.0),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    rng.shuffle(positions)
    return [(f"s{i:03d}", lat, lon) for i, (lat, lon) in enumerate(positions)]


def pairwise_distances_km(stations: list[tuple], candidates: list[tuple]) -> np.ndarray:
    def to_unit_vectors(records):
        lat, lon = np.radians([row[1:] for row in records]).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    return (
        2
        * 6371
        * np.arcsin(
            np.linalg.norm(
                to_unit_vectors(stations)[:, None] - to_unit_vectors(candidates), axis=2
            )
            / 2
        )
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = next_labels
    return labels


@pytest.mark.parametrize("capacity", [4, 1000])
def test_nearest_station(spark, capacity):
    stations = [*generate_stations(1), ("lonely", 0.0, 0.0)]
    candidates = generate_stations(2)
    expected = [
        (station_id, None, None) for station_id, *_ in INVALID_COORDINATE_STATIONS
    ]
    for (station_id, *_), distances_km in zip(
        stations, pairwise_distances_km(stations, candidates)
    ):
        nearest = distances_km.round(9).argmin()
        expected.append(
            (station_id, candidates[nearest][0], float(distances_km[nearest]))
            if distances_km[nearest] <= 25
            else (station_id, None, None)
        )
    dfs = (
        small_frame(spark, records + INVALID_COORDINATE_STATIONS, SCHEMA)
        for records in (stations, candidates)
    )
    assert_same_rows(rows(nearest_station(*dfs, capacity=capacity)), expected)


def test_nearest_station_breaks_ties_by_smallest_id(spark):
    candidates_df = small_frame(spark, [("b", 47.3, 10.2), ("a", 47.3, 10.4)], SCHEMA)
    assert rows(
        nearest_station(small_frame(spark, [("s", 47.3, 10.3)], SCHEMA), candidates_df),
        "nearest_id",
    ) == [("a",)]


@pytest.mark.parametrize(("link_km", "capacity"), [(10.0, 1000), (10.0, 2), (10.2, 2)])
def test_station_clusters(spark, link_km, capacity):
    stations = generate_stations(3)
    labels = label_connected_components(
        pairwise_distances_km(stations, stations) <= link_km
    )
    expected = [
        (row[0], stations[label][0], int((labels == label).sum()))
        for row, label in zip(stations, labels)
    ]
    clusters_df = station_clusters(
        small_frame(spark, stations + INVALID_COORDINATE_STATIONS, SCHEMA),
        link_km,
        capacity,
    )
    assert_same_rows(
        rows(clusters_df),
        expected + [(row[0], row[0], 1) for row in INVALID_COORDINATE_STATIONS],
    )


def test_connected_components_of_chain_star_and_random_edges(spark, many_partitions):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, leaf) for leaf in range(401, 500)
    ]
    edges += [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ] + [(7, 8), (8, 7), (350, 350)]
    adjacency = np.eye(700, dtype=bool)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = True
    labels = label_connected_components(adjacency)

    roots = dict(
        rows(
            connected_components(
                small_frame(spark, edges, "a bigint, b bigint"), chunk_edges=50
            )
        )
    )
    assert roots.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert all(labels[node] == labels[root] for node, root in roots.items())
    assert len(set(roots.values())) == len({labels[node] for node in roots})
