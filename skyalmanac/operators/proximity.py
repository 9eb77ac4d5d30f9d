"""Exact nearest-neighbour search and distance-based clustering of stations.

Stations are binned into a 3D grid, and only nearby cells are compared. Co-located stations count as one *site*. A cell
with more than ``capacity`` sites is never joined directly: it is subdivided, and subcells that cannot contain the
nearest site are pruned. A dense area therefore costs a few extra passes instead of a number of candidate pairs that is
quadratic in its station count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.geo import (
    AXES,
    min_box_distance_km,
    chord_km,
    great_circle_km,
    grid_cell,
    is_valid_coordinate,
    to_cartesian,
    euclidean_distance_km,
)
from skyalmanac.operators.climate import TENTHS_PER_UNIT, daily_tmax
from skyalmanac.operators.components import connected_components
from skyalmanac.operators.frost import daily_max_temperature
from skyalmanac.operators.sets import union_all
from skyalmanac.plans.grid import with_neighbour_cells
from skyalmanac.plans.joins import broadcast_if_small
from skyalmanac.plans.lineage import checkpoint
from skyalmanac.plans.numbering import top_rows

CELL_CAPACITY = 128
_CUTS_PER_SIDE = 4
# Pads distance bounds so that floating-point error never drops a match. Subdivision also stops at this cell size.
_TOLERANCE_KM = 1e-8


def _located_stations(stations: DataFrame) -> DataFrame:
    """Return the stations with valid coordinates, adding their Cartesian ``point``.

    Longitude is normalized at the poles and the antimeridian, so each position has a single representation.
    """
    lat, lon = F.col("lat"), F.col("lon")
    normalized_lon = (
        F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    )
    located = stations.filter(is_valid_coordinate(lat, lon)).select(
        "station_id", "lat", normalized_lon.alias("lon")
    )
    return located.withColumn("point", to_cartesian(lat, lon))


def _sites(stations: DataFrame, side_km: float) -> DataFrame:
    """Return one row per position: its smallest station id as ``site``, station ``count``, ``point`` and ``cell``."""
    sites = (
        _located_stations(stations)
        .groupBy("lat", "lon")
        .agg(F.min("station_id").alias("site"), F.count("*").alias("count"))
    )
    point = to_cartesian(F.col("lat"), F.col("lon"))
    return sites.withColumns({"point": point, "cell": grid_cell(point, side_km)})


def _bounding_boxes(sites: DataFrame, *cell_columns: str) -> DataFrame:
    """Return the bounding box (``low``, ``high``) of each cell's sites and one ``sample`` point.

    ``site`` is the smallest station id in the cell and ``count`` is its total number of stations.
    """
    point = F.col("point")
    return sites.groupBy(*cell_columns).agg(
        F.struct(*[F.min(point[axis]).alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(point[axis]).alias(axis) for axis in AXES]).alias("high"),
        F.min(point).alias("sample"),
        F.min("site").alias("site"),
        F.sum("count").alias("count"),
    )


def _refine_probes(probes: DataFrame, boxes: DataFrame, radius_km: float) -> DataFrame:
    """Replace each probe's cell with the subcells that may contain the nearest site for its search."""
    origin = F.col("origin.point")
    lower_bound = (
        min_box_distance_km(origin, origin, F.col("low"), F.col("high")) - _TOLERANCE_KM
    )
    pairs = (
        probes.withColumnRenamed("cell", "parent")
        .join(boxes, "parent")
        .filter(lower_bound <= chord_km(radius_km))
    )
    upper_bounds = pairs.groupBy("search").agg(
        F.min(euclidean_distance_km(origin, F.col("sample"))).alias("_bound")
    )
    return (
        pairs.join(broadcast_if_small(upper_bounds), "search")
        .filter(lower_bound <= F.col("_bound"))
        .select(*probes.columns)
    )


def _closest_sites(
    probes: DataFrame, sites: DataFrame, radius_km: float, side_km: float, capacity: int
) -> DataFrame:
    """For each ``search``, return the ``site`` within ``radius_km`` nearest to any of its probes, with ``distance_km``.

    A probe pairs an ``origin`` with one ``cell`` to search.
    """
    candidate_dfs = []
    while side_km > _TOLERANCE_KM:
        dense_cells = (
            sites.groupBy("cell")
            .count()
            .filter(F.col("count") > capacity)
            .select("cell")
        )
        if dense_cells.isEmpty():
            break
        dense_cells = broadcast_if_small(dense_cells)
        candidate_dfs.append(
            probes.join(sites.join(dense_cells, "cell", "left_anti"), "cell")
        )
        side_km /= _CUTS_PER_SIDE
        subcell_columns = {
            "parent": F.col("cell"),
            "cell": grid_cell(F.col("point"), side_km),
        }
        sites = checkpoint(
            sites.join(dense_cells, "cell", "left_semi").withColumns(subcell_columns)
        )
        probes = checkpoint(
            _refine_probes(
                probes,
                broadcast_if_small(_bounding_boxes(sites, "parent", "cell")),
                radius_km,
            )
        )
        sites = sites.drop("parent")
    candidate_dfs.append(probes.join(sites, "cell"))

    distance = great_circle_km(
        F.col("origin.lat"), F.col("origin.lon"), F.col("lat"), F.col("lon")
    )
    within_radius = (
        union_all(*candidate_dfs)
        .filter(
            euclidean_distance_km(F.col("origin.point"), F.col("point"))
            <= chord_km(radius_km)
        )
        .select("search", "site", distance.alias("distance_km"))
    )
    # Round so that distances differing only by floating-point error are treated as ties.
    return top_rows(
        within_radius, [F.rint(F.col("distance_km") * 1e9), "site"], 1, ["search"]
    ).drop("list_no")


def _origin() -> Column:
    return F.struct("lat", "lon", "point").alias("origin")


def nearest_station(
    stations: DataFrame,
    candidates: DataFrame,
    radius_km: float = 25.0,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return each ``station_id`` with the ``nearest_id`` among ``candidates`` and its ``distance_km``.

    Both are null if no candidate is within ``radius_km``. Ties go to the smaller id. Missing or out-of-range
    coordinates never match.
    """
    if radius_km <= 0:
        raise ValueError("the reach must be positive")
    # With cells twice as wide as the radius, the eight around the nearest grid corner cover the whole search area.
    side_km = 2 * chord_km(radius_km) + _TOLERANCE_KM
    searches = _located_stations(stations).select(
        F.col("station_id").alias("search"), _origin()
    )
    probes = with_neighbour_cells(
        searches, "cell", grid_cell(F.col("origin.point"), side_km, shift=0.5), -1, 0
    )
    closest = _closest_sites(
        probes, _sites(candidates, side_km), radius_km, side_km, capacity
    )
    matches = closest.toDF("station_id", "nearest_id", "distance_km")
    return stations.select("station_id").join(matches, "station_id", "left")


def _linked_cells(
    sites: DataFrame, cells: DataFrame, link_km: float, side_km: float, capacity: int
) -> DataFrame:
    """Return the edges (``a``, ``b``) between cell nodes that have a pair of sites within ``link_km``."""
    max_chord_km = chord_km(link_km)
    neighbours = with_neighbour_cells(
        cells.select(F.struct("*").alias("here")), "cell", F.col("here.cell"), -2, 2
    )
    cell_pairs = checkpoint(
        neighbours.filter(F.col("here.cell") < F.col("cell"))
        .join(broadcast_if_small(cells), "cell")
        .filter(
            min_box_distance_km(
                F.col("here.low"), F.col("here.high"), F.col("low"), F.col("high")
            )
            <= max_chord_km
        )
        .select(
            F.struct(F.col("here.node").alias("a"), F.col("node").alias("b")).alias(
                "search"
            ),
            F.col("here.cell").alias("from_cell"),
            "cell",
            (
                euclidean_distance_km(F.col("here.sample"), F.col("sample"))
                <= max_chord_km
            ).alias("is_proven"),
        )
    )
    origins = sites.select(F.col("cell").alias("from_cell"), _origin())
    probes = (
        cell_pairs.filter(~F.col("is_proven"))
        .join(origins, "from_cell")
        .select("search", "origin", "cell")
    )
    matches = _closest_sites(probes, sites, link_km, side_km, capacity)
    return (
        cell_pairs.filter("is_proven")
        .select("search.*")
        .unionByName(matches.select("search.*"))
    )


def station_clusters(
    stations: DataFrame, link_km: float = 10.0, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Group stations by single-linkage clustering with a distance threshold of ``link_km``, inclusive.

    ``cluster_id`` is the smallest station id in the cluster and ``cluster_size`` is its station count. A station
    without valid coordinates forms a singleton cluster.
    """
    if link_km <= 0:
        raise ValueError("the link distance must be positive")
    # A cell's diagonal is shorter than the link distance, so its stations are all linked and form one graph node.
    side_km = chord_km(link_km) / math.sqrt(3.001)
    sites = checkpoint(_sites(stations, side_km))
    cells = checkpoint(
        _bounding_boxes(sites, "cell").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    roots = connected_components(
        _linked_cells(sites, cells, link_km, side_km, capacity)
    )

    cell_roots = cells.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = cell_roots.groupBy("root").agg(
        F.min("site").alias("cluster_id"), F.sum("count").alias("cluster_size")
    )
    # The number of cells per cluster is bounded by the Earth's surface area, regardless of station count.
    cell_clusters = cell_roots.join(clusters, "root").select(
        "cell", "cluster_id", "cluster_size"
    )

    members = _located_stations(stations).select(
        "station_id", grid_cell(F.col("point"), side_km).alias("cell")
    )
    unlocated = stations.filter(
        ~is_valid_coordinate(F.col("lat"), F.col("lon")).eqNullSafe(True)
    )
    singletons = unlocated.select(
        "station_id",
        F.col("station_id").alias("cluster_id"),
        F.lit(1).alias("cluster_size"),
    )
    return members.join(cell_clusters, "cell").drop("cell").unionByName(singletons)


def pair_networks(
    hourly_stations: DataFrame, daily_stations: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Match each ``hourly_station_id`` to its nearest ``daily_station_id``, with their ``distance_km``."""
    nearest = nearest_station(hourly_stations, daily_stations, radius_km)
    return nearest.toDF("hourly_station_id", "daily_station_id", "distance_km")


def compare_networks(
    pairs: DataFrame, readings: DataFrame, obs: DataFrame
) -> DataFrame:
    """Per station pair, count the dates where both have a maximum temperature and average hourly minus daily maximum.

    Both sides are aggregated to one row per station and date before the join, so stations with many appended
    duplicates or many matches add no skew.
    """
    pair_key = ["hourly_station_id", "daily_station_id"]
    matched_pairs = broadcast_if_small(pairs.select(pair_key).dropna())
    daily = daily_tmax(obs).withColumnRenamed("station_id", "daily_station_id")
    daily = daily.join(matched_pairs, "daily_station_id", "left_semi")
    hourly = daily_max_temperature(readings).withColumnRenamed(
        "station_id", "hourly_station_id"
    )
    difference = F.col("max_temp_c") - F.col("tmax") / TENTHS_PER_UNIT
    return (
        hourly.filter(F.col("max_temp_c").isNotNull())
        .join(matched_pairs, "hourly_station_id")
        .join(daily, ["daily_station_id", "obs_date"])
        .groupBy(pair_key)
        .agg(
            F.count("*").alias("shared_days"),
            F.avg(difference).alias("mean_diff_c"),
            F.avg(F.abs(difference)).alias("mean_abs_diff_c"),
        )
    )
