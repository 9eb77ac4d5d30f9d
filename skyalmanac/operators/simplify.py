"""Simplify flight tracks with the Douglas-Peucker algorithm.

The algorithm keeps the endpoints of a *span* of points. If the point farthest from the segment between them is beyond
the tolerance, it splits the span there and recurses on both parts. Spans are independent. Those too large for a single
task are split with a distributed aggregation; the rest are simplified within tasks, in vectorized batches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.operators.sets import union_all
from skyalmanac.operators.tracks import TRACK_KEY, filter_valid_points
from skyalmanac.plans.batches import map_whole_groups
from skyalmanac.plans.joins import broadcast_if_small
from skyalmanac.plans.lineage import checkpoint

POINTS_PER_TASK = 1_000_000
_COLUMNS = ["file_name", "line_no", "aircraft", "lon", "lat"]
# Distances are rounded to units of 1e-12 degrees so that floating-point error does not affect tie-breaking.
_UNITS_PER_DEGREE = 1e12


def _offsets(
    x: np.ndarray, y: np.ndarray, end_x: np.ndarray, end_y: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances for segments that start at the origin."""
    length_sq = end_x * end_x + end_y * end_y
    projection = np.divide(
        x * end_x + y * end_y,
        length_sq,
        out=np.zeros_like(length_sq),
        where=length_sq > 0,
    ).clip(0, 1)
    dx = x - projection * end_x
    dy = y - projection * end_y
    return np.rint(np.sqrt(dx * dx + dy * dy) * _UNITS_PER_DEGREE)


def _offset(x: Column, y: Column, end_x: Column, end_y: Column) -> Column:
    """Compute :func:`_offsets` as a column expression, using identical arithmetic."""
    projection = F.zeroifnull(
        F.try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y)
    )
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    dx = x - projection * end_x
    dy = y - projection * end_y
    return F.rint(F.sqrt(dx * dx + dy * dy) * _UNITS_PER_DEGREE)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the keep mask for concatenated spans beginning at ``starts``. Each pass processes all pending spans."""
    ends = np.append(starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), bool)
    while len(starts):
        keep_mask[starts] = keep_mask[ends] = True
        sizes = ends - starts + 1
        flat_starts = np.cumsum(sizes) - sizes
        point_indices = np.arange(sizes.sum()) + np.repeat(starts - flat_starts, sizes)
        relative_coords = [
            axis[point_indices] - np.repeat(axis[starts], sizes) for axis in (x, y)
        ]
        distances = _offsets(
            *relative_coords,
            *[np.repeat(axis[ends] - axis[starts], sizes) for axis in (x, y)],
        )
        max_distances = np.maximum.reduceat(distances, flat_starts)
        max_indices = np.flatnonzero(distances == np.repeat(max_distances, sizes))
        needs_split = max_distances > tolerance
        farthest = point_indices[
            max_indices[np.searchsorted(max_indices, flat_starts[needs_split])]
        ]
        starts, ends = np.append(starts[needs_split], farthest), np.append(
            farthest, ends[needs_split]
        )
    return keep_mask


def _simplify_spans(tolerance: float, spans: pa.Table, starts: np.ndarray) -> pa.Table:
    keep_mask = _douglas_peucker_mask(
        spans["lon"].to_numpy(), spans["lat"].to_numpy(), starts, tolerance
    )
    return spans.select(_COLUMNS).filter(keep_mask & ~spans["_is_copy"].to_numpy())


def _join_points_to_spans(
    spans: DataFrame, points: DataFrame, block_size: int
) -> DataFrame:
    """Range join points to the spans containing them, binning by line number to avoid comparing against every span."""
    first = F.col("first.line_no")
    last = F.col("last.line_no")
    block_ids = F.sequence(F.floor(first / block_size), F.floor(last / block_size))
    binned_spans = spans.withColumn("_block", F.explode(block_ids))
    binned_points = points.withColumn("_block", F.floor(F.col("line_no") / block_size))
    return binned_points.join(
        broadcast_if_small(binned_spans), [*TRACK_KEY, "_block"]
    ).filter(F.col("line_no").between(first, last))


def _split_long_spans(
    spans: DataFrame, points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Split spans until each has at most ``max_points`` points or ``is_straight`` (simplifies to its endpoints)."""
    relative_coords = [F.col(axis) - F.col(f"first.{axis}") for axis in ("lon", "lat")]
    distance = _offset(
        *relative_coords,
        *[F.col(f"last.{axis}") - F.col(f"first.{axis}") for axis in ("lon", "lat")],
    )
    farthest = F.max_by(
        F.struct("line_no", "lon", "lat"), F.struct("_offset", -F.col("line_no"))
    )
    is_final = F.col("is_straight") | (F.col("size") <= max_points)
    subspans = F.array(
        F.struct("first", F.col("farthest").alias("last")),
        F.struct(F.col("farthest").alias("first"), "last"),
    )
    final_spans = []
    while not final_spans or not spans.isEmpty():
        span_stats = checkpoint(
            _join_points_to_spans(spans, points, max_points)
            .withColumn("_offset", distance)
            .groupBy(*TRACK_KEY, "first", "last")
            .agg(
                F.count("*").alias("size"),
                farthest.alias("farthest"),
                (F.max("_offset") <= tolerance).alias("is_straight"),
            )
        )
        final_spans.append(span_stats.filter(is_final))
        spans = span_stats.filter(~is_final).select(*TRACK_KEY, F.inline(subspans))
    return union_all(*final_spans)


def _assign_bounded_spans(
    points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Assign points to a ``_span`` of at most ``max_points`` points.

    Adjacent spans share an endpoint, which is flagged ``_is_copy`` in the later span.
    """
    whole_tracks = points.withColumns(
        {"_span": F.lit(0).cast("long"), "_is_copy": F.lit(False)}
    )
    if points.filter(F.col("line_no") > max_points).isEmpty():
        return whole_tracks
    points = checkpoint(whole_tracks)
    point = F.struct("line_no", "lon", "lat")
    long_tracks = broadcast_if_small(
        points.groupBy(*TRACK_KEY)
        .count()
        .filter(F.col("count") > max_points)
        .select(*TRACK_KEY)
    )
    if long_tracks.isEmpty():
        return points

    long_points = checkpoint(
        points.join(long_tracks, list(TRACK_KEY), "left_semi")
        .select(_COLUMNS)
        .hint("rebalance")
    )
    initial_spans = long_points.groupBy(*TRACK_KEY).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    spans = _split_long_spans(initial_spans, long_points, tolerance, max_points)
    has_previous_span = (
        F.row_number().over(Window.partitionBy(*TRACK_KEY).orderBy("first.line_no")) > 1
    )
    is_endpoint = F.col("line_no").isin(F.col("first.line_no"), F.col("last.line_no"))
    is_copy = F.col("_follows_span") & (F.col("line_no") == F.col("first.line_no"))
    span_points = (
        _join_points_to_spans(
            spans.withColumn("_follows_span", has_previous_span),
            long_points,
            max_points,
        )
        .filter(is_endpoint | ~F.col("is_straight"))
        .select(
            *_COLUMNS, F.col("first.line_no").alias("_span"), is_copy.alias("_is_copy")
        )
    )
    return points.join(long_tracks, list(TRACK_KEY), "left_anti").unionByName(
        span_points
    )


def simplify_tracks(
    points: DataFrame, tolerance: float = 0.01, max_points: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the points that preserve each track's shape to within ``tolerance``, a planar distance in degrees.

    Out-of-range points are dropped first. Distance ties go to the earliest point. ``max_points`` limits the size of
    the spans a task holds in memory and does not affect the result.
    """
    if tolerance < 0 or max_points < 2:
        raise ValueError(
            "the tolerance cannot be negative, and a task must hold at least two points"
        )
    threshold = float(np.rint(tolerance * _UNITS_PER_DEGREE))
    points = filter_valid_points(points).select(_COLUMNS)
    spans = _assign_bounded_spans(points, threshold, max_points)
    return map_whole_groups(
        spans,
        [*TRACK_KEY, "_span"],
        "line_no",
        partial(_simplify_spans, threshold),
        points.schema,
    )
