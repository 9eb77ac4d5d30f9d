"""Detect and correct level shifts in maximum temperature series using neighbouring stations as a reference.

Weather and climate affect all stations in a region, while a relocation or instrument change affects only one. Each
station's monthly means are compared with the mean anomaly of the other stations in its region, and a persistent step
in the difference is a breakpoint. Anomalies are then recomputed from the adjusted series and every station is retested.

If no neighbour has data, the region expands until one does. Distant stations are less correlated, so the coefficient
on their anomaly and the residual noise are estimated from the whole network. Noisier months get less weight in the test.

There is no pairwise station join: anomalies are summed per region, and each station's test reads only its own rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyalmanac.functions.geo import grid_cell, is_valid_coordinate, to_cartesian
from skyalmanac.operators.climate import TENTHS_PER_UNIT, daily_tmax, warming_rate
from skyalmanac.plans.batches import map_whole_groups
from skyalmanac.plans.grid import with_neighbour_cells
from skyalmanac.plans.lineage import checkpoint

# In tenths of °C. Air temperatures outside this range have never been recorded on Earth.
PLAUSIBLE_TMAX = (-900, 600)
# Anomalies are clipped to this magnitude to limit the effect of a faulty month on neighbouring stations.
_MAX_ANOMALY_C = 6
# Prior weight, in months, that shrinks a station's noise estimate towards the network-wide estimate.
_PRIOR_MONTHS = 24
_FIT_COLUMNS = (
    "anomaly_c double, adjustment_c double, is_break boolean, is_tested boolean"
)


@dataclass(frozen=True)
class BreakRules:
    """Thresholds for monthly completeness, reference regions and breakpoint detection."""

    min_days: int = 20
    """Minimum number of observed days for a monthly mean."""
    region_km: float = 400.0
    """A station's region includes all stations within half this distance and none beyond roughly twice it."""
    doublings: int = 5
    """Maximum number of times a region is doubled in a month with too few stations. The default spans the globe."""
    min_stations: int = 2
    """Minimum stations per region. With two, more months are compared, but a shift may be attributed to both."""
    min_months: int = 6
    """Minimum number of compared months on each side of a breakpoint."""
    min_shift_c: float = 1.0
    min_t_value: float = 3.0
    """A breakpoint requires a shift of at least ``min_shift_c`` and at least this many standard errors."""
    passes: int = 3


def _monthly_means(obs: DataFrame, min_days: int) -> DataFrame:
    """Average daily maxima per station and month, trimming the highest and lowest values as possible spikes."""
    daily = daily_tmax(obs.filter(F.col("obs_value").between(*PLAUSIBLE_TMAX)))
    trimmed_mean = (
        F.try_divide(F.sum("tmax") - F.min("tmax") - F.max("tmax"), F.count("*") - 2)
        / TENTHS_PER_UNIT
    )
    return (
        daily.groupBy("station_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(F.count("*").alias("day_count"), trimmed_mean.alias("tmax_c"))
        .filter(F.col("day_count") >= max(min_days, 3))
    )


def _is_inlier(difference: np.ndarray) -> np.ndarray:
    """Return a mask that is False for isolated months far from the rolling median, e.g. due to a stuck sensor."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(difference, 2, "reflect"), 5
    )
    deviation = np.abs(difference - np.median(windows, axis=1))
    return deviation <= 1 + 6 * np.median(deviation)


def _find_change_points(
    season: np.ndarray, difference: np.ndarray, scale: np.ndarray, rules: BreakRules
) -> list[int]:
    """Return the indices of level shifts in a series, controlling for its seasonal cycle.

    Forward selection adds the best step to a least-squares fit while it is significant. Cumulative sums of the
    residuals and the fit's orthonormal basis score all positions at once. ``scale`` is each month's inverse noise.
    """
    count = len(difference)
    positions = np.arange(1, count + 1)
    breaks: list[int] = []
    while True:
        is_candidate = (
            np.abs(positions[:, None] - [0, *breaks, count]).min(axis=1)
            >= rules.min_months
        )
        if not is_candidate.any():
            return breaks
        basis, _ = np.linalg.qr(
            np.column_stack([season, *[positions <= index for index in breaks]])
            * scale[:, None]
        )
        residual = difference * scale - basis @ (basis.T @ (difference * scale))
        leverage = np.maximum(
            np.cumsum(scale**2)
            - (np.cumsum(basis * scale[:, None], axis=0) ** 2).sum(axis=1),
            1e-9,
        )
        shift = np.cumsum(residual * scale) / leverage
        # A step is confounded with the seasonal cycle when the segments on either side cover different seasons.
        gain = np.where(
            is_candidate & (leverage >= scale.min() ** 2), shift * shift * leverage, -1
        )
        best = int(gain.argmax())
        variance = (residual @ residual - gain[best] + _PRIOR_MONTHS) / (
            count - basis.shape[1] - 1 + _PRIOR_MONTHS
        )
        if (
            abs(shift[best]) < rules.min_shift_c
            or gain[best] < rules.min_t_value**2 * variance
        ):
            return breaks
        breaks.append(best + 1)


def _fit_station(
    season: np.ndarray,
    tmax: np.ndarray,
    reference: np.ndarray,
    noise: np.ndarray,
    rules: BreakRules,
) -> tuple:
    """Fit a seasonal cycle and breakpoints to one station's difference from its regional reference.

    Returns four monthly arrays: the remaining anomaly, the adjustment, whether a new level starts, and whether the
    station had enough compared months to be tested.
    """
    month_idx = np.arange(len(tmax))
    fit_idx = month_idx[~np.isnan(reference)]
    difference = tmax - np.nan_to_num(reference)
    breaks = month_idx[:0]
    if is_tested := len(fit_idx) >= 2 * rules.min_months:
        seasonal_cycle = (
            season[fit_idx]
            @ np.linalg.lstsq(season[fit_idx], difference[fit_idx], rcond=None)[0]
        )
        fit_idx = fit_idx[_is_inlier(difference[fit_idx] - seasonal_cycle)]
        scale = 1 / noise[fit_idx]
        breaks = fit_idx[
            _find_change_points(season[fit_idx], difference[fit_idx], scale, rules)
        ]
    else:
        fit_idx = month_idx
        scale = np.ones(len(month_idx))

    is_before_break = month_idx[:, None] < breaks
    design_matrix = np.column_stack([season, is_before_break])
    coeffs = np.linalg.lstsq(
        design_matrix[fit_idx] * scale[:, None], difference[fit_idx] * scale, rcond=None
    )[0]
    adjustment = 0.0 - is_before_break @ coeffs[season.shape[1] :]
    return (
        tmax - design_matrix @ coeffs,
        adjustment,
        np.isin(month_idx, breaks),
        np.full(len(month_idx), is_tested),
    )


def _fit_stations(
    rules: BreakRules, monthly: pa.Table, group_starts: np.ndarray
) -> pa.Table:
    angle = monthly["month_start"].to_numpy().astype("datetime64[M]").astype(int) * (
        2 * np.pi / 12
    )
    season = np.column_stack([np.ones(len(monthly)), np.cos(angle), np.sin(angle)])
    columns = [
        monthly[name].to_numpy() for name in ("detrended_c", "regional_c", "noise_c")
    ]
    series = [np.split(values, group_starts[1:]) for values in (season, *columns)]
    fits = [_fit_station(*station_arrays, rules) for station_arrays in zip(*series)]
    for name, values in zip(
        ("anomaly_c", "adjustment_c", "is_break", "is_tested"), zip(*fits)
    ):
        monthly = monthly.append_column(name, [np.concatenate(values)])
    return monthly


def _fit(monthly: DataFrame, rules: BreakRules) -> DataFrame:
    """Test each station for breakpoints against its ``regional_c``. Group size is bounded by the date range."""
    schema = StructType([*monthly.schema, *StructType.fromDDL(_FIT_COLUMNS)])
    return map_whole_groups(
        monthly, ["station_id"], "month_start", partial(_fit_stations, rules), schema
    )


def _detrend(monthly: DataFrame) -> DataFrame:
    """Add ``detrended_c``, the temperature minus the network-wide linear trend.

    Without detrending, a short recent record would have a warm-biased baseline. Its long-running neighbours would
    appear to shift upwards when it starts, and adjusting them would remove real warming.
    """
    year = F.year("month_start")
    group_sums = monthly.groupBy("station_id", F.month("month_start")).agg(
        F.regr_sxy("tmax_c", year).alias("_sxy"),
        F.regr_sxx("tmax_c", year).alias("_sxx"),
    )
    # Round the slope so it does not depend on floating-point summation order.
    slope = group_sums.select(
        F.zeroifnull(F.try_divide(F.sum("_sxy"), F.sum("_sxx"))).cast("decimal(9,4)")
    ).first()[0]
    return monthly.withColumn("detrended_c", F.col("tmax_c") - float(slope) * year)


def _regional_sums(fitted: DataFrame, rules: BreakRules) -> DataFrame:
    """Sum anomalies over the smallest surrounding region with enough stations, per grid cell (``spot``) and month.

    Shuffle size is bounded by the grid size and date range. A region's ``side`` is measured in grid cells.
    """
    sum_cols = ["region_stations", "region_tenths"]
    located = fitted.dropna(subset="spot")
    cells = located.groupBy("spot", "month_start").agg(
        F.count("*").alias("n"), F.sum("tenths").alias("sum")
    )
    cells = cells.withColumn(
        "side",
        F.explode(F.lit([2 << doubling for doubling in range(rules.doublings + 1)])),
    )
    # A region consists of the eight cubes around a grid vertex, so each cube belongs to eight regions.
    exploded = with_neighbour_cells(
        cells, "region", grid_cell(F.col("spot"), F.col("side")), 0, 1
    )
    region_key = ["side", "region", "month_start"]
    regions = exploded.groupBy(region_key).sum("n", "sum").toDF(*region_key, *sum_cols)
    nearest = cells.withColumn(
        "region", grid_cell(F.col("spot"), F.col("side"), shift=0.5)
    )
    candidates = nearest.join(
        regions.filter(F.col("region_stations") >= max(rules.min_stations, 2)),
        region_key,
    )
    smallest_region_aggs = [
        F.min_by(name, "side").alias(name) for name in ["side", *sum_cols]
    ]
    return candidates.groupBy("spot", "month_start").agg(*smallest_region_aggs)


def _with_regional_reference(fitted: DataFrame, rules: BreakRules) -> DataFrame:
    """Add ``regional_c``, the anomaly that the other stations lead to expect, and the ``noise_c`` that this leaves.

    Both come from a regression over the whole network, for each size of region and for one, two or more neighbours.
    """
    clipped = F.least(
        F.greatest("anomaly_c", F.lit(-_MAX_ANOMALY_C)), F.lit(_MAX_ANOMALY_C)
    )
    fitted = checkpoint(
        fitted.withColumn("tenths", F.rint(clipped * TENTHS_PER_UNIT)).drop("anomaly_c")
    )
    with_sums = checkpoint(
        fitted.join(_regional_sums(fitted, rules), ["spot", "month_start"], "left")
    )
    with_sums = with_sums.withColumn(
        "neighbours", F.least(F.col("region_stations") - 1, F.lit(3))
    )

    anomaly = F.col("tenths") / TENTHS_PER_UNIT
    others_mean = (F.col("region_tenths") / TENTHS_PER_UNIT - anomaly) / (
        F.col("region_stations") - 1
    )
    slope = F.least(
        F.greatest(
            F.try_divide(F.sum(anomaly * others_mean), F.sum(others_mean**2)), F.lit(0)
        ),
        F.lit(1),
    )
    variance = (
        F.avg(anomaly**2)
        - 2 * slope * F.avg(anomaly * others_mean)
        + slope**2 * F.avg(others_mean**2)
    )
    noise = F.sqrt(F.greatest(variance, F.lit(TENTHS_PER_UNIT**-2)))
    # Small enough to broadcast: three rows per region size.
    regression_params = with_sums.groupBy("side", "neighbours").agg(
        F.round(slope, 2).alias("share"), F.round(noise, 2).alias("noise_c")
    )
    with_params = with_sums.join(
        F.broadcast(regression_params), ["side", "neighbours"], "left"
    )
    return with_params.withColumn("regional_c", others_mean * F.col("share"))


def homogenize_tmax(
    obs: DataFrame, stations: DataFrame, rules: BreakRules = BreakRules()
) -> DataFrame:
    """Return raw and homogenized monthly mean maximum temperatures per station.

    ``adjustment_c`` aligns each month with the station's latest segment, and ``is_break`` marks the first month after
    a level shift. ``region_stations`` is the number of stations in that month's region, including the station itself.
    Stations without valid coordinates or enough compared months are left unadjusted, with ``is_tested`` false.
    """
    lat, lon = F.col("lat"), F.col("lon")
    cell = grid_cell(to_cartesian(lat, lon), rules.region_km / 2).alias("spot")
    station_cells = stations.filter(is_valid_coordinate(lat, lon)).select(
        "station_id", cell
    )
    monthly = _detrend(
        checkpoint(
            _monthly_means(obs, rules.min_days).join(
                station_cells, "station_id", "left"
            )
        )
    )
    # The initial fit has no regional reference; it only removes each station's seasonal cycle.
    fitted = _fit(
        monthly.withColumns(
            dict.fromkeys(["regional_c", "noise_c"], F.lit(None).cast("double"))
        ),
        rules,
    )
    for _ in range(max(rules.passes, 1)):
        fitted = _fit(
            _with_regional_reference(
                fitted.select(*monthly.columns, "anomaly_c"), rules
            ),
            rules,
        )
    return fitted.select(
        "station_id",
        "month_start",
        "day_count",
        "tmax_c",
        "adjustment_c",
        (F.col("tmax_c") + F.col("adjustment_c")).alias("homogenized_tmax_c"),
        "is_break",
        "is_tested",
        F.zeroifnull("region_stations").alias("region_stations"),
    )


def homogenized_warming_rate(homogenized: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute each station's trend in °C per decade from the output of :func:`homogenize_tmax`.

    ``is_tested`` and ``compared_share`` (the fraction of months with a reference) indicate how detectable a shift was.
    """
    homogenized = checkpoint(homogenized)
    has_reference = (F.col("region_stations") > 0).cast("int")
    coverage = homogenized.groupBy("station_id", "is_tested").agg(
        F.avg(has_reference).alias("compared_share")
    )
    monthly = homogenized.select(
        "station_id",
        F.year("month_start").alias("obs_year"),
        F.month("month_start").alias("obs_month"),
        F.col("day_count").alias("days"),
        F.col("homogenized_tmax_c").alias("mean_c"),
    )
    return warming_rate(monthly, min_years).join(coverage, "station_id")
