"""Climate time series from daily observations.

Observations are in long format: one row per ``station_id``, ``obs_date`` and ``element_code``, with ``obs_value`` in
tenths of a degree Celsius or of a millimetre. ``by`` sets the grouping columns: station by default, place for the
pooled rows of ``station_observations``, or empty for a global aggregate.

Sums and means include duplicate rows. Where a single value per date is needed, the maximum is used.
Moving averages use row-based frames, so they span gaps and are truncated at the ends of a series. Window functions
only run on aggregated rows, at most one per day of year or per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import in_year
from skyalmanac.functions.measures import safe_corr
from skyalmanac.plans.days import aggregate_per_day

TMAX, TMIN, PRCP = "TMAX", "TMIN", "PRCP"
TENTHS_PER_UNIT = 10
PER_STATION = ("station_id",)

# Window frame bounds, as row offsets, for the 21-day and 20-year moving averages.
SEASON_FRAME = (-10, 10)
TREND_FRAME = (-9, 10)


def filter_elements(obs: DataFrame, *elements: str) -> DataFrame:
    """Filter observations to the given element codes."""
    return obs.filter(F.col("element_code").isin(*elements))


def element_value(element: str) -> Column:
    """Return ``obs_value`` for rows of the given element and null otherwise."""
    return F.when(F.col("element_code") == element, F.col("obs_value"))


def _year() -> Column:
    return F.year("obs_date").alias("obs_year")


def daily_tmax(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Return the daily maximum temperature as ``tmax``, in tenths of a degree Celsius."""
    return aggregate_per_day(
        filter_elements(obs, TMAX), by, tmax=("max", F.col("obs_value"))
    )


def daily_extremes(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Return daily ``tmax`` and ``tmin`` in tenths of a degree Celsius, with null for missing values."""
    return aggregate_per_day(
        filter_elements(obs, TMAX, TMIN),
        by,
        tmax=("max", element_value(TMAX)),
        tmin=("max", element_value(TMIN)),
    )


def daily_temperature(
    obs: DataFrame, year: int | None = None, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Return daily maximum and minimum temperatures in wide format, with null for missing values."""
    if year is not None:
        obs = obs.filter(in_year(F.col("obs_date"), year))
    return daily_extremes(obs, by).select(
        *by,
        "obs_date",
        F.dayofyear("obs_date").alias("day_of_year"),
        (F.col("tmax") / TENTHS_PER_UNIT).alias("tmax_c"),
        (F.col("tmin") / TENTHS_PER_UNIT).alias("tmin_c"),
    )


def yearly_precipitation(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Compute total precipitation per year, in mm. Incomplete years are not extrapolated."""
    return (
        filter_elements(obs, PRCP)
        .groupBy(*by, _year())
        .agg((F.sum("obs_value") / TENTHS_PER_UNIT).alias("precip_mm"))
    )


def yearly_temperature(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Compute the mean maximum and minimum temperature per year, averaging each element independently."""
    return (
        filter_elements(obs, TMAX, TMIN)
        .groupBy(*by, _year())
        .agg(
            (F.avg(element_value(TMAX)) / TENTHS_PER_UNIT).alias("avg_tmax_c"),
            (F.avg(element_value(TMIN)) / TENTHS_PER_UNIT).alias("avg_tmin_c"),
        )
    )


def _mean_tmax(obs: DataFrame, by: Sequence[str], period: Column) -> DataFrame:
    return (
        filter_elements(obs, TMAX)
        .groupBy(*by, period)
        .agg((F.avg("obs_value") / TENTHS_PER_UNIT).alias("avg_tmax_c"))
    )


def day_of_year_tmax(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Compute mean TMAX per day of year (1 to 366) across all years. Leap years are not realigned."""
    return _mean_tmax(obs, by, F.dayofyear("obs_date").alias("day_of_year"))


def smoothed_day_of_year_tmax(
    obs: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Compute mean TMAX per day of year with a centred 21-row moving average, which does not wrap at year end."""
    window_spec = (
        Window.partitionBy(*by).orderBy("day_of_year").rowsBetween(*SEASON_FRAME)
    )
    return day_of_year_tmax(obs, by).withColumn(
        "smoothed_tmax_c", F.avg("avg_tmax_c").over(window_spec)
    )


def _tmax_trend(*partition_cols: Column | str) -> Column:
    return F.avg("avg_tmax_c").over(
        Window.partitionBy(*partition_cols)
        .orderBy("obs_year")
        .rowsBetween(*TREND_FRAME)
    )


def tmax_trend(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Compute yearly mean TMAX with a moving average over the current, 9 preceding and 10 following rows."""
    return _mean_tmax(obs, by, _year()).withColumn("tmax_trend_c", _tmax_trend(*by))


def yearly_temperature_corr(
    obs: DataFrame, by: Sequence[str] = PER_STATION
) -> DataFrame:
    """Compute the yearly count of dates with both TMIN and TMAX, and their correlation (null if undefined)."""
    tmin, tmax = F.col("tmin_c"), F.col("tmax_c")
    return (
        daily_temperature(obs, by=by)
        .groupBy(*by, _year())
        .agg(
            F.count(tmin + tmax).alias("pair_count"),
            safe_corr(tmin, tmax).alias("tmin_tmax_corr"),
        )
    )


def yearly_climate(obs: DataFrame, by: Sequence[str] = PER_STATION) -> DataFrame:
    """Compute yearly precipitation, mean temperatures, trend and correlation in a single scan."""
    daily_stats = (
        filter_elements(obs, TMAX, TMIN, PRCP)
        .groupBy(*by, "obs_date")
        .agg(
            F.sum(element_value(PRCP)).alias("sum_PRCP"),
            *[
                agg_func(element_value(element)).alias(f"{name}_{element}")
                for element in (TMAX, TMIN)
                for name, agg_func in (
                    ("sum", F.sum),
                    ("count", F.count),
                    ("max", F.max),
                )
            ],
        )
    )

    def element_mean(element: str) -> Column:
        return (
            F.try_divide(F.sum(f"sum_{element}"), F.sum(f"count_{element}"))
            / TENTHS_PER_UNIT
        )

    yearly_stats = daily_stats.groupBy(*by, _year()).agg(
        (F.sum("sum_PRCP") / TENTHS_PER_UNIT).alias("precip_mm"),
        element_mean(TMAX).alias("avg_tmax_c"),
        element_mean(TMIN).alias("avg_tmin_c"),
        safe_corr(F.col("max_TMIN"), F.col("max_TMAX")).alias("tmin_tmax_corr"),
    )
    # Put years without TMAX in a separate window partition so they do not take up rows in the frame.
    trend = _tmax_trend(*by, F.col("avg_tmax_c").isNull()).alias("tmax_trend_c")
    return yearly_stats.select(
        *by,
        "obs_year",
        "precip_mm",
        "avg_tmax_c",
        "avg_tmin_c",
        trend,
        "tmin_tmax_corr",
    )


def monthly_tmax(obs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count (``days``) and mean (``mean_c``) of daily maximum temperatures per year and month."""
    return (
        daily_tmax(obs, by)
        .groupBy(*by, _year(), F.month("obs_date").alias("obs_month"))
        .agg(
            F.count("*").alias("days"),
            (F.avg("tmax") / TENTHS_PER_UNIT).alias("mean_c"),
        )
    )


def warming_rate(monthly_df: DataFrame, min_years: int = 10) -> DataFrame:
    """Fit each station's trend in degrees Celsius per decade from ``obs_year``, ``obs_month``, ``days`` and ``mean_c``.

    Uses day-weighted least squares with calendar-month fixed effects, so a shift in seasonal coverage does not create
    a spurious trend. This is equivalent to a simple regression on the year after centring it within each month.
    """
    days, year = F.col("days"), F.col("obs_year")
    month_window = Window.partitionBy("station_id", "obs_month")
    mean_year = F.sum(days * year).over(month_window) / F.sum(days).over(month_window)
    centred_df = monthly_df.repartition("station_id").withColumn(
        "_offset", year - mean_year
    )
    offset = F.col("_offset")
    trends = centred_df.groupBy("station_id").agg(
        F.count_distinct(year).cast("int").alias("year_count"),
        F.sum(days).alias("day_count"),
        F.try_divide(
            10 * F.sum(days * offset * F.col("mean_c")), F.sum(days * offset * offset)
        ).alias("warming_c_per_decade"),
    )
    return trends.filter(
        (F.col("year_count") >= min_years) & F.col("warming_c_per_decade").isNotNull()
    )


def station_warming_rate(obs: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute the :func:`warming_rate` of daily TMAX for stations with data in at least ``min_years`` years."""
    return warming_rate(monthly_tmax(obs, PER_STATION), min_years)


def country_temperature_anomaly(
    obs: DataFrame, min_days: int = 20, min_months: int = 2
) -> DataFrame:
    """Compute each country's yearly maximum temperature anomaly, averaged over its stations.

    Each station is compared with its own normal for the calendar month, so changes in station or seasonal coverage do
    not bias the result. A monthly mean requires ``min_days`` days, and a normal requires ``min_months`` monthly means.
    """
    station_keys = ("country_code", "station_id")
    monthly_df = (
        monthly_tmax(obs, station_keys)
        .filter(F.col("days") >= min_days)
        .repartition(*station_keys)
    )
    month_window = Window.partitionBy(*station_keys, "obs_month")
    normal = F.when(
        F.count("*").over(month_window) >= min_months,
        F.avg("mean_c").over(month_window),
    )
    anomalies = monthly_df.withColumn("departure_c", F.col("mean_c") - normal).filter(
        F.col("departure_c").isNotNull()
    )
    return (
        anomalies.groupBy(*station_keys, "obs_year")
        .agg(F.avg("departure_c").alias("departure_c"))
        .groupBy("country_code", "obs_year")
        .agg(
            F.count("*").alias("station_count"), F.avg("departure_c").alias("anomaly_c")
        )
    )


def temperature_quantiles(
    obs: DataFrame, percentiles: Sequence[int] = (5, 50, 95), accuracy: int = 1000
) -> DataFrame:
    """Compute approximate TMAX quantiles (``p05`` etc.) per country and calendar month, in tenths of a degree Celsius.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "obs_value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_elements(obs, TMAX)
        .groupBy("country_code", F.month("obs_date").alias("obs_month"))
        .agg(
            F.count("*").alias("value_count"),
            *[
                quantiles[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
