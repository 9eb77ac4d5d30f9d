"""Quality checks and climate extreme indices for daily observations.

Observations are aggregated to one row per station, element and date before partitioning by station, so the size of
every window partition is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.operators.climate import (
    PRCP,
    TENTHS_PER_UNIT,
    TMAX,
    TMIN,
    filter_elements,
    element_value,
)
from skyalmanac.plans.days import daily_series

TEMPERATURES = (TMAX, TMIN, "TAVG")
AMOUNTS = (PRCP, "SNWD")
# Quality check thresholds. Temperatures and spreads are in tenths of °C.
VALID_TEMPERATURE_RANGE = (-900, 600)
MIN_STUCK_RUN_LENGTH = 20
OUTLIER_SPREADS = 7
OUTLIER_MIN_ROWS = 20
MIN_SPREAD = 10
# Thresholds for the extreme indices. Precipitation is in tenths of mm.
HOT_PERCENTILE = 90
WARM_SPELL_DAYS = 6
WET_SPELL_DAYS = 5
DRY_DAY_THRESHOLD = 10


def _with_run_length(
    df: DataFrame, output_col: str, position: Column, *group_cols: str
) -> DataFrame:
    """Add each row's run length. A run is a station's rows at consecutive positions with equal ``group_cols``."""
    # Gaps and islands: position minus row number is constant within a run.
    run_id = position - F.row_number().over(
        Window.partitionBy("station_id", *group_cols).orderBy("obs_date")
    )
    run_length = F.count("*").over(
        Window.partitionBy("station_id", *group_cols, "_run")
    )
    return df.withColumn("_run", run_id).withColumn(output_col, run_length).drop("_run")


def screen_daily_obs(obs: DataFrame) -> DataFrame:
    """Return the maximum value per station, date and element, with the first matching ``quality_flag``.

    In order, the flags are ``impossible`` (out of range), ``stuck`` (temperature repeated over many consecutive rows),
    ``outlier`` (temperature too many median absolute deviations from its calendar month's median), ``inverted`` (daily
    minimum exceeds the maximum) and ``ok``. Every check uses all rows, including those flagged by other checks.
    """
    value = F.col("obs_value")
    element = F.col("element_code")
    daily = daily_series(obs, ["station_id", "element_code"], obs_value=("max", value))
    row_no = F.row_number().over(
        Window.partitionBy("station_id", "element_code").orderBy("obs_date")
    )
    by_month = Window.partitionBy("station_id", "element_code", F.month("obs_date"))
    by_date = Window.partitionBy("station_id", "obs_date")
    daily = _with_run_length(daily, "_repeats", row_no, "element_code", "obs_value")
    daily = daily.withColumn("_distance", F.abs(value - F.median(value).over(by_month)))

    is_temperature = element.isin(*TEMPERATURES)
    is_far = F.col("_distance") > OUTLIER_SPREADS * F.greatest(
        F.median("_distance").over(by_month), F.lit(MIN_SPREAD)
    )
    is_inverted = F.max(element_value(TMIN)).over(by_date) > F.max(
        element_value(TMAX)
    ).over(by_date)
    flag = (
        F.when(is_temperature & ~value.between(*VALID_TEMPERATURE_RANGE), "impossible")
        .when(element.isin(*AMOUNTS) & (value < 0), "impossible")
        .when(is_temperature & (F.col("_repeats") >= MIN_STUCK_RUN_LENGTH), "stuck")
        .when(
            is_temperature & is_far & (F.count("*").over(by_month) >= OUTLIER_MIN_ROWS),
            "outlier",
        )
        .when(element.isin(TMAX, TMIN) & is_inverted, "inverted")
        .otherwise("ok")
    )
    return daily.select(
        "station_id",
        "obs_date",
        "element_code",
        "obs_value",
        flag.alias("quality_flag"),
    )


def _with_precipitation_spells(daily: DataFrame) -> DataFrame:
    """Add ``wet_spell`` (trailing five-day total) and ``dry_spell`` (consecutive dry days to date, reset each year)."""
    window = Window.partitionBy("station_id").orderBy("obs_date")
    prcp = F.col("prcp")

    def has_preceding_days(count: int) -> Column:
        return F.datediff("obs_date", F.lag("obs_date", count).over(window)) == count

    lagged_prcp = [
        F.lag(prcp, offset).over(window) for offset in range(1, WET_SPELL_DAYS)
    ]
    follows_dry_day = (
        has_preceding_days(1)
        & (lagged_prcp[0] < DRY_DAY_THRESHOLD)
        & (F.dayofyear("obs_date") > 1)
    )
    daily = daily.withColumns(
        {
            "wet_spell": F.when(
                has_preceding_days(len(lagged_prcp)),
                sum(lagged_prcp, prcp.cast("long")),
            ),
            "_start": F.when(follows_dry_day, None).otherwise(F.col("obs_date")),
        }
    )
    spell_start = F.max("_start").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dry_spell = (prcp < DRY_DAY_THRESHOLD).cast("int") * (
        F.datediff("obs_date", spell_start) + 1
    )
    return daily.withColumn("dry_spell", dry_spell).drop("_start")


def _is_hot() -> Column:
    """Check whether ``tmax`` ranks at or above ``HOT_PERCENTILE`` for its station and month; null if it is missing."""
    by_month = Window.partitionBy("station_id", "obs_month").orderBy(
        F.asc_nulls_last("tmax")
    )
    cooler_days = F.when(F.col("tmax").isNotNull(), F.rank().over(by_month) - 1)
    observed_days = F.count("tmax").over(
        by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return 100 * cooler_days >= HOT_PERCENTILE * observed_days


def climate_extremes(obs: DataFrame) -> DataFrame:
    """Compute annual hot days, warm spells, peak precipitation and the longest dry spell, sorted by station and year.

    A day is hot if at least 90% of the station's days in that calendar month, across all years, are cooler. Warm spells
    and five-day totals can span years; dry spells cannot. A metric is null if its element has no data that year.
    """
    aggregations = {
        "tmax": ("max", element_value(TMAX)),
        "prcp": ("max", element_value(PRCP)),
    }
    daily = daily_series(
        filter_elements(obs, TMAX, PRCP), ["station_id"], **aggregations
    )
    daily = _with_precipitation_spells(daily).withColumn(
        "obs_month", F.month("obs_date")
    )
    daily = daily.withColumns(
        {"obs_year": F.year("obs_date"), "hot": _is_hot().cast("int")}
    )
    # Only hot days can be part of a warm spell, so collapse each year's other days into one row with a null date.
    rows = daily.groupBy(
        "station_id",
        "obs_year",
        F.when(F.col("hot") == 1, F.col("obs_date")).alias("obs_date"),
    ).agg(
        *[F.max(name).alias(name) for name in ("hot", "prcp", "wet_spell", "dry_spell")]
    )
    rows = _with_run_length(rows, "hot_run", F.unix_date("obs_date"), "hot")
    yearly = rows.groupBy("station_id", "obs_year").agg(
        F.sum("hot").cast("int").alias("hot_days"),
        F.sum(F.col("hot") * (F.col("hot_run") >= WARM_SPELL_DAYS).cast("int"))
        .cast("int")
        .alias("warm_spell_days"),
        (F.max("prcp") / TENTHS_PER_UNIT).alias("max_1day_mm"),
        (F.max("wet_spell") / TENTHS_PER_UNIT).alias("max_5day_mm"),
        F.max("dry_spell").alias("longest_dry_days"),
    )
    # A sort reads its input twice, first to sample range bounds. Shuffling here avoids recomputing the daily rows.
    return yearly.hint("rebalance", "station_id", "obs_year").orderBy(
        "station_id", "obs_year"
    )
