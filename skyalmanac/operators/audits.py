"""Data quality checks for weather deliveries and stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.operators.climate import PRCP, TMAX, TMIN, element_value
from skyalmanac.operators.sets import bounded_cross_join
from skyalmanac.plans.days import daily_series
from skyalmanac.plans.lineage import checkpoint


def daily_quality_audit(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Count duplicates (e.g. from repeated appends) and invalid values for each listed or observed station.

    ``surplus_rows`` counts extra rows for a date and element, ``conflicting_keys`` counts date-element keys with
    differing values, and ``inverted_days`` counts days where the minimum temperature exceeds the maximum.
    """
    value = F.col("obs_value")
    key_stats = daily_series(
        obs,
        ["station_id", "element_code"],
        copies=("sum", F.lit(1)),
        lowest=("min", value),
        highest=("max", value),
        negatives=("sum", F.when(element_value(PRCP) < 0, 1)),
    )
    tmin, tmax = (
        F.max(F.when(F.col("element_code") == element, F.col("highest")))
        for element in (TMIN, TMAX)
    )
    metrics = {
        "row_count": F.sum("copies"),
        "surplus_rows": F.sum(F.col("copies") - 1),
        "conflicting_keys": F.count_if(F.col("lowest") < F.col("highest")),
        "inverted_days": (tmin > tmax).cast("int"),
        "negative_precip_rows": F.sum("negatives"),
    }
    daily_stats = key_stats.groupBy("station_id", "obs_date").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    station_stats = daily_stats.groupBy("station_id").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    return (
        stations.select("station_id", F.lit(True).alias("is_listed"))
        .join(station_stats, "station_id", "full")
        .fillna({"is_listed": False} | dict.fromkeys(metrics, 0))
        .select("station_id", "is_listed", *metrics)
    )


def inventory_audit(inventory: DataFrame, obs: DataFrame) -> DataFrame:
    """Reconcile inventory and observed year ranges per station and element, with the result in ``verdict``.

    ``obs`` needs only ``station_id``, ``element_code`` and ``obs_year``, so monthly aggregates are sufficient.
    """
    join_keys = ["station_id", "element_code"]
    listed_df = inventory.groupBy(join_keys).agg(
        F.min("first_year").alias("listed_first"),
        F.max("last_year").alias("listed_last"),
    )
    seen_df = obs.groupBy(join_keys).agg(
        F.min("obs_year").alias("seen_first"), F.max("obs_year").alias("seen_last")
    )
    years_match = (F.col("listed_first") == F.col("seen_first")) & (
        F.col("listed_last") == F.col("seen_last")
    )
    verdict = (
        F.when(F.col("listed_first").isNull(), "not_listed")
        .when(F.col("seen_first").isNull(), "no_data")
        .when(years_match, "ok")
        .otherwise("mismatch")
    )
    return listed_df.join(seen_df, join_keys, "full").withColumn("verdict", verdict)


def station_year_grid(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``reading_count`` for every listed station and observed year, zero-filled to expose coverage gaps."""
    join_keys = ["station_id", "obs_year"]
    station_years = readings.select("station_id", F.year("obs_date").alias("obs_year"))
    counts = checkpoint(
        station_years.groupBy(join_keys).agg(F.count("*").alias("reading_count"))
    )
    grid = bounded_cross_join(
        stations.select("station_id"), counts.select("obs_year").distinct()
    )
    return (
        grid.join(counts, join_keys, "left")
        .fillna(0, "reading_count")
        .orderBy(join_keys)
    )
