"""Packing of daily values into weekly or monthly rows to reduce shuffle volume.

Archives store a station's days contiguously, so aggregating into one array per week or month shuffles a fraction of
the rows that grouping by date would. A *packed month* has ``month_start`` and ``day_values``, an array with nulls for
days that have no value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.plans.lineage import checkpoint_with_parallelism
from skyalmanac.plans.parallel import task_count

MAX_DAYS = 31
# A task holds the weekly aggregates for all of its input rows in memory.
PACKED_ROWS_PER_TASK = 2_000_000
# Each window over a series buffers its own sorted copy of the task's rows.
SERIES_ROWS_PER_TASK = 500_000
_WEEK = 7


def for_each_day(sql_template: str, days: int = MAX_DAYS) -> Column:
    """Build an array by expanding ``sql_template`` for each ``{day}`` from 1 to ``days``.

    A single SQL string is faster to build than many Column objects.
    """
    return F.expr(
        f"array({', '.join(sql_template.format(day=day) for day in range(1, days + 1))})"
    )


def _pack_weeks(
    df: DataFrame,
    count: int,
    by: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    days_df = df.select(
        *by,
        "obs_date",
        F.dayofweek("obs_date").alias("_day"),
        *[column.alias(name) for name, (_, column) in aggregates.items()],
    )
    fields = ", ".join(
        f"{function}(if(_day = {{day}}, {name}, null)) AS {name}"
        for name, (function, _) in aggregates.items()
    )
    weeks_df = days_df.groupBy(
        *by, F.date_sub("obs_date", F.col("_day") - 1).alias("_week_start")
    ).agg(for_each_day(f"struct({fields})", _WEEK).alias("_days"))
    return checkpoint_with_parallelism(weeks_df, count // PACKED_ROWS_PER_TASK + 1)


def _unpack_weeks(
    weeks_df: DataFrame, by: Sequence[str], names: list[str]
) -> DataFrame:
    days_df = weeks_df.select(
        *by, "_week_start", F.posexplode_outer("_days").alias("_days_before", "_values")
    )
    obs_date = F.date_add("_week_start", "_days_before").alias("obs_date")
    return days_df.select(*by, obs_date, "_values.*").dropna(how="all", subset=names)


def aggregate_per_day(
    df: DataFrame, by: Sequence[str], **aggregates: tuple[str, Column]
) -> DataFrame:
    """Group by ``by`` and ``obs_date``, shuffling one row per week. Dates where every aggregate is null are dropped.

    Each aggregate is a pair of a SQL function name, such as ``max``, and its input column.
    """
    return _unpack_weeks(
        _pack_weeks(df, df.count(), by, aggregates), by, list(aggregates)
    )


def daily_series(
    df: DataFrame, by: Sequence[str], **aggregates: tuple[str, Column]
) -> DataFrame:
    """Aggregate like :func:`aggregate_per_day`, partitioning the result by the first column of ``by``.

    The partition count scales with the row count. Shuffle size would be misleading because series compress very well.
    """
    count = df.count()
    num_partitions = max(task_count(df.sparkSession), count // SERIES_ROWS_PER_TASK + 1)
    return _unpack_weeks(
        _pack_weeks(df, count, by, aggregates).repartition(num_partitions, by[0]),
        by,
        list(aggregates),
    )


def pack_months(obs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack ``obs_value`` into monthly arrays by ``obs_date``, keeping the maximum if a date has several values."""
    return (
        obs_df.withColumn("_day", F.dayofmonth("obs_date"))
        .groupBy(*by, F.date_sub("obs_date", F.col("_day") - 1).alias("month_start"))
        .agg(for_each_day("max(if(_day = {day}, obs_value, null))").alias("day_values"))
    )


def unpack_months(months_df: DataFrame) -> DataFrame:
    """Explode packed months into one row per non-null day, with ``obs_day``, ``obs_date`` and ``obs_value``."""
    # posexplode_outer stops Spark from evaluating the array a second time just to check whether it is empty.
    days_df = months_df.select(
        "*", F.posexplode_outer("day_values").alias("_days_before", "obs_value")
    )
    return (
        days_df.filter(F.col("obs_value").isNotNull())
        .withColumns(
            {
                "obs_day": F.col("_days_before") + 1,
                "obs_date": F.date_add("month_start", "_days_before"),
            }
        )
        .drop("month_start", "day_values", "_days_before")
    )
