"""Jobs that incrementally merge deliveries into stored tables.

A ``store_*`` job initializes a merge target from existing rows, partitioned by station and period according to its
size; merging into an empty target needs no initialization. A merge rewrites only the partitions affected by its
delivery, recovers from interruptions, and is idempotent. Merged tables retain the columns of imported tables, so every
report can run on them.
"""

import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.functions.strings import strip
from skyalmanac.jobs.quarantine import OnError, checked, quarantine_path
from skyalmanac.operators import frost, merges
from skyalmanac.session import unless_set
from skyalmanac.sources.daily import DailyObservations, DailyStations
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.hourly import HourlyReadings
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.schemas import SCHEMAS
from skyalmanac.sources.shards import SHARD_COLUMN, Sharding
from skyalmanac.sources.tables import table_path

# Each task aggregates and joins its observations packed by month.
OBSERVATIONS_PER_TASK = 1_000_000
# Each task sorts all its readings to rank them, both before and after the shuffle.
READINGS_PER_TASK = 500_000


def _table(
    spark: SparkSession, target: str, name: str, status_column: str
) -> PartitionedTable:
    """Return the table with its declared schema plus the merge status, ``merge_id`` and shard columns."""
    schema = f"{SCHEMAS[name]}, {status_column} string, merge_id bigint, {SHARD_COLUMN} string"
    return PartitionedTable(spark, table_path(target, name), schema, SHARD_COLUMN)


def _add_merge_id_and_shard(
    df: DataFrame, sharding: Sharding, merge_id: int | None = None
) -> DataFrame:
    shard = sharding.shard(
        "station_id", "obs_year" if "obs_year" in df.columns else None
    )
    return df.withColumns(
        {"merge_id": F.lit(merge_id).cast("long"), SHARD_COLUMN: shard}
    )


def _merge(
    table: PartitionedTable,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    status_column: str,
    if_untouched: str,
    count: int = 0,
    is_arranged: bool = False,
) -> DataFrame:
    """Merge changes and return the full table. ``status_column`` is ``if_untouched`` in partitions not rewritten."""
    merge_id = time.time_ns()
    sharding = table.sharding()
    sharded = _add_merge_id_and_shard(changes, sharding)
    table.merge(
        sharded,
        lambda existing, new: _add_merge_id_and_shard(
            combine(existing, new), sharding, merge_id
        ),
        count,
        is_arranged,
    )
    return table.read().withColumn(
        status_column,
        F.when(F.col("merge_id") == merge_id, F.col(status_column)).otherwise(
            if_untouched
        ),
    )


def _apply_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    on_error: OnError,
    merge_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Quarantine a delivery's malformed lines, then call ``merge_fn`` with the valid lines and the total line count."""
    lines = line_format.read(spark, source, numbered=False)
    with checked(
        lines, line_format, quarantine_path(target, line_format.table), on_error
    ) as validated:
        return merge_fn(validated.accepted, validated.counts.lines_read)


def _daily_obs_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the ``daily_obs`` table, whose observations are packed by month for shuffling and staging."""
    table = _table(spark, target, "daily_obs", "change_kind")
    return replace(
        table, unpack=merges.merged_observations, rows_per_task=OBSERVATIONS_PER_TASK
    )


def store_daily_obs(
    obs: DataFrame, target: str, sharding: Sharding | None = None
) -> None:
    """Write observations to the ``daily_obs`` table, deduplicated by key."""
    count = obs.count()
    months = _add_merge_id_and_shard(
        merges.pair_months(obs), sharding or Sharding.for_rows(count)
    )
    _daily_obs_table(obs.sparkSession, target).replace(months, count)


def merge_daily_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    line_format: DailyObservations = DailyObservations(),
) -> DataFrame:
    """Upsert station files into ``daily_obs`` and return that table, with each row's ``change_kind``."""

    def upsert(lines: DataFrame, line_count: int) -> DataFrame:
        months = merges.latest_delivered_months(line_format.months(lines))
        table = _daily_obs_table(spark, target)
        day_count = line_count * line_format.days
        return _merge(
            table,
            months,
            merges.pair_months,
            "change_kind",
            if_untouched="unchanged",
            count=day_count,
        )

    return _apply_delivery(spark, source, target, line_format, on_error, upsert)


def _daily_stations_table(spark: SparkSession, target: str) -> PartitionedTable:
    return _table(spark, target, "daily_stations", "change_kind")


def store_daily_stations(stations: DataFrame, target: str) -> None:
    """Write stations, one row per id, to the ``daily_stations`` table, trimming names to match parsed deliveries."""
    df = merges.with_station_codes(
        stations.withColumn("station_name", strip(F.col("station_name")))
    )
    df = df.withColumn("change_kind", F.lit("not_delivered"))
    _daily_stations_table(stations.sparkSession, target).replace(
        _add_merge_id_and_shard(df, Sharding())
    )


def merge_station_list(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    line_format: DailyStations = DailyStations(),
) -> DataFrame:
    """Upsert station lists into ``daily_stations`` and return that table, with each row's ``change_kind``."""

    def upsert(lines: DataFrame, _: int) -> DataFrame:
        latest = merges.latest_delivered_values(
            line_format.convert(lines), ["station_id"], merges.STATION_DETAILS
        )
        return _merge(
            _daily_stations_table(spark, target),
            latest,
            lambda existing, new: merges.with_station_codes(
                merges.merge_stations(existing, new)
            ),
            "change_kind",
            if_untouched="not_delivered",
        )

    return _apply_delivery(spark, source, target, line_format, on_error, upsert)


def _hourly_obs_table(spark: SparkSession, target: str) -> PartitionedTable:
    return replace(
        _table(spark, target, "hourly_obs", "origin"), rows_per_task=READINGS_PER_TASK
    )


def _task_sized_row_groups(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Parquet row groups at ``READINGS_PER_TASK`` rows, since scans cannot split a row group."""
    return unless_set(spark, {"parquet.block.row.count.limit": str(READINGS_PER_TASK)})


def store_hourly_obs(
    readings: DataFrame, target: str, sharding: Sharding | None = None
) -> None:
    """Write readings to the ``hourly_obs`` table, keeping the best reading per station and hour."""
    spark = readings.sparkSession
    count = readings.count()
    best_readings = _add_merge_id_and_shard(
        merges.best_readings(readings), sharding or Sharding.for_rows(count)
    )
    with _task_sized_row_groups(spark):
        _hourly_obs_table(spark, target).replace(best_readings, count)


def merge_hourly_delivery(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    line_format: HourlyReadings = HourlyReadings(),
) -> DataFrame:
    """Merge reading files into ``hourly_obs`` and return that table, with each reading's ``origin``."""

    def upsert(lines: DataFrame, line_count: int) -> DataFrame:
        readings = line_format.table_rows(lines)
        table = _hourly_obs_table(spark, target)
        combine = partial(merges.best_readings, partition=[SHARD_COLUMN])
        return _merge(
            table,
            readings,
            combine,
            "origin",
            if_untouched="stored",
            count=line_count,
            is_arranged=True,
        )

    with _task_sized_row_groups(spark):
        return _apply_delivery(spark, source, target, line_format, on_error, upsert)


def _frost_days_table(spark: SparkSession, target: str) -> PartitionedTable:
    value_columns = [
        "frost_days_before",
        "frost_days",
        "observed_days",
        *frost.CALENDAR_COLUMNS,
    ]
    schema = "station_id bigint, obs_year int, " + ", ".join(
        f"{name} bigint" for name in value_columns
    )
    return PartitionedTable(spark, table_path(target, "frost_days"), schema, "obs_year")


def store_frost_days(readings: DataFrame, target: str) -> None:
    """Write the ``frost_days`` table: day counts and the underlying frost calendar per station and year."""
    day_counts = frost.with_day_counts(frost.frost_calendars(readings))
    _frost_days_table(readings.sparkSession, target).replace(
        day_counts.withColumn("frost_days_before", F.col("frost_days"))
    )


def refresh_frost_days(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    line_format: HourlyReadings = HourlyReadings(),
) -> DataFrame:
    """Incrementally update ``frost_days`` from reading files and return it, without rescanning earlier readings.

    ``frost_days_before`` retains the count from :func:`store_frost_days` and is null for station-years added since.
    """
    table = _frost_days_table(spark, target)

    def merge_calendars(existing: DataFrame, new: DataFrame) -> DataFrame:
        unioned = existing.unionByName(new, allowMissingColumns=True)
        merged = frost.combine_calendars(
            unioned, F.max("frost_days_before").alias("frost_days_before")
        )
        return frost.with_day_counts(merged)

    def upsert(lines: DataFrame, _: int) -> DataFrame:
        table.merge(
            frost.frost_calendars(line_format.table_rows(lines)), merge_calendars
        )
        return table.read()

    return _apply_delivery(spark, source, target, line_format, on_error, upsert)
