"""Queries that import, validate and merge the raw weather deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs import appends, imports, inspection, merges
from skyalmanac.operators import audits, stations
from skyalmanac.operators.merges import OBSERVATION_KEY, READING_KEY, STATION_DETAILS
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.daily import (
    Countries,
    DailyObservations,
    DailyStations,
    Inventory,
)
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.hourly import HourlyReadings, HourlyStations
from skyalmanac.sources.tables import read_table
from skyalmanac.sources.text import read_file_names
from skyalmanac.streaming import weather as live
from skyalmanac.streaming.feeds import Feed, await_termination


def _import(spark: SparkSession, root: str, line_format: LineFormat) -> DataFrame:
    (result,) = imports.import_tables(
        spark, root, new_work_dir(spark, "import"), [line_format]
    )
    return result.table


def import_countries(spark: SparkSession, root: str) -> DataFrame:
    """Import the country list and return the table."""
    return _import(spark, root, Countries())


def import_daily_stations(spark: SparkSession, root: str) -> DataFrame:
    """Import the lists of daily stations and return the table."""
    return _import(spark, root, DailyStations())


def import_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Import the inventory of year ranges per station and element and return the table."""
    return _import(spark, root, Inventory())


def import_daily_obs(spark: SparkSession, root: str) -> DataFrame:
    """Import all station files and return the table of daily observations."""
    return _import(spark, root, DailyObservations())


def import_hourly_stations(spark: SparkSession, root: str) -> DataFrame:
    """Import the lists of hourly stations and return the table."""
    return _import(spark, root, HourlyStations())


def import_hourly_obs(spark: SparkSession, root: str) -> DataFrame:
    """Import all reading files and return the table of hourly readings."""
    return _import(spark, root, HourlyReadings())


def import_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """Import the full daily delivery and return line and row counts per table."""
    return imports.import_daily_archive(
        spark, root, new_work_dir(spark, "daily-import")
    )


def import_hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    """Import the full hourly delivery and return its validation metrics."""
    return imports.import_hourly_archive(
        spark, root, new_work_dir(spark, "hourly-import")
    )["hourly_checks"]


def import_daily_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Import the station files using whole-file reads and return file, character, line and record counts."""
    return imports.import_daily_whole_files(
        spark, root, new_work_dir(spark, "whole-files")
    )


def import_listed_stations(spark: SparkSession, root: str) -> DataFrame:
    """Import the files for the delivery's station list in batches and return the result per station."""
    stations_df = DailyStations().ingest(spark, root)
    return appends.import_listed_stations(
        spark, root, new_work_dir(spark, "listed-stations"), stations_df
    )


def import_stations_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Append the known stations' observations in sorted order and return them with per-station sequence numbers."""
    stations_df = read_table(spark, root, "daily_stations")
    output_dir = new_work_dir(spark, "sorted-stations")
    appended_df = appends.import_stations_sorted(
        spark, root, output_dir, stations_df, "sorted_obs"
    )["appended"]
    return appended_df.select(
        "station_id", "seq_no", "element_code", "obs_date", "obs_value"
    )


def stations_without_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the known stations that have no file in the delivery."""
    file_names = read_file_names(
        spark, root, DailyObservations.archive, DailyObservations.files
    )
    return stations.stations_without_files(
        read_table(spark, root, "daily_stations"), file_names
    )


def check_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Return the validation status of every delivered or expected file."""
    return inspection.check_delivery(spark, root)


def inventory_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the delivery's inventory with the year ranges found in its station files."""
    obs_format = DailyObservations()
    months_df = obs_format.months(
        obs_format.accepted(obs_format.read(spark, root)).filter(
            obs_format.has_values()
        )
    )
    return audits.inventory_audit(Inventory().ingest(spark, root), months_df)


def merge_daily_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily observations, upsert the delivery, and return the table with each row's change type."""
    output_dir = new_work_dir(spark, "daily-merge")
    merges.store_daily_obs(read_table(spark, root, "daily_obs"), output_dir)
    return merges.merge_daily_delivery(spark, root, output_dir).select(
        *OBSERVATION_KEY, "obs_value", "change_kind"
    )


def merge_station_list(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily stations, upsert the delivered list, and return the table with each row's change type."""
    output_dir = new_work_dir(spark, "station-merge")
    merges.store_daily_stations(read_table(spark, root, "daily_stations"), output_dir)
    return merges.merge_station_list(spark, root, output_dir).select(
        "station_id", *STATION_DETAILS, "change_kind"
    )


def merge_hourly_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Write the hourly readings, merge the delivery, and return the highest-quality reading per station and hour."""
    output_dir = new_work_dir(spark, "hourly-merge")
    merges.store_hourly_obs(read_table(spark, root, "hourly_obs"), output_dir)
    merged_df = merges.merge_hourly_delivery(spark, root, output_dir)
    return merged_df.select(*READING_KEY, "quality", "temp_c", "humidity", "origin")


def refresh_frost_days(spark: SparkSession, root: str) -> DataFrame:
    """Write the yearly frost day counts, refresh them from the delivery, and return the old and new counts."""
    output_dir = new_work_dir(spark, "frost-refresh")
    merges.store_frost_days(read_table(spark, root, "hourly_obs"), output_dir)
    refreshed_df = merges.refresh_frost_days(spark, root, output_dir)
    return refreshed_df.select(
        "station_id", "obs_year", "frost_days_before", "frost_days"
    )


def stream_daily_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the station files as a stream, and summarise the table per station and element."""
    output_dir = new_work_dir(spark, "live-import")
    await_termination(live.stream_daily_import(spark, Feed(root), output_dir))
    return (
        read_table(spark, output_dir, "daily_obs")
        .groupBy("station_id", "element_code")
        .agg(
            F.count("*").alias("record_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.sum("obs_value").alias("value_sum"),
        )
    )


def stream_frost_days(spark: SparkSession, root: str) -> DataFrame:
    """Stream all readings and return the final counts of observed days and frost days."""
    output_dir = new_work_dir(spark, "live-frost")
    await_termination(live.stream_frost_days(spark, Feed(root), output_dir))
    return live.frost_days_table(spark, output_dir).read()
