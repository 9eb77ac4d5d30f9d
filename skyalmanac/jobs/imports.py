"""Jobs that import weather deliveries into typed tables. Each import overwrites its tables, so it is idempotent."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs.quarantine import (
    ValidatedLines,
    LineCounts,
    OnError,
    checked,
    quarantine_path,
)
from skyalmanac.operators.stations import max_latitude, station_coordinates
from skyalmanac.operators.statistics import first_rows
from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.parallel import run_concurrently
from skyalmanac.sources import storage
from skyalmanac.sources.daily import (
    Countries,
    DailyObservations,
    DailyStations,
    Inventory,
)
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.hourly import HourlyReadings, HourlyStations
from skyalmanac.sources.tables import table_path, write_table, write_tables
from skyalmanac.sources.text import (
    UTF8,
    find_archive,
    read_whole_files,
    scan_documents,
    scan_lines,
)

logger = logging.getLogger(__name__)

DAILY_FORMATS = (Countries(), DailyStations(), Inventory(), DailyObservations())
PREVIEW_ROWS = 5
# Table display names used in the daily import summary.
_DAILY_PARTS = {"daily_stations": "stations", "daily_obs": "observations"}


class ImportResult(NamedTuple):
    table: DataFrame
    counts: LineCounts
    rows_written: int


def _replace_table(
    lines: ValidatedLines, line_format: LineFormat, target: str
) -> ImportResult:
    table = write_table(
        line_format.table_rows(lines.accepted), table_path(target, line_format.table)
    )
    table.createOrReplaceTempView(line_format.table)
    rows_written = table.count()
    logger.info("wrote %d rows to %s", rows_written, line_format.table)
    return ImportResult(table, lines.counts, rows_written)


def import_lines(
    lines_by_format: Mapping[LineFormat, DataFrame],
    target: str,
    on_error: OnError = "quarantine",
) -> list[ImportResult]:
    """Overwrite each format's table under ``target`` with its parsed lines and register it as a temporary view.

    All lines are validated before any table is modified.
    """
    spark = next(iter(lines_by_format.values())).sparkSession
    checks = [
        checked(lines, fmt, quarantine_path(target, fmt.table), on_error)
        for fmt, lines in lines_by_format.items()
    ]
    with ExitStack() as stack:
        validated = run_concurrently(
            spark, [partial(stack.enter_context, check) for check in checks]
        )
        return run_concurrently(
            spark,
            [
                partial(_replace_table, *pair, target)
                for pair in zip(validated, lines_by_format)
            ],
        )


def import_tables(
    spark: SparkSession,
    source: str,
    target: str,
    formats: Sequence[LineFormat],
    on_error: OnError = "quarantine",
) -> list[ImportResult]:
    """Read each format's files from ``source`` and import their lines."""
    if (
        len(formats) > 1
        and storage.is_file(spark, source)
        and not find_archive(spark, source, formats[0].archive)
    ):
        raise ValueError(
            f"{source} is one file, but this import reads several kinds; give a folder or a glob"
        )
    return import_lines(
        {fmt: fmt.read(spark, source, numbered=False) for fmt in formats},
        target,
        on_error,
    )


def import_daily_archive(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    formats: Sequence[LineFormat] = DAILY_FORMATS,
) -> DataFrame:
    """Import countries, stations, inventory and observations, and return line and row counts per table."""
    results = import_tables(spark, source, target, formats, on_error)
    display_names = [_DAILY_PARTS.get(fmt.table, fmt.table) for fmt in formats]
    return small_frame(
        spark,
        [
            (name, *result.counts, result.rows_written)
            for name, result in zip(display_names, results)
        ],
        "table_name string, lines_read bigint, blank_lines bigint, rejected_lines bigint, rows_written bigint",
    )


def import_hourly_archive(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    formats: tuple[HourlyStations, HourlyReadings] = (
        HourlyStations(),
        HourlyReadings(),
    ),
) -> dict[str, DataFrame]:
    """Import hourly stations and readings, then write report tables for manual verification.

    The tables are ``hourly_checks`` (one row of metrics), a preview of each table and ``station_coordinates``.
    """
    stations, readings = import_tables(spark, source, target, formats, on_error)
    metrics = max_latitude(stations.table).select(
        F.lit(stations.rows_written).cast("long").alias("station_count"),
        F.lit(readings.rows_written).cast("long").alias("reading_count"),
        "max_lat",
        F.lit(stations.counts.rejected_lines + readings.counts.rejected_lines)
        .cast("long")
        .alias("rejected_lines"),
    )
    report = {
        "hourly_checks": metrics,
        "hourly_stations_preview": first_rows(stations.table, PREVIEW_ROWS),
        "hourly_obs_preview": first_rows(readings.table, PREVIEW_ROWS),
        "station_coordinates": station_coordinates(stations.table),
    }
    return write_tables(report, target)


def profile_archive(lines: DataFrame) -> DataFrame:
    """Count files, characters and lines, given whole files split on line feeds."""
    file_count = F.count_if(F.col("line_no") == 1)
    line_count = F.count("*")
    newline_count = line_count - file_count
    return lines.agg(
        file_count.alias("file_count"),
        (F.zeroifnull(F.sum(F.length("line_text"))) + newline_count).alias(
            "char_count"
        ),
        line_count.alias("line_count"),
    )


def import_daily_whole_files(
    spark: SparkSession,
    source: str,
    target: str,
    on_error: OnError = "quarantine",
    line_format: DailyObservations = DailyObservations(),
) -> DataFrame:
    """Import observations by reading each station file whole, and return a profile of the files.

    Each file must fit in a single row. :func:`import_tables` writes the same table without that limit.
    """
    lines = read_whole_files(
        spark, source, line_format.archive, line_format.files, line_format.encoding
    )
    (result,) = import_lines({line_format: lines}, target, on_error)
    return profile_archive(lines).withColumn(
        "record_count", F.lit(result.rows_written).cast("long")
    )


def archive_files(
    spark: SparkSession, source: str, target: str, archive: str, encoding: str = UTF8
) -> DataFrame:
    """Write raw text files to the named archive table under ``target``, which any job can then use as its source."""
    scan = scan_documents if archive == "text_files" else scan_lines
    return write_table(
        scan(spark, source, encoding=encoding), table_path(target, archive)
    )
