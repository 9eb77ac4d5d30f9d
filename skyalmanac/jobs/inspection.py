"""File-level validation of a weather delivery before import."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs.imports import DAILY_FORMATS
from skyalmanac.jobs.quarantine import MissingInputError
from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.lineage import checkpoint
from skyalmanac.sources.daily import DailyObservations, DailyStations, station_file_name
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.hourly import HourlyReadings, HourlyStations
from skyalmanac.sources.text import find_archive, file_name_matches, read_file_names

logger = logging.getLogger(__name__)

WEATHER_FORMATS = (*DAILY_FORMATS, HourlyStations(), HourlyReadings())
_MAX_NAMES_IN_WARNING = 20
_FILE_KEYS = ["source_table", "file_name"]


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_lines_per_file(
    spark: SparkSession, source: str, line_format: LineFormat
) -> DataFrame:
    """Count accepted and rejected lines per file for one format. Null file names default to the table name."""
    line_statuses = line_format.read(spark, source).select(
        "file_name", line_format.verdict().alias("verdict")
    )
    file_names = read_file_names(spark, source, line_format.archive, line_format.files)
    status_counts = _union_by_name(
        [line_statuses.groupBy("file_name", "verdict").count(), file_names]
    )
    accepted, rejected = (
        F.sum(F.when(F.col("verdict") == v, F.col("count")).otherwise(0))
        for v in ("accepted", "rejected")
    )
    by_file = status_counts.groupBy(
        F.coalesce("file_name", F.lit(line_format.table)).alias("file_name")
    )
    counts = by_file.agg(accepted.alias("good_lines"), rejected.alias("bad_lines"))
    return counts.withColumns(
        {"source_table": F.lit(line_format.archive), "table": F.lit(line_format.table)}
    )


def _find_unrecognised_files(
    spark: SparkSession, source: str, formats: Sequence[LineFormat]
) -> DataFrame:
    """Find files that match none of their archive's patterns or, for raw text files, no pattern of any format."""
    archives = sorted(
        {fmt.archive for fmt in formats if find_archive(spark, source, fmt.archive)}
    )
    formats_by_archive = {
        archive: [fmt for fmt in formats if fmt.archive == archive]
        for archive in archives
    } or {None: formats}
    return _union_by_name(
        [
            read_file_names(spark, source, archive_formats[0].archive)
            .filter(
                ~reduce(or_, [file_name_matches(fmt.files) for fmt in archive_formats])
            )
            .withColumn("source_table", F.lit(archive).cast("string"))
            for archive, archive_formats in formats_by_archive.items()
        ]
    )


def _find_missing_files(
    spark: SparkSession,
    source: str,
    formats: Sequence[LineFormat],
    available_files: DataFrame,
) -> DataFrame:
    """Find patterns with no matching file, and missing files of listed stations."""
    patterns = [(fmt.archive, fmt.expected_name(), fmt.table) for fmt in formats]
    expected_files = small_frame(
        spark, patterns, "source_table string, file_name string, table string"
    )
    missing_dfs = [
        expected_files.join(
            available_files.select("table").distinct(), "table", "left_anti"
        )
    ]
    for stations in (
        fmt.ingest(spark, source) for fmt in formats if isinstance(fmt, DailyStations)
    ):
        station_files = stations.select(
            F.lit(DailyObservations.archive), station_file_name(F.col("station_id"))
        ).toDF(*_FILE_KEYS)
        missing_dfs.append(
            station_files.distinct().join(available_files, _FILE_KEYS, "left_anti")
        )
    return _union_by_name(missing_dfs)


def check_delivery(
    spark: SparkSession,
    source: str,
    formats: Sequence[LineFormat] = WEATHER_FORMATS,
    require_all: bool = False,
) -> DataFrame:
    """Return a ``verdict`` for every delivered or expected file: absent, unrecognised, unusable, damaged or ok.

    ``good_lines`` and ``bad_lines`` exclude blank lines and headers. Missing files are logged as a warning; with
    ``require_all`` they raise ``MissingInputError``, which prevents a downstream import from starting.
    """
    available_files = checkpoint(
        _union_by_name([_count_lines_per_file(spark, source, fmt) for fmt in formats])
    )
    missing_files = checkpoint(
        _find_missing_files(spark, source, formats, available_files)
    )
    if names := [
        row.file_name
        for row in missing_files.orderBy(F.desc("table"), "file_name").take(
            _MAX_NAMES_IN_WARNING
        )
    ]:
        error = MissingInputError(
            f"{missing_files.count()} expected inputs are absent, among them {', '.join(names)}"
        )
        if require_all:
            raise error
        logger.warning("%s", error)

    file_status = (
        F.when(F.col("good_lines") == 0, "unusable")
        .when(F.col("bad_lines") > 0, "damaged")
        .otherwise("ok")
    )
    status_dfs = [
        available_files.withColumn("verdict", file_status),
        missing_files.withColumn("verdict", F.lit("absent")),
        _find_unrecognised_files(spark, source, formats).withColumn(
            "verdict", F.lit("unrecognised")
        ),
    ]
    return _union_by_name(status_dfs).select(
        *_FILE_KEYS, "good_lines", "bad_lines", "verdict"
    )
