"""Jobs that append the files of selected stations to a daily observations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs.quarantine import OnError, checked, quarantine_path
from skyalmanac.operators.sets import membership, count_occurrences
from skyalmanac.operators.stations import stations_without_files
from skyalmanac.plans.joins import join_lookup
from skyalmanac.plans.numbering import (
    number_sorted_rows,
    number_rows,
    sort_into_partitions,
)
from skyalmanac.plans.parallel import task_count
from skyalmanac.sources import storage
from skyalmanac.sources.daily import DailyObservations, station_file_name
from skyalmanac.sources.schemas import column_names
from skyalmanac.sources.tables import (
    append_idempotent,
    append_table,
    table_path,
    write_table,
    write_tables,
)
from skyalmanac.sources.text import read_file_names

STATION_ORDER = ["station_id", "element_code", "obs_date", "obs_value"]
_OUTPUT_FILE_KEYS = ["batch_no", "file_no"]


def _compute_delivery_id(lines: DataFrame) -> str:
    """Compute a deterministic id from a delivery's file names and contents, independent of their location."""
    checksum = F.sum(F.xxhash64("file_name", "line_text").cast("decimal(38, 0)"))
    return f"{int(lines.agg(checksum).first()[0] or 0) % 2**64:016x}"


def _record_or_validate_batches(batches: DataFrame, path: str) -> DataFrame:
    """Write the station-to-batch manifest, or validate that a resumed import matches the existing one."""
    spark = batches.sparkSession
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        return write_table(batches, path)
    manifest = spark.read.schema(batches.schema).parquet(path)
    if (
        not count_occurrences(manifest, batches)
        .filter(membership() != "both")
        .isEmpty()
    ):
        raise ValueError(
            f"{path} records an import of this delivery with other stations or batches"
        )
    return manifest


def import_listed_stations(
    spark: SparkSession,
    source: str,
    target: str,
    stations: DataFrame,
    on_error: OnError = "quarantine",
    batch_size: int = 30,
    files_per_batch: int = 1,
    batches_per_commit: int = 10_000,
    line_format: DailyObservations = DailyObservations(),
) -> DataFrame:
    """Append the listed stations' files to ``daily_obs``, writing at most ``files_per_batch`` files per batch.

    Returns ``batch_no`` and ``record_count`` for every listed station; both are null if it has no file.

    Deliveries are identified by content. One that differs in any line is appended as a new delivery, while rerunning
    the same one, for example after an interruption, adds only the missing batches. Batches are written in parallel and
    committed ``batches_per_commit`` at a time, which bounds the work lost to an interruption.
    """
    if min(batch_size, files_per_batch, batches_per_commit) < 1:
        raise ValueError(
            "batch_size, files_per_batch and batches_per_commit must be positive"
        )
    path = table_path(target, line_format.table)
    lines = line_format.read(spark, source)
    delivery_id = _compute_delivery_id(lines)
    expected_files = (
        stations.select("station_id")
        .distinct()
        .withColumn("file_name", station_file_name(F.col("station_id")))
    )
    available_files = expected_files.join(
        read_file_names(spark, source, line_format.archive, line_format.files),
        "file_name",
    )
    batch_no = F.floor((F.col("list_no") - 1) / batch_size).cast("int")
    batch_columns = {
        "batch_no": batch_no,
        "commit_no": F.floor(batch_no / batches_per_commit),
    }
    planned_batches = (
        number_rows(available_files, ["station_id"])
        .withColumns(batch_columns)
        .select("file_name", *batch_columns)
    )
    batches = _record_or_validate_batches(
        planned_batches, f"{path}/_deliveries/{delivery_id}"
    )
    num_commits = batches.agg(F.max("commit_no") + 1).first()[0] or 0

    batched_lines = join_lookup(lines, batches, "file_name", salt="line_no")
    with checked(
        batched_lines, line_format, quarantine_path(target, line_format.table), on_error
    ) as validated:
        accepted = validated.accepted.withColumn(
            "file_no", F.pmod(F.xxhash64("line_text"), F.lit(files_per_batch))
        )
        for commit_no in range(num_commits):
            # Repartition the lines before they are exploded into about 30 times as many rows.
            commit_lines = accepted.filter(F.col("commit_no") == commit_no)
            obs = line_format.convert(
                commit_lines.repartition(task_count(spark), *_OUTPUT_FILE_KEYS)
            )
            columns = [
                *column_names(line_format.table),
                "file_name",
                *_OUTPUT_FILE_KEYS,
            ]
            append_idempotent(
                obs.select(columns),
                path,
                f"{delivery_id}-{commit_no}",
                file_per=_OUTPUT_FILE_KEYS,
            )

    appended = (
        spark.read.schema("file_name string")
        .option("pathGlobFilter", f"part-{delivery_id}-*")
        .parquet(path)
    )
    record_counts = appended.groupBy("file_name").agg(
        F.count("*").alias("record_count")
    )
    imported_files = batches.join(record_counts, "file_name", "left").fillna(
        0, "record_count"
    )
    return expected_files.join(imported_files, "file_name", "left").select(
        "station_id", "batch_no", "record_count"
    )


def append_sorted_by_station(obs: DataFrame, path: str) -> DataFrame:
    """Append observations sorted by station, element and date; return them numbered per station in ``seq_no``.

    Range partitioning spreads a very large station over consecutive files instead of a single task. Extra columns,
    such as the line number, act as tiebreakers, so even duplicate observations can span partitions.
    """
    table_columns = column_names("daily_obs")
    sorted_obs = sort_into_partitions(
        obs,
        [*STATION_ORDER, *[name for name in obs.columns if name not in table_columns]],
    )
    append_table(sorted_obs.select(table_columns), path)
    return number_sorted_rows(sorted_obs, "seq_no", ["station_id"])


def import_stations_sorted(
    spark: SparkSession,
    source: str,
    target: str,
    stations: DataFrame,
    table: str,
    on_error: OnError = "quarantine",
    line_format: DailyObservations = DailyObservations(),
) -> dict[str, DataFrame]:
    """Append rows whose station id matches their file name to ``table``, using :func:`append_sorted_by_station`.

    Returns the ``appended`` rows, and writes and returns ``records_per_station`` and ``stations_without_files``.
    """
    expected_files = stations.select(
        station_file_name(F.col("station_id")).alias("file_name")
    ).distinct()
    lines = join_lookup(
        line_format.read(spark, source), expected_files, "file_name", salt="line_no"
    )
    with checked(
        lines, line_format, quarantine_path(target, table), on_error
    ) as validated:
        obs = line_format.convert(validated.accepted).filter(
            station_file_name(F.col("station_id")) == F.col("file_name")
        )
        appended = append_sorted_by_station(
            obs.drop("file_name", "line_text"), table_path(target, table)
        )
    file_names = read_file_names(spark, source, line_format.archive, line_format.files)
    report = {
        "records_per_station": appended.groupBy("station_id").agg(
            F.count("*").alias("record_count")
        ),
        "stations_without_files": stations_without_files(stations, file_names),
    }
    return {"appended": appended, **write_tables(report, target)}
