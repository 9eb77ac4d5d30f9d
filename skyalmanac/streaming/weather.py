"""Streaming ingestion of daily station files and running frost day counts from hourly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyalmanac.jobs.quarantine import judged, quarantine_path
from skyalmanac.operators.frost import STATION_YEAR, frost_calendars, with_day_counts
from skyalmanac.sources.daily import DailyObservations
from skyalmanac.sources.hourly import HourlyReadings
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.tables import append_idempotent, table_path
from skyalmanac.sources.text import with_split_position
from skyalmanac.streaming.feeds import Feed

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def stream_daily_import(
    spark: SparkSession,
    source: Feed,
    target: str,
    line_format: DailyObservations = DailyObservations(),
) -> StreamingQuery:
    """Append incoming observations to ``daily_obs`` and malformed lines to its quarantine table, each exactly once.

    Both remain plain Parquet tables, so the stream can append to a table created by a batch import.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = (
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}"
        )
        with judged(with_split_position(batch_df), line_format) as result:
            append_idempotent(
                line_format.table_rows(result.accepted),
                table_path(target, line_format.table),
                batch_key,
            )
            append_idempotent(
                result.rejected.hint("rebalance"),
                quarantine_path(target, line_format.table),
                batch_key,
            )

    lines_df = source.lines(
        spark, line_format.archive, line_format.files, line_format.encoding
    )
    return source.for_each_batch(lines_df, process_batch, target, "daily_import")


def frost_days_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the output table of :func:`stream_frost_days`."""
    schema = "station_id bigint, obs_year int, observed_days bigint, frost_days bigint"
    return PartitionedTable(
        spark, table_path(target, "live_frost_days"), schema, "obs_year"
    )


def stream_frost_days(
    spark: SparkSession,
    source: Feed,
    target: str,
    line_format: HourlyReadings = HourlyReadings(),
) -> StreamingQuery:
    """Maintain observed and frost day counts per station and year. A late warm reading retracts a frost day.

    The state holds one fixed-size frost calendar per station and year.
    """
    lines_df = source.lines(
        spark, line_format.archive, line_format.files, line_format.encoding
    )
    readings_df = line_format.records(lines_df)
    counts_df = with_day_counts(frost_calendars(readings_df)).select(
        *STATION_YEAR, "observed_days", "frost_days"
    )
    table = frost_days_table(spark, target)
    return source.for_each_batch(
        counts_df, lambda df, _: table.upsert(df, STATION_YEAR), target, "frost_days"
    )
