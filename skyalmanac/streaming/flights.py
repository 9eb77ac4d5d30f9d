"""Streaming jobs that maintain flight tables from incoming receiver logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyalmanac.operators.traffic import (
    combine_positions,
    hourly_sightings,
    latest_positions,
)
from skyalmanac.plans.parallel import task_count
from skyalmanac.sources.aircraft import parse_messages
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.shards import SHARD_COLUMN, Sharding
from skyalmanac.sources.tables import table_path
from skyalmanac.sources.text import with_split_position
from skyalmanac.streaming.counts import add_counts
from skyalmanac.streaming.feeds import Feed


def hourly_counts_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the output table of :func:`stream_aircraft_per_hour`."""
    schema = "hour_start timestamp_ntz, aircraft_count bigint, batch_id bigint, sent_year int"
    return PartitionedTable(
        spark, table_path(target, "aircraft_per_hour"), schema, "sent_year"
    )


def stream_aircraft_per_hour(
    spark: SparkSession, source: Feed, target: str
) -> StreamingQuery:
    """Maintain an exact count of distinct aircraft per hour.

    Messages are grouped by the hour they were sent, with one state entry per hour and aircraft. Deduplication uses
    an aggregation, which, unlike ``dropDuplicates``, partially aggregates an aircraft's messages before the shuffle.
    """
    sightings_df = (
        hourly_sightings(parse_messages(source.lines(spark, "message_lines")))
        # In a streaming query, current_timestamp() is the batch timestamp, which stays the same on replay.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("hour_start", "aircraft")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    table = hourly_counts_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            batch_df.filter("is_new")
            .groupBy("hour_start")
            .agg(F.count("*").alias("aircraft_count"))
        )
        increments_df = increments_df.withColumn("sent_year", F.year("hour_start"))
        add_counts(table, increments_df, "hour_start", "aircraft_count", batch_id)

    return source.for_each_batch(
        sightings_df, process_batch, target, "aircraft_per_hour"
    )


def latest_positions_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the output table of :func:`stream_latest_position`."""
    schema = (
        "aircraft string, sent_at timestamp_ntz, lat double, lon double, message_count bigint, "
        f"logged struct<file_name: string, line: array<bigint>>, batch_id bigint, {SHARD_COLUMN} string"
    )
    return PartitionedTable(
        spark, table_path(target, "latest_positions"), schema, SHARD_COLUMN
    )


def stream_latest_position(
    spark: SparkSession, source: Feed, target: str, num_buckets: int | None = None
) -> StreamingQuery:
    """Maintain the latest position of each aircraft. A late message never overwrites a newer one.

    A batch rewrites only the buckets containing its aircraft. A new table gets ``num_buckets`` buckets, by default
    one per task. Each row records the last batch applied to it, so replays are idempotent.
    """
    table = latest_positions_table(spark, target)
    shard = table.sharding(if_new=Sharding(num_buckets or task_count(spark))).shard(
        "aircraft"
    )

    def merge_positions(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            batch_df.join(existing_df, ["aircraft", "batch_id"], "left_anti")
        )
        return combine_positions(
            combined_df, F.max("batch_id").alias("batch_id")
        ).withColumn(SHARD_COLUMN, shard)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_order = (
            F.array("line_no")
            if "line_no" in batch_df.columns
            else F.array("split_start", "place")
        )
        latest_df = latest_positions(
            parse_messages(with_split_position(batch_df)),
            F.struct("file_name", line_order.alias("line")),
        )
        table.merge(
            latest_df.withColumns(
                {"batch_id": F.lit(batch_id).cast("long"), SHARD_COLUMN: shard}
            ),
            merge_positions,
        )

    return source.for_each_batch(
        source.lines(spark, "message_lines"), process_batch, target, "latest_positions"
    )
