"""Running counts stored in a table and updated exactly once per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.sources.partitioned import PartitionedTable


def add_counts(
    table: PartitionedTable,
    increments_df: DataFrame,
    key_col: str,
    count_col: str,
    batch_id: int,
) -> None:
    """Add a batch's increments to a table of ``key_col``, ``count_col``, ``batch_id`` and the partition column.

    Each total records the last batch applied to it, so a batch replayed after a restart is not counted twice.
    """

    def merge_counts(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return (
            totals_df.unionByName(
                batch_df.join(totals_df, [key_col, "batch_id"], "left_anti")
            )
            .groupBy(key_col, table.partition_by)
            .agg(F.sum(count_col).alias(count_col), F.max("batch_id").alias("batch_id"))
        )

    table.merge(
        increments_df.withColumn("batch_id", F.lit(batch_id).cast("long")), merge_counts
    )
