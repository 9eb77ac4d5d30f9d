"""Crash-safe merges into a partitioned Parquet table."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.parallel import task_settings
from skyalmanac.session import unless_set
from skyalmanac.sources import storage
from skyalmanac.sources.shards import SHARD_COLUMN, Sharding
from skyalmanac.sources.tables import write_table

_TASKS_PER_CORE = 8
# A task keeps one writer open per output partition and only falls back to sorting its remaining rows at this limit.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "24"}
_STAGING_DIR = "_staged"
_READY_MARKER_PREFIX = "_READY_"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by one column, such as the year or the shard.

    A merge rewrites only the affected partitions. Spark's overwrite deletes a partition before moving the new one
    into place, so the merged rows are fully staged first. If the job fails while publishing them, the next merge
    republishes them before doing anything else.

    Rows may be passed in a compact form, which ``unpack`` expands to the table schema at write time.

    Spark sizes tasks by compressed bytes and sorts each task's rows before a partitioned write. Set
    ``rows_per_task`` for highly compressible tables: tasks are then sized by row count, so each one covers few
    partitions and writes to them without sorting.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    unpack: Callable[[DataFrame], DataFrame] | None = None
    rows_per_task: int | None = None

    def read(self, partitions: Sequence[int | str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Return an empty DataFrame if they do not exist yet."""
        paths = self._existing(
            [self.path] if partitions is None else self._folders(partitions)
        )
        if not paths:
            return small_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._columns())

    def sharding(self, if_new: Sharding = Sharding()) -> Sharding:
        """Return the sharding scheme of a table partitioned by ``shard``, or ``if_new`` if it has no partitions."""
        self.recover()
        partition_dir = storage.find_entry_with_prefix(
            self.spark, self.path, f"{SHARD_COLUMN}="
        )
        return (
            Sharding.named(partition_dir.partition("=")[2]) if partition_dir else if_new
        )

    def replace(self, df: DataFrame, estimated_rows: int = 0) -> None:
        """Overwrite the whole table with ``df``. ``estimated_rows`` is the approximate number of source rows."""
        with self._sized_for(lambda: estimated_rows):
            write_table(
                self._unpacked(self._arranged(df)), self.path, [self.partition_by]
            )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without a shuffle, leaving other partitions unchanged."""
        partition_dir = storage.find_entry_with_prefix(
            self.spark, self.path, f"{self.partition_by}="
        )
        if storage.list_entry_names(
            self.spark, self.path, "part-*" if partition_dir else "{part-*,*=*}"
        ):
            raise ValueError(
                f"{self.path} holds a table that is not partitioned by {self.partition_by}"
            )
        writer = (
            self._unpacked(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(self.partition_by).parquet(self.path)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        estimated_rows: int = 0,
        is_clustered: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        ``estimated_rows`` is the approximate number of table rows the updates represent. Set ``is_clustered`` if
        ``merge_fn`` already clusters its output by partition, to avoid another shuffle.
        """
        self.recover()
        try:
            with self._sized_for(lambda: estimated_rows):
                updates_df.persist()
                partitions = [
                    value
                    for (value,) in updates_df.select(self.partition_by)
                    .distinct()
                    .collect()
                ]
            if not partitions:
                return
            salt_buckets = math.ceil(
                _TASKS_PER_CORE
                * self.spark.sparkContext.defaultParallelism
                / len(partitions)
            )
            existing_df = self.read(partitions)
            with self._sized_for(lambda: existing_df.count() + estimated_rows):
                merged_df = merge_fn(existing_df, updates_df)
                clustered_df = (
                    merged_df
                    if is_clustered
                    else self._arranged(merged_df, salt_buckets)
                )
                if self._existing(self._folders(partitions)):
                    self._stage_and_publish(clustered_df)
                else:
                    self.overwrite_partitions(clustered_df)
        finally:
            updates_df.unpersist()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. A key must always map to the same partition."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
        )

    def recover(self) -> None:
        """Complete any merge interrupted after staging. Its staged data is marked as published and retained."""
        for name in storage.list_entry_names(self.spark, f"{self.path}/{_STAGING_DIR}"):
            staging_path = f"{self.path}/{_STAGING_DIR}/{name}"
            ready_markers = storage.list_entry_names(
                self.spark, staging_path, f"{_READY_MARKER_PREFIX}*"
            )
            if ready_markers and not storage.exists(
                self.spark, f"{staging_path}/{_PUBLISHED}"
            ):
                staged_df = self.spark.read.parquet(staging_path)
                with self._sized_for(self._unpacked(staged_df).count):
                    self.overwrite_partitions(staged_df)
                storage.touch(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _stage_and_publish(self, df: DataFrame) -> None:
        with storage.new_path(
            self.spark, f"{self.path}/{_STAGING_DIR}/"
        ) as staging_path:
            df.write.parquet(staging_path)
            # The marker is created after the data and deleted before it, so marked staging data is always complete.
            with storage.new_path(
                self.spark, f"{staging_path}/{_READY_MARKER_PREFIX}"
            ) as marker_path:
                storage.touch(self.spark, marker_path)
                self.overwrite_partitions(
                    self.spark.read.schema(df.schema).parquet(staging_path)
                )

    def _sized_for(self, count_rows: Callable[[], int]) -> AbstractContextManager:
        """Return a context that sizes tasks for ``count_rows()`` rows. No-op (no count) without ``rows_per_task``."""
        if self.rows_per_task is None:
            return nullcontext()
        num_tasks = math.ceil(count_rows() / self.rows_per_task)
        return unless_set(
            self.spark, task_settings(self.spark, num_tasks) | _CONCURRENT_WRITE_CONF
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folders(self, partitions: Sequence[int | str]) -> list[str]:
        return [f"{self.path}/{self.partition_by}={value}" for value in partitions]

    def _existing(self, paths: Sequence[str]) -> list[str]:
        return [path for path in paths if storage.exists(self.spark, path)]

    def _arranged(self, df: DataFrame, salt_buckets: int = 1) -> DataFrame:
        """Cluster rows by partition, salted with a hash of the first column, which should be a key.

        The rebalance hint lets Spark coalesce small shuffle partitions and split skewed ones.
        """
        salted_df = df.withColumn(
            "_piece", F.pmod(F.xxhash64(df.columns[0]), F.lit(salt_buckets))
        )
        return salted_df.hint("rebalance", self.partition_by, "_piece").drop("_piece")

    def _unpacked(self, df: DataFrame) -> DataFrame:
        return (self.unpack(df) if self.unpack else df).select(*self._columns())
