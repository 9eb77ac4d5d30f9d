"""File stream sources and helpers for running the streaming queries that consume them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skyalmanac.plans.parallel import SHUFFLE_PARTITIONS, task_count
from skyalmanac.session import unless_set
from skyalmanac.sources import storage
from skyalmanac.sources.schemas import SCHEMAS
from skyalmanac.sources.text import (
    UTF8,
    base_name,
    decoded,
    file_options,
    find_archive,
    file_name_matches,
    extract_lines_with_split_start,
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Feed:
    """Input location and trigger settings for a file stream.

    ``source`` is a landing directory that complete text files are moved into, or an archive that receives new
    Parquet files. With a trigger interval such as ``every="1 minute"``, a job runs until stopped; without one, it
    processes all available files and terminates.
    """

    source: str
    every: str | None = None
    files_per_batch: int | None = None

    def lines(
        self,
        spark: SparkSession,
        archive_name: str,
        files: str = "*",
        encoding: str = UTF8,
    ) -> DataFrame:
        """Return a streaming DataFrame of lines. Text files are read in splits, regardless of size.

        Their lines therefore have a ``split_start`` but no ``line_no``. A file never spans micro-batches, so
        :func:`~skyalmanac.sources.text.with_split_position` can recover the line order within a batch.
        """
        if path := find_archive(spark, self.source, archive_name):
            return self._archive(spark, path, archive_name).filter(
                file_name_matches(files)
            )
        return extract_lines_with_split_start(
            self._text_files(spark, files, whole=False), encoding
        )

    def documents(self, spark: SparkSession, encoding: str = UTF8) -> DataFrame:
        """Return a streaming DataFrame of documents, one row per file."""
        if path := find_archive(spark, self.source, "text_files"):
            return self._archive(spark, path, "text_files").select(
                "file_name", "full_text"
            )
        return self._text_files(spark, "*", whole=True).select(
            base_name(), decoded(encoding).alias("full_text")
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        target: str,
        checkpoint_name: str,
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``process_batch``, which must be idempotent.

        State never expires, so it is stored off-heap in RocksDB unless the session configures another state store.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with unless_set(
            spark,
            {
                _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
                SHUFFLE_PARTITIONS: str(task_count(spark)),
            },
        ):
            return writer.option(
                "checkpointLocation", f"{target}/_progress/{checkpoint_name}"
            ).start()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def _archive(self, spark: SparkSession, path: str, archive_name: str) -> DataFrame:
        if not storage.is_folder(spark, path):
            # The file stream source accepts a directory or a glob, but not a plain path to a single file.
            path = path.removesuffix("parquet") + "{parquet}"
        return self._reader(spark).schema(SCHEMAS[archive_name]).parquet(path)

    def _text_files(self, spark: SparkSession, files: str, whole: bool) -> DataFrame:
        return (
            self._reader(spark)
            .options(**file_options(spark, self.source, files))
            .text(self.source, wholetext=whole)
        )


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
