"""Streaming language detection for incoming text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyalmanac.operators.language import detect_language
from skyalmanac.sources.partitioned import PartitionedTable
from skyalmanac.sources.shards import SHARD_COLUMN, Sharding
from skyalmanac.sources.tables import table_path
from skyalmanac.sources.text import require_unique_names
from skyalmanac.streaming.counts import add_counts
from skyalmanac.streaming.feeds import Feed


def detected_languages_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table of each file's detected language, partitioned by micro-batch."""
    schema = "file_name string, lang string, score bigint, batch_id bigint"
    return PartitionedTable(
        spark, table_path(target, "live_detected_languages"), schema, "batch_id"
    )


def language_counts_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table of file counts per language, with the last batch applied to each count."""
    schema = f"lang string, file_count bigint, batch_id bigint, {SHARD_COLUMN} string"
    return PartitionedTable(
        spark, table_path(target, "live_docs_per_language"), schema, SHARD_COLUMN
    )


def stream_docs_per_language(
    spark: SparkSession, source: Feed, lexicon_df: DataFrame, target: str
) -> StreamingQuery:
    """Append each incoming document's detected language to a table and maintain the counts per language.

    A document never spans micro-batches, so each batch is processed independently and the query is stateless.
    """
    languages_table = detected_languages_table(spark, target)
    counts_table = language_counts_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_unique_names(batch_df)
        languages_table.overwrite_partitions(
            detect_language(batch_df, lexicon_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
        )
        increments_df = (
            languages_table.read([batch_id])
            .groupBy("lang")
            .agg(F.count("*").alias("file_count"))
        )
        add_counts(
            counts_table,
            increments_df.withColumn(SHARD_COLUMN, Sharding(1).shard("lang")),
            "lang",
            "file_count",
            batch_id,
        )

    return source.for_each_batch(
        source.documents(spark), process_batch, target, "docs_per_language"
    )
