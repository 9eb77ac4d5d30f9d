"""Helpers for reading documents and selecting their rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.sources import storage
from skyalmanac.sources.tables import read_table, table_path

_MIN_TASK_BYTES = 1 << 19
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``documents`` table, repartitioning it if it is too small to give each core an input split."""
    documents = read_table(spark, folder, "documents")
    size_bytes = storage.total_bytes(spark, table_path(folder, "documents"))
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        documents.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else documents
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish documents with duplicate or null ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row for each ``doc_id`` and ``text_hash`` pair in ``selected_keys``.

    Rows with the same id and text are deduplicated before the shuffle, using a tie-breaker independent of row order.
    """
    # The join key types must match exactly, including nullability, or Spark shuffles the texts a second time.
    join_key = F.struct(document_id(), text_hash()).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )
    keyed = documents.select(join_key.alias("key"), F.struct("*").alias("row"))
    tie_breaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = keyed.groupBy("key").agg(F.min_by("row", tie_breaker).alias("row"))
    return deduplicated.join(
        selected_keys.select(F.struct("doc_id", "text_hash").alias("key")),
        "key",
        "left_semi",
    ).select("row.*")
