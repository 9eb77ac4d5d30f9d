"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by SHA-256 digest. Each delivery is deduplicated by digest and
anti-joined against the index with a sort-merge join that shuffles only the delivery. The new digests are then appended.
"""

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.llm.corpus import (
    document_id,
    select_distinct_documents,
    text_hash,
    text_or_empty,
)
from skyalmanac.plans.joins import join_salted
from skyalmanac.plans.lineage import stored, stored_meanwhile
from skyalmanac.plans.parallel import task_count
from skyalmanac.sources import storage

_BUCKETS_MARKER = "_buckets-"


class DigestIndex:
    """Persistent index of each text's ``digest``, the ``keep_id`` of its retained row, and its ``first_delivery``.

    All state is stored in ``folder``, so any session can open the index. ``buckets`` applies only when the index is
    created; allow one bucket per ten million texts it will eventually hold. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        folder = storage.qualify_path(spark, folder)
        markers = storage.list_entry_names(spark, folder, f"{_BUCKETS_MARKER}*")
        self.buckets = (
            int(markers[0].removeprefix(_BUCKETS_MARKER))
            if markers
            else buckets or task_count(spark)
        )
        storage.touch(spark, f"{folder}/{_BUCKETS_MARKER}{self.buckets}")
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, first_delivery STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :folder
            """,
            args={"folder": folder},
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries(), "digest", "left_anti")

    def append(self, digests: DataFrame, delivery_name: str) -> None:
        """Insert each new ``digest`` with its largest ``doc_id``. Idempotent, so safe to retry after a failure."""
        # Materialize the aggregate, or Spark may push the join below it and send all copies of a text to one task.
        with stored_meanwhile(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        ) as unique_digests:
            new_entries = self.unseen(unique_digests).withColumn(
                "first_delivery", F.lit(delivery_name)
            )
            new_entries.repartition(self.buckets, "digest").write.insertInto(
                self._table
            )


def _compute_digests(documents: DataFrame, delivery_name: str) -> DataFrame:
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    row_no = F.monotonically_increasing_id().alias("row_no")
    return stored(
        documents.select(
            document_id(),
            text_hash(),
            digest,
            F.lit(delivery_name).alias("delivery"),
            row_no,
        )
    )


def deduplicate(deliveries: Mapping[str, DataFrame], index: DigestIndex) -> DataFrame:
    """Add named deliveries of documents to the index in order, and flag the rows to keep.

    For each text, keep the row with the largest id in the first delivery that contains it. Texts are compared without
    normalization, except that null equals empty. Null ids sort lowest; among rows with the same id and text, only one
    is kept. Reprocessing a delivery under the same name gives the same results; under a new name, no rows are kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows with this text in these deliveries), ``kept``,
    ``text_sha256`` and ``text_hash``. Other input columns are ignored.
    """
    digest_dfs = []
    for name, documents in deliveries.items():
        digest_dfs.append(_compute_digests(documents, name))
        index.append(digest_dfs[-1], name)
    digests = reduce(DataFrame.unionByName, digest_dfs)

    groups = digests.groupBy("digest", "delivery").agg(
        F.count("*").alias("rows"),
        F.max_by("row_no", F.struct("doc_id", "row_no")).alias("last_row"),
    )
    kept_row = F.when(
        F.col("delivery") == F.col("first_delivery"), F.struct("delivery", "last_row")
    )
    digest_summary = (
        groups.join(index.entries(), "digest")
        .groupBy("digest", "keep_id")
        .agg(F.sum("rows").alias("group_size"), F.max(kept_row).alias("kept_row"))
    )
    is_kept_row = F.struct("delivery", F.col("row_no").alias("last_row")).eqNullSafe(
        F.col("kept_row")
    )
    return join_salted(digests, digest_summary, "digest", salt="row_no").select(
        "doc_id",
        "keep_id",
        "group_size",
        (is_kept_row & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex, delivery_name: str
) -> DataFrame:
    """Return the rows of one delivery that :func:`deduplicate` keeps, with all their columns."""
    return select_distinct_documents(
        documents, deduplicate({delivery_name: documents}, index).filter("kept")
    )
