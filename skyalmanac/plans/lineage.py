"""Checkpoints and working directories on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.plans.parallel import is_local_mode
from skyalmanac.session import unless_set
from skyalmanac.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_TASK_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyalmanac-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that downstream steps never recompute them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_parallelism(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Run :func:`checkpoint` with scans and shuffles split into about ``num_tasks`` tasks, regardless of data size.

    Spark already creates one task per core. If that is enough, ``rows`` is returned unevaluated.
    """
    spark = rows.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows
    with unless_set(spark, dict.fromkeys(_TASK_SETTINGS, str(num_tasks))):
        return checkpoint(rows)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    # Small row groups keep the writers' buffers small and let many tasks read one file.
    rows.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet for compression and column pruning."""
    return _write_and_read(rows, new_work_dir(rows.sparkSession, "rows"))


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the block exits successfully."""
    with storage.new_path(
        rows.sparkSession, f"{get_checkpoint_dir(rows.sparkSession)}/rows-"
    ) as path:
        yield _write_and_read(rows, path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    By default they remain on disk until the plan is garbage collected, which may take half an hour.
    """
    with unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield
