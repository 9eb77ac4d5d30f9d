"""Parallelism helpers: task counts and concurrent submission of independent actions."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle that must not be sized by data volume.

    Uses the session's shuffle partition count, with at least one task per core. In local mode, Spark's default of 200
    is ignored.
    """
    default = "1" if is_local_mode(spark) else spark.conf.get(SHUFFLE_PARTITIONS)
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS, default)),
    )


def task_settings(spark: SparkSession, num_tasks: int) -> dict[str, str]:
    """Return settings that split scans and shuffles into about ``num_tasks`` tasks, but no fewer than Spark would."""
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    initial_partitions = max(num_tasks, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
    }


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run the actions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run an action in a background thread and wait for it when the block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
