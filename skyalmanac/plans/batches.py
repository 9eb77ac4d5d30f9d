"""Rebatching of Arrow record batches within a task, for vectorised functions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyalmanac.plans.parallel import task_count

_GROUP_START_COLUMN = "_opens_group"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield the batches as tables of ``chunk_size`` rows. The last may be shorter, but is never empty."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _iter_whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield sorted batches as tables, never splitting a group across tables."""
    buffer = []
    for batch in batches:
        group_starts = np.flatnonzero(
            batch[_GROUP_START_COLUMN].to_numpy(zero_copy_only=False)
        )
        if len(group_starts):
            complete_groups = pa.Table.from_batches(
                [*buffer, batch.slice(0, group_starts[-1])]
            )
            buffer = [batch.slice(group_starts[-1])]
            if complete_groups:
                yield complete_groups
        elif len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to tables of complete, contiguous, sorted groups, also passing each group's start offset.

    For many small groups this is several times faster than ``applyInArrow``, which incurs one transfer per group. The
    caller must ensure that each group fits in a task's memory.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_whole_groups(batches):
            group_starts = np.flatnonzero(table[_GROUP_START_COLUMN].to_numpy())
            yield from func(
                table.drop_columns(_GROUP_START_COLUMN), group_starts
            ).to_batches()

    # An explicit partition count stops AQE from coalescing by size, which is a poor proxy for time spent in Python.
    num_partitions = task_count(df.sparkSession)
    is_group_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(order_by)) == 1
    )
    return (
        df.repartition(num_partitions, *keys)
        .withColumn(_GROUP_START_COLUMN, is_group_start)
        .mapInArrow(map_partition, schema)
    )
