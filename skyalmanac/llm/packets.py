"""Batch small records into packets to reduce shuffle overhead.

Storing each word or phrase of a corpus as its own row would cost several times the record's size. Each task therefore
packs the records for a bucket into one row, with a binary value per field. Spark shuffles and groups these rows.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyalmanac.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    splitmix64_mix,
)
from skyalmanac.plans.parallel import task_count

Records = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 1_500_000
# Cap on tasks, as a multiple of the session's shuffle partitions. Above it, a task processes several buckets in turn.
_MAX_WAVES = 8


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


class Packets:
    """Hash-partitions records with the given NumPy dtypes into enough buckets that each fits in a worker's memory.

    This assumes evenly distributed partition keys; callers must re-key records with hot keys to avoid skew.
    """

    def __init__(
        self, spark: SparkSession, dtypes: Mapping[str, str], expected_records: int
    ):
        self._types = dict(dtypes)
        self._buckets = max(
            task_count(spark), expected_records // RECORDS_PER_BUCKET + 1
        )
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, records: Records, keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows of :attr:`schema`, assigning records with the same 64-bit key to the same bucket."""
        buckets = (splitmix64_mix(keys) % np.uint64(self._buckets)).astype(
            np.min_scalar_type(self._buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        fields = [
            to_binary_array(records[name][order].astype(dtype), offsets)
            for name, dtype in self._types.items()
        ]
        bucket_ids = pa.array(buckets[order[offsets[:-1]]], pa.int32())
        return pa.record_batch(
            [bucket_ids, *(field.cast(pa.binary()) for field in fields)],
            ["bucket", *self._types],
        )

    def for_each_bucket(
        self, df: DataFrame, func: Callable[[Records], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Group packets by bucket and apply ``func`` to each bucket's unpacked records."""

        def process_bucket(packets: pa.Table) -> pa.Table:
            records = {
                name: flatten_bytes(packets[name].combine_chunks())[0].view(dtype)
                for name, dtype in dtypes.items()
            }
            return pa.Table.from_batches([func(records)])

        dtypes = self._types
        num_partitions = min(self._buckets, _MAX_WAVES * task_count(df.sparkSession))
        return (
            df.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )
