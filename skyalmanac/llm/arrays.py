"""Helpers for processing text as flat NumPy arrays and applying vectorised functions to DataFrame columns."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyalmanac.llm.corpus import text_or_empty
from skyalmanac.plans.columns import unique_column_name

# Process text in chunks of about this many bytes to bound worker memory. A longer text gets its own chunk.
CHUNK_BYTES = 2 << 20


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once."""
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    return order[np.repeat(run_lengths > 1, run_lengths)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array. The array must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def cut(
    data: np.ndarray, offsets: np.ndarray, is_segment_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each marked byte. Return the segments and each text's offsets into them."""
    is_boundary = np.append(is_segment_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Extract words as runs of bytes in a :func:`byte_class`. Return the words and each text's offsets into them."""
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return to_binary_array(
        data[in_word], offsets_of(ends - starts + 1)
    ), np.searchsorted(starts, offsets)


def chunk_slices(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a text or list array into chunks with a total length of at most ``max_size``.

    An oversized row gets its own chunk. Structs are measured by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = offsets_of(length_fn(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def valid_utf8_text() -> Column:
    """Return the text column for Python UDFs, with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def _as_type(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


class _PickleByValue:
    """Wrapper that serializes an object and its code with cloudpickle, and unpickles as the original object.

    A plain broadcast would require the package to be installed on the executors.
    """

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model. Each worker loads it once and reuses its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], tuple],
    schema: str,
    input_col: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``input_col`` (the text column by default).

    Only the input column is sent to Python workers. ``func`` and any model it holds are broadcast with :func:`share`.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))
    broadcast_func = share(df.sparkSession, func)

    @F.arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch):
                columns = zip(broadcast_func.value(batch[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_as_type(c, field.type) for c, field in columns], fields=fields
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its output.
    temp_column = unique_column_name(df, "outcome")
    compute_udf = compute.asNondeterministic()
    computed = df.withColumn(
        temp_column, compute_udf(valid_utf8_text() if input_col is None else input_col)
    )
    return computed.withColumns(
        {field: F.col(temp_column)[field] for field in return_type.names}
    ).drop(temp_column)
