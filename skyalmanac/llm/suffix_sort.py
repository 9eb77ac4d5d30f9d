"""Find duplicate substrings by distributed prefix doubling (Manber and Myers, 1993), with discarding.

A suffix's initial rank is its first eight bytes. Each step pairs a position's rank with the rank at an increasing
offset and sorts the pairs in Spark. Equal pairs get the same new rank, representing a prefix up to twice as long.
A suffix whose rank occurs in no other document can never match and is discarded. Iteration stops when no suffixes
remain or the ranked prefixes reach the threshold length.

A ``position`` packs a segment id into the high bits and a byte offset into the low :data:`OFFSET_BITS`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.llm import arrays
from skyalmanac.llm.packets import Packets, Records, take
from skyalmanac.plans.batches import iter_chunks
from skyalmanac.plans.lineage import stored
from skyalmanac.plans.parallel import task_count

OFFSET_BITS = 11
_FIRST_RANK_BYTES = 8
_ROWS_PER_CHUNK = 1 << 18
_ROWS_PER_TASK = 4 << 20
_TASK_SHIFT = 36
_PAIRS = "rank long, next_rank long, doc_id long, position long"
_RANKED = {"rank": "i8", "doc_id": "i8", "position": "i8"}


def _pair_ranks(offset: int, suffixes: Records) -> pa.RecordBatch:
    """Pair each suffix's rank with the rank ``offset`` bytes ahead. Drop the suffix if that rank was discarded."""
    suffixes = take(suffixes, np.argsort(suffixes["position"]))
    positions = suffixes["position"]
    next_indices = np.minimum(
        np.searchsorted(positions, positions + offset), len(positions) - 1
    )
    pairs = {
        "rank": suffixes["rank"],
        "next_rank": suffixes["rank"][next_indices],
        **suffixes,
    }
    return pa.record_batch(take(pairs, positions[next_indices] == positions + offset))


def _doubling_offsets(length: int) -> list[int]:
    """Return the offset for each step after the first. Each step doubles the prefix length, capped at ``length``."""
    offsets, prefix_length = [], 2 * _FIRST_RANK_BYTES
    while prefix_length < length:
        offsets.append(min(prefix_length, length - prefix_length))
        prefix_length += offsets[-1]
    return offsets


def _initial_rank_pairs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the initial rank pairs for the positions needed to rank substrings of ``length`` bytes."""
    distances = {0}
    for offset in _doubling_offsets(length):
        distances |= {distance + offset for distance in distances}
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.chunk_slices(batch["bytes"], _ROWS_PER_CHUNK)
    ):
        data, offsets = arrays.flatten_bytes(rows["bytes"])
        is_needed = np.zeros(len(data), bool)
        starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
        for distance in distances:
            is_needed[starts + distance] = True
        ranks = arrays.sliding_uint64_view(data).byteswap().view(np.int64)
        byte_indices = np.flatnonzero(is_needed)
        row_indices = arrays.offsets_to_parent_indices(offsets)[byte_indices]
        yield pa.record_batch(
            {
                "rank": ranks[byte_indices],
                "next_rank": ranks[byte_indices + _FIRST_RANK_BYTES],
                "doc_id": rows["doc_id"].to_numpy()[row_indices],
                "position": (rows["piece"].to_numpy()[row_indices] << OFFSET_BITS)
                + byte_indices
                - offsets[row_indices],
            }
        )


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Rank runs of equal sorted pairs, drop single-document runs, and flag known duplicates as ``later``.

    A chunk's first and last runs may continue in other chunks, e.g. when a hot key spans many tasks. These runs are
    retained with a negative rank hashed from the pair, so every task assigns the same rank.
    """
    base_rank = TaskContext.get().partitionId() << _TASK_SHIFT
    for chunk in iter_chunks(batches, _ROWS_PER_CHUNK):
        pairs = {name: chunk[name].to_numpy() for name in chunk.column_names}
        runs = arrays.run_offsets(pairs["rank"], pairs["next_rank"])
        run_lengths = np.diff(runs)
        min_doc_ids = pairs["doc_id"][runs[:-1]]
        ranks = base_rank + runs[:-1]
        is_shared = min_doc_ids != pairs["doc_id"][runs[1:] - 1]
        base_rank += len(chunk)

        edges = [0, -1]
        hashes = arrays.splitmix64_mix(
            arrays.splitmix64_mix(pairs["rank"][edges]).view(np.int64)
            + pairs["next_rank"][edges]
        )
        ranks[edges], is_shared[edges] = ~(hashes >> np.uint64(1)).view(np.int64), True
        pairs |= {
            "rank": np.repeat(ranks, run_lengths),
            "later": pairs["doc_id"] > np.repeat(min_doc_ids, run_lengths),
        }
        yield take(pairs, np.repeat(is_shared, run_lengths))


def _pack_ranks(
    packets: Packets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        packets.pack(suffixes, suffixes["position"] >> OFFSET_BITS)
        for suffixes in _rerank(batches)
    )


def _final_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for suffixes in _rerank(batches):
        yield pa.record_batch(
            take(suffixes, suffixes["later"] | (suffixes["rank"] < 0))
        ).drop_columns("next_rank")


def find_repeated_starts(segments: DataFrame, length: int) -> DataFrame:
    """Return the ``piece`` and ``start`` of each ``length``-byte substring that also occurs under a smaller ``doc_id``.

    ``segments`` is a materialised DataFrame of ``doc_id``, a numeric ``piece`` id, and ``bytes``. Each segment must
    have at least ``length`` bytes and fewer than ``2**OFFSET_BITS``.
    """
    spark = segments.sparkSession
    n_suffixes = segments.agg(F.sum(F.length("bytes"))).first()[0] or 0
    packets = Packets(spark, _RANKED, n_suffixes)
    n_partitions = max(task_count(spark), n_suffixes // _ROWS_PER_TASK)

    def sort(pairs: DataFrame) -> DataFrame:
        return pairs.repartitionByRange(
            n_partitions, *pairs.columns
        ).sortWithinPartitions(*pairs.columns)

    pairs = segments.mapInArrow(partial(_initial_rank_pairs, length), _PAIRS)
    for offset in _doubling_offsets(length):
        ranked = stored(
            sort(pairs).mapInArrow(partial(_pack_ranks, packets), packets.schema)
        )
        pairs = packets.for_each_bucket(ranked, partial(_pair_ranks, offset), _PAIRS)
        if ranked.isEmpty():
            break

    ranked = stored(
        sort(pairs).mapInArrow(
            _final_ranks, "rank long, doc_id long, position long, later boolean"
        )
    )
    # Only one document remains unresolved for each chunk that a run spans.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("rank"))
    resolved = ranked.filter(~F.col("later")).withColumn(
        "later", F.col("doc_id") > min_doc_id
    )
    segment_id = F.shiftrightunsigned("position", OFFSET_BITS)
    start = F.pmod("position", F.lit(1 << OFFSET_BITS))
    return (
        ranked.union(resolved)
        .filter("later")
        .select(segment_id.alias("piece"), start.cast("int").alias("start"))
    )
