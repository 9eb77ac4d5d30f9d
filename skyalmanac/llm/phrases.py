"""Prefilter a corpus to the regions that need suffix sorting, without missing any duplicate substring.

A *window* is a byte string of the threshold length. Its *anchor* (minimizer) is the shorter substring with the smallest
hash, so equal windows have equal anchors. Consecutive windows with the same anchor form a *phrase*. Phrases are grouped
by anchor:

- A phrase that occurs in full in an earlier document is **repeated**, as are all its windows.
- If an anchor's remaining phrases are all in one document, none of their windows occurs in an earlier one.
- The rest are **contested**: some of their windows may match, and the suffix sort determines which.

Phrases are compared by a 64-bit digest, and only within an anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.llm import arrays
from skyalmanac.llm.packets import Packets, Records, take

_OPEN, _CONTESTED, _REPEATED = 0, 1, 2
_LOCATION_DTYPES = {
    "doc_id": "i8",
    "piece": "i8",
    "start": "i4",
    "windows": "u2",
    "state": "u1",
}
_PHRASE_DTYPES = {**_LOCATION_DTYPES, "anchor": "u4", "digest": "u8"}
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield batches of phrase start offsets, window counts, anchors and digests for concatenated texts."""
    is_window = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    is_window[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        words = arrays.sliding_uint64_view(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1]
        ).copy()
        hashes = np.zeros(len(words) + 8 - anchor_bytes, np.uint64)
        for step in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
            hashes = (hashes + words[step : step + len(hashes)]) * _HASH_MULTIPLIER
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_min(indexed_hashes, length - anchor_bytes + 1)

        runs = arrays.run_offsets(
            minimizers, is_window[batch_start : batch_start + len(minimizers)]
        )
        is_valid = is_window[batch_start + runs[:-1]]
        starts = runs[:-1][is_valid]
        window_counts = np.diff(runs)[is_valid]
        digests = window_counts.astype(np.uint64) * _HASH_MULTIPLIER
        last_word = starts + window_counts + length - 9
        for step in range(0, 2 * length - anchor_bytes, 8):
            digests = arrays.splitmix64_mix(
                digests + words[np.minimum(starts + step, last_word)]
            )
        yield batch_start + starts, window_counts, arrays.splitmix64_mix(
            hashes[minimizers[starts] & _POSITION_MASK]
        ), digests


def _mark_duplicate_phrases(phrases: Records) -> None:
    """Mark phrases as repeated or contested in place, based only on the given records."""
    indices = arrays.duplicate_indices(phrases["anchor"])
    indices = indices[phrases["state"][indices] != _REPEATED]
    indices = indices[
        np.lexsort([phrases[name][indices] for name in ("doc_id", "digest", "anchor")])
    ]
    anchor, digest, doc_id, state = (
        phrases[name][indices] for name in ("anchor", "digest", "doc_id", "state")
    )
    digest_runs = arrays.run_offsets(anchor, digest)
    anchor_runs = arrays.run_offsets(anchor)
    first_doc = np.repeat(doc_id[digest_runs[:-1]], np.diff(digest_runs))
    has_conflict = (
        first_doc != np.repeat(first_doc[anchor_runs[:-1]], np.diff(anchor_runs))
    ) | (state == _CONTESTED)
    is_contested = np.repeat(
        np.diff(arrays.offsets_of(has_conflict)[anchor_runs]) > 0, np.diff(anchor_runs)
    )
    phrases["state"][indices] = np.select(
        [doc_id > first_doc, is_contested], [_REPEATED, _CONTESTED], _OPEN
    )


def _distinct_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of sorted documents, deduplicated by ``doc_id`` and ``piece`` within each batch."""
    for batch in batches:
        run_starts = arrays.run_offsets(
            batch["doc_id"].to_numpy(), batch["piece"].to_numpy()
        )[:-1]
        batch = batch.take(run_starts) if len(run_starts) < len(batch) else batch
        yield from (batch[chunk] for chunk in arrays.chunk_slices(batch["bytes"]))


def _route_phrases(
    length: int, anchor_bytes: int, packets: Packets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition phrases by anchor. Phrases already classified within their chunk use other keys to avoid skew."""
    for chunk in _distinct_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["bytes"])
        if len(data) < length:
            continue
        starts, window_counts, anchors, digests = map(
            np.concatenate, zip(*_parse_phrases(data, offsets, length, anchor_bytes))
        )
        row_indices = arrays.offsets_to_parent_indices(np.searchsorted(starts, offsets))
        phrases = {
            name: chunk[name].to_numpy()[row_indices] for name in ("doc_id", "piece")
        }
        phrases |= {
            "start": starts - offsets[row_indices],
            "windows": window_counts,
            "anchor": anchors,
            "digest": digests,
        }
        state = phrases["state"] = np.full(len(starts), _OPEN, np.uint8)
        _mark_duplicate_phrases(phrases)

        keys = np.choose(state, [anchors, digests, phrases["doc_id"].view(np.uint64)])
        # Still route one contested phrase per anchor to the anchor's bucket, to propagate the contested state.
        contested_indices = np.flatnonzero(state == _CONTESTED)
        representatives = contested_indices[
            np.unique(anchors[contested_indices], return_index=True)[1]
        ]
        keys[representatives] = anchors[representatives]
        yield packets.pack(phrases, keys)


def _route_marked_phrases(packets: Packets, phrases: Records) -> pa.RecordBatch:
    phrases["state"] = phrases["state"].copy()
    _mark_duplicate_phrases(phrases)
    marked = take(phrases, phrases["state"] != _OPEN)
    return packets.pack(marked, marked["doc_id"] + marked["piece"])


def _merge_adjacent_runs(marked: Records) -> pa.RecordBatch:
    marked = take(
        marked, np.lexsort([marked[name] for name in ("start", "piece", "doc_id")])
    )
    marked = take(marked, arrays.run_offsets(*marked.values())[:-1])
    window_offsets = arrays.offsets_of(marked["windows"])
    runs = arrays.run_offsets(
        marked["doc_id"],
        marked["piece"],
        marked["state"],
        marked["start"] - window_offsets[:-1],
    )
    run_heads = take(marked, runs[:-1])
    run_stats = {
        "windows": np.diff(window_offsets[runs]).astype(np.int32),
        "contested": run_heads.pop("state") == _CONTESTED,
    }
    return pa.record_batch(run_heads | run_stats)


def find_candidate_windows(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the runs of repeated or ``contested`` windows in ``bytes``, as a ``start`` offset and ``windows`` count.

    Rows are keyed by ``doc_id``, which must not be null, and ``piece``, which distinguishes texts with the same id.
    """
    spark = texts.sparkSession
    est_phrases = (
        2
        * (texts.agg(F.sum(F.length("bytes"))).first()[0] or 0)
        // (length - anchor_bytes + 2)
    )
    by_anchor = Packets(spark, _PHRASE_DTYPES, est_phrases)
    by_doc = Packets(spark, _LOCATION_DTYPES, est_phrases)
    # A retried task must produce the same chunks, because they determine how its phrases are partitioned.
    sorted_texts = texts.sortWithinPartitions("doc_id", "piece")
    routed = sorted_texts.mapInArrow(
        partial(_route_phrases, length, anchor_bytes, by_anchor), by_anchor.schema
    )
    marked = by_anchor.for_each_bucket(
        routed, partial(_route_marked_phrases, by_doc), by_doc.schema
    )
    schema = "doc_id long, piece long, start int, windows int, contested boolean"
    return by_doc.for_each_bucket(marked, _merge_adjacent_runs, schema)
