"""Convert documents to sets of word shingles and find the shingles shared between sets.

Shingles (*tokens*) and whole sets are identified by 64-bit hashes. Only shared tokens can contribute to an
intersection, so a similarity join needs only each set's size and shared tokens.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyalmanac.llm import arrays
from skyalmanac.llm.corpus import document_id, text_hash, text_or_empty
from skyalmanac.llm.packets import Packets, Records, take
from skyalmanac.plans.lineage import stored

# Frequency threshold and maximum number of hot tokens. Both only affect how counting is distributed across tasks.
HOT_COUNT = 4096
_MOST_HOT_TOKENS = 1 << 18
_COMMON_IN_CHUNK = 3
_ENTRY = {"token": "i8", "set_id": "i8"}
_WORD_BYTES = ~arrays.byte_class(b" \t\n\v\f\r")


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct tokens, the offsets into it, and a hash of each set."""
    data, offsets = arrays.flatten_bytes(texts)
    words, word_offsets = arrays.split_words(
        arrays.lower_ascii(data), offsets, _WORD_BYTES
    )
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words) + len(texts) * width, np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = (
            arrays.splitmix64_mix(rolling_hashes) + padded[step : step - width]
        )
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = rolling_hashes[arrays.concat_ranges(starts, counts)].view(np.int64)
    offsets = arrays.offsets_of(counts)

    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:stop].sort()
    distinct_indices = arrays.run_offsets(
        tokens, arrays.offsets_to_parent_indices(offsets)
    )[:-1]
    tokens = tokens[distinct_indices]
    offsets = np.searchsorted(distinct_indices, offsets)
    prefix_sums = np.append(np.uint64(0), np.cumsum(arrays.splitmix64_mix(tokens)))
    return tokens, offsets, np.diff(prefix_sums[offsets]).view(np.int64)


def _compute_batch_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.chunk_slices(batch["text"])
    ):
        tokens, offsets, set_ids = shingle_sets(rows["text"], width)
        tokens = np.sort(tokens)
        runs = arrays.run_offsets(tokens)
        common = np.flatnonzero(np.diff(runs) >= _COMMON_IN_CHUNK)
        token_counts = pa.StructArray.from_arrays(
            [tokens[runs[common]], np.diff(runs)[common]], ["token", "count"]
        )
        common_col = arrays.to_list_array(
            token_counts, np.append(0, np.full(len(rows), len(common)))
        )
        sets = {
            "set_id": pa.array(set_ids, mask=np.diff(offsets) == 0),
            "size": np.diff(offsets),
        }
        yield pa.record_batch(
            {name: rows[name] for name in ("doc_id", "text_hash")}
            | sets
            | {"common": common_col}
        )


def compute_shingle_stats(documents: DataFrame, width: int) -> DataFrame:
    """Materialise each row's ``doc_id``, ``text_hash``, ``set_id`` (null for the empty set) and ``size``.

    ``common`` holds the frequent token counts for a whole chunk of documents, stored on the chunk's first row.
    """
    texts = documents.select(
        document_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    schema = "doc_id long, text_hash long, set_id long, size long, common array<struct<token: long, count: long>>"
    return stored(texts.mapInArrow(partial(_compute_batch_stats, width), schema))


def _find_hot_tokens(shingle_stats: DataFrame) -> np.ndarray:
    counts = (
        shingle_stats.select(F.inline("common"))
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    hot_tokens = (
        counts.filter(F.col("count") >= HOT_COUNT)
        .orderBy(F.desc("count"), "token")
        .limit(_MOST_HOT_TOKENS)
    )
    return hot_tokens.toArrow()["token"].to_numpy()


def _is_hot_token(tokens: np.ndarray, hot: Broadcast) -> np.ndarray:
    return pc.is_in(tokens, pa.array(hot.value)).to_numpy(zero_copy_only=False)


def _route_tokens(
    width: int, packets: Packets, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket each distinct set's entries by token. Hot tokens need no counting and are bucketed by ``set_id``."""
    seen_set_ids = set()
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in arrays.chunk_slices(batch["text"])
    ):
        tokens, offsets, set_ids = shingle_sets(texts, width)
        is_new = np.zeros(len(set_ids), bool)
        for i, set_id in enumerate(set_ids.tolist()):
            is_new[i] = set_id not in seen_set_ids
            seen_set_ids.add(set_id)
        row_indices = arrays.offsets_to_parent_indices(offsets)
        entries = take(
            {"token": tokens, "set_id": set_ids[row_indices]}, is_new[row_indices]
        )
        yield packets.pack(
            entries,
            np.where(
                _is_hot_token(entries["token"], hot),
                entries["set_id"],
                entries["token"],
            ),
        )


def _count(packets: Packets, hot: Broadcast, entries: Records) -> pa.RecordBatch:
    """Count the shared tokens in a bucket and re-bucket them, with their counts, by ``set_id``."""
    may_be_shared = _is_hot_token(entries["token"], hot)
    may_be_shared[arrays.duplicate_indices(entries["token"])] = True
    entries = take(entries, may_be_shared)
    entries = take(entries, np.lexsort((entries["set_id"], entries["token"])))
    entries = take(
        entries, arrays.run_offsets(entries["token"], entries["set_id"])[:-1]
    )
    counts = np.diff(arrays.run_offsets(entries["token"]))
    entries["count"] = np.where(
        _is_hot_token(entries["token"], hot), HOT_COUNT, np.repeat(counts, counts)
    )
    entries = take(entries, entries["count"] > 1)
    entries = take(entries, np.argsort(entries["set_id"]))
    return packets.pack(entries, entries["set_id"])


def _route_set_sizes(
    packets: Packets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket set sizes by ``set_id``, encoding each size as a token with a sentinel count of 0."""
    for batch in batches:
        set_ids = batch["set_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        yield packets.pack(
            {"set_id": set_ids, "token": sizes, "count": np.zeros_like(sizes)}, set_ids
        )


def _assemble_sets(percent: int, entries: Records) -> pa.RecordBatch:
    entries = take(entries, np.lexsort((entries["count"] > 0, entries["set_id"])))
    set_offsets = arrays.run_offsets(entries["set_id"])
    starts = set_offsets[:-1]
    n_shared = np.diff(set_offsets) - 1
    meets_threshold = 100 * n_shared >= percent * entries["token"][starts]
    starts = starts[meets_threshold]
    n_shared = n_shared[meets_threshold]
    shared = take(entries, arrays.concat_ranges(starts + 1, n_shared))
    offsets = arrays.offsets_of(n_shared)
    list_cols = {
        "tokens": arrays.to_list_array(shared["token"], offsets),
        "counts": arrays.to_list_array(shared["count"], offsets),
    }
    return pa.record_batch(
        {
            "set_id": entries["set_id"][starts],
            "size": entries["token"][starts],
            **list_cols,
        }
    )


def find_shared_tokens(
    documents: DataFrame, shingle_stats: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets from :func:`compute_shingle_stats` with at least ``percent`` of their tokens in any other set.

    Each row has ``set_id``, ``size``, the shared ``tokens`` and their ``counts``. Hot tokens are not recounted and
    are all reported with the count :data:`HOT_COUNT`.
    """
    spark = documents.sparkSession
    n_tokens = shingle_stats.agg(F.sum("size")).first()[0] or 0
    hot = spark.sparkContext.broadcast(_find_hot_tokens(shingle_stats))
    token_packets = Packets(spark, _ENTRY, n_tokens)
    set_packets = Packets(spark, _ENTRY | {"count": "i4"}, n_tokens)
    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    routed_tokens = texts.mapInArrow(
        partial(_route_tokens, width, token_packets, hot), token_packets.schema
    )
    token_counts = token_packets.for_each_bucket(
        routed_tokens, partial(_count, set_packets, hot), set_packets.schema
    )
    sets = shingle_stats.select("set_id", "size").dropna().distinct()
    set_sizes = sets.mapInArrow(
        partial(_route_set_sizes, set_packets), set_packets.schema
    )
    schema = "set_id long, size long, tokens array<long>, counts array<int>"
    return set_packets.for_each_bucket(
        token_counts.union(set_sizes), partial(_assemble_sets, percent), schema
    )
