"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

:mod:`skyalmanac.llm.suffix_sort` finds duplicates by prefix doubling. Sorting all suffixes shuffles about twenty
times the corpus size per step, so :mod:`skyalmanac.llm.phrases` first filters out text that needs no sorting: phrases
that cannot match anything, and exact copies of a phrase. This prefilter does not affect the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.llm import arrays, phrases, suffix_sort
from skyalmanac.llm.corpus import document_id, text_hash, text_or_empty
from skyalmanac.plans.columns import unique_column_name
from skyalmanac.plans.lineage import prompt_shuffle_cleanup, stored

MIN_BYTES = 50
_WINDOWS_PER_SEGMENT = 1 << (suffix_sort.OFFSET_BITS - 1)
_TEXT_KEYS = ["doc_id", "piece"]


def _extract_segments(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by runs of windows as bounded-length segments with unique ids."""
    stop = F.col("start") + F.col("windows")
    parts = runs.withColumn(
        "at", F.explode(F.sequence("start", stop - 1, F.lit(_WINDOWS_PER_SEGMENT)))
    )
    size = (
        F.least(stop - F.col("at"), F.lit(_WINDOWS_PER_SEGMENT)) + length - 1
    ).alias("size")
    parts_by_text = stored(
        parts.groupBy(*_TEXT_KEYS).agg(
            F.collect_list(F.struct("at", size)).alias("parts")
        )
    )

    def extract(part: Column) -> Column:
        content = F.substr("bytes", part["at"] + 1, part["size"])
        return F.struct(part["at"].alias("start"), content.alias("bytes"))

    segments = (
        texts.join(parts_by_text, _TEXT_KEYS)
        .select(*_TEXT_KEYS, F.inline(F.transform("parts", extract)))
        .distinct()
    )
    return stored(segments.withColumn("stretch", F.monotonically_increasing_id()))


def _find_repeated_runs(
    texts: DataFrame, length: int, anchors: Sequence[int]
) -> DataFrame:
    """Find runs of windows that also occur in a document with a smaller id, as ``start`` and a ``windows`` count."""
    if anchors:
        candidates = stored(phrases.find_candidate_windows(texts, length, anchors[0]))
    else:
        full_text_run = {
            "start": F.lit(0),
            "windows": F.length("bytes") - length + 1,
            "contested": F.lit(True),
        }
        candidates = (
            texts.withColumns(full_text_run)
            .filter(F.col("windows") > 0)
            .drop("bytes")
            .distinct()
        )
    segments = _extract_segments(texts, candidates.filter("contested"), length)

    segment_texts = segments.select("doc_id", F.col("stretch").alias("piece"), "bytes")
    if anchors[1:]:
        segment_runs = _find_repeated_runs(segment_texts, length, anchors[1:]).drop(
            "doc_id"
        )
    else:
        segment_runs = suffix_sort.find_repeated_starts(
            segment_texts, length
        ).withColumn("windows", F.lit(1))
    joined = segment_runs.toDF("stretch", "offset", "windows").join(segments, "stretch")
    text_runs = joined.select(
        *_TEXT_KEYS, (F.col("start") + F.col("offset")).alias("start"), "windows"
    )
    return (
        candidates.filter(~F.col("contested")).drop("contested").unionByName(text_runs)
    )


def find_repeated_windows(
    documents: DataFrame, length: int = MIN_BYTES, anchors: Sequence[int] | None = None
) -> DataFrame:
    """Materialise the start offsets of ``length``-byte substrings that also occur in a document with a smaller id.

    Returns one row per document with matches: ``doc_id``, ``text_hash``, and ``runs`` of ``start`` and ``windows``.
    ``anchors`` gives the anchor length for each prefilter pass; if it is empty, every suffix is sorted.
    """
    anchors = (length // 2, length - 4) if anchors is None else anchors
    if not 16 <= length <= _WINDOWS_PER_SEGMENT // 2 or not all(
        8 <= anchor <= length for anchor in anchors
    ):
        raise ValueError(
            f"the length must be 16 to {_WINDOWS_PER_SEGMENT // 2} bytes, and anchors from 8 up to that"
        )
    texts = documents.select(
        document_id(),
        text_hash().alias("piece"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    with prompt_shuffle_cleanup(documents.sparkSession):
        runs = _find_repeated_runs(
            texts.filter(F.col("doc_id").isNotNull()), length, anchors
        )
        runs_by_document = runs.groupBy("doc_id", F.col("piece").alias("text_hash"))
        return stored(
            runs_by_document.agg(
                F.collect_list(F.struct("start", "windows")).alias("runs")
            )
        )


def _remove_spans(length: int, rows: pa.StructArray) -> tuple:
    (data, offsets), runs = arrays.flatten_bytes(rows.field("bytes")), rows.field(
        "runs"
    )
    starts, window_counts = (field.to_numpy() for field in runs.flatten().flatten())
    # Leave a one-byte gap between texts so that spans never merge across documents.
    bases = offsets + np.arange(len(offsets))
    starts = starts + np.repeat(bases[:-1], runs.value_lengths())
    starts, ends = np.sort(starts), np.sort(starts + window_counts + length - 1)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]

    span_offsets = np.searchsorted(starts, bases)
    row_indices = arrays.offsets_to_parent_indices(span_offsets)
    removed_offsets = arrays.offsets_of(ends - starts)[span_offsets]
    bounds = np.concatenate(
        [
            [0],
            np.stack([starts - row_indices, ends - row_indices], axis=1).ravel(),
            [len(data)],
        ]
    )
    deduped = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
    spans = pa.StructArray.from_arrays(
        [starts - bases[row_indices], ends - bases[row_indices]], ["start", "end"]
    )
    return (
        np.diff(removed_offsets),
        arrays.to_list_array(spans, span_offsets),
        arrays.to_binary_array(deduped, offsets - removed_offsets),
    )


def remove_duplicate_substrings(
    documents: DataFrame, length: int = MIN_BYTES, anchors: Sequence[int] | None = None
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are found in the original input and never span documents. Duplicates within a document, or between rows
    with the same id, are retained. Rows with a null id are excluded from matching. Null text is treated as empty.

    Adds ``n_removed``, the maximal ``removed`` spans in bytes (end exclusive), and the ``kept`` bytes. A span boundary
    may split a multi-byte character; use ``make_valid_utf8`` to repair the result.
    """
    temp_name = unique_column_name(documents, "repeats")
    duplicates = find_repeated_windows(documents, length, anchors).select(
        F.struct("*").alias(temp_name)
    )
    match_col = F.col(temp_name)
    joined = documents.join(
        duplicates,
        (document_id() == match_col["doc_id"])
        & (text_hash() == match_col["text_hash"]),
        "left",
    )
    input_col = F.struct(
        text_or_empty().cast("binary").alias("bytes"),
        F.coalesce(match_col["runs"], F.array()).alias("runs"),
    )
    schema = (
        "n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return arrays.with_computed_columns(
        joined, lambda rows: _remove_spans(length, rows), schema, input_col
    ).drop(temp_name)
