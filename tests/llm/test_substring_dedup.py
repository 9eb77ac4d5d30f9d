"""Tests comparing substring deduplication with a brute-force index of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from skyalmanac.llm import queries, suffix_sort
from skyalmanac.llm.substring_dedup import remove_duplicate_substrings
from skyalmanac.plans.columns import small_frame
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
)


def brute_force_substring_dedup(corpus, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, sum(removal_mask), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, corpus, min_length, anchors=None):
    deduped_df = remove_duplicate_substrings(
        documents(spark, corpus), min_length, anchors
    )
    result_rows = rows(deduped_df, "doc_id", "n_removed", "removed", "kept", "repeats")
    assert {row[4] for row in result_rows} <= {"repeats"}
    actual = [
        (doc_id, count, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, count, spans, kept_bytes, _ in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(corpus, min_length))


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=200))
    corpus = [
        *EDGE_CASE_ROWS,
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage[10:60]}>"),
        (23, passage[:30]),
        (24, passage[30:60]),
        (25, passage + passage),
        (25, passage + passage),
        (None, passage),
        (26, prose(5, 30) * 3),
        (27, "a" * 3000 + "b" + "a" * 49),
        (28, EDGE_CASE_TEXTS[-1][100_000:1_500_000]),
    ]
    assert_matches_brute_force(spark, corpus, 50)


@pytest.mark.parametrize(("length", "anchors"), [(16, None), (77, [16]), (50, [])])
def test_concatenated_substrings_over_binary_alphabet(spark, length, anchors):
    rng = random.Random(length)
    base = "".join(rng.choices("ab", k=1500))
    offsets = [[rng.randrange(1400) for _ in range(4)] for _ in range(150)]
    corpus = [
        (rng.randrange(140), "".join(base[i : i + rng.randrange(130)] for i in starts))
        for starts in offsets
    ]
    assert_matches_brute_force(spark, corpus, length, anchors)


def test_substring_shared_by_all_documents_is_sorted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "_ROWS_PER_CHUNK", 100)
    duplicate_segments = [(n, 500 - n, b"x" * 50) for n in range(400)]
    segments_df = small_frame(
        spark, duplicate_segments, "piece long, doc_id long, bytes binary"
    )
    actual = rows(suffix_sort.find_repeated_starts(segments_df, 50))
    assert sorted(actual) == [(n, 0) for n in range(399)]


def test_sample_corpus(spark, sample_root):
    texts = load_sample_texts(sample_root)
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            count,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, count, spans, kept_bytes in brute_force_substring_dedup(
            texts.items(), 50
        )
    ]
    assert sorted(rows(queries.repeated_passages(spark, sample_root))) == sorted(
        expected
    )
