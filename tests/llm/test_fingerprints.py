"""Tests comparing paragraph diffs recovered from fingerprints with plain set differences."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyalmanac.llm import fingerprints
from skyalmanac.plans.columns import small_frame
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

PAIRS_SCHEMA = "pair int, old array<bigint>, new array<bigint>, outcome string"


def test_differences_of_any_size_are_recovered_exactly(spark):
    rng = random.Random(4)
    pairs = [(-1, None, None, ""), (-2, None, [0], "")]
    set_sizes = [(3000, 2, 1), (5, 2500, 900), (7, 0, 0)]
    set_sizes += [
        (rng.randrange(30), num_removed, rng.randrange(30)) for num_removed in range(60)
    ]
    for index, sizes in enumerate(set_sizes):
        shared, removed, added = (
            [rng.randrange(-(2**63), 2**63) for _ in range(size)] for size in sizes
        )
        pairs.append((index, shared + removed, added + shared, "clashes"))
    diffs = {
        row.pair: row
        for row in fingerprints.compare_versions(
            small_frame(spark, pairs, PAIRS_SCHEMA)
        ).collect()
    }
    for pair_id, old, new, _ in pairs:
        old, new = set(old or []), set(new or [])
        assert (diffs[pair_id].removed, diffs[pair_id].added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diffs[pair_id].likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert diffs[0].cells == fingerprints.CELLS
    assert diffs[1].cells > 3400


def test_changed_paragraph_digests_are_recovered_from_fingerprints_alone(spark):
    versions_df = documents(
        spark, [(1, "kept\nold\n\nalso kept"), (2, "also kept\r\nkept\nnew\nkept")]
    )
    old, new = (
        encoded
        for _, encoded in sorted(
            rows(fingerprints.with_fingerprint(versions_df), "doc_id", "fingerprint")
        )
    )
    tables = [fingerprints.from_fingerprint(F.lit(encoded)) for encoded in (old, new)]
    digests = [F.array(F.xxhash64(F.lit(paragraph))) for paragraph in ("old", "new")]
    diff, removed, added = (
        spark.range(1)
        .select(fingerprints.peel(fingerprints.subtract(*tables)), *digests)
        .first()
    )
    assert tuple(diff) == (True, removed, added)


def test_edge_case_rows(spark):
    actual = rows(
        fingerprints.with_fingerprint(documents(spark, EDGE_CASE_ROWS)),
        "text",
        "fingerprint",
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    distinct_pairs = {
        ((text or "").strip(), fingerprint) for text, fingerprint in actual
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in actual})
    )


def test_empty_input(spark):
    assert fingerprints.compare_versions(small_frame(spark, [], PAIRS_SCHEMA)).isEmpty()


def test_recovered_digests_resolve_to_paragraphs(spark):
    lines = [f"line {index}" for index in range(300)]
    versions = [
        (1, "kept\nold\n\nmoved\nold", "moved\r\nkept\nnew", "clashes"),
        (2, None, "", "clashes"),
        (None, None, "first words", "clashes"),
        (4, "\n".join(lines), "\n".join(lines[::3]), "clashes"),
    ]
    df = small_frame(
        spark, versions, "pair int, old_text string, new_text string, change string"
    )
    expected = [
        (1, "removed", "old", 2),
        (1, "removed", "old", 5),
        (1, "added", "new", 3),
    ]
    expected += [(None, "added", "first words", 1)]
    expected += [
        (4, "removed", line, index + 1) for index, line in enumerate(lines) if index % 3
    ]
    assert Counter(rows(fingerprints.changed_paragraphs(df))) == Counter(expected)
    assert fingerprints.changed_paragraphs(df.limit(0)).isEmpty()
