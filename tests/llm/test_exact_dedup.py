"""Tests for exact deduplication and its persistent index."""

import hashlib
from collections import Counter

from skyalmanac.llm import queries, queries_sql
from skyalmanac.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates
from skyalmanac.plans.columns import small_frame
from tests.helpers import assert_matches_sql, physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_handles_nulls_ties_and_duplicate_rows(spark, tmp_path):
    long_text = EDGE_CASE_TEXTS[-1]
    corpus = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (3, "A")]
    corpus += [(None, "b"), (None, "b"), (5, long_text), (4, long_text)]
    result_df = deduplicate(
        {"all": documents(spark, corpus)}, DigestIndex(spark, str(tmp_path))
    )
    actual = rows(result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(row[:4] for row in actual) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, True),
            (3, 3, 3, False),
            (None, 3, 3, False),
            (3, 3, 1, True),
        ]
        + [
            (None, None, 2, True),
            (None, None, 2, False),
            (5, 5, 2, True),
            (4, 5, 2, False),
        ]
    )
    assert {row[4] for row in actual if row[1] == 2} == {
        hashlib.sha256(b"").hexdigest()
    }


def test_index_persists_across_sessions_and_reruns_are_idempotent(spark, tmp_path):
    def ingest_batch(batch_name, corpus, num_buckets):
        for table in spark.catalog.listTables(pattern="digest_index_*"):
            spark.sql(f"DROP TABLE {table.name}")
        df = documents(spark, corpus)
        deduped_df = drop_exact_duplicates(
            df, DigestIndex(spark, str(tmp_path), num_buckets), batch_name
        )
        assert deduped_df.columns == df.columns
        return sorted(rows(deduped_df, "doc_id", "text"))

    assert ingest_batch("monday", [(1, "a"), (2, "a"), (3, "b"), (3, "b")], 3) == [
        (2, "a"),
        (3, "b"),
    ]
    tuesday_batch = [(9, "a"), (3, "b"), (4, "c")]
    assert (
        ingest_batch("tuesday", tuesday_batch, 50)
        == ingest_batch("tuesday", tuesday_batch, None)
        == [(4, "c")]
    )
    index = DigestIndex(spark, str(tmp_path))
    assert index.buckets == 3
    assert sorted(rows(index.entries(), "keep_id", "first_delivery")) == [
        (2, "monday"),
        (3, "monday"),
        (4, "tuesday"),
    ]


def test_anti_join_shuffles_only_the_incoming_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=16)
    deduplicate({"first": documents(spark, [(1, "a")])}, index)
    plan = physical_plan(index.unseen(small_frame(spark, [(b"x",)], "digest binary")))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_sample_corpus(spark, sample_root):
    assert_matches_sql(
        queries.exact_copies(spark, sample_root),
        sample_root,
        queries_sql.EXACT_DUPLICATES,
    )
