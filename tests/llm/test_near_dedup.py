"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyalmanac.llm import near_dedup, prefixes, queries, queries_sql, shingles
from skyalmanac.llm.near_dedup import (
    drop_near_duplicates,
    groups_with_link_counts,
    count_links_per_document,
    near_duplicate_groups,
    find_similar_sets,
)
from tests.helpers import assert_matches_sql, rows
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def brute_force_near_dedup(corpus, width=5, percent=75):
    sets = [shingle_set(text, width) for _, text in corpus]
    labels = list(range(len(corpus)))
    for a, b in combinations(range(len(corpus)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            sets[a], sets[b], percent
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_set, label in zip(corpus, sets, labels):
        ids = [
            other_id
            for (other_id, _), other_label in zip(corpus, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(doc_set), min(ids, default=None)


def make_near_duplicates(seed, num_texts, num_words, max_edits):
    """Generate a cluster of texts by editing earlier ones, so that many are only transitively linked."""
    rng = random.Random(seed)
    cluster = [prose(seed, num_words).split()]
    while len(cluster) < num_texts:
        words = rng.choice(cluster[:1] + cluster)[rng.randrange(3) :]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = rng.choice("uvwxyz")
        cluster.append(words)
    return [" ".join(words) for words in cluster]


@settings(max_examples=500, deadline=None)
@given(st.integers(1, 150), st.integers(30, 100), st.integers(0, 2**32))
def test_sets_at_threshold_share_a_signature_within_size_bounds(overlap, percent, seed):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // percent
    tokens = rng.integers(-(2**63), 2**63, union_size)
    counts = rng.choice([2, 40, 5000], union_size, p=rng.dirichlet([0.4] * 3))
    split = rng.integers(overlap, union_size + 1)
    sides = [np.arange(split), np.r_[:overlap, split:union_size]]
    a, b = (
        dict(
            zip(
                *prefixes.compute_signatures(
                    tokens[side], counts[side], len(side), percent
                )
            )
        )
        for side in sides
    )
    assert any(
        a[signature] >= len(sides[1]) and b[signature] >= len(sides[0])
        for signature in a.keys() & b.keys()
    )


def test_only_rare_tokens_form_single_token_signatures():
    tokens = np.random.default_rng(0).integers(0, 2**62, 4000)
    rare_signatures, _ = prefixes.compute_signatures(tokens, np.full(4000, 2), 4000, 75)
    frequent_signatures, _ = prefixes.compute_signatures(
        tokens, np.full(4000, 100), 4000, 75
    )
    assert len(rare_signatures) == 1001 and set(rare_signatures) <= set(tokens)
    assert len(frequent_signatures) < 4000 and not set(frequent_signatures) & set(
        tokens
    )


def test_clusters_and_edge_case_rows_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_COUNT", 60)
    monkeypatch.setattr(prefixes, "COMBINE_FROM", (8, 60))
    texts = [
        *make_near_duplicates(1, 200, 90, 3),
        *make_near_duplicates(2, 40, 30, 1),
        "ONE",
        "É",
        "é",
        EDGE_CASE_TEXTS[-1][:2_000_000],
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "b c d e f g h i"]
    corpus = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    groups_df = near_duplicate_groups(documents(spark, corpus), block_tokens=4000)
    assert Counter(rows(groups_df, "doc_id", "n_shingles", "component_id")) == Counter(
        brute_force_near_dedup(corpus)
    )


def test_each_link_between_distinct_sets_is_emitted_once(spark):
    corpus = list(
        enumerate(prose(seed, 4 + seed % 9, vocabulary=14) for seed in range(250))
    )
    membership_df, links_df = find_similar_sets(
        documents(spark, corpus), width=1, percent=60, block_tokens=4000
    )
    sets = {
        set_id: shingle_set(corpus[doc_id][1], 1)
        for doc_id, set_id in rows(membership_df)
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 60)
    ]
    assert len(expected) > 500
    assert sorted(tuple(sorted(link)) for link in rows(links_df)) == expected


def test_links_are_counted_for_every_row(spark):
    texts = [prose(seed % 200, 4 + seed % 5, vocabulary=14) for seed in range(250)]
    corpus = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (300, None),
        (301, ""),
        (302, "all by itself"),
    ]
    sets = [shingle_set(text, 1) for _, text in corpus]
    expected = [
        sum(meets_jaccard_threshold(doc_set, other, 60) for other in sets)
        - bool(doc_set)
        for doc_set in sets
    ]
    counts_df = count_links_per_document(
        documents(spark, corpus), width=1, percent=60, block_tokens=4000
    )
    assert Counter(rows(counts_df)) == Counter(
        (doc_id, count) for (doc_id, _), count in zip(corpus, expected)
    )


def test_link_counts_include_all_links_within_a_cluster(spark):
    corpus = [
        *enumerate(make_near_duplicates(1, 120, 90, 3)),
        (300, None),
        (301, ""),
        (302, "all by itself"),
        (None, "no id"),
    ]
    corpus += [corpus[0], (None, corpus[1][1])]
    sets = [shingle_set(text, 5) for _, text in corpus]
    counts = [
        sum(meets_jaccard_threshold(doc_set, other, 75) for other in sets)
        - bool(doc_set)
        for doc_set in sets
    ]
    groups_df = groups_with_link_counts(documents(spark, corpus), block_tokens=4000)
    assert Counter(rows(groups_df)) == Counter(
        (*row, count) for row, count in zip(brute_force_near_dedup(corpus), counts)
    )


@pytest.fixture
def reordered_blocks(monkeypatch):
    """Reverse the right side of each tile to simulate nondeterministic ordering after a shuffle."""
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: original_tiles(*args).withColumn("right", F.reverse("right")),
    )


def test_links_are_independent_of_order_within_a_block(spark, reordered_blocks):
    corpus = list(
        enumerate(
            prose(seed, 60) + suffix for seed in range(10) for suffix in ("", " more")
        )
    )
    groups_df = groups_with_link_counts(documents(spark, corpus))
    assert Counter(rows(groups_df)) == Counter(
        (*row, 1) for row in brute_force_near_dedup(corpus)
    )


def test_near_duplicates_cluster_with_large_exact_duplicate_group(
    spark, reordered_blocks, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_COUNT", 60)
    monkeypatch.setattr(prefixes, "COMBINE_FROM", (8, 60))
    words = prose(5, 60).split()
    # Each variant links only to the original, so a transitive link cannot mask a missing one.
    variants = [
        " ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(5, 55, 5)
    ]
    docs_df = documents(spark, list(enumerate([" ".join(words)] * 200 + variants)))
    actual = rows(groups_with_link_counts(docs_df), "doc_id", "component_id", "n_links")
    assert sorted(actual) == [
        (doc_id, 0, 209 if doc_id < 200 else 200) for doc_id in range(210)
    ]


def test_keeps_one_row_per_group(spark):
    text = prose(3, 80)
    duplicates = [(4, text + " more"), (2, text), (2, text), (None, text)]
    docs_df = documents(spark, [*duplicates, (7, "other"), (8, ""), (9, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(rows(deduped_df, "doc_id", "text")) == [
        (2, text),
        (7, "other"),
        (8, ""),
        (9, None),
    ]


def test_sample_corpus(spark, sample_root):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_root),
        sample_root,
        queries_sql.NEAR_DUPLICATES,
    )
