"""Tests for patience alignment and license notice detection in synthetic texts."""

from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyalmanac.llm import queries
from skyalmanac.llm.license_templates import TEMPLATES
from skyalmanac.llm.licenses import LicenseScanner, scan_licenses
from skyalmanac.llm.patience import align, longest_increasing_subsequence
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
)


def notices(text):
    (matches,) = LicenseScanner().scan(pa.array([text]))
    return [
        (name, round(coverage, 2), text[start:end])
        for name, coverage, start, end in matches
    ]


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(seq)
        for size in range(8)
        for seq in combinations(values, size)
        if list(seq) == sorted(seq)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_alignment_anchors_on_unique_tokens_and_aligns_gaps():
    text = "the x cat y the z dog the".split()
    template = "the cat the dog".split()
    assert align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3)]


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_each_notice_is_distinguished_from_similar_licenses(name, wording):
    text = f"{prose(1, 300)} the this of {wording.replace('{', '').replace('}', '')} and the {prose(2, 50)}"
    assert [match[:2] for match in notices(text)] == [(name, 1)]


def test_detects_edited_notices_but_not_reordered_words():
    words = TEMPLATES[0][1].split()
    edited = " ".join(
        ("new words" if i % 12 == 5 else word.upper()) for i, word in enumerate(words)
    )
    ((name, coverage, _),) = notices(edited)
    assert name == "MIT" and 0.85 < coverage < 0.95
    assert (
        notices(" ".join(sorted(words)))
        == notices("Released under the Frob License")
        == []
    )


@pytest.mark.parametrize("before", range(12))
@pytest.mark.parametrize("after", [0, 12])
def test_detects_notice_twice_the_template_length_at_every_offset(before, after):
    # The edited notice and the padding are synthetic.
    notice = "Licensed under the terms and conditions of the MIT License"
    assert notices("word " * before + notice + " word" * after) == [("MIT", 1, notice)]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "Apache-2.0",
            "      Apache License\n   Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE",
        ),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\n#include <stdio.h>"),
        ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
        (
            "LGPL-2.0",
            " * This library is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
            " * Library General Public License as published by the Free Software Foundation; either version 2 of\n"
            " * the License, or (at your option) any later version.",
        ),
    ],
)
def test_detects_headings_spdx_tags_and_comment_blocks(name, text):
    assert [match[0] for match in notices(text)] == [name]


def test_handles_repeated_notices_spelling_variants_and_unicode():
    notice = "Licenced under the “MIT Licence"
    assert notices(f"\U0001f600 {notice}”. " * 3) == [("MIT", 1, notice)] * 3


def test_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    corpus = [*EDGE_CASE_ROWS, (50, f"{long_text} All rights reserved.")]
    actual = rows(scan_licenses(documents(spark, corpus)), "doc_id", "notices")
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    expected = (
        "LicenseRef-All-Rights-Reserved",
        1,
        len(long_text) + 1,
        len(long_text) + 20,
    )
    assert [
        (doc_id, *map(tuple, matches)) for doc_id, matches in actual if matches
    ] == [(50, expected)]


def test_sample_corpus(spark, sample_root):
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu general",
    }
    keywords |= {
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "mit license",
    }
    expected = {
        doc_id: ",".join(
            name for name, keyword in keywords.items() if keyword in text.lower()
        )
        for doc_id, text in load_sample_texts(sample_root).items()
    }
    assert (
        dict(rows(queries.license_notices(spark, sample_root), "doc_id", "licenses"))
        == expected
    )
