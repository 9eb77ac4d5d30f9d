"""Tests for PII detection: strict regex patterns, semi-CRF inference and predicted spans. All data is synthetic."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyalmanac.llm import pii, pii_features, queries
from skyalmanac.llm.pii_examples import KINDS, generate_synthetic_examples
from skyalmanac.llm.pii_features import Tokens
from skyalmanac.llm.semi_crf import SemiCrf
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
)


def reference_strict_matches(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- ()1\n٣",
                "0255.",
                "256",
                "1.2.",
                "b@c.d",
                "4111111111111111",
                "+49301",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pii.strict_spans("".join(fragments)) == reference_strict_matches(
        "".join(fragments)
    )


def enumerate_segmentations(num_tokens, max_length, num_labels):
    if not num_tokens:
        yield []
    for length in range(1, min(max_length, num_tokens) + 1):
        for label in range(length > 1, num_labels):
            for prefix in enumerate_segmentations(
                num_tokens - length, max_length, num_labels
            ):
                yield [*prefix, (num_tokens - length, num_tokens, label)]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SemiCrf(labels=3)
    model.weights[:40], model.transitions[:] = rng.normal(size=(40, 3)), rng.normal(
        size=(3, 3)
    )
    features = rng.integers(0, 40, (6, 3, 2))
    scores = model.scores(features)
    segmentations = list(enumerate_segmentations(6, 3, 3))

    def compute_weight(segmentation):
        steps = zip([0, *(label for _, _, label in segmentation)], segmentation)
        return math.exp(
            sum(
                model.transitions[prev, y] + scores[b - 1, b - a - 1, y]
                for prev, (a, b, y) in steps
            )
        )

    assert model.decode([features[:4], features[4:]]) == [
        span for span in max(segmentations, key=compute_weight) if span[2]
    ]
    expected = np.zeros_like(scores)
    for segmentation in segmentations:
        for start, stop, label in segmentation:
            expected[stop - 1, stop - start - 1, label] += compute_weight(segmentation)
    assert model.marginals(scores)[0] == pytest.approx(
        expected / sum(map(compute_weight, segmentations))
    )


def test_precision_and_recall_on_held_out_sentences():
    counts = Counter()
    for text, entities in generate_synthetic_examples(400, seed=1):
        predicted = set(pii.predict_spans(pii.default_model(), text))
        counts.update(
            right=len(predicted & set(entities)),
            found=len(predicted),
            there=len(entities),
        )
    assert counts["right"] >= 0.97 * max(counts["found"], counts["there"])


def test_redaction(spark):
    cases = {
        "Write to jo.doe@example.org or jo [at] example [dot] org.": "Write to <email> or <email>.",
        "\U0001f600\nAsk Dr. Quibble on (415) 555-0132 today": "\U0001f600\nAsk <name> on <phone> today",
        "so +1 (269) 555-3296 4111111111111111 and": "so <phone> <card> and",
        "It is at 12 Madeup Street with password=0a1b2c3d4e5f6a7b": "It is at <address> with password=<secret>",
        "x 192.0.2.1@example.org y": "x <email> y",
        "From: Zorbel Q. Vantrip <zv@example.org>": "From: <name> <<email>>",
        "Hello, my name is Oolan Brisk and this is mine.": "Hello, my name is <name> and this is mine.",
        "It calls base64url in Gtk3Window.": "It calls base64url in Gtk3Window.",
        "Version 2.0 of 2024-03-31 costs $19.99.": "Version 2.0 of 2024-03-31 costs $19.99.",
        "order 4111111111111112, at 300.1.2.999": "order 4111111111111112, at 300.1.2.999",
    }
    actual = rows(
        pii.redact(documents(spark, list(enumerate(cases)))), "doc_id", "text"
    )
    assert sorted(actual) == list(enumerate(cases.values()))


def test_detects_names_without_a_context_keyword(spark):
    # The name is fictitious.
    templates = [
        "Best regards, {}",
        "Yours sincerely, {}",
        "author: {}",
        "page 7 of it is as it was and so on, author: {}",
    ]
    templates += ["first line\n\nBest regards, {}\nlast line"]
    docs_df = documents(
        spark,
        [
            (doc_id, template.format("Oolan Brisk"))
            for doc_id, template in enumerate(templates)
        ],
    )
    assert sorted(rows(pii.redact(docs_df), "doc_id", "text")) == list(
        enumerate(t.format("<name>") for t in templates)
    )


def reference_decode_spans(model, lines):
    offset = 0
    for line in lines:
        tokens = Tokens(line)
        for start, stop, label in model.decode(tokens.feature_blocks()):
            yield KINDS[label - 1], offset + tokens.starts[start], offset + tokens.ends[
                stop - 1
            ]
        offset += len(line) + 1


@pytest.mark.parametrize("noise", [0, 0.2, 0.6])
def test_pruned_decoding_matches_full_decoding(noise, monkeypatch):
    monkeypatch.setattr(pii_features, "_TOKENS_PER_SCREENING", 500)
    rng = np.random.default_rng(0)
    trained_model = pii.default_model()
    model = SemiCrf(len(KINDS) + 1)
    model.weights[:] = rng.normal(trained_model.weights, noise)
    model.transitions[:] = rng.normal(trained_model.transitions, noise)
    lines = [text for text, _ in generate_synthetic_examples(200, seed=2)]
    lines += ["", " ".join(lines[:60]), " \t", "x"]
    assert list(pii.predict_spans(model, "\n".join(lines))) == list(
        reference_decode_spans(model, lines)
    )


def test_spans_crossing_line_breaks_are_not_scored(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_of_form = pii_features._Window.of_form
    model = SemiCrf(len(KINDS) + 1)
    model.weights[:] = -1

    def of_form_spy(window, start, *args):
        scored_counts.append(len(start))
        return original_of_form(window, start, *args)

    monkeypatch.setattr(pii_features._Window, "of_form", of_form_spy)
    assert (
        not Tokens("\n".join(rng.choice(["word", "Word", "7", "-"], 2000)))
        .contested(model)
        .any()
    )
    assert sum(scored_counts) < 50


@settings(deadline=None)
@given(st.text())
def test_tokens_are_alphanumeric_runs_or_single_symbols(text):
    tokens = Tokens(text)
    assert list(zip(tokens.starts, tokens.ends)) == [
        match.span() for match in re.finditer(r"[^\W_]+|\S", text)
    ]


def test_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1].replace("\n", " ") + " "
    corpus = [
        *EDGE_CASE_ROWS,
        (50, long_text + "192.0.2.7"),
        (51, "x" * 200_000 + "@ " + "9" * 50_000 + ".1.1.1"),
    ]
    actual = rows(pii.detect_pii(documents(spark, corpus)), "doc_id", "spans")
    assert len(actual) == len(corpus)
    expected = ("ip", len(long_text), len(long_text) + 9)
    assert [(doc_id, *map(tuple, spans)) for doc_id, spans in actual if spans] == [
        (50, expected)
    ]


def test_sample_corpus(spark, sample_root):
    texts = load_sample_texts(sample_root)
    for doc_id, *counts, digest, spans in rows(
        queries.personal_data(spark, sample_root)
    ):
        text = texts.pop(doc_id)
        strict_spans = [
            ":".join(map(str, span))
            for span in sorted(reference_strict_matches(text), key=lambda span: span[1])
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in pii.STRICT_KINDS
        ]
        assert set(strict_spans) <= set(spans.split(","))
        assert spans.count("secret") == len(re.findall("(?i)password=|token = ", text))
        assert not spans or re.search("[0-9]{3}|[@=]|[0-9][.][0-9]+[.][0-9]", text)
    assert not texts
