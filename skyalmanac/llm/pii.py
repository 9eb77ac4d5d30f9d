"""PII detection and redaction.

Strict regex rules match well-formed emails, IP addresses, card numbers and international phone numbers. A semi-Markov
CRF (:mod:`skyalmanac.llm.semi_crf`) detects what they miss: obfuscated emails, local phone formats, adjacent numbers
that run together, names, addresses, account numbers and credentials.

The model considers every segment of every line. The decoder prunes a token only when the weights prove that it cannot
belong to an entity, so the result is identical to decoding each line in full.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyalmanac.llm import arrays
from skyalmanac.llm.pii_examples import KINDS, Example, generate_synthetic_examples
from skyalmanac.llm.pii_features import MAX_ENTITY_TOKENS, Tokens, luhn_sum
from skyalmanac.llm.semi_crf import SemiCrf

Span = tuple[str, int, int]

NUM_TRAINING_EXAMPLES = 5000
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(match)) <= 19 and luhn_sum(digits) % 10 == 0
    )


# A match counts only if its capture group matched. Other matches just consume invalid runs, keeping the search linear.
_STRICT_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9]([ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+([0-9])"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
STRICT_KINDS = tuple(_STRICT_RULES)
_STRICT_PREFILTER_PATTERN = "[0-9@]"


def strict_spans(text: str) -> list[Span]:
    """Return the strict regex matches that pass validation, leftmost and non-overlapping within each kind."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_RULES.items()
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


def train(examples: Iterable[Example]) -> SemiCrf:
    """Train a model in a single pass. Entities are expanded to token boundaries and skipped if too long."""

    def encode_example(text: str, entities: list[Span]) -> tuple[np.ndarray, list]:
        tokens = Tokens(text)
        segments = [
            (
                np.searchsorted(tokens.ends, start, "right"),
                np.searchsorted(tokens.starts, end),
                KINDS.index(kind) + 1,
            )
            for kind, start, end in entities
        ]
        valid_segments = [
            segment
            for segment in segments
            if 0 < segment[1] - segment[0] <= MAX_ENTITY_TOKENS
        ]
        return np.concatenate(list(tokens.feature_blocks())), valid_segments

    return SemiCrf(len(KINDS) + 1).fit(
        encode_example(text, entities) for text, entities in examples if text.strip()
    )


@cache
def default_model() -> SemiCrf:
    """Return the default model, trained lazily on synthetic examples and cached per process."""
    return train(generate_synthetic_examples(NUM_TRAINING_EXAMPLES))


def predict_spans(
    model: SemiCrf, text: str, known: dict[str, bytes] | None = None
) -> Iterator[Span]:
    """Yield the entities in each line's best segmentation. ``known`` is the :class:`Tokens` attribute cache."""
    tokens = Tokens(text, known)
    candidates = np.flatnonzero(tokens.contested(model))
    scores = model.token_scores(tokens.feature_blocks(candidates))
    runs = arrays.run_offsets(
        candidates - np.arange(len(candidates)),
        arrays.offsets_of(tokens.ends_line)[candidates],
    )
    for first, size in zip(candidates[runs[:-1]].tolist(), np.diff(runs).tolist()):
        for start, stop, label in model.divide(
            islice(scores, size), not tokens.ends_line[first + size - 1]
        ):
            yield KINDS[label - 1], int(tokens.starts[first + start]), int(
                tokens.ends[first + stop - 1]
            )


def _detect_spans(
    model: SemiCrf, known: dict[str, bytes], texts: pa.Array
) -> tuple[list[list[Span]], list[list[Span]]]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    batch_text = "\n".join(texts.to_pylist())
    line_starts = arrays.offsets_of(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = line_starts[lines_by_text.offsets.to_numpy()].tolist()
    strict = []
    strict_mask = np.zeros(len(batch_text), bool)
    for line_idx in pc.indices_nonzero(
        pc.match_substring_regex(lines, _STRICT_PREFILTER_PATTERN)
    ).to_pylist():
        offset = int(line_starts[line_idx])
        strict += [
            (kind, offset + start, offset + end)
            for kind, start, end in strict_spans(lines[line_idx].as_py())
        ]
    for _, start, end in strict:
        strict_mask[start:end] = True
    predicted = [
        span
        for span in predict_spans(model, batch_text, known)
        if not strict_mask[span[1] : span[2]].any()
    ]

    all_strict = [[] for _ in range(len(texts))]
    all_spans = [[] for _ in range(len(texts))]
    for spans_by_text, spans in ((all_strict, strict), (all_spans, strict + predicted)):
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            text_idx = bisect_right(text_starts, start) - 1
            spans_by_text[text_idx].append(
                (kind, start - text_starts[text_idx], end - text_starts[text_idx])
            )
    return all_strict, all_spans


def detect_pii(documents: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``strict_spans`` (regex matches) and ``spans`` (all detections), as ``kind``, ``start``, ``end`` structs.

    Spans are sorted by start. Offsets are in code points and end-exclusive. Model spans that overlap a strict span
    are dropped. Spans never cross a line feed. Null or empty text has no spans.
    """
    detect = partial(_detect_spans, model or default_model(), {})
    return arrays.with_computed_columns(
        documents, detect, f"strict_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(documents: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``<email>``. Overlapping spans are merged; null text becomes empty."""
    detect = partial(_detect_spans, model or default_model(), {})

    def redact_batch(texts: pa.Array) -> tuple[list[str]]:
        return (list(map(_mask_spans, texts.to_pylist(), detect(texts)[1])),)

    return arrays.with_computed_columns(documents, redact_batch, "text string")
