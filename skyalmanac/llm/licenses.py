"""Detect license notices by aligning texts with templates.

A template's *coverage* is the fraction of its words that patience alignment matches, in order, within a window of twice
its length. Word counts give an upper bound on coverage, so only windows that could reach the threshold are aligned.
"""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyalmanac.llm import arrays
from skyalmanac.llm.license_templates import TEMPLATES
from skyalmanac.llm.patience import align

MIN_COVERAGE = 0.8
NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)

# Word characters are ASCII alphanumerics and all non-ASCII characters except Latin-1 symbols and general punctuation.
_WORD = re.compile("[0-9A-Za-zÀ-῿⁀-\U0010ffff]+")
_WORD_BYTE_CLASS = arrays.byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)
_SPELLING_VARIANTS = {b"licence": b"license", b"licenced": b"licensed"}


def _tokenize(text: str) -> list[bytes]:
    return [
        _SPELLING_VARIANTS.get(word, word)
        for word in (token.encode().lower() for token in _WORD.findall(text))
    ]


def _replace_non_ascii_symbols(data: np.ndarray) -> np.ndarray:
    """Return a copy of the UTF-8 data with every byte of non-ASCII, non-word characters replaced by a space."""
    data, e2_offsets = data.copy(), np.flatnonzero(data == 0xE2)
    for starts, size in (
        (np.flatnonzero(data == 0xC2), 2),
        (e2_offsets[data[e2_offsets + 1] == 0x80], 3),
    ):
        data[starts[:, None] + np.arange(size)] = ord(" ")
    return data


class _Template(NamedTuple):
    license: str
    words: list[int]
    required: set[int]
    needed: int
    distinct: np.ndarray
    counts: np.ndarray

    def could_match(self, word_counts: np.ndarray) -> np.ndarray:
        return (
            np.minimum(word_counts[..., self.distinct], self.counts).sum(axis=-1)
            >= self.needed
        )


class _Match(NamedTuple):
    merit: int
    coverage: float
    license: str
    first: int
    last: int


class LicenseScanner:
    """Match texts against ``(license, text)`` templates. Words are encoded as integer IDs; 0 is out of vocabulary."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("the least coverage must be above 0 and at most 1")
        vocab, self._templates = {}, []
        for name, text in templates:
            parts = enumerate(re.split("[{}]", text))
            tokens = [
                (vocab.setdefault(w, len(vocab) + 1), i % 2)
                for i, part in parts
                for w in _tokenize(part)
            ]
            if not tokens:
                raise ValueError(f"a template of {name} has no words")
            ids = [word_id for word_id, _ in tokens]
            required = {i for i, (_, braced) in enumerate(tokens) if braced}
            min_matches = math.ceil(min_coverage * len(ids) - 1e-9)
            self._templates.append(
                _Template(
                    name,
                    ids,
                    required,
                    min_matches,
                    *np.unique(ids, return_counts=True),
                )
            )
        self._size = len(vocab) + 1
        vocab |= {
            variant: vocab.get(word, 0) for variant, word in _SPELLING_VARIANTS.items()
        }
        self._vocabulary = pa.array(list(vocab), pa.large_binary())
        self._numbers = np.array([*vocab.values(), 0])

    def _matches(self, word_ids: np.ndarray, template: _Template) -> Iterator[_Match]:
        size = len(template.words)
        hit_prefix_sums = arrays.offsets_of(np.isin(word_ids, template.distinct))
        # Slide a window one word at a time, clipped to the text. Only check it when a template word enters or leaves.
        padded = np.pad(hit_prefix_sums, 2 * size, "edge")
        hits_before_start = padded[: -2 * size]
        hits_before_stop = padded[2 * size :]
        has_changed = np.diff(hits_before_start + hits_before_stop, prepend=0) > 0
        stops = np.flatnonzero(
            has_changed & (hits_before_stop - hits_before_start >= template.needed)
        )
        windows = [(max(stop - 2 * size, 0), stop) for stop in stops.tolist()]
        while windows:
            start, stop = windows.pop()
            if not template.could_match(
                np.bincount(word_ids[start:stop], minlength=self._size)
            ):
                continue
            pairs = align(word_ids[start:stop].tolist(), template.words)
            if len(pairs) >= template.needed and template.required <= {
                position for _, position in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                missing = size - len(pairs)
                inserted = last - first + 1 - len(pairs)
                yield _Match(
                    2 * (len(pairs) - missing) - inserted,
                    len(pairs) / size,
                    template.license,
                    first,
                    last,
                )
                windows += [(start, first), (last + 1, stop)]

    def _notices(
        self, text: pa.Scalar, word_ids: np.ndarray, templates: Iterable[_Template]
    ) -> list[tuple]:
        """Greedily select the highest-scoring non-overlapping matches and return them in text order."""
        is_covered = np.zeros(len(word_ids), bool)
        selected = []
        for match in sorted(
            {m for template in templates for m in self._matches(word_ids, template)},
            reverse=True,
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        if not selected:
            return []
        spans = np.fromiter(
            (word.span() for word in _WORD.finditer(text.as_py())), (np.int64, 2)
        )
        selected.sort(key=lambda match: match.first)
        return [
            (match.license, match.coverage, spans[match.first, 0], spans[match.last, 1])
            for match in selected
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license notices found in each text."""
        data, offsets = arrays.flatten_bytes(texts)
        words, offsets = arrays.split_words(
            _replace_non_ascii_symbols(arrays.lower_ascii(data)),
            offsets,
            _WORD_BYTE_CLASS,
        )
        word_ids = self._numbers[
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        ]
        counts = np.bincount(
            arrays.offsets_to_parent_indices(offsets) * self._size + word_ids,
            minlength=len(texts) * self._size,
        )
        is_candidate = np.array(
            [
                template.could_match(counts.reshape(len(texts), -1))
                for template in self._templates
            ]
        )
        notices = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate.any(axis=0)):
            templates = [
                self._templates[index] for index in np.flatnonzero(is_candidate[:, row])
            ]
            notices[row] = self._notices(
                texts[row], word_ids[offsets[row] : offsets[row + 1]], templates
            )
        return notices


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Add the ``notices`` found in each text: ``license``, ``coverage``, and ``start`` and ``end`` code point offsets.

    When matches overlap, keep the one with the most matched words and the fewest missing or inserted words; ties go to
    the license that sorts last. Null or empty text yields no notices.
    """
    scanner = scanner or LicenseScanner()
    return arrays.with_computed_columns(
        documents, lambda texts: (scanner.scan(texts),), f"notices {NOTICES_SCHEMA}"
    )
