"""Tokenization and span-level feature extraction for scoring candidate PII segments."""

import re
import struct
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa

from skyalmanac.llm.arrays import (
    to_binary_array,
    offsets_of,
    concat_ranges,
    splitmix64_mix,
)
from skyalmanac.llm.semi_crf import FEATURE_BITS, SemiCrf

MAX_ENTITY_TOKENS = 16

# Lowercase keywords that indicate PII.
TITLES = "mr mrs ms miss dr prof herr frau madame monsieur".split()
GIVEN_NAMES = """
    ahmed alice anna barbara carlos charles daniel david elena elizabeth emily emma fatima george hans james jane
    jennifer jessica john joseph julia karen laura linda maria mary michael mohammed olivia patricia paul peter pierre
    priya richard robert sarah sofia susan thomas william
""".split()
STREET_WORDS = "street road avenue lane drive boulevard court square".split()
MONTHS = "january february march april may june july august september october november december".split()
SECRET_WORDS = "password passwd pwd secret token key bearer".split()

_WORD_CLASSES = {
    word: name
    for name, words in {
        "title": TITLES,
        "given": GIVEN_NAMES,
        "street": STREET_WORDS,
        "month": MONTHS,
        "secret": SECRET_WORDS,
        "at": ["at"],
        "dot": ["dot"],
    }.items()
    for word in words
}
_DIGIT = re.compile("[0-9]")
_HEX = re.compile("[0-9a-f]+")
_MAILBOX = re.compile(r"<[\w.%+-]+@")
# Luhn lookup table for the doubled (every second) digits.
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_TOKENS_PER_BLOCK = 256
_TOKENS_PER_SCREENING = 1 << 16
_MOST_KNOWN_TOKENS = 1 << 18
_LONGEST_KNOWN_TOKEN = 32
# Number of context tokens that features use on each side of a segment.
_CONTEXT = 2
_MARGIN = MAX_ENTITY_TOKENS + _CONTEXT
_FEATURES = 19
_ATTRIBUTES = "9q"
_PLACE_FACTORS = splitmix64_mix(np.arange(1, MAX_ENTITY_TOKENS + 1)).view(np.int64)


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn sum of the digits, which is a multiple of 10 for a valid card number."""
    return sum(digits[-1::-2]) + sum(_DOUBLED[digit] for digit in digits[-2::-2])


def _word_and_shapes(token: str) -> tuple[str, str, str]:
    """Return a token's normalized word, fine shape and coarse shape."""
    if not token.isalnum():
        return token, token, token
    if token.isascii() and token.isdigit():
        return f"9*{len(token)}{token[0] == '0'}", f"9*{min(len(token), 20)}", "9"
    if token.isalpha():
        case = "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        shape = _WORD_CLASSES.get(token.lower(), "") + case
        return (
            token[:4] if case == "A" and len(token) >= 16 else token.lower(),
            shape,
            shape,
        )
    kind = "hex" if _HEX.fullmatch(token) else "A9" if token.isupper() else "a9"
    char_runs = "".join(
        key
        for key, _ in groupby(
            "9" if character.isdigit() else "a" for character in token[:6]
        )
    )
    coarse = f"{kind}*{min(len(token) // 8, 2)}"
    return (
        token[:4] if kind == "A9" and len(token) >= 16 else char_runs,
        coarse + char_runs * (len(token) <= 4),
        coarse,
    )


def _combine_hashes(*values: np.ndarray) -> np.ndarray:
    return reduce(lambda acc, value: acc * 1_000_000_007 + value, values)


def _encode_token_attributes(token: str) -> bytes:
    """Pack a token's word hash, its seven *form* attributes (shapes, digit stats, punctuation) and its word flag."""
    digits = list(map(int, _DIGIT.findall(token)))
    exceeds_octet = len(digits) == len(token) and (len(token) > 3 or int(token) > 255)
    is_word = (
        token.isalnum()
        and not (len(token) <= 4 and _HEX.fullmatch(token))
        and not token.isdigit()
    )
    punct = (
        (token in ("@", "at")) + 32 * (token in (".", "dot")) + 32**2 * (token == ":")
    )
    punct += 32**3 * ((token in "([") - (token in ")]"))
    hashes = (crc32(value.encode()) for value in _word_and_shapes(token))
    luhn_sums = (luhn_sum(digits), luhn_sum([*digits, 0])) if digits else (0, 0)
    return struct.pack(
        _ATTRIBUTES, *hashes, len(digits), *luhn_sums, exceeds_octet, punct, is_word
    )


def _factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning each value's code and a representative index for each code."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _hash_feature(feature_id: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Hash feature values to weight table rows using the top bits of SplitMix64, computed in place."""
    rows = (keys * _FEATURES + feature_id).view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        rows ^= rows >> np.uint64(shift)
        rows *= np.uint64(factor)
    rows >>= np.uint64(64 - FEATURE_BITS)
    return rows.view(np.int64)


def _max_entity_score(scores: np.ndarray) -> np.ndarray:
    """Return each row's maximum score, excluding the outside label."""
    return reduce(np.maximum, scores.T[1:])


class _Window:
    """Token window that computes features, keyed by feature id, for segments from ``start`` to ``end`` inclusive."""

    def __init__(
        self,
        attributes: np.ndarray,
        spaced: np.ndarray,
        cue: np.ndarray,
        opens_mailbox: np.ndarray,
    ):
        (
            self.word,
            fine,
            self.coarse,
            digits,
            luhn_even,
            luhn_odd,
            exceeds_octet,
            punct,
            self.is_word,
        ) = attributes
        self.spaced = spaced.astype(np.int64)
        self.cue = cue
        self.opens_mailbox = opens_mailbox
        self.shapes = 2 * np.stack([fine, self.coarse]) + spaced
        self._odd_so_far = np.cumsum(digits) & 1
        luhn = [
            np.where(self._odd_so_far == parity, luhn_even, luhn_odd)
            for parity in (0, 1)
        ]
        self._sums = list(
            map(offsets_of, (spaced, digits, self.is_word, exceeds_octet, punct, *luhn))
        )

    def of_form(
        self,
        start: np.ndarray,
        end: np.ndarray,
        pattern: np.ndarray,
        coarse_pattern: np.ndarray,
    ) -> dict:
        """Return features that depend only on token forms and whether a mailbox follows, not on word identity."""
        spaces, digit_count, words, large, punct, *luhn = (
            sums[1:].take(end) - sums.take(start) for sums in self._sums
        )
        passes_luhn = np.where(self._odd_so_far[end], luhn[1], luhn[0]) % 10 == 0
        spaces = spaces - self.spaced[start]
        has_words = words > 0
        return {
            0: pattern,
            1: coarse_pattern,
            2: _combine_hashes(coarse_pattern, large > 0),
            5: _combine_hashes(coarse_pattern, self.opens_mailbox[end + 1]),
            7: _combine_hashes(
                digit_count, has_words, self.coarse[start], self.coarse[end]
            ),
            8: _combine_hashes(digit_count // 7, passes_luhn, has_words, end - start),
            9: _combine_hashes(pattern, passes_luhn),
            10: _combine_hashes(punct, np.minimum(spaces, 1), has_words),
            11: _combine_hashes(punct, spaces),
        }

    def of_start(self, start: np.ndarray, is_multi_token: np.ndarray | bool) -> dict:
        return {
            12: _combine_hashes(self.word[start], is_multi_token),
            14: _combine_hashes(self.word[start - 2], self.word[start - 1]),
            16: _combine_hashes(
                self.coarse[start - 1], self.spaced[start], self.coarse[start]
            ),
        }

    def of_end(self, end: np.ndarray, is_multi_token: np.ndarray | bool) -> dict:
        return {
            13: _combine_hashes(self.word[end], self.coarse[end - 1] * is_multi_token),
            17: _combine_hashes(
                self.coarse[end], self.spaced[end + 1], self.coarse[end + 1]
            ),
        }

    def of_both_ends(self, start: np.ndarray, end: np.ndarray) -> dict:
        """Return features that use both segment boundaries, each the sum of a start term and an end term."""
        end_terms = self.end_terms(end)
        return {
            feature_id: term + end_terms[feature_id]
            for feature_id, term in self.start_terms(start).items()
        }

    def start_terms(self, start: np.ndarray) -> dict:
        coarse = self.coarse
        spaced = self.spaced
        prev = start - 1
        return {
            6: _combine_hashes(coarse[prev], coarse[start], 0, 0),
            15: _combine_hashes(self.cue[prev], coarse[start], 0),
            18: _combine_hashes(spaced[start] * 2 | spaced[prev], 0),
        }

    def end_terms(self, end: np.ndarray) -> dict:
        coarse, spaced = self.coarse[end], self.spaced
        return {
            6: _combine_hashes(coarse, self.opens_mailbox[end + 1]),
            15: coarse,
            18: spaced[end + 1] * 2 | spaced[end + 2],
        }

    def ending(self, end: np.ndarray) -> np.ndarray:
        """Pack all end attributes used by :meth:`of_both_ends` into one integer key."""
        return (
            8 * self.coarse[end]
            + 4 * self.opens_mailbox[end + 1]
            + 2 * self.spaced[end + 1]
            + self.spaced[end + 2]
        )

    def of_cue(self, start: np.ndarray, coarse_pattern: np.ndarray) -> dict:
        return {3: _combine_hashes(coarse_pattern, self.cue[start - 1])}

    def of_first_word(self, start: np.ndarray, coarse_pattern: np.ndarray) -> dict:
        return {4: _combine_hashes(coarse_pattern, self.word[start])}

    def features(
        self,
        start: np.ndarray,
        end: np.ndarray,
        pattern: np.ndarray,
        coarse_pattern: np.ndarray,
    ) -> np.ndarray:
        """Return the weight table row indices of all features, stacked along a new last axis."""
        by_id = (
            self.of_start(start, end > start)
            | self.of_end(end, end > start)
            | self.of_both_ends(start, end)
        )
        by_id |= self.of_cue(start, coarse_pattern) | self.of_first_word(
            start, coarse_pattern
        )
        by_id |= self.of_form(start, end, pattern, coarse_pattern)
        keys = np.stack(
            np.broadcast_arrays(
                *(by_id[feature_id] for feature_id in range(_FEATURES))
            ),
            axis=-1,
        )
        return _hash_feature(np.arange(_FEATURES), keys)


class Tokens:
    """Text tokenized into alphanumeric runs, with every other non-whitespace character as its own token.

    Padding slots separate the lines so that features never cross a line boundary. ``known`` caches token attributes
    across texts.
    """

    def __init__(self, text: str, known: dict[str, bytes] | None = None):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
        is_alnum = np.char.isalnum(alphabet).take(code_points)
        non_space = ~np.char.isspace(alphabet).take(code_points)
        continues_token = np.zeros(len(code_points) + 1, bool)
        continues_token[1:-1] = is_alnum[1:] & is_alnum[:-1]
        self.starts = np.flatnonzero(non_space & ~continues_token[:-1])
        self.ends = np.flatnonzero(non_space & ~continues_token[1:]) + 1

        token_ids, unique_idx = _factorize(
            to_binary_array(code_points[non_space], offsets_of(self.ends - self.starts))
        )
        vocab = [
            text[start:end]
            for start, end in zip(
                self.starts[unique_idx].tolist(), self.ends[unique_idx].tolist()
            )
        ]
        known = {} if known is None else known
        packed = [
            known.get(token) or known.setdefault(token, _encode_token_attributes(token))
            for token in vocab
        ]
        if len(known) > _MOST_KNOWN_TOKENS:
            known.clear()
        for token_id in np.flatnonzero(
            self.ends[unique_idx] - self.starts[unique_idx] > _LONGEST_KNOWN_TOKEN
        ):
            known.pop(vocab[token_id], None)
        padding = bytes(struct.calcsize(_ATTRIBUTES))
        table = np.frombuffer(b"".join([padding, *packed]), np.int64).reshape(
            len(packed) + 1, -1
        )
        self._forms, _ = _factorize(
            to_binary_array(
                table[:, 1:-1].ravel(), np.arange(len(table) + 1) * (table.shape[1] - 2)
            )
        )
        self._table = table.T.copy()

        starts_line = np.zeros(len(token_ids) + 1, bool)
        starts_line[
            np.searchsorted(self.starts, np.flatnonzero(code_points == ord("\n")))
        ] = starts_line[[0, -1]] = True
        self.ends_line = starts_line[1:]
        self._slots = (
            _MARGIN + np.arange(len(token_ids)) + _CONTEXT * np.cumsum(starts_line[:-1])
        )
        size = self._slots.max(initial=0) + 1 + _CONTEXT
        self._numbers = np.zeros(size, np.intp)
        self._spaced = np.ones(size, bool)
        self._opens_mailbox = np.zeros(size, bool)
        self._numbers[self._slots] = token_ids + 1
        self._spaced[self._slots[1:]] = self.starts[1:] > self.ends[:-1]
        mailbox_starts = np.fromiter(
            (match.start() for match in _MAILBOX.finditer(text)), np.int64
        )
        self._opens_mailbox[
            self._slots[np.searchsorted(self.starts, mailbox_starts)]
        ] = True
        word, *_, is_word = self._table
        is_cue = (is_word > 0)[self._numbers] | (self._numbers == 0)
        self._cues = word[
            self._numbers[np.maximum.accumulate(np.arange(size) * is_cue)]
        ]

    def _window(self, slots: np.ndarray) -> _Window:
        attributes = self._table.take(self._numbers[slots], axis=1)
        return _Window(
            attributes,
            self._spaced[slots],
            self._cues[slots],
            self._opens_mailbox[slots],
        )

    def feature_blocks(
        self, token_indices: np.ndarray | slice = slice(None)
    ) -> Iterator[np.ndarray]:
        """Yield the features of all candidate segments ending at the given tokens, in blocks of bounded size."""
        slots = self._slots[token_indices]
        offsets = np.arange(-_MARGIN, _CONTEXT + 1)
        for first in range(0, len(slots), _TOKENS_PER_BLOCK):
            block = slots[first : first + _TOKENS_PER_BLOCK, None]
            window = self._window((block + offsets).ravel())
            end = np.arange(len(block))[:, None] * len(offsets) + _MARGIN
            start = end - np.arange(MAX_ENTITY_TOKENS)
            sums = np.cumsum(window.shapes[:, start] * _PLACE_FACTORS, axis=2)
            yield window.features(
                start, end, *(sums - window.spaced[start] * _PLACE_FACTORS)
            )

    def contested(self, model: SemiCrf) -> np.ndarray:
        """Return a mask of tokens in segments that meet the pruning thresholds. No other token can be in an entity."""
        is_candidate = np.zeros(len(self._numbers), bool)
        max_weights = _max_entity_score(model.weights)
        for first in range(
            _MARGIN, len(is_candidate) - _CONTEXT, _TOKENS_PER_SCREENING
        ):
            slots = np.arange(
                first - _MARGIN,
                min(first + _TOKENS_PER_SCREENING + _CONTEXT, len(is_candidate)),
            )
            for starts, length in self._contenders(slots, model, max_weights):
                is_candidate[
                    concat_ranges(slots[starts], np.full(len(starts), length))
                ] = True
        return is_candidate[self._slots]

    def _contenders(
        self, slots: np.ndarray, model: SemiCrf, max_weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (start indices, length) for the segments of each length that meet a pruning threshold.

        Segments with the same form share half their features, which are scored once. Each remaining feature is bounded
        by its maximum weight over entity labels. Only segments whose upper bound meets a threshold are scored exactly.
        """

        def upper_bound(features: dict) -> np.ndarray:
            return reduce(
                np.add,
                (
                    max_weights.take(_hash_feature(*feature))
                    for feature in features.items()
                ),
            )

        window = self._window(slots)
        is_token = self._numbers[slots] > 0
        token_forms = 4 * self._forms[self._numbers[slots]] + 2 * window.spaced
        is_word = window.is_word > 0
        positions = np.arange(len(slots))
        ends = np.arange(_MARGIN, len(slots) - _CONTEXT)

        # Precompute bounds for frequent end keys against all starts; pair rare keys with one start per length.
        end_keys, unique_idx = _factorize(window.ending(ends))
        is_frequent = np.bincount(end_keys) * MAX_ENTITY_TOKENS > len(ends)
        start_terms = window.start_terms(positions)
        frequent = map(window.end_terms, ends[unique_idx[is_frequent], None])
        pair_bounds = [
            upper_bound({key: start_terms[key] + term for key, term in terms.items()})
            for terms in frequent
        ]
        pair_bounds = np.concatenate([np.zeros(len(slots), np.float32), *pair_bounds])
        pair_idx = (np.cumsum(is_frequent) * is_frequent)[end_keys] * len(slots) + ends
        rare = np.flatnonzero(~is_frequent[end_keys] & is_token[ends])
        end_terms = window.end_terms(ends[rare])

        forms, unique_idx = _factorize(window.opens_mailbox[ends + 1])
        sums = np.zeros((2, len(unique_idx)), np.int64)
        base = token_forms.max() + 2
        global_max = max_weights.max()
        in_line = np.ones(len(ends), bool)
        has_words = np.zeros(len(ends), bool)
        for lag, thresholds in enumerate(
            model.hurdles(MAX_ENTITY_TOKENS).astype(np.float32)
        ):
            starts, factor = (
                slice(_MARGIN - lag, len(slots) - _CONTEXT - lag),
                _PLACE_FACTORS[lag],
            )
            in_line &= is_token[starts]
            has_words |= is_word[starts]
            # Spans that cross a line boundary are not valid segments, so they can all share one form.
            prev_forms, (forms, unique_idx) = forms, _factorize(
                (forms * base + token_forms[starts] + has_words + 1) * in_line
            )
            end = ends[unique_idx]
            sums = (
                sums.take(prev_forms[unique_idx], axis=1)
                + window.shapes.take(end - lag, axis=1) * factor
            )
            fine, coarse = sums - window.spaced[end - lag] * factor
            form_margins = np.tile(-thresholds, (len(unique_idx), 1))
            for feature in window.of_form(end - lag, end, fine, coarse).items():
                form_margins += model.weights.take(_hash_feature(*feature), axis=0)

            if lag < 2:
                start_bounds = upper_bound(window.of_start(positions, lag > 0))
                end_bounds = upper_bound(window.of_end(ends, lag > 0))
            bounds = (
                _max_entity_score(form_margins).take(forms)
                + start_bounds[starts]
                + end_bounds
                + pair_bounds.take(pair_idx - lag)
            )
            bounds[rare] += upper_bound(
                {
                    key: start_terms[key][starts].take(rare) + term
                    for key, term in end_terms.items()
                }
            )
            candidates = np.flatnonzero(in_line & (bounds >= -2 * global_max))
            bounds = bounds[candidates] + upper_bound(
                window.of_cue(candidates + starts.start, coarse[forms[candidates]])
            )
            keep_idx = np.flatnonzero(bounds >= -global_max)
            candidates = candidates[keep_idx]
            candidates = candidates[
                bounds[keep_idx]
                + upper_bound(
                    window.of_first_word(
                        candidates + starts.start, coarse[forms[candidates]]
                    )
                )
                >= 0
            ]
            if len(candidates):
                rows = window.features(
                    candidates + starts.start,
                    candidates + _MARGIN,
                    fine[forms[candidates]],
                    coarse[forms[candidates]],
                )
                exact_margins = (
                    model.weights.take(rows.T, axis=0).sum(axis=0) - thresholds
                )
                yield candidates[
                    _max_entity_score(exact_margins) >= 0
                ] + starts.start, lag + 1
