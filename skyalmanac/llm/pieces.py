"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as single characters. A priority queue holds every adjacent pair that forms a vocabulary piece, highest
score first and leftmost on ties; merging the top pair enqueues the new pairs it forms. An out-of-vocabulary character
falls back to its bytes, or to the unknown id if the vocabulary has no byte pieces. User-defined pieces are matched
first and are never merged.

No merge can cross two bytes that are not adjacent in any piece. Texts are split at all such boundaries, roughly into
words, and each distinct segment is encoded once and then validated against the sentencepiece library.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyalmanac.llm.arrays import (
    with_computed_columns,
    cut,
    flatten_bytes,
    to_list_array,
    offsets_of,
)
from skyalmanac.llm.vocabularies import SegmentCache

SPACE_MARK = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_KIND, _USER_DEFINED, _UNUSED = 1, 3, 4, 5
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

# Map Python's surrogate escapes for invalid UTF-8 bytes to one replacement character each, as the library does.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value, shift, position = (
                value | (message[position] & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class _ModelOptions(NamedTuple):
    """A model's normalisation settings and user-defined pieces."""

    adds_space: bool
    trims_spaces: bool
    maps_characters: bool
    user_defined: list[str]


def _read_model_options(model: bytes) -> _ModelOptions:
    fields = list(_fields(model))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    requirements = {
        "merges (BPE)": trainer.get(_MODEL_TYPE) == _BPE,
        "space marks in front of words": normalizer.get(_ESCAPE_SPACES, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no unused pieces": all(entry.get(_PIECE_KIND) != _UNUSED for entry in entries),
        "no denormalisation": not denormalizer.get(_CHARACTER_MAP),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {', '.join(unmet)}")
    user_defined = [
        entry[_PIECE_TEXT].decode()
        for entry in entries
        if entry.get(_PIECE_KIND) == _USER_DEFINED
    ]
    return _ModelOptions(
        adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, 1)),
        trims_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, 1)),
        maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
        user_defined=[piece.replace(SPACE_MARK, " ") for piece in user_defined],
    )


def _collapse_runs(
    ids: np.ndarray, offsets: np.ndarray, target_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ``target_id`` within a list to a single id, and return the new ids and offsets."""
    is_repeat = np.append(ids == target_id, False)
    is_repeat[1:] &= ids == target_id
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeat), offsets
    )


class PieceModel:
    """A SentencePiece BPE tokenizer that encodes and decodes Arrow arrays.

    If the model normalises its input (e.g. to NFKC), the library applies that normalisation before the merges.
    """

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        self._rules = _read_model_options(self._model)
        processor = SentencePieceProcessor(model_proto=self._model)
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }
        self._unknown = processor.unk_id()
        pattern = "|".join(
            map(re.escape, sorted(self._rules.user_defined, key=len, reverse=True))
        )
        self._user_defined = re.compile(f"({pattern})") if pattern else None

        self._is_seam = np.ones((256, 256), bool)
        self._is_seam[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        self._is_seam[tuple(zip(*byte_pairs))] = False
        self._cache = SegmentCache()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _segment_library(self) -> SentencePieceProcessor:
        """A processor with normalisation disabled. Fields appended to a protobuf message override earlier values."""
        overrides = bytes(
            [
                _CHARACTER_MAP << 3 | 2,
                0,
                _ADD_DUMMY_PREFIX << 3,
                0,
                _REMOVE_EXTRA_SPACES << 3,
                0,
            ]
        )
        return SentencePieceProcessor(
            model_proto=self._model
            + bytes([_NORMALIZER << 3 | 2, len(overrides)])
            + overrides
        )

    def merge(self, segment: str) -> list[int]:
        """BPE-encode a segment. Symbols are indexed by start offset; ``ends`` holds their end, or 0 once merged away."""
        get_cost, size = self._costs.get, len(segment)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(segment[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (cost := get_cost(segment[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (cost, prev_starts[start], end))
            if (
                end < size
                and (cost := get_cost(segment[start : ends[end]])) is not None
            ):
                heappush(heap, (cost, start, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = segment[start : ends[start]], ends[start]
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte]
                    for byte in symbol.replace(" ", SPACE_MARK).encode()
                ]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids

    def _merge_around_user_defined(self, segment: str) -> list[int]:
        parts = enumerate(self._user_defined.split(segment))
        return list(
            chain.from_iterable(
                [self._ids[part]] if i % 2 else self.merge(part) for i, part in parts
            )
        )

    def _merge_checked(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        merged = list(
            map(
                self._merge_around_user_defined if self._user_defined else self.merge,
                segments,
            )
        )
        expected = self._segment_library.encode(segments, num_threads=1)
        if merged != expected:
            segment = next(
                segment for segment, a, b in zip(segments, merged, expected) if a != b
            )
            raise RuntimeError(
                f"the sentencepiece library encodes {segment[:80]!r} differently"
            )
        return np.fromiter(chain.from_iterable(merged), np.int32), offsets_of(
            list(map(len, merged))
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for merging, replacing space marks with spaces."""
        if self._rules.maps_characters or self._rules.trims_spaces:
            normalised = pa.array(
                self._library.normalize(texts.to_pylist()), texts.type
            )
            return pc.replace_substring(normalised, SPACE_MARK, " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._rules.adds_space:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to ids, without BOS or EOS. A run of unknown characters becomes one unknown id."""
        data, offsets = flatten_bytes(self._normalised(texts))
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._is_seam.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        segments, segment_offsets = cut(data, offsets, is_boundary)
        ids, id_offsets = self._cache.encode(segments, self._merge_checked)
        offsets = id_offsets[segment_offsets]
        return (
            to_list_array(ids, offsets)
            if self._byte_ids
            else to_list_array(*_collapse_runs(ids, offsets, self._unknown))
        )

    def _text_start(self, ids: np.ndarray, offsets: np.ndarray) -> int:
        """Return the byte offset where a decoded text starts, skipping leading spaces that the model adds or trims."""
        if not self._rules.adds_space and not self._rules.trims_spaces:
            return offsets[0]
        for piece_id, start, end in zip(ids, offsets, offsets[1:]):
            is_word_start = piece_id in self._opens_word
            if start + (is_word_start and self._rules.trims_spaces) < end:
                return start + is_word_start
        return offsets[-1]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output; an out-of-vocabulary id raises an error."""
        ids = id_lists.flatten().to_numpy()
        id_offsets = offsets_of(id_lists.value_lengths().to_numpy())
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        # Split at control ids, since the bytes on either side never combine into one character.
        control_indices = np.flatnonzero(np.diff(offsets) == 0)
        breaks = np.split(
            offsets[control_indices], np.searchsorted(control_indices, id_offsets[1:])
        )
        texts = []
        for id_start, id_end, text_breaks in zip(id_offsets, id_offsets[1:], breaks):
            start = self._text_start(
                ids[id_start:id_end], offsets[id_start : id_end + 1]
            )
            boundaries = [start, *text_breaks[text_breaks > start], offsets[id_end]]
            texts.append(
                "".join(
                    _decode_utf8(data[a:b].tobytes())
                    for a, b in zip(boundaries, boundaries[1:])
                )
            )
        return pa.array(texts, pa.string())

    def matches_library(self, texts: pa.Array) -> list[bool]:
        """Check for each full text whether the library produces the same ids and decodes them to the same text."""
        ids = self.encode(texts)
        expected = self._library.encode(texts.to_pylist(), num_threads=1)
        actual = zip(ids.to_pylist(), self.decode(ids).to_pylist())
        return [
            result == (expected_ids, self._library.decode(expected_ids))
            for result, expected_ids in zip(actual, expected)
        ]


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each row's full text. A null or empty text produces an empty list."""
    return with_computed_columns(
        documents, lambda texts: (model.encode(texts),), "ids array<int>"
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ids are skipped, and a null list is treated as empty."""
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return with_computed_columns(
        df, lambda id_lists: (model.decode(id_lists),), "decoded string", ids
    )


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = model.encode(texts)
        return ids, model.decode(ids)

    return with_computed_columns(
        documents, encode_and_decode, "ids array<int>, decoded string"
    )


def compare_with_library(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``matches_library`` flag for each full text, to validate a new vocabulary. Null text is treated as empty."""
    return with_computed_columns(
        documents,
        lambda texts: (model.matches_library(texts),),
        "matches_library boolean",
    )
