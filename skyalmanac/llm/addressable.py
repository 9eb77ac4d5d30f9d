"""A token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks of bits, least significant first. Level 0 stores the first chunk of every id, level 1 the
second chunk of the ids that need one, and so on. Every level but the last has a continuation bitmap marking the ids
that have another chunk, and a rank directory storing the number of set bits before each 512-bit block. An id's rank
(the number of set bits before it) is its index in the next level, so any token can be looked up with a few small reads.

All numbers are little-endian. The file layout is:

==========  ==================================================================================
header      ``DAC1``, number of levels (uint32), number of documents (uint64)
levels      per level: bits per chunk and number of chunks (both uint64)
documents   ids (int64), null mask (one byte per id), token offsets (int64)
each level  bit-packed chunks; bitmap and rank directory (uint64), except for the last level
==========  ==================================================================================
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_HEADER = "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_RANK_BLOCK_BITS = 512
_BITMAP_COST = 1 + 64 / _RANK_BLOCK_BITS


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def optimal_bit_widths(token_ids: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimize the file size."""
    max_bits = max(int(token_ids.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(token_ids),
        *(np.count_nonzero(token_ids >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                chunk_counts[low] * (high - low + _BITMAP_COST * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def _lanes(groups: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a uint64 view across all groups and a bit shift for each of the eight chunks in a ``width``-byte group."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        yield groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )


def _pack(chunks: np.ndarray, width: int) -> bytes:
    chunks = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    groups = np.zeros((len(chunks), width + 8), np.uint8)
    for lane, (words, shift) in enumerate(_lanes(groups, width)):
        words |= chunks[:, lane].astype(np.uint64) << shift
    return groups[:, :width].tobytes()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    groups = np.pad(packed.reshape(-1, width), ((0, 0), (0, 8)))
    chunks = np.empty((len(groups), 8), np.uint32)
    for lane, (words, shift) in enumerate(_lanes(groups, width)):
        chunks[:, lane] = (words >> shift) & np.uint64((1 << width) - 1)
    return chunks.ravel()


def encode_file(
    doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the encoded file sections in order. ``offsets`` delimits each document's token ids."""
    remaining = token_ids.astype(np.uint32)
    widths = optimal_bit_widths(token_ids)
    level_sizes, sections = [], []
    for level, width in enumerate(widths, 1):
        level_sizes += [width, len(remaining)]
        sections.append(_pack(remaining & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            remaining >>= width
            continuation_bits = np.pad(
                remaining > 0, (0, -len(remaining) % _RANK_BLOCK_BITS)
            )
            block_popcounts = np.count_nonzero(
                continuation_bits.reshape(-1, _RANK_BLOCK_BITS), axis=1
            )
            sections.append(np.packbits(continuation_bits, bitorder="little").tobytes())
            sections.append(
                (np.cumsum(block_popcounts) - block_popcounts).astype("<u8").tobytes()
            )
            remaining = remaining.take(np.flatnonzero(continuation_bits))
    yield struct.pack(_HEADER, _MAGIC, len(widths), len(doc_ids))
    yield np.array(level_sizes, "<u8").tobytes()
    yield doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
    yield doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    yield offsets.astype("<i8").tobytes()
    yield from sections


class _Level(NamedTuple):
    """A level's chunk width in bits and the byte offsets of its sections in the file."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class TokenFile:
    """Random-access reader for an open token file. ``file[i]`` returns one token id, reading only the bytes needed."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, num_levels, self._documents = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        level_sizes = (
            self._read(_HEADER_BYTES, 2 * num_levels, "<u8").reshape(-1, 2).tolist()
        )
        self._size = level_sizes[0][1]
        self._documents_at = _HEADER_BYTES + 16 * num_levels
        self._levels, position = [], self._documents_at + 17 * self._documents + 8
        for width, count in level_sizes:
            bitmap_offset = position + _ceil_div(count, 8) * width
            num_blocks = _ceil_div(count, _RANK_BLOCK_BITS)
            self._levels.append(
                _Level(
                    width,
                    position,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _RANK_BLOCK_BITS // 8,
                )
            )
            position = self._levels[-1].directory + 8 * num_blocks

    def _read(self, position: int, count: int, dtype: str = "u1") -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, position), dtype, count
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, position: int) -> int:
        return int(self.tokens(position, position + 1)[0])

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        position = self._documents_at
        count = self._documents
        doc_ids = pa.array(
            self._read(position, count, "<i8"),
            mask=self._read(position + 8 * count, count, "?"),
        )
        return doc_ids, self._read(position + 9 * count, count + 1, "<i8")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._size:
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {self._size}"
            )
        return self._values(0, int(start), int(stop))

    def _values(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        packed = self._read(
            level.chunks + start // 8 * level.width,
            (_ceil_div(stop, 8) - start // 8) * level.width,
        )
        values = _unpack(packed, level.width)[start % 8 :][: stop - start]
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _RANK_BLOCK_BITS)
            bitmap = self._read(
                level.bitmap + block * _RANK_BLOCK_BITS // 8,
                _ceil_div(bit_offset + stop - start, 8),
            )
            continuation_bits = np.unpackbits(
                bitmap, count=bit_offset + stop - start, bitorder="little"
            ).view(bool)
            rank = int(self._read(level.directory + 8 * block, 1, "<u8")[0]) + int(
                continuation_bits[:bit_offset].sum()
            )
            continued_indices = np.flatnonzero(continuation_bits[bit_offset:])
            values[continued_indices] |= self._values(
                depth + 1, rank, rank + len(continued_indices)
            ) << np.uint32(level.width)
        return values
