"""Shared tokenizer utilities: vocabulary path resolution and a cache of encoded text segments."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyalmanac.llm.arrays import to_binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 32 << 20


def vocabulary_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in a local directory, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return Path(directory, file_name)


class SegmentCache:
    """Per-worker cache of token ids by text segment. Cleared entirely once it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._max_bytes = max_bytes
        self._clear()

    def _clear(self) -> None:
        self._segments = self._ids = pa.array([], pa.large_binary())

    def encode(
        self,
        segments: pa.Array,
        encode_misses: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-segment offsets. ``encode_misses`` returns the same for cache misses."""
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        encoded = segments.dictionary_encode()
        hits = pc.index_in(self._segments, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_segments = encoded.dictionary.take(misses)
            ids, offsets = encode_misses(
                new_segments.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            cache_indices[misses] = len(self._segments) + np.arange(len(misses))
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays(
                [self._ids, to_binary_array(ids.astype(np.int32), offsets)]
            )
        data, offsets = flatten_bytes(
            self._ids.take(cache_indices).take(encoded.indices)
        )
        return data.view(np.int32), offsets // 4
