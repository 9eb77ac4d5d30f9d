"""Store a tokenized corpus as a folder of binary files with random access to any token.

Each task attempt writes uniquely named files in the :mod:`skyalmanac.llm.addressable` format. Spark commits a
``manifest`` table in the same folder, listing ``file``, ``start`` and ``n_tokens`` for successful attempts only, so
a failed or speculative task can at worst leave an orphan file.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyalmanac.llm import arrays
from skyalmanac.llm.addressable import TokenFile, encode_file
from skyalmanac.llm.corpus import document_id, text_hash
from skyalmanac.llm.vocabularies import SegmentCache
from skyalmanac.plans.lineage import stored_meanwhile
from skyalmanac.plans.parallel import task_count
from skyalmanac.sources import storage

TOKENS_PER_FILE = 2 << 20
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_LETTERS = arrays.byte_class(bytes(range(ord("a"), ord("z") + 1)))
_WORDS_PER_CALL = 250
_PROBE_TEXT = "It's a probe,  of\nword ends. 12, é."
_LOOKUP_BLOCK_BITS = 18


def _is_alphabetic(word: str) -> bool:
    return word.lstrip(" ").isalpha()


class TextEncoder:
    """Encode whole texts with a Hugging Face tokenizer, without adding special tokens.

    ``by_word`` encodes each distinct word only once, which is several times faster. It requires a tokenizer that drops
    whitespace and splits words before a full stop or comma; other tokenizers raise ``ValueError``.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = SegmentCache() if by_word else None
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(f"{path} cannot be applied word by word")
        del self._tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_some(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids for a batch of words and the token count per word."""
        if self._ends_word.any() and all(map(_is_alphabetic, words)):
            # Fast path: encode as one text, then split on end-of-word tokens. Each word has one; fall back if any has more.
            ids = np.array(
                self._tokenizer.encode_batch_fast(
                    [" ".join(words)], add_special_tokens=False
                )[0].ids
            )
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, int), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(list(map(_is_alphabetic, words)))
        batches = np.array_split(
            np.array(words, object)[order], len(words) // _WORDS_PER_CALL + 1
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode_some(batch.tolist()) for batch in batches)),
        )
        inverse = np.argsort(order)
        return ids[
            arrays.concat_ranges(arrays.offsets_of(counts)[inverse], counts[inverse])
        ], arrays.offsets_of(counts[inverse])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if self._cache is None:
            encoded = [
                np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded).astype(np.int32), arrays.offsets_of(
                list(map(len, encoded))
            )
        data, offsets = arrays.flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8)
        is_boundary = data == ord(" ")
        punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_indices] = _LETTERS[data[punctuation_indices - 1]]
        words, word_offsets = arrays.cut(data, offsets, is_boundary)
        ids, token_offsets = self._cache.encode(words, self._encode_words)
        return ids, token_offsets[word_offsets]


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder if ":" in folder.partition("/")[0] else os.path.abspath(folder)
    )


def _encode_file_groups(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[list[tuple]]:
    """Encode a partition and yield one group of (document ids, token counts, token ids) chunks per output file."""
    file_group, n_tokens = [], 0
    for batch in batches:
        for chunk in arrays.chunk_slices(
            batch["text"], min(arrays.CHUNK_BYTES, tokens_per_file)
        ):
            ids, offsets = encoder.encode(batch["text"][chunk])
            file_group.append(
                (
                    batch["doc_id"][chunk],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], eos_id),
                )
            )
            n_tokens += len(file_group[-1][-1])
            if n_tokens >= tokens_per_file:
                yield file_group
                file_group, n_tokens = [], 0
    if file_group:
        yield file_group


def _write_files(
    folder: str, file_groups: Iterable[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for i, file_group in enumerate(file_groups):
        doc_ids, counts, ids = zip(*file_group)
        name = f"{partition_id:07d}-{i:05d}-{uuid.uuid4().hex}.dac"
        offsets = arrays.offsets_of(np.concatenate(counts))
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as file:
            file.writelines(
                encode_file(pa.concat_arrays(doc_ids), offsets, np.concatenate(ids))
            )
        yield pa.record_batch(
            {
                "file": [name],
                "start": [start],
                "n_tokens": [offsets[-1]],
                "task": [partition_id],
            }
        )
        start += int(offsets[-1])


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write each document's token ids followed by ``eos_id``, ordered by ``doc_id``, and return the manifest.

    Null or empty text produces only ``eos_id``. Null ids sort last, and ties are broken by text hash.
    Documents are never split across files. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    shared_encoder = arrays.share(spark, encoder)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    texts = documents.select(
        document_id(), text_hash(), arrays.valid_utf8_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            folder,
            _encode_file_groups(batches, shared_encoder.value, eos_id, tokens_per_file),
        )

    with stored_meanwhile(
        sorted_texts.mapInArrow(write_partition, f"{_MANIFEST_SCHEMA}, task bigint")
    ) as files:
        # One row per task, so the unpartitioned window is small.
        totals = files.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offsets = totals.withColumn(
            "shift", F.sum("total").over(Window.orderBy("task")) - F.col("total")
        )
        manifest = files.join(F.broadcast(task_offsets), "task").withColumn(
            "start", F.col("start") + F.col("shift")
        )
        manifest.select("file", "start", "n_tokens").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which lists each ``file`` with its global token offset ``start`` and its ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_files(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            file = TokenFile(source)
            (doc_ids, offsets), ids = file.documents(), file.tokens(
                0, len(file)
            ).astype("<i4")
        column = (
            arrays.to_binary_array(ids, offsets).cast(pa.binary())
            if packed
            else arrays.to_list_array(ids, offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": column,
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian 32-bit integers if ``packed`` is set.
    """
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    files = read_manifest(spark, folder).repartition(task_count(spark), "file")
    return files.mapInArrow(partial(_read_files, folder, packed), schema)


def _lookup_token_ids(folder: str, lookups: pa.Table) -> pa.Table:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{lookups['file'][0]}") as source:
        file = TokenFile(source)
        ids = [
            file[offset]
            for offset in lookups["position"].to_numpy() - lookups["start"].to_numpy()
        ]
    return pa.table(
        {"position": lookups["position"], "token_id": pa.array(ids, pa.int32())}
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct global ``position``. Null and out-of-range positions are dropped."""
    last_position = F.col("start") + F.col("n_tokens") - 1
    blocks = F.sequence(
        F.shiftright("start", _LOOKUP_BLOCK_BITS),
        F.shiftright(last_position, _LOOKUP_BLOCK_BITS),
    )
    files = read_manifest(positions.sparkSession, folder).withColumn(
        "block", F.explode(blocks)
    )
    lookups = positions.select(F.col("position").cast("long")).distinct()
    joined = lookups.withColumn(
        "block", F.shiftright("position", _LOOKUP_BLOCK_BITS)
    ).join(files, "block")
    groups = joined.filter(
        F.col("position").between(F.col("start"), last_position)
    ).groupBy("block", "file")
    return groups.applyInArrow(
        lambda group: _lookup_token_ids(folder, group), "position bigint, token_id int"
    )
