"""Tests for random-access token files: lossless round trips and low-I/O point lookups."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyalmanac.llm import queries, token_files
from skyalmanac.llm.addressable import TokenFile, optimal_bit_widths, encode_file
from skyalmanac.llm.vocabularies import vocabulary_path
from skyalmanac.plans.columns import small_frame
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, load_sample_texts


@pytest.fixture(scope="module")
def encoder():
    return token_files.TextEncoder(
        vocabulary_path(queries.WORD_VOCABULARY), by_word=True
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.WORD_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_token_file(ids: np.ndarray) -> bytes:
    return b"".join(encode_file(pa.array([7]), np.array([0, len(ids)]), ids))


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 3000), st.integers(0, 32), st.integers(0, 1000))
def test_arbitrary_token_ranges_round_trip(count, bits, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    file = TokenFile(pa.BufferReader(encode_token_file(ids)))
    start, stop = sorted(rng.integers(0, count + 1, 2))
    assert file.tokens(0, count).tolist() == ids.tolist()
    assert file.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert file[count - 1] == ids[-1]
    with pytest.raises(IndexError):
        file[count]


def test_single_token_lookup_in_large_file_reads_few_bytes():
    class ByteCountingStream(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 500_000), 50_000)
    stream = ByteCountingStream(encode_token_file(ids))
    position = np.flatnonzero(ids == 50_000)[-1]
    assert len(optimal_bit_widths(ids)) > 2 and len(stream.getvalue()) < 1.2 * len(ids)
    assert TokenFile(pa.PythonFile(stream, "r"))[position] == 50_000
    assert stream.bytes_read < 600


TEXT_FRAGMENTS = [
    *" \n\t.,'sATt1_|<>é́Σİ \x1c\x85",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_vocabulary_rejects_per_word_encoding():
    path = vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        token_files.TextEncoder(path, by_word=True)
    ids, _ = token_files.TextEncoder(path).encode(pa.array(["two words", ""]))
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode("two words").ids


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, encoder, ids_of
):
    corpus = [*EDGE_CASE_ROWS, *((n, prose(n, 40)) for n in range(200, 100, -1))]
    output_dir = str(tmp_path / "a b")
    manifest = token_files.write_token_files(
        documents(spark, corpus), output_dir, encoder, 1, tokens_per_file=500
    )
    assert manifest.count() > 10
    written = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in written] == [
        *sorted(n for n, _ in corpus if n is not None),
        None,
    ]
    assert [row.start for row in written] == [
        0,
        *accumulate(row.n_tokens for row in written),
    ][:-1]
    assert Counter((row.doc_id, *row.ids) for row in written) == Counter(
        (n, *ids_of(text), 1) for n, text in corpus
    )

    tokens = [token for row in written for token in row.ids]
    positions = [*range(0, len(tokens), 9973), *range(len(tokens) - 2000, len(tokens))]
    positions_df = small_frame(
        spark, zip([*positions, 0, None, -1, len(tokens)]), "position bigint"
    )
    assert sorted(rows(token_files.read_tokens_at(positions_df, output_dir))) == [
        (pos, tokens[pos]) for pos in sorted(set(positions))
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents(spark, []), output_dir, encoder, 1)


def test_sample_corpus_round_trip(spark, sample_root, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_root).items()):
        ids = np.array([*ids_of(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(rows(queries.token_file_round_trip(spark, sample_root))) == expected
