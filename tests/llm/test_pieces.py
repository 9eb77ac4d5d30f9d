"""Tests comparing encoding and decoding of full texts with the SentencePiece library."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from skyalmanac.llm import pieces, queries
from skyalmanac.llm.vocabularies import SegmentCache, vocabulary_path
from skyalmanac.plans.columns import small_frame
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, load_sample_texts


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(path):
    model = pieces.PieceModel(path)
    model._cache = SegmentCache(max_bytes=2000)
    return model


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("   ▁\n\r.,=-aethn1é\U0001f9a4", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_library(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None)
@given(
    ids=st.lists(
        st.lists(
            st.integers(0, 3)
            | st.integers(0, 280)
            | st.integers(0, 31_999)
            | st.just(28_705)
        )
    )
)
def test_decode_matches_library(model, library, ids):
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(seq) for seq in ids
    ]


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    size, varint_bytes = len(payload), []
    while size > 0x7F:
        size, varint_bytes = size >> 7, [*varint_bytes, size & 0x7F | 0x80]
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def without_byte_fallback(model: bytes) -> bytes:
    fields = [
        (n, payload)
        for n, payload in pieces._fields(model)
        if n != 1 or dict(pieces._fields(payload)).get(3) != 6
    ]
    return b"".join(field(*entry) for entry in fields) + field(2, b"\x98\x02\x00")


def with_user_defined(model: bytes) -> bytes:
    user_pieces = ["<tag>", "<tag><tag>", "\n\n", "e▁t", "▁=-"]
    return model + b"".join(
        field(1, field(1, piece.encode()) + b"\x18\x04") for piece in user_pieces
    )


def trimming(model: bytes) -> bytes:
    return model + field(3, b"\x20\x01")


def without_first_space(model: bytes) -> bytes:
    return model + field(3, b"\x18\x00")


def with_nfkc(model: bytes) -> bytes:
    normalizer = dict(
        pieces._fields(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
    )[3]
    return model + field(3, field(2, dict(pieces._fields(normalizer))[2]))


def with_usual_settings(model: bytes) -> bytes:
    return with_nfkc(trimming(with_user_defined(without_byte_fallback(model))))


@pytest.fixture(
    scope="module",
    params=[
        without_byte_fallback,
        with_user_defined,
        trimming,
        without_first_space,
        with_nfkc,
        with_usual_settings,
    ],
)
def variant(request, path, tmp_path_factory):
    """Return a PieceModel and a SentencePieceProcessor loaded with the same modified settings."""
    variant_path = tmp_path_factory.mktemp("variant") / "changed.model"
    variant_path.write_bytes(request.param(path.read_bytes()))
    return pieces.PieceModel(variant_path), SentencePieceProcessor(
        model_file=str(variant_path)
    )


FRAGMENTS = st.lists(
    st.sampled_from(
        [*"  ▁\n\t=-aeth1éﬁ①\u0301\u3000\U0001f9a4\U00013000", "<tag>", "<ta", "the"]
    )
)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(st.text() | FRAGMENTS.map("".join), min_size=1, max_size=4),
    piece_lists=st.lists(
        st.lists(
            st.sampled_from(
                ["<unk>", "<s>", "▁", "▁▁", "▁the", "a", "<0x20>", "<0xC3>", "▁=-"]
            )
        )
    ),
)
def test_model_variants_match_library(variant, texts, piece_lists):
    model, library = variant
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    ids = [*library.encode(texts), *map(library.piece_to_id, piece_lists)]
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(seq) for seq in ids
    ]


def test_library_comparison_flags_full_text_mismatches(spark, path):
    docs_df = documents(spark, [(1, "the end"), (2, "a"), (3, None), (4, "")])
    corrupted_model = pieces.PieceModel(path)
    corrupted_model._is_seam[ord("t"), ord("h")] = True
    comparison_df = pieces.compare_with_library(docs_df, corrupted_model)
    assert sorted(rows(comparison_df, "doc_id", "matches_library")) == [
        (1, False),
        (2, True),
        (3, True),
        (4, True),
    ]


def test_encode_raises_on_library_mismatch(path):
    corrupted_model = pieces.PieceModel(path)
    del corrupted_model._costs[" the"]
    with pytest.raises(RuntimeError, match="differently"):
        corrupted_model.encode(pa.array(["in the end"]))


def test_rejects_non_bpe_models(path, tmp_path):
    # Append a trainer_spec field that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        path.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="BPE"):
        pieces.PieceModel(tmp_path / "unigram.model")


def test_edge_case_rows(spark, model, library):
    round_trip_df = pieces.decode(
        pieces.encode(documents(spark, EDGE_CASE_ROWS), model), model
    )
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.decoded, row.outcome)
        for row in round_trip_df.collect()
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, tuple(ids), library.decode(ids), "outcome") for doc_id, ids in expected
    )


def test_decode_skips_null_ids(spark, model, library):
    df = small_frame(
        spark, [(None,), ([None, *library.encode("word")],)], "ids array<bigint>"
    )
    assert rows(pieces.decode(df, model), "decoded") == [("",), ("word",)]


def test_sample_corpus(spark, sample_root, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in load_sample_texts(sample_root).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert sorted(rows(queries.piece_round_trip(spark, sample_root))) == sorted(
        expected
    )
