"""Test tokenizers, frequency counts and field parsers against pure Python reference implementations."""

import random
import re
import string
import tracemalloc
from collections import Counter
from functools import partial
from itertools import groupby, product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyalmanac.functions import strings
from skyalmanac.operators import language, passages, text
from skyalmanac.plans.columns import small_frame
from tests.helpers import rows

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
EDGE_CASE_TEXTS = st.lists(
    st.text(
        st.sampled_from(
            [*"aAbΣσΑİßЖ19é\u0301¿—🌦\u200b\x00" * 3, *string.punctuation, *WHITE_SPACE]
        ),
        max_size=60,
    ),
    min_size=30,
    max_size=60,
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
PUNCTUATION_TO_SPACE = str.maketrans(dict.fromkeys(string.punctuation, " "))


def documents(spark, texts):
    return small_frame(
        spark,
        [(str(i), doc) for i, doc in enumerate(texts)],
        "file_name string, full_text string",
    )


def count_tokens_per_file(texts, tokenize) -> dict:
    return Counter(
        (str(i), token) for i, doc in enumerate(texts) for token in tokenize(doc)
    )


def as_counts(df) -> dict:
    return {(name, item): count for name, item, count in rows(df)}


@few_examples
@given(texts=EDGE_CASE_TEXTS)
@example(
    texts=[
        "Don't stop_now",
        "¿qué?",
        "a\u00a0b",
        "ΟΔΟΣ.Α ΟΔΟΣ",
        "",
        "x" * 200,
        "a b " * 50,
    ]
)
def test_counts_match_reference_for_whole_and_chunked_texts(spark, texts):
    df, long_text_bytes = documents(spark, texts), 40

    chars_df = text.char_frequency(df, per_file=True, long_text_bytes=long_text_bytes)
    assert as_counts(chars_df) == count_tokens_per_file(
        texts, lambda doc: [char for char in doc if char not in "\r\n"]
    )

    words_df = text.word_frequency(df, per_file=True, long_text_bytes=long_text_bytes)
    assert as_counts(words_df) == count_tokens_per_file(
        texts,
        lambda doc: [
            word.lower() for word in doc.translate(PUNCTUATION_TO_SPACE).split()
        ],
    )

    assert list(map(as_counts, text.file_frequencies(df, long_text_bytes))) == [
        as_counts(chars_df),
        as_counts(words_df),
    ]
    for frequency_fn, per_file_df in (
        (text.char_frequency, chars_df),
        (text.word_frequency, words_df),
    ):
        totals = Counter(
            token for _, token in Counter(as_counts(per_file_df)).elements()
        )
        assert dict(rows(frequency_fn(df, long_text_bytes=long_text_bytes))) == totals

    def extract_vocabulary(doc):
        return {
            word.lower()
            for word in re.split("[ \t\r\n]", doc.translate(PUNCTUATION_TO_SPACE))
            if word.strip()
        }

    assert Counter(
        rows(text.doc_vocabulary(df, long_text_bytes=long_text_bytes))
    ) == count_tokens_per_file(texts, extract_vocabulary)
    entries = [
        ("a", "one"),
        ("a", "one"),
        ("a", "two"),
        ("b", "two"),
        ("", "two"),
        ("stop", "one"),
    ]
    scores_df = language.language_scores(
        df, small_frame(spark, entries, "word string, lang string"), long_text_bytes
    )
    expected = count_tokens_per_file(
        texts,
        lambda doc: [lang for word, lang in entries if word in extract_vocabulary(doc)],
    )
    assert as_counts(scores_df) == expected


@few_examples
@given(
    texts=st.lists(
        st.text(st.sampled_from([*",,,,a1é🌦" * 5, *WHITE_SPACE]), max_size=12),
        min_size=100,
        max_size=200,
    )
)
@example(texts=["", " ", " a  b ", "a,b", "a, b ,"])
def test_trimming_and_splitting_match_python(spark, texts):
    text_col = F.col("full_text")
    parsed = rows(
        documents(spark, texts),
        strings.strip(text_col),
        strings.is_blank(text_col),
        strings.split_on_commas(text_col),
        strings.split_on_whitespace(text_col),
        strings.get_comma_field(text_col, 2),
    )
    for line, actual in zip(texts, parsed):
        fields = [field.strip() for field in line.split(",")]
        assert actual == (
            line.strip(),
            not line.strip(),
            fields,
            line.split(),
            [*line.split(","), ""][1],
        )


def test_numeric_parsers_accept_only_plain_decimal_notation(spark):
    valid_cases = {
        " +7\t": (7, 7.0),
        "-000000012": (-12, -12.0),
        "\u20031.50": (None, 1.5),
    }
    invalid_inputs = [
        "",
        "-",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "1,5",
        "1 2",
        "١",
        "1234567890",
        "1d",
    ]
    text_col = F.col("full_text")
    parsed = rows(
        documents(spark, [*valid_cases, *invalid_inputs]),
        strings.parse_integer(text_col),
        strings.parse_decimal(text_col),
    )
    assert parsed == [*valid_cases.values(), *[(None, None)] * len(invalid_inputs)]


@pytest.mark.parametrize("long_text_bytes", [1000, 40])
def test_language_passages_match_brute_force_optimum(spark, long_text_bytes):
    rng = random.Random(2)
    entries = [("a", "x"), ("a", "x"), ("b", "y"), ("c", "z"), ("bc", "y"), ("bc", "z")]
    texts = [rng.choices(["a", "b", "c", "bc", "none"], k=i % 9) for i in range(120)]

    def find_optimal_passages(words):
        def loss(langs):
            return sum(a != b for a, b in zip(langs, langs[1:])) - sum(
                pair in entries for pair in zip(words, langs)
            )

        best_langs = min(product("xyz", repeat=len(words)), key=loss)
        for lang, run in (
            groupby(range(len(words)), best_langs.__getitem__)
            if loss(best_langs)
            else ()
        ):
            positions = list(run)
            yield positions[0] + 1, positions[-1] + 1, lang, sum(
                (words[pos], lang) in entries for pos in positions
            )

    df = documents(
        spark, ["?" * 40 + " ".join(words).upper() + " \u00a0" for words in texts]
    )
    lexicon_df = small_frame(spark, entries, "word string, lang string")
    passages_df = passages.language_passages(
        df, lexicon_df, penalty=1, long_text_bytes=long_text_bytes
    )
    expected = [
        (str(i), *passage)
        for i, words in enumerate(texts)
        for passage in find_optimal_passages(words)
    ]
    assert sorted(rows(passages_df)) == sorted(expected)


def test_peak_python_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: function)
    chunk = {
        "part": None,
        "words": 3000,
        "hits": [{"place": pos, "mask": 1 << pos // 1000} for pos in range(3000)],
    }

    def measure_peak_memory(batch_size):
        batch = pa.array([chunk] * batch_size)
        tracemalloc.start()
        try:
            candidates = passages._apply_per_row(
                partial(passages._part_candidates, 3, 5),
                passages._CANDIDATES_SCHEMA,
                batch,
            )
            assert (
                candidates.flatten().field("score").to_pylist() == [2990] * batch_size
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _, single_row_peak, batch_peak = map(measure_peak_memory, (1, 1, 40))
    assert batch_peak < 2 * single_row_peak


@pytest.fixture
def long_and_short(spark):
    texts = [
        ("a", "b a c\n" * 40 + "ä z " * 41),
        ("b", "\n\n\nä z. y y x"),
        ("empty", ""),
        ("null", None),
    ]
    return small_frame(spark, texts, "file_name string, full_text string")


def test_top_words_and_chars_for_long_and_short_files(long_and_short):
    words_df, chars_df = (
        top_n_fn(long_and_short, 2, True, long_text_bytes=50)
        for top_n_fn in (text.top_words, text.top_chars)
    )
    assert sorted(rows(words_df)) == [
        ("a", 1, "z", 41),
        ("a", 2, "ä", 41),
        ("b", 1, "y", 2),
        ("b", 2, "x", 1),
    ]
    assert sorted(rows(chars_df)) == [
        ("a", 1, " ", 162),
        ("a", 2, "z", 41),
        ("b", 1, " ", 4),
        ("b", 2, "y", 2),
    ]


def test_files_and_vocabulary_lists_each_file_once(long_and_short):
    files_df, vocabulary_df = text.files_and_vocabulary(
        long_and_short, keep=[], long_text_bytes=50
    )
    assert sorted(rows(files_df)) == [("a",), ("b",), ("empty",), ("null",)]
    assert sorted(rows(vocabulary_df)) == [
        *(("a", word) for word in "abczä"),
        *(("b", word) for word in "xyzä"),
    ]
