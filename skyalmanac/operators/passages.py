"""Segment texts into single-language passages by finding the optimal language assignment for their words.

An assignment scores one point per word found in its assigned language's lexicon, minus a penalty per language switch.
Long texts are split into parts that are solved in parallel. Each part emits its best *candidate* segmentation for every
combination of first language and following language, and only those candidates are shuffled and combined.
"""

from collections.abc import Callable
from functools import cache, partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyalmanac.functions.strings import is_blank
from skyalmanac.functions.words import tokenize_plain_words
from skyalmanac.operators.text import LONG_TEXT_BYTES, split_into_passages
from skyalmanac.plans.columns import compute_once
from skyalmanac.plans.joins import join_lookup

MAX_LANGUAGES = 63
_PART_COLUMNS = ["file_name", "part", "words"]
_RUNS_SCHEMA = "array<struct<words: bigint, lang: int, hits: bigint>>"
_CANDIDATES_SCHEMA = (
    f"array<struct<following: int, score: bigint, runs: {_RUNS_SCHEMA}>>"
)
_PASSAGES_SCHEMA = "array<struct<first_word: bigint, last_word: bigint, lang: string, hit_count: bigint>>"


def _candidate_segmentations(
    languages: int, penalty: int, masks: list[int], is_whole_text: bool
) -> list[tuple]:
    """Return the candidate segmentations of a part, in tie-break order.

    A *state* holds each language's score deficit from the best one at a word. States are few, so transitions are cached.
    """
    lang_ids = range(languages)

    @cache
    def step_backward(state: tuple, mask: int) -> tuple[tuple, int]:
        scores = [(mask >> lang & 1) - min(state[lang], penalty) for lang in lang_ids]
        return tuple(max(scores) - score for score in scores), max(scores)

    @cache
    def step_forward(lang: int, state: tuple) -> int:
        return min(lang_ids, key=lambda other: state[other] + penalty * (other != lang))

    candidates = []
    for next_lang in [None] if is_whole_text else lang_ids:
        state, states, best_score = (
            tuple(penalty * (next_lang not in (lang, None)) for lang in lang_ids),
            [],
            0,
        )
        for mask in reversed(masks):
            state, gain = step_backward(state, mask)
            states.append(state)
            best_score += gain
        for first_lang in [state.index(0)] if is_whole_text else lang_ids:
            path = bytes(accumulate(states[-2::-1], step_forward, initial=first_lang))
            candidates.append((path, next_lang, best_score - state[first_lang]))

    def encode_runs(path: bytes) -> list[tuple]:
        groups = groupby(zip(path, masks), itemgetter(0))
        run_hits = (
            (lang, [mask >> lang & 1 for _, mask in run]) for lang, run in groups
        )
        return [(len(hit_flags), lang, sum(hit_flags)) for lang, hit_flags in run_hits]

    return [
        (next_lang, score, encode_runs(path))
        for path, next_lang, score in sorted(candidates, key=itemgetter(0))
    ]


def _part_candidates(
    languages: int, penalty: int, part: pa.StructScalar
) -> list[tuple]:
    hits = part["hits"].values
    masks = np.zeros(part["words"].as_py(), np.int64)
    masks[hits.field("place").to_numpy()] = hits.field("mask").to_numpy()
    return _candidate_segmentations(
        languages, penalty, masks.tolist(), not part["part"].is_valid
    )


def _best_passages(names: list[str], parts: pa.ListScalar) -> list[tuple]:
    """Chain the candidates of a text's parts from last to first, then merge the best chain's runs into passages."""
    best_suffixes = dict.fromkeys([None, *range(len(names))], (0, None))
    for part in sorted(parts, key=lambda part: part["part"].as_py(), reverse=True):
        best_by_lang = {}
        for next_lang, score, runs in zip(*part["options"].values.flatten()):
            suffix_score, suffix_chain = best_suffixes[next_lang.as_py()]
            total_score = score.as_py() + suffix_score
            first_lang = runs[0]["lang"].as_py()
            if (
                first_lang not in best_by_lang
                or total_score > best_by_lang[first_lang][0]
            ):
                best_by_lang[first_lang] = total_score, (runs, suffix_chain)
        best_suffixes = best_by_lang

    passages, last_word, (_, chain) = (
        [],
        0,
        max(best_suffixes.values(), key=itemgetter(0)),
    )
    while chain:
        runs, chain = chain
        for word_count, lang, hits in map(dict.values, runs.as_py()):
            first_word = last_word + 1
            last_word = last_word + word_count
            if passages and passages[-1][2] == names[lang]:
                first_word, _, _, previous_hits = passages.pop()
                hits += previous_hits
            passages.append((first_word, last_word, names[lang], hits))
    return passages if any(hits for *_, hits in passages) else []


def _apply_per_row(
    func: Callable[[pa.Scalar], list], schema: str, column: Column
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, converting only one row at a time to Python objects."""
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(pa.array([func(value)], arrow_type) for value in values),
            ]
        )

    return F.arrow_udf(apply, return_type)(column)


def language_passages(
    documents: DataFrame,
    lexicon: DataFrame,
    penalty: int = 5,
    long_text_bytes: int = LONG_TEXT_BYTES,
) -> DataFrame:
    """Return each file's passages as ``first_word``, ``last_word``, ``lang`` and ``hit_count``.

    Files with no lexicon match produce no rows. Ties between assignments go to the language that sorts first at the
    first differing word.
    """
    names = [
        row.lang
        for row in lexicon.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(
            f"passages can be told apart among at most {MAX_LANGUAGES} languages"
        )
    lang_id = (
        F.array_position(F.lit(names).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    lang_bit = F.call_function("shiftleft", F.lit(1).cast("long"), lang_id)
    masks = lexicon.groupBy("word").agg(F.bit_or(lang_bit).alias("mask"))

    part_texts = split_into_passages(F.col("full_text"), long_text_bytes)
    parts = documents.select(
        "file_name", "full_text", F.posexplode_outer(part_texts).alias("part", "text")
    )
    tokenized = compute_once(
        parts,
        own=F.filter(
            tokenize_plain_words(F.coalesce("text", "full_text")),
            lambda word: ~is_blank(word),
        ),
    )
    with_counts = tokenized.select(
        "file_name", "part", F.size("own").alias("words"), "own"
    )
    words = with_counts.select(
        *_PART_COLUMNS, F.posexplode("own").alias("place", "word")
    )
    matched = join_lookup(words, masks, "word", F.struct(_PART_COLUMNS), "left")
    hits = F.collect_list(
        F.when(F.col("mask").isNotNull(), F.struct("place", "mask"))
    ).alias("hits")

    solve_part = partial(_part_candidates, len(names), penalty)
    candidates = _apply_per_row(
        solve_part, _CANDIDATES_SCHEMA, F.struct("part", "words", "hits")
    ).alias("options")
    solved = (
        matched.groupBy(_PART_COLUMNS)
        .agg(hits)
        .select("file_name", F.struct("part", candidates).alias("solved"))
    )
    passages = _apply_per_row(
        partial(_best_passages, names), _PASSAGES_SCHEMA, F.col("parts")
    )
    parts_by_file = solved.groupBy("file_name").agg(
        F.collect_list("solved").alias("parts")
    )
    return parts_by_file.select("file_name", F.inline(passages))
