"""Detect document languages using a lexicon with ``word`` and ``lang`` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.strings import is_blank
from skyalmanac.functions.words import distinct_plain_words
from skyalmanac.operators.text import (
    LONG_TEXT_BYTES,
    doc_vocabulary,
    short_texts_and_passages,
)
from skyalmanac.plans.joins import join_lookup
from skyalmanac.plans.numbering import top_rows


def lexicon_weights(lexicon: DataFrame) -> DataFrame:
    """Return one row per word and language, with the number of lexicon entries for that pair as ``weight``."""
    return lexicon.groupBy("word", "lang").agg(F.count("*").alias("weight"))


def match_lexicon(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each file's vocabulary to the lexicon, returning ``file_name``, ``word``, ``lang`` and ``weight``.

    Spark broadcasts the weights if their files are small enough, and otherwise splits skewed join partitions.
    """
    return vocabulary.join(weights, "word").select(
        "file_name", "word", "lang", "weight"
    )


def score_vocabulary(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the matched word weights into a ``score`` for each file and language with at least one match."""
    return (
        match_lexicon(vocabulary, weights)
        .groupBy("file_name", "lang")
        .agg(F.sum("weight").alias("score"))
    )


def language_scores(
    docs: DataFrame, lexicon: DataFrame, long_text_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Count the matching lexicon entries per file and language. Repeated words in a text count once.

    Texts are scanned once. Passages of long texts are redistributed by the same shuffle that aggregates the scores of
    short texts, and are joined to the lexicon afterwards.
    """
    weights = lexicon_weights(lexicon.filter(~is_blank(F.col("word"))))
    is_passage = F.col("passage").isNotNull()

    def join_weights(df: DataFrame, text_col: str) -> DataFrame:
        # Preserve null-text rows with a per-file placeholder join key. It never matches: entries contain no newline.
        words = F.coalesce(
            distinct_plain_words(F.col(text_col)),
            F.array(F.concat(F.lit("\n"), "file_name")),
        )
        return (
            df.withColumn("word", F.explode(words))
            .drop(text_col)
            .join(weights, "word", "left")
        )

    rows = join_weights(
        short_texts_and_passages(
            docs.select("file_name", "full_text"), long_text_bytes
        ),
        "short_text",
    )
    matches_and_passages = rows.filter(F.col("weight").isNotNull() | is_passage)
    grouped = matches_and_passages.groupBy(
        "file_name", "passage", F.col("lang").alias("_scored")
    )
    subtotals = grouped.agg(F.sum("weight").alias("_score"))
    combined = (
        join_weights(subtotals, "passage")
        .withColumn("lang", F.coalesce("lang", "_scored"))
        .dropna(subset="lang")
    )
    matches = F.collect_set(
        F.struct("word", F.coalesce("weight", "_score").alias("weight"))
    )
    score = F.aggregate(
        matches, F.lit(0).cast("long"), lambda total, match: total + match["weight"]
    )
    return combined.groupBy("file_name", "lang").agg(score.alias("score"))


def best_language(scores: DataFrame) -> DataFrame:
    """Return the highest-scoring language per file, breaking ties by ascending language name."""
    return top_rows(scores, [F.desc("score"), "lang"], 1, ["file_name"]).drop("list_no")


def detect_language(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the detected ``lang`` and ``score`` for each file with at least one lexicon match."""
    return best_language(language_scores(docs, lexicon))


def docs_per_language(detected: DataFrame) -> DataFrame:
    """Count files per detected language, ranked by descending count."""
    counts = detected.groupBy("lang").agg(F.count("*").alias("file_count"))
    # With only one row per language, an unpartitioned window is safe.
    return counts.select(
        F.row_number()
        .over(Window.orderBy(F.desc("file_count"), "lang"))
        .alias("list_no"),
        "*",
    )


def language_confusion(labels: DataFrame, detected: DataFrame) -> DataFrame:
    """Build a confusion matrix of file counts by catalogued ``lang_label`` and detected language."""
    return (
        labels.select("file_name", "lang_label")
        .join(detected, "file_name", "left")
        .groupBy(
            F.coalesce("lang_label", F.lit("unlabelled")).alias("lang_label"),
            F.coalesce("lang", F.lit("undetected")).alias("detected_lang"),
        )
        .agg(F.count("*").alias("file_count"))
    )


def lexicon_gaps(docs: DataFrame, lexicon: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` words missing from each language's lexicon, by document frequency in that language."""
    vocabulary = doc_vocabulary(docs, store=True)
    detected = best_language(
        score_vocabulary(vocabulary, lexicon_weights(lexicon))
    ).select("file_name", "lang")
    doc_frequencies = (
        join_lookup(vocabulary, detected, "file_name", salt="word")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("file_count"))
    )
    missing_words = doc_frequencies.join(lexicon, ["lang", "word"], "left_anti")
    return top_rows(missing_words, [F.desc("file_count"), "word"], n, ["lang"])
