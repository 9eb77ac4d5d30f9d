"""Character and word statistics for documents with a unique ``file_name`` and a ``full_text``.

A character is any Unicode code point except CR and LF; characters are case-sensitive and not normalised. Counts cover
the whole corpus unless ``per_file`` is set. Short texts are counted in the task that reads them; long texts are split
into passages, which are repartitioned across tasks.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from skyalmanac.functions.strings import is_blank
from skyalmanac.functions.words import (
    PLAIN_SEPARATORS,
    tokenize_words,
    distinct_plain_words,
)
from skyalmanac.plans.columns import let
from skyalmanac.plans.lineage import stored
from skyalmanac.plans.numbering import top_rows
from skyalmanac.plans.parallel import task_count

LONG_TEXT_BYTES = 1_000_000
_PASSAGES_PER_LONG_TEXT = 10
_EXCLUDED_ITEMS = ["", "\r", "\n"]


def split_into_passages(text: Column, long_text_bytes: int) -> Column:
    """Split a long text into passages at word boundaries. Return null for a short text."""
    pattern = f"(?s).{{1,{math.ceil(long_text_bytes / _PASSAGES_PER_LONG_TEXT)}}}+[^{PLAIN_SEPARATORS}]*+"
    return F.when(
        F.octet_length(text) > long_text_bytes,
        F.regexp_extract_all(text, F.lit(pattern), 0),
    )


def short_texts_and_passages(
    documents: DataFrame, long_text_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Return one ``short_text`` row per short document and one row per ``passage`` of each long document."""
    text = F.col("full_text")
    texts_df = documents.withColumn(
        "short_text", F.when(F.octet_length(text) <= long_text_bytes, text)
    )
    return texts_df.withColumn(
        "passage", F.explode_outer(split_into_passages(text, long_text_bytes))
    ).drop("full_text")


def _repartition_passages(chunks_df: DataFrame, *columns: str) -> DataFrame:
    return (
        chunks_df.select(*columns, "passage")
        .dropna(subset="passage")
        .repartition(task_count(chunks_df.sparkSession))
    )


def _count_code_points(texts: pa.Array) -> pa.Array:
    """Count the code points in each text. Exploding to one row per character in the JVM takes eight times as long."""
    histograms = [
        np.unique(
            np.frombuffer((text.as_py() or "").encode("utf-32-le"), np.int32),
            return_counts=True,
        )
        for text in texts
    ]
    code_points, counts = map(np.concatenate, zip(*histograms))
    alphabet, char_indices = np.unique(code_points, return_inverse=True)
    chars = pa.array(map(chr, alphabet), pa.string()).take(char_indices)
    offsets = np.cumsum(
        [0, *(len(unique_values) for unique_values, _ in histograms)], dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([chars, counts], ["item", "occurrences"])
    )


def _char_count_entries(text: Column) -> Column:
    entry_type = StructType().add("item", StringType()).add("occurrences", LongType())
    return F.arrow_udf(_count_code_points, ArrayType(entry_type))(text)


def _word_count_entries(text: Column) -> Column:
    """Count a text's words within its row by run-length encoding the sorted tokens."""

    def run_length_encode(words: Column) -> Column:
        def build_entries(boundaries: Column) -> Column:
            def build_entry(start: Column, index: Column) -> Column:
                run_length = (F.get(boundaries, index + 1) - start).cast("long")
                return F.struct(
                    F.get(words, start).alias("item"), run_length.alias("occurrences")
                )

            return F.transform(boundaries, build_entry)

        indices = F.sequence(F.lit(0), F.array_size(words))
        return let(
            F.filter(
                indices, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
            ),
            build_entries,
        )

    return let(F.sort_array(tokenize_words(text)), run_length_encode)


def _finalize_counts(counts_df: DataFrame, item_col: str) -> DataFrame:
    return counts_df.filter(~F.col("item").isin(_EXCLUDED_ITEMS)).withColumnRenamed(
        "item", item_col
    )


def _count_per_file(
    chunks_df: DataFrame,
    short_text_counts: Column,
    count_fn: Callable[[Column], Column],
) -> DataFrame:
    """Count items per file. Only long texts require a shuffle."""
    partial_df = _repartition_passages(chunks_df, "file_name").select(
        "file_name", F.inline(count_fn(F.col("passage")))
    )
    totals_df = partial_df.groupBy("file_name", "item").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return chunks_df.select("file_name", F.inline(short_text_counts)).unionByName(
        totals_df
    )


def _count_overall(
    chunks_df: DataFrame, explode_fn: Callable[[Column], list[Column]]
) -> DataFrame:
    """Count items across the corpus in one scan. ``explode_fn`` turns a text into rows of ``item`` and ``occurrences``.

    The shuffle that aggregates the short texts' counts also distributes the passages, which are counted afterwards.
    """
    occurrences = F.coalesce("occurrences", F.lit(1))
    pre_shuffle_df = chunks_df.select("passage", *explode_fn(F.col("short_text")))
    partial_df = pre_shuffle_df.groupBy("passage", F.col("item").alias("_counted")).agg(
        F.sum(occurrences).alias("_times")
    )
    post_shuffle_df = partial_df.select(
        "_counted", "_times", *explode_fn(F.col("passage"))
    )
    total = F.sum(F.col("_times") * occurrences).alias("occurrences")
    return post_shuffle_df.groupBy(F.coalesce("item", "_counted").alias("item")).agg(
        total
    )


def char_frequency(
    documents: DataFrame, per_file: bool = False, long_text_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Count the ``occurrences`` of each character (``char_text``)."""
    chunks_df = short_texts_and_passages(documents, long_text_bytes)
    if per_file:
        return _finalize_counts(
            _count_per_file(
                chunks_df, _char_count_entries(F.col("short_text")), _char_count_entries
            ),
            "char_text",
        )
    return _finalize_counts(
        _count_overall(
            chunks_df, lambda text: [F.inline_outer(_char_count_entries(text))]
        ),
        "char_text",
    )


def total_chars(documents: DataFrame) -> DataFrame:
    """Return a single row with the total ``char_count`` across all documents."""
    length = F.length(F.replace(F.replace("full_text", F.lit("\n")), F.lit("\r")))
    return documents.agg(F.coalesce(F.sum(length), F.lit(0)).alias("char_count"))


def distinct_chars(documents: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct characters in the corpus as ``distinct_chars``."""
    return char_frequency(documents).agg(F.count("*").alias("distinct_chars"))


def _explode_words(text: Column) -> list[Column]:
    return [
        F.explode_outer(tokenize_words(text)).alias("item"),
        F.lit(1).alias("occurrences"),
    ]


def word_frequency(
    documents: DataFrame, per_file: bool = False, long_text_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``word``, splitting on ASCII punctuation and whitespace."""
    chunks_df = short_texts_and_passages(documents, long_text_bytes)
    if per_file:
        return _finalize_counts(
            _count_per_file(
                chunks_df, _word_count_entries(F.col("short_text")), _word_count_entries
            ),
            "word",
        )
    return _finalize_counts(_count_overall(chunks_df, _explode_words), "word")


def file_frequencies(
    documents: DataFrame, long_text_bytes: int = LONG_TEXT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Compute per-file character and word frequencies in one scan, materializing short-text counts and passages."""
    count_fns = {"char_text": _char_count_entries, "word": _word_count_entries}
    short_text_counts = {
        name: count_fn(F.col("short_text")) for name, count_fn in count_fns.items()
    }
    chunks_df = stored(
        short_texts_and_passages(documents, long_text_bytes)
        .withColumns(short_text_counts)
        .drop("short_text")
    )
    return tuple(
        _finalize_counts(_count_per_file(chunks_df, F.col(name), count_fn), name)
        for name, count_fn in count_fns.items()
    )


def most_frequent(
    frequencies_df: DataFrame, item_col: str, n: int, per_file: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of a frequency table, breaking ties by ``item_col`` in ascending code point order."""
    return top_rows(
        frequencies_df,
        [F.desc("occurrences"), item_col],
        n,
        ["file_name"] if per_file else [],
    )


def _contenders(
    chunks_df: DataFrame, count_fn: Callable[[Column], Column], n: int
) -> DataFrame:
    """Compute the candidate counts for each file's top ``n`` in one scan.

    A short text's counts are truncated to ``n`` within its row, then pass through the same shuffle as the passages.
    """
    valid_entries = F.filter(
        count_fn(F.col("short_text")),
        lambda entry: ~entry["item"].isin(_EXCLUDED_ITEMS),
    )
    ranked = F.sort_array(
        F.transform(
            valid_entries,
            lambda entry: F.struct(-entry["occurrences"], entry.alias("entry")),
        )
    )
    pre_shuffle_df = chunks_df.select(
        "file_name", "passage", F.slice(ranked, 1, n)["entry"].alias("_leading")
    )
    entries = F.when(F.col("passage").isNull(), F.col("_leading")).otherwise(
        count_fn(F.col("passage"))
    )
    post_shuffle_df = pre_shuffle_df.repartition(
        task_count(chunks_df.sparkSession)
    ).select("file_name", F.inline(entries))
    return post_shuffle_df.groupBy("file_name", "item").agg(
        F.sum("occurrences").alias("occurrences")
    )


def top_chars(
    documents: DataFrame,
    n: int = 20,
    per_file: bool = False,
    long_text_bytes: int = LONG_TEXT_BYTES,
) -> DataFrame:
    """Return the ``n`` most frequent characters."""
    if per_file:
        counts_df = _finalize_counts(
            _contenders(
                short_texts_and_passages(documents, long_text_bytes),
                _char_count_entries,
                n,
            ),
            "char_text",
        )
    else:
        counts_df = char_frequency(documents, long_text_bytes=long_text_bytes)
    return most_frequent(counts_df, "char_text", n, per_file)


def top_words(
    documents: DataFrame,
    n: int = 20,
    per_file: bool = False,
    long_text_bytes: int = LONG_TEXT_BYTES,
) -> DataFrame:
    """Return the ``n`` most frequent words."""
    if per_file:
        counts_df = _finalize_counts(
            _contenders(
                short_texts_and_passages(documents, long_text_bytes),
                _word_count_entries,
                n,
            ),
            "word",
        )
    else:
        counts_df = word_frequency(documents, long_text_bytes=long_text_bytes)
    return most_frequent(counts_df, "word", n, per_file)


def text_summary(
    files_df: DataFrame, char_counts_df: DataFrame, word_counts_df: DataFrame
) -> DataFrame:
    """Derive each file's total count, distinct count and top item from its character and word frequency tables."""

    def summarize(frequencies_df: DataFrame, item_col: str, kind: str) -> DataFrame:
        return frequencies_df.groupBy("file_name").agg(
            F.sum("occurrences").alias(f"{kind}_count"),
            F.count("*").alias(f"distinct_{kind}s"),
            F.min(F.struct(-F.col("occurrences"), item_col))[item_col].alias(
                f"top_{kind}"
            ),
        )

    count_cols = ["char_count", "distinct_chars", "word_count", "distinct_words"]
    return (
        files_df.join(
            summarize(char_counts_df, "char_text", "char"), "file_name", "left"
        )
        .join(summarize(word_counts_df, "word", "word"), "file_name", "left")
        .fillna(0, count_cols)
        .select("file_name", *count_cols, "top_char", "top_word")
    )


def _words_and_passages(
    documents: DataFrame, keep: Sequence[str], long_text_bytes: int
) -> DataFrame:
    chunks_df = short_texts_and_passages(documents, long_text_bytes)
    return chunks_df.select(
        "file_name",
        *keep,
        "passage",
        distinct_plain_words(F.col("short_text")).alias("_words"),
    )


def _vocabulary(chunks_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    def explode_vocabulary(df: DataFrame, words: Column) -> DataFrame:
        return df.select(
            "file_name", *keep, F.explode_outer(words).alias("word")
        ).filter(~is_blank(F.col("word")))

    passage_words_df = explode_vocabulary(
        _repartition_passages(chunks_df, "file_name", *keep),
        distinct_plain_words(F.col("passage")),
    )
    return explode_vocabulary(chunks_df, F.col("_words")).unionByName(
        passage_words_df.distinct()
    )


def doc_vocabulary(
    documents: DataFrame,
    keep: Sequence[str] = (),
    long_text_bytes: int = LONG_TEXT_BYTES,
    store: bool = False,
) -> DataFrame:
    """Return one row per file and distinct ``word``, in word-list spelling, with the file's ``keep`` columns.

    Only words from long texts are shuffled. With ``store``, the texts are scanned once, eagerly, so reusing the
    result does not rescan them.
    """
    chunks_df = _words_and_passages(documents, keep, long_text_bytes)
    return _vocabulary(stored(chunks_df) if store else chunks_df, keep)


def files_and_vocabulary(
    documents: DataFrame, keep: Sequence[str], long_text_bytes: int = LONG_TEXT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all files with their ``keep`` columns, and the :func:`doc_vocabulary`, from one scan.

    The first DataFrame includes files that contain no words.
    """
    chunks_df = stored(_words_and_passages(documents, keep, long_text_bytes))
    return chunks_df.select("file_name", *keep).distinct(), _vocabulary(chunks_df, keep)


_SKETCH_MERGE_GROUPS = 256


def frequent_words(documents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the words that make up at least ``min_share`` of all words, using bounded memory.

    Each task builds a frequent-items sketch and the sketches are merged in two stages, so word rows are not shuffled.
    The count error is at most ``min_share * total_words / 4``, so words down to half of ``min_share`` may also appear.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    # A sketch that tracks m items has an error below 3.5 / m of the total.
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("_merger")
    chunks_df = short_texts_and_passages(documents)
    texts_df = chunks_df.select("short_text").union(_repartition_passages(chunks_df))
    sketches_df = (
        texts_df.select(F.explode(tokenize_words(F.col("short_text"))).alias("word"))
        .filter(F.col("word") != "")
        .select("word", merge_group)
        .groupBy("_merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), F.lit(max_tracked)
            ).alias("_sketch"),
            F.count("*").alias("total_words"),
        )
    )
    # Group by a constant so that empty input produces no row; Spark cannot combine zero sketches.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("_sketch"), F.lit(max_tracked)
        ).alias("_sketch"),
        F.sum("total_words").alias("total_words"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(top_k))
    estimates_df = merged_df.select(
        F.inline(top_items).alias("word", "estimated_count"), "total_words"
    )
    return estimates_df.filter(
        F.col("estimated_count") >= 0.75 * min_share * F.col("total_words")
    )
