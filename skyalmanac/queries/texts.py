"""Text statistics and language detection queries over a corpus."""

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.jobs import texts
from skyalmanac.operators import language, passages, text
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.lexicon import ingest_lexicon
from skyalmanac.sources.tables import read_table
from skyalmanac.sources.text import read_documents
from skyalmanac.streaming import texts as live
from skyalmanac.streaming.feeds import Feed, await_termination


def text_report(spark: SparkSession, root: str) -> DataFrame:
    """Write per-file text statistics and return the summaries."""
    return texts.text_report(spark, root, new_work_dir(spark, "text-report"))[
        "text_summary"
    ]


def total_chars(spark: SparkSession, root: str) -> DataFrame:
    """Count the characters in the corpus."""
    return text.total_chars(read_documents(spark, root))


def distinct_chars(spark: SparkSession, root: str) -> DataFrame:
    """Count the distinct characters in the corpus."""
    return text.distinct_chars(read_documents(spark, root))


def char_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count the occurrences of each character in the corpus."""
    return text.char_frequency(read_documents(spark, root))


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return text.word_frequency(read_documents(spark, root))


def top_chars(spark: SparkSession, root: str) -> DataFrame:
    """Return the 20 most frequent characters in the corpus."""
    return text.top_chars(read_documents(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Return the 20 most frequent words in the corpus."""
    return text.top_words(read_documents(spark, root))


def top_chars_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Return the 20 most frequent characters in each file."""
    return text.top_chars(read_documents(spark, root), per_file=True)


def top_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Return the 20 most frequent words in each file."""
    return text.top_words(read_documents(spark, root), per_file=True)


def approx_frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the corpus, without counting every word."""
    return text.frequent_words(read_documents(spark, root))


def doc_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct words in each file."""
    return text.doc_vocabulary(read_documents(spark, root))


def import_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Read the lexicon entries."""
    return ingest_lexicon(spark, root)


def match_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Match each file's vocabulary against the lexicon, returning one row per file, word and language."""
    return language.match_lexicon(
        doc_vocabulary(spark, root),
        language.lexicon_weights(ingest_lexicon(spark, root)),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each file for every language with at least one matching word."""
    return language.language_scores(
        read_documents(spark, root), ingest_lexicon(spark, root)
    )


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Write each file's detected language and the counts per language, and return the per-file results."""
    return texts.detect_languages(spark, root, root, new_work_dir(spark, "languages"))[
        "detected_languages"
    ]


def docs_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Count the files per detected language, in descending order of count."""
    return language.docs_per_language(
        language.best_language(language_scores(spark, root))
    )


def language_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Compute the confusion matrix of detected languages against the catalog labels."""
    detected = language.best_language(language_scores(spark, root))
    return language.language_confusion(read_table(spark, root, "text_files"), detected)


def lexicon_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 20 out-of-vocabulary words per language, ranked by document frequency."""
    return language.lexicon_gaps(
        read_documents(spark, root), ingest_lexicon(spark, root)
    )


def language_passages(spark: SparkSession, root: str) -> DataFrame:
    """Segment each file into single-language passages."""
    return passages.language_passages(
        read_documents(spark, root), ingest_lexicon(spark, root)
    )


def learn_language(spark: SparkSession, root: str) -> DataFrame:
    """Train a model on the labelled files and predict the language of every file."""
    report = texts.learn_language(spark, root, new_work_dir(spark, "language-model"))
    return report["predicted_languages"].drop("lang_label")


def stream_docs_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming query to completion and return the file counts per language."""
    output_dir = new_work_dir(spark, "live-languages")
    await_termination(
        live.stream_docs_per_language(
            spark, Feed(root), ingest_lexicon(spark, root), output_dir
        )
    )
    return (
        live.language_counts_table(spark, output_dir)
        .read()
        .select("lang", "file_count")
    )
