"""Text statistics and language detection jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.models import language as language_model
from skyalmanac.operators import language, text
from skyalmanac.sources.lexicon import ingest_lexicon
from skyalmanac.sources.tables import read_table, write_tables
from skyalmanac.sources.text import read_documents, read_file_names


def text_report(
    spark: SparkSession, source: str, target: str, top_n: int = 20
) -> dict[str, DataFrame]:
    """Write character and word frequencies, the ``top_n`` of each, and a one-row summary for every file."""
    char_counts, word_counts = text.file_frequencies(read_documents(spark, source))
    frequencies = write_tables(
        {"char_frequency": char_counts, "word_frequency": word_counts}, target
    )
    char_counts, word_counts = frequencies.values()
    derived_tables = {
        "top_chars": text.most_frequent(char_counts, "char_text", top_n, per_file=True),
        "top_words": text.most_frequent(word_counts, "word", top_n, per_file=True),
        "text_summary": text.text_summary(
            read_file_names(spark, source, "text_files"), char_counts, word_counts
        ),
    }
    return frequencies | write_tables(derived_tables, target)


def detect_languages(
    spark: SparkSession, source: str, lexicon_path: str, target: str
) -> dict[str, DataFrame]:
    """Detect each file's language using a lexicon and write ``detected_languages`` and ``docs_per_language``."""
    detected = language.detect_language(
        read_documents(spark, source), ingest_lexicon(spark, lexicon_path)
    )
    report = write_tables({"detected_languages": detected}, target)
    counts = language.docs_per_language(report["detected_languages"])
    return report | write_tables({"docs_per_language": counts}, target)


def learn_language(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Train on labelled ``text_files``; write ``predicted_languages`` for all files and test ``language_accuracy``."""
    documents = read_table(spark, root, "text_files").withColumn(
        "split_name", language_model.split_name()
    )
    files, vocabulary = text.files_and_vocabulary(
        documents, keep=["lang_label", "split_name"]
    )
    is_training = F.col("split_name") == "train"
    model = language_model.fit_language_model(
        files.filter(is_training), vocabulary.filter(is_training)
    )
    report = write_tables(
        {"predicted_languages": model.predict(files, vocabulary)}, target
    )
    test_predictions = report["predicted_languages"].filter(
        F.col("split_name") == "test"
    )
    return report | write_tables(
        {"language_accuracy": language_model.accuracy(test_predictions)}, target
    )
