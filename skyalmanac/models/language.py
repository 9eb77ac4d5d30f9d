"""Naive Bayes language classifier trained on the distinct words of each labelled document.

Each language's relative word frequencies are smoothed by 50/50 interpolation with the corpus-wide frequencies. A word
never seen in a language then adds nothing to its score, so the model reduces to a weighted lexicon and prediction uses
the same join as word-list detection.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.operators.language import best_language
from skyalmanac.operators.text import doc_vocabulary
from skyalmanac.plans.joins import join_lookup
from skyalmanac.plans.lineage import checkpoint

HELD_OUT_EVERY = 5
# Integer weights make scores independent of summation order, so identical texts always get the same prediction.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A ``weight`` per ``word`` and ``lang``, plus the majority language as a fallback when no word is known."""

    weights: DataFrame
    commonest: str | None

    def predict(
        self, documents: DataFrame, vocabulary: DataFrame | None = None
    ) -> DataFrame:
        """Add ``predicted_lang`` and drop ``full_text``. Pass a precomputed ``vocabulary`` to skip reading the text."""
        vocabulary = doc_vocabulary(documents) if vocabulary is None else vocabulary
        matches = join_lookup(
            vocabulary.select("file_name", "word"),
            self.weights,
            "word",
            salt="file_name",
        )
        top_langs = best_language(
            matches.groupBy("file_name", "lang").agg(F.sum("weight").alias("score"))
        )
        passthrough_cols = [name for name in documents.columns if name != "full_text"]
        predicted_lang = F.coalesce("lang", F.lit(self.commonest)).alias(
            "predicted_lang"
        )
        return documents.join(top_langs, "file_name", "left").select(
            *passthrough_cols, predicted_lang
        )


def split_name() -> Column:
    """Assign ``unlabelled``, ``test`` or ``train``. Splitting on text length keeps duplicates in the same split."""
    labelled_split = F.when(
        F.length("full_text") % HELD_OUT_EVERY == 0, "test"
    ).otherwise("train")
    return F.when(F.col("lang_label").isNull(), "unlabelled").otherwise(labelled_split)


def fit_language_model(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> LanguageModel:
    """Fit on documents with a ``lang_label``. Pass a ``vocabulary`` with that column to skip reading the text."""
    vocabulary = (
        doc_vocabulary(documents, keep=["lang_label"])
        if vocabulary is None
        else vocabulary
    )
    labelled_df = documents.withColumnRenamed("lang_label", "lang")
    counts = checkpoint(
        vocabulary.groupBy("word", F.col("lang_label").alias("lang")).count()
    )
    lang_totals = counts.groupBy("lang").agg(F.sum("count").alias("_in_language"))
    corpus_total = counts.select(F.sum("count")).scalar()
    corpus_freq = F.sum("count").over(Window.partitionBy("word")) / corpus_total
    weight = F.ceil(
        F.log1p(F.col("count") / F.col("_in_language") / corpus_freq) * _WEIGHT_SCALE
    )
    weights = counts.join(lang_totals, "lang").select(
        "word", "lang", weight.alias("weight")
    )
    majority_row = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang").first()
    )
    return LanguageModel(checkpoint(weights), majority_row and majority_row.lang)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the file count and the fraction of files whose ``predicted_lang`` matches ``lang_label``."""
    is_correct = F.col("predicted_lang").eqNullSafe(F.col("lang_label")).cast("int")
    return predictions.agg(
        F.count("*").alias("file_count"), F.avg(is_correct).alias("accuracy")
    )
