"""Train a toxicity classifier on a bounded sample of labelled documents and use it to score a corpus."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.llm.arrays import with_computed_columns, valid_utf8_text
from skyalmanac.llm.corpus import document_id, text_hash, text_or_empty
from skyalmanac.llm.toxicity_model import ToxicityModel, fit
from skyalmanac.plans.lineage import stored_meanwhile

THRESHOLD = 0.5
TEXTS_PER_LABEL = 3000
BYTES_PER_LABEL = 8 << 20


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``toxic`` 0 or 1), using text as the only feature.

    Whole texts are sampled in hash order, up to the count and byte limits for each label. Null labels and null ids are
    ignored. Identical texts are deduplicated and treated as toxic if any copy is labelled toxic.
    """
    doc_labels = (
        labels.groupBy(document_id())
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    sizes = documents.select(
        document_id(), text_hash(), F.octet_length(text_or_empty()).alias("size")
    )
    labelled = (
        sizes.filter(F.col("size") <= bytes_per_label)
        .distinct()
        .join(doc_labels, "doc_id")
    )
    deduped = labelled.groupBy("text_hash").agg(
        F.max("size").alias("size"), F.max("toxic").alias("toxic")
    )
    with stored_meanwhile(deduped) as candidates:
        label_dfs = [
            candidates.filter(F.col("toxic") == label).orderBy("text_hash")
            for label in (False, True)
        ]
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("text_hash")
        )
        sample = reduce(
            DataFrame.union, [df.limit(texts_per_label) for df in label_dfs]
        )
        sample = sample.withColumn("so_far", cumulative_bytes).filter(
            F.col("so_far") <= bytes_per_label
        )
        texts = documents.select(text_hash(), "text").join(
            F.broadcast(sample), "text_hash"
        )
        examples = (
            texts.select("text_hash", valid_utf8_text().alias("text"), "toxic")
            .distinct()
            .toArrow()
        )
    examples = examples.sort_by("text_hash")
    model = fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy(), seed)
    # Release the memory used by the sample and its words, which Arrow would otherwise retain for the rest of the job.
    del examples
    pa.default_memory_pool().release_unused()
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the maximum over the text's windows. Null text is treated as empty."""
    return with_computed_columns(
        documents, lambda texts: (model.score(texts),), "score double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    scored = score(documents.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")
