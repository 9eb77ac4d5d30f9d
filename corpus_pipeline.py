"""Build a tokenized training mix from raw documents: filter toxicity, deduplicate, weight sources and tokenize.

Each stage takes a session, the previous stage's output and the table directory. Its output is materialized to
shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.llm import exact_dedup, mixing, near_dedup, pieces, queries, toxicity
from skyalmanac.llm.corpus import read_corpus, text_or_empty
from skyalmanac.llm.vocabularies import vocabulary_path
from skyalmanac.plans.lineage import stored, new_work_dir
from skyalmanac.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_classifier(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts compare equal."""
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return exact_dedup.drop_exact_duplicates(docs, index, "corpus")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero, one or two times. Null counts as a separate source."""
    return mixing.mix_sources(
        docs, queries.MIX_WEIGHTS, queries.MIX_BUDGET, queries.MIX_MAX_REPEATS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``ids`` and ``n_tokens``; null or empty text has no tokens.

    ``is_lossless`` indicates whether the ids decode back to the original text.
    """
    encoded = pieces.round_trip(
        docs, pieces.PieceModel(vocabulary_path(queries.PIECE_VOCABULARY))
    )
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "is_lossless": F.col("decoded") == text_or_empty(),
    }
    return encoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents and labels into a tokenized training mix."
    )
    parser.add_argument("folder")
    parser.add_argument("target", help="a new path for the Parquet table of the mix")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.target)
