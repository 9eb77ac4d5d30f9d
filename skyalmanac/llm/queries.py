"""Queries that run the corpus operators with production settings on a directory's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    pieces,
    pii,
    substring_dedup,
    token_files,
    toxicity,
)
from skyalmanac.llm.corpus import read_corpus, text_or_empty
from skyalmanac.llm.toxicity_model import ToxicityModel
from skyalmanac.llm.vocabularies import vocabulary_path
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.tables import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    model = pieces.PieceModel(vocabulary_path(PIECE_VOCABULARY))
    return pieces.round_trip(read_corpus(spark, sf_dir), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document strict match counts by kind, a strict span digest and all PII spans as ``kind:start:end``."""

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("strict_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *map(count_matches, pii.STRICT_KINDS),
        F.sha2(_format_spans("strict_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def train_toxicity_classifier(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.train(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score(
        read_corpus(spark, sf_dir), train_toxicity_classifier(spark, sf_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 1.5x the corpus size, with at most two copies of each."""
    document_sizes = mixing.measure_documents(read_corpus(spark, sf_dir))
    plan = mixing.plan_mix(document_sizes, MIX_WEIGHTS, [MIX_BUDGET], MIX_MAX_REPEATS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = mixing.count_copies(document_sizes, plan, MIX_BUDGET)
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.75 on five-word shingles)."""
    return near_dedup.groups_with_link_counts(read_corpus(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and the remaining text's digest."""
    return substring_dedup.remove_duplicate_substrings(
        read_corpus(spark, sf_dir)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the document with the same text and the largest id.

    The index keeps the first occurrence it sees, so the corpus is ingested in two batches, newer half first.
    """
    documents = read_table(spark, sf_dir, "documents")
    median_id = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    batches = {
        "newer": documents.filter(F.col("doc_id") > median_id),
        "older": documents.filter(
            (F.col("doc_id") <= median_id) | F.col("doc_id").isNull()
        ),
    }
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(batches, index).drop("text_hash")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_work_dir(spark, "token-files")
    encoder = token_files.TextEncoder(vocabulary_path(WORD_VOCABULARY), by_word=True)
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), output_dir, encoder, EOS_TOKEN_ID
    )
    tokenized = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's highest-coverage license notice and its offsets, if any, plus all detected licenses."""
    best = F.get(
        "notices",
        (
            F.array_position("notices.coverage", F.array_max("notices.coverage")) - 1
        ).cast("int"),
    )
    return licenses.scan_licenses(read_corpus(spark, sf_dir)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        *[
            best[field].alias(field)
            for field in ("license", "coverage", "start", "end")
        ],
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
    )
