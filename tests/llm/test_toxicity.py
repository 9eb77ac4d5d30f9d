"""Tests for RNN gradients and toxicity classification on held-out labels. The toxic words are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyalmanac.llm import queries, recurrent, toxicity
from skyalmanac.plans.columns import small_frame
from skyalmanac.sources.tables import read_table
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, w.shape)
        for name, w in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = recurrent.forward(weights, inputs, learn=True)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = recurrent.forward(weights, inputs)[0] @ d_outputs
            values[index] += 1e-7
            numerical_gradient = (
                recurrent.forward(weights, inputs)[0] @ d_outputs - baseline
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def make_toxic_text(seed: int, suffix: str) -> str:
    return f"{prose(seed, 20)} grobnak{suffix} {prose(-seed, 10)} Wuzzpux{suffix}!"


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (n, make_toxic_text(n, "aeiou"[n % 5]) if n % 4 == 0 else prose(n, 5 + n % 150))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in corpus] + [
        (100, 0),
        (101, None),
        (None, 1),
        (0, 0),
    ]
    return toxicity.train(
        documents(spark, corpus + corpus[:50] + EDGE_CASE_ROWS),
        small_frame(spark, labels, LABELS_SCHEMA),
    )


def test_detects_unseen_word_forms_anywhere_in_long_text(model):
    clean = prose(1, 30_000)
    passage = make_toxic_text(2, "ish")
    toxic_texts = [
        f"{passage} {clean}",
        f"{clean} {passage} {clean}",
        f"{clean} {passage}",
    ]
    scores = model.score(pa.array([clean, "", *toxic_texts]))
    assert (scores >= toxicity.THRESHOLD).tolist() == [False, False, True, True, True]


def test_partial_overlap_with_toxic_word_is_not_flagged(model):
    assert (
        model.score(
            pa.array([f"{prose(5, 20)} ground abnak wuzl apux {prose(6, 20)}"])
        )[0]
        < toxicity.THRESHOLD
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    corpus_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (50, make_toxic_text(3, "")),
            (None, make_toxic_text(4, "s")),
        ],
    )
    filtered_df = toxicity.drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert_same_rows(
        rows(filtered_df, "doc_id", "text", "score"),
        [(*row, "score") for row in EDGE_CASE_ROWS],
    )


def test_model_without_toxic_labels_scores_below_threshold(spark):
    untrained_model = toxicity.train(
        documents(spark, [(1, "text")]), small_frame(spark, [], LABELS_SCHEMA)
    )
    assert 0 < untrained_model.score(pa.array(["text"]))[0] < toxicity.THRESHOLD


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    root = data_dir / "sf0.001"
    labels = pq.read_table(root / "labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id], "toxic"
    ] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(root / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    original, relabeled = (
        sorted(rows(queries.toxicity_scores(spark, str(path))))
        for path in (root, tmp_path)
    )
    assert original == relabeled


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_dir):
    root = str(data_dir / "sf0.1")
    eval_df = (
        queries.toxicity_scores(spark, root)
        .where("held_out")
        .join(read_table(spark, root, "labels"), "doc_id")
    )
    true_pos, predicted_pos, actual_pos = eval_df.agg(
        F.sum(F.expr("predicted * toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_pos / predicted_pos >= 0.9 and true_pos / actual_pos >= 0.88
