"""Tests for each corpus pipeline stage, and for all corpus queries on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skyalmanac.llm import queries
from skyalmanac.llm.vocabularies import vocabulary_path
from skyalmanac.plans import lineage
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_root) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_root}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.piece_round_trip,
        queries.personal_data,
        queries.toxicity_scores,
        queries.source_mix,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.exact_copies,
        queries.token_file_round_trip,
        queries.license_notices,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_is_applied_despite_executor_loss(spark, sample_root, monkeypatch):
    original_write_and_read = lineage._write_and_read

    def write_with_executor_loss(df, path):
        checkpointed_df = original_write_and_read(df, path)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(lineage, "_write_and_read", write_with_executor_loss)
    # The toxic text is synthetic.
    injected_rows = [(50, prose(1, 60) + " stupid worthless idiot")]
    injected_rows += [(51, prose(2, 90)), (52, prose(2, 90)), (53, prose(2, 88))]
    clean_rows = [(n, prose(n, 50), "small") for n in range(100, 120)]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *injected_rows, *clean_rows])
    columns = docs_df.columns
    id_counts = [Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = lineage.stored(stage(spark, docs_df, sample_root))
        id_counts.append(Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id")))

    assert [before - after for before, after in zip(id_counts, id_counts[1:4])] == [
        {50: 1},
        {0: 1, 3: 1, 51: 1},
        {53: 1},
    ]
    assert (
        all(id_counts[4][doc_id] == 2 for doc_id, _, _ in clean_rows)
        and id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[5] == id_counts[4]
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.PIECE_VOCABULARY))
    )
    assert (
        rows(docs_df.filter("doc_id = 100"), "ids")
        == [(tokenizer.encode(clean_rows[0][1]),)] * 2
    )
