"""Tests comparing source mixing with a reference that sorts each source by random draw."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyalmanac.llm import mixing, queries
from skyalmanac.plans import joins
from skyalmanac.session import unless_set
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts


def test_thresholds_match_sorted_reference_and_are_monotonic_in_budget(spark):
    rng = random.Random(3)
    corpus = [
        (n, "w " * rng.randrange(9), rng.choice(["hot", "hot", "hot", "b", None]))
        for n in range(30_000)
    ]
    measured_df = mixing.measure_documents(documents(spark, corpus))
    budgets = [0.1, 0.45, 1.3]
    plan_df = mixing.plan_mix(
        measured_df, {"hot": 2, "b": 1, None: 1}, budgets, max_repeats=3
    )
    copies = []
    for budget in budgets:
        counts_pdf = (
            mixing.count_copies(measured_df, plan_df, budget)
            .toPandas()
            .sort_values("draw")
        )
        for _, group in counts_pdf[counts_pdf["size"] > 0].groupby(
            "source", dropna=False
        ):
            epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
            assert (
                group.copies
                == epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
            ).all()
        copies.append(counts_pdf.copies.to_numpy())
    assert (copies[0] <= copies[1]).all() and (copies[1] <= copies[2]).all()


def test_small_source_shortfall_is_redistributed(spark):
    sizes = {"B": 10, "a": 1000, "empty": 0, "é": 290, None: 700}
    corpus = [
        (n, "w\t" * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan_df = mixing.plan_mix(
        mixing.measure_documents(documents(spark, corpus)),
        (3, 1, 2),
        [1.5, 9],
        max_repeats=2,
    )
    targets = {
        (source, budget): target
        for source, budget, target in rows(plan_df, "source", "budget", "target")
    }
    assert [targets[source, 1.5] for source in sizes] == [20, 1200, 0, 580, 1200]
    assert [targets[source, 9] for source in sizes] == [
        2 * size for size in sizes.values()
    ]


def test_mix_preserves_columns_and_is_independent_of_partitioning(spark):
    corpus = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "odd")
    ] * 2
    corpus += [(n, "w " * 3000, "plain") for n in range(100, 300)] + [
        (500, "unwanted", "other")
    ]
    input_dfs = [documents(spark, corpus, num_partitions) for num_partitions in (1, 5)]
    mixed_dfs = [
        mixing.mix_sources(df, {"odd": 9, "plain": 1}, 1.1, max_repeats=2)
        for df in input_dfs
    ]
    assert mixed_dfs[0].columns == input_dfs[0].columns
    first, second = (Counter(rows(df, "doc_id", "source")) for df in mixed_dfs)
    assert first == second
    assert Counter(source for _, source in first.elements()) == {
        "odd": 2 * len(EDGE_CASE_TEXTS) + 4,
        "plain": 100,
    }


def test_skewed_source_is_salted_when_plan_is_too_large_to_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs_df = documents(
        spark, [(n, "two words", None if n % 10 else f"host {n}") for n in range(3000)]
    )
    docs_df = docs_df.withColumns({"origin": F.lit("own"), "_salt": F.lit("own")})
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mixing.mix_sources(docs_df, [1], 3.0, max_repeats=2)
        actual = mixed_df.withColumn("task", F.spark_partition_id()).collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:-1] for row in actual) == dict.fromkeys(rows(docs_df), 2)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mixing.plan_mix(documents(spark, []), [-1], [1.0], max_repeats=1)


def test_sample_corpus(spark, sample_root):
    mix_pdf = queries.source_mix(spark, sample_root).toPandas()
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in load_sample_texts(sample_root).items()
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == sizes
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
