"""Tests for shared query plan helpers, predicate pushdown and column pruning."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyalmanac.plans.columns import small_frame
from skyalmanac.plans.joins import broadcast_if_small, join_salted, join_selection
from skyalmanac.plans.lineage import CHECKPOINT_SETTING, get_checkpoint_dir
from skyalmanac.plans.numbering import number_rows
from skyalmanac.plans.parallel import run_concurrently
from skyalmanac.queries import climate, flights, frost, numbers, texts
from tests.helpers import SimulatedJobFailure, physical_plan, rows


@pytest.fixture
def no_automatic_broadcast(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    rng = random.Random(8)
    records = [
        (rng.choice(["same", "same", "Z", "ä", "", str(i)]), i) for i in range(3000)
    ]
    numbered_df = number_rows(
        small_frame(spark, records, "name string, id int").repartition(5),
        ["name", "id"],
    )
    assert rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted(records), 1)
    ]
    assert (
        max(
            count
            for _, count in rows(numbered_df.groupBy(F.spark_partition_id()).count())
        )
        < 1000
    )


def test_broadcasts_only_within_row_limit(spark, no_automatic_broadcast):
    facts_df = spark.range(100)
    keys_df = spark.range(5)
    for limit, is_broadcast in ((5, True), (4, False)):
        for joined_df in (
            facts_df.join(broadcast_if_small(keys_df, limit), "id"),
            join_selection(facts_df, keys_df, "id", limit),
        ):
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
            assert sorted(rows(joined_df)) == rows(keys_df)


def make_stub_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {})[0])


def test_run_concurrently_propagates_exceptions(spark):
    def fail():
        raise SimulatedJobFailure

    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, [spark.range(3).count, fail])


@pytest.fixture
def full_scan_details(spark):
    config_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(config_key, "2000")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            climate.named_station_temperatures,
            ["(station_id", "In(element_code", "obs_date,2024-01-01"],
            "country_code",
        ),
        (climate.tmax_trend, ["EqualTo(element_code,TMAX)"], "obs_day"),
        (
            frost.frost_histogram,
            ["obs_date,2024-01-01", "obs_date,2024-12-31"],
            "humidity",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_root, full_scan_details, query, pushed, unread
):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*obs_date.*)",
        physical_plan(query(spark, sample_root)),
    ).groups()
    assert all(fragment in pushed_filters for fragment in pushed)
    assert unread not in read_schema


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (numbers.smallest_values, "TakeOrderedAndProject"),
        (numbers.sample_rows, "TakeOrderedAndProject"),
        (texts.top_words, "TakeOrderedAndProject"),
        (texts.top_words_per_file, "20, Partial"),
    ],
)
def test_top_n_queries_limit_rows_per_partition(spark, sample_root, query, step):
    assert step in physical_plan(query(spark, sample_root))


@pytest.mark.parametrize(
    "query",
    [
        frost.frost_moving_averages,
        frost.frost_spells,
        frost.hourly_gaps,
        climate.station_warming_rate,
        flights.aircraft_visits,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample_root, query):
    plan = physical_plan(query(spark, sample_root))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        texts.word_frequency,
        texts.char_frequency,
        texts.language_scores,
        texts.top_words_per_file,
        texts.top_chars_per_file,
    ],
)
def test_texts_are_scanned_once(spark, sample_root, full_scan_details, query):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*full_text", physical_plan(query(spark, sample_root))
            )
        )
        == 1
    )


def test_salted_join_reduces_skew_and_keeps_unmatched_rows(
    spark, many_partitions, no_automatic_broadcast
):
    facts_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3000, 1).when(F.col("id") < 3500, 2)
    )
    lookup_df = small_frame(spark, [(1, "hot"), (9, "unused")], "key int, name string")
    joined_df = join_salted(facts_df, lookup_df, "key", salt="id", how="left")
    assert set(rows(joined_df.groupBy("key", "name").count())) == {
        (1, "hot", 3000),
        (2, None, 500),
        (None, None, 500),
    }
    assert (
        max(
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 2000
    )
