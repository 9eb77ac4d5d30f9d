"""Test that queries that truncate their lineage do not depend on executor-local state."""

import pytest

from skyalmanac.queries import (
    deliveries,
    deliveries_sql,
    stations,
    stations_sql,
    texts,
    texts_sql,
)
from tests.helpers import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            stations.stations_by_name, stations_sql.STATIONS_BY_NAME, id="numbering"
        ),
        pytest.param(
            stations.station_clusters, stations_sql.STATION_CLUSTERS, id="iteration"
        ),
        pytest.param(
            deliveries.import_stations_sorted,
            deliveries_sql.IMPORT_STATIONS_SORTED,
            id="sorted append",
        ),
        pytest.param(
            texts.lexicon_gaps, texts_sql.LEXICON_GAPS, id="counted broadcast"
        ),
    ],
)
def test_tolerates_executor_loss_after_every_checkpoint(
    spark, sample_root, monkeypatch, many_partitions, query, sql
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, sample_root)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sample_root, sql)
