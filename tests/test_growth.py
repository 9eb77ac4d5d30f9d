"""Test that partition sizes stay bounded as the archive of daily observations grows."""

import re

import pytest
from pyspark.sql import functions as F

from skyalmanac.operators import extremes
from skyalmanac.plans import days
from skyalmanac.queries import climate, climate_sql
from skyalmanac.session import unless_set
from skyalmanac.sources.tables import read_table
from tests.helpers import assert_matches_sql, physical_plan, rows

STATIONS, DAYS = 300, 100


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    obs_df = spark.range(STATIONS * DAYS, numPartitions=1).selectExpr(
        f"string(id div {DAYS}) AS station_id",
        f"date_add(DATE '2023-12-01', int(id % {DAYS})) AS obs_date",
        "'TMAX' AS element_code",
        "int(id * 37 % 700) AS obs_value",
    )
    obs_df.write.parquet(f"{root}/daily_obs.parquet")
    obs_df.select("station_id").distinct().write.parquet(
        f"{root}/daily_stations.parquet"
    )
    return root


def test_screening_partition_count_scales_with_row_count(spark, archive, monkeypatch):
    monkeypatch.setattr(days, "SERIES_ROWS_PER_TASK", 1000, raising=False)
    screened_df = extremes.screen_daily_obs(read_table(spark, archive, "daily_obs"))
    assert (
        max(
            count
            for _, count in rows(screened_df.groupBy(F.spark_partition_id()).count())
        )
        < 2500
    )
    assert_matches_sql(screened_df, archive, climate_sql.SCREEN_DAILY_OBS)


def test_extremes_partition_count_scales_with_row_count(spark, archive, monkeypatch):
    monkeypatch.setattr(days, "SERIES_ROWS_PER_TASK", 1000, raising=False)
    report_df = extremes.climate_extremes(read_table(spark, archive, "daily_obs"))
    repartition_match = re.search(
        r"hashpartitioning\(station_id#\d+, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(report_df),
    )
    assert repartition_match and int(repartition_match[1]) >= STATIONS * DAYS / 1000
    assert_matches_sql(report_df, archive, climate_sql.CLIMATE_EXTREMES)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (climate.daily_quality_audit, climate_sql.DAILY_QUALITY_AUDIT),
        (climate.daily_temperatures, climate_sql.DAILY_TEMPERATURES),
    ],
    ids=["audit", "temperatures"],
)
def test_small_file_with_many_rows_is_split_across_tasks(
    spark, archive, monkeypatch, query, sql
):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    min_tasks = 2 * sc.defaultParallelism + 8
    tracker = sc.statusTracker()
    monkeypatch.setattr(
        days, "PACKED_ROWS_PER_TASK", STATIONS * DAYS // min_tasks, raising=False
    )
    previous_job_ids = set(
        tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
    )
    with unless_set(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert_matches_sql(query(spark, archive), archive, sql)
    job_ids = (
        set(tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id")))
        - previous_job_ids
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= min_tasks
    assert spark.conf.getAll == original_conf
