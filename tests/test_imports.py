"""Tests for importing deliveries from text files on disk."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyalmanac.jobs import appends, imports, inspection
from skyalmanac.jobs.quarantine import (
    MalformedLinesError,
    MissingInputError,
    judged,
    quarantine_path,
)
from skyalmanac.plans.columns import small_frame
from skyalmanac.queries import deliveries_sql as sql
from skyalmanac.sources import storage
from skyalmanac.sources.daily import Countries, DailyObservations
from skyalmanac.sources.hourly import READING_HEADER, HourlyReadings, HourlyStations
from skyalmanac.sources.tables import read_table
from tests import odd_tables
from tests.helpers import (
    SimulatedJobFailure,
    assert_matches_sql,
    make_lines_df,
    rows,
    run_sql,
    write_files,
)
from tests.odd_tables import KEMPTEN, month_line, reading_line


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def daily_source(tmp_path) -> str:
    write_files(tmp_path / "source" / "all", odd_tables.DAILY_FILES)
    return write_files(
        tmp_path / "source",
        {"countries.txt": odd_tables.COUNTRIES, **odd_tables.CATALOG_FILES},
    )


def test_month_line_yields_one_row_per_non_missing_day(spark):
    lines = make_lines_df(
        spark, [month_line(KEMPTEN, 2024, 1, "TMAX", [-12, *[-9999] * 29, 31])]
    )
    first = (KEMPTEN, "GM", "0", 2024, 1, 1, date(2024, 1, 1), "TMAX", -12)
    last = (KEMPTEN, "GM", "0", 2024, 1, 31, date(2024, 1, 31), "TMAX", 31)
    assert rows(DailyObservations().records(lines)) == [first, last]
    assert rows(DailyObservations(days=30).records(lines)) == [first]


def test_missing_value_sentinel_can_be_preserved(spark):
    lines = make_lines_df(spark, [reading_line(7, 2024022923, "-999")])
    assert rows(HourlyReadings().records(lines)) == [
        (7, date(2024, 2, 29), 23, 3, None, 80.0, 2024)
    ]
    assert rows(HourlyReadings(missing=None).records(lines), "temp_c") == [(-999.0,)]


def test_fixed_width_layout_can_be_overridden(spark):
    class ShortNameStations(HourlyStations):
        layout = HourlyStations.layout | {
            "station_name": (62, 65),
            "state_name": (66, None),
        }

    lines = make_lines_df(
        spark, ["", "", odd_tables.hourly_station_line(1, name="AachBaden", state="")]
    )
    assert rows(ShortNameStations().records(lines), "station_name", "state_name") == [
        ("Aach", "Baden")
    ]


def test_daily_archive_import_from_files_is_idempotent(
    spark, daily_source, target, odd_root
):
    for _ in range(2):
        assert_matches_sql(
            imports.import_daily_archive(spark, daily_source, target),
            odd_root,
            sql.IMPORT_DAILY_ARCHIVE,
        )
    assert_matches_sql(spark.table("countries"), odd_root, sql.IMPORT_COUNTRIES)
    assert_matches_sql(
        spark.table("daily_stations"), odd_root, sql.IMPORT_DAILY_STATIONS
    )
    assert_matches_sql(spark.table("inventory"), odd_root, sql.IMPORT_INVENTORY)
    assert_matches_sql(spark.table("daily_obs"), odd_root, sql.IMPORT_DAILY_OBS)
    rejected = rows(
        spark.read.parquet(quarantine_path(target, "daily_obs")), "file_name", "line_no"
    )
    assert sorted(rejected) == [
        *[(f"{KEMPTEN}.dly", line_no) for line_no in range(5, 13)],
        ("GM000000007.dly", 2),
    ]


def test_whole_file_import_produces_same_table(spark, daily_source, target, odd_root):
    assert_matches_sql(
        imports.import_daily_whole_files(spark, daily_source, target),
        odd_root,
        sql.IMPORT_DAILY_WHOLE_FILES,
    )
    assert_matches_sql(
        read_table(spark, target, "daily_obs"), odd_root, sql.IMPORT_DAILY_OBS
    )


def test_imports_hourly_archive_from_files(spark, tmp_path, target, odd_root):
    report = imports.import_hourly_archive(
        spark, write_files(tmp_path / "source", odd_tables.HOURLY_FILES, "\r\n"), target
    )
    assert_matches_sql(report["hourly_checks"], odd_root, sql.IMPORT_HOURLY_ARCHIVE)
    assert_matches_sql(
        spark.table("hourly_stations"), odd_root, sql.IMPORT_HOURLY_STATIONS
    )
    assert_matches_sql(spark.table("hourly_obs"), odd_root, sql.IMPORT_HOURLY_OBS)
    assert [
        report[name].count()
        for name in (
            "hourly_stations_preview",
            "hourly_obs_preview",
            "station_coordinates",
        )
    ] == [5] * 3


def test_failure_on_malformed_line_leaves_existing_tables_unchanged(spark, target):
    def run_import(countries, readings, on_error="fail"):
        lines = {
            Countries(): make_lines_df(spark, countries),
            HourlyReadings(): make_lines_df(spark, readings),
        }
        return imports.import_lines(lines, target, on_error)

    valid_line = reading_line(1, 2024010100, "1.5")
    assert [
        (result.counts, result.rows_written)
        for result in run_import(["GM"], [valid_line, ""])
    ] == [((1, 0, 0), 1), ((2, 1, 0), 1)]
    with pytest.raises(MalformedLinesError, match="1 of 3 lines"):
        run_import(["GM", "AU"], [valid_line, valid_line, "cut;"])
    assert [
        read_table(spark, target, name).count() for name in ("countries", "hourly_obs")
    ] == [1, 1]
    with pytest.raises(ValueError, match="on_error"):
        run_import(["GM"], [valid_line], on_error="ignore")


def test_rerun_completes_interrupted_import(spark, odd_root, target, monkeypatch):
    original_write_table = imports.write_table

    def fail_during_daily_obs_write(df, path):
        if path.endswith("daily_obs.parquet"):
            df.limit(3).write.parquet(f"{path}/_temporary/0/task_0")
            raise SimulatedJobFailure
        return original_write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(imports, "write_table", fail_during_daily_obs_write)
        imports.import_daily_archive(spark, odd_root, target)
    assert_matches_sql(
        imports.import_daily_archive(spark, odd_root, target),
        odd_root,
        sql.IMPORT_DAILY_ARCHIVE,
    )


def _make_station_ids_df(spark, ids):
    return small_frame(spark, zip(ids), "station_id string")


def test_batched_import_resumes_without_duplicating_batches(
    spark, tmp_path, target, monkeypatch
):
    ids = [f"GM{i:09d}" for i in range(9)]
    files = {
        f"{station}.dly": [month_line(station, 2024, 1, "TMAX", range(days))]
        for days, station in enumerate(ids[:8])
    }
    source = write_files(tmp_path / "source", files)
    stations_df = _make_station_ids_df(spark, [*ids[:7], ids[0], ids[8]])
    original_move, completed_moves = storage.move, []

    def fail_during_second_commit(*args):
        if len(completed_moves) == 3:
            raise SimulatedJobFailure
        completed_moves.append(original_move(*args))

    def run_import(stations=stations_df):
        return appends.import_listed_stations(
            spark, source, target, stations, batch_size=2, batches_per_commit=2
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(storage, "move", fail_during_second_commit)
        run_import()
    files_before_resume = sorted(Path(target).glob("daily_obs.parquet/part-*"))
    assert len(files_before_resume) == 3

    for _ in range(2):
        assert sorted(rows(run_import())) == [
            *[(ids[i], i // 2, i) for i in range(7)],
            (ids[8], None, None),
        ]
    part_files = sorted(Path(target).glob("daily_obs.parquet/part-*"))
    assert [pq.read_metadata(file).num_rows for file in part_files] == [
        0 + 1,
        2 + 3,
        4 + 5,
        6,
    ]
    assert part_files[:3] == files_before_resume
    assert read_table(spark, target, "daily_obs").count() == sum(range(7))
    with pytest.raises(ValueError, match="other stations"):
        run_import(_make_station_ids_df(spark, ids[1:]))


def test_sorted_import_orders_files_and_splits_skewed_station(
    spark, tmp_path, target, many_partitions
):
    small_id = "AU000000001"
    missing_id = "ZZ000000001"
    files = {
        f"{KEMPTEN}.dly": [month_line(KEMPTEN, 2024, 1, "TMIN", [7])] * 200
        + [month_line(KEMPTEN, 2024, 3, "PRCP", [2, 1])],
        f"{small_id}.dly": [
            month_line(small_id, year, 1, "TMAX", [3]) for year in (2024, 2023)
        ],
    }
    source = write_files(tmp_path / "source", files)
    stations_df = _make_station_ids_df(spark, [KEMPTEN, small_id, missing_id])
    report = appends.import_stations_sorted(
        spark, source, target, stations_df, "by_station"
    )

    parts = [
        pq.read_table(file, columns=appends.STATION_ORDER)
        for file in sorted(Path(target).glob("by_station.parquet/part-*"))
    ]
    stored = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert (
        stored
        == sorted(stored)
        == rows(
            report["appended"].orderBy("station_id", "seq_no"), *appends.STATION_ORDER
        )
    )
    assert max(map(len, parts)) < 100
    assert sorted(rows(report["appended"], "station_id", "seq_no")) == [
        (small_id, 1),
        (small_id, 2),
        *[(KEMPTEN, n) for n in range(1, 203)],
    ]
    assert sorted(rows(report["records_per_station"])) == [
        (small_id, 2),
        (KEMPTEN, 202),
    ]
    assert rows(report["stations_without_files"]) == [(missing_id, f"{missing_id}.dly")]

    appends.import_stations_sorted(spark, source, target, stations_df, "by_station")
    assert read_table(spark, target, "by_station").count() == 2 * len(stored)


def test_new_delivery_for_same_stations_is_appended_exactly_once(
    spark, tmp_path, target
):
    def import_delivery(name, value):
        lines = [
            month_line(KEMPTEN, 2024, month, "TMAX", [value]) for month in range(1, 13)
        ]
        source = write_files(tmp_path / name, {f"{KEMPTEN}.dly": lines})
        return rows(
            appends.import_listed_stations(
                spark, source, target, stations_df, files_per_batch=2
            )
        )

    stations_df = _make_station_ids_df(spark, [KEMPTEN])
    imports.import_lines(
        {
            DailyObservations(): make_lines_df(
                spark, [month_line(KEMPTEN, 2000, 1, "TMAX", [9])]
            )
        },
        target,
    )
    initial_file_count = len(list(Path(target).glob("daily_obs.parquet/part-*")))
    for name, value in (("first", 1), ("same sizes", 2), ("copy of first", 1)):
        assert import_delivery(name, value) == [(KEMPTEN, 0, 12)]
    assert dict(
        rows(read_table(spark, target, "daily_obs").groupBy("obs_value").count())
    ) == {9: 1, 1: 12, 2: 12}
    assert (
        len(list(Path(target).glob("daily_obs.parquet/part-*")))
        == initial_file_count + 4
    )


def test_glob_source_routes_files_to_matching_tables(
    spark, daily_source, target, odd_root
):
    summary = imports.import_daily_archive(spark, f"{daily_source}/*", target)
    assert_matches_sql(summary, odd_root, sql.IMPORT_DAILY_ARCHIVE)
    with pytest.raises(ValueError, match="several kinds"):
        imports.import_daily_archive(spark, f"{daily_source}/countries.txt", target)


def test_missing_files_log_warning_or_fail_strict_import(
    spark, tmp_path, target, caplog
):
    imports.import_lines({Countries(): make_lines_df(spark, ["GM Germany"])}, target)
    source = write_files(tmp_path / "source", {"nations.txt": ["GM Germany"]})
    with pytest.raises(MissingInputError, match="countries"):
        imports.import_tables(spark, source, target, [Countries()], on_error="fail")
    assert read_table(spark, target, "countries").count() == 1
    caplog.clear()
    assert imports.import_tables(spark, source, target, [Countries()])[0].counts == (
        0,
        0,
        0,
    )
    assert [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ] == ["no lines for countries in files named *countries*"]


def test_import_reads_each_line_once_and_preserves_scan_parallelism(spark, target):
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    line_col = (
        F.when(F.col("id") % 10 == 0, "?").otherwise("GM Germany").alias("line_text")
    )
    range_df = spark.range(1, 401, numPartitions=num_tasks)
    lines = range_df.select(
        F.lit("a").alias("file_name"), F.col("id").alias("line_no"), line_col
    )
    (result,) = imports.import_lines(
        {Countries(): lines.mapInArrow(count_lines, lines.schema)}, target
    )
    assert (lines_read.value, result.counts, result.rows_written) == (
        400,
        (400, 0, 40),
        360,
    )
    assert len(list(Path(quarantine_path(target, "countries")).glob("part-*"))) == 1
    with judged(lines, Countries()) as validation:
        assert (
            validation.accepted.select(F.input_file_name()).distinct().count()
            == num_tasks
        )


def test_check_delivery_reports_status_per_file(spark, tmp_path, caplog):
    valid_line = month_line(KEMPTEN, 2024, 1, "TMAX", [1])
    files = {
        "stations-a.txt": [
            f"{station}  47.7200   10.3300  705.0"
            for station in (KEMPTEN, "ZZ000000001")
        ],
        f"{KEMPTEN}.dly": [valid_line, "", "cut", valid_line],
        "empty.dly": [],
        "notes.txt": ["hello"],
        "produkt_a.txt": [READING_HEADER, reading_line(1, 2024010100, "1.5")],
    }
    source = write_files(tmp_path, files)
    assert set(rows(inspection.check_delivery(spark, source))) == {
        ("catalog_lines", "stations-a.txt", 2, 0, "ok"),
        ("daily_lines", f"{KEMPTEN}.dly", 2, 1, "damaged"),
        ("daily_lines", "empty.dly", 0, 0, "unusable"),
        ("hourly_lines", "produkt_a.txt", 1, 0, "ok"),
        (None, "notes.txt", None, None, "unrecognised"),
        ("country_lines", "countries", None, None, "absent"),
        ("catalog_lines", "inventory-*", None, None, "absent"),
        ("hourly_lines", "stations_*", None, None, "absent"),
        ("daily_lines", "ZZ000000001.dly", None, None, "absent"),
    }
    assert (
        "4 expected inputs are absent" in caplog.text
        and "ZZ000000001.dly" in caplog.text
    )
    with pytest.raises(MissingInputError, match="inventory"):
        inspection.check_delivery(spark, source, require_all=True)


def test_check_delivery_line_counts_match_import(spark, odd_root):
    report = inspection.check_delivery(spark, odd_root)
    _, import_stats = run_sql(odd_root, sql.IMPORT_DAILY_ARCHIVE)
    expected = sum(read - blank - bad for _, read, blank, bad, _ in import_stats), sum(
        row[3] for row in import_stats
    )
    assert rows(
        report.filter("source_table <> 'hourly_lines'")
        .groupBy()
        .sum("good_lines", "bad_lines")
    ) == [expected]
    unrecognised_files = rows(
        report.filter("verdict = 'unrecognised' AND source_table = 'daily_lines'"),
        "file_name",
    )
    assert sorted(unrecognised_files) == sorted(
        (name,) for name in odd_tables.DAILY_FILES if not name.endswith(".dly")
    )


def test_check_delivery_treats_archive_without_file_names_as_one_file(
    spark, sample_root
):
    assert rows(
        inspection.check_delivery(spark, sample_root, [Countries()]), "file_name"
    ) == [("countries",)]
