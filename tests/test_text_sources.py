"""Tests for reading text files from disk."""

import gzip

import pytest
from pyspark.sql import functions as F

from skyalmanac.sources import text
from skyalmanac.sources.hourly import HourlyStations
from tests import odd_tables
from tests.helpers import make_line_rows, physical_plan, rows, write_files


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_splits(
    spark, tmp_path, tiny_splits, line_end
):
    files = {
        "a b+c%20.txt": [
            f"line {n} {'é' * (n % 17)}" if n % 11 else "" for n in range(700)
        ],
        "long.txt": ["first", "x" * 5000, "last"],
    }
    lines_df = text.scan_lines(spark, write_files(tmp_path, files, line_end))
    assert sorted(rows(lines_df)) == make_line_rows(files)
    assert sorted(rows(text.skip_header(lines_df, 2))) == [
        line for line in make_line_rows(files) if line[1] > 2
    ]
    assert rows(lines_df.filter(F.col("line_text") == "last")) == [
        ("long.txt", 3, "last")
    ]


def test_files_are_scanned_once_unless_line_numbers_are_used(spark, tmp_path):
    lines_df = text.scan_lines(spark, write_files(tmp_path, {"a.txt": ["one"]}))
    assert physical_plan(lines_df).count("FileScan") == 2
    assert (
        physical_plan(lines_df.select("file_name", "line_text")).count("FileScan") == 1
    )


def test_read_lines_accepts_directory_glob_or_file(spark, tmp_path):
    write_files(tmp_path, {"a.dly": ["a"], "a.dly.bak": ["old"]})
    write_files(tmp_path / "more", {"b.dly": ["b"]})

    def read_sorted_lines(source):
        return sorted(
            line
            for (line,) in rows(
                text.read_lines(spark, str(source), "daily_lines", "*.dly"), "line_text"
            )
        )

    assert read_sorted_lines(tmp_path) == ["a", "b"]
    assert read_sorted_lines(tmp_path / "a.*") == ["a"]
    assert read_sorted_lines(tmp_path / "a.dly.bak") == ["old"]


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "log.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert rows(text.scan_lines(spark, str(tmp_path))) == [
        ("log.txt.gz", 1, "one"),
        ("log.txt.gz", 2, "two"),
    ]


def test_latin_1_umlauts_do_not_shift_field_offsets(spark, tmp_path):
    line = odd_tables.hourly_station_line(44, name="Großenkneten", state="Württemberg")
    source = write_files(
        tmp_path, {"stations_1.txt": ["head", "----", line]}, "\r\n", "latin-1"
    )
    stations_df = HourlyStations(encoding="ISO-8859-1").ingest(spark, source)
    assert rows(stations_df, "station_id", "station_name", "state_name") == [
        (44, "Großenkneten", "Württemberg")
    ]


def test_documents_are_read_whole_and_empty_files_are_kept(spark, tmp_path):
    source = write_files(tmp_path, {"ä +.txt": ["one", "two"], "empty.txt": []}, "\r\n")
    assert sorted(rows(text.read_documents(spark, source))) == [
        ("empty.txt", ""),
        ("ä +.txt", "one\r\ntwo\r\n"),
    ]
    assert sorted(rows(text.read_file_names(spark, source, "text_files"))) == [
        ("empty.txt",),
        ("ä +.txt",),
    ]


def test_invalid_utf_8_bytes_become_replacement_characters(spark, tmp_path):
    # The invalid byte is synthetic test data.
    (tmp_path / "broken.txt").write_bytes(b"a\xffb")
    assert rows(text.read_documents(spark, str(tmp_path)), "full_text") == [("a�b",)]


def test_parquet_archive_is_resolved_by_path_or_parent_directory(spark, odd_root):
    expected = [
        line
        for line in odd_tables.TABLES["hourly_lines"]
        if line[0].startswith("stations_")
    ]
    for source in (odd_root, f"{odd_root}/hourly_lines.parquet"):
        assert (
            sorted(rows(text.read_lines(spark, source, "hourly_lines", "stations_*")))
            == expected
        )


def test_large_file_preserves_file_name_and_line_numbers(spark, tmp_path):
    lines_df = text.scan_lines(
        spark,
        write_files(tmp_path, {"long.txt": [f"{n:030d}" for n in range(1, 450_001)]}),
    )
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1
    for df, expected_count in (
        (lines_df, 450_000),
        (text.skip_header(lines_df, 2), 449_998),
    ):
        counts_df = df.groupBy(
            "file_name", F.expr("line_no = bigint(line_text)")
        ).count()
        assert rows(counts_df) == [("long.txt", True, expected_count)]


@pytest.mark.parametrize("scan", [text.scan_lines, text.scan_documents])
def test_duplicate_file_names_are_rejected(spark, tmp_path, scan):
    for day in ("day1", "day2"):
        write_files(tmp_path / day, {"t.txt": [day]})
    with pytest.raises(ValueError, match="several files are named t.txt"):
        scan(spark, str(tmp_path))


def test_scan_pins_splits_without_changing_session_config(spark, tmp_path):
    config_key = "spark.sql.files.minPartitionNum"
    lines_df = text.scan_lines(
        spark, write_files(tmp_path, {"a.txt": ["x" * 99] * 120_000}), numbered=False
    )
    assert spark.conf.get(config_key, None) is None
    spark.conf.set(config_key, "1")
    try:
        assert lines_df.select("split_start").distinct().count() > 1
    finally:
        spark.conf.unset(config_key)
