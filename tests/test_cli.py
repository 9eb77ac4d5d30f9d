"""End-to-end CLI tests, from raw input files to printed output."""

import pytest

from skyalmanac.cli import main
from tests import odd_tables
from tests.helpers import write_files
from tests.odd_tables import KEMPTEN, month_line, station_line


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def delivery(tmp_path) -> str:
    files = {
        "all-countries.txt": ["GM Germany"],
        "all-stations.txt": [station_line(KEMPTEN)],
        f"{KEMPTEN}.dly": [month_line(KEMPTEN, 2024, 1, "PRCP", [10, 25]), "cut"],
    }
    return write_files(tmp_path / "delivery", files)


def test_daily_import_and_climate_report_end_to_end(run, delivery, tmp_path):
    tables_dir = tmp_path / "tables"
    assert "|observations|2|0|1|2|" in run(
        "import-daily", delivery, tables_dir, "--files", "daily_stations=*-stations.txt"
    )
    report = run(
        "climate-report",
        tables_dir,
        tmp_path / "report",
        "--names",
        "Kempten",
        "--year",
        2024,
        "--country",
        "GM",
    )
    assert "|1|GM|Germany|1|" in report and "|Kempten|2024|3.5|" in report
    assert f"|{KEMPTEN}|2|" in run(
        "import-sorted", delivery, tables_dir, "--table", "sorted_obs"
    )
    assert "|unchanged|" in run(
        "merge",
        delivery,
        tmp_path / "merged",
        "--table",
        "daily_obs",
        "--start-from",
        tables_dir,
    )


def test_hourly_import_and_frost_report_end_to_end(run, tmp_path):
    input_dir = write_files(tmp_path / "delivery", odd_tables.HOURLY_FILES)
    assert "|produkt_b.txt|2|" in run(
        "archive", input_dir, tmp_path / "raw", "--name", "hourly_lines"
    )
    run("import-hourly", tmp_path / "raw", tmp_path / "tables")
    assert "|1|Kempten|2024|1|1.0|1.0|" in run(
        "frost-report",
        tmp_path / "tables",
        tmp_path / "report",
        "--year",
        2024,
        "--fragments",
        "kemp",
    )


def test_exits_with_error_message_on_malformed_lines(run, delivery, tmp_path):
    with pytest.raises(SystemExit, match="lines are malformed"):
        run("import-whole-files", delivery, tmp_path / "tables", "--on-error", "fail")


def test_other_commands(run, odd_root, tmp_path):
    assert f"|{KEMPTEN}|0|" in run("import-listed", odd_root, tmp_path / "listed")
    assert "|2024-03-01|1|" in run("count-aircraft", odd_root, "--per", "day")
    assert "|all|2024-03-0100:00:00|" in run(
        "--show", 50, "estimate-aircraft", odd_root, tmp_path
    )
    assert "|file_count|accuracy|" in run(
        "learn", odd_root, tmp_path, "--model", "language"
    )
    assert "|tracks3.txt|" in run("tracks", odd_root, tmp_path)
    assert "|plain.txt|1|the|3|" in run("text-report", odd_root, tmp_path, "--top", 1)
    assert "|1|english|3|" in run("detect-languages", odd_root, odd_root, tmp_path)
    assert "|51|150|49|50|" in run(
        "integer-sets", tmp_path, "-a", 1, 100, "-b", 50, 150
    )
    assert "|47.72|" in run("query", "max_latitude", odd_root, "--save-to", tmp_path)
    run("stream", odd_root, tmp_path, "--job", "latest-position")
    assert list(tmp_path.glob("latest_positions.parquet/*/part-*"))
