"""Tests for text file streams: multiple micro-batches, late data, restarts and batch replay."""

from pathlib import Path

import pytest

from skyalmanac.jobs.imports import import_lines
from skyalmanac.jobs.quarantine import quarantine_path
from skyalmanac.queries import deliveries_sql, flights_sql, texts_sql
from skyalmanac.sources.daily import DailyObservations
from skyalmanac.sources.lexicon import ingest_lexicon
from skyalmanac.sources.tables import read_table
from skyalmanac.streaming import flights, texts, weather
from skyalmanac.streaming.feeds import Feed, await_termination
from tests import odd_tables
from tests.helpers import assert_matches_sql, make_lines_df, rows, write_files
from tests.odd_tables import KEMPTEN, message_line, month_line, reading_line


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def delete_last_commits(target: str) -> None:
    """Simulate each query crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(target).glob("_progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed_in_two_runs(tmp_path, target):
    """Return a helper that streams the last file, deletes the last commit, then restarts with the remaining files."""

    def run_with_restart(files: dict[str, list[str]], start_queries) -> None:
        source, (*remaining_files, initial_file) = (
            Feed(str(tmp_path / "arrivals"), files_per_batch=3),
            files,
        )
        write_files(tmp_path / "arrivals", {initial_file: files[initial_file]})
        await_termination(*start_queries(source))
        delete_last_commits(target)
        write_files(
            tmp_path / "arrivals", {name: files[name] for name in remaining_files}
        )
        await_termination(*start_queries(source))

    return run_with_restart


def test_aircraft_per_hour(spark, target, odd_root, feed_in_two_runs):
    feed_in_two_runs(
        odd_tables.MESSAGE_FILES,
        lambda source: [flights.stream_aircraft_per_hour(spark, source, target)],
    )
    counts_df = (
        flights.hourly_counts_table(spark, target)
        .read()
        .select("hour_start", "aircraft_count")
    )
    assert_matches_sql(counts_df, odd_root, flights_sql.STREAM_AIRCRAFT_PER_HOUR)


def test_latest_position(spark, target, odd_root, feed_in_two_runs):
    feed_in_two_runs(
        odd_tables.MESSAGE_FILES,
        lambda source: [flights.stream_latest_position(spark, source, target)],
    )
    positions_df = (
        flights.latest_positions_table(spark, target)
        .read()
        .drop("logged", "batch_id", "shard")
    )
    assert_matches_sql(positions_df, odd_root, flights_sql.STREAM_LATEST_POSITION)


def test_daily_import(spark, target, odd_root, feed_in_two_runs):
    feed_in_two_runs(
        odd_tables.DAILY_FILES,
        lambda source: [weather.stream_daily_import(spark, source, target)],
    )
    assert_matches_sql(
        read_table(spark, target, "daily_obs"),
        odd_root,
        deliveries_sql.IMPORT_DAILY_OBS,
    )
    assert spark.read.parquet(quarantine_path(target, "daily_obs")).count() == 9


def test_docs_per_language(spark, target, odd_root, feed_in_two_runs):
    files = {name: [text] for name, text, _ in reversed(odd_tables.TEXTS)}
    lexicon_df = ingest_lexicon(spark, odd_root)
    feed_in_two_runs(
        files,
        lambda source: [
            texts.stream_docs_per_language(spark, source, lexicon_df, target)
        ],
    )
    counts_df = (
        texts.language_counts_table(spark, target).read().select("lang", "file_count")
    )
    assert_matches_sql(counts_df, odd_root, texts_sql.STREAM_DOCS_PER_LANGUAGE)
    detected_df = texts.detected_languages_table(spark, target).read().drop("batch_id")
    assert_matches_sql(detected_df, odd_root, texts_sql.DETECT_LANGUAGE)


def test_late_non_freezing_reading_retracts_frost_day(spark, tmp_path, target):
    def ingest_file(name, *lines):
        source_dir = write_files(tmp_path / "arrivals", {name: list(lines)})
        await_termination(weather.stream_frost_days(spark, Feed(source_dir), target))
        return sorted(rows(weather.frost_days_table(spark, target).read()))

    initial_readings = [
        reading_line(1, 1996123103, "-4"),
        reading_line(1, 1996010103, "-4"),
        reading_line(2, 1996010103, "-999"),
    ]
    assert ingest_file("produkt_1.txt", *initial_readings) == [
        (1, 1996, 2, 2),
        (2, 1996, 1, 0),
    ]
    delete_last_commits(target)
    assert ingest_file("produkt_2.txt", reading_line(1, 1996123114, "0.0")) == [
        (1, 1996, 2, 1),
        (2, 1996, 1, 0),
    ]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, target):
    source_dir = write_files(tmp_path / "arrivals", {})
    query = flights.stream_aircraft_per_hour(
        spark, Feed(source_dir, every="100 milliseconds"), target
    )
    try:
        for count, aircraft in enumerate(["A1", "B2"], 1):
            write_files(
                tmp_path / "outside",
                {aircraft: [message_line("A1"), message_line(aircraft)]},
            )
            (tmp_path / "outside" / aircraft).rename(Path(source_dir, aircraft))
            query.processAllAvailable()
            assert rows(
                flights.hourly_counts_table(spark, target).read(), "aircraft_count"
            ) == [(count,)]
    finally:
        query.stop()


def test_large_file_is_read_in_multiple_splits(spark, tmp_path, target, tiny_splits):
    source = Feed(write_files(tmp_path / "arrivals", {"log.txt": ["x" * 99] * 50}))
    splits = set()

    def collect_splits(batch_df, _):
        splits.update(rows(batch_df, "split_start"))

    await_termination(
        source.for_each_batch(
            source.lines(spark, "message_lines"), collect_splits, target, "splits"
        )
    )
    assert len(splits) == 5


def test_latest_position_breaks_ties_by_last_line_across_splits_and_replay(
    spark, tmp_path, target, tiny_splits
):
    lines = [message_line("A1", lat=str(n * 37 % 80)) for n in range(80)]
    source_dir = write_files(tmp_path / "arrivals", {"log.txt": lines})
    for _ in range(2):
        await_termination(
            flights.stream_latest_position(spark, Feed(source_dir), target)
        )
        assert rows(
            flights.latest_positions_table(spark, target).read(), "lat", "message_count"
        ) == [(43.0, 80)]
        delete_last_commits(target)


def test_stream_adds_split_file_to_imported_table_idempotently(
    spark, tmp_path, target, tiny_splits
):
    import_lines(
        {
            DailyObservations(): make_lines_df(
                spark, [month_line(KEMPTEN, 1900, 1, "TMAX", range(5))]
            )
        },
        target,
    )
    lines = [
        month_line(KEMPTEN, year, 1, "TMAX", [7]) if year != 2017 else "cut"
        for year in range(2001, 2021)
    ]
    source_dir = write_files(tmp_path / "arrivals", {f"{KEMPTEN}.dly": lines})
    for _ in range(2):
        await_termination(weather.stream_daily_import(spark, Feed(source_dir), target))
        assert read_table(spark, target, "daily_obs").count() == 5 + 19
        assert rows(
            spark.read.parquet(quarantine_path(target, "daily_obs")),
            "line_no",
            "line_text",
        ) == [(17, "cut")]
        delete_last_commits(target)
