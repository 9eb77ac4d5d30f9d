"""The command line: ``python -m skyalmanac <command> …``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.jobs import (
    appends,
    flights,
    imports,
    inspection,
    integers,
    merges,
    texts,
    weather,
)
from skyalmanac.jobs.quarantine import DeliveryError
from skyalmanac.queries.catalog import all_queries
from skyalmanac.session import build_session
from skyalmanac.sources.daily import DailyObservations, DailyStations
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.hourly import HourlyReadings, HourlyStations
from skyalmanac.sources.lexicon import ingest_lexicon
from skyalmanac.sources.schemas import ARCHIVE_SCHEMAS, SCHEMAS
from skyalmanac.sources.tables import read_table, write_tables
from skyalmanac.sources.text import UTF8
from skyalmanac.streaming import flights as live_flights
from skyalmanac.streaming import texts as live_texts
from skyalmanac.streaming import weather as live_weather
from skyalmanac.streaming.feeds import Feed, await_termination

Arguments = argparse.Namespace
Output = DataFrame | dict[str, DataFrame] | None

# Per table that can be merged into: the job that first stores it, the job that merges, and the delivery's format.
MERGES = {
    "daily_obs": (
        merges.store_daily_obs,
        merges.merge_daily_delivery,
        DailyObservations(),
    ),
    "daily_stations": (
        merges.store_daily_stations,
        merges.merge_station_list,
        DailyStations(),
    ),
    "hourly_obs": (
        merges.store_hourly_obs,
        merges.merge_hourly_delivery,
        HourlyReadings(),
    ),
    "frost_days": (
        merges.store_frost_days,
        merges.refresh_frost_days,
        HourlyReadings(),
    ),
}
MODELS = {
    "climate-zones": weather.learn_climate_zones,
    "frost-risk": weather.learn_frost_risk,
    "missing-tmin": weather.learn_missing_tmin,
    "language": texts.learn_language,
}


def _apply_format_overrides(line_format: LineFormat, args: Arguments) -> LineFormat:
    """The format with the encoding and file names given on the command line."""
    files = dict(args.files).get(line_format.table, line_format.files)
    return replace(line_format, files=files, encoding=args.encoding)


def archive(spark: SparkSession, args: Arguments) -> Output:
    """Keep raw text files as one Parquet table, from which every job can read them."""
    return (
        imports.archive_files(spark, args.source, args.target, args.name, args.encoding)
        .groupBy("file_name")
        .count()
    )


def check_delivery(spark: SparkSession, args: Arguments) -> Output:
    """List the absent, unrecognised and faulty files of a delivery; with --on-error fail, stop on absent ones."""
    formats = [
        _apply_format_overrides(each, args) for each in inspection.WEATHER_FORMATS
    ]
    return inspection.check_delivery(
        spark, args.source, formats, args.on_error == "fail"
    ).filter("verdict <> 'ok'")


def import_daily(spark: SparkSession, args: Arguments) -> Output:
    """Import countries, stations, inventory and observations of a daily weather delivery."""
    formats = [_apply_format_overrides(each, args) for each in imports.DAILY_FORMATS]
    return imports.import_daily_archive(
        spark, args.source, args.target, args.on_error, formats
    )


def import_hourly(spark: SparkSession, args: Arguments) -> Output:
    """Import stations and readings of an hourly weather delivery."""
    formats = _apply_format_overrides(HourlyStations(), args), _apply_format_overrides(
        HourlyReadings(), args
    )
    return imports.import_hourly_archive(
        spark, args.source, args.target, args.on_error, formats
    )


def import_whole_files(spark: SparkSession, args: Arguments) -> Output:
    """Import daily station files as whole documents, and profile them."""
    line_format = _apply_format_overrides(DailyObservations(), args)
    return imports.import_daily_whole_files(
        spark, args.source, args.target, args.on_error, line_format
    )


def import_listed(spark: SparkSession, args: Arguments) -> Output:
    """Append the files of the delivery's listed stations in batches; the same delivery again only resumes."""
    listed = _apply_format_overrides(DailyStations(), args).ingest(spark, args.source)
    line_format = _apply_format_overrides(DailyObservations(), args)
    return appends.import_listed_stations(
        spark,
        args.source,
        args.target,
        listed,
        args.on_error,
        args.batch_size,
        args.files_per_batch,
        line_format=line_format,
    )


def import_sorted(spark: SparkSession, args: Arguments) -> Output:
    """Append the files of the target's known stations to a table, sorted by station, element and date."""
    known = read_table(spark, args.target, "daily_stations")
    line_format = _apply_format_overrides(DailyObservations(), args)
    return appends.import_stations_sorted(
        spark, args.source, args.target, known, args.table, args.on_error, line_format
    )


def merge(spark: SparkSession, args: Arguments) -> Output:
    """Merge a delivery into a stored table."""
    store, merge_delivery, line_format = MERGES[args.table]
    if args.start_from:
        store(read_table(spark, args.start_from, line_format.table), args.target)
    return merge_delivery(
        spark,
        args.source,
        args.target,
        args.on_error,
        _apply_format_overrides(line_format, args),
    )


def screen(spark: SparkSession, args: Arguments) -> Output:
    """Split the stored daily observations into a clean table and one of suspect values."""
    return weather.screen_daily_obs(spark, args.root, args.target)


def climate_report(spark: SparkSession, args: Arguments) -> Output:
    """Write station lists and the climate series of named places."""
    return weather.climate_report(
        spark, args.root, args.target, args.names, args.year, args.country
    )


def frost_report(spark: SparkSession, args: Arguments) -> Output:
    """Write station maps, frost statistics and the series of stations found by name."""
    return weather.frost_report(
        spark, args.root, args.target, args.year, args.fragments
    )


def count_aircraft(spark: SparkSession, args: Arguments) -> Output:
    """Count the different aircraft per hour or day in receiver logs."""
    return flights.count_aircraft(spark, args.source, args.per)


def estimate_aircraft(spark: SparkSession, args: Arguments) -> Output:
    """Store hourly sketches of receiver logs and estimate the different aircraft from them."""
    return flights.estimate_aircraft(spark, args.source, args.target)


def tracks(spark: SparkSession, args: Arguments) -> Output:
    """Assemble flight tracks from position files."""
    return flights.assemble_tracks(spark, args.source, args.target)


def text_report(spark: SparkSession, args: Arguments) -> Output:
    """Write character and word statistics of every text file."""
    return texts.text_report(spark, args.source, args.target, args.top)


def detect_languages(spark: SparkSession, args: Arguments) -> Output:
    """Detect the language of every text file from a word list."""
    return texts.detect_languages(spark, args.source, args.lexicon, args.target)


def learn(spark: SparkSession, args: Arguments) -> Output:
    """Fit a model to the stored tables and write what it predicts and how well."""
    return MODELS[args.model](spark, args.root, args.target)


def integer_sets(spark: SparkSession, args: Arguments) -> Output:
    """Compare two ranges of integers."""
    return integers.integer_set_report(spark, tuple(args.a), tuple(args.b), args.target)


def stream(spark: SparkSession, args: Arguments) -> Output:
    """Take up arriving files and keep a table up to date; run it again to resume."""
    feed = Feed(args.source, args.every, args.files_per_batch)
    if args.job == "daily-import":
        await_termination(live_weather.stream_daily_import(spark, feed, args.target))
    elif args.job == "frost-days":
        await_termination(live_weather.stream_frost_days(spark, feed, args.target))
    elif args.job == "aircraft-per-hour":
        await_termination(
            live_flights.stream_aircraft_per_hour(spark, feed, args.target)
        )
    elif args.job == "latest-position":
        await_termination(live_flights.stream_latest_position(spark, feed, args.target))
    elif args.lexicon:
        await_termination(
            live_texts.stream_docs_per_language(
                spark, feed, ingest_lexicon(spark, args.lexicon), args.target
            )
        )
    else:
        raise SystemExit("the languages stream needs --lexicon")


def query(spark: SparkSession, args: Arguments) -> Output:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.root)
    return write_tables({args.name: result}, args.save_to) if args.save_to else result


def _file_pattern(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in SCHEMAS or not pattern:
        raise argparse.ArgumentTypeError(
            "expected TABLE=PATTERN, as in daily_stations='*stations.txt'"
        )
    return table, pattern


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyalmanac", description="Spark jobs for weather, aircraft and text data."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of each result to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument(
        "--on-error", choices=["quarantine", "fail"], default="quarantine"
    )
    delivery.add_argument("--encoding", default=UTF8)
    delivery.add_argument(
        "--files",
        type=_file_pattern,
        action="append",
        default=[],
        metavar="TABLE=PATTERN",
    )

    def command(
        run: Callable, *paths: str, is_delivery: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        parents = [delivery] if is_delivery else []
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    added = command(archive, "source", "target")
    added.add_argument("--name", choices=ARCHIVE_SCHEMAS, required=True)
    added.add_argument("--encoding", default=UTF8)

    command(check_delivery, "source", is_delivery=True)
    for run in (import_daily, import_hourly, import_whole_files):
        command(run, "source", "target", is_delivery=True)
    added = command(import_listed, "source", "target", is_delivery=True)
    added.add_argument("--batch-size", type=int, default=30)
    added.add_argument("--files-per-batch", type=int, default=1)
    command(import_sorted, "source", "target", is_delivery=True).add_argument(
        "--table", required=True
    )

    added = command(merge, "source", "target", is_delivery=True)
    added.add_argument("--table", choices=MERGES, required=True)
    added.add_argument(
        "--start-from",
        metavar="ROOT",
        help="first replace the table by the rows imported under ROOT",
    )

    command(screen, "root", "target")

    added = command(climate_report, "root", "target")
    added.add_argument("--names", nargs="+", required=True)
    added.add_argument("--year", type=int, required=True)
    added.add_argument("--country", required=True)

    added = command(frost_report, "root", "target")
    added.add_argument("--year", type=int, required=True)
    added.add_argument("--fragments", nargs="*", default=[])

    command(count_aircraft, "source").add_argument(
        "--per", choices=flights.GRANULARITIES, default="hour"
    )
    command(estimate_aircraft, "source", "target")
    command(tracks, "source", "target")
    command(text_report, "source", "target").add_argument("--top", type=int, default=20)
    command(detect_languages, "source", "lexicon", "target")
    command(learn, "root", "target").add_argument(
        "--model", choices=MODELS, required=True
    )

    added = command(integer_sets, "target")
    for side in ("-a", "-b"):
        added.add_argument(
            side, type=int, nargs=2, required=True, metavar=("FIRST", "LAST")
        )

    added = command(stream, "source", "target")
    streams = [
        "daily-import",
        "frost-days",
        "aircraft-per-hour",
        "latest-position",
        "languages",
    ]
    added.add_argument("--job", choices=streams, required=True)
    added.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, end when all is taken up",
    )
    added.add_argument("--files-per-batch", type=int)
    added.add_argument("--lexicon")

    added = command(query)
    added.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    added.add_argument("root")
    added.add_argument("--save-to", metavar="TARGET")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("skyalmanac").setLevel(logging.INFO)
    try:
        output = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (DeliveryError, FileExistsError) as error:
        raise SystemExit(f"skyalmanac: {error}") from error
    for name, table in (
        {"result": output} if isinstance(output, DataFrame) else output or {}
    ).items():
        print(name)
        table.show(args.show, truncate=False)
