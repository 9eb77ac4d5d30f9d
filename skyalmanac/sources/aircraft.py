"""Parsers for receiver logs and track files. The logs mix many record types, so non-matching lines are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.functions.strings import (
    get_comma_field,
    parse_decimal,
    split_on_commas,
    split_on_whitespace,
    strip,
)
from skyalmanac.plans.columns import compute_once
from skyalmanac.sources.text import read_lines

# Field positions are 1-based. A message requires its first eight fields and a track point its first six.
MESSAGE_FIELDS = {
    "msg_type": 2,
    "aircraft": 5,
    "date_text": 7,
    "time_text": 8,
    "lat": 15,
    "lon": 16,
}
DETAIL_FIELDS = {"call_sign": 11, "feet": 12, "knots": 13, "heading": 14}
REQUIRED_MESSAGE_FIELDS = 8
TRACK_FIELDS = {"aircraft": 1, "date_text": 2, "time_text": 3, "lat": 5, "lon": 6}

_TEXT_COLUMNS = ("aircraft", "date_text", "time_text")
_POSITION_COLUMNS = ("lat", "lon")


def parse_messages(lines: DataFrame) -> DataFrame:
    """Parse each comma-separated line with at least eight fields into a message row.

    Type, aircraft, date and time are trimmed strings, not yet validated. ``lat`` and ``lon`` are null unless they
    parse as decimals.
    """
    line = F.col("line_text")
    # Extract msg_type separately so that a filter on it can be pushed down below the split.
    with_fields = compute_once(
        lines,
        _fields=split_on_commas(F.substring_index(line, ",", REQUIRED_MESSAGE_FIELDS)),
    )
    return with_fields.filter(F.size("_fields") == REQUIRED_MESSAGE_FIELDS).select(
        *[name for name in lines.columns if name != "line_text"],
        strip(get_comma_field(line, MESSAGE_FIELDS["msg_type"])).alias("msg_type"),
        *[
            F.get("_fields", MESSAGE_FIELDS[name] - 1).alias(name)
            for name in _TEXT_COLUMNS
        ],
        *[
            parse_decimal(get_comma_field(line, MESSAGE_FIELDS[name])).alias(name)
            for name in _POSITION_COLUMNS
        ],
    )


def parse_track_points(lines: DataFrame) -> DataFrame:
    """Parse lines with decimal coordinates into track points, splitting on commas if present, else on whitespace."""
    line = F.col("line_text")
    tokens = F.when(line.contains(","), split_on_commas(line)).otherwise(
        split_on_whitespace(line)
    )
    with_fields = compute_once(lines, _fields=tokens)
    fields = {
        name: F.get("_fields", position - 1) for name, position in TRACK_FIELDS.items()
    }
    with_coords = compute_once(
        with_fields, **{name: parse_decimal(fields[name]) for name in _POSITION_COLUMNS}
    )
    return with_coords.filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select(
        "file_name",
        "line_no",
        *[fields[name].alias(name) for name in _TEXT_COLUMNS],
        *_POSITION_COLUMNS,
    )


def ingest_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read messages from a file, glob, directory or archive of receiver logs."""
    return parse_messages(read_lines(spark, source, "message_lines"))


def ingest_detailed_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read messages including ``call_sign``, ``feet``, ``knots`` and ``heading``, each null if not reported."""
    fields = {
        name: get_comma_field(F.col("line_text"), position)
        for name, position in DETAIL_FIELDS.items()
    }
    call_sign = F.nullif(strip(fields.pop("call_sign")), F.lit(""))
    detail_cols = {"call_sign": call_sign} | {
        name: parse_decimal(field) for name, field in fields.items()
    }
    return parse_messages(
        read_lines(spark, source, "message_lines").withColumns(detail_cols)
    )


def ingest_track_points(spark: SparkSession, source: str) -> DataFrame:
    """Read track points from a file, glob, directory or archive of track files."""
    return parse_track_points(read_lines(spark, source, "track_lines"))
