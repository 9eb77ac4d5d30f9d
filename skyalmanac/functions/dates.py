"""Timezone-naive date and time expressions. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyalmanac.functions.strings import extract_full_match

# Matches the yyyyMMdd format, excluding year 0.
COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null unless the year is 1 to 9999 and the month 1 to 12."""
    return F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )


def date_from_digits(digits: Column) -> Column:
    """Convert a string matching ``COMPACT_DATE_PATTERN`` to a date, or null if the date is invalid."""
    dash = F.lit("-")
    return F.try_to_date(F.overlay(F.overlay(digits, dash, 7, 0), dash, 5, 0))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date, ignoring surrounding whitespace."""
    return date_from_digits(extract_full_match(text, COMPACT_DATE_PATTERN))


def parse_slashed_date(text: Column) -> Column:
    """Parse a valid year/month/day date; leading zeros are optional for month and day."""
    is_valid_format = text.rlike(r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z")
    return F.when(
        is_valid_format, F.try_to_date(F.replace(text, F.lit("/"), F.lit("-")))
    )


def parse_hour(text: Column) -> Column:
    """Parse the hour (0 to 23) from the text before the first colon, or the first two characters if there is none."""
    hour = F.when(text.contains(":"), F.substring_index(text, ":", 1)).otherwise(
        F.substring(text, 1, 2)
    )
    return F.when(hour.rlike(r"\A(?:[01]?[0-9]|2[0-3])\z"), hour.try_cast("int"))


def parse_second_of_day(text: Column) -> Column:
    """Parse hour:minute:second into seconds since midnight, truncating fractional seconds."""
    is_valid_format = text.rlike(
        r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
    )
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring(F.substring_index(text, ":", -2), 1, 2).try_cast("int")
    second = F.substring(F.substring_index(text, ":", -1), 1, 2).try_cast("int")
    return F.when(is_valid_format, hour * 3600 + minute * 60 + second)


def timestamp_at_second(date: Column, second: Column) -> Column:
    """Return the timestamp ``second`` seconds after the start of ``date``."""
    return F.timestamp_add("SECOND", second, date.cast("timestamp_ntz"))


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``date``."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the Unix epoch."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def in_year(date: Column, year: int) -> Column:
    """Check whether ``date`` falls in ``year``, using a range predicate so Parquet can skip row groups."""
    return date.between(
        F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year:04d}-12-31").cast("date")
    )
