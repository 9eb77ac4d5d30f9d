"""File formats for hourly weather data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.dates import (
    COMPACT_DATE_PATTERN,
    date_from_digits,
    month_start,
    parse_compact_date,
)
from skyalmanac.functions.measures import MISSING_READING
from skyalmanac.functions.strings import (
    DECIMAL_PATTERN,
    INTEGER,
    replace_non_ascii,
    padded,
    parse_decimal,
    parse_integer,
    strip,
)
from skyalmanac.plans.columns import compute_once
from skyalmanac.sources.formats import LineFormat

# Header of a readings file: station ID, timestamp, quality level, temperature, humidity and end-of-record marker.
READING_HEADER = "STATIONS_ID;MESS_DATUM;QN_9;TT_TU;RF_TU;eor"


@dataclass(frozen=True)
class HourlyStations(LineFormat):
    """Fixed-width file format for station metadata, with two header lines. Invalid service dates become null."""

    table = "hourly_stations"
    archive = "hourly_lines"
    header_lines = 2
    layout = {
        "station_id": (1, 6),
        "from_date": (7, 15),
        "to_date": (16, 24),
        "elevation": (25, 40),
        "lat": (41, 53),
        "lon": (54, 61),
        "station_name": (62, 142),
        "state_name": (143, None),
    }

    files: str = "stations_*"

    def _numbers(self) -> dict[str, Column]:
        decimal_cols = {
            name: parse_decimal(self.field(name))
            for name in ("elevation", "lat", "lon")
        }
        return {
            "station_id": parse_integer(self.field("station_id")).cast("long"),
            **decimal_cols,
        }

    def is_well_formed(self) -> Column:
        has_station_id, has_elevation, has_lat, has_lon = (
            col.isNotNull() for col in self._numbers().values()
        )
        return has_station_id & has_elevation & has_lat & has_lon

    def convert(self, lines: DataFrame) -> DataFrame:
        date_cols = {
            name: parse_compact_date(self.field(name))
            for name in ("from_date", "to_date")
        }
        string_cols = {
            name: strip(self.field(name)) for name in ("station_name", "state_name")
        }
        return lines.withColumns(self._numbers() | date_cols | string_cols)


@dataclass(frozen=True)
class HourlyReadings(LineFormat):
    """Semicolon-delimited file format for readings with ``yyyyMMddHH`` timestamps.

    A temperature or humidity equal to the ``missing`` sentinel becomes null; ``missing=None`` keeps every value.
    """

    table = "hourly_obs"
    archive = "hourly_lines"

    files: str = "produkt*"
    missing: float | None = MISSING_READING

    def is_header(self) -> Column:
        return F.col("line_text") == READING_HEADER

    def is_well_formed(self) -> Column:
        patterns = (
            INTEGER,
            f"({COMPACT_DATE_PATTERN})(?:[01][0-9]|2[0-3])",
            INTEGER,
            DECIMAL_PATTERN,
            DECIMAL_PATTERN,
        )
        date_digits = F.regexp_extract(
            "line_text", rf"\A{';'.join(map(padded, patterns))}(?:;|\z)", 1
        )
        return date_from_digits(date_digits).isNotNull()

    def convert(self, lines: DataFrame) -> DataFrame:
        with_fields = compute_once(
            lines, _fields=F.split(replace_non_ascii(F.col("line_text")), ";", 6)
        )
        station_id, timestamp, quality, temperature, humidity = (
            F.get("_fields", index) for index in range(5)
        )
        year, month, day, hour = (
            (
                F.floor(timestamp.try_cast("long") / 10**trailing_digits) % 10**digits
            ).cast("int")
            for digits, trailing_digits in ((4, 6), (2, 4), (2, 2), (2, 0))
        )
        sentinel = F.lit(self.missing).cast("double")
        return with_fields.withColumns(
            {
                "station_id": station_id.try_cast("long"),
                "obs_date": F.date_add(month_start(year, month), day - 1),
                "obs_hour": hour,
                "quality": quality.try_cast("int"),
                "temp_c": F.nullif(temperature.try_cast("double"), sentinel),
                "humidity": F.nullif(humidity.try_cast("double"), sentinel),
                "obs_year": year,
            }
        ).drop("_fields")
