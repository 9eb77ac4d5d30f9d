"""Fixed-width file formats for daily weather data. Field ranges are 1-based, inclusive and count code points."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.dates import month_start
from skyalmanac.functions.strings import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    replace_non_ascii,
    parse_decimal,
    parse_integer,
    strip,
)
from skyalmanac.plans.columns import compute_once
from skyalmanac.plans.days import unpack_months
from skyalmanac.sources.formats import LineFormat

# A station ID starts with its country code and network code.
STATION_LAYOUT = {"station_id": (1, 11), "country_code": (1, 2), "network_code": (3, 3)}
POSITION_LAYOUT = {"lat": (13, 20), "lon": (22, 30)}

# Sentinel values in the source files for an unknown elevation and a missing daily value.
UNKNOWN_ELEVATION = -999.9
MISSING_VALUE = "-9999"

# A monthly record ends with 31 day slots, each holding a value and three flags.
DAY_SLOTS = 31
VALUE_WIDTH = 5
FLAG_WIDTH = 3
SLOT_WIDTH = VALUE_WIDTH + FLAG_WIDTH


@dataclass(frozen=True)
class Countries(LineFormat):
    """File format for country codes and names."""

    table = "countries"
    archive = "country_lines"
    layout = {"country_code": (1, 2), "country_name": (3, 50)}

    files: str = "*countries*"

    def expected_name(self) -> str:
        return self.files.strip("*")

    def is_well_formed(self) -> Column:
        return F.col("line_text").rlike(rf"\A[^{WHITESPACE_CHARS}]{{2}}")

    def convert(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            {
                "country_code": self.field("country_code"),
                "country_name": strip(self.field("country_name")),
            }
        )


@dataclass(frozen=True)
class DailyStations(LineFormat):
    """File format for station metadata: coordinates, elevation and name."""

    table = "daily_stations"
    archive = "catalog_lines"
    layout = {
        **STATION_LAYOUT,
        **POSITION_LAYOUT,
        "elevation": (32, 37),
        "station_name": (42, 71),
    }

    files: str = "stations-*"

    def is_well_formed(self) -> Column:
        lat, lon, elevation = (
            parse_decimal(self.field(name)) for name in ("lat", "lon", "elevation")
        )
        return lat.isNotNull() & lon.isNotNull() & elevation.isNotNull()

    def convert(self, lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            {
                **{name: self.field(name) for name in STATION_LAYOUT},
                **{name: parse_decimal(self.field(name)) for name in POSITION_LAYOUT},
                "elevation": F.nullif(
                    parse_decimal(self.field("elevation")), F.lit(UNKNOWN_ELEVATION)
                ),
                "station_name": strip(self.field("station_name")),
            }
        )


@dataclass(frozen=True)
class Inventory(LineFormat):
    """File format for the declared first and last year of data per station and element."""

    table = "inventory"
    archive = "catalog_lines"
    layout = {
        **STATION_LAYOUT,
        **POSITION_LAYOUT,
        "element_code": (32, 35),
        "first_year": (37, 40),
        "last_year": (42, 45),
    }

    files: str = "inventory-*"

    def _numbers(self) -> dict[str, Column]:
        coord_cols = {name: parse_decimal(self.field(name)) for name in POSITION_LAYOUT}
        return coord_cols | {
            name: parse_integer(self.field(name))
            for name in ("first_year", "last_year")
        }

    def is_well_formed(self) -> Column:
        has_lat, has_lon, has_first_year, has_last_year = (
            col.isNotNull() for col in self._numbers().values()
        )
        return has_lat & has_lon & has_first_year & has_last_year

    def convert(self, lines: DataFrame) -> DataFrame:
        string_cols = {
            name: self.field(name) for name in (*STATION_LAYOUT, "element_code")
        }
        return lines.withColumns(string_cols | self._numbers())


def _fixed_width_int_pattern(width: int) -> str:
    """Build a regex for a padded integer of exactly ``width`` characters, trying right-aligned forms first."""
    alternatives = [
        WHITESPACE_PATTERN * (width - signs - digits - trailing)
        + "[+-]" * signs
        + "[0-9]" * digits
        + WHITESPACE_PATTERN * trailing
        for trailing in range(width)
        for signs in (0, 1)
        for digits in range(width - trailing - signs, 0, -1)
    ]
    return f"(?>{'|'.join(alternatives)})"


@dataclass(frozen=True)
class DailyObservations(LineFormat):
    """File format for station observations: one line per month and element, exploded to one row per non-missing day.

    ``days`` is the last day of the month to import.
    """

    table = "daily_obs"
    archive = "daily_lines"
    layout = {
        **STATION_LAYOUT,
        "obs_year": (12, 15),
        "obs_month": (16, 17),
        "element_code": (18, 21),
        "slots": (22, 266),
    }

    files: str = "*.dly"
    days: int = DAY_SLOTS

    def __post_init__(self) -> None:
        if not 1 <= self.days <= DAY_SLOTS:
            raise ValueError(f"days must be 1 to {DAY_SLOTS}, not {self.days}")

    def _year_and_month(self) -> dict[str, Column]:
        return {
            name: replace_non_ascii(self.field(name)).try_cast("int")
            for name in ("obs_year", "obs_month")
        }

    def is_well_formed(self) -> Column:
        line = F.col("line_text")
        slots_start = self.layout["slots"][0]
        year_month_pattern = "".join(
            f"(?=.{{{start - 1}}}{_fixed_width_int_pattern(end - start + 1)})"
            for start, end in (self.layout["obs_year"], self.layout["obs_month"])
        )
        value_pattern = _fixed_width_int_pattern(VALUE_WIDTH)
        # The flags of the last slot may be truncated.
        slots_pattern = (
            f"(?:{value_pattern}{'.' * FLAG_WIDTH}){{{DAY_SLOTS - 1}}}{value_pattern}"
        )
        has_valid_numbers = line.rlike(
            rf"(?s)\A{year_month_pattern}.{{{slots_start - 1}}}{slots_pattern}"
        )

        def day_if_present(day: int) -> Column:
            return F.when(
                F.substring(line, slots_start + SLOT_WIDTH * (day - 1), VALUE_WIDTH)
                != MISSING_VALUE,
                day,
            )

        min_month_length = F.coalesce(
            day_if_present(31), day_if_present(30), day_if_present(29), F.lit(28)
        )
        days_in_month = F.dayofmonth(
            F.last_day(month_start(*self._year_and_month().values()))
        )
        return has_valid_numbers & F.coalesce(
            min_month_length <= days_in_month, F.lit(False)
        )

    def has_values(self) -> Column:
        """Check whether a well-formed line has at least one non-missing daily value."""
        return ~self.field("slots").rlike(
            rf"(?s)\A(?:{MISSING_VALUE}.{{{FLAG_WIDTH}}}){{{self.days - 1}}}{MISSING_VALUE}"
        )

    def months(self, lines: DataFrame) -> DataFrame:
        """Parse well-formed lines into rows with station, element, year, month and an array of daily values."""
        # Cast to binary to access each slot by byte offset; slicing a string scans all preceding characters.
        with_slots = compute_once(
            lines, _slots=replace_non_ascii(self.field("slots")).cast("binary")
        )

        def parse_value_at(position: Column) -> Column:
            value = F.substring("_slots", position, VALUE_WIDTH).cast("string")
            return F.when(value != MISSING_VALUE, value.try_cast("int"))

        positions = F.sequence(
            F.lit(1), F.lit(self.days * SLOT_WIDTH), F.lit(SLOT_WIDTH)
        )
        string_cols = {
            name: self.field(name) for name in (*STATION_LAYOUT, "element_code")
        }
        year_month_cols = self._year_and_month()
        packed_cols = {
            "month_start": month_start(*year_month_cols.values()),
            "day_values": F.transform(positions, parse_value_at),
        }
        return with_slots.withColumns(string_cols | year_month_cols | packed_cols).drop(
            "_slots"
        )

    def convert(self, lines: DataFrame) -> DataFrame:
        return unpack_months(self.months(lines))


def station_file_name(station_id: Column) -> Column:
    """Return the name of a station's observation file."""
    return F.concat(station_id, F.lit(".dly"))
