"""Small edge-case datasets for every table. All rows, including the malformed lines, are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyalmanac.sources.hourly import READING_HEADER
from skyalmanac.sources.schemas import SCHEMAS
from tests.helpers import make_line_rows

NAN = float("nan")
NO_BREAK, EM_SPACE = "\u00a0", "\u2003"
KEMPTEN = "GM000000001"
TWIN = "GM000000002"
SUMMIT = "GME00000003"
IDLE = "AU000000004"
STRAY = "ZZ000000009"


def station_line(
    station_id, lat="47.7233", lon="10.3348", elevation="705.0", name="KEMPTEN"
) -> str:
    return f"{station_id:<11} {lat:>8} {lon:>9} {elevation:>6}    {name}"


def inventory_line(station_id, element, first_year, last_year, lat="47.7233") -> str:
    return f"{station_id:<11} {lat:>8} {'10.3348':>9} {element:<4} {first_year:>4} {last_year:>4}"


def month_line(station_id, year, month, element, values, flags="  E") -> str:
    padded_values = [*values, *[-9999] * (31 - len(values))]
    return f"{station_id:<11}{year:>4}{month:0>2}{element:<4}" + "".join(
        f"{value:>5}{flags}" for value in padded_values
    )


def hourly_station_line(
    station_id,
    start_date="19500101",
    end_date="20241231",
    lat="47.7233",
    name="Kempten",
    state="Bayern",
):
    return f"{station_id:>5} {start_date:>8} {end_date:>8} {'705':>15} {lat:>12} {'10.3348':>7} {name:<81}{state}"


def reading_line(station_id, timestamp, temp_c, quality=3, humidity="80.0") -> str:
    return f"{station_id:>11};{timestamp};{quality:>5};{temp_c:>6};{humidity:>6};eor"


def message_line(
    aircraft, time="07:10:00.000", day="2024/03/31", kind="3", lat="48.1", lon="11.6"
) -> str:
    return f"MSG,{kind},1,1,{aircraft},1,{day},{time},{day},{time},,3000,,,{lat},{lon},,,0,0,0,0"


COUNTRIES = [
    "GM Germany",
    "GM Germany",
    "GM Deutschland ",
    f"AU\t{NO_BREAK}Österreich{EM_SPACE}",
    "FJ",
    "XL " + "long" * 20,
    "",
    " ",
    "X",
    " X padded",
    f"X{NO_BREAK} odd space",
    "🌦🌦 weather",
]

CATALOG_FILES = {
    "stations-a.txt": [
        station_line(KEMPTEN),
        station_line(KEMPTEN),
        station_line(TWIN, name="EARLIER NAME"),
        station_line(SUMMIT, "47.4", "11", "-999.9", "Zugspitze"),
        station_line("GM000000007", "+1", f"{NO_BREAK}-2.5", "-999.9", "Ö🌦" + "x" * 40),
        station_line("gm000000001", name=""),
        station_line("GM000000008")[:37],
        station_line("GM000000010", lat="NaN"),
        station_line("GM000000011", lon="1e3"),
        station_line("GM000000012", elevation="5."),
        "GM000000013  47.7",
        "",
        "\t",
    ],
    "stations-b.txt": [station_line(TWIN, elevation="-999.9", name="O'HARE 100%")],
    "inventory-a.txt": [
        inventory_line(KEMPTEN, "TMAX", 2023, 2023),
        inventory_line(KEMPTEN, "TMAX", 2024, 2024),
        inventory_line(KEMPTEN, "PRCP", 2024, 1990),
        inventory_line(KEMPTEN, "tmax", "+7", "-7"),
        inventory_line(TWIN, "SNWD", 2024, 2024),
        inventory_line(TWIN, "TMIN", "20x4", 2024),
        inventory_line(TWIN, "TMIN", 2024, 2024, lat=""),
        "",
    ],
    "notes.txt": [station_line("GM000000099")],
}

DAILY_FILES = {
    f"{KEMPTEN}.dly": [
        month_line(KEMPTEN, 2024, 1, "TMAX", range(1, 32)),
        month_line(KEMPTEN, 2024, 2, "TMAX", range(-14, 15), flags="123"),
        month_line(
            KEMPTEN,
            2023,
            " 3",
            "TMAX",
            ["+5", "7    ", f"{NO_BREAK}-8\t", "00009", -9999, "-0"],
            flags="é🌦 ",
        ),
        month_line(KEMPTEN, 2024, 4, "PRCP", [0, 35])[:266],
        month_line(KEMPTEN, 2024, 5, "PRCP", [1])[:265],
        month_line(KEMPTEN, 2023, 2, "TMIN", range(29)),
        month_line(KEMPTEN, 2024, 4, "TMIN", range(31)),
        month_line(KEMPTEN, 2024, 13, "TMIN", [1]),
        month_line(KEMPTEN, "0000", 1, "TMIN", [1]),
        month_line(KEMPTEN, 2024, 6, "TMIN", ["1 2"]),
        month_line(KEMPTEN, 2024, 6, "TMIN", ["", 1], flags="777"),
        month_line(KEMPTEN, 2024, 6, "TMIN", ["1.5"]),
        month_line(STRAY, 1500, 1, "TAVG", [4]),
        "",
        month_line(KEMPTEN, 2024, 1, "TMAX", [1, 200, -9999]),
    ],
    f"{TWIN}.dly": [
        month_line(TWIN, 2024, 1, "SNWD", []),
        month_line(KEMPTEN, 2024, 1, "TMAX", [-9999, 150]),
    ],
    f"{SUMMIT}.dly.bak": [month_line(SUMMIT, 2024, 1, "TMAX", [1])],
    "GM000000007.dly": ["", "cut"],
    f"{STRAY}.dly": [month_line(STRAY, 2000, 2, "TMAX", range(29))] * 2,
}

HOURLY_FILES = {
    "stations_a.txt": [
        hourly_station_line(98),
        "-----",
        hourly_station_line(1),
        hourly_station_line(1),
        hourly_station_line(
            "00002", "", "20230229", "54.5", "Öl🌦berg", "Baden-Württemberg  "
        ),
        hourly_station_line(3, "00000101", "2024011")[:61],
        hourly_station_line("x"),
        hourly_station_line(4, lat="47,5"),
        "",
    ],
    "stations_b.txt": ["", "", hourly_station_line(-5)],
    "stationsXa.txt": ["", "", hourly_station_line(99)],
    "produkt_a.txt": [
        READING_HEADER,
        reading_line(1, 2024010100, "2.5"),
        reading_line(1, 2024010200, "-7.0", quality=1),
        reading_line(1, 2024022923, "-999", humidity="-999.00"),
        reading_line(1, 2024123100, "-0.1"),
        reading_line(1, 2024123100, "-0.1"),
        READING_HEADER,
        f" {READING_HEADER}",
        f"\t2{NO_BREAK};{EM_SPACE}2024033102 ;+3;-1;5",
        reading_line(2, 2023022900, "-1"),
        reading_line(2, 2024010124, "-1"),
        reading_line(2, 202401011, "-1"),
        reading_line(2, 2024010101, "-1,5"),
        reading_line(2, 2024010101, "-1", humidity="5x"),
        "2;2024010101;3;-1",
        "",
    ],
    "produkt_b.txt": [
        reading_line(1, 2024123100, "0.0", quality=2),
        reading_line(77, 1999010100, "-3"),
    ],
    "other.txt": [reading_line(78, 1999010100, "-3")],
}

MESSAGE_FILES = {
    "rx1.txt": [
        *[
            message_line("A1", time)
            for time in ("01:59:59.999", "02:29:59", "03:00:00", "7:10:00", "07:10:00")
        ],
        *[
            message_line("B2", time)
            for time in (
                "0730",
                "7",
                "24:10:00",
                "",
                "7 :10:00",
                "07:60:00",
                "007:00:00",
                "+7:00:00",
            )
        ],
        *[
            message_line("C3", day=day)
            for day in (
                "2024/3/1",
                "2024/02/30",
                "24/03/01",
                "2024-03-01",
                "0000/01/01",
                "",
            )
        ],
        *[
            message_line("D4", kind=msg_type)
            for msg_type in ("2", " 3\t", "03", "4", "")
        ],
        *[
            message_line(aircraft)
            for aircraft in ("", " ", "a1", f"{NO_BREAK}A1 ", "E 5", "🌦", "\uffee")
        ],
        message_line("F6", "23:59:59", lat="-0.01", lon="-180"),
        message_line("F6", "00:29:59", "2024/04/01", lat=" 90 ", lon="180.0"),
        *[
            message_line("F6", "12:00:00", "2024/04/01", lat=lat)
            for lat in ("90.1", "NaN", "")
        ],
        "MSG,3,1,1,G7,1,2024/03/31,07:10:00",
        "MSG,3,1,1,G7,1,2024/03/31,",
        "MSG,3,1,1,H8,1,2024/03/31",
        "",
    ],
    "rx2.txt": [
        message_line("A1", "07:10:00.5", lat="50"),
        message_line("A1", "00:00:00", lat="51"),
    ],
}

TRACK_FILES = {
    "tracks1.txt": [
        "aircraft date time feet lat lon",
        "A1,2024/03/31,07:00:00,100,48.0,11.0",
        "T9 2024/03/31 07:00:00 100 10 179.9",
        f"  A1\t2024/03/31{NO_BREAK}07:01:00  100 48.5 11.0 extra ",
        "A1 , never , 07:02:00 , 100 , 48.5 , 11.0",
        "A1,2024/03/31,07:03:00,100,999,11.0",
        "T9 2024/03/31 07:05:00 100 10 -179.9",
        ",,,,1,2",
        "a1,,,,1,2,3",
        "A1,2024/03/31,07:04:00,100,NaN,11.0",
        "A1 2024/03/31 07:04:00 100 48,5 11.0",
        "A1,2024/03/31,07:04:00,100,49.0",
        "",
        "A1,2024/03/31,07:05:00,100,+49,12",
    ],
    "tracks2.txt": ["A1,2024/03/31,07:00:00,100,48.0,11.0", "U0,,,,91,0"],
    "tracks3.txt": ["", "n/a"],
}

TEXTS = [
    ("plain.txt", "The cat; the DOG. Don't stop_now!\r\nthe end\n", "english"),
    ("copy.txt", "The cat; the DOG. Don't stop_now!\r\nthe end\n", None),
    ("tie.txt", "die la", "Spanish "),
    (
        "spaces.txt",
        f"der{NO_BREAK}die {NO_BREAK} das\fund{EM_SPACE} der\x1cdie",
        "german",
    ),
    ("marks.txt", "¿Qué? «la» é e\u0301 🌦🌦 ЖУК 42 — la", "spanish"),
    ("wordless.txt", "... !!! \t", "english"),
    ("line ends.txt", "\r\n\n", None),
    ("empty.txt", "", "english"),
]

LEXICON = [
    "english,the",
    "English,THE",
    " english,cat\t",
    "english, dog",
    "german,die",
    "german,der",
    "english,die",
    "spanish,la",
    "russian,жук",
    "english,",
    ",42",
    "english",
    "english,a,b",
    "",
]

DAILY_STATIONS = [
    (station_id, station_id[:2], station_id[2], *attributes)
    for station_id, *attributes in [
        (KEMPTEN, 47.7233, 10.3348, 705.0, "KEMPTEN   "),
        (TWIN, 47.7233, 10.3348, 700.0, "  Kempten"),
        (SUMMIT, 47.4, 11.0, None, "Zugspitze"),
        (IDLE, 47.8, 10.35, None, "KEMPTEN\t"),
        ("FJ000000005", -17.0, 179.99, 3.0, "äußere INSEL"),
        ("FJ000000006", -17.0, -179.99, 3.0, "100%_O'HARE"),
        ("NP000000007", 90.0, 10.0, 0.0, "POLE"),
        ("NP000000008", 89.95, -170.0, 0.0, "POLE"),
        ("XX000000009", NAN, 0.0, 0.0, ""),
        ("XX000000010", 47.7233, 370.3348, 0.0, "out of range"),
    ]
]


def observation_row(station_id: str, day: date, element: str, value: int) -> tuple:
    return (
        station_id,
        station_id[:2],
        station_id[2],
        day.year,
        day.month,
        day.day,
        day,
        element,
        value,
    )


DAILY_OBS = [
    *[
        observation_row(
            KEMPTEN,
            date(year, 1 + year % 3, day),
            element,
            (year * 7 + day * day * step) % 90 - 20,
        )
        for year in range(1995, 2025)
        for day in range(1, 20 + year % 4)
        for element, step in (("TMAX", 3), ("TMIN", 5), ("PRCP", 1))
        if year != 2001 and (year, element) != (2010, "TMAX")
    ],
    *[
        observation_row(TWIN, date(2024, 3, 1), "TMAX", value)
        for value in (500, 500, 400)
    ],
    *[observation_row(SUMMIT, date(2024, 12, day), "TMAX", 7) for day in (29, 30, 31)],
    *[
        observation_row(SUMMIT, date(2024, 12, day), "TMIN", day)
        for day in (28, 29, 30, 31)
    ],
    *[
        observation_row(STRAY, date(1990 + month, month, 1), "TMAX", month)
        for month in range(1, 12)
    ],
    *[
        observation_row(STRAY, date(2000, 2, 29), "PRCP", value)
        for value in (2**31 - 1, 2**31 - 1, -35)
    ],
    observation_row(STRAY, date(2001, 1, 1), "PRCP", 0),
    observation_row(STRAY, date(2001, 1, 1), "tmax", 70),
    observation_row(STRAY, date(2000, 2, 1), "TMAX", 0),
    observation_row(KEMPTEN, date(2024, 1, 2), "TMAX", 999),
    observation_row(SUMMIT, date(1980, 1, 1), "SNWD", 100),
]

HOURLY_STATIONS = [
    (
        1,
        date(1950, 12, 31),
        date(2024, 1, 1),
        705.0,
        47.72,
        10.33,
        " Kempten (Allgäu) ",
        "Bayern",
    ),
    (2, date(2020, 1, 1), date(2010, 1, 1), 2960.0, 47.42, 10.98, "Zugspitze", None),
    (3, None, date(2024, 1, 1), NAN, -17.0, 180.0, "Bad KEMPTEN", None),
    (4, date(2000, 1, 1), date(2000, 1, 1), None, None, 10.0, "kempten", None),
    (5, None, None, 705.0, 0.0, 0.0, "Far away", None),
]


def reading_row(
    station_id: int, day: date, hour: int, temp_c, quality=3, humidity=80.0
) -> tuple:
    return station_id, day, hour, quality, temp_c, humidity, day.year


HOURLY_OBS = [
    *[
        reading_row(
            station_id,
            date(year, 1, day),
            hour,
            (year + day * station_id + hour) % 9 - 5.5,
        )
        for station_id in (1, 2, 5)
        for year in range(1995, 2022, station_id)
        for day in range(1, 6)
        for hour in (0, 23)
    ],
    *[
        reading_row(1, date(2023, 12, 30) + timedelta(offset), 0, -1.0 - offset)
        for offset in (0, 1, 2, 3, 5)
    ],
    *[
        reading_row(1, date(2024, 1, 2), 0, temp_c, quality)
        for temp_c, quality in ((-9.0, None), (-999.0, 7), (NAN, 7))
    ],
    *[
        reading_row(2, date(2024, 2, day), 1, temp_c, humidity=NAN)
        for day, temp_c in enumerate((0.0, -0.0, -999.0, NAN, None), 1)
    ],
    *[
        reading_row(3, date(2024, 3, day), hour, -1.0)
        for day, hour in ((29, 2), (30, 2), (31, 3))
    ],
    reading_row(9, date(1990, 6, 1), 12, 20.0),
]

TABLES = {
    "country_lines": make_line_rows({"countries.txt": COUNTRIES}),
    "catalog_lines": make_line_rows(CATALOG_FILES),
    "daily_lines": make_line_rows(DAILY_FILES),
    "hourly_lines": make_line_rows(HOURLY_FILES),
    "message_lines": make_line_rows(MESSAGE_FILES),
    "track_lines": make_line_rows(TRACK_FILES),
    "lexicon_lines": make_line_rows({"lexicon.txt": LEXICON}),
    "text_files": TEXTS,
    "daily_stations": DAILY_STATIONS,
    "daily_obs": DAILY_OBS,
    "hourly_stations": HOURLY_STATIONS,
    "hourly_obs": HOURLY_OBS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a single Parquet file using its declared schema."""
    for name, records in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(","))
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
