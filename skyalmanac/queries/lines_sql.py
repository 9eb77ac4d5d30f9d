"""DuckDB SQL fragments for parsing the raw files, shared by the other SQL modules."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({trimmed(expr)}, '^{pattern}$'), '') AS {sql_type})"


def parse_integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as an integer, yielding null if it is invalid."""
    return _cast_if_matches(expr, "[+-]?[0-9]{1,9}", "INTEGER")


def parse_decimal(expr: str) -> str:
    """Return SQL that parses ``expr`` as a decimal number, yielding null if it is invalid."""
    return _cast_if_matches(expr, r"[+-]?[0-9]{1,9}(\.[0-9]+)?", "DOUBLE")


def parse_date(expr: str, pattern: str, date_format: str) -> str:
    """Return SQL that parses ``expr`` as a date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_strptime({expr}, '{date_format}')::DATE END"""


COUNTRIES = f"""
SELECT line_text[1:2] AS country_code, {trimmed("line_text[3:50]")} AS country_name
FROM country_lines
WHERE length(line_text) >= 2 AND NOT regexp_matches(line_text[1:2], '{WHITESPACE_PATTERN}')
"""

_STATION_ID = "line_text[1:11] AS station_id, line_text[1:2] AS country_code, line_text[3:3] AS network_code"
_POSITION = f"{parse_decimal('line_text[13:20]')} AS lat, {parse_decimal('line_text[22:30]')} AS lon"

DELIVERED_STATIONS = f"""
SELECT file_name, line_no, {_STATION_ID}, {_POSITION},
    nullif({parse_decimal("line_text[32:37]")}, -999.9::DOUBLE) AS elevation,
    {trimmed("line_text[42:71]")} AS station_name
FROM catalog_lines
WHERE starts_with(file_name, 'stations-') AND lat + lon + {parse_decimal("line_text[32:37]")} IS NOT NULL
"""

DELIVERED_INVENTORY = f"""
SELECT {_STATION_ID}, {_POSITION}, line_text[32:35] AS element_code,
    {parse_integer("line_text[37:40]")} AS first_year, {parse_integer("line_text[42:45]")} AS last_year
FROM catalog_lines
WHERE starts_with(file_name, 'inventory-') AND lat + lon + first_year + last_year IS NOT NULL
"""

DELIVERED_MONTHS = f"""
SELECT * FROM (
    SELECT file_name, line_no, {_STATION_ID}, line_text[18:21] AS element_code,
        {parse_integer("line_text[12:15]")} AS obs_year, {parse_integer("line_text[16:17]")} AS obs_month,
        [{parse_integer("substr(line_text, 14 + 8 * d, 5)")} FOR d IN range(1, 32)] AS slots
    FROM daily_lines
    WHERE ends_with(file_name, '.dly') AND length(line_text) >= 266
)
WHERE CASE WHEN obs_year BETWEEN 1 AND 9999 AND obs_month BETWEEN 1 AND 12 AND list_count(slots) = 31
    THEN len([v FOR v IN slots[day(last_day(make_date(obs_year, obs_month, 1))) + 1:] IF v <> -9999]) = 0 END
"""

DELIVERED_OBS = f"""
SELECT file_name, line_no, station_id, country_code, network_code, obs_year, obs_month, obs_day,
    make_date(obs_year, obs_month, 1) + (obs_day - 1) AS obs_date, element_code, obs_value
FROM (SELECT *, unnest(slots) AS obs_value, unnest(range(1, 32))::INTEGER AS obs_day FROM ({DELIVERED_MONTHS}))
WHERE obs_value <> -9999
"""

DELIVERED_HOURLY_STATIONS = f"""
SELECT {parse_integer("line_text[1:6]")}::BIGINT AS station_id,
    {parse_date(trimmed("line_text[7:15]"), "[0-9]{8}", "%Y%m%d")} AS from_date,
    {parse_date(trimmed("line_text[16:24]"), "[0-9]{8}", "%Y%m%d")} AS to_date,
    {parse_decimal("line_text[25:40]")} AS elevation,
    {parse_decimal("line_text[41:53]")} AS lat,
    {parse_decimal("line_text[54:61]")} AS lon,
    {trimmed("line_text[62:142]")} AS station_name,
    {trimmed("line_text[143:]")} AS state_name
FROM hourly_lines
WHERE starts_with(file_name, 'stations_') AND line_no > 2 AND station_id + elevation + lat + lon IS NOT NULL
"""

RAW_READINGS = f"""
SELECT station_id, obs_date, obs_hour, quality, nullif(temp_c, -999) AS temp_c,
    nullif(humidity, -999) AS humidity, year(obs_date)::INTEGER AS obs_year
FROM (
    SELECT {parse_integer("f[1]")}::BIGINT AS station_id, {trimmed("f[2]")} AS stamp,
        {parse_date("stamp[1:8]", "[0-9]{8}", "%Y%m%d")} AS obs_date, {parse_integer("stamp[9:10]")} AS obs_hour,
        {parse_integer("f[3]")} AS quality, {parse_decimal("f[4]")} AS temp_c, {parse_decimal("f[5]")} AS humidity
    FROM (SELECT string_split(line_text, ';') AS f FROM hourly_lines WHERE starts_with(file_name, 'produkt'))
)
WHERE regexp_full_match(stamp, '[0-9]{{10}}') AND obs_date IS NOT NULL AND obs_hour < 24
    AND station_id + quality + temp_c + humidity IS NOT NULL
"""

MESSAGES = rf"""
SELECT file_name, line_no, f[2] AS msg_type, f[5] AS aircraft, f[7] AS date_text, f[8] AS time_text,
    nullif(f[11], '') AS call_sign, {parse_decimal("f[12]")} AS feet,
    {parse_decimal("f[13]")} AS knots, {parse_decimal("f[14]")} AS heading,
    {parse_decimal("f[15]")} AS lat, {parse_decimal("f[16]")} AS lon,
    {parse_date("date_text", "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d")} AS sent_date,
    CASE WHEN contains(time_text, ':') THEN split_part(time_text, ':', 1) ELSE time_text[1:2] END AS hour_text,
    CASE WHEN regexp_full_match(hour_text, '[0-9][0-9]?') AND TRY_CAST(hour_text AS INTEGER) < 24
        THEN sent_date + to_hours(hour_text::INTEGER) END AS hour_start,
    [TRY_CAST(part AS INTEGER) FOR part IN string_split(split_part(time_text, '.', 1), ':')] AS clock,
    CASE WHEN regexp_full_match(time_text, '\d\d?:\d\d:\d\d(\.\d+)?')
            AND clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
        THEN sent_date + to_seconds(clock[1] * 3600 + clock[2] * 60 + clock[3]) END AS sent_at
FROM (SELECT *, [{trimmed("field")} FOR field IN string_split(line_text, ',')] AS f FROM message_lines)
WHERE len(f) >= 8
"""

POSITION_MESSAGES = (
    f"SELECT * FROM ({MESSAGES}) WHERE msg_type IN ('2', '3') AND aircraft <> ''"
)

TRACK_POINTS = f"""
SELECT file_name, line_no, f[1] AS aircraft, {parse_decimal("f[5]")} AS lat, {parse_decimal("f[6]")} AS lon
FROM (
    SELECT *, CASE WHEN contains(line_text, ',') THEN [{trimmed("field")} FOR field IN string_split(line_text, ',')]
        ELSE regexp_split_to_array({trimmed("line_text")}, '{WHITESPACE_PATTERN}+') END AS f
    FROM track_lines
)
WHERE lat + lon IS NOT NULL
"""

HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in km between two points."""
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))"""


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two columns; null unless both vary across the non-null pairs."""
    return f"""CASE WHEN count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
        AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""
