"""DuckDB SQL equivalents of the ``flights`` queries."""

from skyalmanac.queries.lines_sql import (
    MESSAGES,
    HAS_VALID_COORDINATES,
    POSITION_MESSAGES,
    TRACK_POINTS,
    great_circle_km,
)

_MESSAGE_COLUMNS = "file_name, line_no, msg_type, aircraft, date_text, time_text"

INGEST_MESSAGES = f"SELECT {_MESSAGE_COLUMNS} FROM ({MESSAGES})"
INGEST_TRACK_POINTS = TRACK_POINTS
IMPORT_POSITION_MESSAGES = f"SELECT {_MESSAGE_COLUMNS} FROM ({POSITION_MESSAGES})"


def _aircraft_count_sql(period_col: str) -> str:
    return f"""
    SELECT {period_col}, count(DISTINCT aircraft) AS aircraft_count
    FROM ({POSITION_MESSAGES})
    WHERE {period_col} IS NOT NULL
    GROUP BY ALL
    """


AIRCRAFT_PER_HOUR = _aircraft_count_sql("hour_start")
AIRCRAFT_PER_DAY = _aircraft_count_sql("sent_date")
STREAM_AIRCRAFT_PER_HOUR = AIRCRAFT_PER_HOUR

AIRCRAFT_VISITS = f"""
WITH marked AS (
    SELECT aircraft, sent_at,
        date_diff('second', lag(sent_at) OVER (PARTITION BY aircraft ORDER BY sent_at), sent_at) AS silence
    FROM ({POSITION_MESSAGES})
    WHERE sent_at IS NOT NULL
)
SELECT aircraft, min(sent_at) AS visit_start, max(sent_at) AS visit_end, count(*) AS message_count
FROM (SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY aircraft ORDER BY sent_at) AS visit FROM marked)
GROUP BY aircraft, visit
"""

AIRSPACE_DENSITY = f"""
SELECT sent_date, (floor(lat * 4) / 4)::DECIMAL(5, 2) AS cell_lat, (floor(lon * 4) / 4)::DECIMAL(5, 2) AS cell_lon,
    count(DISTINCT aircraft) AS aircraft_count, count(*) AS message_count
FROM ({POSITION_MESSAGES})
WHERE sent_date IS NOT NULL AND {HAS_VALID_COORDINATES}
GROUP BY ALL
"""

STREAM_LATEST_POSITION = f"""
SELECT aircraft, sent_at, lat, lon, count(*) OVER (PARTITION BY aircraft) AS message_count
FROM ({POSITION_MESSAGES})
WHERE sent_at IS NOT NULL AND {HAS_VALID_COORDINATES}
QUALIFY row_number() OVER (PARTITION BY aircraft ORDER BY sent_at DESC, file_name DESC, line_no DESC) = 1
"""

FLIGHT_TRACKS = f"""
SELECT file_name, aircraft, row_number() OVER (PARTITION BY file_name, aircraft ORDER BY line_no) AS point_no, lon, lat
FROM ({TRACK_POINTS})
"""

TRACK_LENGTHS = f"""
SELECT file_name, aircraft, count(*) AS point_count,
    sum({great_circle_km("from_lat", "from_lon", "lat", "lon")}) AS length_km,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM (
    SELECT *, lag(lat, 1, lat) OVER track AS from_lat, lag(lon, 1, lon) OVER track AS from_lon
    FROM ({TRACK_POINTS})
    WHERE {HAS_VALID_COORDINATES}
    WINDOW track AS (PARTITION BY file_name, aircraft ORDER BY line_no)
)
GROUP BY ALL
"""

_FROM_MESSAGES = f"SELECT aircraft FROM ({POSITION_MESSAGES})"
_FROM_TRACKS = f"SELECT aircraft FROM ({TRACK_POINTS})"
_SELECT_NUMBERED = "SELECT row_number() OVER (ORDER BY aircraft) AS list_no, aircraft"

SET_INTERSECTION = (
    f"{_SELECT_NUMBERED} FROM ({_FROM_MESSAGES} INTERSECT {_FROM_TRACKS})"
)
SET_UNION = f"{_SELECT_NUMBERED} FROM ({_FROM_MESSAGES} UNION {_FROM_TRACKS})"

SET_DIFFERENCE = f"""
SELECT 'messages' AS only_in, aircraft FROM ({_FROM_MESSAGES}) WHERE aircraft NOT IN ({_FROM_TRACKS})
UNION ALL
SELECT 'tracks', aircraft FROM ({_FROM_TRACKS}) WHERE aircraft NOT IN ({_FROM_MESSAGES})
"""

UNION_ALL = f"{TRACK_POINTS} UNION ALL SELECT file_name, line_no, aircraft, lat, lon FROM ({POSITION_MESSAGES})"


def _latest_report(name: str) -> str:
    return f"coalesce({name}, arg_max({name}, (sent_at, file_name, line_no)) OVER recent) AS {name}"


AIRCRAFT_STATES = f"""
SELECT file_name, line_no, aircraft, sent_at, lat, lon,
    {", ".join(map(_latest_report, ("call_sign", "feet", "knots", "heading")))}
FROM ({MESSAGES})
WHERE regexp_full_match(msg_type, '[1-8]') AND aircraft <> '' AND sent_at IS NOT NULL
WINDOW recent AS (PARTITION BY aircraft ORDER BY sent_at RANGE INTERVAL 1800 SECONDS PRECEDING)
QUALIFY msg_type IN ('2', '3') AND {HAS_VALID_COORDINATES}
"""

AIRCRAFT_ENCOUNTERS = f"""
WITH points AS MATERIALIZED (
    SELECT translate(aircraft, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address,
        sent_at, lat, lon, feet
    FROM ({POSITION_MESSAGES}) WHERE msg_type = '3' AND sent_at IS NOT NULL AND feet IS NOT NULL AND {HAS_VALID_COORDINATES}
), contacts AS (
    SELECT a.address AS aircraft_a, b.address AS aircraft_b, least(a.sent_at, b.sent_at) AS moment,
        {great_circle_km("a.lat", "a.lon", "b.lat", "b.lon")} AS km, abs(a.feet - b.feet) AS vertical
    FROM points a JOIN points b ON b.sent_at BETWEEN a.sent_at - INTERVAL 60 SECONDS AND a.sent_at + INTERVAL 60 SECONDS
    WHERE a.address < b.address AND km <= 18.52
), marked AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY moment), moment) AS gap
    FROM contacts
)
SELECT aircraft_a, aircraft_b, min(moment) AS first_contact, max(moment) AS last_contact,
    min(km) AS min_distance_km, min(vertical) AS min_vertical_feet
FROM (FROM marked SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY moment) n)
GROUP BY aircraft_a, aircraft_b, n
"""
