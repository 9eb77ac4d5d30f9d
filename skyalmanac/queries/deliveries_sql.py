"""DuckDB SQL equivalents of the ``deliveries`` queries."""

from skyalmanac.queries.frost_sql import YEARLY_FROST_DAYS, frost_flags
from skyalmanac.queries.lines_sql import (
    COUNTRIES,
    DELIVERED_HOURLY_STATIONS,
    DELIVERED_INVENTORY,
    DELIVERED_MONTHS,
    DELIVERED_OBS,
    RAW_READINGS,
    DELIVERED_STATIONS,
    trimmed,
)

IMPORT_COUNTRIES = COUNTRIES
IMPORT_DAILY_STATIONS = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({DELIVERED_STATIONS})"
)
IMPORT_INVENTORY = DELIVERED_INVENTORY
IMPORT_DAILY_OBS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({DELIVERED_OBS})"
IMPORT_HOURLY_STATIONS = DELIVERED_HOURLY_STATIONS
IMPORT_HOURLY_OBS = RAW_READINGS


def _count(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}))"


def _import_summary_sql(
    table_name: str, source: str, valid_sql: str, written_sql: str | None = None
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS lines_read, count(*) FILTER ({trimmed("line_text")} = '') AS blank_lines,
        lines_read - blank_lines - {_count(valid_sql)} AS rejected_lines,
        {_count(written_sql or valid_sql)} AS rows_written
    FROM {source}
    """


IMPORT_DAILY_ARCHIVE = " UNION ALL ".join(
    [
        _import_summary_sql("countries", "country_lines", COUNTRIES),
        _import_summary_sql(
            "stations",
            "catalog_lines WHERE starts_with(file_name, 'stations-')",
            DELIVERED_STATIONS,
        ),
        _import_summary_sql(
            "inventory",
            "catalog_lines WHERE starts_with(file_name, 'inventory-')",
            DELIVERED_INVENTORY,
        ),
        _import_summary_sql(
            "observations",
            "daily_lines WHERE ends_with(file_name, '.dly')",
            DELIVERED_MONTHS,
            DELIVERED_OBS,
        ),
    ]
)

IMPORT_HOURLY_ARCHIVE = f"""
SELECT station_count, reading_count, max_lat, data_lines - station_count - reading_count AS rejected_lines
FROM (
    SELECT {_count(DELIVERED_HOURLY_STATIONS)} AS station_count, {_count(RAW_READINGS)} AS reading_count,
        (SELECT max(lat) FROM ({DELIVERED_HOURLY_STATIONS})) AS max_lat, count(*) AS data_lines
    FROM hourly_lines
    WHERE {trimmed("line_text")} <> '' AND (starts_with(file_name, 'stations_') AND line_no > 2
        OR starts_with(file_name, 'produkt') AND line_text <> 'STATIONS_ID;MESS_DATUM;QN_9;TT_TU;RF_TU;eor')
)
"""

IMPORT_DAILY_WHOLE_FILES = f"""
SELECT count(*) AS file_count, coalesce(sum(length(full_text)), 0)::BIGINT AS char_count,
    coalesce(sum(len(string_split(full_text, chr(10)))), 0)::BIGINT AS line_count,
    {_count(DELIVERED_OBS)} AS record_count
FROM (
    SELECT string_agg(line_text || chr(10), '' ORDER BY line_no) AS full_text
    FROM daily_lines
    WHERE ends_with(file_name, '.dly')
    GROUP BY file_name
)
"""

IMPORT_LISTED_STATIONS = f"""
WITH listed AS (SELECT DISTINCT station_id, station_id || '.dly' AS file_name FROM ({DELIVERED_STATIONS})),
imported AS (
    SELECT station_id, ((row_number() OVER (ORDER BY station_id) - 1) // 30)::INTEGER AS batch_no,
        coalesce(n, 0) AS record_count
    FROM listed LEFT JOIN (SELECT file_name, count(*) AS n FROM ({DELIVERED_OBS}) GROUP BY ALL) USING (file_name)
    WHERE file_name IN (SELECT file_name FROM daily_lines)
)
SELECT station_id, batch_no, record_count FROM listed LEFT JOIN imported USING (station_id)
"""

IMPORT_STATIONS_SORTED = f"""
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY element_code, obs_date, obs_value) AS seq_no,
    element_code, obs_date, obs_value
FROM ({DELIVERED_OBS})
WHERE file_name = station_id || '.dly' AND station_id IN (SELECT station_id FROM daily_stations)
"""

STATIONS_WITHOUT_FILES = """
SELECT station_id, station_id || '.dly' AS expected_file
FROM daily_stations
WHERE station_id || '.dly' NOT IN (SELECT file_name FROM daily_lines)
"""

INVENTORY_AUDIT = f"""
SELECT *, CASE WHEN listed_first IS NULL THEN 'not_listed' WHEN seen_first IS NULL THEN 'no_data'
    WHEN (listed_first, listed_last) = (seen_first, seen_last) THEN 'ok' ELSE 'mismatch' END AS verdict
FROM (
    SELECT station_id, element_code, min(first_year) AS listed_first, max(last_year) AS listed_last
    FROM ({DELIVERED_INVENTORY})
    GROUP BY ALL
) FULL JOIN (
    SELECT station_id, element_code, min(obs_year) AS seen_first, max(obs_year) AS seen_last
    FROM ({DELIVERED_OBS})
    GROUP BY ALL
) USING (station_id, element_code)
"""

MERGE_DAILY_DELIVERY = f"""
SELECT station_id, obs_date, element_code, coalesce(delivered, kept) AS obs_value,
    CASE WHEN kept IS NULL THEN 'inserted' WHEN delivered <> kept THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (SELECT station_id, obs_date, element_code, max(obs_value) AS kept FROM daily_obs GROUP BY ALL)
FULL JOIN (
    SELECT station_id, obs_date, element_code, last(obs_value ORDER BY file_name, line_no) AS delivered
    FROM ({DELIVERED_OBS})
    GROUP BY ALL
) USING (station_id, obs_date, element_code)
"""

MERGE_STATION_LIST = f"""
WITH versions AS (
    SELECT station_id, lat, lon, elevation, {trimmed("station_name")} AS station_name, false AS is_delivered
    FROM daily_stations
    UNION ALL
    SELECT station_id, lat, lon, elevation, station_name, true
    FROM ({DELIVERED_STATIONS})
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (is_delivered), CASE
    WHEN count(*) OVER station = 1 THEN if(is_delivered, 'inserted', 'not_delivered')
    WHEN count(DISTINCT (lat, lon, elevation, station_name)) OVER station = 1 THEN 'unchanged'
    ELSE 'updated' END AS change_kind
FROM versions
WINDOW station AS (PARTITION BY station_id)
QUALIFY is_delivered = max(is_delivered) OVER station
"""

_ALL_READINGS = f"""(
    SELECT *, 'stored' AS origin FROM hourly_obs
    UNION ALL BY NAME
    SELECT *, 'delivered' AS origin FROM ({RAW_READINGS})
)"""

MERGE_HOURLY_DELIVERY = f"""
SELECT * FROM (
    SELECT station_id, obs_date, obs_hour, quality, nullif(nullif(temp_c, -999), 'NaN'::DOUBLE) AS temp_c,
        nullif(nullif(humidity, -999), 'NaN'::DOUBLE) AS humidity, origin
    FROM {_ALL_READINGS}
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, obs_hour
    ORDER BY quality DESC NULLS LAST, origin, temp_c DESC NULLS LAST, humidity DESC NULLS LAST
) = 1
"""

REFRESH_FROST_DAYS = f"""
SELECT station_id, obs_year, max(earlier.frost_days) AS frost_days_before, sum(is_frost)::BIGINT AS frost_days
FROM ({frost_flags(_ALL_READINGS)}) LEFT JOIN ({YEARLY_FROST_DAYS}) earlier USING (station_id, obs_year)
GROUP BY station_id, obs_year
"""

STREAM_DAILY_IMPORT = f"""
SELECT station_id, element_code, count(*) AS record_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
    sum(obs_value)::BIGINT AS value_sum
FROM ({DELIVERED_OBS})
GROUP BY ALL
"""

STREAM_FROST_DAYS = f"""
SELECT station_id, obs_year, count(*) AS observed_days, sum(is_frost)::BIGINT AS frost_days
FROM ({frost_flags(f"({RAW_READINGS})")})
GROUP BY ALL
"""
