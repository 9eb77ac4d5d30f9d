"""DuckDB SQL equivalents of the queries in ``stations``. Brute-force distances cross-check the grid search."""

from skyalmanac.queries.frost_sql import DAILY_FROST_FLAGS
from skyalmanac.queries.lines_sql import (
    COUNTRIES,
    HAS_VALID_COORDINATES,
    great_circle_km,
)

STATIONS_BY_NAME = """
SELECT row_number() OVER (ORDER BY trim(station_name, ' '), station_id) AS list_no,
    * REPLACE (trim(station_name, ' ') AS station_name)
FROM daily_stations
"""

STATIONS_IN_COUNTRY = f"{STATIONS_BY_NAME} WHERE country_code = 'GM'"

STATIONS_PER_COUNTRY = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, country_code, country_name) AS list_no,
    country_code, country_name, count(*) AS station_count
FROM daily_stations JOIN (SELECT DISTINCT * FROM ({COUNTRIES})) USING (country_code)
GROUP BY country_code, country_name
"""

STATIONS_NAMED = """
SELECT * FROM (SELECT station_id, trim(upper(station_name), ' ') AS station_name FROM daily_stations)
WHERE station_name IN ('KEMPTEN', 'HOHENPEISSENBERG', 'ZUGSPITZE')
"""

SEARCH_STATIONS = """
SELECT station_id, trim(station_name, ' ') AS station_name
FROM hourly_stations
WHERE contains(lower(station_name), 'kempten')
"""

STATION_COORDINATES = "SELECT station_id, lon, lat FROM hourly_stations WHERE NOT isnan(lon) AND NOT isnan(lat)"

STATION_DURATION = """
SELECT station_id, lon, lat, (year(to_date) - year(from_date))::INTEGER AS duration_years,
    6 * (greatest(duration_years, 0) + 1) AS marker_size
FROM hourly_stations
WHERE duration_years IS NOT NULL
"""

MAX_LATITUDE = "SELECT max(lat) AS max_lat FROM hourly_stations WHERE NOT isnan(lat)"


def _pairs_within(table: str, radius_km: int) -> str:
    return f"""
    SELECT a.station_id AS one, b.station_id AS other, {great_circle_km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
    FROM (SELECT * FROM {table} WHERE {HAS_VALID_COORDINATES}) a
    JOIN (SELECT * FROM daily_stations WHERE {HAS_VALID_COORDINATES}) b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE km <= {radius_km}
    """


STATION_CLUSTERS = f"""
WITH RECURSIVE links AS ({_pairs_within("daily_stations", 10)}),
reachable(station_id, member) AS (
    SELECT station_id, station_id FROM daily_stations
    UNION
    SELECT station_id, other FROM reachable JOIN links ON one = member
)
SELECT station_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""

NEAREST_DAILY_STATION = f"""
SELECT station_id AS hourly_station_id, other AS daily_station_id, km AS distance_km
FROM hourly_stations LEFT JOIN ({_pairs_within("hourly_stations", 25)}) ON one = station_id
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km::DECIMAL(12, 9), other) = 1
"""

COMPARE_NETWORKS = f"""
SELECT hourly_station_id, daily_station_id, count(*) AS shared_days,
    avg(max_temp_c - tmax_c) AS mean_diff_c, avg(abs(max_temp_c - tmax_c)) AS mean_abs_diff_c
FROM ({NEAREST_DAILY_STATION})
JOIN ({DAILY_FROST_FLAGS}) hourly ON hourly.station_id = hourly_station_id AND max_temp_c IS NOT NULL
JOIN (
    SELECT station_id, obs_date, max(obs_value) / 10 AS tmax_c FROM daily_obs WHERE element_code = 'TMAX' GROUP BY ALL
) daily ON daily.station_id = daily_station_id AND daily.obs_date = hourly.obs_date
GROUP BY ALL
"""
