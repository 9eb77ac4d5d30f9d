"""DuckDB SQL equivalents of the ``frost`` queries."""

from skyalmanac.queries.lines_sql import correlation

HAS_TEMPERATURE = "temp_c <> -999 AND NOT isnan(temp_c)"


def frost_flags(source: str) -> str:
    """Build SQL that computes daily maximum temperatures and frost flags from a table or subquery of readings."""
    return f"""
    SELECT station_id, obs_date, year(obs_date)::INTEGER AS obs_year,
        max(temp_c) FILTER ({HAS_TEMPERATURE}) AS max_temp_c, coalesce(max_temp_c < 0, false)::INTEGER AS is_frost
    FROM {source}
    GROUP BY station_id, obs_date
    """


DAILY_FROST_FLAGS = frost_flags("hourly_obs")

YEARLY_FROST_DAYS = f"""
SELECT station_id, obs_year, sum(is_frost)::BIGINT AS frost_days FROM ({DAILY_FROST_FLAGS}) GROUP BY ALL
"""

FROST_HISTOGRAM = f"""
SELECT frost_days, count(*) AS station_count FROM ({YEARLY_FROST_DAYS}) WHERE obs_year = 2024 GROUP BY ALL
"""

FROST_MOVING_AVERAGES = f"""
SELECT *,
    avg(frost_days) OVER (PARTITION BY station_id ORDER BY obs_year ROWS 4 PRECEDING) AS avg_5,
    avg(frost_days) OVER (PARTITION BY station_id ORDER BY obs_year ROWS 19 PRECEDING) AS avg_20
FROM ({YEARLY_FROST_DAYS})
"""

FROST_REPORT = f"""
SELECT station_id, trim(station_name, ' ') AS station_name, obs_year, frost_days, avg_5, avg_20
FROM ({FROST_MOVING_AVERAGES}) JOIN hourly_stations USING (station_id)
WHERE contains(lower(station_name), 'kempten')
"""

FROST_WITH_ELEVATION = f"""
SELECT station_id, obs_year, frost_days, elevation FROM ({YEARLY_FROST_DAYS}) JOIN hourly_stations USING (station_id)
"""

ELEVATION_FROST_CORR = f"""
SELECT obs_year, {correlation("elevation", "frost_days")} AS elevation_frost_corr
FROM ({FROST_WITH_ELEVATION})
WHERE NOT isnan(elevation)
GROUP BY obs_year
HAVING elevation_frost_corr IS NOT NULL
"""

FROST_SPELLS = f"""
WITH frost_days AS (
    SELECT station_id, obs_date, min(temp_c) AS lowest,
        obs_date - 1 IS DISTINCT FROM lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS opens
    FROM hourly_obs
    WHERE {HAS_TEMPERATURE}
    GROUP BY station_id, obs_date
    HAVING max(temp_c) < 0
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INTEGER AS spell_days,
    min(lowest) AS lowest_temp_c
FROM (SELECT *, count_if(opens) OVER (PARTITION BY station_id ORDER BY obs_date) AS spell FROM frost_days)
GROUP BY station_id, spell
"""

HOURLY_GAPS = f"""
SELECT *, date_diff('hour', last_before, first_after) AS gap_hours
FROM (
    SELECT station_id, lag(moment) OVER (PARTITION BY station_id ORDER BY moment) AS last_before, moment AS first_after
    FROM (SELECT station_id, obs_date + to_hours(obs_hour) AS moment FROM hourly_obs WHERE {HAS_TEMPERATURE})
)
WHERE gap_hours > 24
"""

STATION_YEAR_GRID = """
WITH counts AS (SELECT station_id, year(obs_date)::INTEGER AS obs_year, count(*) AS n FROM hourly_obs GROUP BY 1, 2)
SELECT station_id, obs_year, coalesce(n, 0) AS reading_count
FROM (SELECT station_id, unnest((SELECT list(DISTINCT obs_year) FROM counts)) AS obs_year FROM hourly_stations)
LEFT JOIN counts USING (station_id, obs_year)
"""

REGULAR_HOURLY_SERIES = """
WITH best AS (
    SELECT station_id, obs_date + to_hours(obs_hour) AS moment, temp_c AS value
    FROM hourly_obs WHERE isfinite(temp_c) AND temp_c <> -999
    QUALIFY row_number() OVER (PARTITION BY station_id, moment ORDER BY quality DESC NULLS LAST, temp_c DESC) = 1
), steps AS (
    SELECT *, date_diff('hour', moment, lead(moment) OVER series) AS gap, lead(value) OVER series - value AS rise
    FROM best WINDOW series AS (PARTITION BY station_id ORDER BY moment)
)
SELECT station_id, moment AS obs_time, value AS temp_c, false AS is_filled FROM best
UNION ALL
SELECT station_id, moment + to_hours(n), value + rise * n / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS n FROM steps WHERE gap <= 12)
"""
