"""DuckDB SQL equivalents of the queries in ``numbers``."""

ROW_COUNT = "SELECT count(*) AS row_count FROM daily_obs"

COLUMN_SUMMARY = """
SELECT element_code, min(obs_value) AS min_value, max(obs_value) AS max_value, avg(obs_value) AS avg_value,
    count(*) AS value_count, sum(obs_value)::BIGINT AS value_sum
FROM daily_obs
GROUP BY ALL
"""

FILTER_DIVISIBLE = "SELECT station_id, obs_date, element_code, obs_value FROM daily_obs WHERE obs_value % 35 = 0"

WITH_RECIPROCAL = """
SELECT station_id, obs_date, obs_value, 1 / obs_value AS reciprocal
FROM daily_obs
WHERE element_code = 'PRCP' AND obs_value > 0
"""

RECIPROCAL_SUM = f"""
SELECT station_id, count(*) AS value_count, sum(reciprocal) AS reciprocal_sum, 1 / avg(reciprocal) AS harmonic_mean
FROM ({WITH_RECIPROCAL})
GROUP BY ALL
"""

SMALLEST_VALUES = """
SELECT (row_number() OVER (ORDER BY obs_value, station_id, obs_date))::INTEGER AS list_no,
    station_id, obs_date, obs_value
FROM daily_obs
WHERE element_code = 'TMIN'
QUALIFY list_no <= 22
"""

FIRST_ROWS = "SELECT * FROM message_lines ORDER BY file_name, line_no LIMIT 5"

INTEGER_SET_REPORT = """
SELECT x, CASE WHEN NOT in_a THEN 'b_only' WHEN x < n // 2 THEN 'a_only' ELSE 'both' END AS membership,
    in_a AND x % 35 = 0 AS is_multiple, CASE WHEN in_a THEN 1 / x END AS reciprocal
FROM (
    SELECT *, x BETWEEN 1 AND n AS in_a
    FROM (SELECT count(*) AS n, unnest(range(least(1, n // 2), n // 2 + n + 1)) AS x FROM message_lines)
)
"""
