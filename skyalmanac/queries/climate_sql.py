"""DuckDB SQL equivalents of the ``climate`` queries."""

from skyalmanac.queries.lines_sql import (
    HAS_VALID_COORDINATES,
    correlation,
    great_circle_km,
)
from skyalmanac.queries.stations_sql import STATIONS_NAMED

_YEAR = "year(obs_date)::INTEGER AS obs_year"
_TREND_FRAME = "ORDER BY obs_year ROWS BETWEEN 9 PRECEDING AND 10 FOLLOWING"


def _scaled_aggregate(agg_func: str, element_code: str) -> str:
    return f"{agg_func}(obs_value) FILTER (element_code = '{element_code}') / 10"


def _daily_extremes_sql(group_col: str, source: str) -> str:
    return f"""
    SELECT {group_col}, obs_date, dayofyear(obs_date)::INTEGER AS day_of_year,
        {_scaled_aggregate("max", "TMAX")} AS tmax_c, {_scaled_aggregate("max", "TMIN")} AS tmin_c
    FROM {source}
    WHERE element_code IN ('TMAX', 'TMIN')
    GROUP BY 1, 2
    """


STATION_OBSERVATIONS = f"""
SELECT station_name, station_id, obs_date, element_code, obs_value
FROM daily_obs JOIN ({STATIONS_NAMED}) USING (station_id)
"""

DAILY_TEMPERATURES = _daily_extremes_sql("station_id", "daily_obs")
_POOLED_EXTREMES = _daily_extremes_sql("station_name", f"({STATION_OBSERVATIONS})")
_DAILY_TMAX = f"SELECT * FROM ({DAILY_TEMPERATURES}) WHERE tmax_c IS NOT NULL"

NAMED_STATION_TEMPERATURES = (
    f"SELECT * FROM ({_POOLED_EXTREMES}) WHERE year(obs_date) = 2024"
)

CLIMATE_REPORT = f"""
WITH years AS (
    SELECT station_name, {_YEAR}, {_scaled_aggregate("sum", "PRCP")} AS precip_mm,
        {_scaled_aggregate("avg", "TMAX")} AS avg_tmax_c, {_scaled_aggregate("avg", "TMIN")} AS avg_tmin_c
    FROM ({STATION_OBSERVATIONS})
    WHERE element_code IN ('TMAX', 'TMIN', 'PRCP')
    GROUP BY 1, 2
), trends AS (
    SELECT station_name, obs_year, avg(avg_tmax_c) OVER (PARTITION BY station_name {_TREND_FRAME}) AS tmax_trend_c
    FROM years
    WHERE avg_tmax_c IS NOT NULL
), correlations AS (
    SELECT station_name, {_YEAR}, {correlation("tmin_c", "tmax_c")} AS tmin_tmax_corr
    FROM ({_POOLED_EXTREMES})
    GROUP BY 1, 2
)
SELECT * FROM years
LEFT JOIN trends USING (station_name, obs_year)
LEFT JOIN correlations USING (station_name, obs_year)
"""

YEARLY_PRECIPITATION = f"""
SELECT station_id, {_YEAR}, sum(obs_value) / 10 AS precip_mm FROM daily_obs WHERE element_code = 'PRCP' GROUP BY 1, 2
"""

DAY_OF_YEAR_TMAX = """
SELECT *, avg(avg_tmax_c) OVER (
    PARTITION BY station_id ORDER BY day_of_year ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
) AS smoothed_tmax_c
FROM (
    SELECT station_id, dayofyear(obs_date)::INTEGER AS day_of_year, avg(obs_value) / 10 AS avg_tmax_c
    FROM daily_obs
    WHERE element_code = 'TMAX'
    GROUP BY 1, 2
)
"""

YEARLY_TEMPERATURE = f"""
SELECT station_id, {_YEAR}, {_scaled_aggregate("avg", "TMAX")} AS avg_tmax_c, {_scaled_aggregate("avg", "TMIN")} AS avg_tmin_c
FROM daily_obs
WHERE element_code IN ('TMAX', 'TMIN')
GROUP BY 1, 2
"""

TMAX_TREND = f"""
SELECT station_id, obs_year, avg_tmax_c, avg(avg_tmax_c) OVER (PARTITION BY station_id {_TREND_FRAME}) AS tmax_trend_c
FROM ({YEARLY_TEMPERATURE})
WHERE avg_tmax_c IS NOT NULL
"""

YEARLY_TEMPERATURE_CORR = f"""
SELECT station_id, {_YEAR}, count(tmin_c + tmax_c) AS pair_count, {correlation("tmin_c", "tmax_c")} AS tmin_tmax_corr
FROM ({DAILY_TEMPERATURES})
GROUP BY 1, 2
"""

STATION_WARMING_RATE = f"""
SELECT station_id, count(DISTINCT year(obs_date))::INTEGER AS year_count, count(*) AS day_count,
    10 * regr_slope(tmax_offset, year_offset) AS warming_c_per_decade
FROM (
    SELECT *, tmax_c - avg(tmax_c) OVER same_month AS tmax_offset,
        year(obs_date) - avg(year(obs_date)) OVER same_month AS year_offset
    FROM ({_DAILY_TMAX})
    WINDOW same_month AS (PARTITION BY station_id, month(obs_date))
)
GROUP BY station_id
HAVING year_count >= 10 AND count(DISTINCT date_trunc('month', obs_date)) > count(DISTINCT month(obs_date))
"""

COUNTRY_TEMPERATURE_ANOMALY = f"""
WITH days AS (
    SELECT country_code, station_id, obs_date, max(obs_value) / 10 AS tmax_c
    FROM daily_obs
    WHERE element_code = 'TMAX'
    GROUP BY ALL
), months AS (
    SELECT country_code, station_id, {_YEAR}, month(obs_date) AS obs_month, avg(tmax_c) AS mean_c
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 20
), normals AS (
    SELECT country_code, station_id, obs_month, avg(mean_c) AS normal_c FROM months GROUP BY ALL HAVING count(*) >= 2
), departures AS (
    SELECT country_code, station_id, obs_year, avg(mean_c - normal_c) AS departure_c
    FROM months JOIN normals USING (country_code, station_id, obs_month)
    GROUP BY ALL
)
SELECT country_code, obs_year, count(*) AS station_count, avg(departure_c) AS anomaly_c FROM departures GROUP BY ALL
"""

DAILY_QUALITY_AUDIT = f"""
WITH keys AS (
    SELECT station_id, count(*) AS n, count(DISTINCT obs_value) AS variants,
        count(*) FILTER (element_code = 'PRCP' AND obs_value < 0) AS negatives
    FROM daily_obs
    GROUP BY station_id, obs_date, element_code
), inverted AS (
    SELECT station_id, count(*) AS days FROM ({DAILY_TEMPERATURES}) WHERE tmin_c > tmax_c GROUP BY ALL
)
SELECT station_id, station_id IN (SELECT station_id FROM daily_stations) AS is_listed,
    coalesce(sum(n), 0)::BIGINT AS row_count, row_count - count(n) AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(days), 0) AS inverted_days,
    coalesce(sum(negatives), 0)::BIGINT AS negative_precip_rows
FROM (SELECT station_id FROM daily_stations UNION SELECT station_id FROM daily_obs)
LEFT JOIN keys USING (station_id) LEFT JOIN inverted USING (station_id)
GROUP BY station_id
"""

SCREEN_DAILY_OBS = """
WITH days AS (
    SELECT *, element_code IN ('TMAX', 'TMIN', 'TAVG') AS is_temperature,
        obs_value <> lag(obs_value) OVER (PARTITION BY station_id, element_code ORDER BY obs_date) AS moves,
        abs(obs_value - median(obs_value) OVER (PARTITION BY station_id, element_code, month(obs_date))) AS distance
    FROM (SELECT station_id, obs_date, element_code, max(obs_value) AS obs_value FROM daily_obs GROUP BY ALL)
), runs AS (
    SELECT *, count(*) FILTER (moves) OVER (PARTITION BY station_id, element_code ORDER BY obs_date) AS run FROM days
)
SELECT station_id, obs_date, element_code, obs_value, CASE
    WHEN is_temperature AND obs_value NOT BETWEEN -900 AND 600 THEN 'impossible'
    WHEN element_code IN ('PRCP', 'SNWD') AND obs_value < 0 THEN 'impossible'
    WHEN is_temperature AND count(*) OVER (PARTITION BY station_id, element_code, run) >= 20 THEN 'stuck'
    WHEN is_temperature AND count(*) OVER season >= 20
        AND distance > 7 * greatest(median(distance) OVER season, 10) THEN 'outlier'
    WHEN element_code IN ('TMAX', 'TMIN') AND max(obs_value) FILTER (element_code = 'TMIN') OVER same_day
        > max(obs_value) FILTER (element_code = 'TMAX') OVER same_day THEN 'inverted'
    ELSE 'ok' END AS quality_flag
FROM runs
WINDOW season AS (PARTITION BY station_id, element_code, month(obs_date)),
    same_day AS (PARTITION BY station_id, obs_date)
"""

CLIMATE_EXTREMES = f"""
WITH days AS (
    SELECT station_id, obs_date, {_YEAR}, max(obs_value) FILTER (element_code = 'TMAX') AS tmax,
        max(obs_value) FILTER (element_code = 'PRCP') AS prcp
    FROM daily_obs WHERE element_code IN ('TMAX', 'PRCP') GROUP BY ALL
), marked AS (
    SELECT *, (tmax > quantile_disc(tmax, 0.9) OVER (PARTITION BY station_id, month(obs_date)))::INTEGER AS hot,
        CASE WHEN count(prcp) OVER five = 5 THEN sum(prcp) OVER five END AS total,
        obs_date - (count(*) FILTER (prcp < 10) OVER (PARTITION BY station_id ORDER BY obs_date))::INTEGER AS spell
    FROM days
    WINDOW five AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)
), counted AS (
    SELECT *, sum(hot) OVER (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 5 DAYS PRECEDING) AS hot_of_six,
        sum((prcp < 10)::INTEGER) OVER (PARTITION BY station_id, obs_year, spell) AS dry_days
    FROM marked
), spells AS (
    SELECT *, 6 = max(hot_of_six) OVER (
        PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAYS FOLLOWING
    ) AS is_in_spell
    FROM counted
)
SELECT station_id, obs_year, sum(hot)::INTEGER AS hot_days, sum(hot * is_in_spell::INTEGER)::INTEGER AS warm_spell_days,
    max(prcp) / 10 AS max_1day_mm, max(total) / 10 AS max_5day_mm, max(dry_days)::INTEGER AS longest_dry_days
FROM spells GROUP BY ALL
"""

TEMPERATURE_GRID = f"""
WITH months AS (
    SELECT station_id, {_YEAR}, month(obs_date)::INTEGER AS obs_month, avg(tmax_c) AS mean_c
    FROM ({_daily_extremes_sql("station_id", "daily_obs")}) GROUP BY ALL HAVING count(tmax_c) >= 20
), reach AS (
    SELECT station_id, y::INTEGER AS cell_lat, x::INTEGER AS cell_lon,
        {great_circle_km("lat", "lon", "(y + 0.5)", "(x + 0.5)")} AS km
    FROM daily_stations, range(-90, 90) AS ys(y), range(-180, 180) AS xs(x)
    WHERE {HAS_VALID_COORDINATES} AND y BETWEEN lat - 2 AND lat + 2 AND km <= 100
)
SELECT obs_year, obs_month, cell_lat, cell_lon, count(*) AS station_count,
    sum(mean_c / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS tmax_c
FROM months JOIN reach USING (station_id) GROUP BY ALL
"""
