"""Schemas of all stored tables. A table ``name`` under a root directory is stored at ``<root>/<name>.parquet``."""

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_STATION_FIELDS = "station_id string, country_code string, network_code string"

# Raw files stored as tables, one row per line or per file.
ARCHIVE_SCHEMAS = {
    "country_lines": LINES_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "daily_lines": LINES_SCHEMA,
    "hourly_lines": LINES_SCHEMA,
    "message_lines": LINES_SCHEMA,
    "track_lines": LINES_SCHEMA,
    "lexicon_lines": LINES_SCHEMA,
    "text_files": "file_name string, full_text string, lang_label string",
}

SCHEMAS = {
    **ARCHIVE_SCHEMAS,
    "countries": "country_code string, country_name string",
    "daily_stations": f"{_STATION_FIELDS}, lat double, lon double, elevation double, station_name string",
    "inventory": f"{_STATION_FIELDS}, lat double, lon double, element_code string, first_year int, last_year int",
    "daily_obs": (
        f"{_STATION_FIELDS}, obs_year int, obs_month int, obs_day int, obs_date date, element_code string, obs_value int"
    ),
    "hourly_stations": (
        "station_id bigint, from_date date, to_date date, elevation double, lat double, lon double, "
        "station_name string, state_name string"
    ),
    "hourly_obs": (
        "station_id bigint, obs_date date, obs_hour int, quality int, temp_c double, humidity double, obs_year int"
    ),
}


def column_names(table_name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table_name].split(",")]
