"""Upsert rules for merging delivered rows into stored tables. Reapplying a delivery leaves all values unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.measures import null_if_missing
from skyalmanac.functions.strings import slice_chars
from skyalmanac.plans.days import for_each_day, pack_months, unpack_months
from skyalmanac.plans.numbering import top_rows
from skyalmanac.sources.daily import STATION_LAYOUT

OBSERVATION_KEY = ["station_id", "obs_date", "element_code"]
READING_KEY = ["station_id", "obs_date", "obs_hour"]
STATION_DETAILS = ["lat", "lon", "elevation", "station_name"]
_MONTH_KEY = ["station_id", "element_code", "month_start"]


def latest_delivered_values(
    delivered: DataFrame, key: list[str], value_columns: list[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the ``value_columns`` of the last row by file name and then line number."""
    df = delivered.select(*key, *value_columns, "file_name", "line_no")
    return top_rows(df, [F.desc("file_name"), F.desc("line_no")], 1, key).select(
        *key, *value_columns
    )


def with_station_codes(df: DataFrame) -> DataFrame:
    """Add the country and network codes parsed from the prefix of a daily station id."""
    station_id = F.col("station_id")
    return df.withColumns(
        {
            name: slice_chars(station_id, *STATION_LAYOUT[name])
            for name in ("country_code", "network_code")
        }
    )


def _change_kind(stored: Column, delivered: Column, if_not_delivered: str) -> Column:
    return (
        F.when(delivered.isNull(), if_not_delivered)
        .when(stored.isNull(), "inserted")
        .when(stored == delivered, "unchanged")
        .otherwise("updated")
        .alias("change_kind")
    )


def latest_delivered_months(months: DataFrame) -> DataFrame:
    """Deduplicate to one packed row per station, element and month, keeping each day's last non-null value."""
    expr = "max(if(get(day_values, {day} - 1) IS NULL, null, (file_name, line_no, get(day_values, {day} - 1) AS v))).v"
    return months.groupBy(*_MONTH_KEY, "obs_year").agg(
        for_each_day(expr).alias("day_values")
    )


def pair_months(stored: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Pack stored observations by month, keeping the maximum of duplicates, and full outer join delivered months."""
    pairs = pack_months(stored, ["station_id", "element_code"]).withColumnRenamed(
        "day_values", "old"
    )
    if delivered is None:
        pairs = pairs.withColumn("new", F.lit(None).cast("array<int>"))
    else:
        pairs = pairs.join(
            delivered.select(*_MONTH_KEY, F.col("day_values").alias("new")),
            _MONTH_KEY,
            "full",
        )
    return pairs.withColumn("obs_year", F.year("month_start"))


def merged_observations(pairs: DataFrame) -> DataFrame:
    """Unpack paired months and upsert the delivered values. ``change_kind`` is inserted, updated or unchanged."""
    zipped = F.arrays_zip(
        *[F.coalesce(side, F.array()).alias(side) for side in ("old", "new")]
    )
    months = with_station_codes(pairs).withColumns(
        {"obs_month": F.month("month_start"), "day_values": zipped}
    )
    old = F.col("obs_value.old")
    new = F.col("obs_value.new")
    merged_columns = {
        "change_kind": _change_kind(old, new, "unchanged"),
        "obs_value": F.coalesce(new, old),
    }
    return (
        unpack_months(months.drop("old", "new"))
        .withColumns(merged_columns)
        .dropna(subset="obs_value")
    )


def merge_stations(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered stations, replacing all their stored details. ``change_kind`` may also be not_delivered.

    Both inputs must have one row per station. The comparison is null-safe, so two null elevations are equal.
    """

    def pack_details(stations: DataFrame, alias: str) -> DataFrame:
        return stations.select("station_id", F.struct(STATION_DETAILS).alias(alias))

    joined = pack_details(stored, "_old").join(
        pack_details(delivered, "_new"), "station_id", "full"
    )
    change_kind = _change_kind(F.col("_old"), F.col("_new"), "not_delivered")
    return joined.withColumn("_now", F.coalesce("_new", "_old")).select(
        "station_id", "_now.*", change_kind
    )


def best_readings(
    stored: DataFrame, delivered: DataFrame | None = None, partition: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one reading per station and hour, tagged with its ``origin``: stored or delivered.

    Readings are ranked by highest quality, then delivered over stored, then highest temperature, then highest humidity.
    Missing values become null and rank last. Each task drops its lower-ranked duplicates before the shuffle.

    If ``stored`` is already merged, pass its ``partition`` columns, which must be determined by the reading key.
    Such a table has no duplicates, so it is shuffled once, without a pre-sort, into range partitions that can be
    written directly. Only the delivery is deduplicated beforehand.
    """
    key = [*READING_KEY, *partition]
    ranking = [
        F.desc("quality"),
        (F.col("origin") == "delivered").desc(),
        F.desc("temp_c"),
        F.desc("humidity"),
    ]

    def normalize(readings: DataFrame, origin: str) -> DataFrame:
        measurements = [
            null_if_missing(F.col(name)).alias(name) for name in ("temp_c", "humidity")
        ]
        return readings.select(
            *key, "quality", *measurements, F.lit(origin).alias("origin")
        )

    def deduplicate(readings: DataFrame) -> DataFrame:
        return top_rows(readings, ranking, 1, key).drop("list_no")

    candidates = normalize(stored, "stored")
    if delivered is not None:
        incoming = normalize(delivered, "delivered")
        candidates = candidates.unionByName(
            deduplicate(incoming) if partition else incoming
        )
    if partition:
        candidates = candidates.repartitionByRange(*partition, "station_id", "obs_date")
    return deduplicate(candidates).withColumn("obs_year", F.year("obs_date"))
