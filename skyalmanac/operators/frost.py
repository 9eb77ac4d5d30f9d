"""Compute frost days from hourly readings.

A frost day here is a date whose *maximum* temperature is below 0 °C (an ice day in meteorology). A date with only
missing temperatures counts as observed but not as a frost day. Every operator first aggregates to one row per station
and date or year, so window partitions are bounded by the date range even if a station's data was appended repeatedly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import timestamp_at_hour
from skyalmanac.functions.measures import safe_corr, null_if_missing

STATION_YEAR = ("station_id", "obs_year")
MOVING_AVERAGE_YEARS = (5, 20)
# A set of days within a year is stored as a 366-bit bitmap in six 64-bit words.
_WORD_BITS = 64
_WORDS = range(6)


def daily_max_temperature(readings: DataFrame) -> DataFrame:
    """Return ``max_temp_c`` per station and date; null if all temperatures for that date are missing."""
    return readings.groupBy("station_id", "obs_date").agg(
        F.year("obs_date").alias("obs_year"),
        F.max(null_if_missing(F.col("temp_c"))).alias("max_temp_c"),
    )


def flag_frost_days(daily_max: DataFrame) -> DataFrame:
    """Add an ``is_frost`` flag (1 or 0) to daily maxima."""
    return daily_max.withColumn(
        "is_frost", F.when(F.col("max_temp_c") < 0, 1).otherwise(0)
    )


def _day_bits(readings: DataFrame) -> DataFrame:
    """Encode each reading's day of year as a ``_word`` index and ``_bit`` mask, and add an ``_is_cold`` flag."""
    day_index = F.dayofyear("obs_date") - 1
    return readings.select(
        "station_id",
        F.year("obs_date").alias("obs_year"),
        (null_if_missing(F.col("temp_c")) < 0).alias("_is_cold"),
        F.floor(day_index / _WORD_BITS).alias("_word"),
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), day_index % _WORD_BITS
        ).alias("_bit"),
    )


def _day_bitmask(condition: Column) -> Column:
    """Aggregate the days with at least one reading matching ``condition`` into a bitmask."""
    return F.bit_or(F.when(condition, F.col("_bit")).otherwise(0))


def _count_frost(cold_mask: Column, warm_mask: Column) -> Column:
    return F.bit_count(cold_mask.bitwiseAND(F.bitwise_not(warm_mask)))


def yearly_frost_days(readings: DataFrame) -> DataFrame:
    """Count frost days per station and year, returning 0 for observed years without frost.

    Counts days with a cold reading and no warm reading, which is equivalent to summing the daily flags. The days
    are shuffled as bitmasks, at most six rows per station and year.
    """
    is_cold = F.col("_is_cold")
    return (
        _day_bits(readings)
        .groupBy(*STATION_YEAR, "_word")
        .agg(
            _count_frost(_day_bitmask(is_cold), _day_bitmask(~is_cold)).alias(
                "frost_days"
            )
        )
        .groupBy(*STATION_YEAR)
        .agg(F.sum("frost_days").alias("frost_days"))
    )


def register_frost_views(readings: DataFrame) -> DataFrame:
    """Register the temp views ``daily_max``, ``daily_frost`` and ``yearly_frost``, and return the yearly counts."""
    daily_max = daily_max_temperature(readings)
    daily_frost = flag_frost_days(daily_max)
    yearly_frost = yearly_frost_days(readings)
    for name, df in {
        "daily_max": daily_max,
        "daily_frost": daily_frost,
        "yearly_frost": yearly_frost,
    }.items():
        df.createOrReplaceTempView(name)
    return yearly_frost


def frost_histogram(frost: DataFrame, year: int) -> DataFrame:
    """Count stations by number of frost days in the given year. Empty bins are omitted."""
    year_frost = frost.filter(F.col("obs_year") == year)
    return (
        year_frost.groupBy("frost_days")
        .agg(F.count("*").alias("station_count"))
        .orderBy("frost_days")
    )


def frost_moving_averages(frost: DataFrame) -> DataFrame:
    """Add the trailing averages ``avg_5`` and ``avg_20``. The frames are row-based, so they span missing years."""
    window = Window.partitionBy("station_id").orderBy("obs_year")
    return frost.withColumns(
        {
            f"avg_{n}": F.avg("frost_days").over(window.rowsBetween(1 - n, 0))
            for n in MOVING_AVERAGE_YEARS
        }
    )


def frost_for_stations(frost: DataFrame, stations: DataFrame) -> DataFrame:
    """Return yearly frost days and moving averages for each ``station_id`` in a station search result."""
    return frost_moving_averages(
        stations.select("station_id", "station_name")
        .distinct()
        .join(frost, "station_id")
    )


def frost_with_elevation(frost: DataFrame, stations: DataFrame) -> DataFrame:
    """Join yearly frost days with station elevation, keeping only the given stations."""
    return frost.join(stations.select("station_id", "elevation"), "station_id")


def elevation_frost_corr(frost: DataFrame, stations: DataFrame) -> DataFrame:
    """Correlate elevation with frost days across stations per year, dropping years where the result is undefined."""
    return (
        frost_with_elevation(frost, stations.dropna(subset="elevation"))
        .groupBy("obs_year")
        .agg(
            safe_corr(F.col("elevation"), F.col("frost_days")).alias(
                "elevation_frost_corr"
            )
        )
        .dropna(subset="elevation_frost_corr")
    )


def frost_spells(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive frost days with its length and minimum temperature. A missing date ends a run."""
    temperature = null_if_missing(F.col("temp_c"))
    frost_days = (
        readings.groupBy("station_id", "obs_date")
        .agg(
            F.max(temperature).alias("max_temp_c"),
            F.min(temperature).alias("min_temp_c"),
        )
        .filter(F.col("max_temp_c") < 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    spell_id = F.unix_date("obs_date") - F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        frost_days.withColumn("_spell", spell_id)
        .groupBy("station_id", "_spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("spell_days"),
            F.min("min_temp_c").alias("lowest_temp_c"),
        )
        .drop("_spell")
    )


def hourly_gaps(readings: DataFrame, longer_than_hours: int = 24) -> DataFrame:
    """Find outages between each station's consecutive temperature readings.

    An outage cannot fit inside a bucket of ``longer_than_hours``, so only a bucket's first and last hour are shuffled.
    """
    if longer_than_hours < 1:
        raise ValueError("an outage is longer than one hour at least")
    epoch_hour = F.unix_date("obs_date").cast("long") * 24 + F.col("obs_hour")
    buckets = (
        readings.filter(null_if_missing(F.col("temp_c")).isNotNull())
        .groupBy("station_id", F.floor(epoch_hour / longer_than_hours))
        .agg(F.min(epoch_hour).alias("_first"), F.max(epoch_hour).alias("_last"))
    )
    lagged = buckets.withColumn(
        "_before",
        F.lag("_last").over(Window.partitionBy("station_id").orderBy("_first")),
    )
    epoch = F.date_from_unix_date(F.lit(0))
    gaps = lagged.select(
        "station_id",
        timestamp_at_hour(epoch, F.col("_before")).alias("last_before"),
        timestamp_at_hour(epoch, F.col("_first")).alias("first_after"),
        (F.col("_first") - F.col("_before")).alias("gap_hours"),
    )
    return gaps.filter(F.col("gap_hours") > longer_than_hours)


# A frost calendar holds three bitmaps per station and year: days with any reading, with one below 0 °C and with one
# at or above 0 °C. Calendars merge by bitwise OR, so updates are idempotent and order-independent, and a
# late-arriving warm reading retracts a frost day without reprocessing history.
CALENDAR_COLUMNS = [
    f"{kind}_{word}" for kind in ("seen", "cold", "warm") for word in _WORDS
]


def frost_calendars(readings: DataFrame) -> DataFrame:
    """Build a frost calendar per station and year. Uses a single aggregation, so it also supports streaming input."""
    conditions = {
        "seen": F.lit(True),
        "cold": F.col("_is_cold"),
        "warm": ~F.col("_is_cold"),
    }
    bitmasks = [
        _day_bitmask(condition & (F.col("_word") == word)).alias(f"{kind}_{word}")
        for kind, condition in conditions.items()
        for word in _WORDS
    ]
    return _day_bits(readings).groupBy(*STATION_YEAR).agg(*bitmasks)


def combine_calendars(calendars: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge calendars per station and year with bitwise OR, using ``aggregates`` for any additional columns."""
    merged_bitmasks = [F.bit_or(name).alias(name) for name in CALENDAR_COLUMNS]
    return calendars.groupBy(*STATION_YEAR).agg(*merged_bitmasks, *aggregates)


def with_day_counts(calendars: DataFrame) -> DataFrame:
    """Add ``observed_days`` and ``frost_days`` to calendars."""
    observed_days = sum(F.bit_count(f"seen_{word}") for word in _WORDS)
    frost_days = sum(
        _count_frost(F.col(f"cold_{word}"), F.col(f"warm_{word}")) for word in _WORDS
    )
    return calendars.withColumns(
        {
            "observed_days": observed_days.cast("long"),
            "frost_days": frost_days.cast("long"),
        }
    )
