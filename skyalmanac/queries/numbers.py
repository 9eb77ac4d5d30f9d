"""Generic summary, filter, product and sampling queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.jobs import integers
from skyalmanac.operators import statistics
from skyalmanac.operators.climate import PRCP, TMIN, filter_elements
from skyalmanac.operators.products import column_product
from skyalmanac.plans.lineage import new_work_dir
from skyalmanac.sources.tables import read_table

DIVISORS = (5, 7)
COLDEST_DAYS = 22
SAMPLE_SIZE = 10
PREVIEW_ROWS = 5


def _read_daily_obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_obs").select(
        "station_id", "obs_date", "element_code", "obs_value"
    )


def _read_wet_days(spark: SparkSession, root: str) -> DataFrame:
    return (
        filter_elements(_read_daily_obs(spark, root), PRCP)
        .filter(F.col("obs_value") > 0)
        .drop("element_code")
    )


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Count the daily observations."""
    return statistics.row_count(_read_daily_obs(spark, root))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Compute the min, max, mean, count and sum of the daily observations per element."""
    return statistics.column_summary(
        _read_daily_obs(spark, root), "obs_value", by=["element_code"]
    )


def filter_divisible(spark: SparkSession, root: str) -> DataFrame:
    """Return the observations whose value is divisible by both 5 and 7."""
    return statistics.filter_divisible(
        _read_daily_obs(spark, root), "obs_value", DIVISORS
    )


def with_reciprocal(spark: SparkSession, root: str) -> DataFrame:
    """Return each wet day's precipitation and its reciprocal."""
    return statistics.with_reciprocal(_read_wet_days(spark, root), "obs_value")


def reciprocal_sum(spark: SparkSession, root: str) -> DataFrame:
    """Compute the reciprocal sum and harmonic mean of wet-day precipitation per station."""
    return statistics.reciprocal_sum(
        _read_wet_days(spark, root), "obs_value", by=["station_id"]
    )


def exact_product(spark: SparkSession, root: str) -> DataFrame:
    """Compute the exact product of the non-zero precipitation values per station and year."""
    factors = filter_elements(_read_daily_obs(spark, root), PRCP).select(
        "station_id",
        F.year("obs_date").alias("obs_year"),
        F.nullifzero("obs_value").alias("factor"),
    )
    return column_product(factors, "factor", by=["station_id", "obs_year"])


def smallest_values(spark: SparkSession, root: str) -> DataFrame:
    """Return the 22 lowest minimum temperatures on record."""
    return statistics.smallest_rows(
        filter_elements(_read_daily_obs(spark, root), TMIN).drop("element_code"),
        "obs_value",
        COLDEST_DAYS,
    )


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return the first five lines of the receiver logs."""
    return statistics.first_rows(
        read_table(spark, root, "message_lines"), PREVIEW_ROWS, ["file_name", "line_no"]
    )


def sample_rows(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Return a random sample of ten lines from the receiver logs."""
    return statistics.sample_rows(
        read_table(spark, root, "message_lines"),
        SAMPLE_SIZE,
        ["file_name", "line_no"],
        seed,
    )


def integer_set_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare two half-overlapping integer ranges, each sized by the line count of the receiver logs."""
    line_count = read_table(spark, root, "message_lines").count()
    ranges = (1, line_count), (line_count // 2, line_count // 2 + line_count)
    return integers.integer_set_report(
        spark, *ranges, new_work_dir(spark, "integer-sets"), DIVISORS
    )["members"]
