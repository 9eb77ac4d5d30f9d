"""Generic DataFrame aggregations, filters and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.plans.numbering import Ordering, top_rows


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def column_summary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a column's min, max, mean, count and sum. With no values, the count is 0 and the rest are null."""
    return df.groupBy(*by).agg(
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
        F.avg(column).alias("avg_value"),
        F.count(column).alias("value_count"),
        F.sum(column).alias("value_sum"),
    )


def filter_divisible(df: DataFrame, column: str, divisors: Sequence[int]) -> DataFrame:
    """Keep rows where ``column`` is a multiple of every divisor."""
    if 0 in divisors:
        raise ValueError("0 is not a divisor")
    for divisor in divisors:
        df = df.filter(F.col(column) % divisor == 0)
    return df


def with_reciprocal(df: DataFrame, column: str) -> DataFrame:
    """Add a ``reciprocal`` column equal to ``1 / column``, or null where the value is 0."""
    return df.withColumn("reciprocal", F.try_divide(F.lit(1.0), F.col(column)))


def reciprocal_sum(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, sum of reciprocals and harmonic mean of a column's non-zero values."""
    count = F.count("reciprocal")
    total = F.sum("reciprocal")
    return (
        with_reciprocal(df, column)
        .groupBy(*by)
        .agg(
            count.alias("value_count"),
            total.alias("reciprocal_sum"),
            F.try_divide(count, total).alias("harmonic_mean"),
        )
    )


def smallest_rows(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest values, ranked in ``list_no``. The other columns break ties, in order."""
    tiebreak_cols = [name for name in df.columns if name != column]
    return top_rows(df.filter(F.col(column).isNotNull()), [column, *tiebreak_cols], k)


def first_rows(df: DataFrame, n: int = 1, order_by: Ordering = ()) -> DataFrame:
    """Return the first ``n`` rows as a preview. The result is non-deterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_rows(
    df: DataFrame, n: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer.

    Selects the rows with the smallest hashes of ``seed`` and ``key_cols``, which must form a unique key. The sample
    is therefore independent of partitioning and task retries.
    """
    return first_rows(df, n, [F.xxhash64(F.lit(seed), *key_cols), *key_cols])
