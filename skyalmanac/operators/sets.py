"""Set operations on DataFrames. Both inputs must have the same columns, and comparisons are null-safe.

Each operator starts from one aggregation over both inputs, so duplicates are combined before the shuffle and each input
is scanned once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.plans.parallel import task_count

COPIES_PER_RUN = 100_000


def range_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Return the integers from ``first`` to ``last`` inclusive, as column ``x``."""
    return spark.range(first, last + 1).toDF("x")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_occurrences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence counts ``in_a`` and ``in_b``."""
    tagged = union_all(
        a.withColumn("_is_a", F.lit(True)), b.withColumn("_is_a", F.lit(False))
    )
    is_a = F.col("_is_a")
    return tagged.groupBy(*a.columns).agg(
        F.count_if(is_a).alias("in_a"), F.count_if(~is_a).alias("in_b")
    )


def membership() -> Column:
    """Classify a row from :func:`count_occurrences` as ``both``, ``a_only`` or ``b_only``."""
    return (
        F.when(F.col("in_b") == 0, "a_only")
        .when(F.col("in_a") == 0, "b_only")
        .otherwise("both")
    )


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows present in either input."""
    return union_all(a, b).distinct()


def set_intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the distinct rows present in both inputs."""
    return count_occurrences(a, b).filter(membership() == "both").select(*a.columns)


def _repeat(df: DataFrame, num_copies: Column, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and replicate each row ``num_copies`` times, spreading large counts across tasks."""
    starts = F.explode(
        F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_RUN))
    ).alias("_start")
    runs = df.select(*columns, num_copies.alias("_copies"), starts)
    shuffled = runs.repartition(task_count(df.sparkSession))
    run_length = F.least(F.col("_copies") - F.col("_start"), F.lit(COPIES_PER_RUN))
    return shuffled.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), run_length))
    ).drop("_copies", "_start", "_copy")


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the rows of ``a`` absent from ``b``, keeping duplicates. A single match in ``b`` removes all copies."""
    return _repeat(
        count_occurrences(a, b).filter(membership() == "a_only"),
        F.col("in_a"),
        *a.columns,
    )


def both_differences(
    a: DataFrame, b: DataFrame, names: tuple[str, str] = ("a", "b")
) -> DataFrame:
    """Return the symmetric difference, keeping duplicates. ``only_in`` names the input each row comes from."""
    side = (
        F.when(membership() == "a_only", names[0]).otherwise(names[1]).alias("only_in")
    )
    return _repeat(
        count_occurrences(a, b).filter(membership() != "both"),
        F.col("in_a") + F.col("in_b"),
        side,
        *a.columns,
    )


def bounded_cross_join(
    df: DataFrame, values: DataFrame, max_values: int = 10_000
) -> DataFrame:
    """Cross join ``df`` with a small table of ``values``, such as the years on record.

    ``values`` is counted first and rejected if it exceeds ``max_values`` rows, because a cross join of two large tables
    does not scale. It is then sent to the tasks as one array via a scalar subquery, so ``df`` is not shuffled.
    """
    if values.limit(max_values + 1).count() > max_values:
        raise ValueError(f"cannot pair rows with more than {max_values} values")
    values_array = values.agg(F.collect_list(F.struct(*values.columns))).scalar()
    return df.withColumn("_values", values_array).select(
        *df.columns, F.inline("_values")
    )
