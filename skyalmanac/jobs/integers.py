"""Set operations and aggregations over two integer ranges."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.operators.sets import membership, range_source, count_occurrences
from skyalmanac.operators.statistics import reciprocal_sum, with_reciprocal
from skyalmanac.plans.lineage import checkpoint
from skyalmanac.sources.tables import write_tables


def integer_set_report(
    spark: SparkSession,
    a: tuple[int, int],
    b: tuple[int, int],
    target: str,
    divisors: Sequence[int] = (5, 7),
) -> dict[str, DataFrame]:
    """Compare two integer ranges, each given by its inclusive bounds.

    ``members`` lists every integer with its ``membership`` and, for integers in ``a``, its reciprocal and whether it
    is a multiple of all divisors. The intersection, union and both differences are written in ascending order, along
    with their ``set_sizes`` and the ``reciprocal_sum`` of ``a``.
    """
    if 0 in divisors:
        raise ValueError("0 is not a divisor")
    a_df = range_source(spark, *a)
    b_df = range_source(spark, *b)
    in_a = F.col("in_a") > 0
    members = with_reciprocal(count_occurrences(a_df, b_df), "x").select(
        "x",
        membership().alias("membership"),
        (in_a & (F.col("x") % math.lcm(*divisors) == 0)).alias("is_multiple"),
        F.when(in_a, F.col("reciprocal")).alias("reciprocal"),
    )
    # Sort once; the filters below preserve the order.
    members = checkpoint(members.orderBy("x"))
    membership_col = F.col("membership")
    set_filters = {
        "intersection": membership_col == "both",
        "union": F.lit(True),
        "a_only": membership_col == "a_only",
        "b_only": membership_col == "b_only",
    }
    report = {
        "members": members,
        **{
            name: members.filter(condition).select("x")
            for name, condition in set_filters.items()
        },
        "set_sizes": members.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in set_filters.items()
            ]
        ),
        "reciprocal_sum": reciprocal_sum(a_df, "x"),
    }
    return write_tables(report, target)
