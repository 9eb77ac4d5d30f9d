"""Arbitrary-precision integer products. Spark's decimals are limited to 38 digits and its ``product`` is a double."""

import decimal
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VALUES_PER_SHARD = 4096


def _multiply(powers: Iterable[tuple[str, int]]) -> str:
    """Return a product of powers as a decimal string, multiplying pairwise to keep operands similar in size.

    Unlike ``int``, ``Decimal`` multiplies and formats millions of digits in near-linear time.
    """
    context = decimal.Context(
        prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, traps=[decimal.Inexact]
    )
    factors = [
        context.power(decimal.Decimal(base), exponent) for base, exponent in powers
    ] or [decimal.Decimal(1)]
    while len(factors) > 1:
        unpaired = factors[len(factors) // 2 * 2 :]
        factors = [*map(context.multiply, factors[::2], factors[1::2]), *unpaired]
    return format(factors[0], "f") if factors[0] else "0"


@F.pandas_udf(StringType())
def _product_of_powers(bases: pd.Series, exponents: pd.Series) -> pd.Series:
    products = [
        _multiply(zip(base, exponent.tolist()))
        for base, exponent in zip(bases, exponents)
    ]
    return pd.Series(products, dtype=object)


def _multiply_groups(powers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate rows of ``digits``, ``exponent`` and ``factor_count`` into one such row per group.

    A single factor, such as the product of a group's only shard, is not sent to the Python UDF.
    """
    grouped = powers.groupBy(*by).agg(
        F.coalesce(F.sum("factor_count"), F.lit(0)).alias("factor_count"),
        F.collect_list(
            F.when(F.col("digits").isNotNull(), F.struct("digits", "exponent"))
        ).alias("_powers"),
    )
    is_single_factor = F.col("_powers.exponent") == F.array(F.lit(1))
    udf_input = F.when(is_single_factor, F.array()).otherwise(F.col("_powers"))
    product = _product_of_powers(udf_input["digits"], udf_input["exponent"])
    digits = (
        F.when(is_single_factor, F.get("_powers.digits", 0))
        .otherwise(product)
        .alias("digits")
    )
    return grouped.select(*by, "factor_count", digits, F.lit(1).alias("exponent"))


def column_product(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``factor_count`` and exact product as the string ``product_digits``. Nulls are ignored.

    Duplicate factors are counted before the shuffle and raised to a power. The powers are multiplied in shards by value
    range, so a group's final task receives only partial products, whose combined length is about that of the result.
    """
    factor_counts = df.groupBy(*by, column).agg(F.count(column).alias("factor_count"))
    powers = factor_counts.select(
        *by,
        F.floor(F.col(column) / VALUES_PER_SHARD).alias("_shard"),
        "factor_count",
        F.col(column).cast("string").alias("digits"),
        F.col("factor_count").alias("exponent"),
    )
    products = _multiply_groups(_multiply_groups(powers, [*by, "_shard"]), by)
    return products.select(*by, "factor_count", F.col("digits").alias("product_digits"))


def approximate_product(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``product`` as a double, or 1 with no factors. Overflows to infinity beyond 308 digits."""
    return df.groupBy(*by).agg(
        F.coalesce(F.product(column), F.lit(1.0)).alias("product")
    )
