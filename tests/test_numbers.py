"""Tests for set operations, summary statistics, products and sampling."""

import decimal
import math
from collections import Counter, defaultdict

import pytest

from skyalmanac.jobs.integers import integer_set_report
from skyalmanac.operators import sets, statistics
from skyalmanac.operators.products import approximate_product, column_product
from skyalmanac.plans.columns import small_frame
from skyalmanac.queries.numbers import exact_product
from tests.helpers import rows, run_sql


def values(spark, *xs):
    return small_frame(spark, zip(xs), "x bigint")


def counted(df) -> Counter:
    return Counter(x for (x,) in rows(df))


def digits(number: int) -> str:
    return str(decimal.Decimal(number))


def test_integer_set_report_on_overlapping_ranges(spark, tmp_path):
    report = integer_set_report(spark, (1, 100), (50, 150), str(tmp_path))
    expected = {
        "intersection": range(50, 101),
        "union": range(1, 151),
        "a_only": range(1, 50),
        "b_only": range(101, 151),
    }
    for name, members in expected.items():
        assert run_sql(str(tmp_path), f'SELECT x FROM "{name}"')[1] == list(
            zip(members)
        )
    assert report["set_sizes"].first().asDict() == {
        name: len(members) for name, members in expected.items()
    }
    assert sorted(rows(report["members"].filter("is_multiple"), "x")) == [(35,), (70,)]
    assert report["reciprocal_sum"].first().reciprocal_sum == pytest.approx(
        5.187377517640, abs=1e-12
    )


def test_set_operations_handle_duplicates_and_nulls(spark):
    a = values(spark, 1, 1, 2, 2, None, None)
    b = values(spark, 2, 3, None)
    assert counted(sets.set_intersection(a, b)) == {2: 1, None: 1}
    assert counted(sets.set_union(a, b)) == {1: 1, 2: 1, 3: 1, None: 1}
    assert counted(sets.set_difference(a, b)) == {1: 2}
    assert counted(sets.set_difference(a, values(spark))) == counted(a)
    assert counted(sets.union_all(a, b, b)) == counted(a) + counted(b) + counted(b)


def test_set_difference_keeps_duplicates_and_splits_skewed_key(spark):
    num_duplicates = 5 * sets.COPIES_PER_RUN + 1
    difference_df = sets.set_difference(
        spark.range(num_duplicates).selectExpr("7L AS x"), values(spark, 1)
    )
    rows_per_partition = counted(difference_df.selectExpr("spark_partition_id()"))
    assert rows_per_partition.total() == num_duplicates and len(rows_per_partition) > 1


def test_bounded_cross_join_returns_all_pairs_and_enforces_limit(spark):
    a = sets.range_source(spark, 1, 100)
    b = sets.range_source(spark, 50, 150).toDF("y")
    assert sorted(rows(sets.bounded_cross_join(a, b))) == [
        (x, y) for x in range(1, 101) for y in range(50, 151)
    ]
    with pytest.raises(ValueError, match="more than 100 values"):
        sets.bounded_cross_join(a, b, max_values=100)


def test_summary_statistics(spark):
    multiples_df = statistics.filter_divisible(
        sets.range_source(spark, 1, 10_000), "x", [3, 5, 7]
    )
    assert rows(statistics.column_summary(multiples_df, "x")) == [
        (105, 9975, 5040.0, 95, 478_800)
    ]
    assert rows(statistics.column_summary(values(spark), "x")) == [
        (None, None, None, 0, None)
    ]
    assert rows(statistics.reciprocal_sum(values(spark, 0, 2, 2, None), "x")) == [
        (2, 1.0, 2.0)
    ]
    assert rows(statistics.smallest_rows(values(spark, 3, None, 1, 1), "x", 2)) == [
        (1, 1),
        (2, 1),
    ]
    with pytest.raises(ValueError):
        statistics.filter_divisible(multiples_df, "x", [0])


@pytest.mark.parametrize(
    "factors",
    [
        [],
        [None],
        [5, 0, -3],
        [-1, -1, -1],
        [10] * 50,
        list(range(50, 151)),
        [2**63 - 1, -(2**63)],
        list(range(1, 9000)),
    ],
    ids=lambda factors: f"{len(factors)} factors",
)
def test_column_product_is_exact(spark, factors):
    non_null = [factor for factor in factors if factor is not None]
    assert rows(column_product(values(spark, *factors), "x")) == [
        (len(non_null), digits(math.prod(non_null)))
    ]


def test_approximate_product(spark):
    assert rows(approximate_product(sets.range_source(spark, 50, 150), "x")) == [
        (pytest.approx(9.3926587233e199),)
    ]


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
def test_precipitation_products(spark, request, tables):
    root = request.getfixturevalue(tables)
    factors_by_key = defaultdict(list)
    sql = "SELECT station_id, year(obs_date), obs_value FROM daily_obs WHERE element_code = 'PRCP'"
    for *key, value in run_sql(root, sql)[1]:
        factors_by_key[tuple(key)] += [value] if value else []
    expected = [
        (*key, len(factors), digits(math.prod(factors)))
        for key, factors in factors_by_key.items()
    ]
    assert sorted(rows(exact_product(spark, root))) == sorted(expected)


def test_seeded_sample_is_independent_of_partitioning(spark):
    df = sets.range_source(spark, 1, 1000)
    sampled_rows = rows(statistics.sample_rows(df, 10, ["x"], seed=1))
    assert len(set(sampled_rows)) == 10
    assert (
        rows(statistics.sample_rows(df.repartition(7), 10, ["x"], seed=1))
        == sampled_rows
    )
    assert statistics.sample_rows(df.limit(3), 10, ["x"]).count() == 3


def test_sampling_is_uniform(spark):
    df = spark.range(1000, numPartitions=1).toDF("x")
    sampled_rows = rows(
        sets.union_all(
            *[statistics.sample_rows(df, 40, ["x"], seed) for seed in range(50)]
        )
    )
    for fraction, predicate in [
        (0.1, lambda x: x < 100),
        (0.5, lambda x: x % 2),
        (0.3, lambda x: x >= 700),
    ]:
        assert sum(predicate(x) for (x,) in sampled_rows) / len(
            sampled_rows
        ) == pytest.approx(fraction, abs=0.035)
