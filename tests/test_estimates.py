"""Test that approximate queries stay within their error bounds, even when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyalmanac.operators import text, traffic
from skyalmanac.queries import climate, flights, texts
from skyalmanac.queries.lines_sql import POSITION_MESSAGES
from skyalmanac.queries.texts_sql import WORD_FREQUENCY
from tests.helpers import rows, run_sql


@pytest.fixture(params=["sample_root", "odd_root"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_aircraft_counts_within_error_bounds(spark, root):
    sql = f"""
        WITH timed AS (SELECT * FROM ({POSITION_MESSAGES}) WHERE hour_start IS NOT NULL)
        SELECT 'hour', hour_start, count(DISTINCT aircraft) FROM timed GROUP BY 2
        UNION ALL SELECT 'day', sent_date, count(DISTINCT aircraft) FROM timed GROUP BY 2
        UNION ALL SELECT 'all', min(sent_date), count(DISTINCT aircraft) FROM timed
    """
    exact_counts = {
        (grain, start): count for grain, start, count in run_sql(root, sql)[1]
    }
    estimates = {
        (grain, start): count
        for grain, start, count in rows(flights.approx_aircraft_counts(spark, root))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    messages_df = spark.range(300_000).selectExpr(
        "'3' AS msg_type",
        "hex(id % 200000) AS aircraft",
        "'2024/3/31' AS date_text",
        "concat(id div 100000, ':') AS time_text",
    )
    sketches_df = traffic.hourly_sketches(messages_df)
    register_bytes, header_bytes = 2**14, 40
    assert (
        max(len(sketch) for (sketch,) in rows(sketches_df, "sketch"))
        == register_bytes + header_bytes
    )
    estimates = {
        (grain, start): count
        for grain, start, count in rows(
            traffic.estimate_aircraft(sketches_df.union(sketches_df))
        )
    }
    hourly_counts = {
        ("hour", datetime(2024, 3, 31, hour)): 100_000 for hour in range(3)
    }
    assert estimates == pytest.approx(
        hourly_counts
        | {(grain, datetime(2024, 3, 31)): 200_000 for grain in ("day", "all")},
        rel=0.05,
    )


def test_approx_temperature_quantiles_within_error_bounds(spark, root):
    sql = """
        SELECT country_code, month(obs_date), list(obs_value ORDER BY obs_value)
        FROM daily_obs WHERE element_code = 'TMAX' GROUP BY ALL
    """
    groups = {
        (country, month): values for country, month, values in run_sql(root, sql)[1]
    }
    estimates = rows(climate.approx_temperature_quantiles(spark, root))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for country, month, count, *quantiles in estimates:
        values = groups[country, month]
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) / count <= probability + 0.01
            assert bisect_right(values, quantile) / count >= probability - 0.01


def assert_frequent_words(
    estimates: list[tuple], exact_counts: dict[str, int], min_share: float
) -> None:
    total = sum(exact_counts.values())
    assert {
        word for word, count in exact_counts.items() if count >= min_share * total
    } <= {word for word, *_ in estimates}
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= min_share / 2 * total
        assert abs(estimate - exact_counts[word]) <= min_share / 4 * total


def test_approx_frequent_words_within_error_bounds(spark, root):
    assert_frequent_words(
        rows(texts.approx_frequent_words(spark, root)),
        dict(run_sql(root, WORD_FREQUENCY)[1]),
        0.001,
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    common_word_id = F.floor(
        F.pow(F.lit(400), F.pmod(F.xxhash64("id"), F.lit(10_000)) / 10_000)
    )
    documents_df = spark.range(200_000, numPartitions=5).select(
        F.col("id").cast("string").alias("file_name"),
        F.format_string("rare%d common%d", "id", common_word_id).alias("full_text"),
    )
    estimates = rows(text.frequent_words(documents_df, min_share=0.005))
    assert len(estimates) > 10
    assert_frequent_words(
        estimates, dict(rows(text.word_frequency(documents_df))), 0.005
    )
