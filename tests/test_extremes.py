"""Tests for yearly extremes on series with gaps, and for the plan's sort and window counts. All rows are synthetic."""

import random
import re
from datetime import date, timedelta

from skyalmanac.queries import climate, climate_sql
from tests.helpers import assert_matches_sql, physical_plan, rows
from tests.odd_tables import KEMPTEN, SUMMIT, TWIN, observation_row, write_tables


def test_daily_rows_are_sorted_at_most_twice_and_not_recomputed_for_final_sort(
    spark, odd_root
):
    plan_nodes = re.findall(
        r"\+- (\w+)", physical_plan(climate.climate_extremes(spark, odd_root))
    )[::-1]
    post_explode_nodes = plan_nodes[plan_nodes.index("Generate") :]
    pre_aggregate_nodes = post_explode_nodes[
        : post_explode_nodes.index("HashAggregate")
    ]
    assert (
        pre_aggregate_nodes.count("Sort") <= 2
        and pre_aggregate_nodes.count("Window") <= 3
    )
    assert plan_nodes[-3:] == ["Exchange", "Exchange", "Sort"]


def test_spells_in_series_with_gaps_and_duplicates(spark, tmp_path):
    rng, obs = random.Random(3), []
    for station in (KEMPTEN, TWIN, SUMMIT):
        for day in (date(2000, 1, 1) + timedelta(offset) for offset in range(12 * 365)):
            is_heat_wave = (
                day.toordinal() % 211 < 8 or abs((day - date(2005, 1, 1)).days) <= 4
            )
            values = {
                "TMAX": rng.randrange(20) + 100 * is_heat_wave,
                "PRCP": rng.choice([0] * 9 + [-1, 9, 10, 250]),
            }
            for element, value in values.items():
                obs += [observation_row(station, day, element, value)] * rng.choice(
                    [0, 2] + [1] * 18
                )
    rng.shuffle(obs)
    root = write_tables(tmp_path, {"daily_obs": obs})
    report_df = climate.climate_extremes(spark, root)
    assert_matches_sql(report_df, root, climate_sql.CLIMATE_EXTREMES)
    assert rows(report_df) == sorted(rows(report_df)) and any(
        row.warm_spell_days for row in report_df.collect()
    )


def test_handles_null_keys_null_values_and_int_max(spark, tmp_path):
    def make_row(station, day, element, value):
        return station, *[None] * 5, day, element, value

    int_max = 2**31 - 1
    days = [date(2023, 12, 29) + timedelta(offset) for offset in range(5)]
    obs = [
        make_row(station, day, "PRCP", value)
        for station, value in ((None, 0), (KEMPTEN, int_max))
        for day in days
    ] * 2
    obs += [
        make_row(KEMPTEN, None, "TMAX", 5),
        make_row(KEMPTEN, days[0], None, 5),
        make_row(SUMMIT, days[0], "TMAX", None),
    ]
    obs += [make_row(TWIN, days[0], "TMAX", 5), make_row(TWIN, days[0], "PRCP", None)]
    assert rows(
        climate.climate_extremes(spark, write_tables(tmp_path, {"daily_obs": obs}))
    ) == [
        (None, 2023, None, None, 0.0, None, 3),
        (None, 2024, None, None, 0.0, 0.0, 2),
        (KEMPTEN, 2023, None, None, int_max / 10, None, 0),
        (KEMPTEN, 2024, None, None, int_max / 10, 5 * int_max / 10, 0),
        (TWIN, 2023, 0, 0, None, None, None),
    ]
