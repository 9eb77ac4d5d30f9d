"""Test encounter detection on dense synthetic traffic against a brute-force comparison of all messages."""

import random

from skyalmanac.operators import states
from skyalmanac.queries import flights, flights_sql
from tests.helpers import assert_matches_sql, make_lines_df, physical_plan


def test_detects_encounters_in_dense_traffic_without_shuffling_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(states, "_POINTS_PER_ROW", 3, raising=False)
    rng, lines = random.Random(4), []
    for center_lat, center_lon, spread, num_aircraft in [
        (50, 8, 1, 60),
        (0, 180, 0.6, 30),
        (89.7, 0, 0.3, 20),
        (-30, -70, 0.01, 3),
    ]:
        for _ in range(300):
            time = f"{rng.choice([7, 9])}:0{rng.randrange(4)}:{rng.randrange(60):02}"
            lat = center_lat + rng.uniform(-spread, spread)
            lon = center_lon + rng.uniform(-spread, spread)
            position = (
                f"{rng.randrange(40_000)},,,{lat:.5f},{(lon + 180) % 360 - 180:.5f}"
            )
            lines.append(
                f"MSG,3,1,1,A{center_lon}-{rng.randrange(num_aircraft)},1,2024/03/30,{time},,,,{position},,,,,,"
            )
    make_lines_df(spark, lines).write.parquet(str(tmp_path / "message_lines.parquet"))

    encounters_df = flights.aircraft_encounters(spark, str(tmp_path))
    post_join_plan, *joins = physical_plan(encounters_df).split("Join ")
    assert len(joins) == 1 and "partial_min" in post_join_plan.rpartition("Exchange")[2]
    assert_matches_sql(encounters_df, str(tmp_path), flights_sql.AIRCRAFT_ENCOUNTERS)
