"""Gap-based sessionization of events per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.functions.dates import to_epoch_seconds


def session_slots(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_s: int,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events into fixed time slots and assign each slot a 1-based session number.

    A slot spans the maximum allowed gap, so all of its events belong to the same session. Only a key's slots are
    shuffled to a single task, and their number is bounded by the time range regardless of the key's event count.

    The result has ``keys``, ``session_no``, ``first_time``, ``last_time`` and the ``aggregates``. Events with a null
    timestamp are assigned to session 0.
    """
    if max_gap_s < 1:
        raise ValueError("the longest pause must be at least one second")
    slot = F.floor(to_epoch_seconds(F.col(time_col)) / max_gap_s).alias("_slot")
    slots_df = events_df.groupBy(*keys, slot).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    gap_s = to_epoch_seconds(F.col("first_time")) - to_epoch_seconds(
        F.lag("last_time").over(window)
    )
    is_session_start = F.coalesce(gap_s > max_gap_s, F.col("first_time").isNotNull())
    flagged_df = slots_df.withColumn("_opens", is_session_start)
    return flagged_df.withColumn("session_no", F.count_if("_opens").over(window)).drop(
        "_slot", "_opens"
    )
