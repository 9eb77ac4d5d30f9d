"""Broadcast joins guarded by a row count, and salted joins for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.plans.columns import small_frame, unique_column_name
from skyalmanac.plans.lineage import checkpoint
from skyalmanac.plans.parallel import task_count

BROADCAST_ROWS = 200_000
PUSHED_KEYS = 200
# Salts are hash-partitioned, so several per task are needed to spread a key evenly.
_SALTS_PER_TASK = 3


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive query execution would only choose a broadcast after shuffling the other side of the join.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def join_selection(
    facts_df: DataFrame, selection_df: DataFrame, key: str, max_keys: int = PUSHED_KEYS
) -> DataFrame:
    """Inner join a large table to a selection of keys, such as the stations with a given name.

    A small selection is also pushed down as a scan filter, so that Parquet skips the row groups of all other keys.
    """
    selected_rows = selection_df.limit(max_keys + 1).collect()
    if len(selected_rows) > max_keys:
        return facts_df.join(selection_df, key)
    lookup_df = small_frame(
        facts_df.sparkSession, selected_rows, selection_df.schema.toDDL()
    )
    return facts_df.filter(F.col(key).isin([row[key] for row in selected_rows])).join(
        F.broadcast(lookup_df), key
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, spreading each key across partitions by ``salt``.

    Each row of ``lookup_df`` is replicated only for the salts that occur with its key. ``df`` is scanned twice.
    """
    num_salts = _SALTS_PER_TASK * task_count(df.sparkSession)
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt), F.lit(num_salts)))
    replicated_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow lookup table with few rows per key: broadcast it if small, otherwise use :func:`join_salted`."""
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, salt, how)
