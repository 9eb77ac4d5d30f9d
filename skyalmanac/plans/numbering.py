"""Row numbering and top-N selection without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.plans.joins import broadcast_if_small
from skyalmanac.plans.lineage import checkpoint, stored

Ordering = Sequence[Column | str]


def _partition_offset(group_cols: Sequence[str], partition_col: str) -> Column:
    """Count the rows in the preceding partitions of the same group, given partition sizes in ``_size``."""
    return F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(partition_col)
    ) - F.col("_size")


def sort_into_partitions(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort globally and add each row's partition ID (``_piece``) and position (``_position``).

    Range partition boundaries come from a random sample, so the result is checkpointed to keep it stable.
    """
    position_exprs = {
        "_piece": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_exprs))


def number_sorted_rows(
    sorted_df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number the output of :func:`sort_into_partitions` from 1, restarting for each group.

    ``group_cols`` must be the leading sort columns.
    """
    sizes_df = sorted_df.groupBy(*group_cols, "_piece").agg(
        F.count("*").alias("_size"), F.min("_position").alias("_first")
    )
    offset = _partition_offset(group_cols, "_piece") - F.col("_first") + 1
    offsets_df = sizes_df.select(*group_cols, "_piece", offset.alias("_shift"))
    # Without groups there is only one offset per partition, so broadcasting is safe.
    offsets_df = (
        broadcast_if_small(offsets_df) if group_cols else F.broadcast(offsets_df)
    )
    data_cols = [
        column for column in sorted_df.columns if column not in ("_piece", "_position")
    ]
    row_number = F.col("_position") + F.col("_shift")
    return sorted_df.join(offsets_df, [*group_cols, "_piece"]).select(
        row_number.alias(output_col), *data_cols
    )


def number_rows(
    df: DataFrame, order_by: Ordering, output_col: str = "list_no"
) -> DataFrame:
    """Sort the rows and prepend a column of consecutive row numbers starting at 1."""
    return number_sorted_rows(sort_into_partitions(df, order_by), output_col)


def number_by_position(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Number each group's rows from 1, ordered by an integer that is unique in the group, such as a line number.

    Rows are ranked in blocks of ``block_size`` positions, then offset by the sizes of the preceding blocks.
    The ranks are materialized, so ``df`` is computed once. The grouping columns must not be null.
    """
    block_keys = [*group_cols, "_block"]
    df = df.withColumn("_block", F.floor(F.col(position_col) / block_size))
    ranked_df = stored(
        df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*block_keys).orderBy(position_col)),
        )
    )
    sizes_df = ranked_df.groupBy(*block_keys).agg(F.count("*").alias("_size"))
    offsets_df = sizes_df.select(
        *block_keys, _partition_offset(group_cols, "_block").alias("_shift")
    ).filter(F.col("_shift") > 0)
    row_number = F.col(output_col) + F.coalesce("_shift", F.lit(0))
    return (
        ranked_df.join(offsets_df, block_keys, "left")
        .withColumn(output_col, row_number)
        .drop("_block", "_shift")
    )


def top_rows(
    df: DataFrame, order_by: Ordering, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, with their rank as ``list_no``.

    In both cases Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    if n < 0:
        raise ValueError(f"a list cannot have {n} rows")
    if not group_cols:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, row_number.alias("list_no"), *other_cols).filter(
        F.col("list_no") <= n
    )
