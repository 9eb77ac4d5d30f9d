"""Neighbour cell expansion on a 3D grid, which turns a distance search into an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.functions.geo import AXES


def with_neighbour_cells(
    df: DataFrame, output_col: str, cell: Column, min_offset: int, max_offset: int
) -> DataFrame:
    """Replicate each row for every cell ``min_offset`` to ``max_offset`` from ``cell`` per axis, as ``output_col``."""
    offset_cols = {axis: f"_step_{axis}" for axis in AXES}
    for offset_col in offset_cols.values():
        df = df.withColumn(
            offset_col, F.explode(F.sequence(F.lit(min_offset), F.lit(max_offset)))
        )
    neighbour = F.struct(
        *[
            (cell[axis] + F.col(offset_col)).alias(axis)
            for axis, offset_col in offset_cols.items()
        ]
    )
    return df.withColumn(output_col, neighbour).drop(*offset_cols.values())
