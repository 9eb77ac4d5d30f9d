"""Sharding scheme that partitions merge targets to limit write amplification."""

import math
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_COLUMN = "shard"
# Target number of archive rows per hash bucket, across all years.
_ROWS_PER_BUCKET = 100_000_000
_SHARD_NAME_PATTERN = re.compile(r"b\d+of(\d+)(?:_y-?\d+for(\d+))?")


class Sharding(NamedTuple):
    """Partitioning by hash bucket of a key and, optionally, by a fixed-width range of years.

    A station's full history falls in one bucket, and one month of data for all stations falls in one year range.
    Each partition name, such as ``b3of8_y1990for10``, encodes the whole scheme, so the table is self-describing.
    """

    buckets: int = 8
    years: int = 10

    @classmethod
    def for_rows(cls, row_count: int) -> "Sharding":
        """Choose a scheme by size: few files for small tables, single years and bounded buckets for large ones."""
        num_buckets = math.ceil(row_count / _ROWS_PER_BUCKET)
        return cls(max(num_buckets, cls().buckets), 1) if num_buckets > 1 else cls()

    @classmethod
    def named(cls, shard_name: str) -> "Sharding":
        """Parse the sharding scheme from a partition name."""
        return cls(
            *[
                int(number)
                for number in _SHARD_NAME_PATTERN.fullmatch(shard_name).groups()
                if number
            ]
        )

    def shard(self, key_col: str, year_col: str | None = None) -> Column:
        """Build the column expression for a row's partition name."""
        parts = [
            F.lit("b"),
            F.pmod(F.xxhash64(key_col), F.lit(self.buckets)),
            F.lit(f"of{self.buckets}"),
        ]
        if year_col:
            parts += [
                F.lit("_y"),
                F.col(year_col) - F.pmod(year_col, F.lit(self.years)),
                F.lit(f"for{self.years}"),
            ]
        return F.concat_ws("", *parts)
