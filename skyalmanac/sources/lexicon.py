"""Parser for lexicon files with one ``language,word`` entry per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.functions.strings import strip
from skyalmanac.sources.text import read_lines


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Parse each trimmed line with exactly two fields into ``line_no`` and lowercase ``word`` and ``lang``.

    Individual fields are not trimmed, and entries are not deduplicated.
    """
    fields = F.split(strip(F.col("line_text")), ",")
    return lines.filter(F.size(fields) == 2).select(
        "line_no",
        F.lower(F.get(fields, 1)).alias("word"),
        F.lower(F.get(fields, 0)).alias("lang"),
    )


def ingest_lexicon(spark: SparkSession, source: str) -> DataFrame:
    """Read lexicon entries from a file or archive."""
    return parse_lexicon(read_lines(spark, source, "lexicon_lines"))
