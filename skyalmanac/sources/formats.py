"""Base class for line-based file formats."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyalmanac.functions.strings import slice_chars, is_blank
from skyalmanac.plans.columns import compute_once
from skyalmanac.sources.schemas import column_names
from skyalmanac.sources.text import UTF8, read_lines


@dataclass(frozen=True)
class LineFormat(ABC):
    """A file format whose lines are parsed into the rows of one typed table.

    Every line is a header, blank, malformed or well-formed. ``files`` is the file name glob. To read a fixed-width
    variant with different field positions, subclass the format and override ``layout``.
    """

    table: ClassVar[str]
    archive: ClassVar[str]
    layout: ClassVar[dict[str, tuple[int, int | None]]] = {}
    header_lines: ClassVar[int] = 0

    files: str = "*"
    encoding: str = UTF8

    @abstractmethod
    def is_well_formed(self) -> Column:
        """Check whether ``line_text`` matches the format. The result is never null."""

    @abstractmethod
    def convert(self, lines: DataFrame) -> DataFrame:
        """Parse well-formed lines into rows with the table's columns, preserving the input columns."""

    def is_header(self) -> Column:
        """Check whether a line is a header rather than data."""
        return (
            F.col("line_no") <= self.header_lines if self.header_lines else F.lit(False)
        )

    def verdict(self) -> Column:
        """Classify each line as ``header``, ``accepted``, ``blank`` or ``rejected`` (malformed)."""
        status = F.when(self.is_header(), "header").when(
            self.is_well_formed(), "accepted"
        )
        return status.when(is_blank(F.col("line_text")), "blank").otherwise("rejected")

    def expected_name(self) -> str:
        """Return the name to report when no matching files are found."""
        return self.files

    def field(self, name: str) -> Column:
        """Extract a fixed-width field as a raw string."""
        return slice_chars(F.col("line_text"), *self.layout[name])

    def read(
        self, spark: SparkSession, source: str, numbered: bool = True
    ) -> DataFrame:
        """Read this format's raw lines from a file, glob, directory or archive."""
        return read_lines(
            spark,
            source,
            self.archive,
            self.files,
            self.encoding,
            numbered or self.header_lines > 0,
        )

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Filter to well-formed data lines, leaving them unparsed."""
        flagged_lines = compute_once(
            lines.filter(~self.is_header()), _is_well_formed=self.is_well_formed()
        )
        return flagged_lines.filter("_is_well_formed").drop("_is_well_formed")

    def table_rows(self, valid_lines: DataFrame) -> DataFrame:
        """Parse well-formed lines and select only the table's columns."""
        return self.convert(valid_lines).select(*column_names(self.table))

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines into table rows, skipping headers and lines that are not well-formed."""
        return self.table_rows(self.accepted(lines))

    def ingest(self, spark: SparkSession, source: str) -> DataFrame:
        """Read a source into typed rows, skipping headers and lines that are not well-formed."""
        return self.records(self.read(spark, source))
