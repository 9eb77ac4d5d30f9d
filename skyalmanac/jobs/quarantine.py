"""Validate and count the lines of a delivery, and quarantine malformed lines."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyalmanac.plans.joins import BROADCAST_ROWS
from skyalmanac.plans.lineage import stored_meanwhile
from skyalmanac.plans.parallel import meanwhile
from skyalmanac.sources.formats import LineFormat
from skyalmanac.sources.tables import table_path, write_table
from skyalmanac.sources.text import SPLIT_KEY_COLUMNS, number_lines

logger = logging.getLogger(__name__)

OnError = Literal["quarantine", "fail"]


class DeliveryError(ValueError):
    """Raised when a delivery fails validation and ``on_error="fail"``."""


class MalformedLinesError(DeliveryError):
    """Raised when a delivery contains malformed lines."""


class MissingInputError(DeliveryError):
    """Raised when a delivery has no input for a required file type."""


class LineCounts(NamedTuple):
    lines_read: int = 0
    blank_lines: int = 0
    rejected_lines: int = 0


class ValidatedLines(NamedTuple):
    """A delivery's valid and malformed lines, both with line numbers, and its line counts."""

    accepted: DataFrame
    rejected: DataFrame
    counts: LineCounts


def quarantine_path(target: str, table: str) -> str:
    """Return the path storing the malformed lines of a table's latest delivery, with file names and line numbers."""
    return table_path(target, f"{table}_rejected")


@contextmanager
def judged(lines: DataFrame, line_format: LineFormat) -> Iterator[ValidatedLines]:
    """Read, validate and count all lines in a single pass, at the parallelism of the input scan.

    Accepted and rejected lines are staged as separate columns of a temporary table in the shared folder, so either can
    be read without scanning the other. The table exists until the context exits. The pass runs in the job's final
    stage, where Spark counts metrics exactly once even if tasks are retried. Missing line numbers are computed lazily
    from the staged table.
    """
    observation = Observation()
    status_col = F.col("_verdict")
    observed = lines.withColumn("_verdict", line_format.verdict()).observe(
        observation,
        F.count("*").alias("lines_read"),
        F.count_if(status_col == "blank").alias("blank_lines"),
        F.count_if(status_col == "rejected").alias("rejected_lines"),
    )
    text_columns = {
        name: F.when(status_col == name, F.coalesce("line_text", F.lit("")))
        for name in ("accepted", "rejected")
    }
    with stored_meanwhile(
        observed.withColumns(text_columns).drop("_verdict", "line_text")
    ) as staged:
        needs_line_numbers = "line_no" not in staged.columns
        can_broadcast = (
            needs_line_numbers
            and staged.select(SPLIT_KEY_COLUMNS).distinct().count() <= BROADCAST_ROWS
        )
        numbered = number_lines(staged, can_broadcast)
        line_dfs = [
            numbered.withColumn("line_text", F.col(name))
            .dropna(subset=name)
            .drop(*text_columns)
            for name in text_columns
        ]
        yield ValidatedLines(*line_dfs, LineCounts(**observation.get))


def _report_delivery_error(
    counts: LineCounts, line_format: LineFormat, path: str
) -> DeliveryError | None:
    """Log and return the delivery's validation error, if any."""
    error = None
    if not counts.lines_read:
        error = MissingInputError(
            f"no lines for {line_format.table} in files named {line_format.files}"
        )
        logger.warning("%s", error)
    elif counts.rejected_lines:
        error = MalformedLinesError(
            f"{counts.rejected_lines} of {counts.lines_read} lines are malformed; see {path}"
        )
        logger.info("%s", error)
    return error


@contextmanager
def checked(
    lines: DataFrame, line_format: LineFormat, path: str, on_error: OnError
) -> Iterator[ValidatedLines]:
    """Validate a delivery, write its malformed lines to ``path``, and warn if it is empty.

    With ``on_error="fail"``, empty or malformed input raises before the ``with`` block can modify any table.
    """
    if on_error not in get_args(OnError):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    with judged(lines, line_format) as validated:
        error = _report_delivery_error(validated.counts, line_format, path)
        should_fail = error is not None and on_error == "fail"
        rejected = validated.rejected.select("file_name", "line_no", "line_text").hint(
            "rebalance"
        )
        with meanwhile(lines.sparkSession, partial(write_table, rejected, path)):
            if not should_fail:
                yield validated
    if should_fail:
        raise error
