"""Document fingerprints that allow recovering the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's paragraph digests.
Each digest is hashed to one cell in each of three rows; a cell stores the count of its digests, their XOR and the XOR
of their checksums. Subtracting two tables cancels the shared digests. The difference is decoded by *peeling*: a digest
is read from a pure cell (one with a single digest) and removed from its other cells, which may make those pure too.

One table can decode about 30 differences. When peeling stalls, the digests are recursively partitioned into four tables
by their next two bits, so the sketch size scales with the size of the difference rather than the size of the text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.llm.corpus import text_or_empty
from skyalmanac.plans.columns import let
from skyalmanac.plans.lineage import stored
from skyalmanac.plans.parallel import task_count

_ROWS = 3
_SLOT_BITS = 4
_WIDTH = 1 << _SLOT_BITS
CELLS = _ROWS * _WIDTH
_SPLIT_BITS = 2
_DIGEST_BITS = 64
_ENTRIES_SCHEMA = "array<struct<digest: bigint, sign: int>>"


def _split_lines(text: Column) -> Column:
    return F.split(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (non-blank lines), or an empty array for null."""
    paragraphs = F.filter(_split_lines(text), lambda line: line.rlike(r"\S"))
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _entry(digest: Column, sign: Column) -> Column:
    return F.struct(digest.alias("digest"), sign.alias("sign"))


def _cell_mask(digest: Column) -> Column:
    """Return a bitmask of the cells that a digest hashes to."""
    slots = [
        F.pmod(F.xxhash64(digest, F.lit(row)), F.lit(_WIDTH)).cast("int") + row * _WIDTH
        for row in range(_ROWS)
    ]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), slot) for slot in slots]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _remove_entries(cells: Column, entries: Column) -> Column:
    """Remove the entries from their cells. Removing an entry with sign -1 inserts its digest."""

    def remove_entry(cell: Column, entry: Column) -> Column:
        digests = cell["digests"].bitwiseXOR(entry["digest"])
        checksums = cell["checksums"]
        return _cell(
            cell["count"] - entry["sign"],
            digests,
            checksums.bitwiseXOR(_checksum(entry["digest"])),
        )

    def update_cells(entries_with_mask: Column) -> Column:
        def get_cell_entries(index: Column) -> Column:
            return F.filter(
                entries_with_mask,
                lambda entry: F.getbit(entry["mask"], index) == F.lit(1).cast("byte"),
            )

        return F.transform(
            cells,
            lambda cell, index: F.aggregate(
                get_cell_entries(index), cell, remove_entry
            ),
        )

    return let(
        F.transform(
            entries, lambda entry: entry.withField("mask", _cell_mask(entry["digest"]))
        ),
        update_cells,
    )


def sketch(digests: Column) -> Column:
    """Build an IBLT from an array of distinct digests."""
    zero = F.lit(0).cast("long")
    empty_cells = F.array_repeat(_cell(F.lit(0), zero, zero), CELLS)
    nullable_cells = empty_cells.cast(
        "array<struct<count: int, digests: bigint, checksums: bigint>>"
    )
    return _remove_entries(
        nullable_cells, F.transform(digests, lambda digest: _entry(digest, F.lit(-1)))
    )


def to_fingerprint(cells: Column) -> Column:
    """Serialize an IBLT as comma-separated cells of three hexadecimal numbers each. Empty cells are left blank."""

    def serialize_cell(cell: Column) -> Column:
        hex_fields = F.concat_ws(
            ":", *[F.hex(cell[field]) for field in ("count", "digests", "checksums")]
        )
        return F.when(cell["count"] == 0, "").otherwise(hex_fields)

    return F.array_join(F.transform(cells, serialize_cell), ",")


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize an IBLT from the output of :func:`to_fingerprint`."""

    def parse_hex(cell: Column, position: int) -> Column:
        return F.coalesce(
            F.conv(F.split_part(cell, F.lit(":"), F.lit(position)), 16, -10).cast(
                "long"
            ),
            F.lit(0),
        )

    cells = F.split(fingerprint, ",")
    return F.transform(
        cells,
        lambda c: _cell(parse_hex(c, 1).cast("int"), parse_hex(c, 2), parse_hex(c, 3)),
    )


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. It is equal for texts with the same set of paragraphs, such as null and empty."""
    return documents.withColumn(
        "fingerprint", to_fingerprint(sketch(paragraph_digests(text_or_empty())))
    )


def subtract(old: Column, new: Column) -> Column:
    """Return the IBLT of the symmetric difference of two IBLTs. Digests found only in ``new`` count as -1."""

    def subtract_cells(a: Column, b: Column) -> Column:
        digests = a["digests"].bitwiseXOR(b["digests"])
        checksums = a["checksums"].bitwiseXOR(b["checksums"])
        return _cell(a["count"] - b["count"], digests, checksums)

    return F.zip_with(old, new, subtract_cells)


def peel(cells: Column) -> Column:
    """Decode an IBLT difference into ``removed`` and ``added`` digests; ``complete`` is true if all were recovered."""

    def make_state(table: Column, decoded: Column, is_stalled: Column) -> Column:
        return F.struct(
            table.alias("cells"), decoded.alias("found"), is_stalled.alias("stuck")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksums"] == _checksum(cell["digests"])
        )

    def peel_once(acc: Column, _: Column) -> Column:
        def update_state(entries: Column) -> Column:
            peeled = make_state(
                _remove_entries(acc["cells"], entries),
                F.concat(acc["found"], entries),
                F.lit(False),
            )
            return F.when(F.size(entries) > 0, peeled).otherwise(
                acc.withField("stuck", F.lit(True))
            )

        pure_entries = F.transform(
            F.filter(acc["cells"], is_pure),
            lambda cell: _entry(cell["digests"], cell["count"]),
        )
        return F.when(acc["stuck"], acc).otherwise(
            let(F.array_distinct(pure_entries), update_state)
        )

    def finalize(acc: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return F.filter(acc["found"], lambda entry: entry["sign"] == sign)["digest"]

        is_complete = F.forall(
            acc["cells"], lambda cell: (cell["count"] == 0) & (cell["checksums"] == 0)
        )
        return F.struct(
            is_complete.alias("complete"),
            get_digests(1).alias("removed"),
            get_digests(-1).alias("added"),
        )

    # Every step that makes progress permanently empties a cell, so CELLS steps are enough.
    steps = F.sequence(F.lit(1), F.lit(CELLS))
    return F.aggregate(
        steps,
        make_state(cells, F.array().cast(_ENTRIES_SCHEMA), F.lit(False)),
        peel_once,
        finalize,
    )


def _split_by_digest_bits(df: DataFrame, shift: int) -> DataFrame:
    """Split each row into one row per bucket, bucketing its digests by the bits starting at ``shift``."""
    fanout = 1 << _SPLIT_BITS

    def get_bucket(side: str, bucket: int) -> Column:
        return F.filter(
            side,
            lambda digest: F.shiftright(digest, shift).bitwiseAND(fanout - 1) == bucket,
        ).alias(side)

    return df.select(
        "pair",
        F.inline(
            F.array(
                *[
                    F.struct(get_bucket("old", i), get_bucket("new", i))
                    for i in range(fanout)
                ]
            )
        ),
    )


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Diff the ``old`` and ``new`` :func:`paragraph_digests` of each ``pair``, which must be a unique key.

    The first attempt subtracts the two fingerprints; each retry processes only the buckets that failed to decode.
    Null digest arrays are treated as empty. Returns ``pair``, the sorted ``removed`` and ``added`` digests, the number
    of ``cells`` used, and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """
    empty = F.array().cast("array<bigint>")
    pending = pairs.select(
        "pair",
        F.coalesce("old", empty).alias("old"),
        F.coalesce("new", empty).alias("new"),
    )
    is_incomplete = ~F.col("outcome.complete")
    decoded_dfs = []
    for shift in range(0, _DIGEST_BITS, _SPLIT_BITS):
        # Peeling is far more expensive than the input size suggests, so set the partition count explicitly.
        peeled = pending.repartition(task_count(pairs.sparkSession)).select(
            "*",
            peel(subtract(sketch(F.col("old")), sketch(F.col("new")))).alias("outcome"),
        )
        retry = F.when(is_incomplete, F.struct("old", "new")).alias("retry")
        peeled = stored(
            peeled.select("pair", F.size("old").alias("paragraphs"), "outcome", retry)
        )
        decoded_dfs.append(
            peeled.filter(~is_incomplete).select(
                "pair", "paragraphs", "outcome.removed", "outcome.added"
            )
        )
        if peeled.filter(is_incomplete).isEmpty():
            break
        pending = _split_by_digest_bits(
            peeled.filter(is_incomplete).select("pair", "retry.*"), shift
        )

    changes = [
        F.sort_array(F.flatten(F.collect_list(side))).alias(side)
        for side in ("removed", "added")
    ]
    totals = [
        F.sum("paragraphs").alias("paragraphs"),
        (F.count("*") * CELLS).alias("cells"),
    ]
    jaccard = F.try_divide(
        F.col("paragraphs") - F.size("removed"), F.col("paragraphs") + F.size("added")
    )
    diffs = (
        reduce(DataFrame.unionByName, decoded_dfs)
        .groupBy("pair")
        .agg(*changes, *totals)
    )
    return diffs.select(
        "pair",
        "removed",
        "added",
        "cells",
        F.coalesce(jaccard, F.lit(1.0)).alias("likeness"),
    )


def changed_paragraphs(versions: DataFrame) -> DataFrame:
    """Return the paragraphs found in only one of ``old_text`` and ``new_text`` for each ``pair``, a unique key.

    Returns ``pair``, the ``change`` (``removed`` or ``added``), the ``paragraph`` and its 1-based ``line_no`` in the
    version that contains it. Moved paragraphs are not reported; changed ones are reported once per occurrence. Null
    text is treated as empty, and null is a valid key. Other input columns are ignored.
    """
    keyed = versions.select(F.struct("pair").alias("pair"), "old_text", "new_text")
    digest_cols = {
        side: paragraph_digests(F.col(f"{side}_text")) for side in ("old", "new")
    }
    diffs = compare_versions(keyed.withColumns(digest_cols)).unpivot(
        "pair", ["removed", "added"], "change", "digests"
    )
    changes = diffs.select("pair", "change", F.explode("digests").alias("digest"))

    texts = keyed.toDF("pair", "removed", "added").unpivot(
        "pair", ["removed", "added"], "change", "text"
    )
    lines = texts.select(
        "pair",
        "change",
        F.posexplode(_split_lines(F.col("text"))).alias("place", "paragraph"),
    )
    changed_lines = lines.withColumn("digest", F.xxhash64("paragraph")).join(
        changes, changes.columns, "left_semi"
    )
    return changed_lines.select(
        "pair.pair", "change", "paragraph", (F.col("place") + 1).alias("line_no")
    )
