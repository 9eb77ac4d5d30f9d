"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on its links (edges).

Documents with identical shingle sets are collapsed into one set. Sets that share a signature of their token-combination
prefixes (:mod:`skyalmanac.llm.prefixes`) are candidates, and every edge is verified against the sets themselves. The
candidate pairs of a signature are never materialised, since a third of a corpus may be variants of one text:

1. Each member of a signature is compared with one *pivot*, which connects most clusters at linear cost.
2. Members that remain disconnected are packed into blocks of bounded size. Each pair of blocks sharing such a
   signature (a *tile*) is verified in one task, which returns only the edges needed to connect components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.llm import arrays, prefixes, shingles
from skyalmanac.llm.corpus import select_distinct_documents
from skyalmanac.operators.components import connected_components, min_reachable_nodes
from skyalmanac.plans.joins import join_salted
from skyalmanac.plans.lineage import prompt_shuffle_cleanup, stored, stored_meanwhile
from skyalmanac.plans.parallel import task_count

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_TOKENS = 1 << 18
_LEAST_SET_WEIGHT = 256
_TOKENS_PER_PRODUCT = 2048


def _is_similar(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _passes_length_filter(left: str, right: str) -> Column:
    return (F.col(f"{left}.size") <= F.col(f"{right}.reach")) & (
        F.col(f"{right}.size") <= F.col(f"{left}.reach")
    )


def _compute_signatures(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sets in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.chunk_slices(batch["tokens"], BLOCK_TOKENS)
    ):
        rows = zip(sets["tokens"], sets["counts"], sets["size"].to_pylist())
        signatures = [
            prefixes.compute_signatures(
                t.values.to_numpy(), c.values.to_numpy(), size, percent
            )
            for t, c, size in rows
        ]
        entries = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*signatures))), ["signature", "reach"]
        )
        offsets = arrays.offsets_of([len(hashes) for hashes, _ in signatures])
        yield sets.select(["set_id", "size", "tokens"]).append_column(
            "prefix", arrays.to_list_array(entries, offsets)
        )


def _build_sets_with_signatures(
    documents: DataFrame, doc_stats: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``set_id``, ``size``, ``tokens`` and ``prefix`` for distinct sets with enough shared tokens to match."""
    candidates = shingles.find_shared_tokens(documents, doc_stats, width, percent)
    schema = "set_id long, size long, tokens array<long>, prefix array<struct<signature: long, reach: long>>"
    with prompt_shuffle_cleanup(documents.sparkSession), stored_meanwhile(
        candidates
    ) as sets:
        repartitioned = sets.repartition(task_count(sets.sparkSession), "set_id")
        return stored(
            repartitioned.mapInArrow(partial(_compute_signatures, percent), schema)
        )


def _get_signature_members(sets: DataFrame) -> DataFrame:
    """Return each set's entry (``own``) per shared signature, with that signature's ``members`` count and ``pivot``."""
    entries = sets.select("set_id", "size", F.inline("prefix"))
    signatures = entries.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.max(
            F.struct(
                (F.col("reach") - F.col("size")).alias("slack"),
                "set_id",
                "size",
                "reach",
            )
        ).alias("pivot"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "any"
        ),
    )
    set_entries = entries.select(
        "signature", "set_id", F.struct("size", "reach").alias("own")
    )
    shared_entries = join_salted(
        set_entries, signatures.filter(F.col("members") > 1), "signature", salt="set_id"
    )
    return stored(
        shared_entries.filter(_passes_length_filter("own", "any")).drop("any")
    )


def _find_pivot_edges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the verified edges ``a``-``b`` between signature members and their pivots."""
    pairs = members.filter(_passes_length_filter("own", "pivot")).select(
        "set_id", F.col("pivot.set_id").alias("b")
    )
    pairs = stored(pairs.filter(F.col("set_id") != F.col("b")).distinct()).join(
        sets.drop("prefix"), "set_id"
    )
    pairs = join_salted(
        pairs, sets.drop("prefix").toDF("b", "b_size", "b_tokens"), "b", salt="set_id"
    )
    overlap = F.size(F.array_intersect("tokens", "b_tokens")).cast("long")
    edges = pairs.filter(_is_similar(overlap, F.col("size"), F.col("b_size"), percent))
    return edges.select(F.col("set_id").alias("a"), "b")


def _tiles(members: DataFrame, sets: DataFrame, block_tokens: int) -> DataFrame:
    """Build the block pairs (``left``, ``right``) that cover every candidate pair with a member flagged ``apart``.

    Each set is assigned to one block, based on its most frequent signature, so each pair of sets is in at most one tile.
    """
    blocking_key = F.struct(F.col("pivot.set_id").alias("pivot_id"), "apart").alias(
        "home"
    )
    keyed_sets = members.groupBy("set_id", "label").agg(
        F.max(F.struct("members", blocking_key))["home"].alias("home")
    )
    weights = sets.select(
        "set_id", F.greatest(F.size("tokens"), F.lit(_LEAST_SET_WEIGHT)).alias("weight")
    )
    keyed_sets = stored(keyed_sets.join(weights, "set_id"))
    block_counts = keyed_sets.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_tokens).alias("parts")
    )
    block_id = F.xxhash64("home", F.pmod("set_id", "parts")).alias("block")
    assignments = stored(
        join_salted(keyed_sets, block_counts, "home", salt="set_id").select(
            "set_id", "label", block_id
        )
    )

    bounds = [
        F.min("own.size").alias("size"),
        F.max("own.reach").alias("reach"),
        F.max("apart").alias("apart"),
    ]
    block_stats = (
        members.join(assignments, "set_id").groupBy("signature", "block").agg(*bounds)
    )
    matches = (
        block_stats.filter("apart")
        .alias("x")
        .join(block_stats.alias("y"), "signature")
        .filter(_passes_length_filter("x", "y"))
    )
    pairs = (
        matches.select(F.least("x.block", "y.block"), F.greatest("x.block", "y.block"))
        .toDF("a", "b")
        .distinct()
    )

    block_sets = F.collect_list(F.struct("label", "size", "tokens"))
    blocks = assignments.join(sets, "set_id").groupBy("block").agg(block_sets)
    tiles = pairs.join(blocks.toDF("a", "left"), "a").repartition(
        task_count(sets.sparkSession), "b"
    )
    return tiles.join(blocks.toDF("b", "right"), "b").select(
        "left", "right", (F.col("a") == F.col("b")).alias("same")
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a matrix with the number of tokens each left set shares with each right set."""
    tokens = [side.flatten().to_numpy() for side in (left, right)]
    common = np.intersect1d(*tokens)
    sides = []
    for side, side_tokens in zip((left, right), tokens):
        is_common = np.isin(side_tokens, common)
        rows = np.repeat(np.arange(len(side)), side.value_lengths())
        sides.append(
            (
                len(side),
                rows[is_common],
                np.searchsorted(common, side_tokens[is_common]),
            )
        )

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _TOKENS_PER_PRODUCT):
        width = min(_TOKENS_PER_PRODUCT, len(common) - start)
        incidence = []
        for num_sets, rows, columns in sides:
            in_chunk = (columns >= start) & (columns < start + width)
            incidence.append(np.zeros((num_sets, width), np.float32))
            incidence[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence[0] @ incidence[1].T).astype(np.int64)
    return overlap


def _compare_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """For each tile, yield the labels of its two blocks and an adjacency matrix that contains each edge once."""
    for batch in batches:
        for left, right, is_same_block in zip(
            batch["left"], batch["right"], batch["same"].to_pylist()
        ):
            # Each side is collected separately in arbitrary order; the upper triangle covers all pairs only if orders match.
            right = left if is_same_block else right
            (labels, sizes, tokens), (other_labels, other_sizes, other_tokens) = (
                left.values.flatten(),
                right.values.flatten(),
            )
            overlap = _intersection_sizes(tokens, other_tokens)
            is_edge = _is_similar(
                overlap, sizes.to_numpy()[:, None], other_sizes.to_numpy(), percent
            )
            yield labels, other_labels, (
                np.triu(is_edge, 1) if is_same_block else is_edge
            )


def _iter_verified_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile, yield the endpoint labels of its edges."""
    for labels, other_labels, is_edge in _compare_tiles(percent, batches):
        rows, columns = np.nonzero(is_edge)
        yield labels.to_numpy()[rows], other_labels.to_numpy()[columns]


def _emit_spanning_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for a, b in _iter_verified_edges(percent, batches):
        labels, endpoints = np.unique(
            np.concatenate([a[a != b], b[a != b]]), return_inverse=True
        )
        yield pa.record_batch(
            {
                "a": labels,
                "b": labels[min_reachable_nodes(*np.split(endpoints, 2), len(labels))],
            }
        )


def _emit_all_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"a": a, "b": b})
        for a, b in _iter_verified_edges(percent, batches)
    )


def _count_linked_rows(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield its count of linked rows and its component's smallest set id within that tile.

    Labels are structs of ``set_id`` and ``copies``.
    """
    for left, right, is_edge in _compare_tiles(percent, batches):
        rows, columns = np.nonzero(is_edge)
        if not len(rows):
            continue
        ids, copies = (
            field.to_numpy() for field in pa.concat_arrays([left, right]).flatten()
        )
        counts = np.concatenate(
            [is_edge @ copies[len(left) :], copies[: len(left)] @ is_edge]
        )
        unique_ids, nodes = np.unique(ids, return_inverse=True)
        roots = unique_ids[
            min_reachable_nodes(
                nodes[rows], nodes[len(left) + columns], len(unique_ids)
            )
        ][nodes]
        yield pa.record_batch({"set_id": ids, "n_links": counts, "root": roots}).filter(
            counts > 0
        )


def _compute_tile_link_counts(
    documents: DataFrame,
    doc_stats: DataFrame,
    width: int,
    percent: int,
    block_tokens: int,
) -> DataFrame:
    """Verify every candidate pair and return ``set_id``, ``n_links`` and ``root`` per tile and linked set."""
    sets = _build_sets_with_signatures(documents, doc_stats, width, percent)
    copies = doc_stats.groupBy("set_id").agg(F.count("*").alias("copies"))
    labels = copies.select(
        "set_id",
        F.struct("set_id", "copies").alias("label"),
        F.lit(True).alias("apart"),
    )
    tiles = _tiles(
        _get_signature_members(sets).join(labels, "set_id"), sets, block_tokens
    )
    return tiles.mapInArrow(
        partial(_count_linked_rows, percent), "set_id long, n_links long, root long"
    )


def _sum_link_counts(doc_stats: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Return the per-row ``n_links`` for each ``set_id``, summing links to other sets and to rows of the same set."""
    duplicate_counts = doc_stats.groupBy("set_id").agg(F.count("*") - 1)
    return (
        tile_counts.drop("root")
        .union(duplicate_counts)
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _label_connected_components(
    sets: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Assign each ``set_id`` the ``label`` of its connected component."""

    def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
        merged = join_salted(
            labels,
            connected_components(edges).toDF("label", "root"),
            "label",
            "set_id",
            "left",
        )
        return stored(
            merged.select("set_id", F.coalesce("root", "label").alias("label"))
        )

    members = _get_signature_members(sets)
    labels = merge_labels(
        sets.select("set_id", F.col("set_id").alias("label")),
        _find_pivot_edges(members, sets, percent),
    )

    labelled = members.filter(F.col("members") > 2).join(labels, "set_id")
    is_pivot = F.col("set_id") == F.col("pivot.set_id")
    non_pivot_label = F.when(~is_pivot, F.col("label"))
    signatures = labelled.groupBy("signature").agg(
        F.max(F.when(is_pivot, F.col("label"))).alias("pivot_label"),
        (F.min(non_pivot_label) != F.max(non_pivot_label)).alias("is_open"),
    )
    unresolved = join_salted(
        labelled.filter(~is_pivot),
        signatures.filter("is_open"),
        "signature",
        salt="set_id",
    )
    unresolved = stored(
        unresolved.withColumn("apart", ~F.col("label").eqNullSafe(F.col("pivot_label")))
    )
    if unresolved.isEmpty():
        return labels
    tiles = _tiles(unresolved, sets, block_tokens)
    return merge_labels(
        labels,
        tiles.mapInArrow(partial(_emit_spanning_edges, percent), "a long, b long"),
    )


def _compute_shingle_stats(documents: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the threshold must be 1 to 100 percent"
        )
    return shingles.compute_shingle_stats(documents, width)


def _doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")


def near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``percent``.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words is one
    shingle; a null or blank text has no shingles and no links. ``block_tokens`` only limits the work per task.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id, null if all its ids are null), ``kept`` (whether this is that document) and ``text_hash``.
    """
    doc_stats = _compute_shingle_stats(documents, width, percent)
    labels = _label_connected_components(
        _build_sets_with_signatures(documents, doc_stats, width, percent),
        percent,
        block_tokens,
    )
    sets = (
        doc_stats.groupBy("set_id")
        .agg(F.min(_doc_id_sort_key()).alias("first"))
        .join(labels, "set_id", "left")
    )
    sets = stored(sets.withColumn("label", F.coalesce("label", "set_id")))
    representatives = join_salted(
        sets,
        sets.groupBy("label").agg(F.min("first").alias("leader")),
        "label",
        salt="set_id",
    )
    joined = join_salted(
        doc_stats,
        representatives.select("set_id", "leader"),
        "set_id",
        _doc_id_sort_key(),
        "left",
    )
    representative = F.coalesce("leader", _doc_id_sort_key())
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == _doc_id_sort_key()).alias("kept"),
        "text_hash",
    )


def find_similar_sets(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join, returning each row's ``doc_id`` and ``set_id``, and each edge ``a``-``b`` between sets once.

    Unlike the groups, the edge list grows quadratically with the size of a near-duplicate cluster.
    """
    doc_stats = _compute_shingle_stats(documents, width, percent)
    sets = _build_sets_with_signatures(documents, doc_stats, width, percent)
    members = _get_signature_members(sets).withColumns(
        {"label": F.col("set_id"), "apart": F.lit(True)}
    )
    edges = _tiles(members, sets, block_tokens).mapInArrow(
        partial(_emit_all_edges, percent), "a long, b long"
    )
    return doc_stats.select("doc_id", "set_id"), edges


def count_links_per_document(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it, including exact duplicates.

    A null or blank text has no links. Links are counted within tiles without materialising an edge list, but each
    cluster is still compared block by block, which :func:`near_duplicate_groups` can mostly avoid.
    """
    doc_stats = _compute_shingle_stats(documents, width, percent)
    totals = _sum_link_counts(
        doc_stats,
        _compute_tile_link_counts(documents, doc_stats, width, percent, block_tokens),
    )
    joined = join_salted(doc_stats, totals, "set_id", _doc_id_sort_key(), "left")
    return joined.select("doc_id", "n_links").fillna({"n_links": 0})


def groups_with_link_counts(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` in one pass over the full join.

    The groups match :func:`near_duplicate_groups`, and the counts match :func:`count_links_per_document`.
    """
    doc_stats = _compute_shingle_stats(documents, width, percent)
    tile_counts = stored(
        _compute_tile_link_counts(documents, doc_stats, width, percent, block_tokens)
    )
    labels = connected_components(
        tile_counts.select("set_id", "root").toDF("a", "b")
    ).toDF("set_id", "label")
    sets = (
        doc_stats.groupBy("set_id")
        .agg(F.min("doc_id").alias("first"))
        .join(_sum_link_counts(doc_stats, tile_counts), "set_id")
    )
    sets = stored(
        sets.join(labels, "set_id", "left").withColumn(
            "label", F.coalesce("label", "set_id")
        )
    )
    representatives = join_salted(
        sets,
        sets.groupBy("label").agg(F.min("first").alias("leader")),
        "label",
        salt="set_id",
    )
    joined = join_salted(
        doc_stats,
        representatives.select("set_id", "leader", "n_links"),
        "set_id",
        _doc_id_sort_key(),
        "left",
    )
    component_id = F.coalesce("leader", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, "n_links"
    ).fillna({"n_links": 0})


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns."""
    return select_distinct_documents(
        documents, near_duplicate_groups(documents, width, percent).filter("kept")
    )
