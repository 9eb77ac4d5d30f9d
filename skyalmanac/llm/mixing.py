"""Mix sources to target weights using deterministic hash-based sampling.

Every document has a fixed sampling hash, ``draw``. Each source is repeated in full as many times as fit its target, and
the remainder is filled with the documents whose hash is below a threshold. The threshold comes from a histogram of word
counts bucketed by hash prefix, refining only the bucket in which the budget runs out. Documents are never sorted or
shuffled, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyalmanac.llm.corpus import document_id, text_or_empty
from skyalmanac.plans.columns import unique_column_name
from skyalmanac.plans.joins import broadcast_if_small, join_lookup
from skyalmanac.plans.lineage import checkpoint, stored
from skyalmanac.plans.numbering import number_rows

Weights = Mapping[str | None, float] | Sequence[float]

WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BITS_PER_LEVEL = 12


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_id(), text_or_empty()), 64 - _DRAW_BITS
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def measure_documents(
    documents: DataFrame, seed: int = 0, size: Column | None = None
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` (word count by default) and sampling hash ``draw``."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD))
        if size is None
        else F.coalesce(size, F.lit(0))
    )
    return stored(
        documents.select(
            document_id(),
            "source",
            size.cast("long").alias("size"),
            _draw(seed).alias("draw"),
        )
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        lookup = F.map_from_arrays(
            F.lit(list(by_source)), F.lit(list(by_source.values()))
        ).cast("map<string, double>")
        source = F.col("origin.source")
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(lookup, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    cycle = F.lit([float(weight) for weight in weights])
    ranked = number_rows(sources, [F.col("origin.source").asc_nulls_last()], "rank")
    return ranked.withColumn(
        "weight", F.get(cycle, ((F.col("rank") - 1) % len(weights)).cast("int"))
    ).drop("rank")


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its ``max_repeats`` cap."""
    cap = F.col("source_size") * max_repeats
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = cap < F.col("weight") * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("full"),
            (
                F.sum("source_size") * budget
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.full <= num_capped or not totals.weight:
            break
        words_per_weight = totals.words / totals.weight
        num_capped = totals.full
    target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
    passes = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    columns = {"budget": F.lit(float(budget)), "target": target, "passes": passes}
    return sources.withColumns(columns).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )


def _build_histogram(df: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    buckets = df.groupBy(*keys, F.shiftright("draw", shift).alias("bucket"))
    return buckets.agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _find_sampling_thresholds(
    df: DataFrame, histogram: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash threshold whose sample is closest to ``rest`` words."""
    target_cols = ["origin", "budget", "rest"]
    buckets = histogram.join(
        targets.filter(F.col("rest") > 0).select(*target_cols), "origin"
    )
    words_before = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    ) - F.col("words")
    is_boundary = (F.col("rest") >= 0) & (F.col("rest") < F.col("words"))
    has_single_hash = F.col("lowest") == F.col("highest")
    threshold = F.col("lowest") + (2 * F.col("rest") >= F.col("words")).cast("long")

    threshold_dfs = []
    for shift in range(_DRAW_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries = checkpoint(
            buckets.withColumn("rest", F.col("rest") - words_before).filter(is_boundary)
        )
        threshold_dfs.append(
            boundaries.filter(has_single_hash).select(
                "origin", "budget", threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter(~has_single_hash).select(*target_cols, "bucket")
        if unresolved.isEmpty():
            break
        bucketed = df.withColumn("bucket", F.shiftright("draw", shift))
        boundary_docs = bucketed.join(
            broadcast_if_small(unresolved), ["origin", "bucket"]
        )
        buckets = _build_histogram(boundary_docs, target_cols, shift - _BITS_PER_LEVEL)
    return reduce(DataFrame.unionByName, threshold_dfs)


def plan_mix(
    doc_stats: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Build a sampling plan for each source and budget from the output of :func:`measure_documents`.

    A budget is a multiple of the total corpus size. ``weights`` is either a mapping from source to weight (default 0)
    or a sequence assigned round-robin to the sources in code point order. Null is a separate source and sorts last.
    Each source is included at most ``max_repeats`` times, so a budget may not be fully used; sources with no words are
    excluded. Rows with the same ID and text share a hash and are sampled as a group; a source deviates from its target
    by at most half the size of one such group.

    Returns ``source``, ``budget``, ``source_size``, ``target``, full ``passes`` and the partial pass's ``threshold``.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not budgets or min(*values, *budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs weights and budgets that are not negative, and max_repeats of 1 or more"
        )
    df = doc_stats.select(_source_join_key().alias("origin"), "size", "draw")
    histogram = checkpoint(
        _build_histogram(df, ["origin"], _DRAW_BITS - _BITS_PER_LEVEL)
    )
    sources = checkpoint(
        _assign_weights(
            histogram.groupBy("origin").agg(F.sum("words").alias("source_size")),
            weights,
        )
    )
    targets = reduce(
        DataFrame.unionByName,
        [_allocate_budget(sources, budget, max_repeats) for budget in set(budgets)],
    )
    plan = targets.join(
        _find_sampling_thresholds(df, histogram, targets), ["origin", "budget"], "left"
    ).fillna({"threshold": 0})
    return plan.select(
        "origin.source", "budget", "source_size", "target", "passes", "threshold"
    )


def _join_plan(
    df: DataFrame, plan: DataFrame, budget: float, plan_col: str, sampling_hash: Column
) -> DataFrame:
    """Join each row to the plan entry for its source, added as the struct column ``plan_col``.

    If there are too many sources to broadcast (e.g. web hosts), the join is salted with ``sampling_hash``.
    """
    join_key = unique_column_name(df, "origin")
    lookup = plan.filter(F.col("budget") == budget).select(
        _source_join_key().alias(join_key), F.struct("*").alias(plan_col)
    )
    return join_lookup(
        df.withColumn(join_key, _source_join_key()),
        lookup,
        join_key,
        salt=sampling_hash,
    ).drop(join_key)


def _copies(plan_entry: Column, sampling_hash: Column) -> Column:
    return (
        plan_entry["passes"] + (sampling_hash < plan_entry["threshold"]).cast("int")
    ).cast("int")


def count_copies(doc_stats: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``."""
    copies = _copies(F.col("line"), F.col("draw")).alias("copies")
    joined = _join_plan(doc_stats, plan, budget, "line", F.col("draw"))
    return joined.select(*doc_stats.columns, "line.source_size", "line.target", copies)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Sample and repeat the documents according to :func:`plan_mix`, preserving all input columns."""
    plan = plan_mix(measure_documents(documents, seed), weights, [budget], max_repeats)
    plan_col = unique_column_name(documents, "line")
    copy_col = unique_column_name(documents, "copy")
    repeated = F.explode(
        F.array_repeat(F.lit(0), _copies(F.col(plan_col), _draw(seed)))
    )
    return (
        _join_plan(documents, plan, budget, plan_col, _draw(seed))
        .withColumn(copy_col, repeated)
        .drop(plan_col, copy_col)
    )
