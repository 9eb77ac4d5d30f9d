"""Token-combination prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016) for a Jaccard threshold.

Tokens are sorted rarest first. A rare token is a signature by itself. A frequent token would generate too many
candidate pairs, so frequent tokens are partitioned into classes, and every ``k``-combination within a class is a
signature. A candidate that shares no signature with a set's prefix contains at most ``k - 1`` prefix tokens per class;
the number it must therefore be missing is the prefix's *coverage*. The prefix is extended until its coverage exceeds
the number of missing tokens the threshold allows, so two similar sets always share a signature.

The number of classes scales with the smaller set's size, keeping the combination count proportional to the token count.
"""

from collections.abc import Iterator

import numpy as np

from skyalmanac.llm import arrays

# Minimum number of sets a token must appear in to be combined into pairs and triples, respectively.
COMBINE_FROM = (32, 4096)


def _assign_token_classes(
    tokens: np.ndarray, counts: np.ndarray, scale: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's combination size ``k`` and class, for pairs of sets with at least ``scale`` tokens.

    The total coverage lost across classes is less than the required overlap, so the prefix always fits within the set.
    """
    coverage_budget = (scale * percent // 100) // (len(COMBINE_FROM) + 1)
    k = np.searchsorted(COMBINE_FROM, counts, "right") + 1
    num_classes = coverage_budget // np.maximum(k - 1, 1)
    k[num_classes == 0] = 1
    return k, tokens % np.maximum(num_classes, 1) * (len(COMBINE_FROM) + 2) + k


def _signatures_at_scale(
    tokens: np.ndarray, counts: np.ndarray, size: int, scale: int, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signature hashes for sorted tokens, with the prefix coverage before each signature's last token."""
    k, classes = _assign_token_classes(tokens, counts, scale, percent)
    by_class = np.argsort(classes, kind="stable")
    class_offsets = arrays.run_offsets(classes[by_class])
    class_start = np.repeat(class_offsets[:-1], np.diff(class_offsets))
    adds_coverage = np.zeros(len(tokens), bool)
    adds_coverage[by_class] = np.arange(len(tokens)) - class_start >= k[by_class] - 1
    prior_coverage = size - len(tokens) + np.cumsum(adds_coverage) - adds_coverage
    ends_signature = adds_coverage & (100 * (size - prior_coverage) >= percent * size)

    for length in np.unique(k[ends_signature]):
        indices = np.flatnonzero((ends_signature & (k == length))[by_class])
        hashes = tokens[by_class[indices]]
        coverage = prior_coverage[by_class[indices]]
        for _ in range(length - 1):
            num_choices = indices - class_start[indices]
            indices = arrays.concat_ranges(class_start[indices], num_choices)
            coverage = np.repeat(coverage, num_choices)
            hashes = (
                np.repeat(arrays.splitmix64_mix(hashes).view(np.int64), num_choices)
                + tokens[by_class[indices]]
            )
        yield hashes, coverage


def compute_signatures(
    tokens: np.ndarray, counts: np.ndarray, size: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct signatures and the *reach* of each, given its size and shared tokens.

    The reach is the maximum size of a matching set when this is the first signature the two sets share.
    """
    order = np.lexsort((tokens, np.frexp(counts)[1]))
    min_match_size = -(-size * percent // 100)
    signatures = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for bits in range(min_match_size.bit_length(), size.bit_length() + 1):
        signatures += _signatures_at_scale(
            tokens[order], counts[order], size, 1 << (bits - 1), percent
        )
    hashes, coverage = map(np.concatenate, zip(*signatures))
    order = np.lexsort((coverage, hashes))
    min_coverage_idx = order[arrays.run_offsets(hashes[order])[:-1]]
    return (
        hashes[min_coverage_idx],
        (size - coverage[min_coverage_idx]) * (100 + percent) // percent - size,
    )
