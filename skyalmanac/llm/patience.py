"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], nodes[pile : pile + 1] = [pair[1]], [
            (pair, nodes[pile - 1] if pile else None)
        ]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(words: Sequence, span: range) -> dict:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text: Sequence, template: Sequence, text_span: range, template_span: range
) -> list[Pair]:
    """Return the positions of words unique on both sides, or else the first positions of the rarest shared words."""
    text_index = _index_word_positions(text, text_span)
    template_index = _index_word_positions(template, template_span)
    counts = {
        word: len(text_index[word]) + len(template_index[word])
        for word in text_index
        if word in template_index
    }
    min_count = min(counts.values(), default=0)
    return [
        (text_index[word][0], template_index[word][0])
        for word, count in counts.items()
        if count == min_count
    ]


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the position pairs of matching words, increasing in both sequences.

    The longest increasing subsequence of anchors is matched first. Each gap between anchors is narrowed by matching
    the equal words next to them, then aligned the same way; a word that repeats overall may be unique within a gap.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        while (
            0 <= text_lo < text_hi - 1
            and tmpl_lo < tmpl_hi - 1
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            pairs.append((text_lo, tmpl_lo))
        while (
            text_lo + 1 < text_hi < len(text)
            and tmpl_lo < tmpl_hi - 1
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        if anchors := longest_increasing_subsequence(
            _find_anchors(
                text, template, range(text_lo + 1, text_hi), range(tmpl_lo + 1, tmpl_hi)
            )
        ):
            pairs += anchors
            gaps += zip([(text_lo, tmpl_lo), *anchors], [*anchors, (text_hi, tmpl_hi)])
    return sorted(pairs)
