"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order on both sides.

    Words that occur exactly once on each side are anchors, and the longest chain of anchors in the same order is kept.
    The process repeats on the gaps between anchors, where more words become unique.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_span, right_span = gaps.pop()
        if anchors := longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(left, left_span),
                _index_word_positions(right, right_span),
            )
        ):
            pairs += anchors
            boundaries = [
                (left_span.start - 1, right_span.start - 1),
                *anchors,
                (left_span.stop, right_span.stop),
            ]
            inner_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            )
            for gap in inner_gaps:
                if all(gap) and all(
                    remaining_gap := _extend_anchor_matches(left, right, *gap, pairs)
                ):
                    gaps.append(remaining_gap)
    return sorted(pairs)


def _extend_anchor_matches(
    left: Sequence[str],
    right: Sequence[str],
    left_span: range,
    right_span: range,
    pairs: list[Pair],
) -> tuple[range, range]:
    """Append matches adjacent to the anchors at either end of a gap to `pairs`, and return the remaining gap."""
    while (
        left_span
        and right_span
        and left_span.start > 0
        and left[left_span[0]] == right[right_span[0]]
    ):
        pairs.append((left_span[0], right_span[0]))
        left_span = left_span[1:]
        right_span = right_span[1:]
    while (
        left_span
        and right_span
        and left_span.stop < len(left)
        and left[left_span[-1]] == right[right_span[-1]]
    ):
        pairs.append((left_span[-1], right_span[-1]))
        left_span = left_span[:-1]
        right_span = right_span[:-1]
    return left_span, right_span


def _index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    left: dict[str, list[int]], right: dict[str, list[int]]
) -> list[Pair]:
    """Return anchors sorted by left index. If every shared word repeats, use the rarest word's first occurrence."""
    shared = [
        (positions, right[word]) for word, positions in left.items() if word in right
    ]
    anchors = [
        (left_pos[0], right_pos[0])
        for left_pos, right_pos in shared
        if len(left_pos) == len(right_pos) == 1
    ]
    if anchors or not shared:
        return anchors
    left_pos, right_pos = min(shared, key=lambda pair: len(pair[0]) + len(pair[1]))
    return [(left_pos[0], right_pos[0])]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
