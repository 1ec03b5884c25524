"""Patience diff for finding the common blocks of two sequences."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, groupby, pairwise

Match = tuple[int, int]


def find_blocks_by_min_weight(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    weights: Sequence[int],
    min_weight: int,
) -> list[tuple[int, int]]:
    """Return (start, end) in ``left`` for common blocks with a total weight of at least ``min_weight``.

    A single alignment preserves order, so it misses blocks that have moved or are repeated in
    ``left``. Each remaining run of shared items that meets ``min_weight`` is realigned separately.
    """
    right_items = set(right)
    prefix_sums = list(accumulate(weights, initial=0))

    def filter_by_weight(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return [
            (a, b) for a, b in ranges if prefix_sums[b] - prefix_sums[a] >= min_weight
        ]

    def find_shared_runs(start: int, end: int) -> list[tuple[int, int]]:
        runs = groupby(range(start, end), key=lambda index: left[index] in right_items)
        return [
            (run[0], run[-1] + 1)
            for run in (list(run) for is_shared, run in runs if is_shared)
        ]

    result, pending = [], [(0, len(left))]
    while pending:
        start, end = pending.pop()
        blocks = [
            (start + a, start + a + n)
            for a, _, n in find_common_blocks(left[start:end], right)
        ]
        result += filter_by_weight(blocks)
        boundaries = [(start, start), *(filter_by_weight(blocks) or blocks), (end, end)]
        for (_, gap_start), (gap_end, _) in pairwise(boundaries):
            pending += filter_by_weight(find_shared_runs(gap_start, gap_end))
    return sorted(result)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return each aligned block as (start in ``left``, start in ``right``, length).

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of items unique on both sides anchors the alignment, and the gaps are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        positions = _index_positions(left, left_start, left_end), _index_positions(
            right, right_start, right_end
        )
        if anchors := _longest_increasing_subsequence(_anchor_candidates(*positions)):
            matches += anchors
            boundaries = pairwise(
                [(left_start - 1, right_start - 1), *anchors, (left_end, right_end)]
            )
            gaps += [
                (a + 1, next_a, b + 1, next_b)
                for (a, b), (next_a, next_b) in boundaries
            ]
    indexed_matches = enumerate(sorted(matches))
    runs = groupby(
        indexed_matches, key=lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    return [(*block[0][1], len(block)) for block in (list(run) for _, run in runs)]


def _index_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for index in range(start, end):
        positions[items[index]].append(index)
    return positions


def _anchor_candidates(left_positions: dict, right_positions: dict) -> list[Match]:
    """Pair the positions of items unique on both sides; if there are none, pair occurrences in order."""
    shared = [
        (indices, right_positions[item])
        for item, indices in left_positions.items()
        if item in right_positions
    ]
    unique = [(a, b) for a, b in shared if len(a) == len(b) == 1]
    return sorted(match for a, b in unique or shared for match in zip(a, b))


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence whose right-side positions also increase, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
