"""Minimal line windows: the shortest runs of lines that meet the minimum block length."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

Span = tuple[int, int]

_PRIME, _BASE = 2**64 - 59, 0x9E3779B97F4A7C15


def hash_line_windows(
    lines: Sequence[tuple[int, int]], min_chars: int
) -> list[tuple[int, int, int, int]]:
    """Return ``(start, end, hash, char_count)`` for each window over ``(hash, length)`` lines.

    A window is the shortest run of lines with at least ``min_chars`` characters that starts or ends
    at a given line. Any longer run is covered by the windows inside it, so two documents share a
    block only if they share windows that cover it. A rolling hash keeps long windows cheap.
    """
    char_offsets = list(accumulate((length for _, length in lines), initial=0))
    prefix_hashes = list(
        accumulate(lines, lambda acc, line: (acc * _BASE + line[0]) % _PRIME, initial=0)
    )
    spans = set()
    for boundary, offset in enumerate(char_offsets):
        if offset + min_chars <= char_offsets[-1]:
            spans.add((boundary, bisect_left(char_offsets, offset + min_chars)))
        if offset >= min_chars:
            spans.add((bisect_right(char_offsets, offset - min_chars) - 1, boundary))

    def compute_signed_hash(start: int, end: int) -> int:
        return (
            prefix_hashes[end] - prefix_hashes[start] * pow(_BASE, end - start, _PRIME)
        ) % _PRIME - 2**63

    return [
        (i, j, compute_signed_hash(i, j), char_offsets[j] - char_offsets[i])
        for i, j in sorted(spans)
    ]


def remove_nested_spans(spans: Iterable[Span]) -> list[Span]:
    """Return the spans that are not contained in another span, sorted by start."""
    outer_spans: list[Span] = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not outer_spans or end > outer_spans[-1][1]:
            outer_spans.append((start, end))
    return outer_spans
