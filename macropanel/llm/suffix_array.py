"""Per-task logic for suffix array deduplication: split texts at anchors and find repeats within an anchor group."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)

# Sentinel for the preceding byte at the start of a segment, or when an interval's suffixes follow different bytes.
_DIVERSE = -1


class Segment(NamedTuple):
    """A byte string that occurs ``copies`` times in the corpus, with its anchor at offset ``lead``."""

    data: bytes
    lead: int
    copies: int


class Suffix(NamedTuple):
    """A suffix starting at ``offset`` in the segment at index ``segment``. ``before`` is the preceding byte."""

    data: bytes
    segment: int
    offset: int
    before: int
    copies: int


def split_at_anchors(
    text: bytes, length: int, anchor_length: int
) -> dict[tuple[bytes, int], list[int]]:
    """Split a text into overlapping segments and return the start offsets of each distinct ``(data, lead)``.

    The anchor (minimizer) of a ``length``-byte window is the ``anchor_length``-byte substring whose leading bytes
    have the smallest hash, with ties going to the leftmost. A segment is a run of windows with the same anchor. Each
    window therefore belongs to exactly one segment, and equal windows have equal anchors at the same relative offset.
    """
    n_positions = len(text) - anchor_length + 1
    n_candidates = length - anchor_length + 1
    prefixes = np.ndarray(
        n_positions, "<u8", text + bytes(8), strides=(1,)
    ) & np.uint64(256 ** min(8, anchor_length) - 1)
    minimizers = prefixes * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        n_positions, dtype=np.uint64
    )
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared = n_compared + step
    starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
    segments = defaultdict(list)
    for (start, next_start), anchor in zip(
        pairwise([*starts, len(minimizers)]),
        (minimizers[starts] & _POSITION_MASK).tolist(),
    ):
        segments[text[start : next_start - 1 + length], anchor - start].append(start)
    return segments


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP) in bytes."""
    size = min(len(first), len(second))
    return (
        size
        - (
            (int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])).bit_length()
            + 7
        )
        // 8
    )


def find_left_diverse_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, Sequence[Suffix]]]:
    """Yield ``(length, occurrences)`` for each maximal repeat in a suffix array, innermost intervals first.

    Traverses the LCP interval tree bottom-up in a single pass using a stack. An interval's prefix cannot be
    extended to the right, so it is maximal if it is also left-diverse: its suffixes do not all follow the same byte.
    """
    lcp = [
        common_prefix_length(left.data, right.data)
        for left, right in pairwise(suffixes)
    ]
    open_intervals = []
    for rank, (suffix, next_lcp) in enumerate(zip(suffixes, [*lcp, 0])):
        depth = len(suffix.data)
        start = rank
        prev_byte = suffix.before
        copies = suffix.copies
        while True:
            if open_intervals and open_intervals[-1][0] == depth:
                _, start, other_prev_byte, other_copies = open_intervals.pop()
                prev_byte = prev_byte if prev_byte == other_prev_byte else _DIVERSE
                copies = copies + other_copies
            if depth <= next_lcp:
                break
            if depth >= min_length and copies > 1 and prev_byte == _DIVERSE:
                yield depth, suffixes[start : rank + 1]
            depth = max(next_lcp, open_intervals[-1][0] if open_intervals else 0)
        open_intervals.append((depth, start, prev_byte, copies))


def find_maximal_repeats(
    segments: Sequence[Segment], min_length: int
) -> Iterator[tuple[int, Sequence[Suffix]]]:
    """Yield the maximal repeats among distinct segments that share an anchor.

    Suffixes can share ``min_length`` bytes only if they start at the same distance before the anchor, so the suffix
    array is partitioned by distance. A partition is sorted only if some segments match for exactly that distance
    before the anchor, since every interval in the other partitions can be extended to the left.
    """
    reversed_prefixes = sorted(
        (segment.data[: segment.lead][::-1], index)
        for index, segment in enumerate(segments)
    )
    max_left_match = [segment.lead if segment.copies > 1 else 0 for segment in segments]
    distances = {segment.lead for segment in segments if segment.copies > 1}
    for (prefix_i, i), (prefix_j, j) in pairwise(reversed_prefixes):
        distances.add(match_length := common_prefix_length(prefix_i, prefix_j))
        max_left_match[i], max_left_match[j] = max(
            max_left_match[i], match_length
        ), max(max_left_match[j], match_length)
    for distance in sorted(distances):
        suffixes = [
            Suffix(
                data[offset:],
                index,
                offset,
                data[offset - 1] if offset else _DIVERSE,
                copies,
            )
            for index, (data, anchor_offset, copies) in enumerate(segments)
            if max_left_match[index] >= distance
            and len(data) - (offset := anchor_offset - distance) >= min_length
        ]
        yield from find_left_diverse_intervals(sorted(suffixes), min_length)
