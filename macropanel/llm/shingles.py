"""Word shingle hashing, and blocking keys that similar shingle sets are guaranteed to share."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _partition_bits(max_diff: int) -> int:
    """Return the bit count that gives more than 1.5 partitions per differing shingle, with 2^bits partitions."""
    return ((3 * max_diff + 1) // 2).bit_length()


def blocking_keys(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(level, n_extra, keys)`` for each size level at which a non-empty set could have a match.

    Each level splits the hash range into equal partitions, and a key hashes all the set's shingles in one partition.
    Similar sets differ in at most d shingles, and therefore in at most d partitions. If each emits keys for its
    d + 1 + n_extra largest partitions, they share more than ``n_extra`` keys at the smaller set's level. A key
    combines several shingles from across the text, so unrelated texts rarely collide, even in a large corpus.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_diff = len(shingles) * (denominator - numerator) // numerator
    smallest_match_max_diff = (
        math.ceil(len(shingles) * threshold) * (denominator - numerator) // numerator
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    for level in range(
        _partition_bits(smallest_match_max_diff), _partition_bits(max_diff) + 1
    ):
        n_partitions = 2**level
        sizes = np.bincount(
            (shingles >> np.uint64(1) >> np.uint64(63 - level)).astype(np.int64),
            minlength=n_partitions,
        )
        n_extra = n_partitions // 8
        largest = np.argsort(-sizes, kind="stable")[
            : min(max_diff, 2 * (n_partitions - 1) // 3) + 1 + n_extra
        ]
        ends = np.cumsum(sizes)[largest]
        keys = (
            prefix_sums[ends]
            - prefix_sums[ends - sizes[largest]]
            + (largest + n_partitions).astype(np.uint64) * _HASH_MULTIPLIER
        )
        yield level, n_extra, keys.view(np.int64)
