"""Deduplicate passages across the corpus using Rabin-Karp hashes of word windows, keeping the first occurrence.

Each window is hashed modulo three primes. Two residues form its fingerprint and the third selects its bucket, so
the number of bits that must match grows with the corpus and the false positive rate is about 1 in 10^13 windows.
Windows are shuffled in compressed blocks, one row per block and bucket, at about ten bytes per window. Each block
is deduplicated locally first, which prevents frequent passages from skewing a bucket. Duplicates are then routed
the same way to a bucket keyed by document, where they are merged into intervals.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from macropanel.llm import columns
from macropanel.llm.batches import slice_batches
from macropanel.llm.workspace import Workspace
from macropanel.sizes import task_count

# The three largest primes below 2^32, and an arbitrary base for each.
_PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_BLOCKS_SCHEMA = "bucket int, windows binary"
_WINDOW_DTYPE = np.dtype(
    [
        ("fingerprint", "u8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("bucket", "i4"),
        ("is_repeat", "?"),
    ]
)


class RollingHash:
    """Polynomial rolling hash that computes each window's hash from two prefix sums in constant time."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._primes = np.array(_PRIMES, np.uint64)[:, None]
        self._powers = self._inverse_powers = np.ones((len(_PRIMES), 1), np.uint64)

    def _doubled(self, powers: np.ndarray, sign: int) -> np.ndarray:
        multipliers = [
            [pow(base, sign * powers.shape[1], prime)]
            for base, prime in zip(_BASES, _PRIMES)
        ]
        return np.hstack(
            [powers, powers * np.array(multipliers, np.uint64) % self._primes]
        )

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """Return hashes with one row per prime and one column per window. Requires at least one full window."""
        while self._powers.shape[1] < len(words):
            self._powers, self._inverse_powers = self._doubled(
                self._powers, 1
            ), self._doubled(self._inverse_powers, -1)
        word_hashes = (
            np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u4")
            .reshape(-1, 4)
            .T[: len(_PRIMES)]
        )
        prefix_sums = np.zeros((len(_PRIMES), len(words) + 1), np.uint64)
        np.cumsum(
            word_hashes * self._inverse_powers[:, : len(words)] % self._primes,
            axis=1,
            out=prefix_sums[:, 1:],
        )
        window_sums = (
            prefix_sums[:, self._window :] - prefix_sums[:, : -self._window]
        ) % self._primes
        return (
            window_sums * self._powers[:, self._window - 1 : len(words)] % self._primes
        )


def _pack(windows: np.ndarray) -> bytes:
    """Serialize windows as byte planes, which compress well because all fields except the fingerprint vary slowly."""
    return zstandard.compress(
        windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.copy(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _WINDOW_DTYPE.itemsize, -1
    )
    return planes.T.copy().view(_WINDOW_DTYPE).ravel()


def _find_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return the indices of unmarked windows whose hash also occurs at an earlier corpus position."""
    unmarked = np.flatnonzero(~windows["is_repeat"])
    order = unmarked[np.argsort(windows["fingerprint"][unmarked])]
    matches_next = np.diff(windows["fingerprint"][order]) == 0
    if not matches_next.any():
        return order[:0]
    candidate_indices = order[np.r_[matches_next, False] | np.r_[False, matches_next]]
    sort_keys = [
        windows[field][candidate_indices]
        for field in ("start", "variant", "doc", "bucket", "fingerprint")
    ]
    candidate_indices = candidate_indices[np.lexsort(sort_keys)]
    candidates = windows.take(candidate_indices)
    is_first = np.r_[
        True,
        (np.diff(candidates["fingerprint"]) != 0)
        | (np.diff(candidates["bucket"]) != 0),
    ]
    return candidate_indices[
        candidates != candidates[is_first].take(np.cumsum(is_first) - 1)
    ]


def _hash_block_windows(
    block: pa.RecordBatch, hasher: RollingHash, window: int, n_buckets: int
) -> np.ndarray:
    doc_ids, variants, hashes = [], [], []
    for doc_id, variant, text in zip(*(column.to_pylist() for column in block.columns)):
        if len(words := text.split()) >= window:
            doc_ids.append(doc_id)
            variants.append(variant)
            hashes.append(hasher(words))
    counts = [doc_hashes.shape[1] for doc_hashes in hashes]
    windows = np.zeros(sum(counts), _WINDOW_DTYPE)
    if hashes:
        high, low, bucket_hash = np.hstack(hashes)
        windows["fingerprint"], windows["bucket"] = high << np.uint64(
            32
        ) | low, bucket_hash % np.uint64(n_buckets)
        windows["doc"], windows["variant"] = np.repeat(doc_ids, counts), np.repeat(
            variants, counts
        )
        windows["start"] = np.concatenate([np.arange(count) for count in counts])
    return windows


def _mark_duplicates(windows: np.ndarray, n_buckets: int) -> None:
    """Mark later occurrences as duplicates in place and reassign them to their document's bucket."""
    duplicates = _find_duplicate_windows(windows)
    windows["is_repeat"][duplicates], windows["fingerprint"][duplicates] = True, 0
    doc_hash = (windows["doc"][duplicates] ^ windows["variant"][duplicates]) * _BASES[0]
    windows["bucket"][duplicates] = doc_hash % _PRIMES[0] % n_buckets


@dataclass(frozen=True)
class _Routes:
    """Multi-stage shuffle plan. Bucket ids have ``hops`` digits in base ``radix``; each shuffle routes on one digit.

    Each block is split into at most ``radix`` parts, which stay large enough to compress at any bucket count.
    """

    radix: int
    hops: int

    @classmethod
    def plan(cls, n_buckets: int, fan_out: int) -> "_Routes":
        hops = max(1, math.ceil(math.log(n_buckets, fan_out)))
        return cls(math.ceil(n_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.radix**self.hops

    def deal(
        self, windows: np.ndarray, current_bucket: int, hop: int
    ) -> pa.RecordBatch:
        stride = self.radix**hop
        digits = (windows["bucket"] // stride % self.radix).astype(
            np.min_scalar_type(self.radix)
        )
        order = np.argsort(digits, kind="stable")
        unique_digits, starts = np.unique(digits[order], return_index=True)
        next_buckets = (
            current_bucket
            + (unique_digits.astype(np.int32) - current_bucket // stride % self.radix)
            * stride
        )
        parts = np.split(windows.take(order), starts)[1:]
        return pa.record_batch(
            {
                "bucket": next_buckets,
                "windows": pa.array(map(_pack, parts), pa.binary()),
            }
        )


def _unpack_blocks(blocks: pa.Table) -> np.ndarray:
    return np.concatenate([_unpack(packed.as_py()) for packed in blocks["windows"]])


def _hash_texts(
    texts: DataFrame, window: int, routes: _Routes, block_bytes: int
) -> DataFrame:
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash(window)
        for block in slice_batches(batches, block_bytes):
            windows = _hash_block_windows(block, hasher, window, routes.buckets)
            initial_bucket = xxh3_64_intdigest(windows[:1].tobytes()) % routes.buckets
            _mark_duplicates(windows, routes.buckets)
            yield routes.deal(windows, initial_bucket, 0)

    return texts.mapInArrow(hash_blocks, _BLOCKS_SCHEMA)


def _shuffle_windows(
    blocks: DataFrame, routes: _Routes, hop: int, repeats_only: bool
) -> DataFrame:
    """Mark duplicates within each bucket and route the windows to their next bucket."""

    def process_bucket(bucket_blocks: pa.Table) -> pa.Table:
        windows = _unpack_blocks(bucket_blocks)
        _mark_duplicates(windows, routes.buckets)
        output_windows = windows[windows["is_repeat"]] if repeats_only else windows
        return pa.table(
            routes.deal(output_windows, bucket_blocks["bucket"][0].as_py(), hop)
        )

    return blocks.groupBy("bucket").applyInArrow(process_bucket, _BLOCKS_SCHEMA)


def _merge_duplicate_windows(blocks: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    duplicates = _unpack_blocks(blocks)
    order = np.lexsort([duplicates[field] for field in ("start", "variant", "doc")])
    doc, variant, start = (
        duplicates[field][order] for field in ("doc", "variant", "start")
    )
    is_gap = (np.diff(doc) != 0) | (np.diff(variant) != 0) | (np.diff(start) > window)
    first = np.r_[True, is_gap]
    last = np.r_[is_gap, True]
    return pa.table(
        {
            "doc": doc[first],
            "variant": variant[first],
            "start": start[first],
            "end": start[last] + window,
        }
    )


def _document_position(doc: Column, variant: Column) -> Column:
    return F.struct(
        doc.cast("long").alias("doc"), variant.cast("long").alias("variant")
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    bucket_bytes: int = 4 * 2**20,
    fan_out: int = 16_384,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts at an earlier position in the corpus.

    Occurrences are ordered by document id and then by word offset, so the first occurrence of a passage is kept.
    Adds ``n_words``, ``n_removed``, ``removed`` (maximal zero-based, half-open intervals of word positions) and
    ``kept_text``, which preserves the whitespace after each remaining word. Each task processes the windows of
    about ``bucket_bytes`` of text at a time and routes them to at most ``fan_out`` buckets.

    Null text is treated as empty, text shorter than the window is unchanged, and texts are never truncated. Null
    ids sort last. Different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document: they are not deduplicated against each other and all get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    text = columns.null_to_empty("text")
    id_stats = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")
    )
    n_ambiguous_ids, total_bytes = id_stats.agg(
        F.count_if(F.isnull("doc_id") | (F.col("rows") > 1)), F.sum("bytes")
    ).first()
    routes = _Routes.plan(
        max(task_count(docs), (total_bytes or 0) // bucket_bytes), fan_out
    )
    # When ids are unique and non-null, use a constant tie-breaker, which takes almost no space after compression.
    variant = F.xxhash64(text, F.isnull("doc_id")) if n_ambiguous_ids else F.lit(0)
    doc_key = _document_position(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), variant
    )

    texts = docs.select(
        doc_key["doc"].alias("doc"),
        doc_key["variant"].alias("variant"),
        text.cast("binary").alias("text"),
    )
    blocks = _hash_texts(texts, window, routes, bucket_bytes)
    for step in range(1, 2 * routes.hops):
        blocks = _shuffle_windows(
            blocks, routes, step % routes.hops, repeats_only=step >= routes.hops
        )
    intervals = (
        blocks.groupBy("bucket")
        .applyInArrow(
            lambda group: _merge_duplicate_windows(group, window),
            "doc long, variant long, start int, end int",
        )
        .groupBy(_document_position(F.col("doc"), F.col("variant")).alias("key"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )
    with Workspace(docs.sparkSession) as workspace:
        removals = workspace.keep(intervals)

    def build_kept_text(tokens: Column) -> Column:
        return F.array_join(
            F.flatten(
                columns.map_span_gaps(spans, F.size(tokens), partial(F.slice, tokens))
            ),
            "",
        )

    spans = F.col("removed")
    removed = F.coalesce(spans, columns.empty_spans())
    words_with_whitespace = columns.extract_matches(
        text, f"{columns.WORD_PATTERN}{columns.WHITESPACE_PATTERN}*"
    )
    return columns.attach(docs, doc_key, removals).withColumns(
        {
            "n_words": F.size(columns.words(text)).cast("long"),
            "n_removed": columns.span_length(removed),
            "removed": removed,
            "kept_text": F.when(spans.isNull(), text).otherwise(
                columns.bind(words_with_whitespace, build_kept_text)
            ),
        }
    )
