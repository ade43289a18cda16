"""Find long repeated byte strings across the corpus, using suffix arrays partitioned by anchor.

Texts are split into overlapping segments so that identical substrings fall into segments with the same anchor.
Spark counts the anchors, and only segments whose anchor occurs more than once are re-read and shuffled. Segments
are deduplicated, then one enhanced suffix array is built per anchor group. A group with too many distinct segments
is split again with longer anchors until, in the worst case, an anchor spans the whole substring and has one segment.
Hashes are used only to partition the work: the repeats themselves are found by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from macropanel.llm import columns
from macropanel.llm.batches import ddl_to_arrow_type, to_record_batch, slice_batches
from macropanel.llm.suffix_array import Segment, split_at_anchors, find_maximal_repeats
from macropanel.llm.workspace import Workspace
from macropanel.operators.skew import join_lookup

_SEGMENTS_SCHEMA = "key binary, anchor long, is_repeated boolean, lead int, size int, starts array<int>"
_OCCURRENCES_SCHEMA = (
    "segment binary, found array<struct<start: int, end: int, piece: binary>>"
)


def _segment_texts(
    batches: Iterator[pa.RecordBatch],
    length: int,
    anchor_length: int,
    row_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    def iter_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            for (data, lead), starts in split_at_anchors(
                row["data"], length, anchor_length
            ).items():
                anchor_hash = (
                    xxh3_64_intdigest(data[lead : lead + anchor_length]) - 2**63
                )
                yield row["key"], anchor_hash, row["copies"] * len(
                    starts
                ) > 1, lead, len(data), starts

    return (
        to_record_batch(iter_segments(batch), row_type)
        for batch in slice_batches(batches)
    )


def _scan_groups(
    batches: Iterator[pa.RecordBatch],
    length: int,
    name_pieces: bool,
    row_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    def iter_occurrences(batch: pa.RecordBatch) -> Iterator[tuple]:
        for group in batch["members"].to_pylist():
            ends_by_segment = defaultdict(dict)
            segments = [
                Segment(member["data"], member["lead"], member["copies"])
                for member in group
            ]
            for size, suffixes in find_maximal_repeats(segments, length):
                piece_hash = (
                    xxh3_128_digest(suffixes[0].data[:size]) if name_pieces else None
                )
                for suffix in suffixes:
                    # Without piece hashes, keep only the first repeat at each offset, which is the longest.
                    ends_by_segment[suffix.segment].setdefault(
                        (suffix.offset, piece_hash), suffix.offset + size
                    )
            for index, ends in ends_by_segment.items():
                yield group[index]["segment"], [
                    (start, end, piece_hash)
                    for (start, piece_hash), end in ends.items()
                ]

    return (
        to_record_batch(iter_occurrences(batch), row_type)
        for batch in slice_batches(batches)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds repeated substrings in DataFrames of texts with columns ``(key, data, copies)``."""

    workspace: Workspace
    min_length: int
    group_segments: int
    name_pieces: bool

    def in_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, found)`` rows of maximal repeat occurrences. A document key may have several rows."""
        if self.min_length < 1 or self.group_segments < 1:
            raise ValueError("min_length and group_segments must be positive.")
        texts = docs.filter(F.octet_length("text") >= self.min_length).select(
            columns.document_key().alias("key"),
            F.col("text").cast("binary").alias("data"),
            F.lit(1).alias("copies"),
        )
        margins = (self.min_length // 2, self.min_length // 16, 0)
        return self._in_texts(
            texts, sorted({self.min_length - margin for margin in margins})
        )

    def _shared_segments(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return segments whose anchor occurs more than once, with their bytes and start offsets in each text."""
        split_fn = partial(
            _segment_texts,
            length=self.min_length,
            anchor_length=anchor_length,
            row_type=ddl_to_arrow_type(_SEGMENTS_SCHEMA),
        )
        segment_index = self.workspace.store(
            texts.mapInArrow(split_fn, _SEGMENTS_SCHEMA)
        )
        anchor_counts = segment_index.groupBy("anchor").agg(
            F.sum(F.col("is_repeated").cast("int") + 1).alias("times")
        )
        shared_anchors = self.workspace.store(
            anchor_counts.filter(F.col("times") > 1).select("anchor")
        )
        candidates = segment_index.join(shared_anchors, "anchor", "left_semi").groupBy(
            "key"
        )
        candidates = candidates.agg(
            F.collect_set(F.struct("anchor", "lead", "size", "starts")).alias("cuts")
        )

        def with_bytes(segment: Column) -> Column:
            return segment.withField(
                "data", F.col("data").substr(segment["starts"][0] + 1, segment["size"])
            )

        candidate_texts = texts.join(self.workspace.store(candidates), "key")
        segments = candidate_texts.select(
            "key", "copies", F.inline(F.transform("cuts", with_bytes))
        ).drop("size")
        copies = F.col("copies") * F.size("starts")
        return self.workspace.store(
            segments.withColumns(
                {"segment": columns.digest(F.col("data")), "copies": copies}
            )
        )

    def _in_texts(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        anchor_length, *next_lengths = anchor_lengths
        segments = self._shared_segments(texts, anchor_length)
        deduped = segments.groupBy("anchor", "segment", "lead", "data").agg(
            F.sum("copies").alias("copies")
        )
        deduped = self.workspace.store(deduped)
        hot_keys = self.workspace.store(
            deduped.groupBy("anchor")
            .count()
            .filter(F.col("count") > self.group_segments)
        )
        if next_lengths and not hot_keys.isEmpty():
            skewed = join_lookup(deduped, hot_keys, ["anchor"], "left_semi")
            hot_repeats = self._in_texts(
                skewed.select(F.col("segment").alias("key"), "data", "copies"),
                next_lengths,
            )
            hot_repeats = hot_repeats.groupBy(F.col("key").alias("segment")).agg(
                F.flatten(F.collect_list("found")).alias("found")
            )
            repeats = self._scan(
                join_lookup(deduped, hot_keys, ["anchor"], "left_anti")
            ).unionByName(hot_repeats)
        else:
            repeats = self._scan(deduped)

        def shift_spans(offset: Column) -> Column:
            return F.transform(
                "found",
                lambda x: x.withField("start", x["start"] + offset).withField(
                    "end", x["end"] + offset
                ),
            )

        segment_repeats = segments.select("segment", "key", "starts").join(
            self.workspace.store(repeats), "segment"
        )
        return segment_repeats.select(
            "key", F.flatten(F.transform("starts", shift_spans)).alias("found")
        )

    def _scan(self, distinct_segments: DataFrame) -> DataFrame:
        members = F.collect_list(F.struct("segment", "data", "lead", "copies")).alias(
            "members"
        )
        row_type = ddl_to_arrow_type(_OCCURRENCES_SCHEMA)
        scan_fn = partial(
            _scan_groups,
            length=self.min_length,
            name_pieces=self.name_pieces,
            row_type=row_type,
        )
        return (
            distinct_segments.groupBy("anchor")
            .agg(members)
            .mapInArrow(scan_fn, _OCCURRENCES_SCHEMA)
        )


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, group_segments: int = 2_000
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeated substring of ``min_length`` UTF-8 bytes.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal byte ranges, zero-based and half-open) and ``kept_bytes``,
    which is binary because a range may split a multi-byte character. Occurrences may overlap or lie within a single
    text, but never span texts. Each suffix array holds at most ``group_segments`` segments.

    Null texts are treated as empty, texts shorter than ``min_length`` are unchanged, and long texts are searched in
    full. IDs do not affect the result and may be null or duplicated. Each row counts as a separate text, so a
    duplicate row of at least ``min_length`` bytes has all its bytes removed.
    """
    with Workspace(docs.sparkSession) as workspace:
        matches = _RepeatSearch(
            workspace, min_length, group_segments, name_pieces=False
        ).in_documents(docs)
        matches_by_doc = matches.groupBy("key").agg(
            F.flatten(F.collect_set("found")).alias("found")
        )
        spans = columns.merge_spans(F.col("found.start"), F.col("found.end"))
        removals = workspace.keep(matches_by_doc.select("key", spans.alias("removed")))

    def remove_spans(data: Column) -> Column:
        # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
        retained_chunks = columns.map_span_gaps(
            removed_spans, F.length(data), data.substr
        ).cast("array<string>")
        return F.array_join(retained_chunks, "").cast("binary")

    text = columns.null_to_empty("text").cast("binary")
    removed_spans = F.coalesce("removed", columns.empty_spans())
    return columns.attach(docs, columns.document_key(), removals).withColumns(
        {
            "n_bytes": F.length(text).cast("long"),
            "n_removed": columns.span_length(removed_spans),
            "removed": removed_spans,
            "kept_bytes": columns.bind(text, remove_spans),
        }
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, group_segments: int = 2_000
) -> DataFrame:
    """Return the repeats that ``remove_repeated_bytes`` removes, as ``(repeat_id, doc_id, start, end)`` rows.

    Each repeat has one row per occurrence. The suffix arrays report a long repeat as overlapping pieces, which are
    merged when they occur at the same locations. Repeats are therefore maximal, except that one may end where it
    meets a long substring shared by additional texts; that substring is reported as a separate repeat.
    """
    with Workspace(docs.sparkSession) as workspace:
        matches = _RepeatSearch(
            workspace, min_length, group_segments, name_pieces=True
        ).in_documents(docs)
        pieces = workspace.store(matches.select("key", F.inline("found")).distinct())
        origins = workspace.store(
            pieces.groupBy("piece").agg(
                F.min("start").alias("from"), F.min("end").alias("to")
            )
        )
        offsets = workspace.store(
            pieces.join(origins, "piece").withColumn(
                "shift", F.col("start") - F.col("from")
            )
        )
        fingerprint = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "key", "shift")) for seed in range(2))
        )
        fingerprints = offsets.groupBy("piece", "from", "to").agg(
            fingerprint.alias("layout")
        )
        piece_groups = fingerprints.groupBy("layout").agg(
            F.min("piece").alias("piece"),
            F.collect_list("from").alias("from"),
            F.collect_list("to").alias("to"),
        )
        repeats = piece_groups.select(
            "piece", F.inline(columns.merge_spans(F.col("from"), F.col("to")))
        )
        occurrences = offsets.select("piece", "key", "shift").join(
            workspace.store(repeats), "piece"
        )
        doc_occurrences = occurrences.join(
            docs.select(columns.document_key().alias("key"), "doc_id"), "key"
        )
        return workspace.keep(
            doc_occurrences.select(
                F.concat_ws("-", F.lower(F.hex("piece")), "start").alias("repeat_id"),
                "doc_id",
                (F.col("start") + F.col("shift")).alias("start"),
                (F.col("end") + F.col("shift")).alias("end"),
            )
        )
