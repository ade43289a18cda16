"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

If no piece in a model has a whitespace marker after another character, a text can be encoded chunk by chunk, where
a chunk is a run of markers plus the following word. Spark counts the distinct chunks in the corpus, each is
segmented once, and the ids are looked up in a broadcast table, so no text is shuffled. To bound its size, the table
holds only the most frequent chunks. Each task segments the rare ones and caches them in its local copy, which gives
the same ids and is cheaper than a shuffle for words that mostly occur once.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from macropanel.llm import columns
from macropanel.llm.batches import make_arrow_udf, slice_batches
from macropanel.llm.workspace import Workspace

MARKER = "▁"

_CHUNK_PATTERN = re.compile(f"{MARKER}*+[^{MARKER}]+|{MARKER}+")
_MAX_SHARED_CHUNK_LENGTH = 48
_TASK_CACHE_SIZE = 300_000

# Concatenated protobuf messages are merged. This one overrides a model's normaliser (field 3) to have no
# character map (2), add no leading marker (3) and preserve repeated whitespace (4).
_WITHOUT_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model. It is shipped with each task, so executors need no access to the model file."""

    proto: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file. Raises ``ValueError`` if any piece can cross a word boundary."""
        model = cls(Path(path).read_bytes())
        processor = model.processor()
        for piece in processor.id_to_piece(list(range(processor.get_piece_size()))):
            if MARKER in piece.lstrip(MARKER):
                raise ValueError(
                    f"The piece {piece!r} crosses a white-space marker, so chunks are not independent."
                )
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto, num_threads=1)

    def chunker(self) -> Callable[[str], list[str]]:
        """Return a function that applies the model's normalisation and markers to a text and splits it into chunks."""
        processor = self.processor()
        return lambda text: _CHUNK_PATTERN.findall(processor.normalize(text))

    def segmenter(self) -> Callable[[list[str]], list[bytes]]:
        """Return a function that encodes chunks as packed 32-bit ids, leaving their markers unchanged."""
        processor = PieceModel(self.proto + _WITHOUT_NORMALISATION).processor()
        return lambda chunks: [
            np.array(ids, "<i4").tobytes() for ids in processor.encode(chunks)
        ]


def build_chunk_table(docs: DataFrame, model: PieceModel, table_size: int) -> pa.Table:
    """Return ``chunk`` and packed ``ids`` for up to ``table_size`` of the corpus's most frequent short chunks."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_counts() -> pa.RecordBatch:
            chunks = pa.array(list(counts), pa.string())
            frequencies = pa.array(list(counts.values()), pa.int64())
            counts.clear()
            return pa.record_batch({"chunk": chunks, "times": frequencies})

        split_chunks, counts = model.chunker(), Counter()
        for batch in slice_batches(batches):
            counts.update(
                chain.from_iterable(map(split_chunks, batch["text"].to_pylist()))
            )
            if len(counts) > _TASK_CACHE_SIZE:
                yield flush_counts()
        yield flush_counts()

    partial_counts = (
        docs.select("text")
        .dropna()
        .mapInArrow(count_chunks, "chunk string, times long")
    )
    short_chunks = partial_counts.filter(
        F.octet_length("chunk") <= _MAX_SHARED_CHUNK_LENGTH
    )
    with Workspace(docs.sparkSession) as workspace:
        repeated = workspace.store(
            short_chunks.groupBy("chunk")
            .agg(F.sum("times").alias("times"))
            .filter("times > 1")
        )
        # The unpartitioned window has one row per distinct frequency: fewer than sqrt(2 * words in the corpus).
        running_total = F.sum("count").over(Window.orderBy(F.desc("times")))
        top_counts = (
            repeated.groupBy("times")
            .count()
            .withColumn("fits", running_total <= table_size)
            .filter("fits")
        )
        frequent_chunks = repeated.filter(
            F.col("times") >= F.lit(top_counts.agg(F.min("times")).first()[0])
        )
        segment = make_arrow_udf(model.segmenter, "binary")
        return frequent_chunks.select(
            "chunk", segment(F.col("chunk")).alias("ids")
        ).toArrow()


def _make_decoder(model: PieceModel) -> Callable[[list[list[int] | None]], list[str]]:
    processor = model.processor()
    return lambda sequences: [processor.decode(ids) if ids else "" for ids in sequences]


def _make_encoder(
    model: PieceModel, chunk_table: pa.Table, decode: bool
) -> Callable[[list[str]], list[tuple]]:
    split_chunks = model.chunker()
    segment = model.segmenter()
    decode_ids = _make_decoder(model)
    cache = dict(zip(chunk_table["chunk"].to_numpy(), chunk_table["ids"].to_numpy()))

    def encode(texts: list[str]) -> list[tuple]:
        while len(cache) > len(chunk_table) + _TASK_CACHE_SIZE:
            cache.popitem()
        chunked_texts = [split_chunks(text) for text in texts]
        cache_misses = list(set(chain.from_iterable(chunked_texts)).difference(cache))
        cache.update(zip(cache_misses, segment(cache_misses)))
        encoded = [
            np.frombuffer(b"".join(map(cache.__getitem__, chunks)), "<i4")
            for chunks in chunked_texts
        ]
        return list(
            zip(encoded, decode_ids([ids.tolist() for ids in encoded]))
            if decode
            else zip(encoded)
        )

    return encode


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode: bool = False, table_size: int = 200_000
) -> DataFrame:
    """Add ``ids``, the token ids of each ``text``, without BOS or EOS tokens and without sampling.

    With ``decode``, the same task also adds ``decoded``, as ``decode_pieces`` would. ``table_size`` bounds the
    broadcast table without affecting results. A null or empty text has no ids, and texts are never truncated.
    Rows are encoded independently, so document ids may be null or duplicated.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model, table_size)
    )
    return_type = (
        "struct<ids: array<int>, decoded: string>"
        if decode
        else "struct<ids: array<int>>"
    )
    encode = make_arrow_udf(
        lambda: _make_encoder(model, broadcast_table.value, decode), return_type
    )
    return columns.with_struct_fields(docs, encode(columns.null_to_empty("text")))


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``. Null ids are skipped, and a null or empty array gives ''."""
    return encoded.withColumn(
        "decoded",
        make_arrow_udf(lambda: _make_decoder(model), "string")(F.array_compact("ids")),
    )
