"""Validate queries on the sample tables against brute-force references, the tokenizer library and held-out labels."""

import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from macropanel.llm import queries
from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.brute_force import sha256, words


def read(input_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{input_dir}/{table}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def docs(data_dir):
    return read(data_dir, "documents", "doc_id", "text")


def test_substring_dedup(spark, data_dir, docs):
    removed = brute_force.find_repeated_word_positions(docs, 20)
    deduped = {
        doc_id: " ".join(
            word for i, word in enumerate(words(text)) if i not in removed[doc_id]
        )
        for doc_id, text in docs
    }
    expected = [
        (doc_id, len(words(text)), len(removed[doc_id]), sha256(deduped[doc_id]))
        for doc_id, text in docs
    ]
    assert_rows_equal(queries.substring_dedup(spark, data_dir), expected)


def test_suffix_dedup(spark, larger_dir):
    docs = read(larger_dir, "documents", "doc_id", "text")
    removed = brute_force.find_repeated_byte_positions(docs, 400)
    expected = []
    for doc_id, text in docs:
        deduped = bytes(
            byte for i, byte in enumerate(text.encode()) if i not in removed[doc_id]
        )
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(removed[doc_id]),
                len(brute_force.positions_to_spans(removed[doc_id])),
                sha256(deduped),
            )
        )
    assert_rows_equal(queries.suffix_dedup(spark, larger_dir), expected)


def test_piece_round_trip(spark, data_dir, docs):
    tokenizer = queries.load_piece_model().processor()
    encoded = {doc_id: tokenizer.encode(text) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(queries.piece_round_trip(spark, data_dir), expected)


def test_near_duplicate_classes(spark, larger_dir):
    docs = read(larger_dir, "documents", "doc_id", "text")
    components = brute_force.find_connected_components(
        dict(docs), brute_force.find_jaccard_pairs(docs, 3, 0.9)
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, 3)), components[doc_id])
        for doc_id, text in docs
    ]
    assert_rows_equal(queries.near_duplicate_classes(spark, larger_dir), expected)


def test_quality_verdicts_match_labels(spark, larger_dir):
    texts = dict(read(larger_dir, "documents", "doc_id", "text"))
    rows = queries.quality_verdicts(spark, larger_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        [
            (doc_id, *brute_force.compute_quality_counts(text))
            for doc_id, text in texts.items()
        ],
    )
    labels = dict(read(larger_dir, "labels", "doc_id", "quality"))
    labelled_verdicts = [
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and row.n_words >= 20
    ]
    assert (
        np.mean([is_kept for is_good, is_kept in labelled_verdicts if is_good]) > 0.97
    )
    assert (
        np.mean([is_kept for is_good, is_kept in labelled_verdicts if not is_good])
        < 0.1
    )


def test_source_mix(spark, data_dir):
    docs = read(data_dir, "documents", "doc_id", "source", "text")
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for _, source, text in docs:
        sizes[source] += len(words(text))
        max_doc_words[source] = max(max_doc_words[source], len(words(text)))
    targets = brute_force.compute_source_targets(
        sizes, dict(zip(sorted(sizes), cycle((3, 1, 2)))), 1.5, 2
    )
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()
    }
    expected = [
        (doc_id, len(words(text)), sizes[source], targets[source])
        for doc_id, source, text in docs
    ]
    assert_rows_equal([row[:4] for row in rows_by_id.values()], expected, 1e-12)
    for doc_id, source, _ in docs:
        sampled_words[source] += rows_by_id[doc_id].taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_words[source] / 2
        for source in sizes
    )


def test_personal_data_spans(spark, larger_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, larger_dir).collect()
    }
    for doc_id, text in read(larger_dir, "documents", "doc_id", "text"):
        seed_spans = brute_force.find_pii_seed_spans(text)
        expected_spans, kind_counts = [
            f"{kind}:{start}:{end}" for kind, start, end in seed_spans
        ], Counter(span[0] for span in seed_spans)
        assert rows_by_id[doc_id][1:6] == (
            *(kind_counts[kind] for kind in brute_force.PII_SEED_PATTERNS),
            sha256(",".join(expected_spans)),
        )
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span and not span.startswith("identifier")
        ] == expected_spans


def test_embedding_neighbours_meet_recall_threshold(spark, larger_dir):
    ids, vectors = map(
        np.array, zip(*read(larger_dir, "embeddings", "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], ids[j]): scores[i, j]
        for i in query_indices
        for j in np.argsort(-scores[i])[:20]
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.embedding_neighbours(spark, larger_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.93 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_language_predictions_on_held_out_documents(spark, larger_dir):
    languages = dict(read(larger_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
