import math

import numpy as np
import pytest

from macropanel.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from macropanel.llm.neighbours import IndexSettings, find_nearest_neighbours
from tests.helpers import assert_rows_equal, make_df, to_tuples
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_hadamard_transform_matches_explicit_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_probe_starts_at_hashed_cell_and_covers_all_cells():
    index = CrossPolytopeHash(5, tables=2, min_cells=60)
    vectors = np.random.default_rng(1).normal(size=(30, 5))
    probed_cells = index.probe(vectors, index.cells)
    assert (np.sort(probed_cells) == np.arange(2 * 64)).all()
    assert (probed_cells[:, ::64] == index.probe(4 * vectors)).all()


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [2]),
        (3, [-1, 0]),
        (3, [-4, 0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])
    empty_result_df = find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0))
    assert (empty_result_df.collect(), empty_result_df.dtypes) == (
        [],
        neighbours_df.dtypes,
    )


def test_recall_with_varying_norms_duplicates_and_skewed_cells(as_if_huge):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    matrix[1::3] = matrix[1] + rng.normal(size=(1000, 24)) / 100
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_df(as_if_huge, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        IndexSettings(cell_rows=30),
    )
    ground_truth = set()
    for query_id in range(0, 3000, 20):
        ranked_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:10]
        }
    pairs = set(to_tuples(neighbours_df.select("query_id", "vec_id")))
    assert len(pairs) == len(ground_truth)
    assert len(pairs & ground_truth) >= 0.95 * len(ground_truth)


def test_multi_pass_search_matches_single_pass(spark):
    # Small integer components make many scores tie with the k-th best score from an earlier pass.
    vectors_df = make_df(
        spark,
        enumerate(np.random.default_rng(3).integers(-2, 3, (600, 8)).tolist()),
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    single_pass_df = find_nearest_neighbours(
        vectors_df, queries_df, 5, IndexSettings(tables=3, probes=2)
    )
    multi_pass_df = find_nearest_neighbours(
        vectors_df, queries_df, 5, IndexSettings(tables=3, probes=2, min_pass_rows=0)
    )
    assert single_pass_df.count() == 30 * 5
    assert_rows_equal(multi_pass_df, to_tuples(single_pass_df))
