"""Approximate nearest neighbours by inner product: cross-polytope hash tables, multiprobe and exact reranking.

Each vector is hashed to one cell per table, and each query probes its nearest cells. A task computes exact scores
for the queries and vectors in a cell, and Spark merges the top matches across cells. Skewed cells are split into tiles.

Cells are searched in multiple passes, so the replicated rows for all tables and probes are never on disk at once.
Each query's current k-th best score is its threshold in the next pass, where tasks discard lower-scoring matches.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.batches import slice_batches
from macropanel.llm.cross_polytope import CrossPolytopeHash
from macropanel.llm.workspace import Workspace
from macropanel.operators.skew import join_lookup

log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Cells are sized for about ``cell_rows`` vectors, and tiles for up to twice as many. If ``probes`` per table is
    unset, it is calibrated to the fewest that reach ``target_recall``. The ground truth is computed by brute force
    for a sample of at most ``calibration_queries`` queries against all vectors.

    Each pass shuffles about ``pass_volume`` times the number of vectors, or ``min_pass_rows`` rows if that is more.
    Neither setting affects results.
    """

    tables: int = 6
    probes: int | None = None
    target_recall: float = 0.96
    calibration_queries: int = 256
    cell_rows: int = 1_000
    pass_volume: float = 1.5
    min_pass_rows: int = 100_000
    seed: int = 0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _deduplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate rows and keep the k + 1 smallest ids per embedding, as the others cannot appear in a result."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _to_matrix(vectors: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    has_value = (
        np.arange(dimension)
        < pc.list_value_length(vectors["embedding"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors["embedding"]).to_numpy()
    return matrix


def _rerank(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> pa.Table:
    """Return each query's top k vectors scoring at least its ``floor``, with their row indices in ``row``.

    A matrix product selects the candidates. Its rounding error depends on a row's position in the matrix, so their
    scores are recomputed in a fixed summation order. Equal vectors then tie exactly, whichever task scores them.
    """
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries, dimension)
    vector_matrix = _to_matrix(vectors, dimension)
    is_not_self = query_ids[:, None] != vector_ids
    approx_scores = np.where(is_not_self, query_matrix @ vector_matrix.T, -np.inf)
    n_candidates = k + len(vector_ids) - len(np.unique(vector_ids))
    thresholds = queries["floor"].to_numpy()
    if len(vector_ids) > n_candidates:
        thresholds = np.maximum(
            thresholds,
            np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates],
        )
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vector_matrix).max(initial=0)
    )
    query_idx, row_idx = np.nonzero(
        is_not_self & ~(approx_scores < (thresholds - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(query_matrix.T, vector_matrix.T):
        scores += query_values[query_idx] * vector_values[row_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vector_ids[row_idx],
            "score": scores,
            "row": row_idx,
        }
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the minimum score a vector needs to enter the query's current ``top_k``."""
    if top_k is None:
        return queries.withColumn("floor", F.lit(-math.inf))
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(thresholds, "vec_id", "left").fillna(-math.inf, "floor")


def _calibrate_probes(
    vectors: DataFrame,
    queries: DataFrame,
    index: CrossPolytopeHash,
    k: int,
    settings: IndexSettings,
) -> int:
    """Return the number of probes per table needed to reach the target recall on a bounded sample of queries."""
    sampled_queries = queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(
        settings.calibration_queries
    )
    sample = _with_score_thresholds(sampled_queries, None, k).toArrow()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            top_k = _rerank(sample, batch, index.dimension, k)
            yield from top_k.append_column(
                "cells", batch["cells"].take(top_k["row"])
            ).drop_columns("row").to_batches()

    matches = vectors.mapInArrow(
        brute_force_search, f"{_MATCHES_SCHEMA}, cells array<long>"
    )
    ground_truth = _select_top_k(matches, k).select("query_id", "cells").collect()
    probes = 1
    while ground_truth:
        cells = index.probe(_to_matrix(sample, index.dimension), probes).tolist()
        probed_cells = dict(zip(sample["vec_id"].to_pylist(), map(set, cells)))
        recall = np.mean(
            [
                not probed_cells[query_id].isdisjoint(true_cells)
                for query_id, true_cells in ground_truth
            ]
        )
        if recall >= settings.target_recall or probes == index.cells:
            log.info(
                "Probing %d of %d cells per table finds %.3f of the true neighbours",
                probes,
                index.cells,
                recall,
            )
            break
        probes = min(index.cells, math.ceil(probes * 1.15))
    return probes


def _with_cells(vectors: DataFrame, index: CrossPolytopeHash, probes: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            cells = index.probe(_to_matrix(batch, index.dimension), probes)
            yield batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int64()))
            )

    return vectors.mapInArrow(
        hash_batches, f"{vectors.schema.toNullable().toDDL()}, cells array<long>"
    )


def _explode_cells(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union the vectors and queries, and explode ``cells`` into one row per ``cell``."""
    flagged_queries = queries.withColumn("is_query", F.lit(True))
    combined = vectors.withColumn("is_query", F.lit(False)).unionByName(
        flagged_queries, allowMissingColumns=True
    )
    return combined.withColumn("cell", F.explode("cells")).drop("cells")


def _find_skewed_cells(entries: DataFrame, tile_rows: int) -> DataFrame:
    tile_counts = entries.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("is_query")) / tile_rows).alias("row_tiles"),
        F.ceil(F.count_if("is_query") / tile_rows).alias("query_tiles"),
    )
    return tile_counts.filter("row_tiles > 1 OR query_tiles > 1")


def _score_cells(
    entries: DataFrame, skewed_cells: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return each query's top matches in each tile of its cells."""
    is_query = F.col("is_query")

    def assign_tiles(count_col: str, is_salted: Column) -> Column:
        n_tiles = F.greatest(count_col, F.lit(1))
        hashed_tile = F.array(F.pmod(F.xxhash64("vec_id", "embedding"), n_tiles))
        return F.explode(
            F.when(is_salted & (n_tiles > 1), hashed_tile).otherwise(
                F.sequence(F.lit(0), n_tiles - 1)
            )
        )

    def score_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["is_query"]
        return _rerank(
            tile.filter(query_mask), tile.filter(pc.invert(query_mask)), dimension, k
        ).drop_columns("row")

    tiled = join_lookup(entries, skewed_cells, ["cell"]).withColumn(
        "row_tile", assign_tiles("row_tiles", ~is_query)
    )
    tiled = tiled.withColumn("query_tile", assign_tiles("query_tiles", is_query)).drop(
        "row_tiles", "query_tiles"
    )
    return tiled.groupBy("cell", "row_tile", "query_tile").applyInArrow(
        score_tile, _MATCHES_SCHEMA
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    dimension: int,
    k: int,
    settings: IndexSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return each query's top k among the vectors that share one of its ``cells``."""
    all_entries = _explode_cells(vectors, queries)
    skewed_cells = workspace.store(
        _find_skewed_cells(all_entries, 2 * settings.cell_rows)
    )
    rows_per_pass = max(
        settings.pass_volume * vectors.count(), settings.min_pass_rows, 1
    )
    n_passes = math.ceil(all_entries.count() / rows_per_pass) or 1
    top_k = None

    def filter_cells(df: DataFrame, pass_id: int) -> DataFrame:
        return df.withColumn(
            "cells",
            F.filter(
                "cells", lambda cell: F.pmod(F.xxhash64(cell), n_passes) == pass_id
            ),
        )

    for pass_id in range(n_passes):
        entries = _explode_cells(
            filter_cells(vectors, pass_id),
            _with_score_thresholds(filter_cells(queries, pass_id), top_k, k),
        )
        matches = _score_cells(entries, skewed_cells, dimension, k)
        if top_k is not None:
            matches = matches.unionByName(top_k.drop("rank"))
        max_scores = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        top_k = workspace.store(
            _select_top_k(max_scores, k).select("query_id", "rank", "vec_id", "score"),
            replacing=top_k,
        )
    return top_k


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top k vectors by inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double precision,
    and ties go to the smaller id. A query never matches its own id. A query with fewer than k candidates in its
    cells falls back to probing a whole table, so it gets k neighbours whenever that many exist.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows that share an id count as one item, with their highest score.
    """
    with Workspace(vectors.sparkSession) as workspace:
        corpus = workspace.store(
            _deduplicate_vectors(_filter_valid_vectors(vectors), k)
        )
        valid_queries = workspace.store(_filter_valid_vectors(queries).distinct())
        dimension = (
            corpus.union(valid_queries).agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        index = CrossPolytopeHash(
            dimension,
            settings.tables,
            1 + corpus.count() // settings.cell_rows,
            settings.seed,
        )
        indexed = workspace.store(_with_cells(corpus, index, 1), replacing=corpus)

        def search(
            query_subset: DataFrame, search_index: CrossPolytopeHash, probes: int
        ) -> DataFrame:
            hashed_queries = workspace.store(
                _with_cells(query_subset, search_index, probes)
            )
            return _search(indexed, hashed_queries, dimension, k, settings, workspace)

        top_k = workspace.keep(
            search(
                valid_queries,
                index,
                settings.probes
                or _calibrate_probes(indexed, valid_queries, index, k, settings),
            )
        )
        complete_ids = top_k.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = workspace.store(
            valid_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return top_k
        fallback_matches = search(
            incomplete_queries, replace(index, tables=1), index.cells
        )
        return workspace.keep(
            top_k.join(complete_ids, "query_id", "left_semi").unionByName(
                fallback_matches
            )
        )
