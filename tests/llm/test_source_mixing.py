import pytest
from pyspark.sql import functions as F

from macropanel.llm.source_mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_corpus,
)
from tests.helpers import assert_rows_equal, make_df, physical_plan, to_tuples

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = make_df(
        spark, zip([None, "b", "😀", "B", "\uffee", "", "b"]), "source string"
    )
    assert dict(to_tuples(assign_cyclic_weights(docs_df, (3, 1, 2)))) == {
        "": 3,
        "B": 1,
        "b": 2,
        "\uffee": 3,
        "😀": 1,
        None: 2,
    }


def test_excess_from_capped_sources_is_redistributed(as_if_huge):
    sources = ["a"] * 10 + ["b"] * 60 + [None] * 30
    docs_df = make_df(
        as_if_huge,
        [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), volume=1.5
    )
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    assert_rows_equal(
        totals_df,
        [
            ("a", 100, 200.0, 200, 2),
            ("b", 600, 700.0, 700, 2),
            (None, 300, 600.0, 600, 2),
        ],
    )


def test_sampling_is_importance_weighted_and_independent_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source", "1 + id % 2 * 2 AS merit"
    )
    weights_df = make_df(spark, [("a", 1.0)], "source string, weight double")
    mixed_df, repartitioned_mix_df = (
        mix_sources(df, weights_df, 0.3, importance=F.col("merit"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)
    assert_rows_equal(mixed_df, to_tuples(repartitioned_mix_df))
    sample_counts = dict(to_tuples(mixed_df.groupBy("merit").agg(F.sum("copies"))))
    assert sum(sample_counts.values()) == 6_000
    assert sample_counts == pytest.approx({1: 1_500, 3: 4_500}, abs=120)


def test_mixed_corpus_upsamples_documents_and_excludes_unweighted_sources(spark):
    docs_df = make_df(
        spark,
        [(1, "one", "a"), (2, "two", "unlisted"), (3, None, "wordless")],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    weights_df = make_df(
        spark, [("a", 1.0), ("wordless", 1.0)], "source string, weight double"
    )
    assert_rows_equal(
        build_mixed_corpus(docs_df, weights_df, volume=5), [(1, "one", "a")] * 2
    )


def test_targets_for_many_sources_match_iterative_water_filling(spark):
    sizes = {f"site{i:04d}": 1 + i**2 % 97 for i in range(2_000)}
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sizes)}
    capped_sources = set()
    while True:
        remaining_words = 1.9 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped_sources
        )
        words_per_weight = remaining_words / sum(
            weight for source, weight in weights.items() if source not in capped_sources
        )
        sources_over_cap = {
            source
            for source in sizes
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        if sources_over_cap == capped_sources:
            break
        capped_sources = sources_over_cap
    expected = {
        source: min(2 * size, weights[source] * words_per_weight)
        for source, size in sizes.items()
    }

    docs_df = make_df(
        spark,
        [(0, "word " * size, source) for source, size in sizes.items()],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), volume=1.9
    )
    assert dict(to_tuples(mixed_df.select("source", "target"))) == pytest.approx(
        expected
    )
