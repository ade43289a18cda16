"""Test that operators for oversized groups match plain window functions without sending a whole group to one task."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.functions import brackets
from macropanel.operators.groups import ALL_ROWS, LargeGroups, SmallGroups, sort_rows
from macropanel.operators.joins import flag_members, filter_latest_period
from macropanel.operators.ranking import RankBy, top_k, with_position, with_ranks
from macropanel.operators.series import (
    with_growth_and_rolling_means,
    with_pct_change,
    with_previous_year_max,
)
from macropanel.operators.skew import (
    join_lookup,
    merged,
    apply_per_group,
    split_by_group_size,
)
from tests.helpers import (
    assert_rows_equal,
    column,
    make_df,
    physical_plan,
    settings,
    to_tuples,
)

parametrize_group_strategies = pytest.mark.parametrize(
    "groups", [SmallGroups(["key"]), LargeGroups(["key"])], ids=["small", "large"]
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(scope="module")
def series():
    rng = random.Random(5)
    return {
        "long": [rng.randint(0, 3000) / 4 for _ in range(4500)],
        None: [7.0] * 2500 + [1.0, 9.0],
        "pair": [2.0, 1.0],
        "single": [3.0],
    }


@pytest.fixture(scope="module")
def values(spark, series):
    return make_df(
        spark,
        [(key, value) for key, group in series.items() for value in group],
        "key string, value double",
    )


@pytest.fixture
def one_third_copies(as_if_huge):
    """Yield a skewed DataFrame in which a third of the rows have the same key, year and value."""
    is_duplicate = "id % 3 = 0"
    with settings(as_if_huge, NO_COALESCE_CONF):
        yield as_if_huge.range(0, 90_000, numPartitions=32).selectExpr(
            f"IF({is_duplicate}, -1, id div 24) AS key",
            f"IF({is_duplicate}, 2023, 2000 + id % 24) AS year",
            f"IF({is_duplicate}, 5D, double(id)) AS value",
        )


def create_skewed_df_with_ties(spark, num_rows):
    return spark.range(0, num_rows, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 1D, exp(hash(id) / 3e8)) AS value"
    )


def get_max_task_share(df, count_col):
    partition_sizes = column(
        df.groupBy(F.spark_partition_id()).agg(F.count(count_col).alias("rows")), "rows"
    )
    return max(partition_sizes) / sum(partition_sizes)


@parametrize_group_strategies
def test_row_numbering(values, series, groups):
    expected = [
        (key, value, position, len(group))
        for key, group in series.items()
        for position, value in enumerate(sorted(group, reverse=True), start=1)
    ]
    assert_rows_equal(groups.numbered(values, [F.desc("value")]), expected)


@parametrize_group_strategies
def test_sliding_window_spans_block_boundaries(values, series, groups):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {
                "back": F.lag("value", 2).over(window),
                "ahead": F.lead("value", 3).over(window),
            }
        )

    expected = []
    for key, group in series.items():
        padded = [None] * 2 + sorted(group) + [None] * 3
        expected += [
            (key, padded[index + 2], padded[index], padded[index + 5])
            for index in range(len(group))
        ]
    assert_rows_equal(
        groups.slide(values, ["value"], add_lag_and_lead, before=2, after=3), expected
    )


@parametrize_group_strategies
def test_totals_and_quantiles(values, series, groups):
    result_df = groups.with_totals(
        groups.with_quantiles(values, "value", low=0.25, high=0.9), n=F.count("*")
    )
    expected = [
        (key, *np.quantile(group, [0.25, 0.9]).tolist(), len(group))
        for key, group in series.items()
    ]
    assert_rows_equal(result_df.drop("value").distinct(), expected, 1e-12)


@pytest.mark.parametrize(
    ("size", "passes"), [(10_000, 0), (10_001, 0), (200_002, 0), (200_002, 2)]
)
def test_bracketed_quantiles_are_exact(spark, monkeypatch, size, passes):
    monkeypatch.setattr(brackets, "narrowing_passes", lambda max_values: passes)
    df = create_skewed_df_with_ties(spark, size)
    levels = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "greatest": 1.0}
    expected = np.quantile(column(df, "value"), list(levels.values()))
    with_nulls_df = df.unionByName(
        spark.range(size // 5).selectExpr("double(NULL) AS value")
    )
    assert_rows_equal(
        ALL_ROWS.quantiles(with_nulls_df, "value", levels),
        [tuple(expected.tolist())],
        1e-13,
    )


def test_narrowed_bracket_contains_quantile_and_excludes_most_values(spark):
    df = create_skewed_df_with_ties(spark, 100_001)
    sorted_values = np.sort(column(df, "value"))
    cases = [(level, 0.0, 1e9) for level in (0.0, 0.001, 0.25, 0.3334, 0.5, 0.999, 1.0)]
    cases += [(0.5, 1.0, 1e9), (0.5, 0.0, 1.0), (0.7, 1.0, 50.0)]
    narrowed_bounds = df.agg(
        *(brackets.narrowed("value", level, F.lit(bounds)) for level, *bounds in cases)
    ).first()
    for (level, *_), (low, high) in zip(cases, narrowed_bounds):
        assert low <= np.quantile(sorted_values, level, method="lower")
        assert high >= np.quantile(sorted_values, level, method="higher")
        assert ((low < sorted_values) & (sorted_values < high)).sum() < len(
            sorted_values
        ) / 125


def test_narrowing_passes_increase_with_row_count():
    assert [brackets.narrowing_passes(10**power) for power in (0, 9, 11, 14)] == [
        0,
        0,
        1,
        3,
    ]


@pytest.mark.parametrize(
    "session", ["spark", "as_if_huge"], ids=["by value", "by range"]
)
@pytest.mark.parametrize("dense", [False, True], ids=["gaps", "dense"])
def test_ranks_match_brute_force(request, session, dense):
    spark = request.getfixturevalue(session)
    rng = random.Random(9)
    edge_cases = [None, 0.0, -0.0, 5e-324, 4.0, 4.0, 4.0, float("inf"), float("-inf")]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(pool))
        for pool in [edge_cases, range(-300, 300, 7)] * 3000
    ]
    rank_specs = {"up": RankBy("value"), "down": RankBy("value", descending=True)}

    def compute_rank(key, value, sign):
        non_null_values = [
            sign * other for group, other in rows if group == key and other is not None
        ]
        preceding = [
            other for other in non_null_values if value is None or other < sign * value
        ]
        return len(set(preceding) if dense else preceding) + 1

    expected = {
        row: (compute_rank(*row, 1), compute_rank(*row, -1)) for row in set(rows)
    }
    ranked_df = with_ranks(
        make_df(spark, rows, "key int, value double"),
        rank_specs,
        within=["key"],
        dense=dense,
    )
    assert len(to_tuples(ranked_df)) == len(rows)
    assert all(expected[row[:2]] == row[2:] for row in to_tuples(ranked_df))


def test_multiple_ranked_columns_share_one_window(as_if_huge):
    df = as_if_huge.range(5_000).selectExpr("id AS a", "-id AS b", "id * 7 % 5000 AS c")
    ranked_df = with_ranks(df, {f"rank_{name}": RankBy(name) for name in "abc"})
    assert physical_plan(ranked_df).count("Window [rank(") == 1
    assert (
        ranked_df.filter(
            "rank_a = a + 1 AND rank_b = b + 5000 AND rank_c = c + 1"
        ).count()
        == 5_000
    )


@pytest.mark.parametrize("figures", [[], [None, None]])
def test_ranking_handles_empty_and_all_null_input(spark, figures):
    df = make_df(spark, zip(figures), "value double")
    assert column(with_ranks(df, {"rank": RankBy("value")}), "rank") == [1] * len(
        figures
    )
    assert sorted(column(with_position(df, ["value"]), "position")) == list(
        range(1, len(figures) + 1)
    )


def test_top_k_avoids_full_sort(values):
    top_df = top_k(values, [F.desc("value")], 2)
    assert column(top_df, "position") == [1, 2]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


def test_split_isolates_only_oversized_group(one_third_copies):
    split = split_by_group_size(one_third_copies, ["key"], min_rows=2000)
    assert column(split.large.select("key").distinct(), "key") == [-1]
    assert merged(split).count() == one_third_copies.count()
    assert (
        split_by_group_size(
            one_third_copies.filter("key >= 0"), ["key"], min_rows=2000
        ).large
        is None
    )


def test_transforms_on_same_key_reuse_split(one_third_copies):
    def add_total(df, groups):
        return groups.with_totals(df.drop("total"), total=F.sum("value"))

    split = split_by_group_size(one_third_copies, ["key"])
    transformed_split = apply_per_group(
        apply_per_group(split, ["key"], add_total), ["key"], add_total
    )
    assert physical_plan(transformed_split.small).count("Range (") == 1
    with pytest.raises(ValueError, match="split by"):
        apply_per_group(split, ["year"], add_total)


def test_duplicate_rows_are_distributed_across_tasks(one_third_copies):
    df = one_third_copies
    assert get_max_task_share(sort_rows(df, ["value"]), "value") < 0.25
    assert (
        get_max_task_share(
            with_ranks(df, {"rank": RankBy("value")}, within=["year"]), "rank"
        )
        < 0.25
    )
    assert (
        get_max_task_share(
            with_growth_and_rolling_means(
                df, ["key"], ["year", "value"], {"growth": "value"}
            ),
            "growth",
        )
        < 0.25
    )


def test_large_lookup_join_avoids_hot_key_skew(one_third_copies, as_if_huge):
    lookup_df = as_if_huge.range(-1, 3000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = join_lookup(one_third_copies, lookup_df, ["key"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert get_max_task_share(joined_df, "twice") < 0.25
    assert_rows_equal(
        joined_df, to_tuples(one_third_copies.join(lookup_df, "key", "left"))
    )


def test_flag_members_ignores_duplicates_and_nulls(spark):
    df, members_df = (
        make_df(spark, zip(keys), "key string")
        for keys in (["a", "A", None], ["a", "a", None])
    )
    assert_rows_equal(
        flag_members(df, members_df, "found"),
        [("a", True), ("A", False), (None, False)],
    )


def test_filter_latest_period_uses_global_maximum(spark):
    df = make_df(
        spark,
        [("a", 2022), ("a", 2023), ("b", 2022), ("c", None)],
        "key string, year int",
    )
    assert to_tuples(filter_latest_period(df)) == [("a", 2023)]


def test_growth_spans_year_gaps_and_is_null_for_zero_base(spark):
    df = make_df(
        spark,
        [(1, 2000, 100), (1, 2002, 110.01), (1, 2003, 0), (1, 2004, -5)],
        "key int, year int, x double",
    )
    result_df = with_growth_and_rolling_means(
        df, ["key"], ["year"], growth={"growth": "x"}, rolling_means={"mean": "x"}
    ).orderBy("year")
    assert to_tuples(result_df.select("growth", "mean")) == [
        (None, 100),
        (10.01, 105.01),
        (-100, 70),
        (None, 35),
    ]


def test_pct_change_forward_fills_nulls(spark):
    rows = [(1, year, value) for year, value in enumerate([100, None, 110, 0, 5])]
    df = make_df(spark, rows, "key int, year int, value double")
    assert column(with_pct_change(df, ["key"]).orderBy("year"), "pct_change") == [
        None,
        0,
        10,
        -100,
        None,
    ]


def test_previous_year_max_does_not_skip_all_null_year(spark):
    df = make_df(
        spark,
        [(1, 1, 5), (1, 1, 8), (1, 4, None), (1, 5, 2), (1, 6, 3)],
        "key int, year int, x double",
    )
    result_df = with_previous_year_max(df, ["key"], "x", "before").orderBy("year")
    assert column(result_df, "before") == [None, None, 8, None, 2]


def test_split_detects_oversized_group_in_highly_compressed_input(spark, tmp_path):
    spark.range(20_000_000, numPartitions=4).select(
        F.lit("CO").alias("key")
    ).write.parquet(str(tmp_path / "copies"))
    assert (
        split_by_group_size(spark.read.parquet(str(tmp_path / "copies")), ["key"]).large
        is not None
    )
