import random

import pytest

from macropanel.operators.control_charts import (
    with_series_stats,
    count_signals,
    with_ewma_chart,
    with_shewhart_chart,
)
from macropanel.operators.groups import LargeGroups, SmallGroups
from macropanel.plans import process_control
from tests import brute_force
from tests.helpers import column, make_df, to_tuples

SMALL = SmallGroups(["key"])
LARGE = LargeGroups(["key"])


def create_centred_series(spark, values, groups=SMALL):
    df = make_df(
        spark,
        [("only", *point) for point in enumerate(values)],
        "key string, time int, value double",
    )
    return with_series_stats(df, groups, ["time"])


@pytest.fixture(scope="module")
def wandering():
    rng, values = random.Random(4), [0.0, 0.0]
    for _ in range(7000):
        values.append(round(1.5 * values[-1] - 0.6 * values[-2] + rng.gauss(0, 1), 1))
    return values


def test_shewhart_and_ewma_charts_match_worked_example(spark):
    chart_df = with_ewma_chart(
        with_shewhart_chart(
            create_centred_series(spark, [1, 2, 3, 4, 5, 6, 7, 40]), SMALL
        ),
        SMALL,
    )
    points = chart_df.orderBy("position").collect()
    first = points[0]
    assert (first.mean_range, first.lcl, first.ucl) == pytest.approx(
        (5.571429, -6.317629, 23.317629)
    )
    assert first.range_ucl == pytest.approx(18.201857)
    assert [(p.rule1, p.range_out, p.rule2, p.rule3) for p in points] == [
        (False, False, False, True)
    ] * 7 + [(True, True, False, True)]
    assert [p.ewma for p in points] == pytest.approx(
        [8.5, 7.2, 6.36, 5.888, 5.7104, 5.76832, 6.014656, 12.8117248]
    )


def test_point_on_centre_line_resets_run(spark):
    chart_df = with_shewhart_chart(
        create_centred_series(spark, [1] * 8 + [0] + [1] * 9 + [-17]), SMALL
    ).orderBy("position")
    assert column(chart_df, "rule2") == [False] * 9 + [True] * 9 + [False]


@pytest.mark.parametrize(
    ("values", "limit"),
    [([0.1] * 30, 0.1), ([0.1], None)],
    ids=["constant", "one point"],
)
def test_zero_variance_series_have_no_signals(spark, values, limit):
    assert to_tuples(count_signals(create_centred_series(spark, values), SMALL)) == [
        ("only", len(values), 0.1, limit, limit, *[0] * 6)
    ]


def test_run_rules_across_blocks_match_brute_force(spark, wandering):
    chart_df = with_shewhart_chart(
        create_centred_series(spark, wandering, LARGE), LARGE
    ).orderBy("position")
    assert to_tuples(
        chart_df.select("rule2", "rule3")
    ) == brute_force.evaluate_run_rules(wandering)


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_ewma_across_blocks_matches_brute_force(spark, wandering, weight):
    values = [*wandering[:1650], 1e12, -1e12, *wandering[1650:]]
    chart_df = with_ewma_chart(
        create_centred_series(spark, values, LARGE), LARGE, weight=weight
    ).orderBy("position")
    assert column(chart_df, "ewma")[200:] == pytest.approx(
        brute_force.ewma(values, weight)[200:], rel=1e-9, abs=1e-9
    )


def test_ewma_requires_weight_between_zero_and_one(spark):
    with pytest.raises(ValueError, match="weight"):
        with_ewma_chart(create_centred_series(spark, [1, 2]), SMALL, weight=1)


@pytest.mark.parametrize("groups", [SMALL, LARGE], ids=["small", "large"])
def test_ewma_preserves_precision_after_spike(spark, groups):
    rng = random.Random(2)
    values = [
        1e18 if position == 100 else rng.uniform(0, 10) for position in range(5000)
    ]
    chart_df = with_ewma_chart(
        create_centred_series(spark, values, groups), groups
    ).orderBy("position")
    assert column(chart_df, "ewma") == pytest.approx(
        brute_force.ewma(values, 0.2), rel=1e-11
    )


def test_low_weight_ewma_propagates_state_across_all_blocks(spark, wandering):
    values = [0.0, 1e9, *wandering]
    chart_df = with_ewma_chart(
        create_centred_series(spark, values, LARGE), LARGE, weight=0.0005
    ).orderBy("position")
    assert column(chart_df, "ewma") == pytest.approx(
        brute_force.ewma(values, 0.0005), rel=1e-10
    )


def test_nelson_rules_detect_trend_with_tiny_increments(spark):
    points = [("inflation", 2000 + step, 3 + step * 4e-10) for step in range(7)]
    chart_df = process_control.nelson_rules(
        make_df(spark, points, "indicator string, year int, value double")
    )
    assert column(chart_df, "rule3") == [True] * 7
