import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.functions import exact, formats, labels, parsing, scores
from tests import helpers
from tests.brute_force import t_two_sided_p_value
from tests.helpers import column, make_df, to_tuples


def evaluate(spark, expression, inputs, schema):
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return column(
        make_df(spark, rows, schema).select(expression.alias("result")), "result"
    )


def assert_expression_results(spark, expression, cases, schema):
    assert evaluate(spark, expression, cases, schema) == list(cases.values())


def decimal(figure: float) -> Fraction:
    return Fraction(repr(figure))


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**places + Fraction(1, 2)) / 10**places, value
    )


def aggregate_groups(spark, groups, *expressions):
    rows = [(index, value) for index, group in enumerate(groups) for value in group]
    agg_exprs = [
        expression.alias(f"result_{index}")
        for index, expression in enumerate(expressions)
    ]
    result_df = make_df(spark, rows, "id int, x double").groupBy("id").agg(*agg_exprs)
    return [row[1:] for row in sorted(to_tuples(result_df))]


def groups_strategy(value_strategy):
    return st.lists(
        st.lists(value_strategy, min_size=1, max_size=6), min_size=30, max_size=60
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    groups_strategy(
        st.one_of(st.integers(-300, 300), st.integers(-(10**15), 10**15)).map(
            lambda cents: cents / 100
        )
    )
)
def test_sums_and_means_match_fraction_arithmetic(spark, groups):
    groups = [*groups, [1.0, 1.01], [-0.01, 0.0, 0.0], [6e13 + 0.25, 0.5], [1e20, 3e20]]
    sums = [(sum(map(decimal, group)), len(group)) for group in groups]
    assert aggregate_groups(
        spark,
        groups,
        exact.total("x"),
        exact.mean("x"),
        exact.mean("x", 1),
        exact.mean("x", 0),
    ) == [
        (
            float(total),
            *(round_half_away_from_zero(total / count, places) for places in (2, 1, 0)),
        )
        for total, count in sums
    ]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    groups_strategy(
        st.one_of(
            st.integers(-5000, 5000).map(lambda n: n / 200), st.floats(1e-3, 1e13)
        )
    )
)
def test_half_even_mean_matches_fraction_arithmetic(spark, groups):
    groups = [
        *groups,
        [2.675],
        [2.665],
        [-0.125],
        [0.005000000000000001],
        [0.01, 1e-19],
        [9e12 + 0.125] * 40,
    ]
    expected = [
        (float(round(sum(map(decimal, group)) / len(group), 2)),) for group in groups
    ]
    assert aggregate_groups(spark, groups, exact.mean_half_even("x")) == expected


def test_aggregates_handle_extreme_values(spark):
    expressions = [exact.total("x"), exact.mean("x"), exact.unrounded_mean("x")]
    actual = aggregate_groups(
        spark, [[1e300, 3e300], [8e23, 8e23], [1e30, -1e30, 0.75]], *expressions
    )
    assert actual == [(4e300, 2e300, 2e300), (16e23, 8e23, 8e23), (0.75, 0.25, 0.25)]
    groups = [[1e300, 3e300], [1e-300], [1e16, 0.0]]
    assert aggregate_groups(spark, groups, exact.mean_half_even("x")) == [
        (2e300,),
        (0.0,),
        (5e15,),
    ]


def test_large_values_are_summed_exactly_in_any_order(spark):
    cases = [
        (1.2e24, -8e23),
        (1e16, -1e16, 1.0),
        (3e35, 0.02, -3e35),
        (1e300, 2.0, -1e300),
        (1.5e24, -6e23, -9e23),
    ]
    groups = [permutation for case in cases for permutation in permutations(case)]
    sums = [(sum(map(decimal, group)), len(group)) for group in groups]
    assert aggregate_groups(
        spark, groups, exact.total("x"), exact.mean("x"), exact.mean_half_even("x")
    ) == [
        (
            float(total),
            round_half_away_from_zero(total / count, 2),
            float(round(total / count, 2)),
        )
        for total, count in sums
    ]


def test_aggregates_return_null_for_all_null_group(spark):
    expressions = [
        exact.total("x"),
        exact.mean("x"),
        exact.unrounded_mean("x"),
        exact.mean_half_even("x"),
    ]
    assert aggregate_groups(spark, [[None]], *expressions) == [(None,) * 4]


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_round_half_up_matches_spark_round(spark, places):
    near_ties_expr = f"(hash(id) div pow(10, id % 9)::BIGINT) / 1e{places + 1}"
    df = spark.range(300_000).selectExpr(
        f"explode(array({near_ties_expr}, hash(id) / 7e5)) AS x"
    )
    assert df.filter(exact.round_half_up("x", places) != F.round("x", places)).isEmpty()


def test_growth_rounds_exact_ties_away_from_zero(spark):
    rng = random.Random(1)
    bases = [rng.randint(1, 10**9) * 200 for _ in range(500)]
    pairs = [
        ((base * 100 + base // 200 * rng.randrange(-999, 999, 2)) / 100, float(base))
        for base in bases
    ]
    expected = [
        round_half_away_from_zero((decimal(value) / decimal(base) - 1) * 100, 2)
        for value, base in pairs
    ]
    assert (
        evaluate(spark, scores.growth_pct("a", "b"), pairs, "a double, b double")
        == expected
    )


def test_health_score_matches_fraction_arithmetic_on_ties(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.randint(0, 6000) * 16.0,
            rng.randint(-500, 1800) / 100,
            rng.randint(0, 1500) / 100,
        )
        for _ in range(999)
    ]
    expected = [
        round_half_away_from_zero(
            min(gdp_per_capita / 1600, 50)
            + max(25 - 2 * abs(inflation - 2), 0)
            + max(25 - 2 * unemployment, 0),
            1,
        )
        for gdp_per_capita, inflation, unemployment in (
            map(decimal, row) for row in rows
        )
    ]
    assert (
        evaluate(
            spark,
            scores.health_score("a", "b", "c"),
            rows,
            "a double, b double, c double",
        )
        == expected
    )


def test_health_score_variants_differ_in_values_and_null_handling(spark):
    cases = {
        (80000, 2, 0): [100.0, 96.0],
        (40000, 4, 5): [61.0, 82.0],
        (8000, 50, 20): [5.0, 16.0],
        (20000, -5, 0): [48.5, 110.0],
        (None, None, None): [74.0, 40.0],
    }
    scores_expr = F.array(
        scores.health_score("a", "b", "c"), scores.health_score_linear("a", "b", "c")
    )
    assert_expression_results(spark, scores_expr, cases, "a double, b double, c double")


def test_labels_at_boundary_values(spark):
    high, mid, developing, attention = labels.TIERS
    tiers = {
        70: high,
        69.9: mid,
        45: mid,
        20: developing,
        19.9: attention,
        None: attention,
    }
    assert_expression_results(spark, labels.performance_tier("x"), tiers, "x double")
    contraction, slow, moderate, strong = labels.REGIMES
    regimes = {-0.01: contraction, 0: slow, 2: moderate, 5: strong, None: strong}
    assert_expression_results(spark, labels.growth_regime("x"), regimes, "x double")
    stars = {0: "***", 0.001: "**", 0.01: "*", 0.05: "", None: ""}
    assert_expression_results(spark, labels.significance_stars("x"), stars, "x double")
    assert_expression_results(
        spark,
        labels.decade_label("x"),
        {1999: "other", 2009: "2000s", 2020: "2020s", 2030: "other"},
        "x int",
    )


def test_named_event_takes_precedence_over_recovery_label(spark):
    cases = {
        (2009, 9): "Global Financial Crisis",
        (2021, 7.01): "Exceptional Recovery Year",
        (2021, 7): None,
    }
    assert_expression_results(
        spark, labels.notable_event("year", "growth"), cases, "year int, growth double"
    )


def test_formats_match_python_formatting(spark):
    values = [step / 100 for step in range(-400, 400, 5)] + [1234567.5, -1200.5]
    assert evaluate(spark, formats.dollars("x"), values, "x double") == [
        f"${x:,.0f}" for x in values
    ]
    assert evaluate(spark, formats.percent("x"), values, "x double") == [
        f"{x:.1f}%" for x in values
    ]
    assert_expression_results(
        spark, formats.trillions("x"), {1.05134e15: "$1051.3T", None: "N/A"}, "x double"
    )
    assert_expression_results(
        spark,
        formats.trend_arrow("x"),
        {4.21: "▲ 4.2%", 0: "▼ 0.0%", -1: "▼ 1.0%", None: "N/A"},
        "x double",
    )


def test_parse_finite_number_accepts_only_plain_finite_numbers(spark):
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "-3.": -3.0, "1E+02": 100.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "..",
        "NaN",
        "Infinity",
        "1e999",
        "1,234.5",
        "4d",
        "0x1p3",
        "1\n",
        "\t1",
        "−3",
        "١",
    ]
    assert_expression_results(
        spark,
        parsing.parse_finite_number("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
        "x string",
    )


def test_parse_year_accepts_only_four_ascii_digits(spark):
    invalid_inputs = [None, "", "2021Q3", "FY2019", " 2020", "2020\n", "+202", "٢٠٢٠"]
    assert_expression_results(
        spark,
        parsing.parse_year("x"),
        {"2020": 2020} | dict.fromkeys(invalid_inputs),
        "x string",
    )


def test_utc_date_ignores_session_time_zone(spark):
    with helpers.settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        instant = datetime(2024, 9, 1, 23, 59, 59, tzinfo=UTC)
        assert_expression_results(
            spark, parsing.utc_date("x"), {instant: date(2024, 9, 1)}, "x timestamp"
        )


def test_capitalise_words_uses_upper_case_not_title_case(spark):
    cases = {
        "ǆa ǅA": "Ǆa Ǆa",
        "côte d'IVOIRE": "Côte D'ivoire",
        " a  bC-d": " A  Bc-d",
        "ΟΔΟΣ  ΩΣ": "Οδος  Ως",
    }
    assert_expression_results(
        spark,
        formats.capitalise_words("name"),
        cases | {"": "", None: None},
        "name string",
    )
