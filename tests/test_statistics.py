"""Tests comparing statistics that cannot be expressed in SQL against reference implementations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import NormalDist, fmean, stdev

import numpy as np
import pytest

from macropanel.config import (
    CONTROL_CHART_MEASURES,
    GDP_PER_CAPITA,
    MEASURES,
    PROFILED_MEASURES,
)
from macropanel.jobs import reports
from macropanel.operators import capability, density, moments
from macropanel.operators.groups import LargeGroups, SmallGroups
from macropanel.operators.trimming import compute_trimmed_limits
from macropanel.plans import process_control
from macropanel.plans.relationships import AMOUNT_MEASURES, RATE_MEASURES
from macropanel.queries import analytics, analytics_sql, feed, feed_sql, statistics
from macropanel.sources.tables import Tables
from tests import brute_force, odd_tables
from tests.helpers import assert_rows_equal, column, make_df, run_sql, to_tuples

GROUPS_BY_KEY = SmallGroups(["key"])


def create_key_value_df(spark, **groups):
    return make_df(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value double",
    )


def load_panel_rows(input_dir, *non_null_columns):
    rows = run_sql("FROM economic_indicators", input_dir).to_pylist()
    return [
        row for row in rows if all(row[name] is not None for name in non_null_columns)
    ]


def load_sorted_values(input_dir, measure):
    return sorted(row[measure] for row in load_panel_rows(input_dir, measure))


def load_points_by_country(input_dir, rate):
    points = defaultdict(list)
    for row in load_panel_rows(input_dir, "country_name", GDP_PER_CAPITA, rate):
        points[row["country_name"]].append((row[GDP_PER_CAPITA], row[rate]))
    return points


def assert_near_rank(value, sorted_values, probability):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank, "not one of the values"
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_describe_returns_null_for_undefined_moments(spark):
    df = create_key_value_df(
        spark,
        skewed=[1, 2, 3, 4, 5, 6, 7, 40],
        one=[5],
        three=[1, 2, 4],
        flat=[0.1] * 7,
    )
    actual = moments.describe(df, LargeGroups(["key"]))
    expected = [
        ("skewed", 8.5, 4.5, 12.884099, 2.693149, 7.430570),
        ("one", 5.0, 5.0, None, None, None),
        ("three", 7 / 3, 2.0, 1.527525, 0.935220, None),
        ("flat", 0.1, 0.1, 0.0, None, None),
    ]
    assert_rows_equal(
        actual.select("key", "mean", "median", "sd", "skewness", "kurtosis"),
        expected,
        1e-6,
    )


def test_histogram_edges(spark):
    df = create_key_value_df(
        spark, tenths=[i / 10 for i in range(31)], flat=[0.07] * 3, vast=[0, 1e30, 3e30]
    )
    bins = density.histogram(df, GROUPS_BY_KEY).orderBy("bin").collect()
    counts = {
        key: {row.bin: row.n for row in bins if row.key == key and row.n}
        for key in ("tenths", "flat", "vast")
    }
    assert counts["tenths"] == dict.fromkeys(range(1, 30), 1) | {30: 2}
    assert counts["flat"] == {16: 3}
    assert sum(counts["vast"].values()) == 3


def test_approximate_kde_is_close_to_exact_kde(spark, larger_dir):
    curves = (
        statistics.indicator_density(spark, larger_dir).orderBy("grid_index").toPandas()
    )
    for measure in PROFILED_MEASURES:
        values = np.array(load_sorted_values(larger_dir, measure))
        curve = curves[curves.indicator == measure]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values[0], values[-1], 200)
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        assert list(curve.x) == pytest.approx(list(grid))
        assert list(curve.bandwidth) == pytest.approx([bandwidth] * 200)
        assert np.abs(curve.density - exact).max() < 0.001 * exact.max()


def test_qq_fit(spark, odd_dir):
    expected = []
    for measure in PROFILED_MEASURES:
        values = load_sorted_values(odd_dir, measure)
        n = len(values)
        plotting_positions = [
            1 - 0.5 ** (1 / n),
            *((i - 0.3175) / (n + 0.365) for i in range(2, n)),
            0.5 ** (1 / n),
        ]
        points = list(zip(map(NormalDist().inv_cdf, plotting_positions), values))
        slope, intercept, r, *_ = brute_force.fit_line(points)
        expected += [
            (measure, i, y, z, slope, intercept, r * r)
            for i, (z, y) in enumerate(points, start=1)
        ]
    assert_rows_equal(statistics.qq_fit(spark, odd_dir), expected, 1e-9)


def test_country_normality(as_if_huge, odd_dir):
    expected = []
    for measure in PROFILED_MEASURES:
        rows = load_panel_rows(odd_dir, "country_name", measure)
        for name, n in Counter(row["country_name"] for row in rows).items():
            w, p_value = brute_force.shapiro_wilk(
                [row[measure] for row in rows if row["country_name"] == name]
            )
            expected.append(
                (name, measure, n, w, 0.0 if w and p_value < 1e-6 else p_value)
            )
    assert_rows_equal(
        statistics.country_normality(as_if_huge, odd_dir).drop("verdict"),
        expected,
        1e-7,
    )


def test_normality_test_uses_representative_sample(spark, larger_dir):
    results = statistics.normality_test(spark, larger_dir).collect()
    assert {row.indicator for row in results} == set(PROFILED_MEASURES)
    for row in results:
        values, sample = (
            load_sorted_values(larger_dir, row.indicator),
            row.sample_values,
        )
        assert (row.n, row.sample_size, sample) == (len(values), 5000, sorted(sample))
        assert not Counter(sample) - Counter(values)
        assert (
            max(
                abs(bisect_right(sample, x) / 5000 - bisect_right(values, x) / row.n)
                for x in values
            )
            < 0.03
        )
        assert (row.w, row.p_value) == pytest.approx(
            brute_force.shapiro_wilk(sample), abs=1e-9
        )


def test_linear_fit_and_confidence_band(spark, odd_dir):
    fits = {
        row.indicator_y: row for row in statistics.linear_fit(spark, odd_dir).collect()
    }
    bands = statistics.regression_band(spark, odd_dir).orderBy("grid_index").toPandas()
    for rate in RATE_MEASURES:
        points = [
            point
            for country_points in load_points_by_country(odd_dir, rate).values()
            for point in country_points
        ]
        fit, band, (x, y) = (
            fits[rate],
            bands[bands.indicator_y == rate],
            np.array(points).T,
        )
        fit_stats = (fit.slope, fit.intercept, fit.r, fit.slope_stderr, fit.p_value)
        assert fit_stats == pytest.approx(brute_force.fit_line(points))
        assert (fit.n, fit.r_squared) == (len(points), pytest.approx(fit.r**2))

        grid = np.linspace(x.min(), x.max(), 100)
        residual_sd = math.sqrt(
            ((y - fit.intercept - fit.slope * x) ** 2).sum() / (fit.n - 2)
        )
        std_errors = residual_sd * np.sqrt(
            1 / fit.n + (grid - x.mean()) ** 2 / (x.var() * fit.n)
        )
        assert list(band.fitted) == pytest.approx(
            list(fit.intercept + fit.slope * grid)
        )
        t_values = [
            *((band.band_high - band.fitted) / std_errors),
            *((band.fitted - band.band_low) / std_errors),
        ]
        assert t_values == pytest.approx([t_values[0]] * 200)
        assert brute_force.t_two_sided_p_value(t_values[0], fit.n - 2) == pytest.approx(
            0.05
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_country_linear_fits(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = [
        (name, rate, len(points), *brute_force.fit_line(points))
        for rate in RATE_MEASURES
        for name, points in load_points_by_country(input_dir, rate).items()
    ]
    assert_rows_equal(
        statistics.country_linear_fits(spark, input_dir).drop("stars"), expected, 1e-7
    )


def test_correlation_report(spark, data_dir):
    rows = load_panel_rows(data_dir, *MEASURES)
    raw_values = {name: np.array([row[name] for row in rows]) for name in MEASURES}
    log_values = raw_values | {
        name: np.log1p(raw_values[name].clip(0)) for name in AMOUNT_MEASURES
    }
    expected = []
    for x, y in combinations(sorted(MEASURES), 2):
        r, log_r = (
            float(np.corrcoef(values[x], values[y])[0, 1])
            for values in (raw_values, log_values)
        )
        p_value = brute_force.p_value_from_r_squared(r * r, len(rows))
        expected.append(
            (
                x,
                y,
                len(rows),
                r,
                log_r,
                p_value,
                "*" * sum(p_value < alpha for alpha in (0.05, 0.01, 0.001)),
            )
        )
    assert_rows_equal(reports.correlation_report_job(spark, data_dir), expected, 1e-8)


def test_capability_dashboard(spark, odd_dir):
    expected = []
    for measure, lsl, _, usl in odd_tables.LIMITS:
        values = load_sorted_values(odd_dir, measure)
        mean, sd = fmean(values), stdev(values)
        cpu = (usl - mean) / 3 / sd
        cpl = (mean - lsl) / 3 / sd
        dpmo = 1e6 * (NormalDist(mean, sd).cdf(lsl) + 1 - NormalDist(mean, sd).cdf(usl))
        cp, cpk = (cpu + cpl) / 2, min(cpu, cpl)
        expected.append(
            (measure, len(values), mean, sd, cp, cpu, cpl, cpk, 3 * cpk, dpmo, "red")
        )
    assert_rows_equal(reports.capability_dashboard_job(spark, odd_dir), expected, 1e-9)


def test_capability_assigns_grades_and_excludes_constant_groups(spark):
    df = create_key_value_df(
        spark, capable=[4.5, 5, 5.5], marginal=[4, 5, 6], flat=[5, 5, 5]
    )
    actual = capability.process_capability(
        moments.moments(df, ["key"]).selectExpr("*", "2D AS lsl", "8D AS usl")
    )
    expected = [
        ("capable", 2.0, 0.00197317529, "green"),
        ("marginal", 1.0, 2699.796063, "orange"),
    ]
    assert_rows_equal(actual.select("key", "cpk", "dpmo", "grade"), expected, 1e-8)


def test_unpadded_capability_curve_spans_data_range(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    curve = process_control.capability_curve(
        tables.panel, tables.spec_limits, points=2, padding=None
    )
    gdp_per_capita = load_sorted_values(odd_dir, GDP_PER_CAPITA)
    assert sorted(column(curve.where(curve.indicator == GDP_PER_CAPITA), "x")) == [
        gdp_per_capita[0],
        gdp_per_capita[-1],
    ]


def test_trimmed_control_limits(spark, data_dir):
    expected = []
    for measure in CONTROL_CHART_MEASURES:
        values = load_sorted_values(data_dir, measure)
        n_retained, n_trims, mean, sd, converged = brute_force.compute_trimmed_stats(
            values
        )
        expected.append(
            (
                measure,
                len(values),
                n_retained,
                n_trims,
                mean,
                sd,
                mean - 3 * sd,
                mean + 3 * sd,
                converged,
            )
        )
    assert_rows_equal(
        statistics.trimmed_control_limits(spark, data_dir), expected, 1e-10
    )


def test_trimmed_limits_edge_cases(spark):
    groups = {
        "one": [3.0],
        "ends_flat": [0.1] * 30 + [99.0],
        "huge_outlier": [1 + i / 100 for i in range(40)] + [1e15],
        "far_from_zero": [1e12 + i / 4 for i in range(40)],
        "never_settles": [0.0] * 30 + [10.0**power for power in range(9)],
    }
    actual = compute_trimmed_limits(
        create_key_value_df(spark, **groups), "key", max_trims=3
    ).drop("n", "lcl", "ucl")
    assert_rows_equal(
        actual,
        [
            (key, *brute_force.compute_trimmed_stats(values, 3))
            for key, values in groups.items()
        ],
        1e-10,
    )


def test_outliers_match_rows_outside_approximate_iqr_fences(spark, larger_dir):
    outliers = analytics.unemployment_outliers_approx(spark, larger_dir).collect()
    [(q1, q3, low, high)] = {row[3:] for row in outliers}
    staged_sql = (
        f"SELECT country, year, unemployment_rate FROM ({analytics_sql.STAGED_PANEL})"
    )
    rows = [
        row for row in to_tuples(run_sql(staged_sql, larger_dir)) if row[2] is not None
    ]
    sorted_rates = sorted(rate for *_, rate in rows)
    assert_near_rank(q1, sorted_rates, 0.25)
    assert_near_rank(q3, sorted_rates, 0.75)
    fences = round(q1 - 1.5 * (q3 - q1), 3), round(q3 + 1.5 * (q3 - q1), 3)
    assert (low, high) == pytest.approx(fences, abs=0.0051)
    assert_rows_equal(
        [row[:3] for row in outliers],
        [row for row in rows if not fences[0] <= row[2] <= fences[1]],
    )


def test_feed_profile_is_within_error_bounds(spark, larger_dir):
    exact = f"""SELECT indicator, year, list(value ORDER BY value), count(DISTINCT country_code)
                FROM ({feed_sql.CLEAN_OBSERVATIONS}) GROUP BY 1, 2"""
    groups = {row[:2]: row[2:] for row in to_tuples(run_sql(exact, larger_dir))}
    profile = feed.approx_yearly_profile(spark, larger_dir).collect()
    assert sorted(row[:2] for row in profile) == sorted(groups)
    for row in profile:
        sorted_values, country_count = groups[row.indicator, row.year]
        assert (row.n, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert abs(row.approx_countries - country_count) <= max(0.1 * country_count, 2)
        for quartile, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_rank(quartile, sorted_values, probability)


def test_slope_stderr_is_accurate_for_near_perfect_fit_and_zero_for_perfect_fit(
    spark, tmp_path
):
    points_by_country = {
        "Near": [(10000.0, 100.0), (50000.02, 500.0), (90000.0, 900.0)],
        "Exact": [(90000.01, 0.1), (90000.02, 0.2), (90000.07, 0.7)],
    }
    panel = [
        ("CO", name, 2020, 1.0, x, y, None, 1.0)
        for name, points in points_by_country.items()
        for x, y in points
    ]
    fits_df = statistics.country_linear_fits(
        spark, odd_tables.write(tmp_path, economic_indicators=panel)
    )
    country_stats = {
        row.country_name: (row.slope_stderr, row.p_value) for row in fits_df.collect()
    }
    assert country_stats == {
        "Near": pytest.approx((2.886751e-9, 1.837763e-7), rel=1e-6, abs=0),
        "Exact": (0.0, 0.0),
    }
    pooled_fit_df = statistics.linear_fit(
        spark, odd_tables.write(tmp_path / "near", economic_indicators=panel[:3])
    )
    [pooled_stats] = to_tuples(
        pooled_fit_df.where("n > 0").select("slope_stderr", "p_value")
    )
    assert pooled_stats == pytest.approx(country_stats["Near"], rel=1e-9, abs=0)
