"""Distribution statistics for each indicator, across the whole panel and per country.

Panel-wide statistics have a few very large groups, one per indicator. Per-country statistics have many groups,
some of which may also be very large. Countries are grouped by exact name, and rows are not deduplicated.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import CONTROL_CHART_MEASURES, PROFILED_MEASURES, SEED
from macropanel.operators import density, moments, normality, outliers
from macropanel.operators.groups import GROUP_SIZE, POSITION, LargeGroups, SmallGroups
from macropanel.operators.reshape import (
    filter_complete_cases,
    fill_missing_groups,
    unpivot_measures,
    zero_below,
)
from macropanel.operators.skew import GroupTransform, apply_per_series
from macropanel.sources.scratch import materialize

INDICATOR_GROUPS = LargeGroups(["indicator"], never_null=True)
COUNTRY_SERIES_KEYS = ("country_name", "indicator")

# Magnitudes below which a density, a grid coordinate and a normality p-value are reported as 0.
DENSITY_ZERO_THRESHOLD = 1e-30
COORDINATE_ZERO_THRESHOLD = 1e-9
NORMALITY_P_ZERO_THRESHOLD = 1e-6

# The Shapiro-Wilk p-value approximation is calibrated up to this sample size.
NORMALITY_SAMPLE_SIZE = 5000


def _unpivot_profiled_measures(panel: DataFrame) -> DataFrame:
    return unpivot_measures(panel, [], PROFILED_MEASURES)


def _apply_per_country(
    panel: DataFrame, measures: Sequence[str], operator: GroupTransform
) -> DataFrame:
    unpivot = partial(unpivot_measures, ids=["country_name"], measures=measures)
    return apply_per_series(
        filter_complete_cases(panel, ["country_name"]),
        COUNTRY_SERIES_KEYS,
        unpivot,
        operator,
    )


def describe_measures(panel: DataFrame) -> DataFrame:
    """Return one row of summary statistics per indicator: location, spread, sigma bands and shape."""
    return fill_missing_groups(
        moments.describe(_unpivot_profiled_measures(panel), INDICATOR_GROUPS),
        "indicator",
        PROFILED_MEASURES,
        ["n"],
    )


def indicator_histogram(panel: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram with equal-width bins for each indicator."""
    return density.histogram(_unpivot_profiled_measures(panel), INDICATOR_GROUPS, bins)


def indicator_density(panel: DataFrame, points: int = 200) -> DataFrame:
    """Approximate each indicator's kernel density estimate to within a fraction of a percent."""
    return density.kernel_density(
        _unpivot_profiled_measures(panel), INDICATOR_GROUPS, points, merge_close=True
    )


def qq_fit(panel: DataFrame) -> DataFrame:
    """Return Q-Q plot data per indicator: every value, its normal quantile and the fitted line."""
    return normality.qq_fit(_unpivot_profiled_measures(panel), INDICATOR_GROUPS)


def normality_test(
    panel: DataFrame, sample_size: int = NORMALITY_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Run the Shapiro-Wilk test on a reproducible random sample per indicator, returning the result and sample."""
    sample = normality.sample_values(
        _unpivot_profiled_measures(panel), INDICATOR_GROUPS, sample_size, seed
    )
    results = normality.shapiro_wilk(
        sample,
        SmallGroups(INDICATOR_GROUPS.keys),
        population=F.first("population"),
        sample_values=F.sort_array(F.collect_list("value")),
    )
    return fill_missing_groups(
        results, "indicator", PROFILED_MEASURES, ["n", "population"]
    ).select(
        "indicator",
        F.col("population").alias("n"),
        F.col("n").cast("int").alias("sample_size"),
        F.coalesce("sample_values", F.array()).alias("sample_values"),
        *("w", "p_value", "verdict"),
    )


def country_normality(panel: DataFrame) -> DataFrame:
    """Run the Shapiro-Wilk test per country and indicator, without sampling."""
    results = _apply_per_country(panel, PROFILED_MEASURES, normality.shapiro_wilk)
    return zero_below(results, NORMALITY_P_ZERO_THRESHOLD, "p_value")


def country_density(panel: DataFrame, points: int = 100) -> DataFrame:
    """Compute the exact kernel density estimate per country and indicator, for violin plots."""
    curves = _apply_per_country(
        panel, CONTROL_CHART_MEASURES, partial(density.kernel_density, points=points)
    )
    return zero_below(
        zero_below(curves.drop("bandwidth"), COORDINATE_ZERO_THRESHOLD, "x"),
        DENSITY_ZERO_THRESHOLD,
        "density",
    )


def box_stats(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics per country and indicator, ranked by median, with the indicator's global mean."""
    stats_df = _apply_per_country(panel, CONTROL_CHART_MEASURES, outliers.box_stats)
    ranked = INDICATOR_GROUPS.numbered(
        materialize(stats_df), ["median", "country_name"]
    ).drop(GROUP_SIZE)
    global_means = INDICATOR_GROUPS.totals(
        unpivot_measures(panel, [], CONTROL_CHART_MEASURES), global_mean=F.avg("value")
    )
    return INDICATOR_GROUPS.attach(
        ranked.withColumnRenamed(POSITION, "median_order"), global_means
    )


def coefficient_of_variation(panel: DataFrame) -> DataFrame:
    """Compute the CV per country and indicator. Drop countries with no defined CV and fill remaining nulls with 0."""
    names = ("cv_gdp_per_capita", "cv_inflation", "cv_unemployment")
    aggs = [
        moments.coefficient_of_variation(measure).alias(name)
        for name, measure in zip(names, CONTROL_CHART_MEASURES)
    ]
    matrix = (
        filter_complete_cases(panel, ["country_name"])
        .groupBy("country_name")
        .agg(*aggs)
    )
    return matrix.dropna(how="all", subset=names).fillna(0.0)


def _unpivot_controlled_measures(panel: DataFrame) -> DataFrame:
    ids = ["country_name", "year"]
    return unpivot_measures(
        filter_complete_cases(panel, ids), ids, CONTROL_CHART_MEASURES
    )


def outlier_limits(panel: DataFrame) -> DataFrame:
    """Compute each indicator's IQR fences, mean and standard deviation over rows with a country name and year."""
    return outliers.outlier_limits(
        _unpivot_controlled_measures(panel), INDICATOR_GROUPS
    )


def iqr_sigma_flags(panel: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each value that has a country name and year, with IQR and 3-sigma flags based on ``outlier_limits``."""
    flagged = outliers.with_outlier_flags(
        _unpivot_controlled_measures(panel), INDICATOR_GROUPS, limits
    )
    return flagged.select(
        "indicator", "country_name", "year", "value", "outlier_iqr", "outlier_3sigma"
    )


def outlier_rates(panel: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each indicator's IQR fences and its outlier count under each ``iqr_sigma_flags`` rule."""
    long_df = _unpivot_controlled_measures(panel)
    flagged = outliers.with_outlier_flags(long_df, INDICATOR_GROUPS, limits)
    country_counts = INDICATOR_GROUPS.totals(
        long_df, country_count=F.count_distinct("country_name")
    )
    return INDICATOR_GROUPS.attach(
        outliers.outlier_rates(flagged, INDICATOR_GROUPS), country_counts
    ).select(
        *("indicator", "n", "country_count", "q1", "q3", "lower_fence", "upper_fence"),
        *("iqr_outliers", "sigma_outliers", "iqr_outlier_pct"),
    )
