"""Relationships between indicators: correlations, regressions on GDP per capita, and joint densities."""

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import (
    CONTROL_CHART_MEASURES,
    GDP,
    GDP_PER_CAPITA,
    INFLATION,
    MEASURES,
    POPULATION,
    UNEMPLOYMENT,
)
from macropanel.operators import correlation
from macropanel.operators.density import kernel_density_2d
from macropanel.operators.groups import LargeGroups
from macropanel.operators.reshape import (
    filter_complete_cases,
    log_scale,
    fill_missing_groups,
    pair_up,
    zero_below,
)
from macropanel.operators.skew import apply_per_series
from macropanel.plans.distributions import (
    COORDINATE_ZERO_THRESHOLD,
    DENSITY_ZERO_THRESHOLD,
)

# Amounts span orders of magnitude, so they are also compared on a log scale. Rates are not.
AMOUNT_MEASURES = (GDP, GDP_PER_CAPITA, POPULATION)
RATE_MEASURES = (UNEMPLOYMENT, INFLATION)
REGRESSION_PAIRS = [(GDP_PER_CAPITA, rate) for rate in RATE_MEASURES]

COEFFICIENT_ZERO_THRESHOLD = 1e-10


def correlation_significance(panel: DataFrame) -> DataFrame:
    """Compute raw and log-scale correlations per measure pair, with the significance of the raw correlation."""
    log_columns = {name: f"log_{name}" for name in AMOUNT_MEASURES}
    df = filter_complete_cases(panel, MEASURES).withColumns(
        {col: log_scale(name) for name, col in log_columns.items()}
    )
    pair_aggs = [
        F.struct(
            F.lit(x).alias("indicator_x"),
            F.lit(y).alias("indicator_y"),
            F.count("*").alias("n"),
            correlation.pearson(x, y).alias("r"),
            correlation.pearson(log_columns.get(x, x), log_columns.get(y, y)).alias(
                "log_r"
            ),
        )
        for x, y in combinations(sorted(MEASURES), 2)
    ]
    return correlation.with_significance(
        df.agg(F.array(*pair_aggs).alias("pairs")).select(F.inline("pairs"))
    )


def correlation_matrix(panel: DataFrame) -> DataFrame:
    """Compute the correlation matrix of all five untransformed measures."""
    return correlation.correlation_matrix(panel, MEASURES)


def log_correlation_matrix(panel: DataFrame) -> DataFrame:
    """Compute the dashboard's correlation matrix, with both GDP measures log-scaled and population excluded."""
    log_scaled = panel.withColumns(
        {name: log_scale(name) for name in (GDP, GDP_PER_CAPITA)}
    )
    return correlation.correlation_matrix(
        log_scaled, (GDP_PER_CAPITA, GDP, INFLATION, UNEMPLOYMENT)
    )


def _fit_rates_on_gdp_per_capita(panel: DataFrame) -> DataFrame:
    points = pair_up(
        filter_complete_cases(panel, ["country_name"]), [], REGRESSION_PAIRS
    )
    return correlation.linear_fit_few_groups(points, LargeGroups(["indicator_y"]))


def linear_fit(panel: DataFrame) -> DataFrame:
    """Regress each rate on GDP per capita, using rows where the country name and both values are non-null."""
    fits = fill_missing_groups(
        _fit_rates_on_gdp_per_capita(panel), "indicator_y", RATE_MEASURES, ["n"]
    )
    return fits.select(
        "indicator_y",
        "n",
        "slope",
        "intercept",
        "r",
        "r_squared",
        "slope_stderr",
        "p_value",
    )


def regression_band(panel: DataFrame, points: int = 100) -> DataFrame:
    """Evaluate the ``linear_fit`` regressions on a grid, with the 95% confidence band for the mean."""
    band = correlation.regression_band(_fit_rates_on_gdp_per_capita(panel), points)
    return band.select(
        "indicator_y", "grid_index", "x", "fitted", "band_low", "band_high"
    )


def country_linear_fits(panel: DataFrame) -> DataFrame:
    """Fit the ``linear_fit`` regressions per country to show where the panel-wide relationship holds."""
    coefficients = ("slope", "intercept", "r", "slope_stderr")
    keys = ["country_name", "indicator_y"]
    to_pairs = partial(pair_up, ids=["country_name"], pairs=REGRESSION_PAIRS)
    fits = apply_per_series(
        filter_complete_cases(panel, ["country_name"]),
        keys,
        to_pairs,
        correlation.linear_fit,
    )
    return zero_below(fits, COEFFICIENT_ZERO_THRESHOLD, *coefficients).select(
        *keys, "n", *coefficients, "p_value", "stars"
    )


def pair_density(panel: DataFrame, points: int = 10) -> DataFrame:
    """Estimate the joint density of each pair of control chart measures per country, for pair plots."""
    df = filter_complete_cases(panel, ["country_name", *CONTROL_CHART_MEASURES])
    to_pairs = partial(
        pair_up,
        ids=["country_name"],
        pairs=list(combinations(CONTROL_CHART_MEASURES, 2)),
    )
    keys = ["country_name", "indicator_x", "indicator_y"]
    densities = apply_per_series(
        df, keys, to_pairs, partial(kernel_density_2d, points=points)
    )
    return zero_below(
        zero_below(densities, COORDINATE_ZERO_THRESHOLD, "x", "y"),
        DENSITY_ZERO_THRESHOLD,
        "density",
    )
