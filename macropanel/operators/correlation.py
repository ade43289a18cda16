"""Pearson correlation and simple linear regression, computed from mergeable moments."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.functions.distributions import (
    correlation_p_value,
    t_critical_value,
    t_two_sided,
)
from macropanel.functions.labels import significance_stars
from macropanel.operators.groups import Groups, LargeGroups
from macropanel.operators.reshape import filter_complete_cases, with_grid, zero_below
from macropanel.sources.local import create_local_dataframe

MIN_P_VALUE = 1e-12

# Below this R-squared, subtracting explained from total variance loses at most two digits of precision.
_CLOSE_FIT_THRESHOLD = 0.99


def pearson(x: str, y: str) -> Column:
    """Return a correlation aggregate for two non-null columns; null if either is constant (``corr`` would raise)."""
    ratio = (
        "1D"
        if x == y
        else f"covar_pop(`{x}`, `{y}`) / (stddev_pop(`{x}`) * stddev_pop(`{y}`))"
    )
    both_vary = f"min(`{x}`) < max(`{x}`) AND min(`{y}`) < max(`{y}`)"
    return F.expr(f"IF({both_vary}, greatest(-1D, least(1D, {ratio})), NULL)")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the symmetric correlation matrix over the ``n`` rows with no missing values in ``columns``."""
    rows = [
        F.struct(
            F.lit(x).alias("indicator"),
            *(pearson(*sorted((x, y))).alias(y) for y in columns),
        )
        for x in columns
    ]
    matrix = filter_complete_cases(df, columns).agg(
        F.count("*").alias("n"), F.array(*rows).alias("lines")
    )
    return matrix.select("n", F.inline("lines")).select("indicator", "n", *columns)


def with_significance(
    correlations: DataFrame, t_stat: Column | None = None
) -> DataFrame:
    """Add the two-sided ``p_value`` and ``stars`` for correlation ``r`` over ``n`` rows, using ``t_stat`` if given."""
    dof = F.col("n") - 2
    p_value = (
        correlation_p_value(F.pow("r", 2), dof)
        if t_stat is None
        else t_two_sided(t_stat, dof)
    )
    with_p_values = zero_below(
        correlations.withColumn("p_value", p_value), MIN_P_VALUE, "p_value"
    )
    return with_p_values.withColumn("stars", significance_stars("p_value"))


def _with_chord_offsets(points: DataFrame, groups: Groups) -> DataFrame:
    """Add ``off_chord``, each point's vertical offset from the line through its group's min-x and max-x points.

    The offsets have the same regression residuals as ``y`` but are small for a close fit, which avoids catastrophic
    cancellation when subtracting the explained variance. They are exactly 0 for collinear two-decimal values.
    """

    def scale(value: Column) -> Column:
        return F.when(
            exact.to_hundredths(value) / 100 == value, exact.to_hundredths(value)
        ).otherwise(value * 100)

    x, y = scale(F.col("x")), scale(F.col("y"))
    chords = groups.with_totals(
        points, _x0=F.min(x), _y0=F.min_by(y, x), _x1=F.max(x), _y1=F.max_by(y, x)
    )
    dx = F.col("_x1") - F.col("_x0")
    dy = F.col("_y1") - F.col("_y0")
    return chords.withColumn(
        "off_chord",
        F.try_divide((y - F.col("_y0")) * dx - (x - F.col("_x0")) * dy, dx * 100),
    )


def linear_fit(points: DataFrame, groups: Groups) -> DataFrame:
    """Fit a least-squares line to each group of non-null ``(x, y)`` points, with goodness of fit and significance.

    All fit results except ``n`` are null for fewer than three points or a constant ``x``. A constant ``y`` gives
    an exact horizontal line and a null correlation.
    """
    return _fit(_with_chord_offsets(points, groups), groups.keys)


def linear_fit_few_groups(points: DataFrame, groups: LargeGroups) -> DataFrame:
    """Compute ``linear_fit`` for a bounded number of groups, in one pass unless a close fit could lose precision."""
    single_pass = _fit(points.withColumn("off_chord", F.col("y")), groups.keys)
    fits = [fit.asDict() for fit in single_pass.collect()]
    if all(0 < (fit["r_squared"] or 0) < _CLOSE_FIT_THRESHOLD for fit in fits):
        return create_local_dataframe(points.sparkSession, fits, single_pass.schema)
    return linear_fit(points, groups)


def _fit(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = points.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("x_mean"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.expr(
            "IF(count(*) >= 3 AND min(x) < max(x), var_pop(x) * count(*), NULL) AS sxx"
        ),
        F.expr("IF(min(y) < max(y), avg(y), min(y)) AS y_mean"),
        F.expr("IF(min(y) < max(y), covar_pop(x, y) * count(*), 0) AS sxy"),
        F.expr("var_pop(off_chord) * count(*) AS see"),
        F.expr("covar_pop(x, off_chord) * count(*) AS sxe"),
    )
    with_slope = stats.withColumns(
        {
            "slope": F.expr("sxy / sxx"),
            "residual": F.expr("abs(see - sxe * (sxe / sxx))"),
        }
    )
    r_squared = F.expr("try_divide(slope * sxy, slope * sxy + residual)")
    fitted = with_slope.withColumns(
        {
            "intercept": F.expr("y_mean - slope * x_mean"),
            "r": F.signum("slope") * F.sqrt(r_squared),
            "r_squared": r_squared,
            "slope_stderr": F.expr("sqrt(try_divide(residual / sxx, n - 2))"),
        }
    )
    t_stat = F.when(
        F.isnotnull("r"),
        F.coalesce(F.try_divide("slope", "slope_stderr"), F.lit(math.inf)),
    )
    return with_significance(fitted, t_stat)


def regression_band(
    fits: DataFrame, points: int = 100, confidence: float = 0.95
) -> DataFrame:
    """Evaluate each ``linear_fit`` line on a grid over its x range, with the confidence band for the mean."""
    valid_fits = fits.filter(F.col("slope").isNotNull()).withColumn(
        "t", t_critical_value(confidence, F.col("n") - 2)
    )
    fitted = F.expr("intercept + slope * x")
    margin = F.expr("t * slope_stderr * sqrt(sxx / n + pow(x - x_mean, 2))")
    return with_grid(valid_fits, F.col("x_min"), F.col("x_max"), points).withColumns(
        {"fitted": fitted, "band_low": fitted - margin, "band_high": fitted + margin}
    )
