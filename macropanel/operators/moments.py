"""Per-group summary statistics (location, spread and shape) for the ``value`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.operators.groups import Groups, LargeGroups


def varies() -> Column:
    """Return whether a group has at least two distinct values. Requires the ``moments`` columns."""
    return F.col("min_value") < F.col("max_value")


def _moment_aggregates() -> dict[str, Column]:
    return {
        "n": F.count("value"),
        "mean": F.avg("value"),
        "sd": F.stddev_samp("value"),
        "sd_pop": F.stddev_pop("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }


def _correct_constant_moments(df: DataFrame) -> DataFrame:
    """Set exact moments for constant groups, where floating-point error would otherwise cause false signals."""
    return df.withColumns(
        {
            "mean": F.expr("IF(min_value = max_value, min_value, mean)"),
            "sd": F.expr("IF(min_value = max_value AND n > 1, 0D, sd)"),
            "sd_pop": F.expr("IF(min_value = max_value, 0D, sd_pop)"),
        }
    )


def moments(values: DataFrame, keys: Sequence[str], **extra: Column) -> DataFrame:
    """Return ``n``, ``mean``, sample ``sd``, ``sd_pop``, ``min_value``, ``max_value`` and any extras per group."""
    aggregates = [
        column.alias(name) for name, column in (_moment_aggregates() | extra).items()
    ]
    return _correct_constant_moments(values.groupBy(*keys).agg(*aggregates))


def moments_and_quantiles(
    values: DataFrame, groups: LargeGroups, levels: Mapping[str, float], **extra: Column
) -> DataFrame:
    """Compute ``moments`` and exact quantiles together, using no more scans than the quantiles alone."""
    return _correct_constant_moments(
        groups.quantiles(values, "value", levels, **_moment_aggregates(), **extra)
    )


def with_moments(values: DataFrame, groups: Groups) -> DataFrame:
    """Add the group-level ``moments`` columns to each row."""
    return _correct_constant_moments(groups.with_totals(values, **_moment_aggregates()))


def sigma_bands(centre: str, sigma: str, *multipliers: int) -> dict[str, Column]:
    """Build columns such as ``lower_3s`` and ``upper_3s`` at the given multiples of ``sigma`` around ``centre``."""
    return {
        f"{side}_{multiplier}s": F.expr(f"{centre} {sign} {multiplier} * {sigma}")
        for multiplier in multipliers
        for side, sign in (("lower", "-"), ("upper", "+"))
    }


def describe(values: DataFrame, groups: LargeGroups) -> DataFrame:
    """Return each group's moments, exact median, sigma bands, and bias-corrected skewness and excess kurtosis."""
    summary = moments_and_quantiles(
        values, groups, {"median": 0.5}, g1=F.skewness("value"), g2=F.kurtosis("value")
    )
    n = F.col("n").cast("double")
    skewness = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    bands = sigma_bands("mean", "sd", 1, 3)
    return summary.withColumns(bands).select(
        *groups.keys,
        *("n", "mean", "median", "sd", "min_value", "max_value"),
        *bands,
        F.when(varies() & (n >= 3), skewness).alias("skewness"),
        F.when(varies() & (n >= 4), kurtosis).alias("kurtosis"),
    )


def coefficient_of_variation(column: str) -> Column:
    """Return the aggregate ``100 * stddev_samp / abs(mean)``; null for fewer than three values or a zero mean."""
    stddev = F.when(F.min(column) < F.max(column), F.stddev_samp(column)).otherwise(0.0)
    return F.when(
        F.count(column) > 2,
        F.try_divide(stddev * 100, F.abs(exact.unrounded_mean(column))),
    )
