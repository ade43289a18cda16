"""Outlier detection using z-scores and interquartile range (IQR) fences."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.operators.groups import Groups, LargeGroups
from macropanel.operators.moments import moments_and_quantiles
from macropanel.sizes import coalesce_for_sketching

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_WIDTH = 1.5

# Quartiles of two-decimal values, and the fences derived from them, are multiples of 1/800.
FENCE_GRID = 800


def with_zscores(
    df: DataFrame, groups: LargeGroups, score_cols: Mapping[str, str], **extra: Column
) -> DataFrame:
    """Add per-group z-scores and any extra aggregates. ``score_cols`` maps output names to input columns.

    Scores use the sample standard deviation and are null for groups with fewer than two distinct values.
    """
    scaling_aggs = {}
    for column in score_cols.values():
        scaling_aggs[f"_mean_{column}"] = F.avg(column)
        scaling_aggs[f"_sd_{column}"] = F.when(
            F.min(column) < F.max(column), F.stddev_samp(column)
        )
    zscores = {
        name: F.expr(f"({column} - _mean_{column}) / _sd_{column}")
        for name, column in score_cols.items()
    }
    return (
        groups.with_totals(df, **scaling_aggs, **extra)
        .withColumns(zscores)
        .drop(*scaling_aggs)
    )


def _add_fences(df: DataFrame) -> DataFrame:
    snapped = df.withColumns(
        {name: exact.snap_to_grid(name, FENCE_GRID) for name in QUARTILES}
    )
    margin = (F.col("q3") - F.col("q1")) * FENCE_WIDTH
    return snapped.withColumns(
        {
            "lower_fence": exact.snap_to_grid(F.col("q1") - margin, FENCE_GRID),
            "upper_fence": exact.snap_to_grid(F.col("q3") + margin, FENCE_GRID),
        }
    )


def with_fences(df: DataFrame, groups: Groups, column: str = "value") -> DataFrame:
    """Add the exact ``q1``, ``median``, ``q3`` and Tukey's fences for a column of two-decimal values."""
    return _add_fences(groups.with_quantiles(df, column, **QUARTILES))


def approximate_quartiles(column: str, rank_error: float) -> dict[str, Column]:
    """Return aggregates that approximate the three quartiles to within a relative rank error of ``rank_error``."""
    sketch = F.percentile_approx(
        column, list(QUARTILES.values()), round(1 / rank_error)
    )
    return {name: sketch[index] for index, name in enumerate(QUARTILES)}


def with_approximate_fences(
    df: DataFrame, groups: LargeGroups, column: str, rank_error: float
) -> DataFrame:
    """Add the same columns as ``with_fences``, using ``approximate_quartiles`` to save a pass."""
    quartiles = groups.totals(
        coalesce_for_sketching(df), **approximate_quartiles(column, rank_error)
    )
    return groups.attach(df, _add_fences(quartiles))


def is_outside_fences(column: str = "value") -> Column:
    """Return whether the value is strictly outside its row's fences."""
    return ~F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))


def outlier_limits(values: DataFrame, groups: LargeGroups) -> DataFrame:
    """Return one row per group with the moments and exact fences used to detect outliers."""
    return _add_fences(moments_and_quantiles(values, groups, QUARTILES))


def with_outlier_flags(
    values: DataFrame, groups: LargeGroups, limits: DataFrame
) -> DataFrame:
    """Join the ``outlier_limits`` and add the ``outlier_iqr`` (outside the fences) and ``outlier_3sigma`` flags."""
    exceeds_3sigma = F.abs(F.col("value") - F.col("mean")) > F.col("sd") * 3
    return groups.attach(values, limits).withColumns(
        {
            "outlier_iqr": is_outside_fences(),
            "outlier_3sigma": exceeds_3sigma.eqNullSafe(True),
        }
    )


def outlier_rates(flagged: DataFrame, groups: Groups) -> DataFrame:
    """Summarise ``with_outlier_flags`` output per group: fences, both outlier counts and IQR outlier percentage."""
    counts = flagged.groupBy(
        *groups.keys, "q1", "q3", "lower_fence", "upper_fence"
    ).agg(
        F.count("*").alias("n"),
        F.count_if("outlier_iqr").alias("iqr_outliers"),
        F.count_if("outlier_3sigma").alias("sigma_outliers"),
    )
    return counts.withColumn(
        "iqr_outlier_pct", F.col("iqr_outliers") * 100 / F.col("n")
    )


def box_stats(values: DataFrame, groups: Groups) -> DataFrame:
    """Return box plot statistics per group: quartiles, whiskers (min and max within the fences) and ``fliers``.

    Only the fliers (values outside the fences) are collected into a single row, because the output lists them.
    """
    value = F.col("value")
    is_outlier = is_outside_fences()
    return (
        with_fences(values, groups)
        .groupBy(*groups.keys)
        .agg(
            F.count("*").alias("n"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.min(F.when(~is_outlier, value)).alias("whisker_low"),
            F.max(F.when(~is_outlier, value)).alias("whisker_high"),
            F.sort_array(F.collect_list(F.when(is_outlier, value))).alias("fliers"),
        )
    )
