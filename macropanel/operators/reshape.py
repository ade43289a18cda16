"""Reshape between wide format (one column per measure) and long format (one row per value)."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name. Batches may be empty or have missing columns."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def filter_complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def unpivot_measures(
    wide: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot to long format ``(ids..., indicator, value)``. Unlike ``unpivot``, this preserves partitioning."""
    structs_sql = ", ".join(
        f"struct('{name}' AS indicator, `{name}` AS value)" for name in measures
    )
    long_df = wide.select(*ids, F.expr(f"inline(array({structs_sql}))"))
    return long_df if keep_nulls else long_df.filter(F.col("value").isNotNull())


def average_duplicates(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average ``value`` per key and indicator, to two decimal places. Supports batch and streaming input."""
    return long_df.groupBy(*keys, "indicator").agg(
        exact.mean_half_even("value").alias("value")
    )


def pivot_indicators(
    long_df: DataFrame, keys: Sequence[str], indicators: Sequence[str]
) -> DataFrame:
    """Pivot ``average_duplicates`` output to wide format. Every indicator gets a column, even without values."""
    aggs = [
        F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(name)
        for name in indicators
    ]
    return long_df.groupBy(*keys).agg(*aggs)


def pair_up(
    wide: DataFrame, ids: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Explode rows into ``(ids..., indicator_x, indicator_y, x, y)`` for each measure pair with no nulls."""
    pair_structs = [
        F.struct(
            F.lit(x).alias("indicator_x"),
            F.lit(y).alias("indicator_y"),
            F.col(x).alias("x"),
            F.col(y).alias("y"),
        )
        for x, y in pairs
    ]
    return filter_complete_cases(
        wide.select(*ids, F.inline(F.array(*pair_structs))), ["x", "y"]
    )


def pivot_years(
    df: DataFrame, entity_col: str, measure: str, years: Sequence[int]
) -> DataFrame:
    """Pivot a measure's yearly means into columns such as ``y2020``, with one row per entity that has data."""
    valid_df = filter_complete_cases(df, [entity_col, measure]).filter(
        F.col("year").between(min(years), max(years))
    )
    aggs = [
        F.expr(f"avg(`{measure}`) FILTER (WHERE year = {year}) AS y{year}")
        for year in years
    ]
    return valid_df.groupBy(entity_col).agg(*aggs)


def log_scale(measure: str) -> Column:
    """Return ``ln(1 + x)`` with negative inputs clipped to 0. Avoids ``greatest`` so that nulls are preserved."""
    return F.log1p(F.when(F.col(measure) < 0, 0.0).otherwise(F.col(measure)))


def fill_missing_groups(
    summary: DataFrame, key: str, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return a summary row for every group in ``names``, filling ``count_cols`` with 0 for missing groups."""
    expected_df = summary.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(key)
    )
    return expected_df.join(summary, key, "left").fillna(0, subset=list(count_cols))


def grid_point(low: Column, high: Column, index: Column, points: int) -> Column:
    """Return point ``index`` of an evenly spaced grid whose endpoints are exactly ``low`` and ``high``."""
    return F.when(index == points - 1, high).otherwise(
        low + index * ((high - low) / (points - 1))
    )


def with_grid(df: DataFrame, low: Column, high: Column, points: int) -> DataFrame:
    """Explode each row over an evenly spaced grid, adding ``grid_index`` and the coordinate ``x``."""
    indexed = df.withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return indexed.withColumn("x", grid_point(low, high, F.col("grid_index"), points))


def zero_below(df: DataFrame, threshold: float, *columns: str) -> DataFrame:
    """Set values with a magnitude below ``threshold`` to 0, since they are mostly floating-point noise."""
    return df.withColumns(
        {
            name: F.when(F.abs(name) < threshold, 0.0).otherwise(F.col(name))
            for name in columns
        }
    )
