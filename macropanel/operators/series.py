"""Growth rates, rolling means and other per-entity time series operations.

"Previous" means the preceding row or year that is present, so a comparison can span missing years. Series
aggregated to one row per year are short regardless of data volume, so their windows need no skew handling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.functions.scores import growth_pct, percent_change
from macropanel.operators.groups import LargeGroups, Order
from macropanel.operators.reshape import filter_complete_cases, unpivot_measures
from macropanel.operators.skew import Rows, transform_by_group_size, apply_per_group
from macropanel.sizes import memory_bound_task_count


def _with_growth_rates(
    df: DataFrame, window: WindowSpec, growth: Mapping[str, str]
) -> DataFrame:
    lag_cols = {
        f"_previous_{source}": F.lag(source).over(window) for source in growth.values()
    }
    rate_cols = {
        name: growth_pct(source, f"_previous_{source}")
        for name, source in growth.items()
    }
    return df.withColumns(lag_cols).withColumns(rate_cols).drop(*lag_cols)


def with_growth_and_rolling_means(
    rows: Rows,
    keys: Sequence[str],
    order: Order,
    growth: Mapping[str, str],
    rolling_means: Mapping[str, str] | None = None,
    span: int = 3,
) -> Rows:
    """Add row-over-row growth and rolling means of the last ``span`` rows, both to two decimal places.

    Both mappings are from output column to source column. Growth is null on the first row of a series and
    after a null or zero. Rolling means use a partial window at the start of a series.
    """

    def add_metrics(part: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(1 - span, 0)
        means = {
            name: exact.window_mean(source, rolling_window)
            for name, source in (rolling_means or {}).items()
        }
        return _with_growth_rates(part.withColumns(means), window, growth).select(
            *part.columns, *growth, *means
        )

    return apply_per_group(
        rows,
        keys,
        lambda part, groups: groups.slide(
            part, order, add_metrics, before=max(span - 1, 1)
        ),
    )


def with_yearly_growth(yearly_df: DataFrame, **growth: str) -> DataFrame:
    """Add year-over-year growth to a DataFrame with one row per year."""
    return _with_growth_rates(yearly_df, Window.orderBy("year"), growth)


def with_previous_year_max(
    rows: Rows, keys: Sequence[str], column: str, output_col: str
) -> Rows:
    """Add ``output_col`` with the maximum of ``column`` in the entity's previous year."""
    year_window = Window.partitionBy(*keys).orderBy("year")

    def add_max_via_window(part: DataFrame) -> DataFrame:
        prior_years = year_window.rangeBetween(Window.unboundedPreceding, -1)
        return part.withColumn(
            output_col, F.max(F.struct("year", column)).over(prior_years)[column]
        )

    def add_max_via_join(part: DataFrame) -> DataFrame:
        year_groups = LargeGroups([*keys, "year"])
        maxima = year_groups.totals(part, **{output_col: F.max(column)})
        return year_groups.attach(
            part, maxima.withColumn(output_col, F.lag(output_col).over(year_window))
        )

    return transform_by_group_size(
        rows, keys, small=add_max_via_window, large=add_max_via_join
    )


def yearly_means(
    wide: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the yearly mean of each measure in long format: ``(keys..., year, indicator, value)``."""
    grain = [*keys, "year"]
    means = [exact.unrounded_mean(measure).alias(measure) for measure in measures]
    valid_df = filter_complete_cases(wide, grain)
    if not keys:
        return unpivot_measures(
            valid_df.groupBy(*grain).agg(*means), grain, measures, keep_nulls
        )
    # Repartition by entity before unpivoting so that downstream windows avoid shuffling the long format.
    # Set the partition count, or Spark would size tasks by this small shuffle, not by the data the windows sort.
    num_partitions = memory_bound_task_count(valid_df)
    yearly_df = transform_by_group_size(
        valid_df,
        keys,
        small=lambda part: part.repartition(num_partitions, *keys)
        .groupBy(*grain)
        .agg(*means),
        large=lambda part: part.groupBy(*grain)
        .agg(*means)
        .repartition(num_partitions, *keys),
    )
    return unpivot_measures(yearly_df, grain, measures, keep_nulls)


def with_pct_change(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the forward-filled ``filled_value`` and its unrounded ``pct_change`` to each yearly series."""
    window = Window.partitionBy(*keys).orderBy("year")
    filled = points.withColumn(
        "filled_value", F.last("value", ignorenulls=True).over(window)
    )
    lagged = filled.withColumn("_previous", F.lag("filled_value").over(window))
    change = percent_change(F.col("filled_value"), F.col("_previous")) + 0.0
    return lagged.withColumn("pct_change", change).drop("_previous")
