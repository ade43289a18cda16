"""Statistical process control: individuals, moving-range and EWMA charts, and Nelson's run rules.

Every chart takes the output of ``with_series_stats`` and behaves the same on short per-country series and on
series that span many partitions. Values within ``tolerance`` are treated as equal, and flags are never null.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from macropanel.operators.groups import (
    POSITION_ORDER,
    GROUP_SIZE,
    POSITION,
    Groups,
    Order,
)
from macropanel.operators.moments import sigma_bands, with_moments

# Shewhart constants for two-point ranges: D2 = mean range / sigma, D4 = upper limit / mean range.
D2 = 1.128
D4 = 3.267

# Consecutive points needed to signal a shift (same side of the centre line) or a trend (rising or falling).
SHIFT_RUN = 9
TREND_RUN = 6

EWMA_WEIGHT = 0.2
LIMIT_SIGMAS = 3


def _exceeds(a: str, b: str, tolerance: float) -> Column:
    return F.expr(f"coalesce({a} - {b} > {tolerance}D, false)")


def _direction(a: str, b: str, tolerance: float) -> Column:
    return (
        F.when(_exceeds(a, b, tolerance), 1)
        .when(_exceeds(b, a, tolerance), -1)
        .otherwise(0)
    )


def _is_outside_limits(value: str, low: str, high: str, tolerance: float) -> Column:
    return _exceeds(low, value, tolerance) | _exceeds(value, high, tolerance)


def with_series_stats(values: DataFrame, groups: Groups, order: Order) -> DataFrame:
    """Add row positions and moments for each series, with the mean renamed to ``centre``."""
    numbered = groups.numbered(values, order).drop(GROUP_SIZE)
    return with_moments(numbered, groups).withColumnRenamed("mean", "centre")


def with_shewhart_chart(
    series: DataFrame, groups: Groups, tolerance: float = 0.0
) -> DataFrame:
    """Add the individuals and moving-range charts and Nelson's first three rules.

    ``sigma`` is estimated from the mean moving range, so a one-point series has null limits. ``rule1`` flags
    values outside ``lcl`` and ``ucl``. ``rule2`` and ``rule3`` flag every point in a run, not just the last.
    """

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        def is_run_end(direction: Column, length: int) -> Column:
            return (
                F.abs(F.sum(direction).over(window.rowsBetween(1 - length, 0)))
                == length
            )

        def is_in_run(end_flag: str, length: int) -> Column:
            return F.max(end_flag).over(window.rowsBetween(0, length - 1))

        run_end_flags = {
            "_ends_shift": is_run_end(
                _direction("value", "centre", tolerance), SHIFT_RUN
            ),
            "_ends_trend": is_run_end(
                _direction("value", "_previous", tolerance), TREND_RUN - 1
            ),
        }
        chart_cols = {
            "moving_range": F.expr("abs(value - _previous)"),
            "rule2": is_in_run("_ends_shift", SHIFT_RUN),
            "rule3": is_in_run("_ends_trend", TREND_RUN),
        }
        lagged = df.withColumn("_previous", F.lag("value").over(window))
        return (
            lagged.withColumns(run_end_flags)
            .withColumns(chart_cols)
            .drop("_previous", *run_end_flags)
        )

    overlap = max(SHIFT_RUN, TREND_RUN) - 1
    windowed = groups.slide(
        series, POSITION_ORDER, add_window_columns, before=overlap, after=overlap
    )
    outside_limits = _is_outside_limits("value", "lcl", "ucl", tolerance)
    return (
        groups.with_totals(windowed, mean_range=F.avg("moving_range"))
        .withColumns(
            {"sigma": F.col("mean_range") / D2, "range_ucl": F.col("mean_range") * D4}
        )
        .withColumns(sigma_bands("centre", "sigma", 1, 2, 3))
        .withColumnsRenamed({"lower_3s": "lcl", "upper_3s": "ucl"})
        .withColumns(
            {
                "range_out": _exceeds("moving_range", "range_ucl", tolerance),
                "rule1": outside_limits,
                "any_rule": outside_limits | F.col("rule2") | F.col("rule3"),
            }
        )
    )


def with_ewma_chart(
    series: DataFrame,
    groups: Groups,
    tolerance: float = 0.0,
    weight: float = EWMA_WEIGHT,
) -> DataFrame:
    """Add the EWMA, its time-varying control limits and out-of-control flag, and a pair of fixed limits.

    The EWMA is initialised to ``centre`` in place of the first value, then updated over the whole series.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    centre = F.col("centre")
    position = F.col(POSITION)
    weighted = series.withColumn(
        "ewma", F.when(position > 1, F.col("value") * weight).otherwise(centre)
    )
    # Clamp to the observed range so rounding error cannot push a constant series outside its limits.
    clamped_ewma = F.least(F.greatest("ewma", "min_value"), "max_value")
    smoothed = groups.decayed_sum(weighted, "ewma", decay).withColumn(
        "ewma", clamped_ewma
    )
    margin = (
        F.col("sd")
        * LIMIT_SIGMAS
        * F.sqrt((1 - F.pow(decay, position * 2)) * (weight / (2 - weight)))
    )
    fixed_margin = F.col("sd_pop") * LIMIT_SIGMAS
    with_limits = smoothed.withColumns(
        {
            "ewma_lcl": centre - margin,
            "ewma_ucl": centre + margin,
            "fixed_lcl": centre - fixed_margin,
            "fixed_ucl": centre + fixed_margin,
        }
    )
    return with_limits.withColumn(
        "ewma_out", _is_outside_limits("ewma", "ewma_lcl", "ewma_ucl", tolerance)
    )


def count_signals(
    series: DataFrame, groups: Groups, tolerance: float = 0.0
) -> DataFrame:
    """Return each series' control limits and the number of points flagged by each chart and rule."""
    charts = with_ewma_chart(
        with_shewhart_chart(series, groups, tolerance), groups, tolerance
    )
    return charts.groupBy(*groups.keys).agg(
        F.count("*").alias("points"),
        *(F.first(limit).alias(limit) for limit in ("centre", "lcl", "ucl")),
        F.count_if("range_out").alias("range_signals"),
        *(
            F.count_if(rule).alias(f"{rule}_points")
            for rule in ("rule1", "rule2", "rule3", "any_rule")
        ),
        F.count_if("ewma_out").alias("ewma_signals"),
    )
