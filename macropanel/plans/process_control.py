"""Statistical process control for the indicators: control charts and process capability analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import CONTROL_CHART_MEASURES, MEASURES
from macropanel.operators import capability
from macropanel.operators.control_charts import (
    with_series_stats,
    count_signals,
    with_ewma_chart,
    with_shewhart_chart,
)
from macropanel.operators.groups import POSITION, SmallGroups
from macropanel.operators.moments import moments, sigma_bands
from macropanel.operators.reshape import (
    filter_complete_cases,
    unpivot_measures,
    zero_below,
)
from macropanel.operators.series import yearly_means
from macropanel.operators.skew import (
    GroupTransform,
    merged,
    apply_per_group,
    split_by_group_size,
)
from macropanel.operators.trimming import compute_trimmed_limits
from macropanel.plans.distributions import (
    COUNTRY_SERIES_KEYS,
    INDICATOR_GROUPS,
    DENSITY_ZERO_THRESHOLD,
)

# Country values often lie exactly on the centre line, where floating-point error must not affect run detection.
COUNTRY_TOLERANCE = 1e-9

# Event series with more rows than this are distributed across the cluster.
LONG_SERIES_ROWS = 1_000

# These groups are small: a series of yearly means has one row per year, regardless of input size.
WORLD_SERIES_GROUPS = SmallGroups(["indicator"])
COUNTRY_SERIES_GROUPS = SmallGroups(["country_code", "indicator"])

_EWMA_COLUMNS = (
    "value",
    "centre",
    "ewma",
    "ewma_lcl AS lcl",
    "ewma_ucl AS ucl",
    "ewma_out AS out_of_control",
)


def yearly_mean_series(panel: DataFrame) -> DataFrame:
    """Compute the yearly cross-country mean of each control chart measure, as input to the world charts."""
    return yearly_means(panel, [], CONTROL_CHART_MEASURES).select(
        "indicator", "year", "value"
    )


def _centre_world_series(points: DataFrame) -> DataFrame:
    return with_series_stats(points, WORLD_SERIES_GROUPS, ["year"])


def imr_chart(points: DataFrame) -> DataFrame:
    """Build the individuals and moving range (I-MR) charts for ``yearly_mean_series``."""
    return with_shewhart_chart(
        _centre_world_series(points), WORLD_SERIES_GROUPS
    ).selectExpr(
        *(
            "indicator",
            "year",
            "value",
            "moving_range",
            "centre",
            "mean_range",
            "sigma",
        ),
        *("lower_1s", "upper_1s", "lower_2s", "upper_2s", "lcl", "ucl", "range_ucl"),
        *("rule1 AS out_of_control", "range_out"),
    )


def nelson_rules(points: DataFrame) -> DataFrame:
    """Flag outliers, one-sided runs and monotonic trends (Nelson rules 1-3) in ``yearly_mean_series``."""
    return with_shewhart_chart(
        _centre_world_series(points), WORLD_SERIES_GROUPS
    ).select(
        "indicator",
        "year",
        "value",
        "centre",
        "lcl",
        "ucl",
        "rule1",
        "rule2",
        "rule3",
        "any_rule",
    )


def ewma_chart(points: DataFrame) -> DataFrame:
    """Build the EWMA chart for ``yearly_mean_series``, with both time-varying and fixed control limits."""
    chart = with_ewma_chart(_centre_world_series(points), WORLD_SERIES_GROUPS)
    return chart.selectExpr(
        "indicator", "year", *_EWMA_COLUMNS, "fixed_lcl", "fixed_ucl"
    )


def world_control_signals(points: DataFrame) -> DataFrame:
    """Count the points in ``yearly_mean_series`` flagged by each control chart, per indicator."""
    return count_signals(_centre_world_series(points), WORLD_SERIES_GROUPS)


def country_control_signals(panel: DataFrame) -> DataFrame:
    """Count control chart signals per country and indicator to identify unstable economies."""
    points = yearly_means(panel, ["country_code"], CONTROL_CHART_MEASURES)
    return count_signals(
        with_series_stats(points, COUNTRY_SERIES_GROUPS, ["year"]),
        COUNTRY_SERIES_GROUPS,
        COUNTRY_TOLERANCE,
    )


def control_bands(panel: DataFrame) -> DataFrame:
    """Compute sigma bands per country (population standard deviation) and globally (sample standard deviation)."""
    bands = sigma_bands("mean", "sd", 1, 3)
    country_values = unpivot_measures(
        filter_complete_cases(panel, ["country_name"]),
        ["country_name"],
        CONTROL_CHART_MEASURES,
    )
    country_stats = moments(country_values, COUNTRY_SERIES_KEYS).selectExpr(
        *COUNTRY_SERIES_KEYS, "n", "mean", "sd_pop AS sd"
    )
    global_stats = moments(
        unpivot_measures(panel, [], CONTROL_CHART_MEASURES), INDICATOR_GROUPS.keys
    ).withColumns(bands)
    return INDICATOR_GROUPS.attach(
        country_stats.withColumns(bands),
        global_stats.selectExpr(
            "indicator",
            "mean AS global_mean",
            "lower_3s AS global_lower",
            "upper_3s AS global_upper",
        ),
    )


def trimmed_control_limits(panel: DataFrame) -> DataFrame:
    """Compute three-sigma limits per indicator, iteratively trimming outliers until none remain."""
    limits = compute_trimmed_limits(
        unpivot_measures(panel, [], CONTROL_CHART_MEASURES), "indicator"
    )
    return limits.selectExpr(
        "indicator",
        "n",
        "kept",
        "trims AS rounds",
        "mean",
        "sd",
        "lcl",
        "ucl",
        "converged",
    )


def _build_event_chart(events: DataFrame, chart_fn: GroupTransform) -> DataFrame:
    order_by = ["ts", "event_id", "value"]
    valid = filter_complete_cases(events, ["event_type", "ts"]).filter(
        F.abs("value") < float("inf")
    )
    split_events = split_by_group_size(
        valid.select("event_type", *order_by), ["event_type"], LONG_SERIES_ROWS
    )
    return merged(
        apply_per_group(
            split_events,
            split_events.keys,
            lambda df, groups: chart_fn(
                with_series_stats(df, groups, order_by), groups
            ),
        )
    )


def long_series_nelson(events: DataFrame) -> DataFrame:
    """Compute individuals, moving range and run rule flags for each event type's time series."""
    return _build_event_chart(events, with_shewhart_chart).select(
        "event_type",
        POSITION,
        "event_id",
        "value",
        "centre",
        "lcl",
        "ucl",
        "range_out",
        "rule1",
        "rule2",
        "rule3",
    )


def long_series_ewma(events: DataFrame) -> DataFrame:
    """Build the EWMA chart for each event type's time series."""
    return _build_event_chart(events, with_ewma_chart).selectExpr(
        "event_type", POSITION, "event_id", *_EWMA_COLUMNS
    )


def _moments_with_spec_limits(
    panel: DataFrame, limits: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per group and measure and inner join the specification limits. All-null groups are retained."""
    # Safe to collect and broadcast: there is at most one row of limits per measure column.
    spec_limits = limits.filter(
        F.col("indicator_name").isin(*MEASURES)
    ).withColumnRenamed("indicator_name", "indicator")
    measures = [
        row.indicator for row in spec_limits.select("indicator").collect()
    ] or MEASURES
    values = unpivot_measures(
        filter_complete_cases(panel, within), within, measures, keep_nulls=True
    )
    return moments(values, [*within, "indicator"]).join(
        F.broadcast(spec_limits), "indicator"
    )


def process_capability(panel: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute each indicator's process capability against its specification limits over the whole panel."""
    return capability.process_capability(
        _moments_with_spec_limits(panel, limits)
    ).select(
        "indicator",
        "n",
        "mean",
        "sd",
        "cp",
        "cpu",
        "cpl",
        "cpk",
        "sigma_level",
        "dpmo",
        "grade",
    )


def capability_curve(
    panel: DataFrame, limits: DataFrame, points: int = 400, padding: float | None = 0.1
) -> DataFrame:
    """Compute each indicator's fitted normal curve and label the out-of-specification regions."""
    curve = capability.capability_curve(
        _moments_with_spec_limits(panel, limits), points, padding
    )
    return zero_below(curve, DENSITY_ZERO_THRESHOLD, "density").select(
        "indicator", "grid_index", "x", "density", "spec_zone"
    )


def sigma_scorecard(panel: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute the sigma level per country for each indicator that has specification limits."""
    scorecard = capability.sigma_scorecard(
        _moments_with_spec_limits(panel, limits, within=["country_name"])
    )
    return scorecard.select(
        *COUNTRY_SERIES_KEYS, "n", "sigma_level", "display_level", "band"
    )
