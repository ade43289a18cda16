"""Histograms and Gaussian kernel density estimates (KDE), using Scott's rule for the bandwidth.

Each KDE is a single aggregation with one sum per grid point. Rows are exploded once per strip (a batch of
consecutive grid points) rather than once per point.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.functions.distributions import ROOT_TWO_PI
from macropanel.operators.groups import Groups
from macropanel.operators.moments import varies, with_moments
from macropanel.operators.reshape import grid_point

# Binning values at this resolution changes any density by at most a fraction of a percent.
_CELLS_PER_BANDWIDTH = 64

# Ten sums compile into one loop that runs twice as fast as a hundred sums in one aggregate.
_STRIP_POINTS = 10

# Above this absolute correlation the points are treated as collinear, so the 2D density is undefined.
MAX_CORRELATION = 0.9999


def histogram(values: DataFrame, groups: Groups, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from each group's minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last also includes the maximum. Constant groups use a range of width 1.
    """
    padding = F.when(varies(), 0.0).otherwise(0.5)
    with_bounds = with_moments(values, groups).withColumns(
        {"low": F.col("min_value") - padding, "high": F.col("max_value") + padding}
    )
    offset, span = (
        exact.to_hundredths(name) - exact.to_hundredths("low")
        for name in ("value", "high")
    )
    # Integer division assigns values on a bin edge correctly. Fall back to doubles on overflow.
    exact_index = F.call_function(
        "div",
        F.try_multiply(offset.try_cast("long"), F.lit(bins)),
        span.try_cast("long"),
    )
    bin_index = F.coalesce(exact_index, F.floor(offset / span * bins))
    group_cols = [*groups.keys, "low", "high"]
    binned = with_bounds.groupBy(
        *group_cols, F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin")
    ).count()
    counts = binned.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("n")
    )
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin")
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *groups.keys,
        "bin",
        grid_point(low, high, bin_number - 1, bins + 1).alias("bin_low"),
        grid_point(low, high, bin_number, bins + 1).alias("bin_high"),
        F.coalesce(F.try_element_at("n", bin_number), F.lit(0)).alias("n"),
    )


def _strip_sums(
    strips: DataFrame,
    keys: Sequence[str],
    constants: Sequence[str],
    terms: Iterable[str],
) -> DataFrame:
    """Sum each SQL term per strip, returning its ``offset`` in the strip, its ``total`` and the group's constants."""
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums")
    aggregated = strips.groupBy(*keys).agg(
        sums, *(F.first(name).alias(name) for name in constants)
    )
    return aggregated.select(
        *keys, *constants, F.posexplode("sums").alias("offset", "total")
    )


def kernel_density(
    values: DataFrame, groups: Groups, points: int, merge_close: bool = False
) -> DataFrame:
    """Estimate each group's density on a grid from its minimum to its maximum, omitting constant groups.

    With ``merge_close``, values within a small fraction of the bandwidth are first replaced by their
    weighted mean, so the number of kernel evaluations stops growing with the row count.
    """
    stat_cols = ["n", "min_value", "max_value", "bandwidth"]
    with_stats = (
        with_moments(values, groups)
        .filter(varies())
        .withColumn("bandwidth", F.expr("sd * pow(n, -0.2D)"))
    )
    scaled = with_stats.selectExpr(
        *groups.keys,
        *stat_cols,
        "(value - min_value) / bandwidth AS place",
        "1D AS weight",
    )
    if merge_close:
        cells = scaled.groupBy(
            *groups.keys,
            *stat_cols,
            F.floor(F.col("place") * _CELLS_PER_BANDWIDTH).alias("cell"),
        )
        scaled = cells.agg(
            F.avg("place").alias("place"), F.sum("weight").alias("weight")
        )
    with_step = scaled.withColumn(
        "step", F.expr(f"(max_value - min_value) / {points - 1} / bandwidth")
    )
    strips = with_step.withColumn(
        "start", F.expr(f"explode(sequence(0, {points - 1}, {_STRIP_POINTS}))")
    )
    distances = (
        f"((start + {offset}) * step - place)" for offset in range(_STRIP_POINTS)
    )
    kernels = (
        f"weight * exp(-0.5D * {distance} * {distance})" for distance in distances
    )
    kernel_sums = _strip_sums(strips, [*groups.keys, "start"], stat_cols, kernels)
    grid_sums = kernel_sums.withColumn("grid_index", F.expr("start + offset")).filter(
        F.col("grid_index") < points
    )
    return grid_sums.select(
        *groups.keys,
        "grid_index",
        grid_point(
            F.col("min_value"), F.col("max_value"), F.col("grid_index"), points
        ).alias("x"),
        "bandwidth",
        (F.col("total") / (F.col("n") * F.col("bandwidth") * ROOT_TWO_PI)).alias(
            "density"
        ),
    )


def kernel_density_2d(pairs: DataFrame, groups: Groups, points: int) -> DataFrame:
    """Estimate each group's joint density of ``x`` and ``y`` on a square grid that spans its values.

    The kernel covariance is proportional to the group's sample covariance. Groups with fewer than three rows,
    a constant column or collinear points are omitted.
    """
    aggregates = {"n": F.count("*"), "covariance": F.covar_samp("x", "y")}
    for axis in "xy":
        aggregates |= {
            f"{axis}_min": F.min(axis),
            f"{axis}_max": F.max(axis),
            f"{axis}_sd": F.stddev_samp(axis),
        }
    kernel_params = {"rho": F.expr("try_divide(covariance, x_sd * y_sd)")}
    kernel_params |= {
        f"{axis}_width": F.expr(f"{axis}_sd * pow(n, -1D / 6)") for axis in "xy"
    }
    valid_pairs = (
        groups.with_totals(pairs, **aggregates)
        .withColumns(kernel_params)
        .filter(
            f"n >= 3 AND x_min < x_max AND y_min < y_max AND abs(rho) <= {MAX_CORRELATION}"
        )
    )

    def scaled_distance_sql(axis: str, index: int | str) -> str:
        return f"({axis}_min - {axis} + {index} * ({axis}_max - {axis}_min) / {points - 1}) / {axis}_width"

    strips = valid_pairs.withColumn(
        "x_index", F.expr(f"explode(sequence(0, {points - 1}))")
    )
    strips = strips.withColumn("along", F.expr(scaled_distance_sql("x", "x_index")))
    y_residuals = (
        f"({scaled_distance_sql('y', index)} - rho * along)" for index in range(points)
    )
    kernels = (
        f"exp(-0.5D * (along * along + {residual} * {residual} / (1 - rho * rho)))"
        for residual in y_residuals
    )
    stat_cols = ["n", "x_min", "x_max", "y_min", "y_max", *kernel_params]
    cells = _strip_sums(
        strips, [*groups.keys, "x_index"], stat_cols, kernels
    ).withColumnRenamed("offset", "y_index")
    coordinates = [
        grid_point(
            F.col(f"{axis}_min"), F.col(f"{axis}_max"), F.col(f"{axis}_index"), points
        ).alias(axis)
        for axis in "xy"
    ]
    density = F.expr("total / (n * x_width * y_width * sqrt(1 - rho * rho))") / (
        2 * math.pi
    )
    return cells.select(
        *groups.keys, "x_index", "y_index", *coordinates, density.alias("density")
    )
