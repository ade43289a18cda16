"""Process capability: how well a fitted normal distribution stays within specification limits.

Each operator takes one row per group, containing its ``moments`` and specification limits ``lsl`` and ``usl``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions import labels
from macropanel.functions.distributions import normal_density, normal_upper_tail
from macropanel.operators.moments import varies
from macropanel.operators.reshape import with_grid

# Minimum Cpk and sigma level for each colour; anything below the last threshold is red.
CPK_CUTS = (1.33, 1.0)
CPK_GRADES = ("green", "orange", "red")
SIGMA_CUTS = (4, 2)
SIGMA_BANDS = ("green", "yellow", "red")

DISPLAY_RANGE = (-1.0, 6.0)


def process_capability(group_stats: DataFrame) -> DataFrame:
    """Add Cp, Cpk, the unshifted sigma level, defects per million and a grade. Zero-variance groups are dropped."""
    indices = group_stats.filter(varies()).withColumns(
        {
            "cp": F.expr("(usl - lsl) / (6 * sd)"),
            "cpu": F.expr("(usl - mean) / (3 * sd)"),
            "cpl": F.expr("(mean - lsl) / (3 * sd)"),
        }
    )
    cpk = F.least("cpu", "cpl")
    defect_rate = normal_upper_tail(F.col("cpu") * 3) + normal_upper_tail(
        F.col("cpl") * 3
    )
    return indices.withColumns(
        {
            "cpk": cpk,
            "sigma_level": cpk * 3,
            "dpmo": defect_rate * 1e6,
            "grade": labels.at_least(cpk, CPK_CUTS, CPK_GRADES),
        }
    )


def capability_curve(
    group_stats: DataFrame, points: int = 400, padding: float | None = 0.1
) -> DataFrame:
    """Evaluate each fitted normal density on a grid and add ``spec_zone``. Zero-variance groups are dropped.

    The grid covers the data range and both limits, with each limit extended by ``padding`` times its absolute
    value. If ``padding`` is None, it covers only the data range.
    """
    low, high, lsl, usl, x = map(F.col, ("min_value", "max_value", "lsl", "usl", "x"))
    if padding is not None:
        low = F.least(low, lsl - F.abs(lsl) * padding)
        high = F.greatest(high, usl + F.abs(usl) * padding)
    return with_grid(group_stats.filter(varies()), low, high, points).withColumns(
        {
            "density": normal_density(x, F.col("mean"), F.col("sd")),
            "spec_zone": labels.first_match(
                [(x < lsl, "below"), (x > usl, "above")], "within"
            ),
        }
    )


def sigma_scorecard(group_stats: DataFrame, min_values: int = 5) -> DataFrame:
    """Add the rounded ``sigma_level``, its clipped ``display_level`` and its ``band``.

    All three are null for groups with zero variance or fewer than ``min_values`` values.
    """
    is_rated = varies() & (F.col("n") >= min_values)
    sigma_level = F.when(
        is_rated, F.bround(F.expr("least(usl - mean, mean - lsl) / sd"), 2)
    )
    display_min, display_max = map(F.lit, DISPLAY_RANGE)
    return group_stats.withColumn("sigma_level", sigma_level).withColumns(
        {
            "display_level": F.when(
                is_rated, F.least(F.greatest("sigma_level", display_min), display_max)
            ),
            "band": F.when(
                is_rated, labels.at_least("sigma_level", SIGMA_CUTS, SIGMA_BANDS)
            ),
        }
    )
