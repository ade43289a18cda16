"""Aggregate expressions that compute exact quantiles at any scale without a full sort.

Spark's exact ``percentile`` buffers every distinct value. Clamping the values to a bracket around the quantile
does not change the result, and only values within the bracket need buffering. A bracket is a ``[low, high]``
array taken from a sketch with a bounded rank error; a null bracket means no clamping.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VALUES_INSIDE = 2_000_000

# The sketch's relative rank error is at most 1 / _ACCURACY. Bracketing is not worthwhile below this many values.
_ACCURACY = 10_000
_MARGIN = 4 / _ACCURACY

# Narrowing splits a bracket into this many equal-frequency buckets and keeps the three around the quantile.
_STRETCHES = 500


def narrowing_passes(most_values: int) -> int:
    """Return how many ``narrowed`` passes shrink ``initial_quantile_brackets`` to at most ``MAX_VALUES_INSIDE``."""
    excess_ratio = most_values * 3 * _MARGIN / MAX_VALUES_INSIDE
    return math.ceil(math.log(excess_ratio, _STRETCHES / 4)) if excess_ratio > 1 else 0


def initial_quantile_brackets(column: str, levels: list[float]) -> list[Column]:
    """Return one bracket per quantile level from a shared sketch, each covering about 0.1% of the values."""
    bound_levels = [
        min(max(level + offset, 0.0), 1.0)
        for level in levels
        for offset in (-_MARGIN, _MARGIN)
    ]
    sketch = F.when(
        F.count(column) >= _ACCURACY,
        F.percentile_approx(column, bound_levels, _ACCURACY),
    )
    return [F.slice(sketch, 2 * index + 1, 2) for index in range(len(levels))]


def narrowed(column: str, level: float, bracket: Column) -> Column:
    """Return a narrower bracket covering less than 1% of the values strictly inside ``bracket``."""
    value = F.col(column)
    low = bracket[0]
    high = bracket[1]
    interior = F.when((low < value) & (value < high), value)
    levels = F.expr(
        f"array({', '.join(f'{index / _STRETCHES}D' for index in range(_STRETCHES + 1))})"
    )
    splits = F.percentile_approx(interior, levels, _ACCURACY)
    interior_rank = (F.count(value) - 1) * level - F.count_if(value <= low)
    bucket = F.floor(interior_rank / F.count(interior) * _STRETCHES)
    # If the quantile falls among tied values on a bound of the bracket, keep that bound.
    bucket = F.least(F.greatest(bucket, F.lit(-1)), F.lit(_STRETCHES)).cast("int")
    bounds = F.coalesce(F.get(splits, bucket - 1), F.first(low)), F.coalesce(
        F.get(splits, bucket + 2), F.first(high)
    )
    return F.when(F.count(interior) >= _ACCURACY, F.array(*bounds)).otherwise(
        F.first(bracket)
    )


def quantile_within(column: str, level: float, bracket: Column) -> Column:
    """Compute the exact, linearly interpolated quantile, which must lie within ``bracket``. Nulls are ignored."""
    value = F.col(column)
    low = bracket[0]
    high = bracket[1]
    return F.percentile(
        F.when(value < low, low).when(value > high, high).otherwise(value), level
    )
