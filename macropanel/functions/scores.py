"""Growth rates and the two economic health scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, as_column, exact

# One cent divided by either score's dollars_per_point has at most eight decimal places, so the score does too.
_SCORE_GRID = 10**8


def percent_change(value: Column, base: Column) -> Column:
    """Compute the unrounded percent change from ``base`` to ``value``, or null when ``base`` is 0."""
    return F.try_divide((value - base) * 100, base)


def growth_pct(value: ColumnOrName, base: ColumnOrName, places: int = 2) -> Column:
    """Compute a rounded ``percent_change``. Using hundredths leaves only the division inexact, preserving ties."""
    return exact.round_half_up(
        percent_change(exact.to_hundredths(value), exact.to_hundredths(base)), places
    )


def _wealth_points(
    gdp_per_capita: ColumnOrName, dollars_per_point: int, cap: int
) -> Column:
    return F.least(as_column(gdp_per_capita) / dollars_per_point, F.lit(cap))


def _remaining_points(base_points: int, rate: ColumnOrName) -> Column:
    """Deduct two points from ``base_points`` per percentage point of ``rate``, with a floor of zero."""
    return F.greatest(base_points - as_column(rate) * 2, F.lit(0))


def _total_score(wealth: Column, prices: Column, jobs: Column) -> Column:
    return exact.round_half_up(
        exact.snap_to_grid(wealth + prices + jobs, _SCORE_GRID), 1
    )


def health_score(
    gdp_per_capita: ColumnOrName, inflation: ColumnOrName, unemployment: ColumnOrName
) -> Column:
    """Compute the warehouse score: 50 points for GDP per capita, 25 for inflation near 2% and 25 for employment.

    Null GDP per capita gets full points. Null inflation defaults to 5% and null unemployment to 10%.
    The total is not clamped, so a negative unemployment rate can produce a score above 100.
    """
    return _total_score(
        wealth=_wealth_points(gdp_per_capita, dollars_per_point=1600, cap=50),
        prices=_remaining_points(25, F.abs(F.coalesce(inflation, F.lit(5)) - 2)),
        jobs=_remaining_points(25, F.coalesce(unemployment, F.lit(10))),
    )


def health_score_linear(
    gdp_per_capita: ColumnOrName, inflation: ColumnOrName, unemployment: ColumnOrName
) -> Column:
    """Compute the analytics score: 40 points for GDP per capita and 30 each for low inflation and unemployment.

    Null GDP per capita gets full points and a null rate gets zero. Deflation can push the score above 100.
    """
    return _total_score(
        wealth=_wealth_points(gdp_per_capita, dollars_per_point=500, cap=40),
        prices=_remaining_points(30, inflation),
        jobs=_remaining_points(30, unemployment),
    )
