"""Categorical labels for reports, such as tiers, regimes and grades."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, as_column

# Performance tiers from best to worst, their symbols, and the minimum scores for the first three.
TIERS = ("High Performer", "Mid Performer", "Developing", "Needs Attention")
TIER_SYMBOLS = ("🟢", "🟡", "🟠", "🔴")
LATEST_SCORE_THRESHOLDS = (70, 45, 20)
LIFETIME_SCORE_THRESHOLDS = (60, 40, 20)

# Growth regimes from worst to best, and the exclusive upper bounds (percent growth) for the first three.
REGIMES = ("Contraction", "Slow Growth", "Moderate Growth", "Strong Growth")
REGIME_THRESHOLDS = (0, 2, 5)

# Years with a named event, and the percent growth above which any other year is labelled a recovery.
NOTABLE_YEARS = {2009: "Global Financial Crisis", 2020: "COVID-19 Shock"}
RECOVERY_LABEL = "Exceptional Recovery Year"
RECOVERY_GROWTH = 7

REGION_LABELS = ("LATAM", "Global")
DECADES = (2000, 2010, 2020)


def first_match(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first true condition. Null conditions count as false."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def at_least(
    value: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the first label where ``value >= threshold``. Null and unmatched values get the last label."""
    value = as_column(value)
    return first_match(
        zip((value >= threshold for threshold in thresholds), labels), labels[-1]
    )


def below(
    value: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the first label where ``value < threshold``. Null and unmatched values get the last label."""
    value = as_column(value)
    return first_match(
        zip((value < threshold for threshold in thresholds), labels), labels[-1]
    )


def performance_tier(
    score: ColumnOrName, thresholds: Sequence[float] = LATEST_SCORE_THRESHOLDS
) -> Column:
    """Map a health score to a performance tier. A null score maps to 'Needs Attention'."""
    return at_least(score, thresholds, TIERS)


def growth_regime(growth_pct: ColumnOrName) -> Column:
    """Map annual growth to a regime. Null growth, as in the first year, maps to 'Strong Growth'."""
    return below(growth_pct, REGIME_THRESHOLDS, REGIMES)


def significance_stars(p_value: ColumnOrName) -> Column:
    """Return the conventional significance stars for a p-value, or an empty string if it is null."""
    return below(p_value, (0.001, 0.01, 0.05), ("***", "**", "*", ""))


def notable_event(year: ColumnOrName, growth_pct: ColumnOrName) -> Column:
    """Return the year's event or recovery label, or null if neither applies."""
    year_cases = [
        (as_column(year) == event_year, label)
        for event_year, label in NOTABLE_YEARS.items()
    ]
    return first_match(
        [*year_cases, (as_column(growth_pct) > RECOVERY_GROWTH, RECOVERY_LABEL)]
    )


def decade_label(year: ColumnOrName) -> Column:
    """Map a year to '2000s', '2010s', '2020s' or 'other'."""
    year = as_column(year)
    return first_match(
        ((year.between(start, start + 9), f"{start}s") for start in DECADES), "other"
    )


def region_label(in_cohort: ColumnOrName) -> Column:
    """Return a country's region label based on cohort membership."""
    cohort_label, default_label = REGION_LABELS
    return F.when(as_column(in_cohort), cohort_label).otherwise(default_label)


def tier_symbol(tier: ColumnOrName) -> Column:
    """Map a performance tier to its status symbol, defaulting to red for unknown tiers."""
    tier = as_column(tier)
    return first_match(
        zip((tier == name for name in TIERS[:-1]), TIER_SYMBOLS), TIER_SYMBOLS[-1]
    )


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the year, the reporting date for annual values."""
    return F.make_date(year, F.lit(1), F.lit(1))
