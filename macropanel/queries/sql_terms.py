"""SQL expression builders for the DuckDB reference queries. Exact arithmetic uses 128-bit integers."""

from collections.abc import Iterable


def to_hundredths(expr: str) -> str:
    """Return SQL that converts a two-decimal value to an integer number of hundredths."""
    return f"(({expr})::VARCHAR::DECIMAL(34, 2) * 100)::HUGEINT"


def divide_rounded(numerator: str, denominator: str | int, places: int) -> str:
    """Return SQL that divides two integers to ``places`` decimals, ties away from zero; null on division by zero."""
    scaled_quotient = f"(2 * abs({numerator}) * {10**places} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({scaled_quotient}))::VARCHAR || 'e-{places}')::DOUBLE"


def rounded(expr: str, places: int, unit: int = 1) -> str:
    """Return SQL that divides ``expr`` by ``unit`` and rounds to ``places`` decimals."""
    return divide_rounded(to_hundredths(expr), 100 * unit, places)


def total(expr: str, places: int = 2) -> str:
    """Return a SQL aggregate for the rounded sum."""
    return divide_rounded(f"sum({to_hundredths(expr)})", 100, places)


def mean(expr: str, places: int = 2, over_clause: str = "") -> str:
    """Return a SQL aggregate for the rounded mean, optionally over a window."""
    return divide_rounded(
        f"sum({to_hundredths(expr)}) {over_clause}",
        f"100 * count({expr}) {over_clause}",
        places,
    )


def unrounded_mean(expr: str) -> str:
    """Return a SQL aggregate for the unrounded mean, computed from the exact sum."""
    return f"sum({to_hundredths(expr)})::DOUBLE / (100 * count({expr}))"


def growth(expr: str, base: str, places: int = 2) -> str:
    """Return SQL for the rounded percent change from ``base`` to ``expr``."""
    return divide_rounded(
        f"100 * ({to_hundredths(expr)} - {to_hundredths(base)})",
        to_hundredths(base),
        places,
    )


def unpivot_panel(measures: Iterable[str], predicate: str = "true") -> str:
    """Return SQL that unpivots the panel to one row per measure, including null values."""
    return " UNION ALL ".join(
        f"SELECT country_code, country_name, year, '{measure}' AS indicator, {measure} AS value"
        f" FROM economic_indicators WHERE {predicate}"
        for measure in measures
    )


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def format_dollars(amount: str) -> str:
    """Return SQL that formats an amount like '$12,345' with half-even rounding, or 'N/A' for null."""
    formatted = f"format('{{:,}}', round_even(abs({amount}), 0)::BIGINT)"
    return f"coalesce(if({amount} < 0, '$-', '$') || {formatted}, 'N/A')"
