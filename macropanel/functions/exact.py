"""Exact decimal arithmetic on values stored as doubles.

Floating-point sums are order-dependent, so a mean that should end in 5 can round either way. Published values
must not depend on partitioning, so the arithmetic uses integer hundredths, and each double is interpreted as
its shortest decimal representation.

The panel is loaded with at most two decimal places. Every function here assumes this except
``mean_half_even``, which does the rounding at load time.

Every sum is split into two limbs so that no value overflows or is dropped: the multiples of 1e24 (upper) and
the remainder (lower). Both are exact for values below 1e36. Beyond that, the upper limb has double precision.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, as_column

_LIMB = 10**24


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a value to whole hundredths, so that floating-point addition and subtraction are exact."""
    return F.rint(as_column(value) * 100)


def snap_to_grid(value: ColumnOrName, steps_per_unit: int) -> Column:
    """Remove floating-point error from a result that is known to be a multiple of ``1 / steps_per_unit``."""
    # rint can return -0.0; adding zero normalizes it to 0.0.
    return F.rint(as_column(value) * steps_per_unit) / steps_per_unit + 0.0


def round_half_up(value: ColumnOrName, places: int) -> Column:
    """Round a computed rate or score with ties away from zero. Supports up to 14 digits after rounding.

    Spark's ``round`` is equivalent but converts each double to a string first, which for a quotient costs more than
    all other work on the row. This inflates the scale factor by two machine epsilons to push ties past the midpoint.
    """
    return F.rint(as_column(value) * (10.0**places * (1 + 2**-51))) / 10**places + 0.0


def _as_decimal(name: str) -> str:
    """Build SQL casting a large value to decimal (null from 1e36), avoiding Java 17's 8e23 -> 7.999999999999999e23."""
    formatted = f"format_string('%.14e', double(`{name}`))"
    return f"try_cast(IF(double({formatted}) = `{name}`, {formatted}, string(`{name}`)) AS DECIMAL(38, 2))"


def _sum_upper_limb(name: str) -> str:
    return f"sum(IF(abs(`{name}`) >= {_LIMB}D, coalesce({_as_decimal(name)} div {_LIMB}, `{name}` / {_LIMB}D), 0D))"


def _lower_limb(name: str) -> str:
    return f"IF(abs(`{name}`) >= 1e36, 0, CAST({_as_decimal(name)} % {_LIMB} AS DECIMAL(26, 2)))"


def _combine_limbs(base: int) -> tuple[str, str]:
    """Build SQL combining the limbs of ``sums``, as an integral decimal (null beyond 37 digits) and as a double."""
    exact_sum = f"CAST(try_cast(sums.upper AS DECIMAL({38 - len(str(base))})) * {base} + sums.lower AS DECIMAL(38))"
    return exact_sum, f"(sums.upper * {base}D + sums.lower)"


def _evaluate_with_sums(
    name: str, result_sql: str, window: WindowSpec | None = None, **sums: str
) -> Column:
    """Evaluate ``result_sql`` on a ``sums`` struct of the count ``n``, the ``upper`` limb and the given aggregates.

    The expression references each sum several times. Binding them to a lambda variable keeps Spark from
    planning each reference separately.
    """
    aggregates = {"n": f"count(`{name}`)", "upper": _sum_upper_limb(name), **sums}
    if window is None:
        fields = F.expr(
            f"struct({', '.join(f'{sql} AS {field}' for field, sql in aggregates.items())})"
        )
    else:
        fields = F.struct(
            *(
                F.expr(sql).over(window).alias(field)
                for field, sql in aggregates.items()
            )
        )
    return F.call_function(
        "transform",
        F.array(fields),
        F.expr(f"sums -> IF(sums.n > 0, {result_sql}, NULL)"),
    )[0]


def _evaluate_hundredths_sum(
    name: str,
    long_sql: str,
    decimal_sql: str,
    divisor: str,
    window: WindowSpec | None = None,
) -> Column:
    """Evaluate a SQL template on the sum of hundredths, ``{0}``, using the cheapest type that fits the sum.

    The long and decimal templates are equivalent. If the sum overflows a decimal too, it falls back to a double,
    which is then too large for rounding to have any effect.
    """
    # Below 3e13 scaling a double is exact, and several times cheaper than casting it to a decimal.
    fast_path = f"CAST(CAST(rint(`{name}` * 100D) AS BIGINT) AS DECIMAL(26))"
    lower_sum = f"sum(IF(abs(`{name}`) >= 3e13, CAST({_lower_limb(name)} * 100 AS DECIMAL(26)), {fast_path}))"
    exact_sum, approx_sum = _combine_limbs(100 * _LIMB)
    fallback = (
        f"coalesce(double({decimal_sql.format(exact_sum)}), {approx_sum} / {divisor})"
    )
    result_sql = f"IF(sums.upper = 0 AND abs(sums.lower) < {2**53}, {long_sql.format('bigint(sums.lower)')}, {fallback})"
    return _evaluate_with_sums(name, result_sql, window, lower=lower_sum)


def _rounded_quotient(
    name: str, count: str, places: int, window: WindowSpec | None = None
) -> Column:
    divisor = f"({count} * {10 ** (2 - places)})"
    long_sql = (
        f"({{0}} div {divisor} + {{0}} % {divisor} * 2 div {divisor}) / 1e{places}"
    )
    quotient = f"try_cast(try_divide({{0}} - {{0}} % {divisor}, {divisor}) AS DECIMAL(32)) + round({{0}} % {divisor} / {divisor})"
    return _evaluate_hundredths_sum(
        name, long_sql, f"({quotient}) * 1e-{places}BD", f"({count} * 100)", window
    )


def total(name: str, places: int = 2) -> Column:
    """Aggregate a column to its sum, rounded to ``places`` (at most two) with ties away from zero."""
    return _rounded_quotient(name, "1L", places)


def mean(name: str, places: int = 2) -> Column:
    """Aggregate a column to its mean, rounded to ``places`` (at most two) with ties away from zero."""
    return _rounded_quotient(name, "sums.n", places)


def window_mean(name: str, window: WindowSpec, places: int = 2) -> Column:
    """Compute ``mean`` over a window."""
    return _rounded_quotient(name, "sums.n", places, window)


def unrounded_mean(name: str) -> Column:
    """Aggregate a column to its mean using the exact sum, so that equal means produce identical doubles."""
    divisor = "(sums.n * 100)"
    decimal_sql = f"double(try_divide({{0}} - {{0}} % {divisor}, {divisor})) + double({{0}} % {divisor}) / {divisor}"
    return _evaluate_hundredths_sum(name, f"{{0}} / {divisor}", decimal_sql, divisor)


def difference_of_means(minuend: str, subtrahend: str, places: int = 2) -> Column:
    """Aggregate two columns to the difference of their unrounded means, rounded with ties away from zero."""

    def decimal_mean(name: str) -> Column:
        # Reduce the sum's precision so that Spark keeps 14 decimal places in the quotient.
        return total(name).try_cast("decimal(26, 2)") / F.count(f"`{name}`")

    decimal_diff = F.round(
        decimal_mean(minuend) - decimal_mean(subtrahend), places
    ).cast("double")
    return F.coalesce(
        decimal_diff,
        F.round(unrounded_mean(minuend) - unrounded_mean(subtrahend), places),
    )


def mean_half_even(name: str) -> Column:
    """Aggregate raw values to their mean, rounded half to even to two decimal places.

    Raw values have up to 20 decimal places, so their fractional parts are summed as a third limb. If the integer
    sum is too wide to fit in one decimal with them, it is divided by the count first and only the remainder is added.
    """
    # A double this large has no fractional part, and the integer part of a smaller one fits in a long.
    is_large = f"abs(`{name}`) >= 9e15"
    truncated = f"CAST(CAST(`{name}` AS BIGINT) AS DECIMAL(16))"
    integer_sum = (
        f"sum(IF({is_large}, CAST({_lower_limb(name)} AS DECIMAL(24)), {truncated}))"
    )
    fraction_sum = (
        f"sum(IF({is_large}, 0, CAST(`{name}` AS DECIMAL(36, 20)) - {truncated}))"
    )
    (exact_sum, approx_sum), count = (
        _combine_limbs(_LIMB),
        "CAST(sums.n AS DECIMAL(13))",
    )

    def build_mean_sql(integer_part: str) -> str:
        return f"bround((CAST({integer_part} AS DECIMAL(16)) + CAST(sums.fractions AS DECIMAL(33, 20))) / {count}, 2)"

    quotient = f"try_cast(try_divide({exact_sum} - {exact_sum} % {count}, {count}) AS DECIMAL(32))"
    fallback = f"coalesce(double({quotient} + {build_mean_sql(f'{exact_sum} % {count}')}), {approx_sum} / sums.n)"
    result_sql = f"IF(sums.upper = 0 AND abs(sums.lower) < {2**53}, double({build_mean_sql('sums.lower')}), {fallback})"
    return _evaluate_with_sums(
        name, result_sql, lower=integer_sum, fractions=fraction_sum
    )
