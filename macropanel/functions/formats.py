"""Locale-independent formatting for reports. Missing numbers are rendered as 'N/A'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, as_column

THOUSAND = 10**3
TRILLION = 10**12
MISSING = "N/A"


def scale_units(value: ColumnOrName, unit: int, places: int) -> Column:
    """Scale a value to thousands, millions or another unit, rounding ties away from zero."""
    return F.round(as_column(value) / unit, places)


def _concat_or_missing(*parts: Column | str) -> Column:
    return F.coalesce(F.concat(*map(F.lit, parts)), F.lit(MISSING))


def _format_one_decimal(value: ColumnOrName) -> Column:
    return F.replace(F.format_number(value, 1), F.lit(","))


def dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, e.g. '$12,345', rounding half to even."""
    return _concat_or_missing("$", F.format_number(amount, 0))


def trillions(amount: ColumnOrName) -> Column:
    """Format an amount in trillions of dollars, e.g. '$51.3T'."""
    return _concat_or_missing(
        "$", _format_one_decimal(as_column(amount) / TRILLION), "T"
    )


def percent(rate: ColumnOrName) -> Column:
    """Format a percentage with one decimal place, e.g. '4.2%'."""
    return _concat_or_missing(_format_one_decimal(rate), "%")


def trend_arrow(change_pct: ColumnOrName) -> Column:
    """Format a change as '▲ 4.2%' if positive and '▼ 4.2%' otherwise."""
    change = as_column(change_pct)
    return _concat_or_missing(
        F.when(change > 0, "▲ ").otherwise("▼ "),
        _format_one_decimal(F.abs(change)),
        "%",
    )


def capitalise_words(name: ColumnOrName) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest.

    ``initcap`` uses title case, which is equivalent only for ASCII: it turns 'ǆ' into 'ǅ' rather than 'Ǆ'.
    """

    def capitalise(word: Column) -> Column:
        first_char = F.left(word, F.lit(1))
        return F.concat(
            F.upper(first_char),
            F.substr(F.lower(word), F.length(F.lower(first_char)) + 1),
        )

    capitalised = F.array_join(F.transform(F.split(name, " "), capitalise), " ")
    return F.when(F.octet_length(name) == F.length(name), F.initcap(name)).otherwise(
        capitalised
    )
