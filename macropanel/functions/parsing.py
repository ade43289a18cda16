"""Strict, non-raising parsers for the text fields of the indicator feed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, as_column

# A cast alone would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_SECONDS_PER_DAY = 86_400


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse text as a finite double, ignoring leading and trailing spaces. Return null if it is invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_year(text: ColumnOrName) -> Column:
    """Parse a period of exactly four digits as a year. Return null for other formats, e.g. '2021Q3' or 'FY2019'."""
    text = as_column(text)
    return F.when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
