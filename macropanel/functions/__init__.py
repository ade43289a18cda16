"""Native column expressions that run in the JVM, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(column) if isinstance(column, str) else column
