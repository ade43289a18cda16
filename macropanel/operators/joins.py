"""Membership flags and latest-period filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.skew import Rows, join_lookup, merged


def flag_members(rows: Rows, members: DataFrame, flag_col: str) -> Rows:
    """Flag rows that appear in ``members``, using all of its columns as the join key. Null keys never match."""
    columns = merged(rows).columns
    joined = join_lookup(
        rows, members.distinct().withColumn(flag_col, F.lit(True)), members.columns
    )
    return joined.transform(
        lambda df: df.select(*columns, F.isnotnull(flag_col).alias(flag_col))
    )


def is_latest_period(df: DataFrame, period_col: str = "year") -> Column:
    """Return a predicate that is true for rows in the latest period of ``df``."""
    return F.col(period_col) == df.agg(F.max(period_col)).scalar()


def filter_latest_period(df: DataFrame, period_col: str = "year") -> DataFrame:
    """Return the rows in the table's latest period. Entities with no row in that period are dropped."""
    return df.filter(is_latest_period(df, period_col))
