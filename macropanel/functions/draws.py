"""Deterministic pseudorandom values that are independent of partitioning and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName

_BITS = 52


def uniform_draw(seed: int, *key_columns: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 64 - _BITS) + 0.5
    ) / 2.0**_BITS
