"""Window-style operations that tolerate skewed group sizes.

A Spark window sends each group to one task. That is the cheapest plan for a country's few dozen rows, but it
does not scale to a whole indicator, or to the single series formed by all unnamed rows. Operators are
therefore written against ``Groups``, which has two implementations with the same results:

* ``SmallGroups``: any number of groups that each fit in one task. Uses plain windows and a single shuffle.
* ``LargeGroups``: a bounded number of groups of any size. Each group is distributed across the cluster.

When group sizes are unknown, ``skew.apply_per_group`` routes each group to the appropriate implementation.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions import ColumnOrName, brackets
from macropanel.sizes import coalesce_for_sketching, input_bytes, task_count
from macropanel.sources.scratch import materialize

POSITION = "position"
GROUP_SIZE = "group_size"
SALT_COLUMN = "_origin"

_BLOCK_ROWS = 2_000
_SCAN_RADIX = 4

Order = Sequence[ColumnOrName]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

# Sort order for the output of ``Groups.numbered``. Passing it avoids a second global sort.
POSITION_ORDER: Order = (POSITION,)


@dataclass(frozen=True)
class Groups(ABC):
    """Operations on rows grouped by ``keys``. Null is a valid key, and empty ``keys`` means a single group."""

    keys: Sequence[str] = ()

    @abstractmethod
    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row. Each must be a single aggregate function."""

    @abstractmethod
    def with_quantiles(self, df: DataFrame, column: str, **levels: float) -> DataFrame:
        """Add the group's exact, linearly interpolated quantiles of ``column`` to each row."""

    @abstractmethod
    def numbered(self, df: DataFrame, order: Order) -> DataFrame:
        """Add ``POSITION``, a consecutive 1-based row number within each group, and ``GROUP_SIZE``."""

    @abstractmethod
    def slide(
        self,
        df: DataFrame,
        order: Order,
        window_fn: WindowStep,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``window_fn(df, window)``, which may read up to ``before`` preceding and ``after`` following rows."""

    @abstractmethod
    def decayed_sum(self, numbered: DataFrame, column: str, decay: float) -> DataFrame:
        """Replace ``column`` with the recurrence ``s[i] = x[i] + decay * s[i - 1]``, in ``POSITION`` order."""


class SmallGroups(Groups):
    """Groups that each fit in a single task."""

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_quantiles(self, df: DataFrame, column: str, **levels: float) -> DataFrame:
        with_percentiles = self.with_totals(
            df, _quantiles=F.percentile(column, list(levels.values()))
        )
        quantile_cols = {
            name: F.col("_quantiles")[index] for index, name in enumerate(levels)
        }
        return with_percentiles.withColumns(quantile_cols).drop("_quantiles")

    def numbered(self, df: DataFrame, order: Order) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                POSITION: F.row_number().over(window).cast("long"),
                GROUP_SIZE: F.count("*").over(unbounded_window),
            }
        )

    def slide(
        self,
        df: DataFrame,
        order: Order,
        window_fn: WindowStep,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        return window_fn(df, Window.partitionBy(*self.keys).orderBy(*order))

    def decayed_sum(self, numbered: DataFrame, column: str, decay: float) -> DataFrame:
        return _scan(
            numbered, Window.partitionBy(*self.keys).orderBy(POSITION), column, decay
        )


@dataclass(frozen=True)
class LargeGroups(Groups):
    """Groups of any size with bounded key cardinality, such as years or indicators.

    One row per group is broadcast, so the caller must guarantee that bound. Setting ``never_null`` for
    non-null keys lets Spark prune unused aggregates, which saves a full pass over the data.
    """

    never_null: bool = False

    def attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        """Add to each row the other columns of its group's one row in ``summary``, or nulls."""
        if not self.keys:
            with_summary = df.withColumn(
                "_summary", summary.select(F.struct("*")).scalar()
            )
            return with_summary.select(*df.columns, "_summary.*")
        aliases = {key: f"_twin_{key}" for key in self.keys}
        equality_op = "=" if self.never_null else "<=>"
        conditions = [
            F.expr(f"`{key}` {equality_op} `{alias}`") for key, alias in aliases.items()
        ]
        return df.join(
            F.broadcast(summary.withColumnsRenamed(aliases)), conditions, "left"
        ).drop(*aliases.values())

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return one row per group with the given aggregates."""
        return df.groupBy(*self.keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return self.attach(df, self.totals(df, **aggregates))

    def quantiles(
        self, df: DataFrame, column: str, levels: Mapping[str, float], **extra: Column
    ) -> DataFrame:
        """Return one row per group with exact quantiles and any extra aggregates of ``column``.

        Takes two scans, plus one for each 100x increase in input size beyond a few gigabytes.
        """
        values = df.select(*self.keys, column)

        def build_aggs(
            agg_fn: Callable[[str, float, Column], Column],
        ) -> dict[str, Column]:
            return {
                name: agg_fn(column, level, F.col(name))
                for name, level in levels.items()
            }

        initial_brackets = dict(
            zip(
                levels,
                brackets.initial_quantile_brackets(column, list(levels.values())),
            )
        )
        bounds = self.totals(coalesce_for_sketching(values), **initial_brackets)
        # Each distinct value takes at least one byte, so the input size bounds the distinct count.
        for _ in range(brackets.narrowing_passes(most_values=input_bytes(df))):
            bounds = self.totals(
                coalesce_for_sketching(self.attach(values, bounds)),
                **build_aggs(brackets.narrowed),
            )
        return self.totals(
            self.attach(values, bounds), **build_aggs(brackets.quantile_within), **extra
        )

    def with_quantiles(self, df: DataFrame, column: str, **levels: float) -> DataFrame:
        return self.attach(df, self.quantiles(df, column, levels))

    def numbered(self, df: DataFrame, order: Order) -> DataFrame:
        """Sort globally, number rows within each partition, and offset by the row counts of earlier partitions."""
        # Set the partition count explicitly: duplicate rows compress so well that Spark would coalesce the partitions.
        partitioned = (
            with_salt(df)
            .repartitionByRange(task_count(df), *self.keys, *order, SALT_COLUMN)
            .drop(SALT_COLUMN)
        )
        sorted_df = partitioned.sortWithinPartitions(*self.keys, *order)
        # Spark resamples range boundaries on every execution, so both consumers must read one materialized copy.
        indexed = materialize(
            sorted_df.withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )
        partition_groups = LargeGroups([*self.keys, "_slice"])
        window = Window.partitionBy(*self.keys)
        preceding_rows = F.sum("_rows").over(window.orderBy("_slice")) - F.col("_rows")
        offsets = partition_groups.totals(
            indexed, _rows=F.count("*"), _first=F.min("_serial")
        ).select(
            *partition_groups.keys,
            (preceding_rows + 1 - F.col("_first")).alias("_offset"),
            F.sum("_rows").over(window).alias(GROUP_SIZE),
        )
        position = (F.col("_serial") + F.col("_offset")).alias(POSITION)
        return partition_groups.attach(indexed, offsets).select(
            *df.columns, position, GROUP_SIZE
        )

    def slide(
        self,
        df: DataFrame,
        order: Order,
        window_fn: WindowStep,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        if order is POSITION_ORDER:
            return apply_in_overlapping_blocks(df, self.keys, window_fn, before, after)
        numbered = self.numbered(df, order).drop(GROUP_SIZE)
        return apply_in_overlapping_blocks(
            numbered, self.keys, window_fn, before, after
        ).drop(POSITION)

    def decayed_sum(self, numbered: DataFrame, column: str, decay: float) -> DataFrame:
        """Sum each block, prefix-scan the sums, then scan each block seeded with the previous block's final state."""
        block = F.struct(
            *self.keys, F.expr(f"{POSITION} div {_BLOCK_ROWS}").alias("_number")
        )
        offset = F.col(POSITION) % _BLOCK_ROWS
        blocks = numbered.withColumn("_block", block)
        sums = blocks.groupBy("_block").agg(
            F.sum(F.col(column) * F.pow(decay, _BLOCK_ROWS - 1 - offset)).alias("_end")
        )
        window = Window.partitionBy(
            *(F.col("_block")[key] for key in self.keys)
        ).orderBy("_block._number")
        end_states = _scan(sums, window, "_end", decay**_BLOCK_ROWS)
        initial_states = end_states.select(
            "_block", F.lag("_end", 1, 0.0).over(window).alias("_carried")
        )
        seeded_value = F.col(column) + F.when(
            offset == 0, F.col("_carried") * decay
        ).otherwise(0.0)
        seeded_blocks = blocks.join(initial_states, "_block").withColumn(
            column, seeded_value
        )
        scanned = _scan(
            seeded_blocks,
            Window.partitionBy("_block").orderBy(POSITION),
            column,
            decay,
            _BLOCK_ROWS,
        )
        return scanned.select(numbered.columns)


def _scan(
    df: DataFrame,
    window: WindowSpec,
    column: str,
    decay: float,
    length: float = math.inf,
) -> DataFrame:
    """Run a prefix scan, increasing the stride until it reaches ``length`` or its weight underflows to zero."""
    stride = 1
    while stride < length and decay**stride > 0:
        lags = range(stride, stride * _SCAN_RADIX, stride)
        lagged_terms = [
            F.lag(column, lag, 0.0).over(window) * decay**lag
            for lag in lags
            if lag < length
        ]
        df = df.withColumn(column, sum(lagged_terms, F.col(column)))
        stride = stride * _SCAN_RADIX
    return df


ALL_ROWS = LargeGroups()


def with_salt(df: DataFrame) -> DataFrame:
    """Add the partition ID as ``SALT_COLUMN``. It spreads duplicates and, unlike a random salt, is stable on retry."""
    return df.withColumn(SALT_COLUMN, F.spark_partition_id())


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally, salting the sort key so that tied rows can be split across tasks."""
    return with_salt(df).orderBy(*order, SALT_COLUMN).drop(SALT_COLUMN)


def apply_in_overlapping_blocks(
    numbered: DataFrame,
    keys: Sequence[str],
    window_fn: WindowStep,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Apply ``window_fn`` block by block to series that have a ``POSITION`` column.

    Each block is padded with ``before`` preceding and ``after`` following rows, which are dropped afterwards.
    """

    def block_id_at(offset: int) -> Column:
        return F.expr(f"greatest({POSITION} + {offset}, 0) div {_BLOCK_ROWS}")

    padded = numbered.withColumn(
        "_block", F.explode(F.sequence(block_id_at(-after), block_id_at(before)))
    )
    windowed = window_fn(padded, Window.partitionBy(*keys, "_block").orderBy(POSITION))
    return windowed.filter(F.col("_block") == block_id_at(0)).drop("_block")
