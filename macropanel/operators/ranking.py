"""Distributed ranking and row numbering for data too large to sort in a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.groups import (
    ALL_ROWS,
    GROUP_SIZE,
    SALT_COLUMN,
    Order,
    with_salt,
)
from macropanel.sizes import (
    broadcast_threshold,
    coalesce_for_sketching,
    shuffle_partitions,
)
from macropanel.sources.scratch import materialize

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 10_000
_MIN_RANGE_ROWS = 1_000
_BYTES_PER_OFFSET = 64


@dataclass(frozen=True)
class RankBy:
    """A numeric column to rank by. Nulls tie for last in either sort direction."""

    column: str
    descending: bool = False

    def sort_key(self) -> Column:
        """Return an ascending double sort key. Nulls become NaN, which sorts last; adding 0.0 normalises -0.0."""
        value = F.col(self.column).cast("double")
        return F.coalesce((-value if self.descending else value) + 0.0, F.lit(math.nan))


def _isolating_splits(boundaries: Sequence[float]) -> list[float]:
    """Build splits that give each boundary its own range, so every odd-numbered range holds a single value."""
    splits = [-math.inf]
    for boundary in [
        boundary for boundary in boundaries if math.isfinite(boundary)
    ] or [0.0]:
        if boundary > splits[-1]:
            splits += [boundary, math.nextafter(boundary, math.inf)]
    return [*splits, math.inf]


def _plan_ranges(
    df: DataFrame, within: Sequence[str], sort_keys: Sequence[str]
) -> dict[str, list[float]]:
    """Compute splits for similarly sized ranges, for each sort key with too many distinct values to broadcast.

    The keys are broadcast together, so each gets an equal share of the threshold. Boundaries are approximate
    quantiles, so a heavily skewed value is guaranteed to be one of them.
    """
    num_ranges = min(_RANGES_PER_PARTITION * shuffle_partitions(df), _MAX_RANGES)
    levels = ", ".join(f"{index / num_ranges}D" for index in range(1, num_ranges))
    sketches = [
        F.struct(
            F.expr(
                f"percentile_approx({key}, array({levels}), {2 * num_ranges})"
            ).alias("cuts"),
            F.approx_count_distinct(F.xxhash64(*within, key), 0.1).alias("different"),
        )
        for key in sort_keys
    ]
    row_count, *key_stats = (
        coalesce_for_sketching(df).agg(F.count("*"), *sketches).first()
    )
    max_distinct = min(
        broadcast_threshold(df) / _BYTES_PER_OFFSET / len(sort_keys), row_count / 2
    )
    stride = min(
        num_ranges // 2, math.ceil(num_ranges * _MIN_RANGE_ROWS / max(row_count, 1))
    )
    return {
        key: _isolating_splits((stats.cuts or [])[stride - 1 :: stride])
        for key, stats in zip(sort_keys, key_stats)
        if stats.different > max_distinct
    }


def _unpivot_sort_keys(
    df: DataFrame, id_cols: Sequence[str], range_cols: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per input row and sort key, with the key's index ``_number``, ``_key`` and ``_range``."""
    structs = ", ".join(
        f"struct({index} AS _number, {range_col} AS _range, {key} AS _key)"
        for index, (key, range_col) in enumerate(range_cols.items())
    )
    return df.selectExpr(*id_cols, f"inline(array({structs}))")


def _compute_range_offsets(
    df: DataFrame, within: Sequence[str], range_cols: Mapping[str, str], dense: bool
) -> DataFrame:
    """Compute the rank offset ``_ahead`` for each ``_slot``, a struct of group, sort key index and range.

    All sort keys share this table, so it takes only one pass over the data and one broadcast.
    """
    slot_cols = [*within, "_number", "_range"]
    range_size = F.count_distinct("_key") if dense else F.count("*")
    sizes = (
        _unpivot_sort_keys(df, within, range_cols)
        .groupBy(*slot_cols)
        .agg(range_size.alias("_places"))
    )
    offset = F.sum("_places").over(
        Window.partitionBy(*within, "_number").orderBy("_range")
    ) - F.col("_places")
    return sizes.select(F.struct(*slot_cols).alias("_slot"), offset.alias("_ahead"))


def _rank_within_ranges(
    df: DataFrame, within: Sequence[str], range_cols: Mapping[str, str], dense: bool
) -> DataFrame:
    """Add ``<key>_inside``, each sort key's rank within its range, shuffling the input rows at most once.

    Multiple keys are unpivoted to a narrow long format, ranked together, and joined back on the ``_row`` ID.
    """

    def rank_in_range(key: str, range_col: str, *group_cols: str) -> Column:
        # All rows in a single-value range tie for first, so they can be salted across tasks.
        salt = F.when(F.col(range_col) % 2 == 1, F.col(SALT_COLUMN))
        return (F.dense_rank() if dense else F.rank()).over(
            Window.partitionBy(*group_cols, range_col, salt).orderBy(key)
        )

    if len(range_cols) < 2:
        ranks = {
            f"{key}_inside": rank_in_range(key, range_col, *within)
            for key, range_col in range_cols.items()
        }
        return with_salt(df).withColumns(ranks)
    unpivoted = with_salt(_unpivot_sort_keys(df, ["_row", *within], range_cols))
    ranked = unpivoted.select(
        "_row",
        "_number",
        rank_in_range("_key", "_range", *within, "_number").alias("_inside"),
    )
    pivot_aggs = (
        F.max(F.when(F.col("_number") == index, F.col("_inside"))).alias(
            f"{key}_inside"
        )
        for index, key in enumerate(range_cols)
    )
    # Repartition first: a row's entries are in different tasks, so map-side aggregation would not reduce the data.
    return df.join(
        ranked.repartition("_row").groupBy("_row").agg(*pivot_aggs), "_row", "left"
    )


def with_ranks(
    rows: DataFrame,
    ranks: Mapping[str, RankBy],
    within: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add the named 1-based ranks, either globally or within a few large groups such as years.

    Ties share a rank and leave a gap unless ``dense`` is set. Values are bucketed into a bounded number of
    ranges, and the final rank is the rank within the range plus a broadcast offset for the preceding
    ranges. A column with few enough distinct values to pass the broadcast size check gets one range per value
    and needs no shuffle. All other columns share one shuffle of the rows.

    For multiple ranks the input is materialized once. For a single rank it is read three times (twice for the
    ranked column only), so it must be deterministic.
    """
    sort_keys = [f"_key_{name}" for name in ranks]
    source = (
        materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        if len(ranks) > 1
        else rows
    )
    keyed = source.withColumns(
        {key: rank_by.sort_key() for key, rank_by in zip(sort_keys, ranks.values())}
    )
    splits = _plan_ranges(keyed, within, sort_keys)
    bucket_cols = {key: f"{key}_range" for key in splits}
    if splits:
        bucketizer = Bucketizer(
            splitsArray=list(splits.values()),
            inputCols=list(bucket_cols),
            handleInvalid="keep",
        )
        keyed = bucketizer.setOutputCols(list(bucket_cols.values())).transform(keyed)
    range_cols = {key: bucket_cols.get(key, key) for key in sort_keys}
    offsets = F.broadcast(_compute_range_offsets(keyed, within, range_cols, dense))

    ranked = _rank_within_ranges(keyed, within, bucket_cols, dense)
    for index, (name, key) in enumerate(zip(ranks, sort_keys)):
        local_rank = F.col(f"{key}_inside") if key in bucket_cols else F.lit(1)
        joined = ranked.join(
            offsets,
            F.struct(*within, F.lit(index), range_cols[key]) == F.col("_slot"),
            "left",
        )
        ranked = joined.withColumn(name, local_rank + F.col("_ahead")).drop(
            "_slot", "_ahead"
        )
    return ranked.select(*rows.columns, *ranks)


def with_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number in the given order."""
    return ALL_ROWS.numbered(rows, order).drop(GROUP_SIZE)


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Each task keeps only ``k`` rows, avoiding a full sort."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))
