"""Data skew handling: detect hot keys and use separate execution plans for small and large groups.

The operators here take a DataFrame or ``SplitRows`` and return the same type. A DataFrame is split,
transformed and merged again. For several steps on the same key, call ``split_by_group_size`` first and
``merged`` last, since splitting again at each step would double the number of scans every time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.groups import Groups, LargeGroups, SmallGroups
from macropanel.sizes import fits_broadcast, shuffle_partitions, task_count
from macropanel.sources.scratch import materialize

LARGE_GROUP_SETTING = "spark.macropanel.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 20_000

# A large group must fill a quarter of an average partition, which also bounds the number of large groups.
_LARGE_GROUPS_PER_PARTITION = 4
_SAMPLES_PER_LARGE_GROUP = 50
_STREAM_SALT_BUCKETS = 16

Transform = Callable[[DataFrame], DataFrame]
GroupTransform = Callable[[DataFrame, Groups], DataFrame]


@dataclass(frozen=True)
class SplitRows:
    """A DataFrame split into its small groups and any large groups, whose keys match ``is_large``."""

    keys: Sequence[str]
    small: DataFrame
    large: DataFrame | None = None
    is_large: Column | None = None

    def transform(
        self, func: Transform, for_large: Transform | None = None
    ) -> "SplitRows":
        """Apply a key-preserving ``func`` to both parts. If given, ``for_large`` overrides it for large groups."""
        large = None if self.large is None else (for_large or func)(self.large)
        return replace(self, small=func(self.small), large=large)


Rows = TypeVar("Rows", DataFrame, SplitRows)


def _large_group_filter(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    min_samples = min(min_rows, _SAMPLES_PER_LARGE_GROUP)
    key_hash = F.xxhash64(*keys)
    max_groups = _LARGE_GROUPS_PER_PARTITION * shuffle_partitions(rows)
    counts = (
        rows.select(key_hash.alias("digest"))
        .sample(min_samples / min_rows, seed=0)
        .rollup("digest")
        .count()
    )
    top_counts = dict(
        counts.filter(F.col("count") >= min_samples)
        .orderBy(F.desc("count"))
        .take(max_groups + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_key_hashes = [
        group_hash
        for group_hash, size in top_counts.items()
        if size * max_groups >= sample_size
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def split_by_group_size(
    rows: DataFrame | SplitRows, keys: Sequence[str], min_rows: int | None = None
) -> SplitRows:
    """Split off groups with at least ``min_rows`` rows that would fill a quarter of an average shuffle partition.

    Group sizes are estimated from a small sample of the key columns. The estimate only selects the execution
    plan, so sampling error can affect performance but never correctness.
    """
    if isinstance(rows, SplitRows):
        if list(rows.keys) != list(keys):
            raise ValueError(
                f"The rows are split by {list(rows.keys)}, not by {list(keys)}."
            )
        return rows
    min_rows = min_rows or int(
        rows.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    is_large = _large_group_filter(rows, keys, min_rows)
    if is_large is None:
        return SplitRows(keys, rows)
    return SplitRows(keys, rows.filter(~is_large), rows.filter(is_large), is_large)


def merged(rows: DataFrame | SplitRows) -> DataFrame:
    """Union split rows into a single DataFrame. A DataFrame input is returned unchanged."""
    if not isinstance(rows, SplitRows):
        return rows
    return rows.small if rows.large is None else rows.small.unionByName(rows.large)


def materialize_split(rows: SplitRows) -> SplitRows:
    """Compute both parts once with ``materialize``, then restore the split without resampling."""
    materialized = materialize(merged(rows))
    if rows.is_large is None:
        return replace(rows, small=materialized)
    return replace(
        rows,
        small=materialized.filter(~rows.is_large),
        large=materialized.filter(rows.is_large),
    )


def transform_by_group_size(
    rows: Rows, keys: Sequence[str], small: Transform, large: Transform
) -> Rows:
    """Apply the ``small`` transform to small groups and the ``large`` transform to large groups."""
    result = split_by_group_size(rows, keys).transform(small, for_large=large)
    return result if isinstance(rows, SplitRows) else merged(result)


def apply_per_group(rows: Rows, keys: Sequence[str], operator: GroupTransform) -> Rows:
    """Apply ``operator(rows, groups)``, passing ``SmallGroups`` or ``LargeGroups`` depending on group size."""
    return transform_by_group_size(
        rows,
        keys,
        small=lambda part: operator(part, SmallGroups(keys)),
        large=lambda part: operator(part, LargeGroups(keys)),
    )


def apply_per_series(
    wide: Rows, keys: Sequence[str], unpivot: Transform, operator: GroupTransform
) -> Rows:
    """Like ``apply_per_group`` on ``unpivot(wide)``, but shuffle before unpivoting. The first key is the entity."""
    entity_col = keys[0]
    return transform_by_group_size(
        wide,
        [entity_col],
        small=lambda part: operator(
            unpivot(part.repartition(task_count(part), entity_col)), SmallGroups(keys)
        ),
        large=lambda part: operator(unpivot(part), LargeGroups(keys)),
    )


def join_lookup(
    rows: Rows, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> Rows:
    """Join rows to a lookup table with one row per join key. ``how`` is 'inner' or one of the left joins.

    The lookup table is broadcast if it is small enough. Otherwise small groups use a shuffle join, and the few
    lookup rows for hot keys are broadcast to avoid shuffling the large groups. A stream cannot be sampled, so
    all its keys are salted instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return rows.transform(lambda part: part.join(F.broadcast(lookup_df), keys, how))
    if isinstance(rows, DataFrame) and rows.isStreaming:
        salted = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(_STREAM_SALT_BUCKETS))
        )
        salted_lookup = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALT_BUCKETS - 1)))
        )
        return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
    split = split_by_group_size(rows, keys)
    joined = split.transform(
        lambda part: part.join(lookup_df, keys, how),
        for_large=lambda part: part.join(
            F.broadcast(lookup_df.filter(split.is_large)), keys, how
        ),
    )
    return joined if isinstance(rows, SplitRows) else merged(joined)
