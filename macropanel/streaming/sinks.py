"""Idempotent Parquet sinks whose write cost per micro-batch does not grow with the table's history.

On restart, Spark replays the last batch with the same ID. A replay gives the same result as a single successful write.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.operators.reshape import union_batches
from macropanel.session import default_settings
from macropanel.sources.warehouse import VersionedDirectories
from macropanel.streaming.layers import BATCH_COLUMN, LayeredTable

# Unlike Spark's default (INT96), this timestamp type has the min/max statistics needed for data skipping.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


@contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist the batch for the duration of the block to avoid recomputing it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class RecordLog:
    """An append-only table deduplicated on ``record_id``, however late duplicates arrive.

    Duplicates share ``fetched_at``, so the table is bucketed on it in intervals of ``bucket_seconds``. A batch reads
    only the buckets its records fall into, and within those only the files that overlap its ID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket_seconds: int = 86_400,
    ):
        self.folder = folder
        self.layers = LayeredTable(spark, folder, schema, order=["record_id"])
        self.span = F.floor(
            F.coalesce(F.unix_seconds("fetched_at"), F.lit(0)) / bucket_seconds
        )

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Append the records not already in the table. ``df`` is read twice, so persist micro-batches first."""
        new_df = df.distinct()
        manifest = self.layers.manifest()
        if manifest:
            buckets, min_id, max_id = df.agg(
                F.collect_set(self.span), F.min("record_id"), F.max("record_id")
            ).first()
            seen_ids = self.layers.read(
                {bucket: manifest.get(bucket, ()) for bucket in buckets}
            ).select("record_id")
            new_df = new_df.join(
                seen_ids.filter(F.col("record_id").between(min_id, max_id)),
                "record_id",
                "left_anti",
            )
        with persisted(new_df), default_settings(
            df.sparkSession, _PARQUET_TIMESTAMP_SETTINGS
        ):
            self.layers.add(
                new_df,
                self.span,
                dict(new_df.groupBy(self.span).count().collect()),
                batch_id,
            )

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the records appended by ``batch_id``, which must be the latest batch."""
        latest = {
            bucket: layers[-1:]
            for bucket, layers in self.layers.manifest().items()
            if layers[-1][0] == batch_id
        }
        return (
            self.layers.read(latest)
            .filter(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return all stored records."""
        return self.layers.read(self.layers.manifest()).drop(BATCH_COLUMN)


class RunningTotals:
    """A small table of counts per key, accumulated across batches."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self.folder = folder
        self.versions = VersionedDirectories(spark, folder, "version")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add ``counts`` to the previous batch's totals, treating missing or null counts as zero."""
        previous = self.versions.read(
            [batch_id - 1] if batch_id > 0 else [], self.schema
        )
        count_cols = [c for c in self.schema.names if c not in self.key]
        totals = (
            union_batches([previous, counts])
            .groupBy(*self.key)
            .agg(*(F.sum(c).alias(c) for c in count_cols))
        )
        self.versions.write(batch_id, totals.fillna(0, subset=count_cols))

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.versions.read(self.versions.complete()[-1:], self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key, in which each batch writes only the changed rows.

    Rows are hashed into ``buckets`` on the first key column; the bucket count must not change for an existing table.
    A bucket's changes are compacted once they are large relative to it. Until then they are merged at read time,
    which shuffles only the buckets with uncompacted changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        buckets: int = 32,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.layers = LayeredTable(spark, folder, self.schema, order=self.key)
        self.bucket = F.pmod(F.xxhash64(self.key[0]), F.lit(buckets))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Nulls do not overwrite existing values."""
        # Spark 4.1 cannot cache a micro-batch with a known sort order. This no-op coalesce hides the ordering.
        with persisted(df.coalesce(2**31 - 1)) as updates_df:
            row_counts = dict(updates_df.groupBy(self.bucket).count().collect())
            self.layers.add(
                updates_df, self.bucket, row_counts, batch_id, self._overlay
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        manifest = self.layers.manifest()
        uncompacted = {
            bucket: layers for bucket, layers in manifest.items() if len(layers) > 1
        }
        compacted_df = self.layers.read(
            {
                bucket: manifest[bucket]
                for bucket in manifest.keys() - uncompacted.keys()
            }
        )
        return compacted_df.unionByName(
            self._overlay(self.layers.read(uncompacted))
        ).select(*self.schema.names)

    def _overlay(self, layers_df: DataFrame) -> DataFrame:
        value_cols = [c for c in self.schema.names if c not in self.key]
        latest_non_null = [
            F.max_by(c, F.when(F.isnotnull(c), F.col(BATCH_COLUMN))).alias(c)
            for c in value_cols
        ]
        return layers_df.groupBy(*self.key).agg(
            *latest_non_null, F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
