"""A bucketed, log-structured Parquet table in which a micro-batch reads and writes only the affected buckets."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.session import default_settings
from macropanel.sizes import shuffle_partitions
from macropanel.sources import files
from macropanel.sources.local import create_local_dataframe

BATCH_COLUMN = "_batch"

_ROWS_PER_FILE = 5_000_000

# Listing a few hundred small directories on the driver is faster than launching a Spark job to do it.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256"
}

# Maps each bucket to its layers, oldest first, as (batch ID, upper bound on row count) pairs.
Manifest = Mapping[int, Sequence[tuple[int, int]]]


class LayeredTable:
    """A table in which each batch adds a layer to the affected buckets, then commits a manifest of active layers.

    Preceding layers less than twice the size of a new layer are compacted into it. This keeps both the layers per
    bucket and the rewrites per row logarithmic, and a small batch never rewrites a large layer.
    Each row stores the ID of the batch that added it in ``BATCH_COLUMN``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, order: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType([*schema]).add(BATCH_COLUMN, "long")
        self.order = order
        self._written: set[str] = set()

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        names = files.glob_paths(self.spark, self.folder, "manifest-*.json")
        return (
            int(names[-1].removeprefix("manifest-").removesuffix(".json"))
            if names
            else None
        )

    def manifest(self) -> Manifest:
        """Return the manifest of currently active layers."""
        batch_id = self.last_batch()
        entries = (
            {}
            if batch_id is None
            else json.loads(files.read_text(self.spark, self._manifest_path(batch_id)))
        )
        return {int(bucket): layers for bucket, layers in entries.items()}

    def read(self, manifest: Manifest) -> DataFrame:
        """Read the layers in ``manifest`` without listing or opening any other files."""
        paths = sorted(self._layer_paths(manifest))
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        with default_settings(self.spark, _DRIVER_LISTING_SETTINGS):
            return self.spark.read.schema(self.schema).parquet(*paths)

    def add(
        self,
        df: DataFrame,
        bucket: Column,
        row_counts: Mapping[int, int],
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write a batch, given its ``row_counts`` per bucket. ``merge`` combines rows during compaction.

        On restart, Spark replays the last batch with the same ID. This is a no-op if that batch is already committed.
        """
        last_batch_id = self.last_batch()
        if last_batch_id is not None and last_batch_id >= batch_id:
            return
        old_manifest = self.manifest()
        new_manifest = dict(old_manifest)
        layers_to_compact = {}
        for bucket_id, size in row_counts.items():
            layers = list(old_manifest.get(bucket_id, ()))
            while layers and layers[-1][1] < 2 * size:
                layers_to_compact.setdefault(bucket_id, []).append(layers[-1])
                size += layers.pop()[1]
            new_manifest[bucket_id] = [*layers, (batch_id, size)]

        layer_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        if layers_to_compact:
            layer_df = layer_df.unionByName(self.read(layers_to_compact))
            layer_df = merge(layer_df) if merge else layer_df
        new_layers = {
            bucket_id: new_manifest[bucket_id][-1:] for bucket_id in row_counts
        }
        num_salts = (
            1
            + max((size for [(_, size)] in new_layers.values()), default=0)
            // _ROWS_PER_FILE
        )
        salt = F.pmod(F.xxhash64(*self.order), F.lit(num_salts))
        partitioned_df = layer_df.withColumn("bucket", bucket).repartition(
            shuffle_partitions(df), "bucket", salt
        )
        writer = partitioned_df.sortWithinPartitions(
            "bucket", *self.order
        ).write.partitionBy("bucket")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._batch_path(batch_id), mode="overwrite"
        )
        files.write_text(
            self.spark, self._manifest_path(batch_id), json.dumps(new_manifest)
        )

        self._written |= self._files(new_layers, batch_id) | {
            self._batch_path(batch_id)
        }
        self._remove_unused(
            self._files(new_manifest, batch_id)
            | self._files(old_manifest, last_batch_id or 0)
        )

    def _remove_unused(self, referenced_paths: set[str]) -> None:
        """Delete unreferenced paths written by this run only. Cleanup lags one batch so readers can finish."""
        for location in self._written - referenced_paths:
            filesystem, path = files.hadoop_path(self.spark, location)
            filesystem.delete(path, True)
        self._written &= referenced_paths

    def _files(self, manifest: Manifest, batch_id: int) -> set[str]:
        paths = set(self._layer_paths(manifest))
        return (
            paths
            | {path.rpartition("/")[0] for path in paths}
            | {self._manifest_path(batch_id)}
        )

    def _layer_paths(self, manifest: Manifest) -> Iterable[str]:
        return (
            f"{self._batch_path(batch)}/bucket={bucket}"
            for bucket, layers in manifest.items()
            for batch, _ in layers
        )

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:09d}"

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.folder}/manifest-{batch_id:09d}.json"
