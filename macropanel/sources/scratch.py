"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from macropanel.session import is_local
from macropanel.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="macropanel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/macropanel/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to shared storage and return the data read back from it.

    Unlike a cache, the copy survives executor loss, and unlike a checkpoint it supports column
    pruning on later reads. It is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "pinned")
    df.write.parquet(scratch_dir)
    filesystem, path = hadoop_path(spark, scratch_dir)
    filesystem.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)
