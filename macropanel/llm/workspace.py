"""Checkpoint storage for the intermediate DataFrames of multi-pass operators."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from macropanel.session import default_settings
from macropanel.sources.files import hadoop_path
from macropanel.sources.scratch import new_scratch_path

# Once a DataFrame is written to shared storage, retries no longer need its upstream shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(AbstractContextManager):
    """Checkpoints each pass under ``spark.checkpoint.dir``, so executor loss recomputes only the current pass."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._working: list[str] = []
        self._folder_of: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Eagerly materialise ``df`` and return the stored copy, which is valid until the workspace is closed.

        ``replacing`` is an earlier result of this method that will not be read again. It is deleted immediately.
        """
        directory = new_scratch_path(self._spark, "working")
        self._working.append(directory)
        stored_df = self._write(df, directory)
        self._folder_of[stored_df] = directory
        if replacing is not None:
            self._remove(self._folder_of.pop(replacing))
        return stored_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Like ``store``, but retain the data until the application exits, for use in the operator's result."""
        directory = new_scratch_path(self._spark, "pinned")
        stored_df = self._write(df, directory)
        filesystem, path = hadoop_path(self._spark, directory)
        filesystem.deleteOnExit(path)
        return stored_df

    def _write(self, df: DataFrame, directory: str) -> DataFrame:
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(directory, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(directory)

    def _remove(self, directory: str) -> None:
        filesystem, path = hadoop_path(self._spark, directory)
        filesystem.delete(path, True)

    def __exit__(self, *_: object) -> None:
        for directory in self._working:
            self._remove(directory)
