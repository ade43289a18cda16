"""Publish models as tables and views."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macropanel.sources import files
from macropanel.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Validates data that has been written but not yet published, and raises to reject it.
Check = Callable[[DataFrame], None]

# Column metadata key that marks temporary views created by this module. Only those views may be replaced.
_MANAGED_VIEW_MARKER = "macropanel.view"


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view, unless that would replace a user-created one, and return ``df``."""
    spark = df.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    if view_exists and spark.table(name).schema[0].metadata != {
        _MANAGED_VIEW_MARKER: name
    }:
        log.warning(
            "The session has its own view named %s, which is left as it is.", name
        )
    else:
        df.withMetadata(
            df.columns[0], {_MANAGED_VIEW_MARKER: name}
        ).createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class VersionedDirectories:
    """Parquet directories ``<root>/<label>-<version>``, each committed by a ``_SUCCESS`` marker."""

    spark: SparkSession
    root: str
    label: str

    def path(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.root}/{self.label}-{version:09d}"

    def started(self) -> list[int]:
        """Return all version numbers in ascending order, including those of interrupted writes."""
        return [
            self._number(name)
            for name in files.glob_paths(self.spark, self.root, f"{self.label}-*")
        ]

    def complete(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [
            self._number(marker)
            for marker in files.glob_paths(
                self.spark, self.root, f"{self.label}-*/_SUCCESS"
            )
        ]

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version, overwriting any output left by an interrupted attempt."""
        df.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
            self.path(version), mode="overwrite"
        )

    def append(self, df: DataFrame, check: Check | None = None) -> int:
        """Write a new version and return its number. It is committed only if the written data passes ``check``."""
        version = max(self.started(), default=0) + 1
        df.write.option(_SUCCESS_MARKER_SETTING, False).parquet(
            self.path(version), mode="errorifexists"
        )
        try:
            if check:
                check(self.read([version], df.schema))
        except Exception:
            filesystem, rejected_path = files.hadoop_path(
                self.spark, self.path(version)
            )
            filesystem.delete(rejected_path, True)
            raise
        files.write_text(self.spark, f"{self.path(version)}/_SUCCESS", "")
        return version

    def read(
        self, versions: list[int], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given versions. The list may be empty if a schema is provided."""
        if not versions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self.path, versions))

    def _number(self, relative_path: str) -> int:
        return int(relative_path.split("/")[0].removeprefix(f"{self.label}-"))


class Warehouse:
    """Named tables and views under one location.

    Overwriting a table writes a new version, so readers see the previous version until the new one is
    committed, and an interrupted write has no effect. This class never deletes old versions.

    Published names can also be queried with SQL in this session, unless a user-created temporary view has that name.
    With a ``database``, they are registered in the catalog instead, where other sessions and dashboards can query them.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location
        self.database = database
        self.published: dict[str, DataFrame] = {}
        if database:
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
            # The catalog would resolve a relative location against the database directory.
            self.location = files.resolve_uri(spark, location)

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a session-scoped view that is recomputed on every read.

        A catalog can store a view only as SQL text, so with a ``database`` it is materialized as a table instead.
        """
        if self.database:
            return self.publish_table(name, df)
        register_temp_view(name, df)
        self.published[name] = df
        return df

    def publish_projection(
        self, name: str, table: str, project: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Publish a single ``select`` on a published table as a view. A catalog view tracks the latest version."""
        if not self.database:
            return self.publish_view(name, project(self.read(table)))
        source_table = f"{self.database}.{table}"
        qualified_name = f"{self.database}.{name}"
        expressions = (
            project(self.spark.table(source_table))
            ._jdf.queryExecution()
            .analyzed()
            .projectList()
        )
        select_list = ", ".join(
            expressions.apply(index).sql() for index in range(expressions.size())
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT {select_list} FROM {source_table}"
        )
        self.published[name] = self.spark.table(qualified_name)
        return self.published[name]

    def publish_table(
        self, name: str, df: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Overwrite a table in full and return the data read back from it.

        ``df`` is computed once. If ``check`` raises on the written data, the previous version stays current.
        """
        qualified_name = f"{self.database}.{name}"
        is_registered = self.database is not None and self.spark.catalog.tableExists(
            qualified_name
        )
        if is_registered and self.spark.table(qualified_name).dtypes != df.dtypes:
            raise ValueError(
                f"{qualified_name} is in the catalog with other columns; drop it to publish these."
            )

        versions = self._versions(name)
        version = versions.append(df, check)
        stored_df = self.published[name] = versions.read([version], df.schema)
        if is_registered:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?",
                [qualified_name, versions.path(version)],
            )
        elif self.database:
            self.spark.catalog.createTable(
                qualified_name, versions.path(version), "parquet", stored_df.schema
            )
        else:
            register_temp_view(name, stored_df)
        return stored_df

    def has_table(self, name: str) -> bool:
        """Return whether the table has a committed version from this or a previous run."""
        return bool(self._versions(name).complete())

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Return the table or view published in this run, falling back to the latest committed version."""
        if name in self.published:
            return self.published[name]
        versions = self._versions(name)
        latest = versions.complete()[-1:]
        if not latest:
            raise LookupError(f"{name} has not been published in {self.location}")
        return versions.read(latest, schema)

    def _versions(self, name: str) -> VersionedDirectories:
        return VersionedDirectories(self.spark, f"{self.location}/{name}", "version")
