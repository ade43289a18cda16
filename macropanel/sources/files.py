"""Read and write Parquet and CSV directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small.
_CSV_ROWS_PER_FILE = 1_000_000


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``; empty if it does not exist."""
    filesystem, path = hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )
    return sorted("/".join(location.split("/")[-depth:]) for location in matches)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, path = hadoop_path(spark, source)
    if not filesystem.rename(path, hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def _hidden_sibling_path(location: str, purpose: str) -> str:
    parent, separator, name = location.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{purpose}-{uuid.uuid4().hex}"


@contextmanager
def _replace_on_success(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``location`` if the block succeeds.

    Existing data is untouched until then, and is afterwards kept as a backup at a hidden sibling path.
    """
    staging_path = _hidden_sibling_path(location, "incoming")
    filesystem, path = hadoop_path(spark, location)
    try:
        yield staging_path
    except BaseException:
        filesystem.delete(hadoop_path(spark, staging_path)[1], True)
        raise
    if filesystem.exists(path):
        _rename(spark, location, _hidden_sibling_path(location, "replaced"))
    _rename(spark, staging_path, location)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file that becomes visible only once it is complete."""
    with _replace_on_success(spark, location) as staging_path:
        filesystem, path = hadoop_path(spark, staging_path)
        with closing(filesystem.create(path)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet directory, including all partitions, and return the data read back from it.

    A failed write leaves the existing data in place.
    """
    with _replace_on_success(rows.sparkSession, folder) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def write_csv(rows: DataFrame, folder: str, single_file: bool = False) -> DataFrame:
    """Overwrite a directory of CSV files with headers, like ``write_parquet``, and return the data read back.

    Sort order is preserved across part files. ``single_file`` writes everything in one task,
    so use it only for small exports.
    """
    writer = (rows.coalesce(1) if single_file else rows).write.options(**_CSV_DIALECT)
    with _replace_on_success(rows.sparkSession, folder) as staging_path:
        writer.option(
            "maxRecordsPerFile", 0 if single_file else _CSV_ROWS_PER_FILE
        ).csv(staging_path)
    return read_csv(rows.sparkSession, folder, rows.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. An empty field is null and a quoted empty field is the empty string."""
    # By default both are read as null. A null sentinel that never occurs in the data keeps them distinct.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        folder,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=null_sentinel,
    )
