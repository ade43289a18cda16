"""Size estimates and partition counts derived from plan statistics, without running a Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_MAX_SKETCHES = 4_000
_MIN_TASKS = 8
_MAX_TASKS = 50_000
_INPUT_BYTES_PER_TASK = 2**20
_MAX_INPUT_BYTES_PER_TASK = 4 * 2**20


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        _get_sql_conf(df).numShufflePartitions(),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's sources. A source of unknown size counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy stages whose small shuffle partitions Spark would over-coalesce."""
    return min(
        shuffle_partitions(df), _MIN_TASKS + input_bytes(df) // _INPUT_BYTES_PER_TASK
    )


def memory_bound_task_count(df: DataFrame) -> int:
    """Return a ``task_count`` for data that expands in memory, exceeding ``shuffle_partitions`` for large inputs.

    If the size of a source is unknown, the result is ``shuffle_partitions``.
    """
    size_bytes = input_bytes(df)
    is_size_known = size_bytes < _get_sql_conf(df).defaultSizeInBytes()
    return max(
        task_count(df),
        (
            min(size_bytes // _MAX_INPUT_BYTES_PER_TASK, _MAX_TASKS)
            if is_size_known
            else 0
        ),
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, so one task can merge the per-partition quantile sketches."""
    return df.coalesce(_MAX_SKETCHES)


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for the DataFrame is within ``broadcast_threshold``."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold(df)
    )
