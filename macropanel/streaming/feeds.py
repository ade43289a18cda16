"""Streaming job entry points.

Each job takes ``(spark, data_dir, output_dir, every)``. By default it processes all available files, stops,
and returns its table; rerunning it with the same output location resumes from the checkpoint. With a
trigger interval such as ``every="1 minute"`` it keeps polling for new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.config import PANEL_KEYS
from macropanel.plans import ingest, monitoring
from macropanel.session import default_settings
from macropanel.sources import responses
from macropanel.sources.scratch import new_scratch_path
from macropanel.sources.tables import PANEL_SCHEMA, Tables
from macropanel.streaming.sinks import KeyedTable, RecordLog, RunningTotals, persisted

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def live_panel(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table of ``stream_ingest_panel``. All four sinks can be read while their streams run."""
    return KeyedTable(spark, f"{output_dir}/live_panel", PANEL_SCHEMA, PANEL_KEYS)


def latest_revisions(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sink table of ``stream_latest_revision``."""
    return KeyedTable(
        spark,
        f"{output_dir}/latest_revisions",
        monitoring.REVISION_SCHEMA,
        monitoring.OBSERVATION_KEY,
    )


def feed_health(spark: SparkSession, output_dir: str) -> RunningTotals:
    """Return the sink table of ``stream_daily_feed_health``."""
    return RunningTotals(
        spark,
        f"{output_dir}/feed_health",
        monitoring.FEED_HEALTH_SCHEMA,
        monitoring.FEED_HEALTH_KEY,
    )


def spec_alerts(spark: SparkSession, output_dir: str) -> RecordLog:
    """Return the sink table of ``stream_spec_breaches``."""
    return RecordLog(
        spark,
        f"{output_dir}/spec_breaches",
        StructType.fromDDL(monitoring.BREACH_SCHEMA),
    )


def _run(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> None:
    """Run the stream in update mode, passing each micro-batch to ``on_batch`` and checkpointing under ``folder``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.foreachBatch(on_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_ingest_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert into the wide panel as responses arrive. Running sums are exact, so the result matches a full reload."""
    tables = Tables(spark, data_dir)
    panel = live_panel(spark, output_dir or new_scratch_path(spark, "stream"))
    records = responses.flatten_records(
        responses.parse_bodies(tables.stream("api_responses"))
    )
    observations = ingest.filter_countries(
        ingest.filter_panel_records(records, tables.catalog), tables.countries
    )

    def on_batch(updates_df: DataFrame, batch_id: int) -> None:
        panel.upsert(ingest.panel_rows(updates_df), batch_id)

    _run(ingest.mean_figures(observations), panel.folder, on_batch, every)
    return panel.read()


def _read_observation_stream(tables: Tables) -> DataFrame:
    return ingest.filter_indicators(
        ingest.parse_observations([tables.stream("observations")]), tables.catalog
    )


def stream_latest_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the earliest and latest value for each country, indicator and year as revisions arrive."""
    tables = Tables(spark, data_dir)
    revisions = latest_revisions(spark, output_dir or new_scratch_path(spark, "stream"))
    observations = ingest.filter_countries(
        _read_observation_stream(tables), tables.countries
    )
    _run(
        monitoring.get_earliest_and_latest_values(observations),
        revisions.folder,
        revisions.upsert,
        every,
    )
    return revisions.read()


def stream_daily_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deliveries, distinct records, and null or invalid values and dates by day and indicator."""
    flagged_df = monitoring.flag_quality_issues(
        Tables(spark, data_dir).stream("observations")
    )
    health = feed_health(spark, output_dir or new_scratch_path(spark, "stream"))
    record_log = RecordLog(spark, f"{health.folder}_records", flagged_df.schema)

    def on_batch(deliveries: DataFrame, batch_id: int) -> None:
        with persisted(deliveries):
            record_log.append_unseen(deliveries, batch_id)
            delivery_counts = deliveries.groupBy(*health.key).agg(
                F.count("*").alias("deliveries")
            )
            issue_counts = monitoring.count_quality_issues(
                record_log.added_by(batch_id)
            )
            health.add(
                delivery_counts.unionByName(issue_counts, allowMissingColumns=True),
                batch_id,
            )

    _run(flagged_df, health.folder, on_batch, every)
    return health.read()


def stream_spec_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one alert per observation outside its specification limits, deduplicating redelivered records."""
    tables = Tables(spark, data_dir)
    alerts = spec_alerts(spark, output_dir or new_scratch_path(spark, "stream"))

    def on_batch(breaches: DataFrame, batch_id: int) -> None:
        with persisted(breaches):
            alerts.append_unseen(
                ingest.filter_countries(breaches, tables.countries), batch_id
            )

    _run(
        monitoring.spec_breaches(_read_observation_stream(tables), tables.spec_limits),
        alerts.folder,
        on_batch,
        every,
    )
    return alerts.read()
