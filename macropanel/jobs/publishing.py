"""Publishing jobs with contract validation. A model that fails is rejected and its previous version is retained."""

import logging
from contextlib import suppress
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import exact
from macropanel.operators.declarations import AuditResult, Declaration
from macropanel.operators.reshape import union_batches
from macropanel.operators.skew import merged, materialize_split
from macropanel.plans import insights, marts, quality, snapshots
from macropanel.session import run_concurrently
from macropanel.sources.local import create_local_dataframe
from macropanel.sources.scratch import new_scratch_path
from macropanel.sources.tables import Tables
from macropanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICT_SCHEMA = "model string, schema_errors int, null_rows bigint, duplicate_keys bigint, row_count bigint, published boolean"
REFRESH_SCHEMA = "snapshot string, computed_rows bigint, duplicate_keys bigint, refreshed boolean, stored_rows bigint"

# Staged rows with their quarantine flag, persisted so the metrics views do not repeat the duplicate check.
SCREENED_TABLE = "screened_indicators"

# Maps each versioned model to its layer and the score column summed for reconciliation across layers.
LAYERED_MODELS = {
    "quarantine": ("core", None),
    "country_metrics": ("core", marts.SCORE),
    "country_metrics_v1": ("core", marts.SCORE),
    "country_summary": ("analytics", "latest_health_score"),
    "global_trend": ("analytics", "avg_health_score"),
    "report_country_summary": ("reporting", "latest_health_score"),
    "report_global_trend": ("reporting", "avg_health_score"),
}


class _ContractViolationError(Exception):
    """Raised when a written model violates its contract."""


def _audit_model(name: str, rows: DataFrame, declaration: Declaration) -> AuditResult:
    audit = declaration.audit(rows)
    if not audit.complies:
        log.error("%s was refused: %s", name, audit)
    return audit


def gate(
    warehouse: Warehouse, name: str, rows: DataFrame, declaration: Declaration
) -> AuditResult:
    """Write a model once, audit the output, and publish it only if it satisfies its contract."""
    if declaration.mismatched_columns(rows):
        return _audit_model(name, rows, declaration)
    audits = []

    def validate(written_df: DataFrame) -> None:
        audits.append(_audit_model(name, written_df, declaration))
        if not audits[0].complies:
            raise _ContractViolationError(name)

    with suppress(_ContractViolationError):
        warehouse.publish_table(name, rows, validate)
    return audits[0]


def schema_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate four models independently against their contracts and publish those that pass.

    Metrics v1 is validated against the current contract to show what consumers of that contract would be missing.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    metrics = materialize_split(
        marts.metrics_by_code(marts.stage_indicators(tables.panel), tables.countries)
    )
    models = {
        "country_metrics": (merged, quality.METRICS),
        "country_metrics_v1": (
            lambda rows: marts.country_metrics_v1(merged(rows)),
            quality.METRICS,
        ),
        "country_summary": (marts.country_summary, quality.COUNTRY_SUMMARY),
        "global_trend": (
            lambda rows: marts.global_trend(merged(rows)),
            quality.GLOBAL_TREND,
        ),
    }

    def validate_and_publish(name: str) -> dict[str, object]:
        build_model, contract = models[name]
        audit = gate(warehouse, name, build_model(metrics), contract)
        return {"model": name, **asdict(audit), "published": audit.complies}

    results = run_concurrently(
        spark, {name: partial(validate_and_publish, name) for name in models}
    )
    return create_local_dataframe(spark, results.values(), VERDICT_SCHEMA)


def publish_quarantine(warehouse: Warehouse, panel: DataFrame) -> None:
    """Publish the staged rows with a quarantine flag, and write the flagged rows to the quarantine table."""
    screened_df = warehouse.publish_table(
        SCREENED_TABLE, quality.with_quarantine_flag(marts.stage_indicators(panel))
    )
    warehouse.publish_table(
        "quarantine", screened_df.filter("quarantined").drop("quarantined")
    )


def publish_core_layer(warehouse: Warehouse, countries: DataFrame) -> None:
    """Publish both metrics versions as views over the non-quarantined rows, with v2 as the default."""
    valid_df = (
        warehouse.read(SCREENED_TABLE).filter("NOT quarantined").drop("quarantined")
    )
    metrics = marts.country_metrics(valid_df, countries)

    def publish(rows: DataFrame, declaration: Declaration, *names: str) -> None:
        if _audit_model(names[0], rows, declaration).complies:
            warehouse.publish_view(names[0], rows)
            for alias in names[1:]:
                warehouse.publish_projection(alias, names[0], lambda df: df.select("*"))

    run_concurrently(
        warehouse.spark,
        {
            "v1": lambda: publish(
                marts.country_metrics_v1(metrics),
                quality.METRICS_V1,
                "country_metrics_v1",
            ),
            "v2": lambda: publish(
                metrics, quality.METRICS, "country_metrics_v2", "country_metrics"
            ),
        },
    )


def publish_analytics_layer(warehouse: Warehouse) -> None:
    """Build and publish the marts from the default metrics version, if the core layer published it."""
    if "country_metrics" not in warehouse.published:
        return
    metrics = warehouse.read("country_metrics")
    publish = partial(gate, warehouse)
    run_concurrently(
        warehouse.spark,
        {
            "summary": lambda: publish(
                "country_summary",
                marts.country_summary(metrics),
                quality.COUNTRY_SUMMARY,
            ),
            "trend": lambda: publish(
                "global_trend", marts.global_trend(metrics), quality.GLOBAL_TREND
            ),
        },
    )


def publish_reporting_layer(warehouse: Warehouse) -> None:
    """Publish a report view over each mart that the analytics layer published."""
    for mart, view in insights.REPORT_VIEWS.items():
        if mart in warehouse.published:
            warehouse.publish_projection(f"report_{mart}", mart, view)


def restore_views(warehouse: Warehouse, countries: DataFrame) -> None:
    """Register all three layers of a previous ``versioned_publish_job`` run in this session without writing data.

    This is a no-op for a warehouse with a ``database``, because its layers are already in the catalog.
    """
    if warehouse.database:
        return
    publish_core_layer(warehouse, countries)
    for mart in insights.REPORT_VIEWS:
        warehouse.publish_view(mart, warehouse.read(mart))
    publish_reporting_layer(warehouse)


def versioned_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the core, analytics and reporting layers, each built from the published upstream layer.

    Returns one row per published model. Rejected models and their downstream models are omitted.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), database
    )
    publish_quarantine(warehouse, tables.panel)
    publish_core_layer(warehouse, tables.countries)
    publish_analytics_layer(warehouse)
    publish_reporting_layer(warehouse)
    return union_batches(
        warehouse.read(name).agg(
            F.lit(name).alias("model"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.lit(len(warehouse.read(name).columns)).alias("column_count"),
            (exact.total(score_col) if score_col else F.lit(None).cast("double")).alias(
                "score_total"
            ),
        )
        for name, (layer, score_col) in LAYERED_MODELS.items()
        if name in warehouse.published
    )


def snapshot_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: snapshots.StartYear = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the four dashboard snapshots. A unique key violation rejects only the affected snapshot."""
    panel = Tables(spark, data_dir).panel
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "snapshots"), database
    )
    definitions = {
        "country_profile": (
            partial(snapshots.country_profile, start_year=start_year),
            ["country_code"],
        ),
        "yearly_profile": (
            partial(snapshots.yearly_profile, start_year=start_year),
            ["year"],
        ),
        "latest_year_ranking": (snapshots.latest_year_ranking, ["country_code"]),
        "zscore_flags": (partial(snapshots.zscore_flags, start_year=start_year), []),
    }

    def refresh(name: str) -> dict[str, object]:
        build_snapshot, key_cols = definitions[name]
        # Sort by key so dashboard lookups benefit from data skipping.
        snapshot_df = (
            build_snapshot(panel).sortWithinPartitions(*key_cols)
            if key_cols
            else build_snapshot(panel)
        )
        audit = gate(warehouse, name, snapshot_df, Declaration(key=key_cols))
        return {
            "snapshot": name,
            "computed_rows": audit.row_count,
            "duplicate_keys": audit.duplicate_keys,
            "refreshed": audit.complies,
            "stored_rows": audit.row_count if audit.complies else None,
        }

    results = run_concurrently(
        spark, {name: partial(refresh, name) for name in definitions}
    )
    return create_local_dataframe(spark, results.values(), REFRESH_SCHEMA)
