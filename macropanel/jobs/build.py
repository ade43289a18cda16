"""Jobs that build the warehouse and run its data quality checks."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.config import GDP
from macropanel.functions import exact
from macropanel.jobs.load import load_panel
from macropanel.operators import checks
from macropanel.operators.skew import SplitRows, merged, materialize_split
from macropanel.plans import marts, quality
from macropanel.session import run_concurrently
from macropanel.sources.local import create_local_dataframe
from macropanel.sources.scratch import new_scratch_path
from macropanel.sources.tables import PANEL_TABLE, Tables
from macropanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each model's kind and its GDP column, summed as a control total for reconciliation across models.
MODELS = {
    PANEL_TABLE: ("source", GDP),
    "staged_indicators": ("view", "gdp_usd"),
    "country_metrics": ("view", "gdp_usd"),
    "country_summary": ("table", "avg_gdp_usd"),
    "global_trend": ("table", "world_gdp_usd"),
    "cohort_comparison": ("table", "gdp_usd"),
}


def publish_views(
    warehouse: Warehouse, panel: DataFrame, countries: DataFrame
) -> SplitRows:
    """Publish the staging and metrics views, and return the metrics, materialized for reuse by marts and checks."""
    staged = warehouse.publish_view("staged_indicators", marts.stage_indicators(panel))
    metrics = marts.metrics_by_code(staged, countries)
    warehouse.publish_view("country_metrics", merged(metrics))
    return materialize_split(metrics)


def publish_marts(warehouse: Warehouse, metrics: SplitRows) -> None:
    """Overwrite the three mart tables."""

    def publish(name: str) -> None:
        warehouse.publish_table(name, marts.MARTS[name](metrics))

    run_concurrently(
        warehouse.spark, {name: partial(publish, name) for name in marts.MARTS}
    )


def _summary_aggregates(model: str) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        exact.total(MODELS[model][1]).alias("gdp_total"),
    ]


def build_warehouse(
    panel: DataFrame, countries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish and validate all five models. Failed checks are reported but do not abort or roll back the build."""
    metrics = publish_views(warehouse, panel, countries)
    publish_marts(warehouse, metrics)
    models = warehouse.published | {
        PANEL_TABLE: panel,
        "country_metrics": merged(metrics),
    }
    results = checks.run_checks(
        models,
        quality.upstream_suite() | quality.mart_suite(models),
        _summary_aggregates,
    )
    run_status = checks.log_overall_status(results)

    def summarize_model(model: str) -> dict[str, object]:
        model_results = [result for result in results if result.model == model]
        statuses = [result.status for result in model_results]
        stats = next(row for row in model_results if row.row_count is not None)
        return {
            "model": model,
            "kind": MODELS[model][0],
            "row_count": stats.row_count,
            "gdp_total": stats.gdp_total,
            "checks": len(statuses),
            "failed_checks": statuses.count(checks.FAIL),
            "warned_checks": statuses.count(checks.WARN),
            "run_status": run_status,
        }

    schema = (
        "model string, kind string, row_count bigint, gdp_total double,"
        " checks int, failed_checks int, warned_checks int, run_status string"
    )
    return create_local_dataframe(warehouse.spark, map(summarize_model, MODELS), schema)


def warehouse_build_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the two views and three marts from the stored panel, validate them and return a summary per model."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), database
    )
    return build_warehouse(tables.panel, tables.countries, warehouse)


class _StageFailedError(Exception):
    """Raised when a stage finds a data problem. Stops the run without failing the job."""


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("Stage '%s' failed: %s", name, error)
        raise
    log.info("Stage '%s' succeeded.", name)


def _enforce_checks(warehouse: Warehouse, suite: quality.Suite) -> None:
    if (
        checks.log_overall_status(checks.run_checks(warehouse.published, suite))
        == checks.FAIL
    ):
        raise _StageFailedError("not all checks passed")


def ingest_and_build_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build: bool = True,
    database: str | None = None,
) -> DataFrame:
    """Ingest the landed responses and, if ``build`` is true, build the warehouse from the new panel.

    Returns the stored country mart. If the load fails, or a check on the panel or its two views fails, the
    existing marts are left unchanged and the result is empty. Failed checks on the new marts are only logged.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), database
    )
    with suppress(_StageFailedError):
        with _stage("load"):
            panel = load_panel(tables, warehouse)
            if panel is None:
                raise _StageFailedError("nothing to load")
        if build:
            with _stage("views"):
                metrics = publish_views(warehouse, panel, tables.countries)
                _enforce_checks(warehouse, quality.upstream_suite())
            with _stage("marts"):
                publish_marts(warehouse, metrics)
            with _stage("mart checks"):
                _enforce_checks(warehouse, quality.mart_suite(warehouse.published))
    if "country_summary" in warehouse.published:
        return warehouse.read("country_summary")
    return create_local_dataframe(spark, [], quality.COUNTRY_SUMMARY.schema)
