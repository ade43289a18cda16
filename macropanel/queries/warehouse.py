"""Warehouse models and their downstream analyses, KPIs and data quality reports.

Model queries also publish their results: views as session temp views, marts as tables under ``output_dir``.
Analyses build the required mart from the panel, or read it from ``warehouse_dir`` when given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import checks
from macropanel.operators.skew import SplitRows, merged, materialize_split
from macropanel.plans import insights, kpis, marts, quality
from macropanel.session import run_concurrently
from macropanel.sources.local import create_local_dataframe
from macropanel.sources.scratch import new_scratch_path, materialize
from macropanel.sources.tables import PANEL_TABLE, Tables
from macropanel.sources.warehouse import Warehouse, register_temp_view


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))


def _load_staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_indicators(Tables(spark, data_dir).panel)


def _load_scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.with_health_score(_load_staged_panel(spark, data_dir))


def _load_cohort_flagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.with_cohort_flag(
        _load_scored_panel(spark, data_dir), Tables(spark, data_dir).countries
    )


def _load_country_metrics(spark: SparkSession, data_dir: str) -> SplitRows:
    return marts.metrics_by_code(
        _load_staged_panel(spark, data_dir), Tables(spark, data_dir).countries
    )


def _load_country_standing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, ranked: bool = False
) -> DataFrame:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read("country_summary")
    return (marts.country_summary if ranked else marts.country_standing)(
        _load_country_metrics(spark, data_dir)
    )


def _load_global_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).read("global_trend")
    return marts.global_trend(_load_scored_panel(spark, data_dir))


def staged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging view, renaming panel columns and dropping rows with a null country code, year or GDP."""
    return register_temp_view("staged_indicators", _load_staged_panel(spark, data_dir))


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the metrics view: staged rows with growth rates, the 50/25/25 weighted health score and cohort flag."""
    return register_temp_view(
        "country_metrics", merged(_load_country_metrics(spark, data_dir))
    )


def country_metrics_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register version 1 of the metrics view, which omits per-capita growth."""
    metrics_v1_df = marts.country_metrics_v1(
        merged(_load_country_metrics(spark, data_dir))
    )
    return register_temp_view("country_metrics_v1", metrics_v1_df)


def country_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the country mart: historical averages, latest values, performance tier and rank per country."""
    summary_df = marts.country_summary(_load_country_metrics(spark, data_dir))
    return _open_warehouse(spark, output_dir).publish_table(
        "country_summary", summary_df
    )


def global_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the yearly mart: global totals, indicator means and world GDP growth."""
    return _open_warehouse(spark, output_dir).publish_table(
        "global_trend", marts.global_trend(_load_scored_panel(spark, data_dir))
    )


def cohort_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort mart: cohort countries ranked per year and compared with the non-cohort benchmark."""
    comparison_df = marts.cohort_comparison(_load_country_metrics(spark, data_dir))
    return _open_warehouse(spark, output_dir).publish_table(
        "cohort_comparison", comparison_df
    )


def cohort_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort mart's benchmark: yearly means across all non-cohort countries."""
    return marts.cohort_benchmark(_load_cohort_flagged_panel(spark, data_dir))


def report_country_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the country mart's report view, with region labels, tier symbols and GDP per capita in thousands."""
    report_df = insights.report_country_summary(
        country_summary(spark, data_dir, output_dir)
    )
    return register_temp_view("report_country_summary", report_df)


def report_global_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the yearly mart's report view, with GDP in trillions, growth regimes and notable events."""
    report_df = insights.report_global_trend(global_trend(spark, data_dir, output_dir))
    return register_temp_view("report_global_trend", report_df)


def country_kpis(
    spark: SparkSession,
    data_dir: str,
    where: str | None = None,
    by: Sequence[str] = kpis.COUNTRY_DIMENSIONS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute country mart KPIs overall and for each dimension in ``by``, with an optional filter."""
    return kpis.country_kpis(
        _load_country_standing(spark, data_dir, warehouse_dir), by, where
    )


def trend_kpis(
    spark: SparkSession,
    data_dir: str,
    where: str | None = None,
    by: Sequence[str] = kpis.TREND_DIMENSIONS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute yearly mart KPIs grouped by the ``by`` columns and across all years, with an optional filter."""
    return kpis.trend_kpis(
        _load_global_trend(spark, data_dir, warehouse_dir), by, where
    )


def country_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each country's latest performance with its historical averages."""
    return insights.country_snapshot(
        _load_country_standing(spark, data_dir, warehouse_dir, ranked=True)
    )


def performance_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank countries by their latest health score."""
    return insights.performance_table(
        _load_country_standing(spark, data_dir, warehouse_dir)
    )


def contraction_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each year's growth regime with a running count of world GDP contractions."""
    return insights.contraction_history(
        _load_global_trend(spark, data_dir, warehouse_dir)
    )


def cohort_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort country's change in mean health score between the first and last five years."""
    return insights.cohort_improvement(_load_cohort_flagged_panel(spark, data_dir))


def tier_tradeoffs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate by performance tier and flag tiers with both low inflation and low unemployment."""
    return insights.tier_tradeoffs(
        _load_country_standing(spark, data_dir, warehouse_dir)
    )


def health_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years whose health score is more than two standard deviations from the panel mean."""
    return insights.health_score_outliers(_load_scored_panel(spark, data_dir))


def score_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years whose health score is outside 0 to 100, along with the score's inputs."""
    return quality.score_violations(_load_scored_panel(spark, data_dir))


def _build_upstream_models(
    panel: DataFrame, metrics: SplitRows
) -> dict[str, DataFrame]:
    return {
        PANEL_TABLE: panel,
        "staged_indicators": marts.stage_indicators(panel),
        "country_metrics": merged(metrics),
    }


def _build_quality_report(
    spark: SparkSession, models: dict[str, DataFrame], suite: quality.Suite
) -> DataFrame:
    results = checks.run_checks(models, suite)
    checks.log_overall_status(results)
    return create_local_dataframe(
        spark, (result.asDict() for result in results), checks.REPORT_SCHEMA
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 data quality checks on the source and warehouse models, and log the overall status.

    Marts are built the same way as for publishing, but are only materialized in scratch storage.
    """
    metrics = materialize_split(_load_country_metrics(spark, data_dir))
    mart_tasks = {
        name: lambda build_mart=build_mart: materialize(build_mart(metrics))
        for name, build_mart in marts.MARTS.items()
    }
    models = _build_upstream_models(
        Tables(spark, data_dir).panel, metrics
    ) | run_concurrently(spark, mart_tasks)
    return _build_quality_report(
        spark, models, quality.upstream_suite() | quality.mart_suite(models)
    )


def published_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 27 data quality checks for the three publishing layers without quarantining any rows."""
    tables = Tables(spark, data_dir)
    metrics = _load_country_metrics(spark, data_dir)
    models = _build_upstream_models(tables.panel, metrics) | run_concurrently(
        spark,
        {
            "country_summary": lambda: materialize(marts.country_summary(metrics)),
            "global_trend": lambda: materialize(marts.global_trend(merged(metrics))),
        },
    )
    models |= {
        f"report_{mart_name}": build_view(models[mart_name])
        for mart_name, build_view in insights.REPORT_VIEWS.items()
    }
    return _build_quality_report(
        spark, models, quality.publishing_suite(tables.countries)
    )
