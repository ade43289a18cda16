"""Recurring report jobs. Each overwrites one Parquet directory per table for use by charting tools.

The ``write_`` functions take the source DataFrame; the ``_job`` functions read it from ``data_dir``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macropanel.config import SPOTLIGHT_CODE
from macropanel.plans import briefing, distributions, process_control, relationships
from macropanel.session import run_concurrently
from macropanel.sources import files
from macropanel.sources.scratch import new_scratch_path, materialize
from macropanel.sources.tables import PANEL_TABLE, Tables
from macropanel.sources.warehouse import Warehouse


def _write_tables(
    panel: DataFrame,
    output_dir: str | None,
    tables: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Compute and write all tables concurrently, and return the first, which is the report summary."""
    spark = panel.sparkSession
    report_dir = output_dir or new_scratch_path(spark, "report")

    def write_table(name: str) -> DataFrame:
        return files.write_parquet(tables[name](panel), f"{report_dir}/{name}")

    summary_df, *_ = run_concurrently(
        spark, {name: partial(write_table, name) for name in tables}
    ).values()
    return summary_df


def write_weekly_report(
    panel: DataFrame,
    output_dir: str | None = None,
    spotlight_code: str = SPOTLIGHT_CODE,
    snapshots: Warehouse | None = None,
) -> DataFrame:
    """Write the headline metrics and the spotlight country's time series, and export the full panel as CSV.

    If ``snapshots`` is given, the headline metrics come from the last refresh, so they match the dashboards.
    """

    def build_headline_metrics(df: DataFrame) -> DataFrame:
        if snapshots is None:
            return briefing.weekly_figures(df, spotlight_code)
        profile_df = snapshots.read("yearly_profile")
        ranking_df = snapshots.read("latest_year_ranking")
        return briefing.weekly_figures_from_snapshots(
            profile_df, ranking_df, spotlight_code
        )

    report_dir = output_dir or new_scratch_path(panel.sparkSession, "report")
    tables = {
        "weekly_figures": build_headline_metrics,
        "spotlight_series": partial(briefing.entity_series, members=spotlight_code),
    }
    tasks = {
        "tables": lambda: _write_tables(panel, report_dir, tables),
        "attachment": lambda: files.write_csv(
            briefing.sort_panel(panel), f"{report_dir}/{PANEL_TABLE}_csv"
        ),
    }
    return run_concurrently(panel.sparkSession, tasks)["tables"]


def write_distribution_report(
    panel: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write each indicator's summary statistics, histogram, density, Q-Q fit and normality test."""
    tables = {
        "distribution_summary": distributions.describe_measures,
        "indicator_histogram": distributions.indicator_histogram,
        "indicator_density": distributions.indicator_density,
        "qq_fit": distributions.qq_fit,
        "normality_test": distributions.normality_test,
    }
    return _write_tables(panel, output_dir, tables)


def write_variability_report(
    panel: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write outlier rates and flags, and per-country box plot statistics, densities and coefficients of variation."""
    limits = materialize(distributions.outlier_limits(panel))
    tables = {
        "outlier_rates": partial(distributions.outlier_rates, limits=limits),
        "box_stats": distributions.box_stats,
        "country_density": distributions.country_density,
        "iqr_sigma_flags": partial(distributions.iqr_sigma_flags, limits=limits),
        "coefficient_of_variation": distributions.coefficient_of_variation,
    }
    return _write_tables(panel, output_dir, tables)


def write_correlation_report(
    panel: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write the correlations and their significance, the joint densities and the regressions on wealth."""
    tables = {
        "correlations": relationships.correlation_significance,
        "pair_density": relationships.pair_density,
        "linear_fit": relationships.linear_fit,
        "regression_band": relationships.regression_band,
    }
    return _write_tables(panel, output_dir, tables)


def write_control_charts(panel: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write signal counts, three control charts of the yearly global means, and per-country control bands."""
    yearly_means_df = materialize(process_control.yearly_mean_series(panel))
    tables = {
        "control_signals": lambda _: process_control.world_control_signals(
            yearly_means_df
        ),
        "imr_chart": lambda _: process_control.imr_chart(yearly_means_df),
        "nelson_rules": lambda _: process_control.nelson_rules(yearly_means_df),
        "ewma_chart": lambda _: process_control.ewma_chart(yearly_means_df),
        "control_bands": process_control.control_bands,
    }
    return _write_tables(panel, output_dir, tables)


def write_capability_dashboard(
    panel: DataFrame, limits: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write each indicator's process capability and the six other executive dashboard tables."""
    tables = {
        "process_capability": partial(
            process_control.process_capability, limits=limits
        ),
        "capability_curve": partial(process_control.capability_curve, limits=limits),
        "sigma_scorecard": partial(process_control.sigma_scorecard, limits=limits),
        "pct_change_series": briefing.pct_change_series,
        "inflation_matrix": briefing.entity_year_matrix,
        "log_correlation_matrix": relationships.log_correlation_matrix,
        "ewma_chart": lambda df: process_control.ewma_chart(
            process_control.yearly_mean_series(df)
        ),
    }
    return _write_tables(panel, output_dir, tables)


def weekly_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spotlight_code: str = SPOTLIGHT_CODE,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run the weekly report: global metrics, the top three countries by GDP per capita and a spotlight country."""
    snapshots = Warehouse(spark, snapshot_dir) if snapshot_dir else None
    return write_weekly_report(
        Tables(spark, data_dir).panel, output_dir, spotlight_code, snapshots
    )


def distribution_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the distribution report: central tendency, shape and normality of each indicator."""
    return write_distribution_report(Tables(spark, data_dir).panel, output_dir)


def variability_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the variability report: dispersion and outlier rate of each indicator."""
    return write_variability_report(Tables(spark, data_dir).panel, output_dir)


def correlation_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the correlation report: correlations between measures and their statistical significance."""
    return write_correlation_report(Tables(spark, data_dir).panel, output_dir)


def control_chart_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the control chart report: out-of-control signal counts for each indicator's yearly global mean."""
    return write_control_charts(Tables(spark, data_dir).panel, output_dir)


def capability_dashboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the executive dashboard: each indicator's process capability against its specification limits."""
    tables = Tables(spark, data_dir)
    return write_capability_dashboard(tables.panel, tables.spec_limits, output_dir)
