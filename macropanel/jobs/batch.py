"""Analytics batch job: export the Parquet layers, then write analysis and ML results as CSV."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.config import STUDY_YEARS
from macropanel.functions import exact
from macropanel.operators.groups import sort_rows
from macropanel.operators.reshape import union_batches
from macropanel.plans import analytics, learning
from macropanel.session import run_concurrently
from macropanel.sources import files
from macropanel.sources.jdbc import Database
from macropanel.sources.local import create_local_dataframe
from macropanel.sources.scratch import new_scratch_path, materialize
from macropanel.sources.tables import PANEL_TABLE, Tables, read_with_fallback

log = logging.getLogger(__name__)

Analysis = Callable[[DataFrame], DataFrame]

# The GDP column of each layer, summed as a control total for reconciliation across layers.
LAYER_GDP = {
    "enriched_panel": "gdp",
    "country_lifetime_summary": "avg_gdp",
    "world_totals_trend": "world_gdp",
}


def export_layers(
    panel: DataFrame, countries: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the enriched panel, partitioned by year, and build its two marts from the written data."""
    enriched = analytics.enrich_panel(
        analytics.stage_panel(panel, countries), countries
    )
    # Rebalance to avoid small files while still splitting any year that is too large for one task.
    stored_panel = files.write_parquet(
        enriched.hint("rebalance", "year"), f"{output_dir}/enriched_panel", ["year"]
    )

    def export(name: str, mart: Analysis) -> DataFrame:
        return files.write_parquet(mart(stored_panel), f"{output_dir}/{name}")

    marts = {
        "country_lifetime_summary": analytics.country_lifetime_summary,
        "world_totals_trend": analytics.world_totals_trend,
    }
    layers = run_concurrently(
        panel.sparkSession,
        {name: partial(export, name, mart) for name, mart in marts.items()},
    )
    for row in analytics.get_latest_periods(layers["world_totals_trend"]).collect():
        log.info("World trend: %s", row.asDict())
    return {"enriched_panel": stored_panel, **layers}


def layer_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the enriched panel and its two marts as Parquet, and return a summary of each written dataset."""
    tables, output_dir = Tables(spark, data_dir), output_dir or new_scratch_path(
        spark, "analytics"
    )
    return union_batches(
        layer_df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(len(layer_df.columns)).alias("column_count"),
            F.lit(len(files.glob_paths(spark, f"{output_dir}/{name}", "year=*"))).alias(
                "year_folders"
            ),
            exact.total(LAYER_GDP[name]).alias("gdp_total"),
        )
        for name, layer_df in export_layers(
            tables.panel, tables.countries, output_dir
        ).items()
    )


def _get_analyses() -> dict[str, Analysis]:
    """Return the six analyses of the enriched panel, each with its output sorted for reporting."""

    def with_sort(analysis: Analysis, *sort_keys: object) -> Analysis:
        return lambda enriched: sort_rows(analysis(enriched), sort_keys)

    return {
        "world_benchmark": with_sort(analytics.world_benchmark, "country", "year"),
        "inflation_outliers_by_year": with_sort(
            analytics.zscore_outliers_by_year, F.abs("inflation_zscore").desc()
        ),
        "unemployment_outliers_approx": with_sort(
            analytics.iqr_outliers_approx, F.desc("unemployment_rate")
        ),
        "decade_comparison": with_sort(
            analytics.decade_comparison, "country", "decade"
        ),
        "cohort_vs_rest": with_sort(analytics.cohort_vs_rest, "year", "group_name"),
        "ranking_stability": with_sort(analytics.ranking_stability, "avg_rank"),
    }


def _cluster_and_report(enriched: DataFrame) -> DataFrame:
    clustered = learning.cluster_countries(learning.standardized_features(enriched))
    log.info("Cluster silhouette: %s", learning.cluster_silhouette(clustered))
    return sort_rows(
        learning.cluster_members(clustered), ["cluster", F.desc("avg_gdp_per_capita")]
    )


def _predict_and_report(enriched: DataFrame) -> DataFrame:
    model = learning.WealthModel.train(enriched)
    log.info("Wealth regression: %s", model.summary().first().asDict())
    return model.predictions()


LEARNING_RESULTS: dict[str, Analysis] = {
    "country_clusters": _cluster_and_report,
    "ridge_predictions": _predict_and_report,
    "feature_importance": learning.feature_importance,
}


def analytics_batch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_analysis: bool = False,
    skip_learning: bool = False,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    fallback_dir: str | None = None,
) -> DataFrame:
    """Export the layers, run the analysis and ML stages, and return the row and column counts of every output.

    The panel is read from the JDBC ``url`` if one is given, and from ``data_dir`` otherwise. ``fallback_dir`` is
    used only if it is set and the primary source cannot be read.
    """
    tables, output_dir = Tables(spark, data_dir), output_dir or new_scratch_path(
        spark, "analytics"
    )

    def read_primary() -> DataFrame:
        if url is None:
            return tables.panel
        # Materialize so that the database is scanned once and every pass sees the same rows.
        return materialize(
            Database(spark, url, properties or {}).scan(
                PANEL_TABLE, "year", STUDY_YEARS
            )
        )

    read_fallback = (
        (lambda: Tables(spark, fallback_dir).panel) if fallback_dir else None
    )
    panel, source_used = read_with_fallback(read_primary, read_fallback)
    layers = export_layers(panel, tables.countries, output_dir)

    def describe(
        name: str, stage: str, file_format: str, df: DataFrame
    ) -> dict[str, object]:
        counts = {"column_count": len(df.columns), "row_count": df.count()}
        return {
            "output_name": name,
            "stage": stage,
            "format": file_format,
            **counts,
            "source_used": source_used,
        }

    def export_csv(name: str, stage: str, analysis: Analysis) -> dict[str, object]:
        return describe(
            name,
            stage,
            "csv",
            files.write_csv(analysis(layers["enriched_panel"]), f"{output_dir}/{name}"),
        )

    # Submit the ML tasks first because iterative training takes the longest.
    stages = {
        "learning": {} if skip_learning else LEARNING_RESULTS,
        "analysis": {} if skip_analysis else _get_analyses(),
    }
    tasks = {
        name: partial(export_csv, name, stage, analysis)
        for stage in stages
        for name, analysis in stages[stage].items()
    }
    tasks |= {
        name: partial(describe, name, "export", "parquet", layer_df)
        for name, layer_df in layers.items()
    }
    schema = "output_name string, stage string, format string, column_count int, row_count bigint, source_used string"
    return create_local_dataframe(
        spark, run_concurrently(spark, tasks).values(), schema
    )
