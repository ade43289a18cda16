"""Queries for the analytics layer and the ML models trained on it.

Each query applies only the enrichments it needs, since the long country code lookup, growth and rank can each
require a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans import analytics, learning
from macropanel.sources.tables import Tables


def staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel in the analytics schema, filtered to study years with names and precision normalised."""
    tables = Tables(spark, data_dir)
    return analytics.stage_panel(tables.panel, tables.countries)


def _load_staged_without_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stage_panel(Tables(spark, data_dir).panel)


def _load_scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.with_health_score(_load_staged_without_codes(spark, data_dir))


def _load_cohort_flagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.with_cohort_flag(
        _load_scored_panel(spark, data_dir), Tables(spark, data_dir).countries
    )


def _load_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.with_country_metrics(
        staged_panel(spark, data_dir), Tables(spark, data_dir).countries
    )


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged rows with growth, trailing average GDP, the 40/30/30 health score, cohort flag and yearly rank."""
    return analytics.enrich_panel(
        staged_panel(spark, data_dir), Tables(spark, data_dir).countries
    )


def country_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each country across all years and assign a tier based on its average health score."""
    return analytics.country_lifetime_summary(_load_country_metrics(spark, data_dir))


def world_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return world totals and means by year, with year-over-year world GDP growth."""
    return analytics.world_totals_trend(_load_staged_without_codes(spark, data_dir))


def world_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country-year with that year's world averages."""
    return analytics.world_benchmark(_load_staged_without_codes(spark, data_dir))


def inflation_outliers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation outliers based on z-scores within each year."""
    return analytics.zscore_outliers_by_year(
        _load_staged_without_codes(spark, data_dir)
    )


def unemployment_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unemployment outliers using IQR fences from approximate panel-wide quartiles."""
    return analytics.iqr_outliers_approx(_load_staged_without_codes(spark, data_dir))


def decade_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each country's metrics by decade."""
    return analytics.decade_comparison(_load_country_metrics(spark, data_dir))


def cohort_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohort with all other countries by year."""
    return analytics.cohort_vs_rest(_load_cohort_flagged_panel(spark, data_dir))


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the variability of each country's yearly GDP rank."""
    return analytics.ranking_stability(
        analytics.with_gdp_rank(_load_staged_without_codes(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four indicators by absolute correlation with the health score."""
    return learning.feature_importance(
        analytics.with_gdp_history(_load_scored_panel(spark, data_dir))
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's economic features, both in original units and scaled to mean 0 and variance 1."""
    return learning.standardized_features(_load_cohort_flagged_panel(spark, data_dir))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign countries to three k-means clusters based on their economic features."""
    return learning.cluster_members(
        learning.cluster_countries(standardized_features(spark, data_dir))
    )


def cluster_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid of each k-means cluster, with a measure of cluster separation."""
    return learning.cluster_diagnostics(
        learning.cluster_countries(standardized_features(spark, data_dir))
    )


def clusters_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries from fixed initial centroids so the assignments are exactly reproducible."""
    return learning.cluster_with_fixed_init(standardized_features(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split complete country-year rows 80/20 into train and test sets for the regression."""
    return learning.assign_train_test_subsets(_load_scored_panel(spark, data_dir))


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge regression predictions of GDP per capita on the test set, largest error first."""
    return learning.WealthModel.train(_load_scored_panel(spark, data_dir)).predictions()


def ridge_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge regression coefficients and test set error metrics."""
    return learning.WealthModel.train(_load_scored_panel(spark, data_dir)).summary()
