"""Snapshot and chart queries over the raw panel, used by dashboards and the weekly report."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans import briefing, marts, quality, snapshots
from macropanel.plans.snapshots import StartYear
from macropanel.sources.tables import Tables


def country_profile(
    spark: SparkSession, data_dir: str, start_year: StartYear = None
) -> DataFrame:
    """Return each country's year coverage and summary statistics from ``start_year`` onward."""
    return snapshots.country_profile(Tables(spark, data_dir).panel, start_year)


def yearly_profile(
    spark: SparkSession, data_dir: str, start_year: StartYear = None
) -> DataFrame:
    """Return each year's country count, world totals and rate ranges from ``start_year`` onward."""
    return snapshots.yearly_profile(Tables(spark, data_dir).panel, start_year)


def latest_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries on each of the five measures for the latest year."""
    return snapshots.latest_year_ranking(Tables(spark, data_dir).panel)


def zscore_flags(
    spark: SparkSession, data_dir: str, start_year: StartYear = None
) -> DataFrame:
    """Return each country-year's panel-wide z-scores on four measures, by descending outlier flag count."""
    return snapshots.zscore_flags(Tables(spark, data_dir).panel, start_year)


def latest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by GDP per capita for the latest year, alongside the cross-country mean."""
    return briefing.latest_leaderboard(Tables(spark, data_dir).panel)


def median_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country a quadrant relative to the latest year's median inflation and unemployment."""
    return briefing.median_quadrants(Tables(spark, data_dir).panel)


def inflation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot inflation into a country-by-year matrix for a heat map."""
    return briefing.entity_year_matrix(Tables(spark, data_dir).panel)


def cohort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's measures as long-format time series in year order, for trend charts."""
    tables = Tables(spark, data_dir)
    return briefing.entity_series(tables.panel, marts.cohort_members(tables.countries))


def pct_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly percent change per country and indicator, forward-filling missing values."""
    return briefing.pct_change_series(Tables(spark, data_dir).panel)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country names used in charts, with counts showing which span multiple country codes."""
    return briefing.distinct_entities(Tables(spark, data_dir).panel)


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid source rows, each with the rule it violates."""
    tables = Tables(spark, data_dir)
    return quality.row_violations(tables.panel, tables.countries)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate country-year keys, distinguishing exact duplicates from conflicting rows."""
    return quality.duplicate_keys(Tables(spark, data_dir).panel)
