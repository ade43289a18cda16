"""Data quality checks and schema contracts for the panel and its models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import COHORT_REGION, GDP, PANEL_COLUMNS, PANEL_KEYS, STUDY_YEARS
from macropanel.functions import labels
from macropanel.operators.checks import (
    Check,
    accepted_values,
    between,
    distinct_ratio,
    max_between,
    not_null,
    relationship,
    unique,
)
from macropanel.operators.declarations import Declaration
from macropanel.operators.reshape import filter_complete_cases
from macropanel.operators.skew import join_lookup, apply_per_group
from macropanel.plans.marts import SCORE
from macropanel.sources.tables import PANEL_TABLE

ROW_KEY = ("country_code", "year")
SCORE_RANGE = (0, 100)
FRESH_YEARS = (2020, 2024)

# With one row per country and study year, the ratio of distinct country codes to rows is about 1/24.
DISTINCT_CODE_SHARE = (0.03, 0.15)

_METRICS_SCHEMA = (
    "country_code string, country_name string, year int, gdp_usd double, gdp_per_capita_usd double,"
    " inflation_pct double, unemployment_pct double, population double, gdp_growth_pct double,"
    "{since_v2} economic_health_score double, is_latam boolean"
)
_METRICS_REQUIRED = ("country_code", "country_name", "year", "is_latam")

METRICS_V1 = Declaration(
    _METRICS_SCHEMA.format(since_v2=""), _METRICS_REQUIRED, ROW_KEY
)
METRICS = Declaration(
    _METRICS_SCHEMA.format(since_v2=" gdp_per_capita_growth_pct double,"),
    _METRICS_REQUIRED,
    ROW_KEY,
)
COUNTRY_SUMMARY = Declaration(
    "country_code string, country_name string, is_latam boolean, years_reported bigint, first_year int,"
    " last_year int, avg_gdp_usd double, avg_gdp_per_capita_usd double, avg_inflation_pct double,"
    " avg_unemployment_pct double, avg_population double, avg_gdp_growth_pct double, avg_health_score double,"
    " latest_gdp_usd double, latest_gdp_per_capita_usd double, latest_inflation_pct double,"
    " latest_unemployment_pct double, latest_population double, latest_gdp_growth_pct double,"
    " latest_health_score double, performance_tier string, rank_gdp_per_capita bigint",
    required=("country_code", "country_name", "is_latam"),
)
GLOBAL_TREND = Declaration(
    "year int, countries_count bigint, world_gdp_usd double, avg_gdp_per_capita_usd double,"
    " avg_inflation_pct double, min_inflation_pct double, max_inflation_pct double,"
    " avg_unemployment_pct double, world_population double, avg_health_score double,"
    " world_gdp_growth_pct double",
    required=("year",),
)

Suite = dict[str, list[Check]]


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _key(column: str) -> list[Check]:
    return [not_null(column), unique(column)]


def _year_range_check() -> Check:
    return between("year", *STUDY_YEARS)


def _positive_gdp_check() -> Check:
    return between(GDP, low=0, strict=True)


def _score_range_check() -> Check:
    return between(SCORE, *SCORE_RANGE)


def _source_checks() -> list[Check]:
    return [*_not_null_checks(*ROW_KEY), _year_range_check(), _positive_gdp_check()]


def upstream_suite() -> Suite:
    """Return the warehouse checks for the source and models upstream of the marts."""
    return {
        PANEL_TABLE: [
            *_source_checks(),
            distinct_ratio("country_code", *DISTINCT_CODE_SHARE).as_warning(),
        ],
        "staged_indicators": _not_null_checks(*ROW_KEY, "gdp_usd"),
        "country_metrics": [
            *_not_null_checks(*ROW_KEY),
            _score_range_check(),
            not_null("gdp_usd", where=F.col("is_latam"), name="cohort_not_null"),
        ],
    }


def mart_suite(models: Mapping[str, DataFrame]) -> Suite:
    """Return the checks for the three warehouse marts."""
    return {
        "country_summary": [
            *_key("country_code"),
            not_null("latest_health_score"),
            accepted_values("performance_tier", labels.TIERS),
            relationship("last_year", models["global_trend"].select("year")),
            max_between("last_year", *FRESH_YEARS).as_warning(),
        ],
        "global_trend": _key("year"),
        "cohort_comparison": _not_null_checks(*ROW_KEY, "gdp_usd", SCORE),
    }


def publishing_suite(countries: DataFrame) -> Suite:
    """Return the checks for the three publishing layers, from the source to the report views."""
    country_code_check = accepted_values(
        "country_code", countries.select("country_code")
    )
    tier_check = accepted_values("performance_tier", labels.TIERS)
    return {
        PANEL_TABLE: _source_checks(),
        "staged_indicators": [
            *_not_null_checks(*ROW_KEY, "country_name"),
            country_code_check,
        ],
        "country_metrics": [
            *_not_null_checks(*ROW_KEY),
            country_code_check,
            _score_range_check(),
        ],
        "country_summary": [
            *_key("country_code"),
            between("last_year", *FRESH_YEARS),
            tier_check,
        ],
        "global_trend": _key("year"),
        "report_country_summary": [
            *_key("country_code"),
            *_not_null_checks("country_name", "rank_gdp_per_capita"),
            accepted_values("region_label", labels.REGION_LABELS),
            tier_check,
        ],
        "report_global_trend": [
            *_key("year"),
            accepted_values("economic_regime", labels.REGIMES),
        ],
    }


def row_violations(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each source row once per row-level rule it violates."""
    country_lookup = countries.select(
        "country_code", "world_region", F.lit(True).alias("listed")
    )
    rules = {
        "code_null": not_null("country_code").broken,
        "name_null": not_null("country_name").broken,
        "year_null": not_null("year").broken,
        "year_out_of_range": _year_range_check().broken,
        "gdp_not_positive": _positive_gdp_check().broken,
        "code_not_listed": not_null(
            "listed", where=F.col("country_code").isNotNull()
        ).broken,
        "cohort_gdp_null": not_null(
            GDP, where=F.col("world_region") == COHORT_REGION
        ).broken,
    }
    violation = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    checked = join_lookup(panel, country_lookup, ["country_code"]).select(
        violation.alias("rule_name"), *PANEL_COLUMNS
    )
    return filter_complete_cases(checked, ["rule_name"])


def score_violations(scored: DataFrame) -> DataFrame:
    """Return the rows that fail the score range check, along with the score's three inputs."""
    input_columns = ("gdp_per_capita_usd", "inflation_pct", "unemployment_pct")
    return (
        _score_range_check()
        .violations(scored)
        .select(*PANEL_KEYS, SCORE, *input_columns)
    )


def duplicate_keys(panel: DataFrame) -> DataFrame:
    """Return duplicate country-year keys, flagging those with conflicting values."""
    versions = filter_complete_cases(panel, ROW_KEY).groupBy(*PANEL_COLUMNS).count()
    key_counts = versions.groupBy(*ROW_KEY).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts.filter("row_count > 1").withColumn(
        "is_conflict", F.col("version_count") > 1
    )


def with_quarantine_flag(staged: DataFrame) -> DataFrame:
    """Add a ``quarantined`` flag for rows with a null country name or a duplicate country-year key."""
    with_counts = apply_per_group(
        staged,
        ROW_KEY,
        lambda df, groups: groups.with_totals(df, _holders=F.count("*")),
    )
    is_invalid = F.col("country_name").isNull() | (F.col("_holders") > 1)
    return with_counts.select(*staged.columns, is_invalid.alias("quarantined"))
