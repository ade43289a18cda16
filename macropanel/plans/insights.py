"""Report views and analyses on top of the warehouse models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.config import YearRange
from macropanel.functions import exact, formats, labels
from macropanel.operators.groups import ALL_ROWS
from macropanel.operators.outliers import with_zscores
from macropanel.operators.ranking import with_position
from macropanel.plans.marts import SCORE

# A tier meets the dual mandate when its mean inflation and unemployment are below these thresholds, in percent.
INFLATION_THRESHOLD = 4
UNEMPLOYMENT_THRESHOLD = 7


def _ranking_order(score_order: Column) -> list[Column]:
    return [
        score_order,
        F.asc_nulls_last("country_code"),
        F.asc_nulls_last("country_name"),
    ]


def _world_gdp_in_trillions() -> Column:
    return formats.scale_units("world_gdp_usd", formats.TRILLION, 2)


def report_country_summary(summary: DataFrame) -> DataFrame:
    """Format the country mart for reporting, with region labels, tier symbols and GDP per capita in thousands."""
    return summary.select(
        *(
            "country_code",
            "country_name",
            "is_latam",
            "performance_tier",
            "rank_gdp_per_capita",
        ),
        *(
            "latest_health_score",
            "latest_gdp_per_capita_usd",
            "latest_inflation_pct",
            "latest_unemployment_pct",
        ),
        "avg_gdp_growth_pct",
        labels.region_label("is_latam").alias("region_label"),
        labels.tier_symbol("performance_tier").alias("tier_indicator"),
        formats.scale_units("latest_gdp_per_capita_usd", formats.THOUSAND, 1).alias(
            "gdp_per_capita_k"
        ),
    )


def report_global_trend(trend: DataFrame) -> DataFrame:
    """Format the yearly mart for reporting, with GDP in trillions, the growth regime and notable events."""
    return trend.select(
        "year",
        "world_gdp_usd",
        _world_gdp_in_trillions().alias("world_gdp_trillions"),
        *(
            "world_gdp_growth_pct",
            "avg_inflation_pct",
            "avg_unemployment_pct",
            "world_population",
        ),
        "avg_health_score",
        labels.growth_regime("world_gdp_growth_pct").alias("economic_regime"),
        labels.notable_event("year", "world_gdp_growth_pct").alias("notable_event"),
    )


REPORT_VIEWS = {
    "country_summary": report_country_summary,
    "global_trend": report_global_trend,
}


def country_snapshot(summary: DataFrame) -> DataFrame:
    """Return each country's latest values and historical averages. Null scores rank first for visibility."""
    snapshot = summary.select(
        *(
            "country_name",
            "country_code",
            "is_latam",
            "performance_tier",
            "rank_gdp_per_capita",
        ),
        "latest_health_score",
        *(
            F.round(f"{period}_{source}", decimals).alias(f"{period}_{alias}")
            for period in ("latest", "avg")
            for source, alias, decimals in (
                ("gdp_per_capita_usd", "gdp_pc_usd", 0),
                ("inflation_pct", "inflation_pct", 1),
                ("unemployment_pct", "unemployment_pct", 1),
            )
        ),
        "avg_health_score",
        "years_reported",
    )
    return with_position(
        snapshot, _ranking_order(F.desc_nulls_first("latest_health_score"))
    )


def performance_table(summary: DataFrame) -> DataFrame:
    """Rank countries by latest health score, with GDP per capita formatted for display."""
    table = summary.select(
        *("country_code", "country_name", "performance_tier"),
        formats.dollars("latest_gdp_per_capita_usd").alias("gdp_per_capita_text"),
        *(
            "latest_inflation_pct",
            "latest_unemployment_pct",
            "latest_health_score",
            "avg_gdp_growth_pct",
        ),
    )
    ranked = with_position(
        table, _ranking_order(F.desc_nulls_last("latest_health_score"))
    )
    return ranked.select("position", *table.columns)


def contraction_history(trend: DataFrame) -> DataFrame:
    """Return each year's growth regime with a running count of years in which world GDP contracted."""
    contractions = F.count_if(F.col("world_gdp_growth_pct") < 0).over(
        Window.orderBy("year")
    )
    return trend.select(
        "year",
        _world_gdp_in_trillions().alias("world_gdp_trillion_usd"),
        *("world_gdp_growth_pct", "avg_health_score", "countries_count"),
        labels.growth_regime("world_gdp_growth_pct").alias("growth_regime"),
        contractions.alias("cumulative_contractions"),
    )


def cohort_improvement(
    metrics: DataFrame,
    early_years: YearRange = (2000, 2004),
    late_years: YearRange = (2019, 2023),
) -> DataFrame:
    """Compute each cohort country's mean score in two periods and the difference between the unrounded means."""
    periods = {"early": early_years, "late": late_years}
    scores = {
        name: F.when(F.col("year").between(*years), F.col(SCORE))
        for name, years in periods.items()
    }
    improvement = exact.difference_of_means("late", "early", 1)
    return (
        metrics.filter("is_latam")
        .withColumns(scores)
        .groupBy("country_code", "country_name")
        .agg(
            *(
                exact.mean(name, 1).alias(f"avg_score_{start}_{end}")
                for name, (start, end) in periods.items()
            ),
            improvement.alias("score_improvement"),
        )
    )


def tier_tradeoffs(summary: DataFrame) -> DataFrame:
    """Average country-level metrics per performance tier and flag tiers that meet the dual mandate."""
    has_low_inflation = exact.unrounded_mean("avg_inflation_pct") < INFLATION_THRESHOLD
    has_low_unemployment = (
        exact.unrounded_mean("avg_unemployment_pct") < UNEMPLOYMENT_THRESHOLD
    )
    return summary.groupBy("performance_tier").agg(
        F.count("*").alias("countries_in_tier"),
        exact.mean("avg_inflation_pct").alias("tier_avg_inflation"),
        exact.mean("avg_unemployment_pct").alias("tier_avg_unemployment"),
        exact.mean("avg_gdp_per_capita_usd", 0).alias("tier_avg_gdp_pc"),
        exact.mean("latest_health_score", 1).alias("tier_avg_latest_score"),
        (has_low_inflation & has_low_unemployment)
        .eqNullSafe(True)
        .alias("achieves_dual_mandate"),
    )


def health_score_outliers(scored: DataFrame) -> DataFrame:
    """Return rows whose health score has an unrounded absolute z-score above 2, relative to the whole panel."""
    abs_zscore = F.abs("z")
    panel_stats = {
        "panel_mean": exact.mean(SCORE, 1),
        "panel_stddev": F.round(F.stddev_samp(SCORE), 1),
    }
    return (
        with_zscores(scored, ALL_ROWS, {"z": SCORE}, **panel_stats)
        .filter(abs_zscore > 2)
        .select(
            *("country_code", "country_name", "year"),
            F.col(SCORE).alias("health_score"),
            *panel_stats,
            F.round("z", 2).alias("z_score"),
            F.when(abs_zscore > 3, "3σ outlier")
            .otherwise("2σ outlier")
            .alias("sigma_band"),
        )
    )
