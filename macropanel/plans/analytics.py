"""The analytics layer, a separate set of models alongside the warehouse.

It deliberately differs from the warehouse: countries are identified by their normalised name, the score is
weighted 40/30/30, and tiers come from a country's lifetime average rather than its latest year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.config import COUNTRY_KEY, MEASURES, STUDY_YEARS, YearRange
from macropanel.functions import exact, labels
from macropanel.functions.formats import capitalise_words
from macropanel.functions.scores import growth_pct, health_score_linear
from macropanel.operators.groups import ALL_ROWS
from macropanel.operators.joins import flag_members
from macropanel.operators.outliers import (
    is_outside_fences,
    with_approximate_fences,
    with_zscores,
)
from macropanel.operators.ranking import RankBy, with_ranks
from macropanel.operators.series import (
    with_growth_and_rolling_means,
    with_yearly_growth,
)
from macropanel.operators.skew import Rows, join_lookup, merged, split_by_group_size
from macropanel.plans.marts import SCORE, YEARS, cohort_members

ANALYTICS_SCHEMA = (
    "country string, country_code string, year int, gdp double, gdp_per_capita double, inflation double,"
    " unemployment_rate double, population double"
)
ANALYTICS_MEASURES = ("gdp", "gdp_per_capita", "inflation", "unemployment_rate")
GROWTH = "gdp_yoy_growth_pct"
GDP_RANK = "gdp_rank_in_year"


def _with_long_code(panel: DataFrame, countries: DataFrame | None) -> DataFrame:
    if countries is None:
        return panel.withColumn("long_code", F.lit(None).cast("string"))
    # Grouping tells Spark that the join key is unique, so it can eliminate the join when long_code is unused.
    return join_lookup(
        panel,
        countries.groupBy("country_code").agg(F.first("long_code").alias("long_code")),
        COUNTRY_KEY,
    )


def conform_panel(panel: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Conform the panel to the analytics schema. ``country_code`` is the long code, or null without ``countries``."""
    renames = {
        "country_name": "country",
        "long_code": "country_code",
        **dict(zip(MEASURES, (*ANALYTICS_MEASURES, "population"))),
    }
    joined = _with_long_code(panel, countries).drop("country_code")
    return joined.withColumnsRenamed(renames).to(StructType.fromDDL(ANALYTICS_SCHEMA))


def stage_panel(
    panel: DataFrame, countries: DataFrame | None = None, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Conform the panel, keep rows within ``years`` with a non-null GDP, and normalise names and precision."""
    filtered = conform_panel(panel, countries).filter(
        F.col("gdp").isNotNull() & F.col("year").between(*years)
    )
    return filtered.withColumns(
        {
            "country": capitalise_words("country"),
            **{name: F.round(name, 2) for name in ANALYTICS_MEASURES},
            "population": F.round("population").try_cast("long"),
        }
    )


def with_gdp_history(staged: Rows) -> Rows:
    """Add GDP growth and the three-row rolling mean of GDP. Rows with a null country form a single series."""
    order = [
        F.asc_nulls_last(name)
        for name in ("year", *ANALYTICS_MEASURES, "population", "country_code")
    ]
    return with_growth_and_rolling_means(
        staged,
        ["country"],
        order,
        growth={GROWTH: "gdp"},
        rolling_means={"gdp_3yr_avg": "gdp"},
    )


def with_health_score(staged: DataFrame) -> DataFrame:
    """Add the economic health score, weighted 40/30/30."""
    return staged.withColumn(
        SCORE, health_score_linear("gdp_per_capita", "inflation", "unemployment_rate")
    )


def with_cohort_flag(rows: Rows, countries: DataFrame) -> Rows:
    """Add ``is_latam`` by matching on the normalised country name. The flag is null if the name is null."""
    cohort_names = cohort_members(countries).select(
        capitalise_words("country_name").alias("country")
    )
    nullable_flag = F.when(F.isnotnull("country"), F.col("is_latam"))
    return flag_members(rows, cohort_names, "is_latam").transform(
        lambda flagged: flagged.withColumn("is_latam", nullable_flag)
    )


def with_gdp_rank(df: DataFrame) -> DataFrame:
    """Add each row's rank by descending GDP within its year."""
    return with_ranks(df, {GDP_RANK: RankBy("gdp", descending=True)}, within=["year"])


def with_country_metrics(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Add all ``enrich_panel`` columns except the GDP rank, for analyses that do not need it."""
    history = with_gdp_history(split_by_group_size(staged, ["country"]))
    return merged(with_cohort_flag(history.transform(with_health_score), countries))


def enrich_panel(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Add GDP growth, rolling mean, health score, cohort flag and yearly rank to every staged row."""
    return with_gdp_rank(with_country_metrics(staged, countries))


def _rate_mean_aggs() -> list[Column]:
    return [
        exact.mean("gdp_per_capita").alias("avg_gdp_per_capita"),
        exact.mean("inflation").alias("avg_inflation"),
        exact.mean("unemployment_rate").alias("avg_unemployment"),
    ]


def _score_mean_agg() -> Column:
    return exact.mean(SCORE, 1).alias("avg_health_score")


def profile_mean_aggs() -> list[Column]:
    """Return aggregate expressions for mean GDP per capita, inflation, unemployment and health score."""
    return [*_rate_mean_aggs(), _score_mean_agg()]


def country_lifetime_summary(enriched: DataFrame) -> DataFrame:
    """Summarise each country across all years and assign a tier from its rounded average health score."""
    summary = enriched.groupBy("country", "country_code", "is_latam").agg(
        F.count("*").alias("years_of_data"),
        exact.mean("gdp").alias("avg_gdp"),
        F.max("gdp").alias("peak_gdp"),
        F.min("gdp").alias("trough_gdp"),
        *profile_mean_aggs(),
        exact.mean(GROWTH).alias("avg_yoy_growth_pct"),
    )
    tier = labels.performance_tier("avg_health_score", labels.LIFETIME_SCORE_THRESHOLDS)
    return summary.withColumn("performance_tier", tier)


def world_totals_trend(staged: DataFrame) -> DataFrame:
    """Compute yearly world GDP, its growth, unweighted means and the count of rows with a non-null country."""
    yearly_df = staged.groupBy("year").agg(
        exact.total("gdp").alias("world_gdp"),
        *_rate_mean_aggs(),
        F.count("country").alias("country_count"),
    )
    return with_yearly_growth(yearly_df, world_gdp_yoy_pct="world_gdp")


def get_latest_periods(yearly_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` rows in descending year order."""
    return yearly_df.orderBy(F.desc("year")).limit(count)


def world_benchmark(staged: DataFrame) -> DataFrame:
    """Compare each row with the rounded world averages for its year. The averages include the row itself."""
    benchmarked = YEARS.with_totals(
        staged,
        world_avg_gdp_pc=exact.mean("gdp_per_capita"),
        world_avg_inflation=exact.mean("inflation"),
        world_avg_unemployment=exact.mean("unemployment_rate"),
    )
    return benchmarked.select(
        *("country", "year", "gdp_per_capita", "world_avg_gdp_pc"),
        growth_pct("gdp_per_capita", "world_avg_gdp_pc", places=1).alias(
            "gdp_pc_vs_world_pct"
        ),
        *("inflation", "world_avg_inflation"),
        exact.round_half_up(F.col("inflation") - F.col("world_avg_inflation"), 2).alias(
            "inflation_delta_vs_world"
        ),
        *("unemployment_rate", "world_avg_unemployment"),
    )


def zscore_outliers_by_year(
    staged: DataFrame, column: str = "inflation", threshold: float = 2.0
) -> DataFrame:
    """Return rows whose rounded within-year z-score exceeds ``threshold`` in absolute value."""
    zscore_col = f"{column}_zscore"
    scored = with_zscores(staged, YEARS, {zscore_col: column}).withColumn(
        zscore_col, exact.round_half_up(zscore_col, 2)
    )
    outliers = scored.filter(F.abs(zscore_col) > threshold)
    return outliers.select(
        "country", "year", column, zscore_col, F.lit(True).alias(f"is_{column}_outlier")
    )


def iqr_outliers_approx(
    staged: DataFrame, column: str = "unemployment_rate", rank_error: float = 0.002
) -> DataFrame:
    """Return rows outside the IQR fences, using approximate quartiles of the whole panel."""
    with_fences = with_approximate_fences(staged, ALL_ROWS, column, rank_error)
    return with_fences.filter(is_outside_fences(column)).select(
        *("country", "year", column, "q1", "q3"),
        F.round("lower_fence", 2).alias("iqr_lower_bound"),
        F.round("upper_fence", 2).alias("iqr_upper_bound"),
    )


def decade_comparison(enriched: DataFrame) -> DataFrame:
    """Average each country's metrics by decade. Growth does not reset at decade boundaries."""
    return enriched.groupBy(
        "country", "is_latam", labels.decade_label("year").alias("decade")
    ).agg(
        exact.mean("gdp").alias("avg_gdp"),
        *_rate_mean_aggs(),
        exact.mean(GROWTH).alias("avg_yoy_growth"),
        _score_mean_agg(),
    )


def cohort_vs_rest(flagged: DataFrame) -> DataFrame:
    """Compare yearly means for the LATAM cohort with all other rows, including those with a null country."""
    group = (
        F.when(F.col("is_latam"), "LATAM").otherwise("Non-LATAM").alias("group_name")
    )
    return flagged.groupBy("year", group).agg(
        *profile_mean_aggs(), F.count("country").alias("country_count")
    )


def ranking_stability(ranked: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and range of each country's yearly GDP rank."""
    best, worst = F.min(GDP_RANK), F.max(GDP_RANK)
    return ranked.groupBy("country").agg(
        exact.mean(GDP_RANK, 1).alias("avg_rank"),
        F.round(F.stddev_samp(GDP_RANK), 2).alias("rank_std_dev"),
        best.alias("best_rank"),
        worst.alias("worst_rank"),
        (worst - best).alias("rank_range"),
    )
