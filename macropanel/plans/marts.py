"""Warehouse models: staging, row-level metrics, and the country, yearly and cohort marts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.config import (
    COUNTRY_KEY,
    COHORT_REGION,
    GDP,
    INFLATION,
    PANEL_COLUMNS,
    POPULATION,
)
from macropanel.functions import exact, labels
from macropanel.functions.scores import health_score
from macropanel.operators.groups import Groups, LargeGroups
from macropanel.operators.joins import flag_members, is_latest_period
from macropanel.operators.ranking import RankBy, with_ranks
from macropanel.operators.reshape import filter_complete_cases
from macropanel.operators.series import (
    with_growth_and_rolling_means,
    with_previous_year_max,
    with_yearly_growth,
)
from macropanel.operators.skew import (
    Rows,
    SplitRows,
    merged,
    apply_per_group,
    split_by_group_size,
)
from macropanel.sources.scratch import materialize

SCORE = "economic_health_score"
CONVERGING = "is_converging_to_benchmark"
STAGED_MEASURES = (
    "gdp_usd",
    "gdp_per_capita_usd",
    "inflation_pct",
    "unemployment_pct",
    "population",
)
YEARS = LargeGroups(["year"], never_null=True)


@dataclass(frozen=True)
class ComparisonMeasure:
    """A measure used to rank cohort countries and compare them with the benchmark."""

    label: str
    column: str
    benchmark: str
    places: int
    higher_is_better: bool

    @property
    def rank(self) -> str:
        """Column name for the rank within the cohort."""
        return f"latam_rank_{self.label}"

    @property
    def gap(self) -> str:
        """Column name for the signed difference from the benchmark."""
        return f"gap_{self.label}_vs_benchmark"


WEALTH = ComparisonMeasure(
    "gdp_per_capita", "gdp_per_capita_usd", "benchmark_gdp_per_capita", 2, True
)
PRICES = ComparisonMeasure(
    "inflation", "inflation_pct", "benchmark_inflation_pct", 2, False
)
JOBS = ComparisonMeasure(
    "unemployment", "unemployment_pct", "benchmark_unemployment_pct", 2, False
)
HEALTH = ComparisonMeasure("health_score", SCORE, "benchmark_health_score", 1, True)
COMPARED = (WEALTH, PRICES, JOBS, HEALTH)


def cohort_members(countries: DataFrame, region: str = COHORT_REGION) -> DataFrame:
    """Filter ``countries`` to the cohort region."""
    return countries.filter(F.col("world_region") == region)


def stage_indicators(panel: DataFrame) -> DataFrame:
    """Rename panel columns to the warehouse schema and drop rows missing a country code, year or GDP."""
    renames = {GDP: "gdp_usd", INFLATION: "inflation_pct", POPULATION: "population"}
    return filter_complete_cases(
        panel.select(*PANEL_COLUMNS), ["country_code", "year", GDP]
    ).withColumnsRenamed(renames)


def with_health_score(staged: DataFrame) -> DataFrame:
    """Add the health score. This needs no shuffle, so models that use no other metric can call it directly."""
    return staged.withColumn(
        SCORE, health_score("gdp_per_capita_usd", "inflation_pct", "unemployment_pct")
    )


def with_cohort_flag(rows: Rows, countries: DataFrame) -> Rows:
    """Add ``is_latam`` based on an exact country code match."""
    return flag_members(
        rows, cohort_members(countries).select("country_code"), "is_latam"
    )


def metrics_by_code(staged: DataFrame, countries: DataFrame) -> SplitRows:
    """Compute ``country_metrics``, keeping the split by country group size for downstream marts to reuse.

    Ties on year are broken by the measure values, so growth rates never depend on storage order.
    """
    order_by = [
        F.asc_nulls_last(name) for name in ("year", *STAGED_MEASURES, "country_name")
    ]
    growth_columns = {
        "gdp_growth_pct": "gdp_usd",
        "gdp_per_capita_growth_pct": "gdp_per_capita_usd",
    }
    with_growth = with_growth_and_rolling_means(
        split_by_group_size(staged, COUNTRY_KEY), COUNTRY_KEY, order_by, growth_columns
    )
    return with_cohort_flag(with_growth.transform(with_health_score), countries)


def country_metrics(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Add growth rates, the health score and the cohort flag to each staged row."""
    return merged(metrics_by_code(staged, countries))


def country_metrics_v1(metrics: DataFrame) -> DataFrame:
    """Return the metrics in the v1 schema, for consumers that still depend on it."""
    return metrics.drop("gdp_per_capita_growth_pct")


def country_history(metrics: DataFrame, *extra: Column) -> DataFrame:
    """Compute year coverage, historical means and any extra aggregates per country code and name."""
    mean_columns = (
        "gdp_usd",
        "gdp_per_capita_usd",
        "inflation_pct",
        "unemployment_pct",
    )
    return metrics.groupBy("country_code", "country_name", "is_latam").agg(
        F.count("*").alias("years_reported"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *(exact.mean(name).alias(f"avg_{name}") for name in mean_columns),
        exact.mean("population", 0).alias("avg_population"),
        exact.mean("gdp_growth_pct").alias("avg_gdp_growth_pct"),
        exact.mean(SCORE, 1).alias("avg_health_score"),
        *extra,
    )


def country_standing(metrics: DataFrame | SplitRows) -> DataFrame:
    """Build the country mart without the rank column, for analyses that do not need it.

    Latest values are taken per country code, across all name variants, from the latest year of the whole panel.
    They are null if the code has no row in that year. If it has several, the maximum by struct ordering is used.
    """
    latest_columns = [
        F.col(name).alias(f"latest_{name}")
        for name in (*STAGED_MEASURES, "gdp_growth_pct")
    ]
    snapshot = F.when(
        is_latest_period(merged(metrics)),
        F.struct(*latest_columns, F.col(SCORE).alias("latest_health_score")),
    )

    def with_latest_snapshot(df: DataFrame, country_groups: Groups) -> DataFrame:
        history = country_history(df, F.max(snapshot).alias("under_this_name"))
        with_snapshot = country_groups.with_totals(
            history, under_any_name=F.max("under_this_name")
        )
        return with_snapshot.select(*history.columns[:-1], "under_any_name.*")

    summary = merged(apply_per_group(metrics, COUNTRY_KEY, with_latest_snapshot))
    return summary.withColumn(
        "performance_tier", labels.performance_tier("latest_health_score")
    )


def country_summary(metrics: DataFrame | SplitRows) -> DataFrame:
    """Build the country mart: historical aggregates, latest values, tier, and rank by latest GDP per capita."""
    rank_spec = RankBy("latest_gdp_per_capita_usd", descending=True)
    return with_ranks(
        materialize(country_standing(metrics)), {"rank_gdp_per_capita": rank_spec}
    )


def global_trend(scored: DataFrame) -> DataFrame:
    """Build the yearly mart: world totals, unweighted means and world GDP growth."""
    yearly = YEARS.totals(
        scored,
        world_gdp_usd=exact.total("gdp_usd"),
        avg_gdp_per_capita_usd=exact.mean("gdp_per_capita_usd"),
        avg_inflation_pct=exact.mean("inflation_pct"),
        min_inflation_pct=F.round(F.min("inflation_pct"), 2),
        max_inflation_pct=F.round(F.max("inflation_pct"), 2),
        avg_unemployment_pct=exact.mean("unemployment_pct"),
        world_population=exact.total("population", 0),
        avg_health_score=exact.mean(SCORE, 1),
    )
    with_counts = YEARS.attach(countries_per_year(scored), yearly)
    return with_yearly_growth(with_counts, world_gdp_growth_pct="world_gdp_usd")


def countries_per_year(df: DataFrame) -> DataFrame:
    """Count distinct country codes per year, separately from the sums to avoid shuffling those per code."""
    return YEARS.totals(df, countries_count=F.count_distinct("country_code"))


def cohort_benchmark(metrics: DataFrame) -> DataFrame:
    """Compute yearly means across all countries outside the cohort."""
    means = {
        measure.benchmark: exact.mean(measure.column, measure.places)
        for measure in COMPARED
    }
    return YEARS.totals(metrics.filter(~F.col("is_latam")), **means)


def benchmark_gaps(metrics: Rows) -> Rows:
    """Join cohort rows to the yearly benchmarks and add the signed difference from each."""
    gaps = {
        measure.gap: exact.round_half_up(
            F.col(measure.column) - F.col(measure.benchmark), measure.places
        )
        for measure in COMPARED
    }
    benchmark = cohort_benchmark(merged(metrics))
    return metrics.transform(
        lambda df: YEARS.attach(df.filter("is_latam"), benchmark).withColumns(gaps)
    )


def with_convergence_flag(gaps: Rows) -> Rows:
    """Flag rows whose signed score gap increased. This includes countries moving further above the benchmark."""
    with_previous_gap = with_previous_year_max(
        gaps, COUNTRY_KEY, HEALTH.gap, "_earlier_gap"
    )
    gap_increased = (F.col(HEALTH.gap) > F.col("_earlier_gap")).eqNullSafe(True)
    return with_previous_gap.transform(
        lambda df: df.withColumn(CONVERGING, gap_increased).drop("_earlier_gap")
    )


def cohort_comparison(metrics: DataFrame | SplitRows) -> DataFrame:
    """Build the cohort mart: each cohort row with its dense ranks within the year and its benchmark gaps."""
    gaps = merged(with_convergence_flag(benchmark_gaps(metrics)))
    rank_specs = {
        measure.rank: RankBy(measure.column, measure.higher_is_better)
        for measure in (WEALTH, HEALTH, PRICES, JOBS)
    }
    return with_ranks(gaps, rank_specs, within=["year"], dense=True).select(
        *merged(metrics).drop("is_latam").columns,
        *rank_specs,
        *(measure.gap for measure in COMPARED),
        *(measure.benchmark for measure in COMPARED),
        CONVERGING,
    )


# Maps each mart name to the function that builds it from the metrics.
MARTS = {
    "country_summary": country_summary,
    "global_trend": lambda metrics: global_trend(merged(metrics)),
    "cohort_comparison": cohort_comparison,
}
