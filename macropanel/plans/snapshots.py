"""The four dashboard snapshots. They read the raw panel, so they include rows that staging would drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.config import (
    GDP,
    GDP_PER_CAPITA,
    INFLATION,
    PANEL_COLUMNS,
    POPULATION,
    STUDY_YEARS,
    UNEMPLOYMENT,
)
from macropanel.functions import exact
from macropanel.operators.groups import ALL_ROWS, sort_rows
from macropanel.operators.joins import filter_latest_period
from macropanel.operators.outliers import with_zscores
from macropanel.operators.ranking import RankBy, with_ranks
from macropanel.plans.marts import YEARS, countries_per_year

OUTLIER_Z_THRESHOLD = 2

StartYear = int | str | None


def filter_from_year(panel: DataFrame, start_year: StartYear = None) -> DataFrame:
    """Filter to rows in or after ``start_year``, which defaults to the first study year if unset or empty."""
    min_year = STUDY_YEARS[0] if start_year in (None, "") else int(start_year)
    return panel.filter(F.col("year") >= min_year)


def _mean_min_max_aggs(measure: str, suffix: str) -> dict[str, Column]:
    return {
        f"avg_{suffix}": exact.mean(measure),
        f"min_{suffix}": F.round(F.min(measure), 2),
        f"max_{suffix}": F.round(F.max(measure), 2),
    }


def _rate_aggs() -> dict[str, Column]:
    return _mean_min_max_aggs(INFLATION, "inflation_pct") | _mean_min_max_aggs(
        UNEMPLOYMENT, "unemployment_pct"
    )


def country_profile(panel: DataFrame, start_year: StartYear = None) -> DataFrame:
    """Compute year coverage and summary statistics for each measure, grouped by country code and name."""
    aggs = {
        "years_reported": F.count("*"),
        "first_year": F.min("year"),
        "last_year": F.max("year"),
        **_mean_min_max_aggs(GDP, "gdp_usd"),
        **_mean_min_max_aggs(GDP_PER_CAPITA, "gdp_per_capita_usd"),
        **_rate_aggs(),
        "avg_population": exact.mean(POPULATION, 0),
        "max_population": F.round(F.max(POPULATION), 0),
    }
    by_country = filter_from_year(panel, start_year).groupBy(
        "country_code", "country_name"
    )
    return by_country.agg(*(expr.alias(name) for name, expr in aggs.items()))


def yearly_profile(panel: DataFrame, start_year: StartYear = None) -> DataFrame:
    """Compute the country count, world totals and means, and the range of both rates per year."""
    df = filter_from_year(panel, start_year)
    yearly_stats = YEARS.totals(
        df,
        world_gdp_total_usd=exact.total(GDP),
        avg_gdp_usd=exact.mean(GDP),
        avg_gdp_per_capita_usd=exact.mean(GDP_PER_CAPITA),
        **_rate_aggs(),
        world_population_total=exact.total(POPULATION, 0),
        avg_population_per_country=exact.mean(POPULATION, 0),
    )
    return YEARS.attach(countries_per_year(df), yearly_stats)


def latest_year_ranking(panel: DataFrame) -> DataFrame:
    """Rank the latest year's rows on all five measures, with rates ascending and amounts descending."""
    rank_specs = {
        "rank_gdp_total": RankBy(GDP, descending=True),
        "rank_gdp_per_capita": RankBy(GDP_PER_CAPITA, descending=True),
        "rank_inflation": RankBy(INFLATION),
        "rank_unemployment": RankBy(UNEMPLOYMENT),
        "rank_population": RankBy(POPULATION, descending=True),
    }
    latest = filter_latest_period(panel.select(*PANEL_COLUMNS))
    return with_ranks(latest, rank_specs).withColumnRenamed("year", "reference_year")


def zscore_flags(panel: DataFrame, start_year: StartYear = None) -> DataFrame:
    """Compute panel-wide z-scores from ``start_year`` onward and flag outliers using the rounded scores.

    Rows are sorted by outlier flag count, then year, both descending.
    """
    measures = {
        "gdp_per_capita": GDP_PER_CAPITA,
        "inflation": INFLATION,
        "unemployment": UNEMPLOYMENT,
        "population": POPULATION,
    }
    zscore_columns = {f"z_{label}": measure for label, measure in measures.items()}
    scored = with_zscores(
        filter_from_year(panel.select(*PANEL_COLUMNS), start_year),
        ALL_ROWS,
        zscore_columns,
    )
    flags = {
        f"flag_{label}": (F.abs(f"z_{label}") > OUTLIER_Z_THRESHOLD).eqNullSafe(True)
        for label in measures
    }
    flagged = scored.withColumns(
        {name: exact.round_half_up(name, 4) for name in zscore_columns}
    ).withColumns(
        {
            **{
                name: F.when(is_outlier, "OUTLIER").otherwise("NORMAL")
                for name, is_outlier in flags.items()
            },
            "total_outlier_flags": sum(
                is_outlier.cast("int") for is_outlier in flags.values()
            ),
        }
    )
    return sort_rows(
        flagged,
        [
            F.desc("total_outlier_flags"),
            F.desc("year"),
            F.asc_nulls_last("country_code"),
        ],
    )
