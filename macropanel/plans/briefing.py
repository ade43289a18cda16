"""Metrics and chart datasets for the weekly report."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.config import (
    CONTROL_CHART_MEASURES,
    GDP_PER_CAPITA,
    INFLATION,
    MEASURES,
    PANEL_COLUMNS,
    PANEL_KEYS,
    POPULATION,
    SPOTLIGHT_CODE,
    STUDY_YEARS,
    UNEMPLOYMENT,
    YearRange,
)
from macropanel.functions import exact, formats
from macropanel.functions.scores import percent_change
from macropanel.operators.groups import ALL_ROWS, POSITION, sort_rows
from macropanel.operators.joins import filter_latest_period
from macropanel.operators.outliers import FENCE_GRID
from macropanel.operators.ranking import top_k, with_position
from macropanel.operators.reshape import (
    filter_complete_cases,
    pivot_years,
    union_batches,
    unpivot_measures,
)
from macropanel.operators.series import with_pct_change, yearly_means
from macropanel.operators.skew import join_lookup, apply_per_series
from macropanel.plans.snapshots import yearly_profile
from macropanel.sources.scratch import materialize


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort the panel for display by country name and year, with nulls last."""
    return sort_rows(
        panel.select(*PANEL_COLUMNS),
        [F.asc_nulls_last("country_name"), F.asc_nulls_last("year")],
    )


def distinct_entities(panel: DataFrame) -> DataFrame:
    """Return the country names used in per-country charts, with their row and distinct code counts."""
    per_code = (
        filter_complete_cases(panel, ["country_name"])
        .groupBy("country_name", "country_code")
        .count()
    )
    return per_code.groupBy("country_name").agg(
        F.count("country_code").alias("code_count"), F.sum("count").alias("row_count")
    )


def entity_series(
    panel: DataFrame,
    members: str | DataFrame | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build numbered long-format series for trend charts, for one code, a DataFrame of codes or all countries."""
    df = filter_complete_cases(panel, ["year"])
    if isinstance(members, str):
        df = df.filter(F.col("country_code") == members)
    elif members is not None:
        df = join_lookup(
            df, members.select("country_code"), ["country_code"], "left_semi"
        )
    unpivot = partial(unpivot_measures, ids=["country_code", "year"], measures=measures)
    keys = ["country_code", "indicator"]
    numbered = apply_per_series(
        df,
        keys,
        unpivot,
        lambda long_df, groups: groups.numbered(long_df, ["year", "value"]),
    )
    return numbered.select(*keys, POSITION, "year", "value")


def entity_year_matrix(
    panel: DataFrame, measure: str = INFLATION, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Pivot a measure into a country-by-year matrix for a heat map."""
    start_year, end_year = years
    return pivot_years(panel, "country_name", measure, range(start_year, end_year + 1))


def pct_change_series(
    panel: DataFrame, measures: Sequence[str] = CONTROL_CHART_MEASURES
) -> DataFrame:
    """Compute the yearly percent change per country name and measure, forward-filling null values."""
    keys = ["country_name", "indicator"]
    yearly_df = yearly_means(panel, ["country_name"], measures, keep_nulls=True)
    return with_pct_change(yearly_df, keys).select(
        *keys, "year", "filled_value", "pct_change"
    )


def latest_leaderboard(panel: DataFrame, measure: str = GDP_PER_CAPITA) -> DataFrame:
    """Rank the latest year's values in ascending order and add their cross-country mean."""
    latest = filter_complete_cases(filter_latest_period(panel), [measure]).select(
        *PANEL_KEYS, measure
    )
    order = [
        measure,
        F.asc_nulls_last("country_code"),
        F.asc_nulls_last("country_name"),
    ]
    ranked = with_position(latest, order).select(POSITION, *latest.columns)
    return ALL_ROWS.with_totals(ranked, world_avg=exact.unrounded_mean(measure))


def median_quadrants(panel: DataFrame) -> DataFrame:
    """Classify the latest year's countries into quadrants split at median inflation and unemployment."""
    latest = materialize(
        filter_latest_period(panel).select(
            *PANEL_KEYS, INFLATION, UNEMPLOYMENT, POPULATION
        )
    )
    valid_df = filter_complete_cases(latest, [INFLATION, UNEMPLOYMENT])
    rate_labels = []
    for label, rate in {"inflation": INFLATION, "unemployment": UNEMPLOYMENT}.items():
        name = f"median_{label}"
        median = ALL_ROWS.quantiles(latest, rate, {name: 0.5}).withColumn(
            name, exact.snap_to_grid(name, FENCE_GRID)
        )
        valid_df = ALL_ROWS.attach(valid_df, median)
        rate_labels.append(
            F.when(F.col(rate) > F.col(name), f"High {label}").otherwise(f"Low {label}")
        )
    return valid_df.withColumn("quadrant", F.concat_ws(" / ", *rate_labels))


def headline_kpis(profile: DataFrame, year: int | None) -> DataFrame:
    """Return one row of world KPIs for ``year`` from the yearly profile, including year-over-year GDP change."""

    def get_metric(column: str, years_back: int = 0) -> Column:
        return F.max(F.when(F.col("year") + years_back == year, F.col(column)))

    world_gdp = "world_gdp_total_usd"
    return profile.filter(F.col("year") >= F.lit(year) - 1).agg(
        get_metric(world_gdp).alias("world_gdp"),
        percent_change(
            get_metric(world_gdp), get_metric(world_gdp, years_back=1)
        ).alias("gdp_change"),
        get_metric("avg_inflation_pct").alias("avg_inflation"),
        get_metric("avg_unemployment_pct").alias("avg_unemployment"),
    )


def country_spotlight(latest: DataFrame, code: str = SPOTLIGHT_CODE) -> DataFrame:
    """Return one row of a country's metrics: nulls if it is absent, column maxima if it has multiple rows."""
    return latest.filter(F.col("country_code") == code).agg(
        F.max(GDP_PER_CAPITA).alias("gdp_per_capita"),
        F.max(INFLATION).alias("inflation"),
        F.max(UNEMPLOYMENT).alias("unemployment"),
    )


def top_k_by_gdp_per_capita(latest: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` rows by GDP per capita, with their ``position``."""
    order = [
        F.desc(GDP_PER_CAPITA),
        F.asc_nulls_last("country_code"),
        F.asc_nulls_last("country_name"),
    ]
    return top_k(filter_complete_cases(latest, [GDP_PER_CAPITA]), order, k)


def _build_section(
    name: str, metrics_df: DataFrame, formatters: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    items = [
        F.struct(
            F.lit(item).alias("item"),
            F.col(item).alias("value"),
            formatter(item).alias("display"),
        )
        for item, formatter in formatters.items()
    ]
    return metrics_df.select(F.lit(name).alias("section"), F.inline(F.array(*items)))


def weekly_figures(panel: DataFrame, spotlight_code: str = SPOTLIGHT_CODE) -> DataFrame:
    """Build the report's world, top-three and spotlight sections, with raw and formatted values."""
    year = panel.agg(F.max("year")).first()[0]
    return _build_weekly_sections(
        yearly_profile(panel), panel.filter(F.col("year") == year), year, spotlight_code
    )


def weekly_figures_from_snapshots(
    profile: DataFrame, ranking: DataFrame, spotlight_code: str = SPOTLIGHT_CODE
) -> DataFrame:
    """Build the ``weekly_figures`` output from the yearly profile and latest-year ranking snapshots."""
    return _build_weekly_sections(
        profile,
        ranking,
        ranking.agg(F.max("reference_year")).first()[0],
        spotlight_code,
    )


def _build_weekly_sections(
    profile: DataFrame, latest: DataFrame, year: int | None, spotlight_code: str
) -> DataFrame:
    world = _build_section(
        "world",
        headline_kpis(profile, year),
        {
            "world_gdp": formats.trillions,
            "gdp_change": formats.trend_arrow,
            "avg_inflation": formats.percent,
            "avg_unemployment": formats.percent,
        },
    )
    top_countries = top_k_by_gdp_per_capita(latest).select(
        F.lit("top3").alias("section"),
        F.col("position").cast("string").alias("item"),
        "country_name",
        F.col(GDP_PER_CAPITA).alias("value"),
        formats.dollars(GDP_PER_CAPITA).alias("display"),
    )
    spotlight = _build_section(
        "spotlight",
        country_spotlight(latest, spotlight_code),
        {
            "gdp_per_capita": formats.dollars,
            "inflation": formats.percent,
            "unemployment": formats.percent,
        },
    )
    return union_batches([world, top_countries, spotlight]).select(
        "section",
        "item",
        F.lit(year).cast("int").alias("reference_year"),
        "country_name",
        "value",
        "display",
    )
