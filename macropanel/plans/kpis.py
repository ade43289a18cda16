"""Business metrics over the marts, defined once and aggregated by caller-supplied dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import exact, labels

TOTAL_LABEL = "all"
COUNTRY_DIMENSIONS = ("is_latam", "performance_tier", "country_name")
TREND_DIMENSIONS = ("trend_year", "report_year")

Condition = Column | str | None


def _aggregate_metrics(
    df: DataFrame,
    metrics: Mapping[str, Column],
    by: Sequence[Column | str],
    where: Condition,
) -> DataFrame:
    filtered = df if where is None else df.filter(where)
    return filtered.groupBy(*by).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def country_measures(
    summary: DataFrame, by: Sequence[Column | str] = (), where: Condition = None
) -> DataFrame:
    """Aggregate the country mart metrics. Select the ones you need; Spark prunes the rest.

    ``total_world_gdp`` sums historical averages rather than a single year. ``latam_avg_health_score`` divides
    by the count of all cohort countries, so a null score lowers the average.
    """
    country_code = F.col("country_code")
    cohort_size = F.count_distinct(F.when(F.col("is_latam"), country_code))
    cohort_score_sum = exact.total("cohort_score")
    metrics = {
        "total_world_gdp": exact.total("avg_gdp_usd"),
        "avg_gdp_usd": exact.unrounded_mean("avg_gdp_usd"),
        "avg_gdp_per_capita_usd": exact.unrounded_mean("avg_gdp_per_capita_usd"),
        "avg_global_inflation": exact.unrounded_mean("avg_inflation_pct"),
        "avg_unemployment_pct": exact.unrounded_mean("avg_unemployment_pct"),
        "avg_latest_health_score": exact.unrounded_mean("latest_health_score"),
        "country_count": F.count_distinct(country_code),
        "high_performer_count": F.count_distinct(
            F.when(F.col("performance_tier") == labels.TIERS[0], country_code)
        ),
        "latam_country_count": cohort_size,
        "latam_health_score_sum": cohort_score_sum,
        "latam_avg_health_score": F.try_divide(cohort_score_sum, cohort_size),
    }
    scored = summary.withColumn(
        "cohort_score", F.when(F.col("is_latam"), F.col("latest_health_score"))
    )
    return _aggregate_metrics(scored, metrics, by, where)


def country_kpis(
    summary: DataFrame,
    dimensions: Sequence[str] = COUNTRY_DIMENSIONS,
    where: Condition = None,
) -> DataFrame:
    """Compute ``country_measures`` overall and for each dimension separately, in one table."""
    dimension_values = {TOTAL_LABEL: F.lit(TOTAL_LABEL)} | {
        name: F.col(name).cast("string") for name in dimensions
    }
    dimension_map = F.create_map(
        *(
            expr
            for name, value in dimension_values.items()
            for expr in (F.lit(name), value)
        )
    )
    exploded = summary.select(
        "*", F.explode(dimension_map).alias("dimension", "dimension_value")
    )
    return country_measures(exploded, ["dimension", "dimension_value"], where)


def trend_measures(
    trend: DataFrame, by: Sequence[Column | str] = (), where: Condition = None
) -> DataFrame:
    """Aggregate the yearly mart metrics by ``trend_year``, ``report_year`` or any expression on the mart."""
    metrics = {
        "world_gdp_usd": exact.total("world_gdp_usd"),
        "world_population": exact.total("world_population"),
        "avg_global_inflation_pct": exact.unrounded_mean("avg_inflation_pct"),
        "avg_global_health_score": exact.unrounded_mean("avg_health_score"),
        "gdp_growth_yoy": exact.unrounded_mean("world_gdp_growth_pct"),
    }
    with_dimensions = trend.withColumns(
        {
            "trend_year": F.col("year").cast("string"),
            "report_year": labels.year_start("year"),
        }
    )
    return _aggregate_metrics(with_dimensions, metrics, by, where)


def trend_kpis(
    trend: DataFrame,
    by: Sequence[Column | str] = TREND_DIMENSIONS,
    where: Condition = None,
) -> DataFrame:
    """Compute ``trend_measures`` per group, plus a grand total row with ``trend_year`` set to 'all'."""
    grand_total = trend_measures(trend, where=where).withColumn(
        "trend_year", F.lit(TOTAL_LABEL)
    )
    return trend_measures(trend, by, where).unionByName(
        grand_total, allowMissingColumns=True
    )
