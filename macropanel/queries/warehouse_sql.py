"""DuckDB SQL for the warehouse queries."""

from macropanel.queries.sql_terms import (
    to_hundredths,
    format_dollars,
    expand_template,
    growth,
    mean,
    divide_rounded,
    rounded,
    total,
    unrounded_mean,
)


def build_staging_sql(panel_sql: str) -> str:
    """Build the staging view SQL from a panel query."""
    return f"""
    SELECT country_code, country_name, year, gdp_current_usd AS gdp_usd, gdp_per_capita_usd,
           inflation_annual_pct AS inflation_pct, unemployment_pct, population_total AS population
    FROM ({panel_sql}) WHERE country_code IS NOT NULL AND year IS NOT NULL AND gdp_current_usd IS NOT NULL"""


def build_metrics_sql(staging_sql: str) -> str:
    """Build the metrics view SQL from a staging query. Scores use fixed-point arithmetic scaled by 160,000."""
    scaled_score_expr = f"""least({to_hundredths("gdp_per_capita_usd")}, 8000000)
        + 1600 * greatest(2500 - 2 * abs(coalesce({to_hundredths("inflation_pct")}, 500) - 200), 0)
        + 1600 * greatest(2500 - 2 * coalesce({to_hundredths("unemployment_pct")}, 1000), 0)"""
    return f"""
    SELECT * EXCLUDE (gdp_before, wealth_before, points),
           {growth("gdp_usd", "gdp_before")} AS gdp_growth_pct,
           {growth("gdp_per_capita_usd", "wealth_before")} AS gdp_per_capita_growth_pct,
           {divide_rounded("points", 160000, 1)} AS economic_health_score,
           country_code IN (SELECT country_code FROM countries WHERE world_region = 'LATAM') AS is_latam
    FROM (SELECT *, lag(gdp_usd) OVER history AS gdp_before, lag(gdp_per_capita_usd) OVER history AS wealth_before,
                 {scaled_score_expr} AS points
          FROM ({staging_sql})
          WINDOW history AS (PARTITION BY country_code ORDER BY year, gdp_usd, gdp_per_capita_usd,
                             inflation_pct, unemployment_pct, population, country_name))"""


def build_summary_sql(metrics_sql: str) -> str:
    """Build the country mart SQL from a metrics query."""
    measures = (
        "gdp_usd",
        "gdp_per_capita_usd",
        "inflation_pct",
        "unemployment_pct",
        "population",
        "gdp_growth_pct",
    )
    mean_exprs = ", ".join(
        f"{mean(name, 0 if name == 'population' else 2)} AS avg_{name}"
        for name in measures
    )
    return f"""
    WITH metrics AS ({metrics_sql}), history AS (
        SELECT country_code, country_name, is_latam, count(*) AS years_reported, min(year) AS first_year,
               max(year) AS last_year, {mean_exprs}, {mean("economic_health_score", 1)} AS avg_health_score
        FROM metrics GROUP BY 1, 2, 3
    ), latest AS (
        SELECT country_code, {expand_template("{0} AS latest_{0}", measures)}, economic_health_score AS latest_health_score
        FROM metrics WHERE year = (SELECT max(year) FROM metrics)
        QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY {expand_template("{0} DESC NULLS LAST", measures)}) = 1
    )
    SELECT *, CASE WHEN latest_health_score >= 70 THEN 'High Performer'
                   WHEN latest_health_score >= 45 THEN 'Mid Performer'
                   WHEN latest_health_score >= 20 THEN 'Developing' ELSE 'Needs Attention' END AS performance_tier,
           rank() OVER (ORDER BY latest_gdp_per_capita_usd DESC NULLS LAST) AS rank_gdp_per_capita
    FROM history LEFT JOIN latest USING (country_code)"""


def build_trend_sql(metrics_sql: str) -> str:
    """Build the yearly mart SQL from a metrics query."""
    return f"""
    SELECT *, {growth("world_gdp_usd", "lag(world_gdp_usd) OVER (ORDER BY year)")} AS world_gdp_growth_pct
    FROM (SELECT year, count(DISTINCT country_code) AS countries_count, {total("gdp_usd")} AS world_gdp_usd,
                 {mean("gdp_per_capita_usd")} AS avg_gdp_per_capita_usd, {mean("inflation_pct")} AS avg_inflation_pct,
                 min(inflation_pct) AS min_inflation_pct, max(inflation_pct) AS max_inflation_pct,
                 {mean("unemployment_pct")} AS avg_unemployment_pct, {total("population", 0)} AS world_population,
                 {mean("economic_health_score", 1)} AS avg_health_score
          FROM ({metrics_sql}) GROUP BY year)"""


STAGED_INDICATORS = build_staging_sql("FROM economic_indicators")
COUNTRY_METRICS = build_metrics_sql(STAGED_INDICATORS)
COUNTRY_METRICS_V1 = (
    f"SELECT * EXCLUDE (gdp_per_capita_growth_pct) FROM ({COUNTRY_METRICS})"
)
COUNTRY_SUMMARY = build_summary_sql(COUNTRY_METRICS)
GLOBAL_TREND = build_trend_sql(COUNTRY_METRICS)

COHORT_BENCHMARK = f"""
SELECT year, {mean("gdp_per_capita_usd")} AS benchmark_gdp_per_capita,
       {mean("inflation_pct")} AS benchmark_inflation_pct, {mean("unemployment_pct")} AS benchmark_unemployment_pct,
       {mean("economic_health_score", 1)} AS benchmark_health_score
FROM ({COUNTRY_METRICS}) WHERE NOT is_latam GROUP BY year"""


def _benchmark_gap(measure: str, benchmark: str) -> str:
    return f"({to_hundredths(measure)} - {to_hundredths(benchmark)})::DOUBLE / 100"


COHORT_COMPARISON = f"""
WITH gaps AS (
    SELECT metrics.* EXCLUDE (is_latam),
           dense_rank() OVER (PARTITION BY year ORDER BY gdp_per_capita_usd DESC) AS latam_rank_gdp_per_capita,
           dense_rank() OVER (PARTITION BY year ORDER BY economic_health_score DESC) AS latam_rank_health_score,
           dense_rank() OVER (PARTITION BY year ORDER BY inflation_pct) AS latam_rank_inflation,
           dense_rank() OVER (PARTITION BY year ORDER BY unemployment_pct) AS latam_rank_unemployment,
           {_benchmark_gap("gdp_per_capita_usd", "benchmark_gdp_per_capita")} AS gap_gdp_per_capita_vs_benchmark,
           {_benchmark_gap("inflation_pct", "benchmark_inflation_pct")} AS gap_inflation_vs_benchmark,
           {_benchmark_gap("unemployment_pct", "benchmark_unemployment_pct")} AS gap_unemployment_vs_benchmark,
           {_benchmark_gap("economic_health_score", "benchmark_health_score")} AS gap_health_score_vs_benchmark,
           benchmark.* EXCLUDE (year)
    FROM ({COUNTRY_METRICS}) metrics LEFT JOIN ({COHORT_BENCHMARK}) benchmark USING (year) WHERE is_latam
)
SELECT *, coalesce(gap_health_score_vs_benchmark > max(gap_health_score_vs_benchmark) OVER (
              PARTITION BY country_code ORDER BY year GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING
          ), false) AS is_converging_to_benchmark
FROM gaps"""

REPORT_COUNTRY_SUMMARY = f"""
SELECT country_code, country_name, is_latam, performance_tier, rank_gdp_per_capita, latest_health_score,
       latest_gdp_per_capita_usd, latest_inflation_pct, latest_unemployment_pct, avg_gdp_growth_pct,
       if(is_latam, 'LATAM', 'Global') AS region_label,
       CASE performance_tier WHEN 'High Performer' THEN '🟢' WHEN 'Mid Performer' THEN '🟡'
                             WHEN 'Developing' THEN '🟠' ELSE '🔴' END AS tier_indicator,
       {rounded("latest_gdp_per_capita_usd", 1, unit=1000)} AS gdp_per_capita_k
FROM ({COUNTRY_SUMMARY})"""

_WORLD_GDP_TRILLIONS_EXPR = rounded("world_gdp_usd", 2, unit=10**12)
_GROWTH_REGIME_EXPR = """CASE WHEN world_gdp_growth_pct < 0 THEN 'Contraction' WHEN world_gdp_growth_pct < 2 THEN 'Slow Growth'
                  WHEN world_gdp_growth_pct < 5 THEN 'Moderate Growth' ELSE 'Strong Growth' END"""

REPORT_GLOBAL_TREND = f"""
SELECT year, world_gdp_usd, {_WORLD_GDP_TRILLIONS_EXPR} AS world_gdp_trillions, world_gdp_growth_pct, avg_inflation_pct,
       avg_unemployment_pct, world_population, avg_health_score, {_GROWTH_REGIME_EXPR} AS economic_regime,
       CASE WHEN year = 2009 THEN 'Global Financial Crisis' WHEN year = 2020 THEN 'COVID-19 Shock'
            WHEN world_gdp_growth_pct > 7 THEN 'Exceptional Recovery Year' END AS notable_event
FROM ({GLOBAL_TREND})"""

COUNTRY_KPIS = f"""
SELECT dimension, dimension_value, {total("avg_gdp_usd")} AS total_world_gdp,
       {unrounded_mean("avg_gdp_usd")} AS avg_gdp_usd,
       {unrounded_mean("avg_gdp_per_capita_usd")} AS avg_gdp_per_capita_usd,
       {unrounded_mean("avg_inflation_pct")} AS avg_global_inflation,
       {unrounded_mean("avg_unemployment_pct")} AS avg_unemployment_pct,
       {unrounded_mean("latest_health_score")} AS avg_latest_health_score,
       count(DISTINCT country_code) AS country_count,
       count(DISTINCT country_code) FILTER (performance_tier = 'High Performer') AS high_performer_count,
       count(DISTINCT country_code) FILTER (is_latam) AS latam_country_count,
       {total("if(is_latam, latest_health_score, NULL)")} AS latam_health_score_sum,
       latam_health_score_sum / nullif(latam_country_count, 0) AS latam_avg_health_score
FROM (SELECT *, unnest(['all', 'is_latam', 'performance_tier', 'country_name']) AS dimension,
             unnest(['all', is_latam::VARCHAR, performance_tier, country_name]) AS dimension_value
      FROM ({COUNTRY_SUMMARY}))
GROUP BY 1, 2"""

TREND_KPIS = f"""
SELECT coalesce(year::VARCHAR, 'all') AS trend_year, make_date(year, 1, 1) AS report_year,
       {total("world_gdp_usd")} AS world_gdp_usd, {total("world_population")} AS world_population,
       {unrounded_mean("avg_inflation_pct")} AS avg_global_inflation_pct,
       {unrounded_mean("avg_health_score")} AS avg_global_health_score,
       {unrounded_mean("world_gdp_growth_pct")} AS gdp_growth_yoy
FROM ({GLOBAL_TREND}) GROUP BY ROLLUP (year)"""

COUNTRY_SNAPSHOT = f"""
SELECT country_name, country_code, is_latam, performance_tier, rank_gdp_per_capita, latest_health_score,
       {rounded("latest_gdp_per_capita_usd", 0)} AS latest_gdp_pc_usd,
       {rounded("latest_inflation_pct", 1)} AS latest_inflation_pct,
       {rounded("latest_unemployment_pct", 1)} AS latest_unemployment_pct,
       {rounded("avg_gdp_per_capita_usd", 0)} AS avg_gdp_pc_usd, {rounded("avg_inflation_pct", 1)} AS avg_inflation_pct,
       {rounded("avg_unemployment_pct", 1)} AS avg_unemployment_pct, avg_health_score, years_reported,
       row_number() OVER (ORDER BY latest_health_score DESC NULLS FIRST, country_code, country_name) AS position
FROM ({COUNTRY_SUMMARY})"""

PERFORMANCE_TABLE = f"""
SELECT row_number() OVER (ORDER BY latest_health_score DESC NULLS LAST, country_code, country_name) AS position,
       country_code, country_name, performance_tier, {format_dollars("latest_gdp_per_capita_usd")} AS gdp_per_capita_text,
       latest_inflation_pct, latest_unemployment_pct, latest_health_score, avg_gdp_growth_pct
FROM ({COUNTRY_SUMMARY})"""

CONTRACTION_HISTORY = f"""
WITH trend AS ({GLOBAL_TREND})
SELECT year, {_WORLD_GDP_TRILLIONS_EXPR} AS world_gdp_trillion_usd, world_gdp_growth_pct, avg_health_score, countries_count,
       {_GROWTH_REGIME_EXPR} AS growth_regime,
       (SELECT count(*) FROM trend past WHERE past.year <= trend.year AND past.world_gdp_growth_pct < 0)
           AS cumulative_contractions
FROM trend"""

COHORT_IMPROVEMENT = f"""
SELECT country_code, country_name, {divide_rounded("early", "100 * early_rows", 1)} AS avg_score_2000_2004,
       {divide_rounded("late", "100 * late_rows", 1)} AS avg_score_2019_2023,
       {divide_rounded("late * early_rows - early * late_rows", "100 * early_rows * late_rows", 1)} AS score_improvement
FROM (SELECT country_code, country_name,
             sum({to_hundredths("economic_health_score")}) FILTER (year BETWEEN 2000 AND 2004) AS early,
             sum({to_hundredths("economic_health_score")}) FILTER (year BETWEEN 2019 AND 2023) AS late,
             count(*) FILTER (year BETWEEN 2000 AND 2004) AS early_rows,
             count(*) FILTER (year BETWEEN 2019 AND 2023) AS late_rows
      FROM ({COUNTRY_METRICS}) WHERE is_latam GROUP BY 1, 2)"""

TIER_TRADEOFFS = f"""
SELECT performance_tier, count(*) AS countries_in_tier, {mean("avg_inflation_pct")} AS tier_avg_inflation,
       {mean("avg_unemployment_pct")} AS tier_avg_unemployment, {mean("avg_gdp_per_capita_usd", 0)} AS tier_avg_gdp_pc,
       {mean("latest_health_score", 1)} AS tier_avg_latest_score,
       coalesce({unrounded_mean("avg_inflation_pct")} < 4 AND {unrounded_mean("avg_unemployment_pct")} < 7, false)
           AS achieves_dual_mandate
FROM ({COUNTRY_SUMMARY}) GROUP BY 1"""

HEALTH_SCORE_OUTLIERS = f"""
SELECT * EXCLUDE (z), round(z, 2) AS z_score, if(abs(z) > 3, '3σ outlier', '2σ outlier') AS sigma_band
FROM (SELECT country_code, country_name, year, economic_health_score AS health_score,
             {mean("economic_health_score", 1, "OVER ()")} AS panel_mean,
             round(stddev_samp(health_score) OVER (), 1) AS panel_stddev,
             (health_score - avg(health_score) OVER ()) / nullif(stddev_samp(health_score) OVER (), 0) AS z
      FROM ({COUNTRY_METRICS}))
WHERE abs(z) > 2"""

SCORE_VIOLATIONS = f"""
SELECT country_code, country_name, year, economic_health_score, gdp_per_capita_usd, inflation_pct, unemployment_pct
FROM ({COUNTRY_METRICS}) WHERE economic_health_score NOT BETWEEN 0 AND 100"""


def _check(
    model: str, column: str, name: str, failures_expr: str, severity: str = "error"
) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{name}' AS check_name, '{severity}' AS severity,"
        f" coalesce(({failures_expr})::BIGINT, 0) AS failures FROM {model}"
    )


def _rows(model: str, column: str, name: str, failure_condition: str) -> str:
    return _check(model, column, name, f"count(*) FILTER ({failure_condition})")


def _not_null(model: str, *columns: str) -> list[str]:
    return [_rows(model, column, "not_null", f"{column} IS NULL") for column in columns]


def _between(model: str, column: str, low: int, high: int) -> str:
    return _rows(model, column, "between", f"{column} NOT BETWEEN {low} AND {high}")


def _distinct_values_check(
    model: str, column: str, name: str, failure_condition: str
) -> str:
    return _check(
        model,
        column,
        name,
        f"count(DISTINCT {column}) FILTER ({column} {failure_condition})",
    )


def _unique(model: str, column: str) -> str:
    return _distinct_values_check(
        model,
        column,
        "unique",
        f"IN (SELECT {column} FROM {model} GROUP BY 1 HAVING count(*) > 1)",
    )


def _accepted_values(model: str, column: str, accepted_values_sql: str) -> str:
    return _distinct_values_check(
        model, column, "accepted_values", f"NOT IN ({accepted_values_sql})"
    )


MODEL_CTES = f"""
staged_indicators AS ({STAGED_INDICATORS}), country_metrics AS ({build_metrics_sql("FROM staged_indicators")}),
country_summary AS ({build_summary_sql("FROM country_metrics")}), global_trend AS ({build_trend_sql("FROM country_metrics")}),
cohort_comparison AS ({COHORT_COMPARISON}), report_country_summary AS ({REPORT_COUNTRY_SUMMARY}),
report_global_trend AS ({REPORT_GLOBAL_TREND})"""

_TIERS = "'High Performer', 'Mid Performer', 'Developing', 'Needs Attention'"
_REGIMES = "'Contraction', 'Slow Growth', 'Moderate Growth', 'Strong Growth'"
_VALID_COUNTRY_CODES = "SELECT country_code FROM countries"
_SHARED_CHECKS = [
    *_not_null("economic_indicators", "country_code", "year"),
    _between("economic_indicators", "year", 2000, 2023),
    _rows("economic_indicators", "gdp_current_usd", "between", "gdp_current_usd <= 0"),
    *_not_null("staged_indicators", "country_code", "year"),
    *_not_null("country_metrics", "country_code", "year"),
    _between("country_metrics", "economic_health_score", 0, 100),
    *_not_null("country_summary", "country_code"),
    _unique("country_summary", "country_code"),
    _accepted_values("country_summary", "performance_tier", _TIERS),
    *_not_null("global_trend", "year"),
    _unique("global_trend", "year"),
]


def _build_report_sql(*checks: str) -> str:
    return f"""
    WITH {MODEL_CTES}
    SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
    FROM ({" UNION ALL ".join([*_SHARED_CHECKS, *checks])})"""


_DISTINCT_CODE_RATIO = "count(DISTINCT country_code) / nullif(count(country_code), 0)"

QUALITY_REPORT = _build_report_sql(
    _check(
        "economic_indicators",
        "country_code",
        "distinct_ratio",
        f"{_DISTINCT_CODE_RATIO} NOT BETWEEN 0.03 AND 0.15",
        "warn",
    ),
    *_not_null("staged_indicators", "gdp_usd"),
    _rows(
        "country_metrics", "gdp_usd", "cohort_not_null", "is_latam AND gdp_usd IS NULL"
    ),
    *_not_null("country_summary", "latest_health_score"),
    _rows(
        "country_summary",
        "last_year",
        "relationship",
        "last_year NOT IN (SELECT year FROM global_trend)",
    ),
    _check(
        "country_summary",
        "last_year",
        "max_between",
        "max(last_year) NOT BETWEEN 2020 AND 2024",
        "warn",
    ),
    *_not_null(
        "cohort_comparison", "country_code", "year", "gdp_usd", "economic_health_score"
    ),
)

PUBLISHED_QUALITY_REPORT = _build_report_sql(
    *_not_null("staged_indicators", "country_name"),
    _accepted_values("staged_indicators", "country_code", _VALID_COUNTRY_CODES),
    _accepted_values("country_metrics", "country_code", _VALID_COUNTRY_CODES),
    _between("country_summary", "last_year", 2020, 2024),
    *_not_null(
        "report_country_summary", "country_code", "country_name", "rank_gdp_per_capita"
    ),
    _unique("report_country_summary", "country_code"),
    _accepted_values("report_country_summary", "region_label", "'LATAM', 'Global'"),
    _accepted_values("report_country_summary", "performance_tier", _TIERS),
    *_not_null("report_global_trend", "year"),
    _unique("report_global_trend", "year"),
    _accepted_values("report_global_trend", "economic_regime", _REGIMES),
)
