"""DuckDB reference SQL for the analytics queries."""

from macropanel.queries.sql_terms import (
    to_hundredths,
    expand_template,
    growth,
    mean,
    divide_rounded,
    rounded,
    total,
)


def _title_case(name: str) -> str:
    words = f"list_transform(string_split({name}, ' '), lambda word: upper(left(word, 1)) || lower(substr(word, 2)))"
    return f"array_to_string({words}, ' ')"


STAGED_PANEL = f"""
SELECT {_title_case("panel.country_name")} AS country, long_code AS country_code, year, gdp_current_usd AS gdp,
       gdp_per_capita_usd AS gdp_per_capita, inflation_annual_pct AS inflation,
       unemployment_pct AS unemployment_rate, {rounded("population_total", 0)}::BIGINT AS population
FROM economic_indicators panel LEFT JOIN countries ON panel.country_code = countries.country_code
WHERE gdp_current_usd IS NOT NULL AND year BETWEEN 2000 AND 2023"""

# The health score as an integer, scaled by 50,000.
_POINTS = f"""least({to_hundredths("gdp_per_capita")}, 2000000) + 500 * greatest(3000 - 2 * {to_hundredths("inflation")}, 0)
              + 500 * greatest(3000 - 2 * {to_hundredths("unemployment_rate")}, 0)"""

ENRICHED_PANEL = f"""
SELECT *, {growth("gdp", "lag(gdp) OVER history")} AS gdp_yoy_growth_pct,
       {mean("gdp", 2, "OVER (history ROWS 2 PRECEDING)")} AS gdp_3yr_avg,
       {divide_rounded(_POINTS, 50000, 1)} AS economic_health_score,
       if(country IS NULL, NULL,
          country IN (SELECT {_title_case("country_name")} FROM countries WHERE world_region = 'LATAM')) AS is_latam,
       rank() OVER (PARTITION BY year ORDER BY gdp DESC) AS gdp_rank_in_year
FROM ({STAGED_PANEL})
WINDOW history AS (PARTITION BY country
                   ORDER BY year, gdp, gdp_per_capita, inflation, unemployment_rate, population, country_code)"""

_RATES = f"""{mean("gdp_per_capita")} AS avg_gdp_per_capita, {mean("inflation")} AS avg_inflation,
             {mean("unemployment_rate")} AS avg_unemployment"""
_SCORE = f"{mean('economic_health_score', 1)} AS avg_health_score"

COUNTRY_LIFETIME_SUMMARY = f"""
SELECT country, country_code, is_latam, count(*) AS years_of_data, {mean("gdp")} AS avg_gdp, max(gdp) AS peak_gdp,
       min(gdp) AS trough_gdp, {_RATES}, {_SCORE}, {mean("gdp_yoy_growth_pct")} AS avg_yoy_growth_pct,
       CASE WHEN avg_health_score >= 60 THEN 'High Performer' WHEN avg_health_score >= 40 THEN 'Mid Performer'
            WHEN avg_health_score >= 20 THEN 'Developing' ELSE 'Needs Attention' END AS performance_tier
FROM ({ENRICHED_PANEL}) GROUP BY 1, 2, 3"""

WORLD_TOTALS_TREND = f"""
SELECT *, {growth("world_gdp", "lag(world_gdp) OVER (ORDER BY year)")} AS world_gdp_yoy_pct
FROM (SELECT year, {total("gdp")} AS world_gdp, {_RATES}, count(country) AS country_count
      FROM ({STAGED_PANEL}) GROUP BY year)"""

WORLD_BENCHMARK = f"""
WITH staged AS ({STAGED_PANEL})
SELECT country, year, gdp_per_capita, avg_gdp_per_capita AS world_avg_gdp_pc,
       {growth("gdp_per_capita", "avg_gdp_per_capita", 1)} AS gdp_pc_vs_world_pct,
       inflation, avg_inflation AS world_avg_inflation,
       ({to_hundredths("inflation")} - {to_hundredths("avg_inflation")})::DOUBLE / 100 AS inflation_delta_vs_world,
       unemployment_rate, avg_unemployment AS world_avg_unemployment
FROM staged JOIN (SELECT year, {_RATES} FROM staged GROUP BY year) USING (year)"""

INFLATION_OUTLIERS_BY_YEAR = f"""
SELECT country, year, inflation,
       round((inflation - avg(inflation) OVER peers) / nullif(stddev_samp(inflation) OVER peers, 0), 2)
           AS inflation_zscore,
       true AS is_inflation_outlier
FROM ({STAGED_PANEL}) WINDOW peers AS (PARTITION BY year) QUALIFY abs(inflation_zscore) > 2"""

DECADE_COMPARISON = f"""
SELECT country, is_latam, (year // 10) || '0s' AS decade, {mean("gdp")} AS avg_gdp, {_RATES},
       {mean("gdp_yoy_growth_pct")} AS avg_yoy_growth, {_SCORE}
FROM ({ENRICHED_PANEL}) GROUP BY 1, 2, 3"""

COHORT_VS_REST = f"""
SELECT year, if(is_latam, 'LATAM', 'Non-LATAM') AS group_name, {_RATES}, {_SCORE}, count(country) AS country_count
FROM ({ENRICHED_PANEL}) GROUP BY 1, 2"""

RANKING_STABILITY = f"""
SELECT country, {mean("place", 1)} AS avg_rank, round(stddev_samp(place), 2) AS rank_std_dev,
       min(place) AS best_rank, max(place) AS worst_rank, max(place) - min(place) AS rank_range
FROM (SELECT country, gdp_rank_in_year AS place FROM ({ENRICHED_PANEL})) GROUP BY 1"""

_INFLUENCES = ("gdp_per_capita", "inflation", "unemployment_rate", "gdp_yoy_growth_pct")
_CORRELATION = (
    "SELECT '{0}' AS indicator, round(nullif(corr({0}, economic_health_score), 'NaN'), 4) + 0 AS pearson_correlation"
    " FROM complete"
)

FEATURE_IMPORTANCE = f"""
WITH complete AS (FROM ({ENRICHED_PANEL}) WHERE {expand_template("{0} IS NOT NULL", _INFLUENCES, " AND ")})
SELECT *, abs(pearson_correlation) AS abs_correlation,
       row_number() OVER (ORDER BY abs(pearson_correlation) DESC, indicator)::INT AS position
FROM ({expand_template(_CORRELATION, _INFLUENCES, " UNION ALL ")})"""

_TRAITS = ("gdp_per_capita", "inflation", "unemployment", "health_score")
_SCALED = "coalesce((avg_{0} - avg(avg_{0}) OVER ()) / nullif(stddev_samp(avg_{0}) OVER (), 0), 0) AS z_{0}"

STANDARDIZED_FEATURES = f"""
SELECT *, {expand_template(_SCALED, _TRAITS)}
FROM (SELECT country, is_latam, {_RATES}, {_SCORE} FROM ({ENRICHED_PANEL}) GROUP BY 1, 2)
WHERE {expand_template("avg_{0} IS NOT NULL", _TRAITS, " AND ")}"""
