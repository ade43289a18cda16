"""DuckDB reference SQL for the dashboard queries."""

from macropanel.config import CONTROL_CHART_MEASURES, MEASURES, PANEL_COLUMNS
from macropanel.queries.sql_terms import (
    to_hundredths,
    expand_template,
    unpivot_panel,
    mean,
    rounded,
    total,
    unrounded_mean,
)

LATEST_ROWS = (
    "FROM economic_indicators WHERE year = (SELECT max(year) FROM economic_indicators)"
)


def _mean_min_max_aggs(measure: str, suffix: str) -> str:
    return f"{mean(measure)} AS avg_{suffix}, min({measure}) AS min_{suffix}, max({measure}) AS max_{suffix}"


_RATE_AGGS = f"""{_mean_min_max_aggs("inflation_annual_pct", "inflation_pct")},
             {_mean_min_max_aggs("unemployment_pct", "unemployment_pct")}"""

COUNTRY_PROFILE = f"""
SELECT country_code, country_name, count(*) AS years_reported, min(year) AS first_year, max(year) AS last_year,
       {_mean_min_max_aggs("gdp_current_usd", "gdp_usd")}, {_mean_min_max_aggs("gdp_per_capita_usd", "gdp_per_capita_usd")},
       {_RATE_AGGS}, {mean("population_total", 0)} AS avg_population,
       {rounded("max(population_total)", 0)} AS max_population
FROM economic_indicators WHERE year >= 2000 GROUP BY 1, 2"""

YEARLY_PROFILE = f"""
SELECT year, count(DISTINCT country_code) AS countries_count, {total("gdp_current_usd")} AS world_gdp_total_usd,
       {mean("gdp_current_usd")} AS avg_gdp_usd, {mean("gdp_per_capita_usd")} AS avg_gdp_per_capita_usd, {_RATE_AGGS},
       {total("population_total", 0)} AS world_population_total,
       {mean("population_total", 0)} AS avg_population_per_country
FROM economic_indicators WHERE year >= 2000 GROUP BY year"""

LATEST_YEAR_RANKING = f"""
SELECT * RENAME (year AS reference_year),
       rank() OVER (ORDER BY -gdp_current_usd) AS rank_gdp_total,
       rank() OVER (ORDER BY -gdp_per_capita_usd) AS rank_gdp_per_capita,
       rank() OVER (ORDER BY inflation_annual_pct) AS rank_inflation,
       rank() OVER (ORDER BY unemployment_pct) AS rank_unemployment,
       rank() OVER (ORDER BY -population_total) AS rank_population
{LATEST_ROWS}"""

_ZSCORE_MEASURES = {
    "gdp_per_capita": "gdp_per_capita_usd",
    "inflation": "inflation_annual_pct",
    "unemployment": "unemployment_pct",
    "population": "population_total",
}
_ZSCORE_EXPRS = ", ".join(
    f"round(({measure} - avg({measure}) OVER ()) / nullif(stddev_samp({measure}) OVER (), 0), 4) + 0 AS z_{label}"
    for label, measure in _ZSCORE_MEASURES.items()
)

ZSCORE_FLAGS = f"""
SELECT *, {expand_template("if(abs(z_{0}) > 2, 'OUTLIER', 'NORMAL') AS flag_{0}", _ZSCORE_MEASURES)},
       {expand_template("if(abs(z_{0}) > 2, 1, 0)", _ZSCORE_MEASURES, " + ")} AS total_outlier_flags
FROM (SELECT *, {_ZSCORE_EXPRS} FROM economic_indicators WHERE year >= 2000)"""

LATEST_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY gdp_per_capita_usd, country_code, country_name) AS position,
       country_code, country_name, year, gdp_per_capita_usd,
       (SELECT {unrounded_mean("gdp_per_capita_usd")} {LATEST_ROWS}) AS world_avg
{LATEST_ROWS} AND gdp_per_capita_usd IS NOT NULL"""

MEDIAN_QUADRANTS = f"""
SELECT *, if(inflation_annual_pct > median_inflation, 'High', 'Low') || ' inflation / '
          || if(unemployment_pct > median_unemployment, 'High', 'Low') || ' unemployment' AS quadrant
FROM (SELECT country_code, country_name, year, inflation_annual_pct, unemployment_pct, population_total,
             median({to_hundredths("inflation_annual_pct")}::DOUBLE) OVER () / 100 AS median_inflation,
             median({to_hundredths("unemployment_pct")}::DOUBLE) OVER () / 100 AS median_unemployment
      {LATEST_ROWS})
WHERE inflation_annual_pct IS NOT NULL AND unemployment_pct IS NOT NULL"""

INFLATION_MATRIX = f"""
SELECT country_name, {expand_template("avg(inflation_annual_pct) FILTER (year = {0}) AS y{0}", range(2000, 2024))}
FROM economic_indicators
WHERE country_name IS NOT NULL AND inflation_annual_pct IS NOT NULL AND year BETWEEN 2000 AND 2023 GROUP BY 1"""

COHORT_SERIES = f"""
SELECT country_code, indicator,
       row_number() OVER (PARTITION BY country_code, indicator ORDER BY year, value) AS position, year, value
FROM ({unpivot_panel(MEASURES, "year IS NOT NULL")})
WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM countries WHERE world_region = 'LATAM')"""

PCT_CHANGE_SERIES = f"""
WITH points AS (
    SELECT country_name, indicator, year, {unrounded_mean("value")} AS value
    FROM ({unpivot_panel(CONTROL_CHART_MEASURES, "country_name IS NOT NULL AND year IS NOT NULL")}) GROUP BY 1, 2, 3
), filled AS (
    SELECT country_name, indicator, year,
           last_value(value IGNORE NULLS) OVER (PARTITION BY country_name, indicator ORDER BY year) AS filled_value
    FROM points
)
SELECT *, (filled_value - lag(filled_value) OVER series) / nullif(lag(filled_value) OVER series, 0) * 100 + 0
          AS pct_change
FROM filled WINDOW series AS (PARTITION BY country_name, indicator ORDER BY year)"""

DISTINCT_ENTITIES = """
SELECT country_name, count(DISTINCT country_code) AS code_count, count(*) AS row_count
FROM economic_indicators WHERE country_name IS NOT NULL GROUP BY 1"""

_ROW_RULES = {
    "code_null": "country_code IS NULL",
    "name_null": "country_name IS NULL",
    "year_null": "year IS NULL",
    "year_out_of_range": "year NOT BETWEEN 2000 AND 2023",
    "gdp_not_positive": "gdp_current_usd <= 0",
    "code_not_listed": "country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)",
    "cohort_gdp_null": (
        "gdp_current_usd IS NULL AND country_code IN (SELECT country_code FROM countries WHERE world_region = 'LATAM')"
    ),
}

ROW_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, * FROM economic_indicators WHERE {cond}"
    for name, cond in _ROW_RULES.items()
)

DUPLICATE_KEYS = f"""
SELECT country_code, year, count(*) AS row_count, count(DISTINCT ({", ".join(PANEL_COLUMNS)})) AS version_count,
       version_count > 1 AS is_conflict
FROM economic_indicators WHERE country_code IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""
