"""DuckDB reference queries for the report jobs."""

from macropanel.config import PROFILED_MEASURES
from macropanel.queries import dashboards_sql, statistics_sql
from macropanel.queries.sql_terms import format_dollars, expand_template, unpivot_panel

DISTRIBUTION_REPORT_JOB = f"""
SELECT indicator, count(value) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS sd,
       min(value) AS min_value, max(value) AS max_value,
       {expand_template("mean - {0} * sd AS lower_{0}s, mean + {0} * sd AS upper_{0}s", (1, 3))},
       if(min_value < max_value, skewness(value), NULL) AS skewness,
       if(min_value < max_value, kurtosis(value), NULL) AS kurtosis
FROM (SELECT unnest({list(PROFILED_MEASURES)}) AS indicator)
LEFT JOIN ({unpivot_panel(PROFILED_MEASURES)}) USING (indicator) GROUP BY 1"""

VARIABILITY_REPORT_JOB = f"""
SELECT indicator, count(*) AS n, count(DISTINCT country_name) AS country_count, q[1] / 100 AS q1, q[3] / 100 AS q3,
       low / 100 AS lower_fence, high / 100 AS upper_fence, count(*) FILTER (outlier_iqr) AS iqr_outliers,
       count(*) FILTER (outlier_3sigma) AS sigma_outliers, 100 * iqr_outliers / n AS iqr_outlier_pct
FROM ({statistics_sql.FLAGGED_VALUES}) GROUP BY indicator, q, low, high"""

CONTROL_CHART_JOB = statistics_sql.signal_counts("indicator")


def _world_metric(metric: str, years_back: int = 0) -> str:
    return f"(SELECT {metric} FROM profile WHERE year = (SELECT max(year) FROM latest) - {years_back})"


def _spotlight_metric(measure: str) -> str:
    return f"(SELECT max({measure}) FROM latest WHERE country_code = 'CO')"


_GDP_NOW = _world_metric("world_gdp_total_usd")
_GDP_BEFORE = _world_metric("world_gdp_total_usd", years_back=1)

WEEKLY_REPORT_JOB = f"""
WITH latest AS ({dashboards_sql.LATEST_ROWS}), profile AS ({dashboards_sql.YEARLY_PROFILE}),
figures (section, item, country_name, value) AS (
    SELECT 'top3', row_number() OVER richest::VARCHAR, country_name, gdp_per_capita_usd
    FROM latest WHERE gdp_per_capita_usd IS NOT NULL
    WINDOW richest AS (ORDER BY gdp_per_capita_usd DESC, country_code, country_name)
    QUALIFY row_number() OVER richest <= 3
    UNION ALL SELECT 'world', 'world_gdp', NULL, {_GDP_NOW}
    UNION ALL SELECT 'world', 'gdp_change', NULL, ({_GDP_NOW} - {_GDP_BEFORE}) / nullif({_GDP_BEFORE}, 0) * 100
    UNION ALL SELECT 'world', 'avg_inflation', NULL, {_world_metric("avg_inflation_pct")}
    UNION ALL SELECT 'world', 'avg_unemployment', NULL, {_world_metric("avg_unemployment_pct")}
    UNION ALL SELECT 'spotlight', 'gdp_per_capita', NULL, {_spotlight_metric("gdp_per_capita_usd")}
    UNION ALL SELECT 'spotlight', 'inflation', NULL, {_spotlight_metric("inflation_annual_pct")}
    UNION ALL SELECT 'spotlight', 'unemployment', NULL, {_spotlight_metric("unemployment_pct")}
)
SELECT section, item, (SELECT max(year) FROM latest) AS reference_year, country_name, value,
       CASE WHEN value IS NULL THEN 'N/A'
            WHEN item = 'world_gdp' THEN printf('$%.1fT', value / 1e12)
            WHEN item = 'gdp_change' THEN if(value > 0, '▲', '▼') || printf(' %.1f%%', abs(value))
            WHEN section = 'top3' OR item = 'gdp_per_capita' THEN {format_dollars("value")}
            ELSE printf('%.1f%%', value) END AS display
FROM figures"""
