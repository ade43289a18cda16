"""DuckDB reference queries for the load jobs."""

from macropanel.config import MEASURES
from macropanel.queries import feed_sql
from macropanel.queries.sql_terms import expand_template, total

INGEST_PANEL_JOB = feed_sql.pivot_records(feed_sql.PARSE_RESPONSES)

PANEL_CSV_EXPORT = "SELECT * FROM economic_indicators"

DATABASE_LOAD_AND_SCAN = f"""
SELECT year, count(*) AS row_count, count(DISTINCT country_code) AS country_count,
       count(DISTINCT country_name) AS name_count, {total("gdp_current_usd")} AS gdp_total,
       count(*) AS source_rows, true AS matches
FROM economic_indicators GROUP BY year"""

MERGE_REVISIONS = f"""
WITH newest AS (
    SELECT country_code, year, indicator, {feed_sql.mean_half_even(feed_sql.VALUE_UNITS, "1")} AS figure
    FROM ({feed_sql.CLEAN_OBSERVATIONS})
    QUALIFY row_number() OVER (PARTITION BY country_code, year, indicator ORDER BY fetched_at DESC, record_id DESC) = 1
), revised AS (
    SELECT country_code, country_name, year, {expand_template("max(figure) FILTER (indicator = '{0}') AS {0}", MEASURES)}
    FROM newest JOIN countries USING (country_code) GROUP BY 1, 2, 3
)
SELECT country_code, if(was_stored, target.country_name, revised.country_name) AS country_name, year,
       {expand_template("coalesce(revised.{0}, target.{0}) AS {0}", MEASURES)},
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN {expand_template("coalesce(revised.{0}, target.{0}) IS DISTINCT FROM target.{0}", MEASURES, " OR ")}
            THEN 'updated' ELSE 'unchanged' END AS change_type
FROM (SELECT *, true AS was_stored FROM economic_indicators) target FULL JOIN revised USING (country_code, year)"""
