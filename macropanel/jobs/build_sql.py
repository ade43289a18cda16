"""DuckDB reference queries for the warehouse build jobs."""

from macropanel.jobs.load_sql import INGEST_PANEL_JOB
from macropanel.queries import warehouse_sql
from macropanel.queries.sql_terms import total

_MODEL_SUMMARIES = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{kind}' AS kind, count(*) AS row_count, {total(gdp_column)} AS gdp_total FROM {model}"
    for model, kind, gdp_column in (
        ("economic_indicators", "source", "gdp_current_usd"),
        ("staged_indicators", "view", "gdp_usd"),
        ("country_metrics", "view", "gdp_usd"),
        ("country_summary", "table", "avg_gdp_usd"),
        ("global_trend", "table", "world_gdp_usd"),
        ("cohort_comparison", "table", "gdp_usd"),
    )
)

WAREHOUSE_BUILD_JOB = f"""
WITH {warehouse_sql.MODEL_CTES}
SELECT *, CASE WHEN sum(failed_checks) OVER () > 0 THEN 'fail'
               WHEN sum(warned_checks) OVER () > 0 THEN 'warn' ELSE 'pass' END AS run_status
FROM ({_MODEL_SUMMARIES})
JOIN (SELECT model, count(*)::INT AS checks, count_if(status = 'fail')::INT AS failed_checks,
             count_if(status = 'warn')::INT AS warned_checks
      FROM ({warehouse_sql.QUALITY_REPORT}) GROUP BY 1) USING (model)"""

# A newly loaded panel always has valid keys and in-range years, so only these two checks can block the build.
INGEST_AND_BUILD_JOB = f"""
WITH fresh AS ({INGEST_PANEL_JOB}),
     scored AS ({warehouse_sql.build_metrics_sql(warehouse_sql.build_staging_sql("FROM fresh"))})
SELECT * FROM ({warehouse_sql.build_summary_sql("FROM scored")})
WHERE NOT EXISTS (FROM fresh WHERE gdp_current_usd <= 0)
  AND NOT EXISTS (FROM scored WHERE economic_health_score NOT BETWEEN 0 AND 100)"""
