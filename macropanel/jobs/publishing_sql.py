"""DuckDB reference queries for the publishing jobs."""

from macropanel.queries import dashboards_sql, warehouse_sql
from macropanel.queries.sql_terms import expand_template, total


def _count_duplicate_keys(relation: str, *key_cols: str) -> str:
    if not key_cols:
        return "0"
    not_null = expand_template("{0} IS NOT NULL", key_cols, " AND ")
    return f"(SELECT count(*) FROM (SELECT 1 FROM {relation} WHERE {not_null} GROUP BY {', '.join(key_cols)} HAVING count(*) > 1))"


_COUNTRY_COLUMNS = ("country_code", "country_name", "is_latam")
_AUDITS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, {schema_errors} AS schema_errors,
               count(*) FILTER ({expand_template("{0} IS NULL", required_cols, " OR ")}) AS null_rows,
               {_count_duplicate_keys(relation, *key_cols)} AS duplicate_keys, count(*) AS row_count FROM {relation}"""
    for model, relation, schema_errors, required_cols, key_cols in (
        (
            "country_metrics",
            "country_metrics",
            0,
            (*_COUNTRY_COLUMNS, "year"),
            ("country_code", "year"),
        ),
        (
            "country_metrics_v1",
            "country_metrics",
            1,
            (*_COUNTRY_COLUMNS, "year"),
            ("country_code", "year"),
        ),
        ("country_summary", "country_summary", 0, _COUNTRY_COLUMNS, ()),
        ("global_trend", "global_trend", 0, ("year",), ()),
    )
)

SCHEMA_GATE = f"""
WITH {warehouse_sql.MODEL_CTES} SELECT *, schema_errors + null_rows + duplicate_keys = 0 AS published FROM ({_AUDITS})"""

_LAYERS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{layer}' AS layer, count(*) AS row_count, {column_count} AS column_count,
               {total(score_col)} AS score_total FROM {relation}"""
    for model, layer, relation, column_count, score_col in (
        ("quarantine", "core", "screened WHERE is_unfit", 8, "NULL"),
        ("country_metrics", "core", "fit", 12, "economic_health_score"),
        ("country_metrics_v1", "core", "fit", 11, "economic_health_score"),
        ("country_summary", "analytics", "summary", 22, "latest_health_score"),
        ("global_trend", "analytics", "trend", 11, "avg_health_score"),
        ("report_country_summary", "reporting", "summary", 13, "latest_health_score"),
        ("report_global_trend", "reporting", "trend", 10, "avg_health_score"),
    )
)

VERSIONED_PUBLISH_JOB = f"""
WITH screened AS (
    SELECT *, country_name IS NULL OR count(*) OVER (PARTITION BY country_code, year) > 1 AS is_unfit
    FROM ({warehouse_sql.STAGED_INDICATORS})
), fit AS ({warehouse_sql.build_metrics_sql("FROM screened WHERE NOT is_unfit")}),
summary AS ({warehouse_sql.build_summary_sql("FROM fit")}), trend AS ({warehouse_sql.build_trend_sql("FROM fit")})
{_LAYERS}"""

_SNAPSHOTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS snapshot, count(*) AS computed_rows, {_count_duplicate_keys(f"({query})", *key_cols)} AS duplicate_keys
        FROM ({query})"""
    for name, query, key_cols in (
        ("country_profile", dashboards_sql.COUNTRY_PROFILE, ["country_code"]),
        ("yearly_profile", dashboards_sql.YEARLY_PROFILE, ["year"]),
        ("latest_year_ranking", dashboards_sql.LATEST_YEAR_RANKING, ["country_code"]),
        ("zscore_flags", dashboards_sql.ZSCORE_FLAGS, []),
    )
)

SNAPSHOT_REFRESH_JOB = f"""
SELECT *, duplicate_keys = 0 AS refreshed, if(duplicate_keys = 0, computed_rows, NULL) AS stored_rows
FROM ({_SNAPSHOTS})"""
