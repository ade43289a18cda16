"""DuckDB reference query for the layer export job."""

from macropanel.queries import analytics_sql
from macropanel.queries.sql_terms import total

LAYER_EXPORT_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count, {column_count} AS column_count,
               {partition_count}::INT AS year_folders, {total(gdp_column)} AS gdp_total FROM ({query})"""
    for name, query, column_count, partition_count, gdp_column in (
        (
            "enriched_panel",
            analytics_sql.ENRICHED_PANEL,
            13,
            "count(DISTINCT year)",
            "gdp",
        ),
        (
            "country_lifetime_summary",
            analytics_sql.COUNTRY_LIFETIME_SUMMARY,
            13,
            "0",
            "avg_gdp",
        ),
        ("world_totals_trend", analytics_sql.WORLD_TOTALS_TREND, 7, "0", "world_gdp"),
    )
)
