"""DuckDB reference queries for the final output of each streaming job."""

from macropanel.jobs.load_sql import INGEST_PANEL_JOB
from macropanel.queries.feed_sql import CLEAN_OBSERVATIONS, YEAR_EXPR, number

STREAM_INGEST_PANEL = INGEST_PANEL_JOB

STREAM_LATEST_REVISION = f"""
SELECT country_code, indicator, year, first(value ORDER BY fetched_at, record_id) AS earliest_value,
       last(value ORDER BY fetched_at, record_id) AS latest_value, max(fetched_at) AS latest_fetched_at,
       last(record_id ORDER BY fetched_at, record_id) AS latest_record_id, earliest_value != latest_value AS is_revised
FROM ({CLEAN_OBSERVATIONS}) GROUP BY 1, 2, 3"""

STREAM_DAILY_FEED_HEALTH = f"""
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, indicator_code, count(*) AS deliveries,
       count(DISTINCT record_id) AS records, count(DISTINCT record_id) FILTER (obs_value IS NULL) AS null_values,
       count(DISTINCT record_id) FILTER (obs_value IS NOT NULL AND {number("obs_value")} IS NULL) AS junk_values,
       count(DISTINCT record_id) FILTER ({YEAR_EXPR} IS NULL) AS bad_dates
FROM observations GROUP BY 1, 2"""

STREAM_SPEC_BREACHES = f"""
SELECT DISTINCT record_id, fetched_at, country_code, year, indicator, value,
       if(value < lsl, 'below', 'above') AS side, if(value < lsl, lsl, usl) AS limit_value
FROM ({CLEAN_OBSERVATIONS}) JOIN spec_limits ON indicator = indicator_name WHERE value < lsl OR value > usl"""
