"""DuckDB reference SQL for the feed queries."""

from macropanel.config import MEASURES
from macropanel.queries.sql_terms import expand_template


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a double, yielding null if it is invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def mean_half_even(scaled_sum: str, count: str) -> str:
    """Return SQL for a mean rounded half-even to two decimals, given ``count`` and a sum in units of 1e-12."""
    divisor = f"({count} * 10000000000::HUGEINT)"
    quotient = f"(abs({scaled_sum}) // {divisor})"
    remainder = f"(abs({scaled_sum}) % {divisor})"
    should_round_up = f"(2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1))"
    return f"((sign({scaled_sum}) * ({quotient} + {should_round_up}::INT))::VARCHAR || 'e-2')::DOUBLE"


VALUE_UNITS = "replace(value::VARCHAR::DECIMAL(38, 12)::VARCHAR, '.', '')::HUGEINT"
YEAR_EXPR = "CASE WHEN regexp_full_match(obs_date, '[0-9]{4}') THEN try_cast(obs_date AS INT) END"


def filter_configured_records(records_sql: str) -> str:
    """Return SQL that selects records with a non-null value for a configured indicator, country and year."""
    return f"""
    SELECT * FROM (SELECT *, {YEAR_EXPR} AS year, indicator_name AS indicator
                   FROM ({records_sql}) JOIN indicator_catalog USING (indicator_code))
    WHERE year BETWEEN 2000 AND 2023 AND value IS NOT NULL
      AND country_code IN (SELECT country_code FROM countries)"""


def pivot_records(records_sql: str) -> str:
    """Return SQL that pivots the records into a wide panel."""
    return f"""
    SELECT country_code, country_name, year, {expand_template("max(figure) FILTER (indicator = '{0}') AS {0}", MEASURES)}
    FROM (SELECT country_code, country_name, year, indicator,
                 {mean_half_even(f"sum({VALUE_UNITS})", "count(*)")} AS figure
          FROM ({filter_configured_records(records_sql)}) WHERE country_name IS NOT NULL GROUP BY 1, 2, 3, 4)
    GROUP BY 1, 2, 3"""


PARSE_RESPONSES = f"""
WITH lists AS (
    SELECT response_id, indicator_code,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$[1][*]') AS records
    FROM api_responses WHERE status_code = 200
), records AS (
    SELECT response_id, indicator_code, unnest(records) AS record, unnest(range(len(records))) AS place
    FROM lists WHERE len(list_filter(records, lambda item: json_type(item) != 'OBJECT')) = 0
)
SELECT response_id, place::INT AS record_index, indicator_code,
       record ->> '$.country.id' AS country_code, record ->> '$.country.value' AS country_name,
       record ->> '$.date' AS obs_date, {number("(record ->> '$.value')")} AS value
FROM records"""

_PARSED_OBSERVATIONS = f"SELECT *, {number('obs_value')} AS value FROM observations"

CLEAN_OBSERVATIONS = f"""
SELECT record_id, fetched_at, country_code, country_name, year, indicator, value FROM ({filter_configured_records(_PARSED_OBSERVATIONS)})"""

OBSERVATION_OUTCOMES = f"""
SELECT CASE WHEN {YEAR_EXPR} IS NULL THEN 'date_not_a_year'
            WHEN value IS NULL THEN 'missing_value'
            WHEN {YEAR_EXPR} NOT BETWEEN 2000 AND 2023 THEN 'year_out_of_range'
            WHEN indicator_name IS NULL THEN 'unknown_indicator'
            WHEN long_code IS NULL THEN 'unlisted_country'
            ELSE 'kept' END AS outcome,
       count(*) AS records
FROM ({_PARSED_OBSERVATIONS}) LEFT JOIN indicator_catalog USING (indicator_code) LEFT JOIN countries USING (country_code)
GROUP BY 1"""

PIVOT_OBSERVATIONS = pivot_records(_PARSED_OBSERVATIONS)
