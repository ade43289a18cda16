"""DuckDB SQL for the statistical queries that do not require a distribution function."""

from macropanel.config import CONTROL_CHART_MEASURES, MEASURES, PROFILED_MEASURES
from macropanel.queries.sql_terms import (
    to_hundredths,
    expand_template,
    unpivot_panel,
    unrounded_mean,
)

PROFILED_VALUES = f"FROM ({unpivot_panel(PROFILED_MEASURES)}) WHERE value IS NOT NULL"
CONTROLLED_VALUES = (
    f"FROM ({unpivot_panel(CONTROL_CHART_MEASURES)}) WHERE value IS NOT NULL"
)
_NAMED_COUNTRY_VALUES = f"{CONTROLLED_VALUES} AND country_name IS NOT NULL"


def _zero_below(column: str, threshold: float) -> str:
    return f"if(abs({column}) < {threshold}, 0, {column}) AS {column}"


def _grid_point(low: str, high: str, index: str, points: int) -> str:
    return f"if({index} = {points - 1}, {high}, {low} + {index} * (({high} - {low}) / {points - 1}))"


INDICATOR_HISTOGRAM = f"""
WITH figures AS (SELECT indicator, {to_hundredths("value")} AS amount {PROFILED_VALUES}), ranges AS (
    SELECT indicator, if(min(amount) = max(amount), 50, 0) AS pad, min(amount) - pad AS low, max(amount) + pad AS high
    FROM figures GROUP BY 1
), counts AS (
    SELECT indicator, least((amount - low) * 30 // (high - low) + 1, 30) AS bin, count(*) AS n
    FROM figures JOIN ranges USING (indicator) GROUP BY 1, 2
)
SELECT indicator, bin::INT AS bin, {_grid_point("low / 100", "high / 100", "(bin - 1)", 31)} AS bin_low,
       {_grid_point("low / 100", "high / 100", "bin", 31)} AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM ranges) LEFT JOIN counts USING (indicator, bin)"""

COUNTRY_DENSITY = f"""
WITH series AS (
    SELECT country_name, indicator, list(value) AS figures, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS width
    {_NAMED_COUNTRY_VALUES} GROUP BY 1, 2 HAVING low < high
), curves AS (
    SELECT *, list_avg(list_transform(figures, lambda v: exp(-0.5 * pow((x - v) / width, 2))))
              / (width * sqrt(2 * pi())) AS density
    FROM (SELECT *, {_grid_point("low", "high", "step", 100)} AS x FROM (SELECT *, unnest(range(100)) AS step FROM series))
)
SELECT country_name, indicator, step::INT AS grid_index, {_zero_below("x", 1e-9)}, {_zero_below("density", 1e-30)}
FROM curves"""

_INDICATOR_PAIRS = " UNION ALL ".join(
    f"SELECT country_name, '{x}' AS indicator_x, '{y}' AS indicator_y, {x} AS a, {y} AS b FROM complete"
    for index, x in enumerate(CONTROL_CHART_MEASURES)
    for y in CONTROL_CHART_MEASURES[index + 1 :]
)

PAIR_DENSITY = f"""
WITH complete AS (
    FROM economic_indicators WHERE {expand_template("{0} IS NOT NULL", ("country_name", *CONTROL_CHART_MEASURES), " AND ")}
), pairs AS ({_INDICATOR_PAIRS}), kernels AS (
    SELECT country_name, indicator_x, indicator_y, min(a) AS a0, max(a) AS a1, min(b) AS b0, max(b) AS b1,
           pow(count(*), -1 / 3) AS factor, var_samp(a) * factor AS aa, var_samp(b) * factor AS bb,
           covar_samp(a, b) * factor AS ab, aa * bb - ab * ab AS det
    FROM pairs GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND a0 < a1 AND b0 < b1 AND abs(corr(a, b)) <= 0.9999
), grid AS (
    SELECT *, (cell // 10)::INT AS x_index, (cell % 10)::INT AS y_index,
           {_grid_point("a0", "a1", "x_index", 10)} AS x, {_grid_point("b0", "b1", "y_index", 10)} AS y
    FROM (SELECT *, unnest(range(100)) AS cell FROM kernels)
), surfaces AS (
    SELECT country_name, indicator_x, indicator_y, x_index, y_index, x, y,
           avg(exp(-0.5 * (bb * pow(x - a, 2) - 2 * ab * (x - a) * (y - b) + aa * pow(y - b, 2)) / det)
               / (2 * pi() * sqrt(det))) AS density
    FROM grid JOIN pairs USING (country_name, indicator_x, indicator_y) GROUP BY ALL
)
SELECT * REPLACE ({_zero_below("x", 1e-9)}, {_zero_below("y", 1e-9)}, {_zero_below("density", 1e-30)}) FROM surfaces"""


def with_iqr_fences(from_clause: str, keys: str) -> str:
    """Build SQL that adds per-group quartiles and IQR fences (both in hundredths) and an outlier flag."""
    return f"""
    SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high,
           amount NOT BETWEEN low AND high AS outlier_iqr
    FROM (SELECT *, {to_hundredths("value")}::DOUBLE AS amount,
                 quantile_cont(amount, [0.25, 0.5, 0.75]) OVER (PARTITION BY {keys}) AS q
          {from_clause})"""


BOX_STATS = f"""
SELECT * EXCLUDE (global_mean),
       row_number() OVER (PARTITION BY indicator ORDER BY median, country_name) AS median_order, global_mean
FROM (SELECT country_name, indicator, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
             min(value) FILTER (NOT outlier_iqr) AS whisker_low, max(value) FILTER (NOT outlier_iqr) AS whisker_high,
             coalesce(list(value ORDER BY value) FILTER (outlier_iqr), []) AS fliers
      FROM ({with_iqr_fences(_NAMED_COUNTRY_VALUES, "country_name, indicator")}) GROUP BY country_name, indicator, q)
JOIN (SELECT indicator, avg(value) AS global_mean {CONTROLLED_VALUES} GROUP BY 1) USING (indicator)"""

_CV_EXPRS = ", ".join(
    f"if(count({name}) > 2, 100 * stddev_samp({name}) / nullif(abs({unrounded_mean(name)}), 0), NULL) AS cv_{label}"
    for name, label in zip(
        CONTROL_CHART_MEASURES, ("gdp_per_capita", "inflation", "unemployment")
    )
)

COEFFICIENT_OF_VARIATION = f"""
SELECT country_name, {expand_template("coalesce(cv_{0}, 0) AS cv_{0}", ("gdp_per_capita", "inflation", "unemployment"))}
FROM (SELECT country_name, {_CV_EXPRS} FROM economic_indicators WHERE country_name IS NOT NULL GROUP BY 1)
WHERE coalesce(cv_gdp_per_capita, cv_inflation, cv_unemployment) IS NOT NULL"""

FLAGGED_VALUES = f"""
SELECT *, coalesce(abs(value - avg(value) OVER peers) > 3 * nullif(stddev_samp(value) OVER peers, 0), false)
          AS outlier_3sigma
FROM ({with_iqr_fences(f"{_NAMED_COUNTRY_VALUES} AND year IS NOT NULL", "indicator")}) WINDOW peers AS (PARTITION BY indicator)"""

IQR_SIGMA_FLAGS = f"SELECT indicator, country_name, year, value, outlier_iqr, outlier_3sigma FROM ({FLAGGED_VALUES})"


def _correlation_matrix(measure_exprs: dict[str, str]) -> str:
    columns = ", ".join(f"{expr} AS {name}" for name, expr in measure_exprs.items())
    matrix_rows_sql = " UNION ALL ".join(
        f"SELECT '{x}' AS indicator, count(*) AS n, "
        + expand_template(
            f"nullif(corr(complete.{x}, complete.{{0}}), 'NaN') AS {{0}}", measure_exprs
        )
        + " FROM complete"
        for x in measure_exprs
    )
    not_null_filter = expand_template("panel.{0} IS NOT NULL", measure_exprs, " AND ")
    return f"WITH complete AS (SELECT {columns} FROM economic_indicators panel WHERE {not_null_filter}) {matrix_rows_sql}"


CORRELATION_MATRIX = _correlation_matrix({name: name for name in MEASURES})

LOG_CORRELATION_MATRIX = _correlation_matrix(
    {
        "gdp_per_capita_usd": "ln(1 + greatest(gdp_per_capita_usd, 0))",
        "gdp_current_usd": "ln(1 + greatest(gdp_current_usd, 0))",
        "inflation_annual_pct": "inflation_annual_pct",
        "unemployment_pct": "unemployment_pct",
    }
)


def _yearly_points(keys: str, where: str = "true") -> str:
    return f"""
    SELECT {keys}, year, {unrounded_mean("value")} AS value
    {CONTROLLED_VALUES} AND year IS NOT NULL AND {where} GROUP BY {keys}, year"""


def _control_charts(points: str, keys: str, order: str, tolerance: float) -> str:
    """Build control chart SQL per series, using gaps-and-islands for runs and the last 200 terms for the EWMA."""

    def compare(a: str, b: str) -> str:
        return f"CASE WHEN {a} - {b} > {tolerance} THEN 1 WHEN {b} - {a} > {tolerance} THEN -1 ELSE 0 END"

    def run_id(direction: str) -> str:
        return f"position - row_number() OVER (PARTITION BY {keys}, {direction} ORDER BY position)"

    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS position,
               if(min(value) OVER series = max(value) OVER series, value, avg(value) OVER series) AS centre,
               stddev_samp(value) OVER series AS sd, stddev_pop(value) OVER series AS sd_pop
        FROM ({points}) WINDOW series AS (PARTITION BY {keys})
    ), stepped AS (
        SELECT *, abs(value - lag(value) OVER series) AS moving_range, {compare("value", "centre")} AS side,
               {compare("value", "lag(value) OVER series")} AS step,
               centre + 0.2 * list_sum(list_transform(
                   list_reverse(list(if(position = 1, 0, value - centre)) OVER (series ROWS 199 PRECEDING)),
                   lambda deviation, age: deviation * pow(0.8, age - 1))) AS ewma
        FROM numbered WINDOW series AS (PARTITION BY {keys} ORDER BY position)
    ), islands AS (
        SELECT *, {run_id("side")} AS side_run, {run_id("step")} AS step_run,
               avg(moving_range) OVER (PARTITION BY {keys}) AS mean_range,
               3 * sd * sqrt(0.2 / 1.8 * (1 - pow(0.8, 2 * position))) AS ewma_margin
        FROM stepped
    )
    SELECT *, mean_range / 1.128 AS sigma, centre - 3 * sigma AS lcl, centre + 3 * sigma AS ucl,
           3.267 * mean_range AS range_ucl, {compare("moving_range", "range_ucl")} = 1 AS range_out,
           {compare("abs(value - centre)", "(3 * sigma)")} = 1 AS rule1,
           side != 0 AND count(*) OVER (PARTITION BY {keys}, side, side_run) >= 9 AS rule2,
           step != 0 AND count(*) OVER (PARTITION BY {keys}, step, step_run) >= 5 AS trending,
           {compare("abs(ewma - centre)", "ewma_margin")} = 1 AS ewma_out
    FROM islands"""


def _control_chart_flags(
    points: str, keys: str, order: str = "year", tolerance: float = 0
) -> str:
    return f"""
    SELECT *, rule1 OR rule2 OR rule3 AS any_rule
    FROM (SELECT *, trending OR lead(trending, 1, false) OVER (PARTITION BY {keys} ORDER BY position) AS rule3
          FROM ({_control_charts(points, keys, order, tolerance)}))"""


def signal_counts(keys: str, where: str = "true", tolerance: float = 0) -> str:
    """Build SQL for the control limits and signal counts of each series of yearly means."""
    return f"""
    SELECT {keys}, count(*) AS points, any_value(centre) AS centre, any_value(lcl) AS lcl, any_value(ucl) AS ucl,
           count(*) FILTER (range_out) AS range_signals,
           {expand_template("count(*) FILTER ({0}) AS {0}_points", ("rule1", "rule2", "rule3", "any_rule"))},
           count(*) FILTER (ewma_out) AS ewma_signals
    FROM ({_control_chart_flags(_yearly_points(keys, where), keys, tolerance=tolerance)}) GROUP BY {keys}"""


YEARLY_MEAN_SERIES = _yearly_points("indicator")

_WORLD_CHART_FLAGS = _control_chart_flags(YEARLY_MEAN_SERIES, "indicator")
_EVENT_CHART_FLAGS = _control_chart_flags(
    "SELECT event_type, ts, event_id, value FROM events WHERE event_type NOT NULL AND ts NOT NULL AND isfinite(value)",
    "event_type",
    order="ts, event_id, value",
)
_EWMA_COLUMNS = "value, centre, ewma, centre - ewma_margin AS lcl, centre + ewma_margin AS ucl, ewma_out AS out_of_control"

IMR_CHART = f"""
SELECT indicator, year, value, moving_range, centre, mean_range, sigma,
       {expand_template("centre - {0} * sigma AS lower_{0}s, centre + {0} * sigma AS upper_{0}s", (1, 2))},
       lcl, ucl, range_ucl, rule1 AS out_of_control, range_out
FROM ({_WORLD_CHART_FLAGS})"""

NELSON_RULES = f"SELECT indicator, year, value, centre, lcl, ucl, rule1, rule2, rule3, any_rule FROM ({_WORLD_CHART_FLAGS})"

EWMA_CHART = f"""
SELECT indicator, year, {_EWMA_COLUMNS}, centre - 3 * sd_pop AS fixed_lcl, centre + 3 * sd_pop AS fixed_ucl FROM ({_WORLD_CHART_FLAGS})"""

COUNTRY_CONTROL_SIGNALS = signal_counts(
    "country_code, indicator", "country_code IS NOT NULL", tolerance=1e-9
)

LONG_SERIES_NELSON = f"""
SELECT event_type, position, event_id, value, centre, lcl, ucl, range_out, rule1, rule2, rule3 FROM ({_EVENT_CHART_FLAGS})"""

LONG_SERIES_EWMA = f"SELECT event_type, position, event_id, {_EWMA_COLUMNS} FROM ({_EVENT_CHART_FLAGS})"

CONTROL_BANDS = f"""
FROM (SELECT country_name, indicator, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd,
             {expand_template("mean - {0} * sd AS lower_{0}s, mean + {0} * sd AS upper_{0}s", (1, 3))}
      {_NAMED_COUNTRY_VALUES} GROUP BY 1, 2)
JOIN (SELECT indicator, avg(value) AS global_mean, global_mean - 3 * stddev_samp(value) AS global_lower,
             global_mean + 3 * stddev_samp(value) AS global_upper
      {CONTROLLED_VALUES} GROUP BY 1) USING (indicator)"""

_VALUES_WITH_SPEC_LIMITS = (
    f"FROM ({unpivot_panel(MEASURES)}) JOIN spec_limits ON indicator = indicator_name"
)

CAPABILITY_CURVE = f"""
WITH fits AS (
    SELECT indicator, lsl, usl, avg(value) AS mean, stddev_samp(value) AS sd,
           least(min(value), lsl - 0.1 * abs(lsl)) AS low, greatest(max(value), usl + 0.1 * abs(usl)) AS high
    {_VALUES_WITH_SPEC_LIMITS} GROUP BY 1, 2, 3 HAVING min(value) < max(value)
), curves AS (
    SELECT *, {_grid_point("low", "high", "step", 400)} AS x,
           exp(-0.5 * pow((x - mean) / sd, 2)) / (sd * sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(400)) AS step FROM fits)
)
SELECT indicator, step::INT AS grid_index, x, {_zero_below("density", 1e-30)},
       CASE WHEN x < lsl THEN 'below' WHEN x > usl THEN 'above' ELSE 'within' END AS spec_zone
FROM curves"""

SIGMA_SCORECARD = f"""
SELECT *, CASE WHEN sigma_level < -1 THEN -1 WHEN sigma_level > 6 THEN 6 ELSE sigma_level END AS display_level,
       CASE WHEN sigma_level >= 4 THEN 'green' WHEN sigma_level >= 2 THEN 'yellow'
            WHEN sigma_level < 2 THEN 'red' END AS band
FROM (SELECT country_name, indicator, count(value) AS n,
             if(n >= 5 AND min(value) < max(value),
                round_even(least(usl - avg(value), avg(value) - lsl) / stddev_samp(value), 2) + 0, NULL) AS sigma_level
      {_VALUES_WITH_SPEC_LIMITS} WHERE country_name IS NOT NULL GROUP BY country_name, indicator, lsl, usl)"""
