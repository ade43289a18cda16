"""Compare every query that can be expressed in SQL against DuckDB.

Each query runs twice: on the sample tables with the plans for normal-sized groups, and on the edge-case tables
with the plans for oversized groups and for lookup tables too large to broadcast.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from macropanel.cli import commands
from tests.helpers import assert_matches_sql

# These queries return unrounded floating-point statistics. All others must match exactly.
FLOATING_POINT_QUERIES = {
    "box_stats",
    "capability_curve",
    "coefficient_of_variation",
    "control_bands",
    "control_chart_job",
    "correlation_matrix",
    "country_control_signals",
    "country_density",
    "distribution_report_job",
    "ewma_chart",
    "imr_chart",
    "inflation_matrix",
    "log_correlation_matrix",
    "long_series_ewma",
    "long_series_nelson",
    "nelson_rules",
    "pair_density",
    "pct_change_series",
    "standardized_features",
    "weekly_report_job",
}


def _load_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in commands().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name) and hasattr(
            module := importlib.import_module(sql_module_name), name.upper()
        ):
            statements[name] = getattr(module, name.upper())
    return statements


SQL_STATEMENTS = _load_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, as_if_huge, data_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    setups = {"sample": (spark, data_dir), "odd": (as_if_huge, odd_dir)}

    def compare(name: str, tables: str) -> None:
        session, input_dir = setups[tables]
        tolerance = 1e-8 if name in FLOATING_POINT_QUERIES else 0.0
        assert_matches_sql(
            commands()[name](session, input_dir),
            SQL_STATEMENTS[name],
            input_dir,
            tolerance,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
