"""End-to-end query tests on a ten-row synthetic dataset with manually calculated expected results.

The data covers ties, nulls, an exact duplicate, a duplicate country-year key, a missing year and a renamed country.
"""

from datetime import timedelta

import pytest
from macropanel.queries import analytics, warehouse
from tests import odd_tables
from tests.helpers import assert_rows_equal
from tests.odd_tables import START_TIME

PANEL = [
    ("CO", "Coralia", 2022, 100, 16000, 2, 5, 10),
    ("CO", "New Coralia", 2023, 110, 32000, 2, 5, 11),
    ("CO", "New Coralia", 2023, 110, None, 2, 5, 12),
    ("GA", "gappy LAND", 2020, 50, 8000, None, None, 5),
    ("GA", "gappy LAND", 2021, None, 9000, 1, 1, 5),
    ("GA", "gappy LAND", 2023, 110, 32000, 2, 0, 5),
    ("ON", "Одинокия", 2022, 7, 16000, 4, 5, 1),
    ("ON", "Одинокия", 2022, 7, 16000, 4, 5, 1),
    ("FL", "Flatland", 2022, 200, 80000, 2, -99, 20),
    ("FL", "Flatland", 2023, 100, 16000, 2, 5, 20),
]
OBSERVATIONS = [
    (2, START_TIME, "GDP", "ON", "Respelled", "2022", "9.125"),
    (1, START_TIME, "GDP", "ON", "Respelled", "2022", "8"),
    (9, START_TIME - timedelta(hours=1), "GDP", "ON", "Respelled", "2022", "6"),
    (3, START_TIME + timedelta(hours=1), "GDP", "ON", "Respelled", "2022", ".."),
    (4, START_TIME, "GDP", "CO", "Coralia", "2022", "100.004"),
    (5, START_TIME, "GDP", "GA", None, "2021", "60"),
    (6, START_TIME, "GDP", "TW", "Respelled", "2023", "1"),
    (7, START_TIME, "GDP", "XX", "Unlisted", "2023", "1"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("worked"),
        economic_indicators=PANEL,
        observations=OBSERVATIONS,
    )


def test_country_summary(spark, tables):
    summary_df = warehouse.country_summary(spark, tables).select(
        *(
            "country_name",
            "years_reported",
            "avg_gdp_per_capita_usd",
            "avg_population",
            "avg_gdp_growth_pct",
        ),
        *(
            "avg_health_score",
            "latest_gdp_per_capita_usd",
            "latest_health_score",
            "performance_tier",
        ),
        "rank_gdp_per_capita",
    )
    expected = [
        ("Coralia", 1, 16000.0, 10.0, None, 50.0, 32000.0, 60.0, "Mid Performer", 1),
        ("New Coralia", 2, 32000.0, 12.0, 5.0, 75.0, 32000.0, 60.0, "Mid Performer", 1),
        (
            "gappy LAND",
            2,
            20000.0,
            5.0,
            120.0,
            49.5,
            32000.0,
            70.0,
            "High Performer",
            1,
        ),
        ("Flatland", 2, 48000.0, 20.0, -50.0, 174.0, 16000.0, 50.0, "Mid Performer", 4),
        ("Одинокия", 2, 16000.0, 1.0, 0.0, 46.0, None, None, "Needs Attention", 5),
    ]
    assert_rows_equal(summary_df, expected)


def test_cohort_comparison(spark, tables):
    comparison_df = warehouse.cohort_comparison(spark, tables).select(
        *(
            "country_code",
            "year",
            "latam_rank_gdp_per_capita",
            "latam_rank_health_score",
            "latam_rank_unemployment",
        ),
        *(
            "gap_gdp_per_capita_vs_benchmark",
            "gap_health_score_vs_benchmark",
            "is_converging_to_benchmark",
        ),
    )
    expected = [
        ("GA", 2020, 1, 1, 1, None, None, False),
        ("CO", 2022, 1, 1, 1, -64000.0, -248.0, False),
        ("ON", 2022, 1, 2, 1, -64000.0, -252.0, False),
        ("ON", 2022, 1, 2, 1, -64000.0, -252.0, False),
        ("CO", 2023, 1, 3, 2, 16000.0, 10.0, True),
        ("CO", 2023, 2, 1, 2, None, 40.0, True),
        ("GA", 2023, 1, 2, 1, 16000.0, 20.0, False),
    ]
    assert_rows_equal(comparison_df, expected)


def test_enriched_panel(spark, tables):
    enriched_df = analytics.enriched_panel(spark, tables).select(
        "country",
        "year",
        "gdp_yoy_growth_pct",
        "gdp_3yr_avg",
        "economic_health_score",
        "is_latam",
        "gdp_rank_in_year",
    )
    expected = [
        ("Coralia", 2022, None, 100.0, 78.0, True, 2),
        ("New Coralia", 2023, None, 110.0, 86.0, False, 1),
        ("New Coralia", 2023, 0.0, 110.0, 86.0, False, 1),
        ("Gappy Land", 2020, None, 50.0, 16.0, True, 1),
        ("Gappy Land", 2023, 120.0, 80.0, 96.0, True, 1),
        ("Одинокия", 2022, None, 7.0, 74.0, True, 3),
        ("Одинокия", 2022, 0.0, 7.0, 74.0, True, 3),
        ("Flatland", 2022, None, 200.0, 294.0, False, 1),
        ("Flatland", 2023, -50.0, 150.0, 78.0, False, 4),
    ]
    assert_rows_equal(enriched_df, expected)


def test_quality_report(spark, tables):
    report_df = warehouse.quality_report(spark, tables)
    expected = [
        ("economic_indicators", "country_code", "distinct_ratio", "warn", 1, "warn"),
        ("country_metrics", "economic_health_score", "between", "error", 1, "fail"),
        ("country_summary", "country_code", "unique", "error", 1, "fail"),
        ("country_summary", "latest_health_score", "not_null", "error", 1, "fail"),
    ]
    assert_rows_equal(report_df.filter("status != 'pass'"), expected)
    assert report_df.filter("failures = 0").count() == 20
