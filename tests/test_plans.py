"""Tests for physical plan properties and for model options that the named queries leave at their defaults."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macropanel import sizes
from macropanel.config import CONTROL_CHART_MEASURES
from macropanel.functions import labels
from macropanel.plans import briefing, kpis, marts, process_control
from macropanel.queries import (
    analytics,
    dashboards,
    feed,
    statistics,
    warehouse,
    warehouse_sql,
)
from macropanel.sources import responses
from macropanel.sources.tables import Tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    physical_plan,
    settings,
    to_tuples,
)

PER_COUNTRY_SERIES = [
    process_control.country_control_signals,
    briefing.pct_change_series,
]


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)\(?(\w*)", plan)


@pytest.mark.parametrize(
    "query",
    [
        feed.pivot_observations,
        warehouse.health_score_outliers,
        dashboards.zscore_flags,
        dashboards.median_quadrants,
        analytics.enriched_panel,
        statistics.pair_density,
        statistics.country_normality,
        statistics.long_series_ewma,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        physical_plan(query(spark, data_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            analytics.staged_panel(spark, data_dir).select("country", "inflation")
        )
    assert "GreaterThanOrEqual(year,2000)" in plan
    assert "population_total" not in plan
    assert "countries.parquet" not in plan


def test_country_mart_shuffles_panel_once(spark, data_dir):
    plan = physical_plan(
        marts.country_standing(warehouse.country_metrics(spark, data_dir))
    )
    panel_shuffle_key, cohort_shuffle_key = (
        key for kind, key in find_shuffles(plan) if kind == "hashpartitioning"
    )
    assert panel_shuffle_key == cohort_shuffle_key == "country_code"


@pytest.fixture(scope="module")
def even_panel(spark, tmp_path_factory):
    panel_dir = str(tmp_path_factory.mktemp("even") / "panel")
    key_exprs = [
        "string(id div 20) AS country_code",
        "string(id div 20) AS country_name",
        "int(2000 + id % 20) AS year",
    ]
    measure_exprs = [
        f"pmod(hash(id, '{name}'), 10000) / 100 AS {name}"
        for name in CONTROL_CHART_MEASURES
    ]
    spark.range(20_000).selectExpr(*key_exprs, *measure_exprs).write.parquet(panel_dir)
    return spark.read.parquet(panel_dir)


def get_max_task_share(df):
    partition_sizes = Counter(
        partition_id
        for *_, partition_id in to_tuples(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("plan", PER_COUNTRY_SERIES, ids=lambda plan: plan.__name__)
def test_country_series_partition_count_scales_with_input_size(
    even_panel, monkeypatch, plan
):
    assert get_max_task_share(plan(even_panel)) < 0.2
    monkeypatch.setattr(
        sizes, "_MAX_INPUT_BYTES_PER_TASK", sizes.input_bytes(even_panel) // 40
    )
    assert get_max_task_share(plan(even_panel)) < 0.05


@pytest.mark.parametrize("plan", PER_COUNTRY_SERIES, ids=lambda plan: plan.__name__)
def test_skewed_country_does_not_affect_results_or_partition_balance(
    spark, even_panel, plan
):
    duplicates_df = (
        even_panel.where("country_code = '7'").crossJoin(spark.range(3_000)).drop("id")
    )
    actual = plan(even_panel.unionByName(duplicates_df))
    assert_rows_equal(actual, to_tuples(plan(even_panel)))
    assert get_max_task_share(actual) < 0.2


def test_unknown_input_size_falls_back_to_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "year int")
    assert sizes.memory_bound_task_count(df) == sizes.shuffle_partitions(df)


def test_country_lookup_is_not_broadcast_above_threshold(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "Broadcast" not in physical_plan(
            warehouse.country_metrics(spark, data_dir)
        )


def test_filters_do_not_reparse_response_body(spark, data_dir):
    plan = physical_plan(
        responses.flatten_records(
            responses.parse_bodies(Tables(spark, data_dir).responses)
        )
    )
    assert plan.count("from_json") == 2


def test_kpis_support_custom_grouping_and_filters(spark, odd_dir):
    metrics_df = warehouse.country_metrics(spark, odd_dir)
    by_tier = kpis.country_measures(
        marts.country_standing(metrics_df), by=["performance_tier"], where="is_latam"
    )
    expected = f"""SELECT performance_tier, count(DISTINCT country_code) AS country_count
                   FROM ({warehouse_sql.COUNTRY_SUMMARY}) WHERE is_latam GROUP BY 1"""
    assert_matches_sql(
        by_tier.select("performance_tier", "country_count"), expected, odd_dir
    )

    decade = labels.decade_label("year").alias("decade")
    by_decade = kpis.trend_measures(
        marts.global_trend(metrics_df), by=[decade], where=F.col("year") >= 2005
    )
    expected = f"""SELECT (year // 10) || '0s' AS decade, avg(world_gdp_growth_pct) AS gdp_growth_yoy
                   FROM ({warehouse_sql.GLOBAL_TREND}) WHERE year >= 2005 GROUP BY 1"""
    assert_matches_sql(
        by_decade.select("decade", "gdp_growth_yoy"), expected, odd_dir, 1e-9
    )


def test_entity_series_optionally_filters_by_country(spark, odd_dir):
    panel_df = Tables(spark, odd_dir).panel
    assert set(column(briefing.entity_series(panel_df, "ZE"), "country_code")) == {"ZE"}
    assert set(column(briefing.entity_series(panel_df), "country_code")) == set(
        column(panel_df, "country_code")
    )
