"""Tests for job outputs and job behavior on reruns, validation failures and interrupted writes."""

import csv
import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macropanel import cli
from macropanel.jobs import batch, build, publishing, reports
from macropanel.operators.declarations import Declaration
from macropanel.plans import marts, quality
from macropanel.queries import analytics_sql, warehouse
from macropanel.sources import files
from macropanel.sources.tables import PANEL_TABLE, Tables
from macropanel.sources.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import assert_rows_equal, column, run_sql, to_tuples
from tests.odd_tables import START_TIME, body, record

VALID_PANEL_ROWS = [
    (code, name, year, 1e9 * year, 5000.0 + year, 2.5, 6.0, 1e6)
    for code, name in (("CO", "Coralia"), ("FL", "Flatland"))
    for year in range(2010, 2024)
]


def list_directory_names(path):
    return {child.name for child in path.iterdir()}


def make_gdp_responses(*values):
    records = [
        record("CO", "Coralia", str(2020 + index), value)
        for index, value in enumerate(values)
    ]
    return [(1, START_TIME, "GDP", 200, body(*records))]


def test_marts_are_built_only_from_valid_input(spark, tmp_path):
    out = tmp_path / "out"
    valid_dir, invalid_dir = (
        odd_tables.write(tmp_path / str(gdp), api_responses=make_gdp_responses(5, gdp))
        for gdp in (6, -6)
    )
    assert build.ingest_and_build_job(spark, valid_dir, str(out), build=False).isEmpty()
    assert list_directory_names(out) == {PANEL_TABLE}

    built_df = build.ingest_and_build_job(spark, valid_dir, str(out))
    rejected_df = build.ingest_and_build_job(spark, invalid_dir, str(out))
    assert list_directory_names(out) == {
        PANEL_TABLE,
        "country_summary",
        "global_trend",
        "cohort_comparison",
    }
    assert rejected_df.isEmpty()
    assert rejected_df.dtypes == built_df.dtypes
    assert column(
        Warehouse(spark, str(out)).read("country_summary"), "latest_gdp_usd"
    ) == [6]


def test_rejected_snapshot_refresh_preserves_existing_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    valid_dir = odd_tables.write(
        tmp_path / "sound", economic_indicators=VALID_PANEL_ROWS
    )
    first_run = publishing.snapshot_refresh_job(
        spark, valid_dir, out, start_year="2020"
    )
    expected_counts = {
        "country_profile": 2,
        "yearly_profile": 4,
        "latest_year_ranking": 2,
        "zscore_flags": 8,
    }
    assert (
        dict(to_tuples(first_run.select("snapshot", "stored_rows"))) == expected_counts
    )

    second_run = publishing.snapshot_refresh_job(spark, odd_dir, out, start_year="")
    assert set(column(second_run.filter("refreshed"), "snapshot")) == {
        "yearly_profile",
        "zscore_flags",
    }
    assert Warehouse(spark, out).read("country_profile").count() == 2
    assert Warehouse(spark, out).read("yearly_profile").count() == 24


def test_failed_schema_validation_preserves_existing_table(spark, odd_dir, tmp_path):
    out = tmp_path / "out"
    valid_dir = odd_tables.write(
        tmp_path / "sound", economic_indicators=VALID_PANEL_ROWS
    )
    for input_dir in (valid_dir, odd_dir):
        publishing.schema_gate(spark, input_dir, str(out))
    assert list_directory_names(out) == {
        "country_metrics",
        "country_summary",
        "global_trend",
    }
    assert Warehouse(spark, str(out)).read("country_metrics").count() == len(
        VALID_PANEL_ROWS
    )


def test_both_metrics_versions_are_readable_across_sessions(spark, odd_dir, tmp_path):
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    publishing.versioned_publish_job(writer_session, odd_dir, str(tmp_path))
    publishing.restore_views(
        Warehouse(reader_session, str(tmp_path)),
        Tables(reader_session, odd_dir).countries,
    )
    for session in (writer_session, reader_session):
        column_counts = [
            len(session.table(f"country_metrics{version}").columns)
            for version in ("_v1", "_v2", "")
        ]
        assert column_counts == [11, 12, 12]
    assert_rows_equal(
        reader_session.table("report_global_trend"),
        to_tuples(writer_session.table("report_global_trend")),
    )


def test_contract_violation_blocks_downstream_models(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(quality, "METRICS", Declaration("something_else int"))
    published = column(publishing.versioned_publish_job(spark, odd_dir), "model")
    assert set(published) == {"quarantine", "country_metrics_v1"}


def test_analytics_batch_writes_every_output(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "macropanel"):
        outputs = {
            row.output_name: row
            for row in batch.analytics_batch_job(
                spark, odd_dir, str(tmp_path)
            ).collect()
        }
    assert set(outputs) == list_directory_names(tmp_path)
    assert (
        sorted(row.stage for row in outputs.values())
        == ["analysis"] * 6 + ["export"] * 3 + ["learning"] * 3
    )
    assert all(
        fragment in caplog.text for fragment in ("silhouette", "rmse", "'year': 2023")
    )
    statements = {name: getattr(analytics_sql, name.upper(), None) for name in outputs}
    for name, statement in statements.items():
        if statement:
            assert (outputs[name].row_count, outputs[name].column_count) == run_sql(
                statement, odd_dir
            ).shape
    assert outputs["country_clusters"].row_count == len(
        run_sql(analytics_sql.STANDARDIZED_FEATURES, odd_dir)
    )


REPORT_TABLES = {
    "distribution_report_job": "distribution_summary indicator_histogram indicator_density qq_fit normality_test",
    "variability_report_job": "outlier_rates box_stats country_density iqr_sigma_flags coefficient_of_variation",
    "correlation_report_job": "correlations pair_density linear_fit regression_band",
    "control_chart_job": "control_signals imr_chart control_bands nelson_rules ewma_chart",
    "capability_dashboard_job": (
        "process_capability capability_curve sigma_scorecard pct_change_series"
        " inflation_matrix log_correlation_matrix ewma_chart"
    ),
}


@pytest.mark.parametrize("job", REPORT_TABLES)
def test_report_jobs_write_expected_tables(spark, odd_dir, tmp_path, job):
    getattr(reports, job)(spark, odd_dir, str(tmp_path))
    assert list_directory_names(tmp_path) == set(REPORT_TABLES[job].split())
    assert all(
        len(run_sql(f"FROM '{table}/*.parquet'", odd_dir))
        for table in tmp_path.iterdir()
    )


def test_weekly_report_runs_from_cli(spark, odd_dir, tmp_path, capsys):
    out = str(tmp_path)
    cli.main(
        [
            "weekly_report_job",
            "--data-dir",
            odd_dir,
            "--output-dir",
            out,
            "--spotlight-code",
            "GA",
            "--save",
            out,
        ]
    )
    assert list_directory_names(tmp_path) == {
        "weekly_figures",
        "spotlight_series",
        "economic_indicators_csv",
        "weekly_report_job",
    }
    assert set(column(spark.read.parquet(f"{out}/spotlight_series"), "year")) == {
        2001,
        2004,
        2020,
    }
    assert capsys.readouterr().out.count("N/A") == 3


@pytest.mark.parametrize("write", [files.write_parquet, files.write_csv])
def test_failed_export_preserves_existing_files(spark, tmp_path, write):
    export_dir = tmp_path / "export"
    write(spark.range(3), str(export_dir))
    existing_files = list_directory_names(export_dir)
    with pytest.raises(PySparkException):
        write(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
            str(export_dir),
        )
    assert list_directory_names(export_dir) == existing_files
    assert write(spark.range(5), str(export_dir)).count() == 5


def test_validated_model_is_computed_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(10).mapInArrow(count_rows, "id long")
    assert publishing.gate(
        Warehouse(spark, str(tmp_path)), "counted", df, Declaration(key=["id"])
    ).complies
    assert row_counter.value == 10


def test_publish_does_not_replace_caller_temp_view(spark, tmp_path):
    session = spark.newSession()
    session.range(2).createTempView(PANEL_TABLE)
    assert (
        Warehouse(session, str(tmp_path))
        .publish_table(PANEL_TABLE, session.range(7))
        .count()
        == 7
    )
    assert session.table(PANEL_TABLE).count() == 2


def test_other_sessions_read_report_views_from_catalog(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    valid_dir = odd_tables.write(
        tmp_path / "sound", economic_indicators=VALID_PANEL_ROWS
    )
    for input_dir in (odd_dir, valid_dir):
        publishing.versioned_publish_job(
            spark.newSession(), input_dir, out, database="layers"
        )
    reader_session = spark.newSession()
    for view in (
        warehouse.report_country_summary,
        warehouse.report_global_trend,
        warehouse.country_metrics,
    ):
        assert_rows_equal(
            reader_session.table(f"layers.{view.__name__}"),
            to_tuples(view(spark, valid_dir)),
        )


def test_queries_on_stored_marts_do_not_read_panel(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    missing_dir = str(tmp_path / "missing")
    warehouse.country_summary(spark, odd_dir, out)
    warehouse.global_trend(spark, odd_dir, out)
    for query in (
        warehouse.country_kpis,
        warehouse.trend_kpis,
        warehouse.tier_tradeoffs,
    ):
        assert_rows_equal(
            query(spark, missing_dir, warehouse_dir=out),
            to_tuples(query(spark, odd_dir)),
        )
    by_cohort = warehouse.country_kpis(
        spark, missing_dir, by=["is_latam"], warehouse_dir=out
    )
    assert sorted(column(by_cohort, "dimension_value")) == ["all", "false", "true"]


def test_weekly_report_reads_metrics_from_snapshots(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    valid_dir = odd_tables.write(
        tmp_path / "sound", economic_indicators=VALID_PANEL_ROWS
    )
    publishing.snapshot_refresh_job(spark, valid_dir, out)
    snapshot_report_df = reports.weekly_report_job(spark, odd_dir, snapshot_dir=out)
    assert_rows_equal(
        snapshot_report_df, to_tuples(reports.weekly_report_job(spark, valid_dir))
    )


def test_quality_report_detects_duplicates_from_rank_join(spark, tmp_path, monkeypatch):
    def get_failed_models():
        return set(
            column(
                warehouse.quality_report(spark, valid_dir).filter(
                    F.lower("status") == "fail"
                ),
                "model",
            )
        )

    valid_dir = odd_tables.write(tmp_path, economic_indicators=VALID_PANEL_ROWS)
    with_ranks = marts.with_ranks
    assert "country_summary" not in get_failed_models()
    monkeypatch.setattr(
        marts,
        "with_ranks",
        lambda df, *args, **kwargs: with_ranks(df.union(df), *args, **kwargs),
    )
    assert "country_summary" in get_failed_models()
