import csv
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from macropanel.plans import ingest
from macropanel.queries import feed
from macropanel.sources import files, responses, scratch
from macropanel.sources.tables import SCHEMAS, Tables, read_with_fallback
from macropanel.sources.warehouse import Warehouse
from tests.helpers import assert_rows_equal, column, make_df, settings, to_tuples
from tests.odd_tables import START_TIME, body, record

# Synthetic strings that a naive CSV or database round trip would corrupt.
EDGE_CASE_STRINGS = [
    *(None, "", " ", "NA", "null", " outer ", "#\u00e9", "e\u0301"),
    *('a "b", c', '"', '""', "back\\", '\\"', "x\ny", "x\r\ny", "x\ry"),
]


def create_parsed_responses_df(spark, raw_responses):
    rows = [
        (index, START_TIME, "GDP", status, text)
        for index, (status, text) in enumerate(raw_responses)
    ]
    return responses.parse_bodies(make_df(spark, rows, SCHEMAS["api_responses"]))


def test_failed_responses_are_classified_by_reason(spark):
    # The malformed response bodies are synthetic.
    valid_body = body(record("AA", "Alpha", "2020", 1.5))
    outcomes = {
        (200, valid_body): "has_records",
        (200, f"\n {valid_body} \n"): "has_records",
        (None, valid_body): "timeout",
        (503, valid_body): "error_status",
        (200, None): "empty_body",
        (200, ""): "empty_body",
        (200, "<html>"): "not_a_json_array",
        (200, '{"notice": 1}'): "not_a_json_array",
        (200, valid_body[:-1]): "not_a_json_array",
        (200, valid_body + "]"): "not_a_json_array",
        (200, valid_body + " junk"): "not_a_json_array",
        (200, valid_body + ',["end of body"]] junk'): "not_a_json_array",
        (200, f"{valid_body},{valid_body}"): "not_a_json_array",
        (200, valid_body.replace('"', "'")): "not_a_json_array",
        (200, "[{}]"): "no_record_list",
        (200, "[{}, null]"): "no_record_list",
        (200, '[{}, {"date": "2020"}]'): "no_record_list",
        (200, '[{}, "[{}]"]'): "no_record_list",
        (200, body({}, 7)): "malformed_records",
        (200, body({}, None)): "malformed_records",
        (200, body()): "empty_record_list",
    }
    parsed_df = create_parsed_responses_df(spark, outcomes)
    assert column(parsed_df.orderBy("response_id"), "outcome") == list(
        outcomes.values()
    )
    assert sorted(column(responses.flatten_records(parsed_df), "response_id")) == [0, 1]


def test_missing_or_invalid_record_fields_become_null(spark):
    valid_record = record("AA", 'É "x"\n', "2020", " 2.5 ")
    records = [
        valid_record,
        {"country": "AA", "value": True},
        {},
        {"value": -1e-3, "extra": []},
    ]
    payloads = [
        json.dumps([None, records, "extra"], **options)
        for options in ({}, {"indent": 1, "ensure_ascii": False})
    ]
    actual = responses.flatten_records(
        create_parsed_responses_df(spark, [(200, text) for text in payloads])
    )
    expected = [
        (0, "AA", 'É "x"\n', "2020", 2.5),
        (1, *[None] * 4),
        (2, *[None] * 4),
        (3, None, None, None, -0.001),
    ]
    assert_rows_equal(actual.drop("response_id", "indicator_code"), expected * 2)


def test_response_outcomes_account_for_every_response(spark, odd_dir):
    counts = dict(to_tuples(feed.response_outcomes(spark, odd_dir)))
    assert sum(counts.values()) == Tables(spark, odd_dir).responses.count()
    assert counts["has_records"] == len(
        set(column(feed.parse_responses(spark, odd_dir), "response_id"))
    )


def test_batches_are_unioned_by_column_name(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    full_df = tables.observations
    reordered_df = full_df.filter("record_id >= 200").select(*reversed(full_df.columns))
    batches = [
        full_df.filter("record_id < 200"),
        full_df.select("record_id").limit(0),
        reordered_df,
    ]
    expected, actual = (
        ingest.clean_observations(dfs, tables.catalog, tables.countries)
        for dfs in ([full_df], batches)
    )
    assert_rows_equal(actual, to_tuples(expected))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_is_lossless(spark, tmp_path, single_file):
    rows = [
        (text, value, text)
        for text in EDGE_CASE_STRINGS
        for value in (None, 20941871088482.06, 0.1 + 0.2)
    ]
    source_df = make_df(spark, rows, "first string, x double, last string")
    stored_df = files.write_csv(source_df, str(tmp_path / "out"), single_file)
    assert_rows_equal(stored_df, rows)
    assert stored_df.count() == len(rows)
    part_files = list(tmp_path.glob("out/*.csv"))
    assert (len(part_files) == 1) == single_file
    with part_files[0].open(encoding="utf-8", newline="") as csv_file:
        header, *csv_rows = csv.reader(csv_file)
    assert header == ["first", "x", "last"]
    assert all(
        first == last and first in EDGE_CASE_STRINGS for first, _, last in csv_rows
    )


def test_parquet_overwrite_removes_stale_partitions(spark, tmp_path):
    out = str(tmp_path / "out")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        files.write_parquet(
            make_df(spark, [(2000, "a")], "year int, x string"), out, ["year"]
        )
        stored_df = files.write_parquet(
            make_df(spark, [(2001, "b")], "year int, x string"), out, ["year"]
        )
    assert to_tuples(stored_df) == [(2001, "b")]
    assert files.glob_paths(spark, out, "year=*") == ["year=2001"]


def test_fallback_is_used_only_when_provided_and_primary_fails(
    spark, odd_dir, tmp_path
):
    def read_existing():
        return Tables(spark, odd_dir).panel

    def read_missing():
        return Tables(spark, str(tmp_path)).panel

    assert read_with_fallback(read_existing, read_missing)[1] == "primary"
    assert read_with_fallback(read_missing, read_existing)[1] == "fallback"
    with pytest.raises(AnalysisException):
        read_with_fallback(read_missing)


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    def open_warehouse():
        return Warehouse(spark, str(tmp_path))

    assert not open_warehouse().has_table("numbers")
    with pytest.raises(LookupError):
        open_warehouse().read("numbers")
    open_warehouse().publish_table("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        open_warehouse().publish_table(
            "numbers",
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
        )
    assert open_warehouse().read("numbers").count() == 3
    open_warehouse().publish_table("numbers", spark.range(5))
    assert (
        open_warehouse().read("numbers").count() == spark.table("numbers").count() == 5
    )


def test_catalog_points_to_current_table_version(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), database="reporting")
    for row_count in (2, 4):
        warehouse.publish_table("numbers", spark.range(row_count))
        assert spark.table("reporting.numbers").count() == row_count
    with pytest.raises(ValueError, match="other columns"):
        warehouse.publish_table("numbers", spark.range(1).toDF("renamed"))
    assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 4


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = scratch.materialize(session.range(4))
    assert materialized_df.count() == 4
    assert all(
        Path(uri.removeprefix("file:")).is_relative_to(tmp_path)
        for uri in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(cluster_session, "work")
