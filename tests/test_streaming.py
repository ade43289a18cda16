import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from macropanel.sources.tables import SCHEMAS
from macropanel.streaming import feeds, feeds_sql
from macropanel.streaming.sinks import KeyedTable, RecordLog
from tests import odd_tables
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    column,
    make_df,
    write_input_file,
    settings,
)
from tests.odd_tables import START_TIME

STREAMS = [
    (feeds.stream_ingest_panel, "api_responses", odd_tables.responses),
    (feeds.stream_latest_revision, "observations", odd_tables.observations),
    (feeds.stream_daily_feed_health, "observations", odd_tables.observations),
    (feeds.stream_spec_breaches, "observations", odd_tables.observations),
]


@pytest.mark.parametrize(
    ("stream", "table", "rows"),
    STREAMS,
    ids=[stream.__name__ for stream, *_ in STREAMS],
)
def test_late_batches_restarts_and_a_crash_change_nothing(
    spark, tmp_path, monkeypatch, stream, table, rows
):
    newest_first = rows()[::-1]
    source = odd_tables.write(tmp_path / "in", **{table: newest_first[::3]})
    out = str(tmp_path / "out")
    stream(spark, source, out)

    run = feeds._run

    def crash_once_written(incoming, folder, on_batch, every):
        def write_then_fail(batch, batch_id):
            on_batch(batch, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        run(incoming, folder, write_then_fail, every)

    write_input_file(
        tmp_path / "in" / f"{table}.parquet",
        make_arrow_table(newest_first[1::3], SCHEMAS[table]),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(feeds, "_run", crash_once_written)
        stream(spark, source, out)

    write_input_file(
        tmp_path / "in" / f"{table}.parquet",
        make_arrow_table(newest_first[2::3], SCHEMAS[table]),
    )
    for _ in range(2):
        assert_matches_sql(
            stream(spark, source, out),
            getattr(feeds_sql, stream.__name__.upper()),
            source,
        )


def test_with_an_interval_the_stream_keeps_following_the_folder(spark, tmp_path):
    first, second = (
        (record_id, START_TIME, "PRICES", "CO", "Coralia", "2020", "55")
        for record_id in (1, 2)
    )
    source = odd_tables.write(tmp_path / "in", observations=[first])
    out = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        following = pool.submit(
            feeds.stream_spec_breaches, spark, source, out, every="100 milliseconds"
        )
        while not (spark.streams.active or following.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_file(
                tmp_path / "in" / "observations.parquet",
                make_arrow_table([first, second], SCHEMAS["observations"]),
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(column(following.result(), "record_id")) == [1, 2]


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


def test_folding_keeps_the_table_and_removes_only_this_runs_files(spark, tmp_path):
    schema = "key int, a int, b int"

    def opened():
        return KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=1)

    assert opened().read().isEmpty()
    opened().upsert(make_df(spark, [(0, 0, 7)], schema), 0)
    from_earlier_run = list_parquet_files(tmp_path)
    table = opened()
    for batch_id in (1, 1, 2, 3, 4):
        table.upsert(
            make_df(spark, [(0, batch_id, None), (batch_id, 1, 1)], schema), batch_id
        )
    assert_rows_equal(
        opened().read(), [(0, 4, 7), *((key, 1, 1) for key in (1, 2, 3, 4))]
    )
    assert from_earlier_run < list_parquet_files(tmp_path)
    assert not (tmp_path / "batch-000000001").exists()


def test_a_small_batch_leaves_stored_buckets_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key long, value long", ["key"], buckets=4)
    table.upsert(spark.range(400).selectExpr("id AS key", "id AS value"), 0)
    base = list_parquet_files(tmp_path)
    for batch_id in (1, 2, 3):
        table.upsert(make_df(spark, [(7, -batch_id)], "key long, value long"), batch_id)
    assert base < list_parquet_files(tmp_path)
    assert {
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path) - base
    } == {1}
    assert sorted(len(layers) > 1 for layers in table.layers.manifest().values()) == [
        False,
        False,
        False,
        True,
    ]
    assert_rows_equal(
        table.read(), [(key, -3 if key == 7 else key) for key in range(400)]
    )


def test_a_batch_reads_only_the_days_that_it_has_records_of(
    spark, tmp_path, monkeypatch
):
    def records(*ids):
        return make_df(
            spark,
            [
                (record_id, START_TIME + timedelta(days=record_id // 100))
                for record_id in ids
            ],
            schema,
        )

    def tracked(layers):
        rows = read(layers)
        days_read.update(
            int(file.split("bucket=")[1].split("/")[0]) - first_day
            for file in rows.inputFiles()
        )
        return rows

    schema = "record_id long, fetched_at timestamp"
    first_day = START_TIME.timestamp() // 86_400
    log = RecordLog(spark, str(tmp_path), StructType.fromDDL(schema))
    read, days_read = log.layers.read, set()
    monkeypatch.setattr(log.layers, "read", tracked)
    for day in range(10):
        days_read.clear()
        log.append_unseen(records(100 * day + 50, 100 * day + 50, 0, day), day)
        assert days_read <= {0}
        assert sorted(column(log.added_by(day), "record_id")) == [day, 100 * day + 50]
    assert log.read().count() == 20
    assert len(log.layers.manifest()[first_day]) <= 4


def test_unlisted_countries_never_enter_the_state(as_if_huge, odd_dir, tmp_path):
    stored = feeds.stream_latest_revision(as_if_huge, odd_dir, str(tmp_path))
    assert_matches_sql(stored, feeds_sql.STREAM_LATEST_REVISION, odd_dir)
    with settings(as_if_huge, feeds._STATE_SETTINGS):
        state = as_if_huge.read.format("statestore").load(
            f"{tmp_path}/latest_revisions/_progress"
        )
        assert state.count() == stored.count()
