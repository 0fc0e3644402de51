"""Streaming jobs equal their batch twins, however batches are cut, across a restart."""

import math
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import reference_sql, streams
from keyedflow.plans.catalog import BATCH_JOBS
from keyedflow.plans.feed import bad_lines
from keyedflow.streaming import sinks
from keyedflow.streaming.sinks import BatchTable, LastBatchTable, UpsertTable
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.streamdata import split_table

READINGS_CASES = [
    ("stream_rolling_max_by", "rolling_max_by"),
    ("stream_rolling_reduce", "rolling_reduce"),
    ("stream_count_window_avg", "count_window_avg"),
    ("stream_route_union", "union_routes"),
    ("stream_fan_out_routes", "fan_out_routes"),
    ("stream_tumbling_count_2s", "tumbling_count_2s"),
    ("stream_tumbling_count_10s", "tumbling_apply_10s"),
    ("stream_sliding_count", "sliding_count_15s_5s"),
    ("stream_session_count", "session_count_10s"),
]


@pytest.fixture(scope="module")
def readings_parts(odd_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_table(odd_dir, "sensor_readings", "seq", 2, folder)
    return folder


@pytest.mark.parametrize("stream_name,batch_name", [
    ("stream_rolling_max_by", "rolling_max_by"),
    ("stream_count_window_avg", "count_window_avg"),
    ("stream_session_count", "session_count_10s"),
])
def test_restart_resumes_without_loss_or_repeats(spark, odd_dir, stream_name, batch_name):
    full = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = split_table(odd_dir, "sensor_readings", "seq", 3, full)
    live = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "job")
    job = getattr(streams, stream_name)
    for p in paths[:2]:
        shutil.copy2(p, live)
    job(spark, live, out_dir=out_dir, max_files_per_trigger=1)
    for p in paths[2:]:
        shutil.copy2(p, live)
    got = job(spark, live, out_dir=out_dir, max_files_per_trigger=1)
    _, want = duckdb_rows(odd_dir, reference_sql(batch_name))
    assert_same_rows(spark_rows(got), want, stream_name)


@pytest.fixture(scope="module")
def lines_parts(odd_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_table(odd_dir, "text_lines", "line_id", 3, folder)
    return folder


@pytest.fixture(scope="module")
def feed_parts(odd_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_table(odd_dir, "sensor_feed", "line_id", 3, folder)
    return folder


def test_split_merge_job_emits_each_parsed_line_twice(spark, odd_dir, feed_parts):
    parsed = BATCH_JOBS["parse_readings"](spark, odd_dir)
    got = streams.split_merge_job(spark, feed_parts, max_files_per_trigger=1)
    assert got.count() == 2 * parsed.count()
    assert got.where("route = 'all'").select("line_id").distinct().count() == parsed.count()
    routed = {row["line_id"]: row["route"] for row in got.where("route != 'all'").collect()}
    high = lambda t: t > 30 and not math.isnan(t)
    assert routed == {line_id: "high" if high(value) else "low" for line_id, _, _, value in spark_rows(parsed)}


def test_window_count_job_emits_every_window_once(spark, odd_dir, feed_parts):
    parsed = BATCH_JOBS["parse_readings"](spark, odd_dir).join(
        spark.read.parquet(f"{odd_dir}/sensor_feed.parquet").select("line_id", "arrived_at"), "line_id"
    )
    start = F.unix_micros("arrived_at") - F.pmod(F.unix_micros("arrived_at"), F.lit(10_000_000))
    want = (
        parsed.groupBy("id", ((start + 10_000_000) / 1000).cast("long").alias("window_end"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    got = streams.window_count_job(spark, feed_parts, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(want), "window_count_job")


def test_window_count_job_goes_on_after_a_restart(spark, odd_dir, tmp_path):
    parts = split_table(odd_dir, "sensor_feed", "line_id", 2, str(tmp_path))
    first, out = tmp_path / "landing", f"{tmp_path}/out"
    first.mkdir()
    whole = spark_rows(streams.window_count_job(spark, str(tmp_path)))
    for path in parts:
        shutil.copy(path, first)
        got = spark_rows(streams.window_count_job(spark, str(first), out_dir=out))
    assert_same_rows(got, whole, "window_count_job after a restart")
    assert_same_rows(spark_rows(streams.window_count_job(spark, str(first), out_dir=out)), whole, "window_count_job without new lines")


def test_streams_read_tables_stored_as_folders(spark, odd_dir, tmp_path):
    table = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/full/sensor_readings.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/empty/sensor_readings.parquet")
    for job in (streams.stream_route_union, streams.stream_latest_upsert):
        assert_same_rows(spark_rows(job(spark, f"{tmp_path}/full")), spark_rows(job(spark, odd_dir)), job.__name__)
        assert job(spark, f"{tmp_path}/empty").count() == 0


def test_ingest_feed_job_lands_every_line_once(spark, odd_dir, feed_parts):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")
    got = streams.ingest_feed_job(spark, feed_parts, out_dir=out_dir, max_files_per_trigger=1)
    quarantined = BatchTable(f"{out_dir}/quarantine", bad_lines(spark.read.parquet(f"{odd_dir}/sensor_feed.parquet")).schema).read(spark)
    total = spark.read.parquet(f"{odd_dir}/sensor_feed.parquet").count()
    assert got.count() + quarantined.count() == total
    assert got.select("line_id").union(quarantined.select("line_id")).distinct().count() == total
    want = BATCH_JOBS["parse_readings"](spark, odd_dir)
    assert_same_rows(spark_rows(got.select("line_id", "id", "timestamp", "temperature")), spark_rows(want), "ingest")


READING = "seq long, id string, timestamp long, temperature double, arrived_at timestamp"


def _deliver(spark, landing, number, times, first_seq):
    rows = [(first_seq + n, "s", time, 1.0, None) for n, time in enumerate(times)]
    spark.createDataFrame(rows, READING).coalesce(1).write.parquet(f"{landing}/sensor_readings-{number}.parquet")


def test_exactly_once_readings_job_leaves_out_a_second_delivery(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for number, (times, first_seq, total) in enumerate([([1, 2, None], 0, 3), ([1, 2, None], 0, 3), ([None, 4], 2, 4)]):
        _deliver(spark, landing, number, times, first_seq)
        got = spark_rows(streams.exactly_once_readings_job(spark, landing, out_dir=out))
        assert sorted(row[0] for row in got) == list(range(total))


def test_windows_accept_late_rows_up_to_the_bound_only(spark, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for number, times in enumerate([[100, 1000], [105, 945, 2000], [3000]]):
        _deliver(spark, landing, number, times, 10 * number)
        got = streams.stream_late_drop_windows(spark, landing, out_dir=out)
    # When 105 arrives, time has passed 940; 945 is late but within the minute.
    assert_same_rows(spark_rows(got), [("s", start, start + 10, 1) for start in (100, 940, 1000, 2000)])


def test_wall_clock_windows_count_every_reading_while_the_job_runs(spark, odd_dir):
    before = time.time()
    got = streams.stream_wall_clock_windows(spark, odd_dir).withColumn("start", F.unix_seconds("window_start")).collect()
    assert sum(row["count"] for row in got) == spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").count()
    assert all(row["start"] % 10 == 0 and before - 10 <= row["start"] <= time.time() for row in got)


def test_warning_episodes_job_equals_a_plain_walk(spark, odd_dir, feed_parts):
    want, current = [], {}
    for line_id, sensor, _, value in sorted(spark_rows(BATCH_JOBS["parse_readings"](spark, odd_dir))):
        episode = current.get(sensor)
        if value > 30 and not math.isnan(value):
            first, n, top = episode or (line_id, 0, -math.inf)
            current[sensor] = (first, n + 1, max(top, value))
            last_of = current.setdefault(("last", sensor), {})
            last_of["id"] = line_id
        elif episode:
            want.append((sensor, episode[0], current[("last", sensor)]["id"], *episode[1:], True))
            del current[sensor]
    want += [(k, e[0], current[("last", k)]["id"], *e[1:], False) for k, e in current.items() if isinstance(k, str)]
    got = streams.warning_episodes_job(spark, feed_parts, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), want, "warning_episodes_job")


def test_upsert_table_replaces_rows_and_removes_old_folders(spark, tmp_path):
    schema = "id string, n long"
    table = UpsertTable(f"{tmp_path}/table", ["id"], spark.createDataFrame([], schema).schema, bucket_bytes=1000)
    for batch in range(6):
        table.write_batch(spark.createDataFrame([("a", batch), (f"b{batch}", batch)], schema), batch)
    want = [("a", 5), *((f"b{n}", n) for n in range(6))]
    assert_same_rows(spark_rows(table.read(spark)), want)
    table.write_batch(spark.createDataFrame([("a", 5), ("b5", 5)], schema), 5)  # a replay
    assert_same_rows(spark_rows(UpsertTable(table.path, ["id"], table.schema).read(spark)), want)
    again = UpsertTable(table.path, ["id"], table.schema)
    for batch in range(5):
        table.write_batch(spark.createDataFrame([("a", 5), ("b5", 5)], schema), 5)
        assert_same_rows(spark_rows(again.read(spark)), want)
    table.write_batch(spark.createDataFrame([("a", 6)], schema), 6)
    assert_same_rows(spark_rows(again.read(spark)), [("a", 6), *want[1:]])
    assert len(list((tmp_path / "table" / "data").glob("*"))) <= 12
    assert len(list((tmp_path / "table" / "versions").glob("*.json"))) <= 8


def test_append_table_merges_its_batches_and_counts_a_replay_once(spark, tmp_path):
    schema = spark.createDataFrame([], "n long").schema
    of = lambda n: spark.createDataFrame([(n,)], schema)
    table = BatchTable(f"{tmp_path}/table", schema, merge_every=4)
    for batch in range(10):
        table.write_batch(of(batch), batch)
        table.write_batch(of(batch), batch)  # a replay
        assert_same_rows(spark_rows(table.read(spark)), [(n,) for n in range(batch + 1)])
        assert_same_rows(spark_rows(table.read_batch(spark, batch)), [(batch,)])
    restarted = BatchTable(table.path, schema, merge_every=4)
    for batch in range(9, 14):
        restarted.write_batch(of(batch), batch)
        assert_same_rows(spark_rows(restarted.read(spark)), [(n,) for n in range(max(batch + 1, 10))])
    assert len(restarted._current(spark)) == 5  # three merged folders and two batches
    assert len(list((tmp_path / "table").glob("batches=[0-3]-*"))) == 1


def test_append_table_leaves_large_files_as_they_are(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "n long").schema
    table = BatchTable(f"{tmp_path}/table", schema, merge_every=2)
    for batch in range(9):
        monkeypatch.setattr(sinks, "FILE_BYTES", 1 if batch < 5 else 1 << 20)
        table.write_batch(spark.createDataFrame([(batch,)], schema), batch)
        assert_same_rows(spark_rows(table.read(spark)), [(n,) for n in range(batch + 1)])
    assert sorted(table._current(spark)) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 5), (6, 7), (8, 8)]


def test_table_of_the_last_batch_can_be_replayed_and_stays_small(spark, tmp_path):
    schema = spark.createDataFrame([], "n long").schema
    table = LastBatchTable(f"{tmp_path}/table", schema)
    assert table.read(spark).count() == 0
    for batch in (0, 1, 2, 2, 5, 5):  # numbers may be left out
        before = spark_rows(table.read(spark, batch))
        assert before == [({1: 0, 2: 1, 5: 2}[batch],)] if batch else before == []
        table.write_batch(spark.createDataFrame([(batch,)], schema), batch)
        assert_same_rows(spark_rows(table.read(spark)), [(batch,)])
    assert len(list((tmp_path / "table").glob("*"))) == 4


def test_sessions_joined_by_a_late_reading_leave_a_deleted_row(spark, tmp_path):
    readings = lambda times: spark.createDataFrame(
        [(n, "s", t, 1.0, None) for n, t in enumerate(times)], "seq long, id string, timestamp long, temperature double, arrived_at timestamp"
    )
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for number, times in enumerate([[100, 115, 200], [107, 195]]):
        readings(times).write.parquet(f"{landing}/sensor_readings-{number}.parquet")
        got = streams.stream_session_count(spark, landing, out_dir=out)
    assert_same_rows(spark_rows(got), [("s", 100, 125, 3), ("s", 195, 210, 2)])
    schema = spark.createDataFrame([], "id string, session_start long, session_end long, count long, deleted boolean").schema
    stored = UpsertTable(f"{out}/table", ["id", "session_start"], schema).read(spark)
    assert_same_rows(spark_rows(stored.where("deleted").select("session_start")), [(115,), (200,)])
