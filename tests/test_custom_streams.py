"""User functions over streams give the same rows for any batch cuts and across a restart."""

import math
import shutil
import threading
import time

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.scan import order_blocks
from keyedflow.plans import feed, readings, streams
from keyedflow.streaming.sinks import Branch, UpsertTable
from tests.compare import assert_same_rows, spark_rows
from tests.streamdata import split_table


@pytest.fixture(scope="module")
def parsed(spark, odd_dir):
    rows = feed.good_readings(spark.read.parquet(f"{odd_dir}/sensor_feed.parquet"), ("line_id", "arrived_at"))
    return sorted((r["line_id"], int(r["arrived_at"].timestamp() * 1000), r["id"], r["timestamp"], r["temperature"]) for r in rows.collect())


def run_in_parts(spark, job, odd_dir, tmp_path):
    """The job's rows after a stop and restart between files."""
    (tmp_path / "all").mkdir()
    (tmp_path / "landing").mkdir()
    parts = split_table(odd_dir, "sensor_feed", "line_id", 4, str(tmp_path / "all"))
    for stop in (2, 4):
        for path in parts[stop - 2 : stop]:
            shutil.copy2(path, tmp_path / "landing")
        found = job(spark, str(tmp_path / "landing"), out_dir=f"{tmp_path}/out", max_files_per_trigger=1)
    return spark_rows(found)


def test_reducer_that_depends_on_the_order(spark, odd_dir, parsed, tmp_path):
    states, want = {}, []
    for line_id, _, sensor, seconds, value in parsed:
        record = {"id": sensor, "timestamp": seconds, "temperature": value}
        states[sensor] = streams.half_way(states[sensor], record) if sensor in states else record
        want.append((line_id, *states[sensor].values()))
    assert_same_rows(run_in_parts(spark, streams.smoothed_temperature_job, odd_dir, tmp_path), want)


def test_accumulators_of_sessions(spark, odd_dir, parsed, tmp_path):
    want, by_sensor = [], {}
    for _, _, sensor, seconds, value in parsed:
        by_sensor.setdefault(sensor, []).append((seconds, value))
    for sensor, values in by_sensor.items():
        values.sort(key=lambda v: v[0])
        session = []
        for value in [*values, None]:
            if session and (value is None or value[0] - session[-1][0] > 10):
                want.append((sensor, session[0][0], session[-1][0], sum(v for _, v in session) / len(session)))
                session = []
            session.append(value)
    assert_same_rows(run_in_parts(spark, streams.session_average_job, odd_dir, tmp_path), want)


def test_readings_come_from_a_full_cache_so_that_lines_are_read_once(spark, odd_dir, tmp_path):
    stored = lambda: {rdd.id(): (rdd.numCachedPartitions(), rdd.numPartitions()) for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
    before, found = stored(), []
    branch = Branch(lambda batch, batch_id: found.extend(parts for rdd, parts in stored().items() if rdd not in before), lambda spark: None)
    streams._run_feed(streams._parsed_feed(spark, odd_dir, None), [branch], str(tmp_path), None)
    assert len(found) == 1 and found[0][0] == found[0][1]


def test_silences_across_batches_and_a_restart(spark, odd_dir, parsed, tmp_path):
    arrived_at = spark.read.parquet(f"{odd_dir}/sensor_feed.parquet").agg(F.max("arrived_at")).first()[0]
    end, by_sensor, want = int(arrived_at.timestamp() * 1000), {}, []
    for _, arrived, sensor, _, _ in parsed:
        by_sensor.setdefault(sensor, []).append(arrived)
    for sensor, times in by_sensor.items():
        times.sort()
        want += [(sensor, a, b) for a, b in zip(times, times[1:]) if b - a > 3_600_000]
        want += [(sensor, times[-1], None)] if end - times[-1] > 3_600_000 else []
    assert any(back for *_, back in want) and any(back is None for *_, back in want)
    millis = lambda time: time and int(time.timestamp() * 1000)
    found = run_in_parts(spark, streams.silent_sensors_job, odd_dir, tmp_path)
    assert_same_rows([(sensor, millis(since), millis(back)) for sensor, since, back in found], want)


def window_counts(parsed, seconds):
    counts = {}
    for _, arrived, sensor, _, _ in parsed:
        key = (seconds, sensor, arrived - arrived % (seconds * 1000) + seconds * 1000)
        counts[key] = counts.get(key, 0) + 1
    return [(*key, n) for key, n in counts.items()]


def test_two_branches_of_one_stream(spark, odd_dir, parsed, tmp_path):
    found = run_in_parts(spark, streams.window_branches_job, odd_dir, tmp_path)
    assert_same_rows(found, window_counts(parsed, 2) + window_counts(parsed, 10))


def test_windows_are_only_added_up_if_lines_came_late(spark, odd_dir, parsed, tmp_path):
    first, last = split_table(odd_dir, "sensor_feed", "line_id", 2, str(tmp_path))
    for name, paths, adds_up in (("in_order", (first, last), False), ("reversed", (last, first), True)):
        (tmp_path / name).mkdir()
        for path in paths:
            shutil.copy(path, tmp_path / name)
            found = streams.window_branches_job(spark, str(tmp_path / name), out_dir=f"{tmp_path}/{name}_out")
        assert ("Aggregate" in found._jdf.queryExecution().optimizedPlan().toString()) == adds_up
        assert_same_rows(spark_rows(found), window_counts(parsed, 2) + window_counts(parsed, 10))


def test_no_line_is_lost_when_files_come_out_of_order(spark, odd_dir, parsed, tmp_path):
    first, last = split_table(odd_dir, "sensor_feed", "line_id", 2, str(tmp_path))
    (tmp_path / "landing").mkdir()
    for path in (last, first):
        shutil.copy(path, tmp_path / "landing")
        found = streams.window_count_job(spark, str(tmp_path / "landing"), out_dir=f"{tmp_path}/out")
    assert_same_rows(spark_rows(found), [row[1:] for row in window_counts(parsed, 10)])


def test_two_streams_of_different_records(spark, odd_dir, tmp_path):
    table = readings.connect_comap(spark, odd_dir).select("seq", "id", "temperature", "status")
    source = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
    high = F.coalesce((F.col("temperature") > 30) & ~F.isnan("temperature"), F.lit(False))
    for _, part in enumerate((F.col("seq") % 2 == 0, F.col("seq") % 2 == 1)):
        source.where(high & part).select("seq", "id", "temperature").write.mode("append").parquet(f"{tmp_path}/warnings")
        source.where(~high & part).select("seq", "id", "timestamp", "temperature").write.mode("append").parquet(f"{tmp_path}/readings")
        found = streams.connect_streams(spark, f"{tmp_path}/warnings", f"{tmp_path}/readings", f"{tmp_path}/out", 1)
    assert_same_rows(spark_rows(found), spark_rows(table))


def test_a_job_keeps_running_until_it_is_stopped(spark, odd_dir, tmp_path):
    found = []
    run = lambda: found.append(streams.stream_route_union(spark, odd_dir, f"{tmp_path}/out", every="1 second").count())
    thread = threading.Thread(target=run)
    thread.start()
    deadline = time.time() + 120
    while time.time() < deadline and not any(q.lastProgress and q.lastProgress["batchId"] >= 0 and q.lastProgress["numInputRows"] == 0 for q in spark.streams.active):
        assert thread.is_alive()
        time.sleep(0.5)
    for query in spark.streams.active:
        query.stop()
    thread.join(60)
    assert found == [2 * spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").count()]


def test_a_small_batch_touches_few_buckets_of_a_large_table(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, n long").schema
    table = UpsertTable(f"{tmp_path}/table", ["id"], schema, bucket_bytes=20_000)
    for batch in range(3):
        table.write_batch(spark.range(batch * 40_000, (batch + 1) * 40_000).select("id", F.lit(0).cast("long").alias("n")), batch)
    buckets = table._version(spark)["buckets"]
    assert buckets > 20
    table.write_batch(spark.createDataFrame([(7, 1), (200_000, 1)], schema), 3)
    version = table._version(spark)
    assert version["buckets"] >= buckets
    table.write_batch(spark.createDataFrame([(7, 2)], schema), 4)
    changed = [name for name, _ in table._version(spark)["folders"].values() if name.startswith("4-")]
    assert len(changed) == 1
    assert table.read(spark).count() == 120_001 and table.read(spark).where("id = 7").first()["n"] == 2
    assert [r["n"] for r in table.read_for(spark.createDataFrame([(7,), (-1,)], "id long"), 4).collect()] == [1]


def test_blocks_hold_equal_rows_whatever_one_value_is(spark):
    rows = spark.range(1000).union(spark.range(10**15, 10**15 + 1))
    sizes = [r["count"] for r in rows.groupBy(order_blocks(rows, "id", 100)).count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 150
    many = spark.range(0, 4000)
    found = many.select("id", order_blocks(many, "id", 5).alias("b")).orderBy("id").collect()
    assert all(a["b"] <= b["b"] for a, b in zip(found, found[1:])) and len({r["b"] for r in found}) > 500
    assert math.isclose(sum(1 for _ in found), 4000)
