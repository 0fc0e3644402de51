"""Streaming jobs: the tables replayed as streams of Parquet files.

Each job reads its input folder as a stream, runs until all available input
is processed, and returns what its sink holds.  With ``every``, an interval such
as ``"10 seconds"``, it looks for new input that often and runs until its query
is stopped.  Output and
checkpoint live in ``out_dir`` (a fresh folder below ``spark.checkpoint.dir``
by default); running a job again with the same ``out_dir`` resumes from its
checkpoint and adds only the new input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators import routing, wordcount
from keyedflow.operators.custom import Accumulator, map_records
from keyedflow.operators.windows import epoch_micros
from keyedflow.plans.feed import good_readings, with_outcome
from keyedflow.plans.readings import AVERAGE
from keyedflow.session import prepare, work_dir
from keyedflow.sources import tables
from keyedflow.sources.text import numbered_lines, read_text_folder, with_file_name
from keyedflow.streaming import custom
from keyedflow.streaming import operators as ops
from keyedflow.streaming.sinks import BatchTable, Branch, UpsertTable, available_now, run_branches, run_to_files

READING_COLS = ["seq", "id", "timestamp", "temperature"]
# Counts of windows are stored by the hour, so that closed windows aren't written again.
HOUR = "window_start div 3600"


def _readings_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    prepare(spark)
    return tables.read_table_stream(spark, tables_dir, "sensor_readings", max_files)


def _base(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, name)


def _upserted(counts: DataFrame, base: str, keys: list[str], every: str | None, near: str | None = None) -> DataFrame:
    """Keep a table of the newest row of each key of a streaming aggregate; return it when the input is used up."""
    table = UpsertTable(f"{base}/table", keys, counts.schema, near)
    available_now(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), f"{base}/checkpoint", every)
    return table.read(counts.sparkSession)


def _run(stream: DataFrame, branch: Branch, base: str, every: str | None) -> DataFrame:
    run_branches(stream, [branch], f"{base}/checkpoint", every)
    return branch.read(stream.sparkSession)


# ------------------------------------------------------------ rolling values

def stream_rolling_max_by(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Hottest reading so far per sensor, one row per reading, kept in keyed state."""
    base = _base(spark, "stream_rolling_max_by", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    return _run(src.select(*READING_COLS), ops.rolling_max_by(src, base, "id", "seq"), base, every).select(*READING_COLS)


def stream_rolling_reduce(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Running maximum per sensor with each reading's own timestamp, one row per reading."""
    base = _base(spark, "stream_rolling_reduce", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    return _run(src, ops.rolling_reduce(src, base, "id", "seq"), base, every).select(*READING_COLS)


def stream_latest_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """A table with one row per sensor: its latest running maximum, upserted per batch."""
    base = _base(spark, "stream_latest_upsert", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    latest = _run(src, ops.latest_reduce(src, base, "id", "seq"), base, every)
    return latest.select("id", F.col("seq").alias("last_seq"), "timestamp", "temperature")


def stream_count_window_avg(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """On every 2nd reading of a sensor, the mean of its last 10 or fewer, from keyed state."""
    base = _base(spark, "stream_count_window_avg", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    means = _run(src, ops.count_window_avg(src, base, "id", "seq"), base, every)
    return means.select("id", "n", "seq", "avg_temperature")


# ------------------------------------------------------------------ routing

def stream_route_union(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Split, select and union on a stream: every reading leaves from its route and from all."""
    base = _base(spark, "stream_route_union", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger).select(*READING_COLS)
    run_to_files(routing.union_routes(src), f"{base}/out", f"{base}/checkpoint", every=every)
    return spark.read.parquet(f"{base}/out").select(*READING_COLS, "route")


def stream_fan_out_routes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """One stream feeds two tables: ``route=high`` and ``route=low`` below one sink."""
    base = _base(spark, "stream_fan_out_routes", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger).select(*READING_COLS)
    run_to_files(routing.with_route(src), f"{base}/out", f"{base}/checkpoint", partition_by=["route"], every=every)
    return spark.read.parquet(f"{base}/out").select(*READING_COLS, "route")


# -------------------------------------------------------------- time windows

def _window_counts(src: DataFrame, size: int) -> DataFrame:
    timed = src.where(F.col("timestamp").isNotNull())
    start = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(size))
    return timed.groupBy("id", start.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))


def stream_tumbling_count_2s(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Counts per sensor and 2-second window, kept open until the stream ends (upserts)."""
    base = _base(spark, "stream_tumbling_count_2s", out_dir)
    counts = _window_counts(_readings_stream(spark, tables_dir, max_files_per_trigger), 2)
    return _upserted(counts, base, ["id", "window_start"], every, HOUR).select("id", "window_start", (F.col("window_start") + 2).alias("window_end"), "count")


def stream_tumbling_count_10s(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Counts per sensor and 10-second window with the end in epoch milliseconds (upserts)."""
    base = _base(spark, "stream_tumbling_count_10s", out_dir)
    counts = _window_counts(_readings_stream(spark, tables_dir, max_files_per_trigger), 10)
    return _upserted(counts, base, ["id", "window_start"], every, HOUR).select("id", ((F.col("window_start") + 10) * 1000).alias("window_end"), "count")


def stream_sliding_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Counts per sensor and 15-second window sliding by 5 seconds (upserts)."""
    base = _base(spark, "stream_sliding_count", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger).where(F.col("timestamp").isNotNull())
    first = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(5))
    starts = F.explode(F.array(first - 10, first - 5, first)).alias("window_start")
    counts = src.select("id", starts).groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("count"))
    return _upserted(counts, base, ["id", "window_start"], every, HOUR).select("id", "window_start", (F.col("window_start") + 15).alias("window_end"), "count")


def stream_session_count(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Counts per sensor and 10-second-gap session; late readings may join or bridge sessions.

    The table holds one live row per session after every batch.  A session that
    was joined to another, or starts earlier now, leaves a row marked deleted.
    """
    base = _base(spark, "stream_session_count", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    return _run(src, ops.session_counts(src, base, "id", "timestamp", 10), base, every)


def stream_late_drop_windows(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    lateness: str = "1 minute",
) -> DataFrame:
    """10-second event-time window counts that accept rows up to ``lateness`` behind the watermark.

    Each window is emitted once, when the watermark passes its end; rows that
    arrive later than the bound are dropped.
    """
    base = _base(spark, "stream_late_drop_windows", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger).where(F.col("timestamp").isNotNull())
    timed = src.withColumn("event_time", F.timestamp_seconds("timestamp")).withWatermark("event_time", lateness)
    counts = timed.groupBy("id", F.window("event_time", "10 seconds").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(
        "id", F.unix_seconds("w.start").alias("window_start"), F.unix_seconds("w.end").alias("window_end"), "count"
    )
    run_to_files(out, f"{base}/out", f"{base}/checkpoint", every=every)
    return spark.read.parquet(f"{base}/out").select("id", "window_start", "window_end", "count")


def stream_wall_clock_windows(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None,
    size: str = "10 seconds",
) -> DataFrame:
    """Counts per sensor and tumbling window of the wall clock while the job runs."""
    base = _base(spark, "stream_wall_clock_windows", out_dir)
    src = _readings_stream(spark, tables_dir, max_files_per_trigger)
    counts = src.groupBy("id", F.window(F.current_timestamp(), size).alias("w")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    return _upserted(counts, base, ["id", "window_start"], every, "unix_seconds(window_start) div 3600")


def connect_streams(
    spark: SparkSession,
    warnings_dir: str,
    readings_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    of_warning: Callable[[dict], tuple] = lambda w: (w["seq"], w["id"], w["temperature"], "high temp warning"),
    of_reading: Callable[[dict], tuple] = lambda r: (r["seq"], r["id"], None, "normal"),
) -> DataFrame:
    """Bring two streams of different records into one status stream, each through its own mapper.

    ``warnings_dir`` holds (seq, id, temperature), ``readings_dir`` (seq, id,
    timestamp, temperature), as folders of Parquet files.  Both streams share
    one checkpoint; either may be empty or end first.
    """
    base = _base(spark, "connect_streams", out_dir)
    prepare(spark)
    status = T.StructType().add("seq", "long").add("id", "string").add("temperature", "double").add("status", "string")
    sides = []
    for folder, names, mapper in ((warnings_dir, ["seq", "id", "temperature"], of_warning), (readings_dir, READING_COLS, of_reading)):
        reader = spark.readStream.schema(T.StructType([tables.READINGS_SCHEMA[name] for name in names]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        sides.append(map_records(reader.parquet(folder), mapper, status, names))
    run_to_files(sides[0].unionByName(sides[1]), f"{base}/out", f"{base}/checkpoint", every=every)
    return spark.read.schema(status).parquet(f"{base}/out")


# --------------------------------------------------------------- word counts

def _lines_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    prepare(spark)
    return tables.read_table_stream(spark, tables_dir, "text_lines", max_files)


def stream_word_totals(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Current total per word, upserted after every batch."""
    base = _base(spark, "stream_word_totals", out_dir)
    toks = wordcount.tokenize(_lines_stream(spark, tables_dir, max_files_per_trigger))
    return _upserted(wordcount.word_count(toks), base, ["word"], every)


def stream_word_count_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Running word count over a stream of lines: every token with its word's total so far."""
    base = _base(spark, "stream_word_count_job", out_dir)
    toks = wordcount.tokenize(_lines_stream(spark, tables_dir, max_files_per_trigger))
    return _run(toks, ops.running_word_count(toks, base), base, every).select("line_id", "pos", "word", "count")


def watch_text_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Stream the lines of text files that arrive in a folder: ``file_name, line_no, line``.

    Files must be complete when they appear, as moving them there ensures.
    """
    base = _base(spark, "watch_text_folder", out_dir)
    lines = read_text_folder(spark, folder, stream=True, max_files=max_files_per_trigger)
    table = BatchTable(f"{base}/out", T.StructType().add("file_name", "string").add("line_no", "long").add("line", "string"))
    appended = Branch(table.write_batch, table.read).of(lambda batch: with_file_name(numbered_lines(batch)))
    return _run(lines, appended, base, every)


def exactly_once_readings_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Each landed reading once, however often and in whichever batch its row is delivered.

    Keeps every ``seq`` as state, so that copies are known however late they come.
    """
    base = _base(spark, "exactly_once_readings_job", out_dir)
    once = _readings_stream(spark, tables_dir, max_files_per_trigger).dropDuplicates(["seq"])
    run_to_files(once, f"{base}/out", f"{base}/checkpoint", every=every)
    return spark.read.parquet(f"{base}/out").select(*READING_COLS, "arrived_at")


# ------------------------------------------------------------ raw feed jobs

FEED_KEYS = ("line_id", "arrived_at", "source")


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed readings, with when and from where each line came."""
    return parsed.where("reason is null").select(*FEED_KEYS, "id", "timestamp", "temperature")


def bad_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason is not null").select(*FEED_KEYS, "line", "reason")


def _parsed_feed(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    prepare(spark)
    return with_outcome(tables.read_table_stream(spark, tables_dir, "sensor_feed", max_files))


def _appended(df: DataFrame, path: str) -> Branch:
    table = BatchTable(path, df.schema)
    return Branch(table.write_batch, table.read)


def _run_feed(parsed: DataFrame, branches: list[Branch], base: str, every: str | None) -> None:
    """Parse each line once: readings go to ``branches``, bad lines to the quarantine table.

    The bad lines go first.  That is one scan, which fills the cache of the
    batch; several scans at once of a cache that isn't filled would each read
    and parse the lines.
    """
    quarantine = _appended(bad_rows(parsed), f"{base}/quarantine").of(bad_rows)
    run_branches(parsed, [quarantine, *(branch.of(good_rows) for branch in branches)], f"{base}/checkpoint", every)


def _feed_result(parsed: DataFrame, branch: Branch, base: str, every: str | None) -> DataFrame:
    _run_feed(parsed, [branch], base, every)
    return branch.read(parsed.sparkSession)


def hottest_reading_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Parse the feed as a stream; after each reading, its sensor's hottest reading so far."""
    base = _base(spark, "hottest_reading_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    branch = ops.rolling_max_by(good_rows(parsed), base, "id", "line_id")
    return _feed_result(parsed, branch, base, every).select("line_id", "id", "timestamp", "temperature")


def running_max_reduce_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Parse the feed as a stream; after each reading, its own timestamp with the maximum so far."""
    base = _base(spark, "running_max_reduce_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    branch = ops.rolling_reduce(good_rows(parsed), base, "id", "line_id")
    return _feed_result(parsed, branch, base, every).select("line_id", "id", "timestamp", "temperature")


def split_merge_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Tag parsed readings high or low, select high, low and all, and union them (one read)."""
    base = _base(spark, "split_merge_job", out_dir)
    prepare(spark)
    parsed = good_readings(tables.read_table_stream(spark, tables_dir, "sensor_feed", max_files_per_trigger))
    run_to_files(routing.union_routes(parsed), f"{base}/out", f"{base}/checkpoint", every=every)
    return spark.read.parquet(f"{base}/out").select("line_id", "id", "timestamp", "temperature", "route")


def count_window_avg_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Parse the feed as a stream; on every 2nd reading of a sensor, the mean of its last 10."""
    base = _base(spark, "count_window_avg_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    branch = ops.count_window_avg(good_rows(parsed), base, "id", "line_id")
    return _feed_result(parsed, branch, base, every).select("id", "n", "line_id", "avg_temperature")


def event_time_window_count_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Parse the feed as a stream and count readings per sensor and 10-second event-time window.

    Every reading counts, however late; a batch adds to the stored counts of its windows.
    """
    base = _base(spark, "event_time_window_count_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    counts = _window_counts(good_rows(parsed), 10)
    table = UpsertTable(f"{base}/table", ["id", "window_start"], counts.schema, HOUR, spread_by=["id", "window_start"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = _window_counts(batch, 10)
        both = fresh.unionByName(table.read_for(fresh, batch_id))
        table.write_batch(both.groupBy("id", "window_start").agg(F.sum("count").alias("count")), batch_id)

    found = _feed_result(parsed, Branch(fold, table.read), base, every)
    return found.select("id", ((F.col("window_start") + 10) * 1000).alias("window_end"), "count")


MICROS = 1_000_000


def _by_arrival(readings: DataFrame) -> DataFrame:
    return readings.withColumn("arrived", epoch_micros(F.col("arrived_at")))


def _window_end(size: int):
    return F.floor((F.col("window_start") + size * MICROS) / 1000).cast("long").alias("window_end")


def window_count_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Parse the feed as a stream and count readings per sensor and 10-second processing-time window.

    Processing time is the line's arrival time.  Each window is emitted once,
    after it closes; the end of the input closes the last ones, which go on
    counting when the job is run again.  Lines that come when their window was
    already emitted, as files read out of order bring them, add to its count.
    """
    base = _base(spark, "window_count_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)

    def collected(rows: DataFrame) -> DataFrame:
        rows = rows if "count" in rows.columns else rows.withColumn("count", F.lit(None).cast("long"))
        return rows.groupBy("id", "window_start").agg(F.sum(F.coalesce("count", F.lit(1))).cast("long").alias("count"))

    finished = lambda rows: rows.select("id", _window_end(10), "count")
    counted = custom.closing_windows(_by_arrival(good_rows(parsed)), base, "arrived", 10 * MICROS, collected, finished)
    found = _feed_result(parsed, counted.of(_by_arrival), base, every)
    return found.groupBy("id", "window_end").agg(F.sum("count").alias("count"))


COUNT = Accumulator(create=lambda: 0, add=lambda n, _: n + 1, merge=lambda a, b: a + b, result=lambda n: n)


def count_window_records(key: str, start: int, end: int, records: list[dict]):
    """A window function that emits the key, the window's end in milliseconds and its number of records."""
    yield key, end // 1000, len(records)


def window_branches_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Readings per sensor and processing-time window, of 2 and of 10 seconds, from one stream that is read once.

    The short windows are counted by a user accumulator, the long ones by a
    user function over all of a window's records.  Both branches share one
    checkpoint and go on together after a stop.
    """
    base = _base(spark, "window_branches_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    timed = _by_arrival(good_rows(parsed))
    short = custom.window_results(timed, f"{base}/short", "id", "arrived", 2 * MICROS, "line_id", COUNT, "count", T.LongType())
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("window_end", T.LongType()), T.StructField("count", T.LongType())])
    long = custom.window_records(timed, f"{base}/long", "id", "arrived", 10 * MICROS, count_window_records, schema, ["line_id"])
    _run_feed(parsed, [short.of(_by_arrival), long.of(_by_arrival)], base, every)
    names = ["id", "window_end", "count", "late"]
    rows = short.read(spark).select(F.lit(2).alias("window_seconds"), "id", _window_end(2), "count", "late")
    rows = rows.unionByName(long.read(spark).select(F.lit(10).alias("window_seconds"), *names))
    if rows.where("late").isEmpty():  # only late lines give a window a second row
        return rows.drop("late")
    return rows.groupBy("window_seconds", "id", "window_end").agg(F.sum("count").alias("count"))


def half_way(state: dict, reading: dict) -> dict:
    """A reducer: half the sum of both temperatures, or the finite one, with the newer timestamp."""
    known = [t for t in (state["temperature"], reading["temperature"]) if math.isfinite(t)]
    return {
        "id": state["id"],
        "timestamp": reading["timestamp"],
        "temperature": sum(known) / len(known) if known else reading["temperature"],
    }


def smoothed_temperature_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    reducer: Callable[[dict, dict], dict] = half_way,
) -> DataFrame:
    """Smooth each sensor's temperature while lines stream in: after each reading, the reducer's state."""
    base = _base(spark, "smoothed_temperature_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    branch = custom.reduced(good_rows(parsed), base, "id", "line_id", reducer, ["id", "timestamp", "temperature"])
    return _feed_result(parsed, branch, base, every).select("line_id", "id", "timestamp", "temperature")


def session_average_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
    accumulator: Accumulator = AVERAGE,
) -> DataFrame:
    """Mean temperature of each sensor's 10-second-gap sessions of event time, however late readings come."""
    base = _base(spark, "session_average_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    branch = custom.session_results(
        good_rows(parsed), base, "id", "timestamp", 10, "temperature", accumulator, "avg_temperature", T.DoubleType()
    )
    return _feed_result(parsed, branch, base, every)


def ingest_feed_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Turn raw lines into a typed readings table and a quarantine table, exactly once.

    Every micro-batch writes its good rows and its bad lines to a folder of
    each table; one that is replayed after a failure counts once.
    """
    base = _base(spark, "ingest_feed_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    return _feed_result(parsed, _appended(good_rows(parsed), f"{base}/readings"), base, every)


def warning_episodes_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Each sensor's episodes above 30 degrees: from the first high reading until a normal one ends it."""
    base = _base(spark, "warning_episodes_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    return _feed_result(parsed, ops.episodes_above(good_rows(parsed), base, "id", "line_id", "temperature", 30.0), base, every)


def silent_sensors_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None
) -> DataFrame:
    """Sensors that send nothing for more than an hour while the feed goes on, and when each is back.

    Only arrival counts as time.  A bad line shows that the feed goes on, but doesn't end a silence.
    """
    base = _base(spark, "silent_sensors_job", out_dir)
    parsed = _parsed_feed(spark, tables_dir, max_files_per_trigger)
    arrivals = lambda lines: lines.select(F.when(F.col("reason").isNull(), F.col("id")).alias("id"), epoch_micros(F.col("arrived_at")).alias("arrived"))
    found = ops.silences(arrivals(parsed), base, "id", "arrived", 3600 * MICROS)
    run_branches(parsed, [found.of(arrivals), _appended(bad_rows(parsed), f"{base}/quarantine").of(bad_rows)], f"{base}/checkpoint", every)
    times = (F.timestamp_micros(name).alias(name) for name in ("silent_since", "back_at"))
    return found.read(spark).select("id", *times)
