"""Small sample inputs (word-count lines, sensor readings) and tokenizer, parser and window edge cases."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.tokenize import tokens
from keyedflow.operators import custom, rolling, routing, windows, wordcount
from keyedflow.operators.scan import row_numbers
from keyedflow.sources.collections import from_collection, from_elements

# Made-up lines for this test: "kettle" three times, "tea" twice, five other words once.
LINES = ["kettle on the stove", "tea ! kettle", "", "tea", "kettle cold"]

# Readings of four sensors; the first one has four.
SENSOR = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3),
    (6, "sensor_1", 1547718210, 32.8),
    (7, "sensor_1", 1547718219, 39.2),
]
SENSOR_SCHEMA = "seq long, id string, timestamp long, temperature double"


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_word_count_sample(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "line_id long, line string")
    toks = wordcount.tokenize(lines)
    assert toks.count() == 11
    counts = dict(_rows(wordcount.word_count(toks), "word", "count"))
    assert counts == {"kettle": 3, "tea": 2, "": 1, "on": 1, "the": 1, "stove": 1, "!": 1, "cold": 1}
    running = wordcount.running_word_count(toks, rows_per_block=None)
    assert [c for _, c in _rows(running.where("word = 'kettle'"), "line_id", "count")] == [1, 2, 3]


@pytest.mark.parametrize(
    "line,expected",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), ("   ", []), ("a\tb", ["a\tb"])],
)
def test_tokenizer_edges(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(tokens(F.col("line")).alias("t")).first()["t"]
    assert got == expected


def test_rolling_samples(spark):
    df = spark.createDataFrame(SENSOR, SENSOR_SCHEMA)
    max_by = rolling.rolling_max_by(df, "id", "seq", "temperature", ["id", "timestamp", "temperature"], rows_per_block=2)
    reduce = rolling.rolling_reduce(df, "id", "seq", "temperature", ["timestamp"], rows_per_block=2)
    got_max = {s: (t, v) for s, _, t, v in _rows(max_by, "seq", "id", "timestamp", "temperature")}
    got_red = {s: (t, v) for s, _, t, v in _rows(reduce, "seq", "id", "timestamp", "temperature")}
    assert got_max[6] == (1547718207, 36.3)
    assert got_red[6] == (1547718210, 36.3)
    assert got_max[7] == (1547718219, 39.2) and got_red[1] == (1547718199, 35.8)


def test_max_by_keeps_earlier_on_ties_and_reduce_takes_last_timestamp(spark):
    df = spark.createDataFrame([(1, "k", 100, 5.0), (2, "k", 110, 5.0), (3, "k", 121, 4.0)], SENSOR_SCHEMA)
    got = _rows(rolling.rolling_max_by(df, "id", "seq", "temperature", ["id", "timestamp", "temperature"]), "seq", "timestamp", "temperature")
    assert got == [(1, 100, 5.0), (2, 100, 5.0), (3, 100, 5.0)]
    df2 = spark.createDataFrame([(1, "k", 200, 1.0), (2, "k", 100, 0.5)], SENSOR_SCHEMA)
    got2 = _rows(rolling.rolling_reduce(df2, "id", "seq", "temperature", ["timestamp"]), "seq", "timestamp", "temperature")
    assert got2 == [(1, 200, 1.0), (2, 100, 1.0)]


def test_max_by_orders_special_values(spark):
    # Made-up readings covering null, -0.0, 0.0, +Infinity and NaN.
    vals = [None, -0.0, 0.0, -0.0, float("inf"), 7.0, float("nan"), float("inf")]
    df = spark.createDataFrame([(i + 1, "k", i, v) for i, v in enumerate(vals)], SENSOR_SCHEMA)
    got = _rows(rolling.rolling_max_by(df, "id", "seq", "temperature", ["id", "timestamp", "temperature"], rows_per_block=3), "seq", "timestamp", "temperature")
    ts = [t for _, t, _ in got]
    assert ts == [0, 1, 2, 2, 4, 4, 6, 6]
    assert math.copysign(1.0, got[2][2]) == 1.0


def test_split_routes_and_union(spark):
    df = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 2, 30.01), (3, "a", 3, float("nan")), (4, "a", 4, None)], SENSOR_SCHEMA)
    tags = dict(_rows(routing.split_tags(df), "seq", "tags"))
    assert tags == {1: ["low"], 2: ["high"], 3: ["low"], 4: ["low"]}
    sample = spark.createDataFrame(SENSOR, SENSOR_SCHEMA)
    assert routing.select_high(sample).count() == 5
    assert routing.union_routes(sample).count() == 14
    comap = _rows(routing.comap_by_route(sample), "seq", "temperature", "status")
    assert sum(1 for r in comap if r[2] == "normal" and r[1] is None) == 2


def _windows_of(rows):
    return sorted((s - 1547718000, e - 1547718000, c) for _, s, e, c in rows)


def test_time_windows_on_sample(spark):
    df = spark.createDataFrame(SENSOR, SENSOR_SCHEMA)
    tumbling = windows.tumbling(df, "id", F.col("timestamp"), 10, [F.count(F.lit(1)).alias("count")])
    s1 = sorted((s - 1547718000, c) for i, s, c in _rows(tumbling, "id", "window_start", "count") if i == "sensor_1")
    assert s1 == [(190, 1), (200, 1), (210, 2)]
    sliding = windows.sliding_counts(df, "id", F.col("timestamp"), 15, 5)
    s1 = sorted((s - 1547718000, c) for i, s, c in _rows(sliding, "id", "window_start", "count") if i == "sensor_1")
    assert s1 == [(185, 1), (190, 1), (195, 2), (200, 2), (205, 3), (210, 2), (215, 1)]
    sessions = windows.sessions(df, "id", F.col("timestamp"), 10, block_width=7)
    s1 = _windows_of([r for r in _rows(sessions, "id", "session_start", "session_end", "count") if r[0] == "sensor_1"])
    assert s1 == [(199, 229, 4)]


def test_session_gap_edges(spark):
    df = spark.createDataFrame([(1, "k", 100, 1.0), (2, "k", 110, 1.0), (3, "k", 121, 1.0)], SENSOR_SCHEMA)
    got = _rows(windows.sessions(df, "id", F.col("timestamp"), 10, block_width=3), "session_start", "session_end", "count")
    assert got == [(100, 120, 2), (121, 131, 1)]


def test_count_window_sample_and_edges(spark):
    df = spark.createDataFrame(SENSOR, SENSOR_SCHEMA)
    numbered = row_numbers(df, ["id"], "seq", "n")
    got = _rows(windows.count_window(numbered, ["id"], "n", 10, 2, [("avg", F.avg("temperature"))], keep=["seq"]), "id", "n", "avg")
    assert [(i, n) for i, n, _ in got] == [("sensor_1", 2), ("sensor_1", 4)]
    assert got[0][2] == pytest.approx(36.05) and got[1][2] == pytest.approx(36.025)
    ones = spark.createDataFrame([(i, "k", i, float(i)) for i in range(1, 14)], SENSOR_SCHEMA)
    numbered = row_numbers(ones, ["id"], "seq", "n")
    got = _rows(windows.count_window(numbered, ["id"], "n", 10, 2, [("avg", F.avg("temperature"))], rows_per_block=4), "n", "avg")
    assert [a for _, a in got] == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_collection_and_element_sources(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.LongType()), T.StructField("temperature", T.DoubleType())])
    df = from_collection(spark, [r[1:] for r in SENSOR[:4]], schema)
    assert _rows(df, "seq", "id")[0] == (0, "sensor_1") and df.count() == 4
    ints = from_elements(spark, 1, 2, 3, 4, 5, 6)
    assert _rows(ints, "seq", "value") == [(i, i + 1) for i in range(6)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], SENSOR_SCHEMA)
    out = rolling.rolling_max_by(empty, "id", "seq", "temperature", ["id", "timestamp", "temperature"])
    assert out.count() == 0 and out.columns == ["seq", "id", "timestamp", "temperature"]


def test_sessions_of_a_hot_key_spread_over_blocks_despite_a_reset_clock(spark):
    times = [5, *range(1_709_500_000, 1_709_520_000, 4)]
    df = spark.createDataFrame([("hot", t) for t in times], "id string, timestamp long")
    got = _rows(windows.sessions(df, "id", F.col("timestamp"), 10), "session_start", "session_end", "count")
    assert got == [(5, 15, 1), (1_709_500_000, 1_709_520_006, 5000)]
    assert len({t // windows.SESSION_BLOCK for t in times}) > 30


def test_python_operators_keep_large_numbers_and_odd_slides(spark):
    large = 2**53 + 1
    rows = [(k, "a", large + k if k % 3 else None, float(k)) for k in range(1, 25)]
    df = spark.createDataFrame(rows, SENSOR_SCHEMA)
    latest = custom.reduce_records(df, "id", "seq", lambda old, new: new, ["timestamp"])
    assert _rows(latest.where("timestamp is not null"), "seq", "timestamp") == [(k, t) for k, _, t, _ in rows if t]
    numbered = row_numbers(df, ["id"], "seq")
    mean = custom.Accumulator(lambda: (0.0, 0), lambda a, v: (a[0] + v, a[1] + 1), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a: a[0] / a[1])
    own = custom.aggregate_count_window(numbered, "id", "n", "temperature", 10, 3, mean, "avg", T.DoubleType(), ["timestamp"])
    builtin = windows.count_window(numbered, ["id"], "n", 10, 3, [("avg", F.avg("temperature"))], keep=["timestamp"])
    key = lambda r: r[0]
    assert sorted(map(tuple, own.select("n", "avg", "timestamp").collect()), key=key) == sorted(map(tuple, builtin.select("n", "avg", "timestamp").collect()), key=key)
