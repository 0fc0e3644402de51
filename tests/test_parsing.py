"""The line parser against an independent, plain-Python reading of the same rules."""

import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.render import reading_text
from keyedflow.operators import routing
from keyedflow.plans import feed, readings, streams

DOUBLE = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
)
CONTROL = "".join(chr(i) for i in range(33))


def python_parse(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return ("too_few_fields", None, None, None)
    body = fields[1]
    sign = 1
    if body[:1] in ("+", "-"):
        sign = -1 if body[0] == "-" else 1
        body = body[1:]
    if not body or not all(ord(c) < 0x10000 and unicodedata.category(c) == "Nd" for c in body):
        return ("bad_timestamp", None, None, None)
    ts = sign * int("".join(str(unicodedata.decimal(c)) for c in body))
    if not -(2**63) <= ts < 2**63:
        return ("bad_timestamp", None, None, None)
    text = fields[2].strip(CONTROL)
    if not DOUBLE.fullmatch(text):
        return ("bad_temperature", None, None, None)
    if "x" in text.lower():
        value = float.fromhex(text.rstrip("fFdD"))
    else:
        value = float(text.rstrip("fFdD") if not text.endswith("Infinity") else text)
    return (None, fields[0], ts, value)


# Made-up raw lines covering each rule's edges.
EDGE_LINES = [
    "sensor_1,1547718199,35.8", "a,1,2.5,extra", "a,1", "a,x,2.5", "a,1.0,2.5", "", ",,,", "a,1,2.5,",
    "a,1,,", "a,+12,-3e2", "a,-0,.5", "a,１２３,1.", "a,12 ,1", "a, 12,1", "a,1, 30.4 \r", "a,1,30.4\r\r",
    "a,1,NaN", "a,1,-Infinity", "a,1,inf", "a,1,0x1.8p1", "a,1,1e400", "a,1,30.4f", "a,1,30,4",
    "a,99999999999999999999,1", "a,-9223372036854775808,1", "a,9223372036854775808,1", " a ,1,2",
    "a;1;2", "a,1,n/a", "a,1,30.4C", "a,1,+", "a,+,1", "a,1,\t7\x0b",
]


def parsed(df):
    """What the two jobs make of each line: (reason, id, timestamp, temperature)."""
    df = df.select("line_id", "line", *(c if c in df.columns else F.lit(None).alias(c) for c in ("arrived_at", "source")))
    good = {r["line_id"]: (None, r["id"], r["timestamp"], r["temperature"]) for r in feed.good_readings(df).collect()}
    bad = {r["line_id"]: (r["reason"], None, None, None) for r in feed.bad_lines(df).collect()}
    assert not good.keys() & bad.keys()
    return good | bad


def test_quarantine_table_holds_the_bad_lines(spark, odd_dir, tmp_path):
    path = f"{tmp_path}/quarantine"
    returned = feed.quarantine_bad_lines(spark, odd_dir, path).collect()
    lines = {r["line_id"]: r for r in spark.read.parquet(f"{odd_dir}/sensor_feed.parquet").collect()}
    wanted = {i: python_parse(r["line"])[0] for i, r in lines.items() if python_parse(r["line"])[0]}
    assert {r["line_id"]: r["reason"] for r in spark.read.parquet(path).collect()} == wanted
    assert all((r["line"], r["source"], r["arrived_at"]) == tuple(lines[r["line_id"]][c] for c in ("line", "source", "arrived_at")) for r in returned)


def test_parser_matches_plain_python_on_edges(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EDGE_LINES)], "line_id long, line string")
    got = parsed(df)
    for i, line in enumerate(EDGE_LINES):
        want = python_parse(line)
        g = got[i]
        assert g[0] == want[0], (line, g, want)
        if want[0] is None:
            assert g[1:3] == want[1:3], (line, g, want)
            assert (g[3] != g[3] and want[3] != want[3]) or g[3] == want[3], (line, g, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_plain_python_on_feed(spark, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    raw = spark.read.parquet(f"{path}/sensor_feed.parquet")
    got = parsed(raw)
    for r in raw.collect():
        want = python_parse(r["line"])
        g = got[r["line_id"]]
        assert g[0] == want[0], (r["line"], g, want)
        if want[0] is None:
            assert g[1:3] == want[1:3] and ((g[3] != g[3] and want[3] != want[3]) or g[3] == want[3]), (r["line"], g, want)


def test_strict_parse_fails_on_a_bad_line_even_when_pruned(spark):
    df = spark.createDataFrame([(1, "a,1,2.5"), (2, "bad")], "line_id long, line string")
    with pytest.raises(ValueError, match="bad sensor line 2"):
        feed.strict_readings(df).select("id").limit(1)
    good = spark.createDataFrame([(1, "a,1,2.5")], "line_id long, line string")
    assert feed.strict_readings(good).count() == 1


def java_double_text(v):
    """Java's Double.toString with shortest round-trip digits."""
    if v is None:
        return "null"
    if v != v:
        return "NaN"
    if v in (float("inf"), float("-inf")):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if str(v).startswith("-") else "0.0"
    from decimal import Decimal

    sign = "-" if v < 0 else ""
    digits, exp = Decimal(repr(abs(v))).normalize().as_tuple()[1:]
    ds = "".join(map(str, digits))
    point = len(ds) + exp
    if 1e-3 <= abs(v) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{ds}"
        if point >= len(ds):
            return f"{sign}{ds}{'0' * (point - len(ds))}.0"
        return f"{sign}{ds[:point]}.{ds[point:]}"
    mant = ds[0] + "." + (ds[1:] or "0")
    return f"{sign}{mant}E{point - 1}"


def test_render_matches_java_number_text(spark):
    # Made-up temperatures covering the plain and scientific ranges.
    vals = [30.0, 35.85, -40.0, 85.0, 0.001, 0.0001, 1e7, 9999999.0, 2.5e-4, 123456.789, -0.0, 8.41e21, -2e23, 1.2345678901234567e-9, None, float("nan"), float("-inf")]
    df = spark.createDataFrame([(i, "s", 1, v) for i, v in enumerate(vals)], "seq long, id string, ts long, t double")
    got = dict(df.select("seq", reading_text(F.col("id"), F.col("ts"), F.col("t")).alias("x")).collect())
    for i, v in enumerate(vals):
        assert got[i] == f"SensorReading{{id='s', timestamp=1, temperature={java_double_text(v)}}}"


def test_gateway_quality_and_per_gateway_maximum(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/sensor_feed.parquet").orderBy("line_id").collect()
    seen, want = set(), {}
    for r in lines:
        reason = python_parse(r["line"])[0] or "good"
        row = want.setdefault((r["source"], r["arrived_at"].replace(minute=0, second=0, microsecond=0)), Counter())
        row.update(["lines", reason] + ["resent"] * ((r["source"], r["line"]) in seen))
        seen.add((r["source"], r["line"]))
    got = feed.gateway_quality_job(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert all(r[c] == want[r["source"], r["hour"]][c] for c in r.asDict() if c not in ("source", "hour"))
    best, rows = {}, {r["line_id"]: r for r in feed.rolling_max_by_per_source(spark, odd_dir, 500).collect()}
    rank = lambda v: (v != v, 0 if v != v else v, not str(v).startswith("-"))
    for r in lines:
        reason, name, timestamp, value = python_parse(r["line"])
        if reason:
            assert r["line_id"] not in rows
            continue
        key = r["source"], name
        if key not in best or rank(value) > rank(best[key][1]):
            best[key] = timestamp, value
        g = rows[r["line_id"]]
        assert (g["source"], g["id"], g["timestamp"], str(g["temperature"])) == (*key, best[key][0], str(best[key][1]))


def test_printed_and_written_readings(spark, odd_dir):
    """The text jobs against plain Python over the whole readings table."""
    rows = {r["seq"]: r for r in spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").collect()}
    text = lambda r: f"SensorReading{{id='{r['id']}', timestamp={java_double_text(None) if r['timestamp'] is None else r['timestamp']}, temperature={java_double_text(r['temperature'])}}}"
    high = lambda r: r["temperature"] is not None and r["temperature"] > 30
    printed = {(r["seq"], r["route"]): r["line"] for r in readings.print_routes_labelled(spark, odd_dir).collect()}
    want = {(i, route): f"{route}> {text(r)}" for i, r in rows.items() for route in ("high" if high(r) else "low", "all")}
    assert printed == want
    back = {r["seq"]: r for r in readings.readings_text_roundtrip(spark, odd_dir).collect()}
    whole = {i for i, r in rows.items() if r["timestamp"] is not None and r["temperature"] is not None and "," not in r["id"]}
    assert back.keys() == whole
    assert all(tuple(map(str, back[i])) == tuple(map(str, (i, *(rows[i][c] for c in back[i].asDict() if c != "seq")))) for i in whole)


def test_connecting_and_joining_the_routes_by_hand(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").select("seq", "id", "temperature")
    high, low = routing.select_high(df), routing.select_low(df)
    assert sorted(r["seq"] for r in routing.union_all(high, low).collect()) == sorted(r["seq"] for r in df.collect())
    warned = [F.col("seq"), F.col("id"), F.col("temperature"), F.lit("high temp warning").alias("status")]
    by_hand = routing.connect_comap(high, low, warned, [F.col("seq"), F.col("id"), F.lit("normal").alias("status")])
    assert sorted(map(str, by_hand.collect())) == sorted(map(str, routing.comap_by_route(df).collect()))
