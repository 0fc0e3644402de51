"""Rolling operators against a plain Python fold on random keys, ties, NaN and nulls."""

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import medians, rolling, windows
from keyedflow.operators.scan import row_numbers
from keyedflow.streaming import operators as streaming

SCHEMA = "seq long, id string, timestamp long, temperature double"


def _random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    # Made-up readings: one hot key, a few small ones, tied and special values.
    keys = ["hot"] * 6 + ["a", "b", "c"]
    values = [1.0, 2.0, 2.0, 3.5, -0.0, 0.0, float("nan"), float("inf"), float("-inf"), None]
    rows, seq = [], 0
    for _ in range(n):
        seq += rng.randint(1, 3)
        row = (seq, rng.choice(keys), rng.choice([None, rng.randint(0, 500)]), rng.choice(values))
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # an exact copy, same seq
    return rows


def _rank(t):
    if t is None:
        return (0, 0.0, 0)
    if t != t:
        return (1, math.inf, 2)
    return (1, t, 1 if (t == 0 and math.copysign(1, t) > 0) else 0)


def _fold_max_by(rows):
    best, out = {}, {}
    for seq, k, ts, t in sorted(rows, key=lambda r: r[0]):
        cur = best.get(k)
        if cur is None or _rank(t) > _rank(cur[1]):
            best[k] = (ts, t)
        out[seq] = best[k]
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if a != a:
        return b != b
    return a == b and math.copysign(1, a) == math.copysign(1, b)


@pytest.mark.parametrize("seed,block", [(1, None), (2, 40), (3, 7), (4, 1)])
def test_rolling_max_by_matches_fold(spark, seed, block):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = rolling.rolling_max_by(df, "id", "seq", "temperature", ["id", "timestamp", "temperature"], rows_per_block=block)
    want = _fold_max_by(rows)
    for r in got.collect():
        ts, t = want[r["seq"]]
        assert r["timestamp"] == ts and _same(r["temperature"], t), (r, ts, t)


@pytest.mark.parametrize("seed,block", [(5, None), (6, 13)])
def test_rolling_reduce_and_count_window_match_fold(spark, seed, block):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["seq"]: r["temperature"] for r in rolling.rolling_reduce(df, "id", "seq", "temperature", [], rows_per_block=block).collect()}
    best = {}
    for seq, k, _, t in sorted(rows, key=lambda r: r[0]):
        if t is not None and (k not in best or _rank(t) > _rank(best[k])):
            best[k] = t
        assert _same(got[seq], best.get(k)), (seq, got[seq], best.get(k))

    numbered = row_numbers(df, ["id"], "seq", "n", block=F.floor(F.col("seq") / 50) if block else None)
    cw = windows.count_window(numbered, ["id"], "n", 10, 2, [("avg", F.avg("temperature"))], rows_per_block=block or 1000)
    got_cw = {(r["id"], r["n"]): r["avg"] for r in cw.collect()}
    per_key = {}
    for _, k, _, t in sorted(rows, key=lambda r: r[0]):
        per_key.setdefault(k, []).append(t)
    for k, vals in per_key.items():
        for n in range(2, len(vals) + 1, 2):
            frame = [v for v in vals[max(0, n - 10):n] if v is not None]
            want = (math.fsum(frame) if all(v == v and not math.isinf(v) for v in frame) else sum(frame)) / len(frame) if frame else None
            g = got_cw[(k, n)]
            if want is None or want != want:
                assert _same(g, want), (k, n, g, want)
            else:
                assert g == pytest.approx(want, rel=1e-12, abs=1e-12), (k, n, g, want)
        assert (k, len(vals) + 1) not in got_cw


@pytest.mark.parametrize("seed", range(2))
def test_outliers_match_plain_medians(spark, seed):
    rng = random.Random(seed)
    rows = {r[0]: r for r in _random_rows(seed)}
    # Made-up readings close together, so that many values share the range that holds the median.
    for seq in range(10_000, 10_400):
        rows[seq] = (seq, rng.choice(["hot", "close"]), None, 20 + rng.choice([0.0001, 0.01, 5.0]) * rng.random())
    rows[20_000] = (20_000, "only NaN", 1, float("nan"))
    finite = {}
    for _, k, _, t in rows.values():
        if t is not None and math.isfinite(t):
            finite.setdefault(k, []).append(t)
    usual = {k: median(ts) for k, ts in finite.items()}
    spread = {k: median(abs(t - usual[k]) for t in ts) for k, ts in finite.items()}
    want = {
        (seq, k, ts, str(t), usual.get(k))
        for seq, k, ts, t in rows.values()
        if t is not None and (not math.isfinite(t) or round(abs(t - usual[k]), 6) > round(5 * spread[k], 6))
    }
    df = spark.createDataFrame([*rows.values(), *_random_rows(seed)], SCHEMA)
    got = medians.outliers(df, "seq", "id", "temperature", 5).select("seq", "id", "timestamp", "temperature", "usual").collect()
    assert len(got) == len(want) > 100
    assert {(r["seq"], r["id"], r["timestamp"], str(r["temperature"]), r["usual"]) for r in got} == want


@pytest.mark.parametrize("block", [None, 40])
def test_streamed_rolling_max_by_reads_each_batch_a_few_times(spark, tmp_path, block):
    rows = [(seq, k if seq % 7 else None, ts, t) for seq, k, ts, t in _random_rows(5)]
    reads, want, found = spark.sparkContext.accumulator(0), {}, None

    def counted(row):
        reads.add(1)
        return row

    cut = next(i for i in range(300, len(rows)) if rows[i][0] != rows[i - 1][0])
    for batch_id, part in enumerate((rows[:cut], rows[cut:])):
        batch = spark.createDataFrame(spark.sparkContext.parallelize(part, 3).map(counted), SCHEMA)
        found = found or streaming.rolling_max_by(batch, str(tmp_path), "id", "seq", rows_per_block=block)
        before = reads.value
        found.fold(batch, batch_id)
        # Counted, cut into blocks, summed up and scanned; later batches also look up their keys' state.
        assert reads.value - before <= (3 + bool(block) + 2 * batch_id) * len(part)
        # Null keys have no state: they begin anew in each batch.
        want |= _fold_max_by([row for row in part if row[1] is None])
    want = _fold_max_by([row for row in rows if row[1] is not None]) | want
    got = found.read(spark).collect()
    assert len(got) == len(rows)
    for r in got:
        ts, t = want[r["seq"]]
        assert r["timestamp"] == ts and _same(r["temperature"], t), (r, ts, t)


@pytest.mark.parametrize("block_width", [1, 7, 600])
def test_sessions_match_a_walk_and_read_their_rows_once(spark, block_width):
    rng = random.Random(block_width)
    rows = [(rng.choice(["hot", "hot", "a", "b", "", None]), rng.choice([None, -(2**40), *range(-1500, 1500, 3)])) for _ in range(700)]
    df = spark.createDataFrame([*rows, *rows[:50]], "id string, t long")
    want, last = [], {}
    for key, t in sorted((row for row in [*rows, *rows[:50]] if None not in row)):
        if key not in last or t - last[key][2] > 10:
            last[key] = [key, t, t, 0]
            want.append(last[key])
        last[key][2:4] = t, last[key][3] + 1
    found = windows.sessions(df, "id", F.col("t"), 10, block_width)
    assert sorted(map(tuple, found.collect())) == sorted((key, start, end + 10, n) for key, start, end, n in want)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
