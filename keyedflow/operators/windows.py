"""Time windows and count windows over keyed records.

Time windows take an integral time column (epoch seconds, or microseconds
for timestamps via ``epoch_micros``) and sizes in the same unit.  Windows are
aligned to the epoch and half-open, so a record on a boundary belongs to the
later window, and empty windows give no row.

* ``tumbling``: one grouped aggregate on ``(key, window start)``.
* ``sliding_counts``: counts per pane (the greatest common divisor of size and
  slide) first, then each pane's count is spread over the windows holding it,
  so rows are never replicated.
* ``latest_on_grid``: each key's latest record at every point of a regular grid.
* ``sessions``: gap-based sessions, computed per (key, time block) and merged
  across block edges, so a hot key never lands in one task.
* ``count_window``: on every ``slide``-th record of a key, an aggregate over
  its last ``size`` records; keys are split into blocks of record numbers
  that carry the ``size - 1`` records before them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK

# Width of a block of session times, in the unit of the time column.
SESSION_BLOCK = 600


def epoch_micros(ts: Column) -> Column:
    """A timestamp as integral microseconds since the epoch."""
    return F.unix_micros(ts)


def window_start(t: Column, size: int) -> Column:
    """``floor(t / size) * size`` in exact integer arithmetic."""
    return t - F.pmod(t, F.lit(size).cast("long"))


def tumbling(
    df: DataFrame,
    key: str | Sequence[str],
    time: Column,
    size: int,
    aggs: Sequence[Column],
    start_name: str = "window_start",
) -> DataFrame:
    """Group each key's rows into ``[start, start + size)`` windows and aggregate.

    Rows whose time is null fall in no window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    timed = df.withColumn("_kf_t", time).where(F.col("_kf_t").isNotNull())
    return timed.groupBy(*keys, window_start(F.col("_kf_t"), size).alias(start_name)).agg(*aggs)


def sliding_counts(
    df: DataFrame,
    key: str | Sequence[str],
    time: Column,
    size: int,
    slide: int,
    start_name: str = "window_start",
    count_name: str = "count",
) -> DataFrame:
    """Count rows per key and window ``[s, s + size)`` for every ``s`` that is a multiple of ``slide``."""
    keys = [key] if isinstance(key, str) else list(key)
    pane = math.gcd(size, slide)
    panes = tumbling(df, keys, time, pane, [F.count(F.lit(1)).alias("_kf_n")], start_name="_kf_p")
    p = F.col("_kf_p")
    lo = p + F.lit(pane - size)
    first = lo - F.pmod(lo, F.lit(slide)) + F.when(F.pmod(lo, F.lit(slide)) == 0, 0).otherwise(slide)
    last = window_start(p, slide)
    starts = F.when(
        first <= last, F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))
    ).otherwise(F.array().cast("array<long>"))
    spread = panes.withColumn(start_name, F.explode(starts))
    return spread.groupBy(*keys, start_name).agg(F.sum("_kf_n").alias(count_name))


def latest_on_grid(
    df: DataFrame,
    key: str,
    time: str,
    order: str,
    values: Sequence[str],
    step: int,
    reach: int,
    point_name: str = "point",
) -> DataFrame:
    """Each key's latest record at every multiple of ``step``, if it is less than ``reach`` old.

    Among equal times the highest ``order`` wins.  Returns key, point, ``time``
    and ``values``.  Records are first reduced to the latest one before each
    point, so only those are repeated for the later points that they reach.
    """
    record = F.struct(F.col(time), F.col(order), *values)
    point = window_start(F.col(time) + (step - 1), step)
    latest = df.where(F.col(time).isNotNull()).groupBy(key, point.alias("_kf_p")).agg(F.max(record).alias("_kf_r"))
    last = F.col("_kf_r")[time] + (reach - 1)
    points = F.when(F.col("_kf_p") <= last, F.sequence("_kf_p", last, F.lit(step).cast("long")))
    spread = latest.select(key, F.explode(points).alias(point_name), "_kf_r")
    found = spread.groupBy(key, point_name).agg(F.max("_kf_r").alias("_kf_r"))
    return found.select(key, point_name, *(F.col("_kf_r")[name].alias(name) for name in (time, *values)))


def sessions(
    df: DataFrame,
    key: str,
    time: Column,
    gap: int,
    block_width: int = SESSION_BLOCK,
) -> DataFrame:
    """Gap sessions per key: ``key, session_start, session_end, count``.

    Times are sorted per key and a new session starts where a time exceeds
    the previous one by more than ``gap``; a session spans
    ``[first, last + gap)``.  Null times are left out.

    Each key's times are split into blocks of ``block_width``, which odd
    times far from the others leave as they are.  Sessions are
    found inside each block; only a block's first session can continue one
    from an earlier block, and only a block's last one can go on.  Those at the
    edges of blocks are joined in order, at most two rows per key and block.
    """
    t = "_kf_t"
    timed = df.select(F.col(key), time.alias(t)).where(F.col(key).isNotNull() & F.col(t).isNotNull())
    timed = timed.withColumn("_kf_b", F.floor(F.col(t) / block_width))

    w_in = Window.partitionBy(key, "_kf_b").orderBy(t)
    prev = F.lag(t).over(w_in)
    local = timed.withColumn(
        "_kf_brk", F.when(prev.isNull() | (F.col(t) - prev > gap), 1).otherwise(0)
    ).withColumn("_kf_is_last", F.lead(t).over(w_in).isNull()).withColumn(
        "_kf_sid", F.sum("_kf_brk").over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = local.groupBy(key, "_kf_b", "_kf_sid").agg(
        F.min(t).alias("_kf_start"), F.max(t).alias("_kf_end"), F.count(F.lit(1)).alias("_kf_n"), F.max("_kf_is_last").alias("_kf_is_last")
    )

    # A session that touches no edge of its block is whole and stands alone; null brings a key's others together.
    alone = F.when((F.col("_kf_sid") > 1) & ~F.col("_kf_is_last"), F.col("_kf_start"))
    w_edges = Window.partitionBy(key, "_kf_alone").orderBy("_kf_start")
    prev_end = F.lag("_kf_end").over(w_edges)
    joined = pieces.withColumn("_kf_alone", alone).withColumn(
        "_kf_opens", F.when(prev_end.isNull() | (F.col("_kf_start") - prev_end > gap), F.col("_kf_start"))
    )
    return (
        joined.withColumn("session_start", F.max("_kf_opens").over(w_edges.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "session_start")
        .agg(F.max("_kf_end").alias("_kf_last"), F.sum("_kf_n").alias("count"))
        .select(key, "session_start", (F.col("_kf_last") + gap).alias("session_end"), "count")
    )


def with_carried_rows(df: DataFrame, n: Column, width: int, carried: int) -> DataFrame:
    """Put rows numbered ``n`` into blocks of ``width`` (``_kf_nb``), each with the last rows of the one before.

    The ``carried`` last rows of a block appear a second time, in the next
    block and marked by ``_kf_carry``.
    """
    block = F.floor((n - 1) / width)
    place = lambda number, carry: F.struct(number.alias("_kf_nb"), F.lit(carry).alias("_kf_carry"))
    last = F.pmod(n - 1, F.lit(width)) >= width - carried
    places = F.when(last, F.array(place(block, False), place(block + 1, True))).otherwise(F.array(place(block, False)))
    return df.select("*", F.inline(places))


def count_window(
    df: DataFrame,
    keys: Sequence[str],
    n_col: str,
    size: int,
    slide: int,
    aggs: Sequence[tuple[str, Column]],
    keep: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Count windows over rows already numbered 1, 2, ... per key in ``n_col``.

    At every ``n`` divisible by ``slide``, one row with ``keys``, ``n``, the
    ``keep`` columns of the ``n``-th row and ``aggs`` evaluated over rows
    ``max(1, n - size + 1)`` to ``n``.  No window waits for ``size`` rows.
    """
    keys = list(keys)
    n = F.col(n_col)
    if slide == size:
        fid = F.floor((n - 1) / size)
        grouped = df.groupBy(*keys, fid.alias("_kf_w")).agg(
            F.max(n).alias(n_col),
            *[F.max_by(F.col(c), n).alias(c) for c in keep],
            *[expr.alias(name) for name, expr in aggs],
        )
        return grouped.where(F.col(n_col) % slide == 0).drop("_kf_w")

    width = max(rows_per_block - rows_per_block % slide, size, slide)
    both = with_carried_rows(df, n, width, size - 1)
    w = Window.partitionBy(*keys, "_kf_nb").orderBy(n_col).rowsBetween(-(size - 1), 0)
    out = both.select(
        *keys, n, *[F.col(c) for c in keep], "_kf_carry",
        *[expr.over(w).alias(name) for name, expr in aggs],
    )
    return out.where(~F.col("_kf_carry") & (F.col(n_col) % slide == 0)).drop("_kf_carry")
