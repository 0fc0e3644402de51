"""Exact medians per key, and the rows whose values lie far from them.

Equal values of a key are merged into one row with their number, and only
narrow ranges of values are numbered per key; the values themselves are sorted
just in the range that holds the median.  Wherever all values of a key meet
something known about the key, they are dealt over several tasks.  So the
memory of a task doesn't follow the share of rows that one key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_UNIT = 1000
PARTS_PER_KEY = 16


def medians(counts: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key, the median of ``value``, each counting ``n`` times; the mean of the middle two if their number is even."""
    # Never null, so that the join below adds no filter and both reads of the counts share one shuffle.
    ranged = counts.withColumn("_kf_range", F.coalesce(F.floor(F.col(value) * RANGES_PER_UNIT), F.lit(0)))
    per_key = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_kf_range").agg(F.sum("n").alias("_kf_in_range")).select(
        *keys,
        "_kf_range",
        (F.sum("_kf_in_range").over(per_key.orderBy("_kf_range")) - F.col("_kf_in_range")).alias("_kf_before"),
        F.col("_kf_in_range"),
        F.sum("_kf_in_range").over(per_key).alias("_kf_total"),
    )
    low, high = F.expr("(_kf_total + 1) div 2"), F.expr("_kf_total div 2 + 1")
    holds = lambda before, n: ((before < low) & (before + n >= low)) | ((before < high) & (before + n >= high))
    middle = ranges.where(holds(F.col("_kf_before"), F.col("_kf_in_range"))).drop("_kf_in_range")
    upto = F.sum("n").over(Window.partitionBy(*keys, "_kf_range").orderBy(value))
    placed = ranged.join(middle, [*keys, "_kf_range"]).withColumn("_kf_before", F.col("_kf_before") + upto - F.col("n"))
    found = placed.where(holds(F.col("_kf_before"), F.col("n")))
    return found.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))


def _with_key_facts(df: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``facts``, one row per key, to all rows of the key, which are dealt over tasks by ``spread_by``."""
    part = F.coalesce(F.pmod(F.xxhash64(spread_by), F.lit(PARTS_PER_KEY)), F.lit(0))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS_PER_KEY - 1).cast("long")))
    return df.withColumn("_kf_part", part).join(facts.withColumn("_kf_part", parts), [key, "_kf_part"], how).drop("_kf_part")


def _finite(value: str) -> Column:
    return ~F.isnan(value) & (F.abs(value) != float("inf"))


def outliers(df: DataFrame, row: str, key: str, value: str, times: float, usual: str = "usual") -> DataFrame:
    """The rows whose ``value`` is over ``times`` the key's usual distance away from its median, with that median.

    Rows with the same ``row`` are copies and count once.  The usual distance
    is the median of the distances.  NaN and infinite values always count as
    outliers and have no part in the medians; null never does.  Distances
    compare at six decimals.
    """
    df = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    # Dealt by row first: few rows are copies, so looking for them before the shuffle would only fill memory.
    once = df.where(_finite(value)).repartition(row).groupBy(row).agg(*(F.first(c).alias(c) for c in (key, value)))
    counts = once.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    away = F.abs(F.col(value) - F.col(usual))
    distances = _with_key_facts(counts, medians(counts, [key], value, usual), key, value)
    distances = distances.groupBy(key, usual, away.alias("_kf_away")).agg(F.sum("n").alias("n"))
    limits = medians(distances, [key, usual], "_kf_away", "_kf_spread")
    far = ~_finite(value) | (F.round(away, 6) > F.round(times * F.col("_kf_spread"), 6))
    return _with_key_facts(df, limits, key, row, "left").where(far).drop("_kf_spread").dropDuplicates([row])
