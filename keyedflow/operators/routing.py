"""Routing: tag records with route names, select routes, connect and union streams.

A route list is an ``array<string>`` column (``tags``).  Selecting a route by
its predicate rather than through the array lets Spark push the filter into
the Parquet scan; the array form serves user-supplied selectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
ALL = "all"


def is_high(temperature: Column, threshold: float = 30.0) -> Column:
    """Strictly above the threshold and not NaN; null is not high."""
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def route_of(temperature: Column, threshold: float = 30.0) -> Column:
    """``'high'`` above the threshold, else ``'low'`` (30.0, NaN and null are low)."""
    return F.when(is_high(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def split_tags(df: DataFrame, temperature: str = "temperature", threshold: float = 30.0) -> DataFrame:
    """Tag every row with a one-element route list."""
    return df.withColumn("tags", F.array(route_of(F.col(temperature), threshold)))


def select_routes(df: DataFrame, names: Sequence[str], tags: str = "tags") -> DataFrame:
    """Rows whose route list holds any of ``names``, each row once."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(tags), wanted))


def select_high(df: DataFrame, temperature: str = "temperature", threshold: float = 30.0) -> DataFrame:
    """The high route by its predicate, which reaches the Parquet scan."""
    return df.where(is_high(F.col(temperature), threshold))


def select_low(df: DataFrame, temperature: str = "temperature", threshold: float = 30.0) -> DataFrame:
    return df.where(~F.coalesce(is_high(F.col(temperature), threshold), F.lit(False)))


def connect_comap(
    left: DataFrame,
    right: DataFrame,
    left_map: Sequence[Column],
    right_map: Sequence[Column],
) -> DataFrame:
    """Connect two streams and map each side with its own projection.

    No key pairs rows of the two sides; the result is the union of both
    projections by column name, with columns missing on one side as null.
    """
    return left.select(*left_map).unionByName(right.select(*right_map), allowMissingColumns=True)


def comap_by_route(
    df: DataFrame,
    temperature: str = "temperature",
    threshold: float = 30.0,
    keep: Sequence[str] = ("seq", "id"),
) -> DataFrame:
    """Connect-and-map of the high and low routes of one input in a single pass.

    High rows give ``temperature`` and ``'high temp warning'``; low rows a null
    temperature and ``'normal'``.  Equal to ``connect_comap`` over the two
    routes, but the input is scanned once.
    """
    high = is_high(F.col(temperature), threshold)
    return df.select(
        *keep,
        F.when(high, F.col(temperature)).cast("double").alias("temperature"),
        F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal")).alias("status"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """N-ary union by column name that keeps every copy."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_routes(
    df: DataFrame, temperature: str = "temperature", threshold: float = 30.0, route: str = "route"
) -> DataFrame:
    """The union of the high, low and all routes, in one pass over the input.

    Every row leaves twice: once with its own route and once with ``'all'``.
    """
    return df.withColumn(
        route, F.explode(F.array(route_of(F.col(temperature), threshold), F.lit(ALL)))
    )


def with_route(df: DataFrame, temperature: str = "temperature", threshold: float = 30.0) -> DataFrame:
    """Name each row's route in a ``route`` column (for fan-out writes)."""
    return df.withColumn("route", route_of(F.col(temperature), threshold))
