"""Rolling per-key aggregates: one output row for every input row.

* ``rolling_max_by``: the whole record with the key's highest value so far;
  ties keep the earliest record, so an unchanged winner repeats.
* ``rolling_reduce``: the row's own fields with the key's highest value so far.
* ``latest_per_key``: the final max-by record of each key, one row per key.

Batch forms are Spark windows split into blocks (see ``scan``); streaming
forms live in ``keyedflow.streaming.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.ordering import temperature_rank
from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK, order_blocks, running_aggregates


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def best_record(value: str, order_by: str, payload: Sequence[str]) -> Column:
    """A struct whose maximum is the best record: highest ``value``, then lowest order."""
    return F.struct(
        temperature_rank(F.col(value)).alias("rank"),
        (-F.col(order_by)).alias("neg_order"),
        F.struct(*[F.col(c) for c in payload]).alias("record"),
    )


def rolling_max_by(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str,
    value: str,
    payload: Sequence[str],
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """After each row, the payload of its key's best record so far.

    Best is the highest ``value`` (NaN above +Infinity above numbers, -0.0
    below 0.0, null lowest); equal values go to the lowest ``order_by``.
    Returns ``order_by`` and the best record's payload columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    block = order_blocks(df, order_by, rows_per_block)
    scanned = running_aggregates(
        df.select(*dict.fromkeys([*keys, order_by, value, *payload])),
        keys,
        [order_by],
        [("_best", best_record(value, order_by, payload), "max")],
        block=block,
    )
    return scanned.select(
        F.col(order_by), *[F.col("_best.record").getField(c).alias(c) for c in payload if c != order_by]
    )


def running_max_value(value: Column) -> Column:
    """Aggregate input for a running maximum that skips nulls and orders -0.0 below 0.0."""
    return F.when(value.isNotNull(), F.struct(temperature_rank(value).alias("rank"), value.alias("v")))


def rolling_reduce(
    df: DataFrame,
    key: str | Column,
    order_by: str,
    value: str,
    keep: Sequence[str],
    key_name: str | None = None,
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """After each row: ``keep`` columns of the row itself and the key's maximum ``value`` so far.

    The maximum skips nulls (null while the key has none), keeps NaN once
    seen, and ranks +Infinity above every number.  ``key`` may be a column
    expression, named ``key_name`` in the output.
    """
    if isinstance(key, str):
        key_name = key
        d = df
    else:
        key_name = key_name or "key"
        d = df.withColumn(key_name, key)
    block = order_blocks(d, order_by, rows_per_block)
    cols = list(dict.fromkeys([order_by, key_name, *keep, value]))
    scanned = running_aggregates(
        d.select(*cols),
        [key_name],
        [order_by],
        [("_max", running_max_value(F.col(value)), "max")],
        block=block,
    )
    out_cols = list(dict.fromkeys([order_by, key_name, *keep]))
    return scanned.select(*out_cols, F.col("_max.v").alias(value))


def latest_per_key(
    df: DataFrame, key: str, order_by: str, value: str, payload: Sequence[str], best_order_name: str
) -> DataFrame:
    """Each key's best record over all its rows, as ``rolling_max_by`` ends with.

    A plain grouped maximum: partial aggregates are combined map-side, so a
    hot key costs one row per task in the shuffle.
    """
    agg = df.groupBy(key).agg(F.max(best_record(value, order_by, [order_by, *payload])).alias("_best"))
    return agg.select(
        F.col(key),
        F.col("_best.record").getField(order_by).alias(best_order_name),
        *[F.col("_best.record").getField(c).alias(c) for c in payload if c != key],
    )
