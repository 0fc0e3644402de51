"""Keyed running aggregates that stay parallel on hot keys.

A running aggregate ("after each record, the key's total so far") is a window
``partitionBy(key).orderBy(order)``, which sends every row of a key to one
task.  When one key holds a large share of the rows, that task holds it all.

``running_aggregates`` splits each key's rows into blocks, ranges of the order
column, and computes the scan in two levels:

1. a partial aggregate per ``(key, block)`` (map-side combined, so only one
   small row per key and block is shuffled);
2. an exclusive prefix over those partials per key (a window over at most
   one row per block, never over the raw rows);
3. the prefix of each block is added as one *carry* row in front of the
   block's rows, and one window per ``(key, block)`` finishes the scan.

The raw rows are shuffled once, by ``(key, block)``, so a hot key spreads over
as many tasks as it has blocks.  Only associative aggregates (``sum``,
``max``, ``min``) are supported; ``max`` works on structs, which carries
"max-by" records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block for the default split; at this size one block's window fits
# comfortably in a task's memory and a hot key spreads over many tasks.
DEFAULT_ROWS_PER_BLOCK = 2_000_000
_QUANTILES = 256
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_BLOCK = "_kf_block"
_IS_ROW = "_kf_is_row"


def _count_below(column: Column, bounds: Sequence[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below the column, by binary search."""

    def search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(column < F.lit(bounds[middle]), search(first, middle)).otherwise(search(middle + 1, last))

    return search(0, len(bounds))


def order_blocks(df: DataFrame, order_col: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK) -> Column:
    """A block number per row: ranges of the integral ``order_col`` with about ``rows_per_block`` rows.

    Up to ``_QUANTILES`` ranges lie between approximate quantiles, so values
    far from the others don't matter; where more blocks are needed, each
    range is cut into equal widths.  None stands for the default.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    blocks = -(-n // (rows_per_block or DEFAULT_ROWS_PER_BLOCK))
    if blocks <= 1:
        return F.lit(0).cast("long")
    ranges = min(blocks, _QUANTILES)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set(df.agg(F.percentile_approx(order_col, shares, 50 * ranges)).first()[0]))
    column, parts = F.col(order_col), -(-blocks // ranges)
    number = _count_below(column, bounds).cast("long")
    if parts == 1:
        return number
    edges = F.array(*(F.lit(int(v)).cast("long") for v in [lo, *bounds, hi + 1]))
    start, end = (F.element_at(edges, (number + k).cast("int")) for k in (1, 2))
    return number * parts + F.least(F.floor((column - start) / (end - start) * parts), F.lit(parts - 1))


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggs: Sequence[tuple[str, Column, str]],
    block: Column | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order``, inclusive of each row.

    ``aggs`` lists ``(output name, value expression, kind)`` with kind
    ``sum``, ``max`` or ``min``; nulls are skipped as in SQL.  ``block`` is a
    non-decreasing function of the order (see ``order_blocks``); without it
    each key is one block.  Rows with equal order values get
    consecutive positions in an arbitrary order, which is exact when such rows
    are identical copies.

    ``summary`` may hold fewer rows than ``df`` that have the same ``aggs``
    per key and block, where they are known; ``df`` is then read once.  Its
    rows of blocks before those of ``df`` count as well.
    """
    keys = list(keys)
    order = list(order)
    value_cols = [(name, f"_kf_v_{name}", expr, kind) for name, expr, kind in aggs]
    prepared = lambda rows: rows.withColumns(
        {vcol: expr for _, vcol, expr, _ in value_cols} | {_BLOCK: F.lit(0) if block is None else block}
    )
    d = prepared(df)
    partial = (d if summary is None else prepared(summary)).groupBy(*keys, _BLOCK).agg(
        *[_AGG[kind](vcol).alias(vcol) for _, vcol, _, kind in value_cols]
    )
    w_prev = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = partial.select(
        *keys,
        _BLOCK,
        *[_AGG[kind](vcol).over(w_prev).alias(vcol) for _, vcol, _, kind in value_cols],
    )
    carry = carry.where(
        F.greatest(*[F.col(v).isNotNull() for _, v, _, _ in value_cols])
        if len(value_cols) > 1
        else F.col(value_cols[0][1]).isNotNull()
    ).withColumn(_IS_ROW, F.lit(0))
    rows = d.withColumn(_IS_ROW, F.lit(1))
    both = rows.unionByName(carry, allowMissingColumns=True)
    w_run = Window.partitionBy(*keys, _BLOCK).orderBy(_IS_ROW, *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = both
    for name, vcol, _, kind in value_cols:
        out = out.withColumn(name, _AGG[kind](vcol).over(w_run))
    return out.where(F.col(_IS_ROW) == 1).drop(
        _BLOCK, _IS_ROW, *[v for _, v, _, _ in value_cols]
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str = "n",
    block: Column | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order_col`` order, hot-key safe."""
    return running_aggregates(
        df, keys, [order_col], [(name, F.lit(1).cast("long"), "sum")], block=block
    )
