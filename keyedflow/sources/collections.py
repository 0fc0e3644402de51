"""Collection and element sources, and list positions for tables.

``from_collection`` and ``from_elements`` turn a driver-side list into a
table with each element's 0-based position in ``seq`` (for small, literal
inputs).  ``with_position`` gives the same numbering to a table that is too
big for the driver: positions in a chosen order, computed from per-block row
counts so no single task sees the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK, order_blocks, running_aggregates


def from_collection(
    spark: SparkSession, items: Iterable[Sequence], schema: T.StructType, position: str = "seq"
) -> DataFrame:
    """A table of the list's elements, each with its 0-based list position."""
    full = T.StructType([T.StructField(position, T.LongType(), False), *schema.fields])
    rows = [(i, *item) for i, item in enumerate(items)]
    return spark.createDataFrame(rows, full)


def from_elements(
    spark: SparkSession, *values, data_type: T.DataType = T.IntegerType(), position: str = "seq"
) -> DataFrame:
    """A one-column table (``value``) of scalar arguments with positions."""
    schema = T.StructType([T.StructField("value", data_type)])
    return from_collection(spark, [(v,) for v in values], schema, position)


def with_position(
    df: DataFrame,
    order_col: str,
    position: str = "seq",
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order_col`` order, without gaps.

    Rows with equal order values get consecutive positions in arbitrary
    order.  The order column is split into blocks; each block counts its rows,
    a prefix over the block counts gives each block's first position.
    """
    block = order_blocks(df, order_col, rows_per_block)
    numbered = running_aggregates(
        df, [], [order_col], [("_kf_pos", F.lit(1).cast("long"), "sum")], block=block
    )
    return numbered.withColumn(position, F.col("_kf_pos") - 1).drop("_kf_pos")
