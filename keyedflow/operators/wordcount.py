"""Tokens and word counts.

``tokenize`` explodes lines into ``(pos, word)`` rows with the Java-style
single-space tokenizer.  ``word_count`` is a grouped sum with map-side
partial aggregation, so the most frequent words cost one row per task in the
shuffle.  ``running_word_count`` numbers each word's occurrences in token
order with the block-split scan, so a frequent word is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.tokenize import tokens
from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK, order_blocks, running_aggregates


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(tokens(F.col(line))).alias("pos", "word"))


def word_count(tokens_df: DataFrame, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences per word (and per ``by`` columns), words compared exactly."""
    return tokens_df.groupBy(*by, word).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    tokens_df: DataFrame,
    order: Sequence[str] = ("line_id", "pos"),
    word: str = "word",
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """After each token, how many times its word has occurred so far."""
    order = list(order)
    block = order_blocks(tokens_df, order[0], rows_per_block)
    return running_aggregates(
        tokens_df, [word], order, [("count", F.lit(1).cast("long"), "sum")], block=block
    )
