"""Helpers shared by the corpus operators: tables, stored results, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import work_dir

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LETTERS_AND_DIGITS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives the
    planner the true size of the table.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ROW_ID = "_row_id"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``ROW_ID``, which tells any two rows apart and stays the same however often they are read.

    It comes from a row's place in its Parquet file; rows that come from
    elsewhere are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "rows")
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW_ID))


def byte_mask(members: bytes) -> np.ndarray:
    """Lookup table over byte values: True for those in ``members``."""
    mask = np.zeros(256, bool)
    mask[list(members)] = True
    return mask


NOT_SPACE = ~byte_mask(SPACES)
ALPHANUMERIC = byte_mask(LETTERS_AND_DIGITS)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``CHUNK_BYTES``.

    Yields the first row's number, the run's UTF-8 bytes and the rows' offsets
    in them.  Null counts as empty text; a longer row is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size``, modulo 2**64."""
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of the bytes, and what brings a part's hash to position 0."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 1 << 64), len(data))


def word_spans(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``member`` bytes in each row: starts, ends and row numbers."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = member[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(bounds, starts, side="right") - 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word with A-Z lower-cased, and the word's row number."""
    starts, ends, rows = word_spans(data, bounds, member)
    sums, down = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * down[starts]), rows
