"""Repeated lines, found by one sort of line hashes and returned as bitmaps.

The hashes of all lines are sorted over the cluster by hash, then document
(largest first), then position.  Each task streams its sorted range: the first
document of a run of equal hashes keeps its lines, later ones lose them.  A
line that is common enough to fill several ranges is settled from the few rows
at the ranges' edges, so no task or driver ever holds a whole run.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STREAMED = "doc_id long, position int, h1 long, h2 int, n_docs int"


def _rows(rows: np.ndarray, n_docs: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(rows[name]) for name in ("doc_id", "position", "h1", "h2")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(n_docs, pa.int32())], ["doc_id", "position", "h1", "h2", "n_docs"])


def _streamed(min_docs: int):
    """Lines to drop (``n_docs`` 0) and, from runs at a range's edges, the rows that other ranges decide on."""
    kind = np.dtype([("h1", "i8"), ("h2", "i4"), ("doc_id", "i8"), ("position", "i4")])

    def run(batches):
        held, last, depth, opening = np.zeros(0, kind), None, 0, True
        for batch in batches:
            rows = np.empty(batch.num_rows, kind)
            for name in kind.names:
                rows[name] = batch.column(name).to_numpy()
            if not len(rows):
                continue
            before = np.concatenate([rows[:1] if last is None else last, rows[:-1]])
            new_run = (rows["h1"] != before["h1"]) | (rows["h2"] != before["h2"])
            new_run[0] |= last is None
            new_doc = new_run | (rows["doc_id"] != before["doc_id"])
            steps, runs = np.cumsum(new_doc), np.cumsum(new_run)
            starts = np.flatnonzero(new_run)
            rank = steps - np.concatenate([[1 - depth], steps[starts]])[runs]
            n_docs = np.zeros(runs[-1] + 1, int)
            n_docs[0] = depth
            np.maximum.at(n_docs, runs, rank + 1)
            early = rank < min_docs - 1
            yield _rows(rows[~early], np.zeros((~early).sum()))
            waiting = np.concatenate([held, rows[early]])
            run_of = np.concatenate([np.zeros(len(held), int), runs[early]])
            rank_of = np.concatenate([np.zeros(len(held), int), rank[early]])
            if len(held):
                rank_of[: len(held)] = held["doc_id"] != held["doc_id"][0]
            ended = run_of < runs[-1]
            held = waiting[~ended]
            if opening and ended.any():
                edge = run_of == run_of.min()
                yield _rows(waiting[edge], n_docs[run_of[edge]])
                ended, opening = ended & ~edge, False
            repeated = ended & (rank_of > 0) & (n_docs[run_of] >= min_docs)
            yield _rows(waiting[repeated], np.zeros(repeated.sum()))
            last, depth = rows[-1:], int(n_docs[-1])
        if len(held):
            yield _rows(held, np.full(len(held), depth))

    return run


def _bitmaps(batches):
    for batch in batches:
        bitmaps = []
        for n_lines, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped")):
            keep = np.ones(n_lines, bool)
            if dropped.is_valid:
                keep[dropped.values.to_numpy()] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_lines"), batch.column("n_dropped"), pa.array(bitmaps, pa.binary())],
            ["doc_id", "n_lines", "n_dropped", "keep"],
        )


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, n_lines, n_dropped, keep``: which lines each document keeps.

    Lines compare without white space at both ends and without the case of
    A-Z.  Those of at least ``min_chars`` characters that occur in at least
    ``min_docs`` documents stay only in the one with the largest ``doc_id``,
    wherever they occur in it.  ``keep`` holds a bit for each line, first line
    in the highest bit, compressed with zlib.  Null text is one empty line.
    Repeated rows count as one document and give one row; rows whose
    ``doc_id`` is null keep all lines and give no row.
    """
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long").alias("doc_id")
    docs = docs.where("doc_id is not null")
    key = F.translate(F.btrim(F.col("line"), F.lit(SPACE)), UPPER, LOWER)
    lines = docs.select(doc_id, F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
    lines = lines.select("doc_id", "position", key.alias("key")).where(F.char_length("key") >= min_chars)
    rows = stored(lines.select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "position"), "lines")
    order = ["h1", "h2", F.desc("doc_id")]
    streamed = rows.repartitionByRange(*order).sortWithinPartitions(*order, "position").mapInArrow(_streamed(min_docs), _STREAMED)
    streamed = stored(streamed, "line_runs")
    edges = streamed.where("n_docs > 0")
    common = edges.groupBy("h1", "h2").agg(
        F.max("doc_id").alias("keeper"), F.max("n_docs").alias("most"), F.countDistinct("doc_id").alias("n")
    )
    common = common.where((F.col("most") >= min_docs) | (F.col("n") >= min_docs))
    late = edges.join(common, ["h1", "h2"]).where("doc_id < keeper").select("doc_id", "position")
    dropped = streamed.where("n_docs = 0").select("doc_id", "position").union(late)
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("position").alias("dropped"))
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    sizes = docs.select(doc_id, n_lines.alias("n_lines")).groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"))
    return (
        sizes.join(dropped, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), "dropped")
        .mapInArrow(_bitmaps, "doc_id long, n_lines int, n_dropped int, keep binary")
    )


def kept_lines(text: str | None, keep: bytes | None) -> str:
    """The lines that a bitmap keeps; without a bitmap, all."""
    lines = (text or "").split("\n")
    if keep is None:
        return "\n".join(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join(line for line, bit in zip(lines, bits) if bit)
