"""User functions over streams: reducers, accumulators and window functions.

Each gives the rows of its batch twin in ``operators.custom``, wherever batches
are cut.  What a function needs of earlier batches is stored between them: a
reducer's state per key, an accumulator per session or open window, or the
records of open windows.  Each operator returns a ``Branch``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators import custom
from keyedflow.operators.scan import running_aggregates
from keyedflow.operators.windows import SESSION_BLOCK, sessions
from keyedflow.streaming.operators import _near_in_time, joined_sessions
from keyedflow.streaming.sinks import BatchTable, Branch, LastBatchTable, UpsertTable

_STORED = "_kf_stored"
_START = "window_start"


def reduced(df: DataFrame, base: str, key: str, order: str, fn: Callable[[dict, dict], dict], fields: Sequence[str]) -> Branch:
    """After each record, its ``order`` value and the ``fields`` of its key's state.

    ``fn(state, next)`` is called in order and need not be associative, so a
    key's records of one batch pass through one task.  Rows must arrive in order.
    """
    columns = list(dict.fromkeys([order, key, *fields]))
    schema = df.select(*columns).schema
    states, out = UpsertTable(f"{base}/state", [key], schema), BatchTable(f"{base}/out", schema)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*columns)
        before = states.read_for(batch, batch_id).withColumn(_STORED, F.lit(True))
        rows = before.unionByName(batch.withColumn(_STORED, F.lit(False)))
        found = custom.reduce_records(rows, key, order, fn, [key, *(c for c in fields if c != key)], stored=_STORED)
        out.write_batch(found, batch_id)
        written = out.read_batch(batch.sparkSession, batch_id)
        last = F.max_by(F.struct(*columns), order).alias("last")
        states.write_batch(written.groupBy(key).agg(last).select("last.*"), batch_id)

    return Branch(fold, out.read)


def session_results(
    df: DataFrame, base: str, key: str, time: str, gap: int, value: str, acc: custom.Accumulator, result_name: str, result_type: T.DataType
) -> Branch:
    """Per session: key, ``first_<time>``, ``last_<time>`` and the result of a user accumulator.

    Accumulators are stored with their sessions; when a late record joins two,
    theirs are merged.  Null times are left out.
    """
    first, last, long = f"first_{time}", f"last_{time}", T.LongType()
    kept = [df.schema[key], T.StructField(first, long), T.StructField(last, long), T.StructField("acc", T.BinaryType())]
    schema = T.StructType([*kept, T.StructField(result_name, result_type), T.StructField("deleted", T.BooleanType())])
    table = UpsertTable(f"{base}/table", [key, first], schema, spread_by=[key])

    def fold(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select(key, F.col(time).alias(first), F.col(time).alias(last), value).where(F.col(time).isNotNull())
        spans = sessions(timed, key, F.col(first), gap).select(key, F.col("session_start").alias(first), (F.col("session_end") - gap).alias(last))
        spans = spans.persist()
        stored = table.read_for(spans, batch_id).where("not deleted").select(*(field.name for field in kept))
        stored = _near_in_time(stored, spans, key, first, last, gap).persist()
        try:
            pieces = spans.withColumn("acc", F.lit(None).cast("binary")).unionByName(stored)
            joined = joined_sessions(pieces, key, first, last, gap).persist()
            # Sessions that this batch changes, and where they end now.
            whole = joined.groupBy(key, "_kf_first").agg(F.max(last).alias(last), F.max(F.col("acc").isNull()).alias("_kf_touched"))
            # Each value belongs to the latest session that starts at or before it.
            starts = joined.where("acc is null").select(key, first, F.lit(True).alias("_kf_is_start"), F.col("_kf_first").alias("_kf_at"))
            values = timed.drop(last).withColumn("_kf_is_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
            found = [("_kf_first", F.col("_kf_at"), "max")]
            values = running_aggregates(values, [key], [first, F.desc("_kf_is_start")], found, F.floor(F.col(first) / SESSION_BLOCK))
            values = values.where(~F.col("_kf_is_start")).select(key, "_kf_first", value, F.lit(None).cast("binary").alias("acc"))
            merged = joined.where("acc is not null").select(key, "_kf_first", F.lit(None).cast(df.schema[value].dataType).alias(value), "acc")
            results = custom.accumulate(values.unionByName(merged), [key, "_kf_first"], value, acc, result_name, result_type)
            live = results.join(whole.where("_kf_touched"), [key, "_kf_first"])
            live = live.withColumn(first, F.col("_kf_first")).withColumn("deleted", F.lit(False)).select(*schema.names)
            gone = joined.where(F.col("acc").isNotNull() & (F.col(first) != F.col("_kf_first")))
            gone = gone.withColumn(result_name, F.lit(None).cast(result_type)).withColumn("deleted", F.lit(True)).select(*schema.names)
            table.write_batch(live.unionByName(gone), batch_id)
            joined.unpersist()
        finally:
            stored.unpersist()
            spans.unpersist()

    return Branch(fold, lambda spark: table.read(spark).where("not deleted").drop("deleted", "acc"))


def closing_windows(
    df: DataFrame,
    base: str,
    time: str,
    size: int,
    collected: Callable[[DataFrame], DataFrame],
    finished: Callable[[DataFrame], DataFrame],
    cached: bool = True,
) -> Branch:
    """Windows ``[start, start + size)`` of a time that rises as rows arrive, each emitted once, after it closes.

    ``collected`` brings a batch's rows, which have ``window_start``, and what
    it returned in earlier batches for open windows, to the form that is
    stored; ``finished`` turns that of closed windows into output rows.  A
    window closes when a row at or behind its end has arrived.  Reading gives
    the windows still open too, as the end of the input closes them.

    A row that comes when its window was already emitted isn't lost: it is
    finished by itself and marked ``late``.  Null times are left out.

    What ``collected`` returns is read twice, for closed and for open windows.
    Without ``cached`` it is worked out each time, which costs less than a
    copy where it only chooses columns.
    """
    start = (F.col(time) - F.pmod(F.col(time), F.lit(size))).alias(_START)
    held = collected(df.select("*", start))
    latest = LastBatchTable(f"{base}/latest", T.StructType([T.StructField("latest", T.LongType())]))
    open_ones = LastBatchTable(f"{base}/open", held.schema)
    ended = finished(df.sparkSession.createDataFrame([], held.schema)).withColumn("late", F.lit(False))
    out = BatchTable(f"{base}/out", ended.schema)

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest.read(spark, batch_id).first()
        before = before["latest"] if before else None
        now = batch.agg(F.max(time)).first()[0]
        now = max((t for t in (before, now) if t is not None), default=None)
        timed = batch.where(F.col(time).isNotNull()).select("*", start)
        late = F.lit(False) if before is None else F.col(_START) + size <= before
        closed = F.lit(False) if now is None else F.col(_START) + size <= now
        stored = open_ones.read(spark, batch_id)
        rows = collected(timed.where(~late).unionByName(stored, allowMissingColumns=True))
        if cached:
            rows.persist()
        try:
            done = finished(rows.where(closed)).withColumn("late", F.lit(False))
            if before is not None:
                done = done.unionByName(finished(collected(timed.where(late))).withColumn("late", F.lit(True)))
            out.write_batch(done, batch_id)
            open_ones.write_batch(rows.where(~closed), batch_id)
            latest.write_batch(spark.createDataFrame([(now,)], latest.schema), batch_id)
        finally:
            if cached:
                rows.unpersist()

    def read(spark: SparkSession) -> DataFrame:
        return out.read(spark).unionByName(finished(open_ones.read(spark)).withColumn("late", F.lit(False)))

    return Branch(fold, read)


def window_results(
    df: DataFrame, base: str, key: str, time: str, size: int, value: str, acc: custom.Accumulator, result_name: str, result_type: T.DataType
) -> Branch:
    """Per key and closed window, the result of a user accumulator; open windows' accumulators are stored."""

    def collected(rows: DataFrame) -> DataFrame:
        return custom.accumulate(rows, [key, _START], value, acc, result_name, result_type)

    return closing_windows(df, base, time, size, collected, lambda rows: rows.drop("acc"))


def window_records(
    df: DataFrame,
    base: str,
    key: str,
    time: str,
    size: int,
    fn: Callable[[Any, int, int, list[dict]], Iterable[Sequence]],
    out_schema: T.StructType,
    inputs: Sequence[str],
) -> Branch:
    """Hold each window's records until it closes, then call ``fn(key, start, end, records)`` once."""
    columns = list(dict.fromkeys([key, time, *inputs, _START]))
    finished = lambda rows: custom.apply_time_window(rows, key, F.col(time), size, fn, out_schema, inputs)
    return closing_windows(df, base, time, size, lambda rows: rows.select(*columns), finished, cached=False)
