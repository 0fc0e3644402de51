"""Running values over streams: one output row for every input row.

Spark rejects ``OVER`` windows on streams.  These operators run the batch
operators on every micro-batch, with what earlier batches left of each key put
in front of its rows.  What is left is an ``UpsertTable`` of a few rows per
key.  Within a batch a key's rows are split into blocks as in ``operators.scan``,
so a hot key never lands in one task.  Results don't depend on where batches
are cut and survive restarts.  Rows must arrive in order.

Each function takes a DataFrame with the stream's columns and a folder for its
output and state, and returns a ``Branch``: what to do with each micro-batch,
and how to read all rows emitted.  ``run_branches`` runs one or several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.rolling import best_record, running_max_value
from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK, order_blocks, running_aggregates
from keyedflow.operators.windows import count_window, sessions
from keyedflow.streaming.sinks import BatchTable, Branch, UpsertTable

_NEW = "_kf_new"
_BLOCK = "_kf_at_block"


def _with_carried(batch: DataFrame, carried: DataFrame) -> DataFrame:
    return carried.withColumn(_NEW, F.lit(False)).unionByName(batch.withColumn(_NEW, F.lit(True)), allowMissingColumns=True)


def _scan(
    df: DataFrame,
    base: str,
    key: str,
    order: Sequence[str],
    agg: tuple[str, Column, str],
    output: dict[str, Column],
    left: dict[str, Column],
    rows_per_block: int | None,
) -> Branch:
    """Emit ``output`` for every row after the running aggregate ``agg`` of its key.

    ``left`` aggregates a key's rows to the one row that stands for them in
    later batches.  Such a row also stands for a key's rows of one block, so
    the scan and the new state share one aggregate of the batch.  What earlier
    batches left comes in as a block before the first.
    """
    carried = UpsertTable(f"{base}/state", [key], df.schema)
    columns = [column.alias(name) for name, column in output.items()]
    standing = [column.alias(name) for name, column in left.items()]
    sample = df.sparkSession.createDataFrame([], df.schema).withColumn(agg[0], agg[1])
    out = BatchTable(f"{base}/out", sample.select(*columns).schema)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*df.columns)
        block = order_blocks(batch, order[0], rows_per_block)
        blocks = batch.withColumn(_BLOCK, block).groupBy(key, _BLOCK).agg(*standing).drop(_BLOCK)
        summary = _with_carried(blocks, carried.read_for(batch, batch_id)).persist()
        try:
            carried.write_batch(summary.groupBy(key).agg(*standing), batch_id)
            place = F.when(F.col(_NEW), block).otherwise(-1)
            found = running_aggregates(batch.withColumn(_NEW, F.lit(True)), [key], order, [agg], place, summary)
            out.write_batch(found.select(*columns), batch_id)
        finally:
            summary.unpersist()

    return Branch(fold, out.read)


def rolling_max_by(
    df: DataFrame, base: str, key: str, order: str, ts: str = "timestamp", value: str = "temperature",
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> Branch:
    """Per record: its ``order`` value and the key's best record so far (key, ts, value)."""
    best = best_record(value, order, [order, ts, value])
    of_best = lambda name: F.col("_best.record").getField(name)
    return _scan(
        df.select(order, key, ts, value), base, key, [order], ("_best", best, "max"),
        {order: F.col(order), key: F.col(key), ts: of_best(ts), value: of_best(value)},
        {name: F.max(best)["record"][name] for name in (order, ts, value)},
        rows_per_block,
    )


def _last_reduced(order: str, ts: str, value: str) -> dict[str, Column]:
    """A key's last record, with its maximum value."""
    return {order: F.max(order), ts: F.max_by(ts, order), value: F.max(running_max_value(F.col(value)))["v"]}


def rolling_reduce(
    df: DataFrame, base: str, key: str, order: str, ts: str = "timestamp", value: str = "temperature",
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> Branch:
    """Per record: its own fields with the key's maximum value so far."""
    return _scan(
        df.select(order, key, ts, value), base, key, [order], ("_max", running_max_value(F.col(value)), "max"),
        {order: F.col(order), key: F.col(key), ts: F.col(ts), value: F.col("_max.v")},
        _last_reduced(order, ts, value),
        rows_per_block,
    )


def latest_reduce(
    df: DataFrame, base: str, key: str, order: str, ts: str = "timestamp", value: str = "temperature"
) -> Branch:
    """A table with one row per key: the ``rolling_reduce`` row of its last record."""
    df = df.select(order, key, ts, value)
    table = UpsertTable(f"{base}/table", [key], df.schema)

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = _with_carried(batch.select(*df.columns), table.read_for(batch, batch_id))
        table.write_batch(rows.groupBy(key).agg(*(column.alias(name) for name, column in _last_reduced(order, ts, value).items())), batch_id)

    return Branch(fold, table.read)


def running_word_count(
    tokens: DataFrame, base: str, order: tuple[str, str] = ("line_id", "pos"), word: str = "word",
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> Branch:
    """Per token: the word's occurrences so far."""
    counted = lambda rows: rows.select(*order, word, F.lit(1).cast("long").alias("n"))
    return _scan(
        counted(tokens), base, word, order, ("count", F.col("n"), "sum"),
        {**{name: F.col(name) for name in (*order, word)}, "count": F.col("count")},
        {**{name: F.max(name) for name in order}, "n": F.sum("n")},
        rows_per_block,
    ).of(counted)


def count_window_avg(
    df: DataFrame, base: str, key: str, order: str, value: str = "temperature", size: int = 10, slide: int = 2,
    n_name: str = "n", out_name: str = "avg_temperature", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> Branch:
    """At every ``slide``-th record of a key, the mean of its last ``size`` values.

    The last ``size - 1`` records of each key are kept for the next batch, in
    places that later records take over.
    """
    df = df.select(order, key, value)
    long = T.LongType()
    numbered = T.StructType([*df.schema.fields, T.StructField(n_name, long)])
    places = T.StructType([*numbered.fields, T.StructField("place", long)])
    carried = UpsertTable(f"{base}/state", [key, "place"], places, spread_by=[key])
    out = BatchTable(
        f"{base}/out", T.StructType([df.schema[key], T.StructField(n_name, long), df.schema[order], T.StructField(out_name, T.DoubleType())])
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*df.columns)
        last = carried.read_for(batch, batch_id).drop("place")
        counted = last.groupBy(key).agg(F.max(n_name).alias("_kf_n"))
        rows = _with_carried(batch.withColumn("_kf_n", F.lit(1).cast("long")), counted)
        block = order_blocks(batch, order, rows_per_block)
        rows = running_aggregates(rows, [key], [_NEW, order], [(n_name, F.col("_kf_n"), "sum")], block)
        rows = rows.where(_NEW).select(*numbered.names).persist()
        try:
            means = count_window(
                _with_carried(rows, last), [key], n_name, size, slide, [(out_name, F.avg(value))], [order, _NEW], rows_per_block
            )
            out.write_batch(means.where(_NEW).select(*out.schema.names), batch_id)
            ends = rows.groupBy(key).agg(F.max(n_name).alias("_kf_end"))
            kept = rows.join(ends, key).where(F.col(n_name) > F.col("_kf_end") - (size - 1))
            carried.write_batch(kept.withColumn("place", F.col(n_name) % (size - 1)), batch_id)
        finally:
            rows.unpersist()

    return Branch(fold, out.read)


def joined_sessions(rows: DataFrame, key: str, first: str, last: str, gap: int) -> DataFrame:
    """Add ``_kf_first``, the start of the session that a piece belongs to once all pieces are joined.

    Pieces span ``first`` to ``last`` and belong together unless more than
    ``gap`` lies between them.  Those of a batch and of a table, each more
    than ``gap`` apart, are at most two per key and ``gap``, so a key's pieces
    stay few however many its records are.
    """
    in_order = Window.partitionBy(key).orderBy(first, last)
    reached = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col(first) - reached > gap)
    marked = rows.withColumn("_kf_open", F.when(opens, F.col(first)))
    return marked.withColumn("_kf_first", F.max("_kf_open").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_kf_open")


def _near_in_time(stored: DataFrame, fresh: DataFrame, key: str, first: str, last: str, gap: int) -> DataFrame:
    """The stored sessions of each key that lie within the time of its fresh ones."""
    reach = fresh.groupBy(key).agg((F.min(first) - gap).alias("_kf_from"), (F.max(last) + gap).alias("_kf_to"))
    near = (F.col(last) >= F.col("_kf_from")) & (F.col(first) <= F.col("_kf_to"))
    return stored.join(reach, key).where(near).drop("_kf_from", "_kf_to")


def session_counts(df: DataFrame, base: str, key: str, time: str, gap: int) -> Branch:
    """Sessions of every key, however late their records come: key, session_start, session_end, count.

    A batch's sessions are joined with the stored ones they touch.  A stored
    session that was joined to an earlier one, or starts earlier now, stays in
    the table marked ``deleted``; the returned rows are those that aren't.
    """
    sums = [F.max("session_end").alias("session_end"), F.sum("count").alias("count"), F.max(_NEW).alias(_NEW)]
    fields = [df.schema[key], *(T.StructField(name, T.LongType()) for name in ("session_start", "session_end", "count"))]
    schema = T.StructType([*fields, T.StructField("deleted", T.BooleanType())])
    table = UpsertTable(f"{base}/table", [key, "session_start"], schema, spread_by=[key])

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = sessions(batch, key, F.col(time), gap).persist()
        stored = table.read_for(fresh, batch_id).where("not deleted").drop("deleted")
        # A session ends ``gap`` after its last record.
        rows = _with_carried(fresh, _near_in_time(stored, fresh, key, "session_start", "session_end", 0))
        joined = joined_sessions(rows, key, "session_start", "session_end", 0).persist()
        try:
            live = joined.groupBy(key, F.col("_kf_first").alias("session_start")).agg(*sums).where(_NEW).withColumn("deleted", F.lit(False))
            gone = joined.where(~F.col(_NEW) & (F.col("session_start") != F.col("_kf_first"))).withColumn("deleted", F.lit(True))
            table.write_batch(live.select(*schema.names).unionByName(gone.select(*schema.names)), batch_id)
        finally:
            joined.unpersist()
            fresh.unpersist()

    return Branch(fold, lambda spark: table.read(spark).where("not deleted").drop("deleted"))


def episodes_above(
    df: DataFrame, base: str, key: str, order: str, value: str, limit: float, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> Branch:
    """Longest unbroken runs of a key's records with a ``value`` above ``limit``; null and NaN are not above.

    Returns key, the first and last ``order`` value, ``readings``, ``max_<value>``
    and ``ended``, which is false while no other record of the key follows.
    Ended runs are appended to one table; another holds each key's open run.
    """
    names = {"first": f"first_{order}", "last": f"last_{order}", "max": f"max_{value}"}
    long = T.LongType()
    schema = T.StructType(
        [
            df.schema[key],
            T.StructField(names["first"], long),
            T.StructField(names["last"], long),
            T.StructField("readings", long),
            T.StructField(names["max"], T.DoubleType()),
        ]
    )
    ended, still_open = BatchTable(f"{base}/ended", schema), UpsertTable(f"{base}/open", [key], schema)
    above = F.coalesce((F.col(value) > limit) & ~F.isnan(value), F.lit(False))

    def fold(batch: DataFrame, batch_id: int) -> None:
        single = batch.select(
            key,
            F.col(order).alias(names["first"]),
            F.col(order).alias(names["last"]),
            above.cast("long").alias("readings"),
            F.col(value).alias(names["max"]),
        )
        carried = still_open.read_for(single, batch_id).where("readings > 0")
        rows = _with_carried(single, carried)
        block = order_blocks(single, names["first"], rows_per_block)
        breaks = [("run", (F.col("readings") == 0).cast("long"), "sum")]
        runs = running_aggregates(rows, [key], [_NEW, names["first"]], breaks, block).groupBy(key, "run").agg(
            F.min(F.when(F.col("readings") > 0, F.col(names["first"]))).alias(names["first"]),
            F.max(names["last"]).alias(names["last"]),
            F.sum("readings").alias("readings"),
            F.max(F.when(F.col("readings") > 0, F.col(names["max"]))).alias(names["max"]),
            F.max(_NEW).alias(_NEW),
        )
        last = rows.groupBy(key).agg(F.sum((F.col("readings") == 0).cast("long")).alias("last_run"), F.max(_NEW).alias("_kf_touched"))
        runs = runs.join(last, key).where("_kf_touched").persist()
        try:
            ended.write_batch(runs.where("run < last_run and readings > 0").select(*schema.names), batch_id)
            now = last.where("_kf_touched").select(key).join(runs.where("run = last_run").select(*schema.names), key, "left")
            still_open.write_batch(now.fillna(0, ["readings"]), batch_id)
        finally:
            runs.unpersist()

    def read(spark: SparkSession) -> DataFrame:
        open_now = still_open.read(spark).where("readings > 0")
        return ended.read(spark).withColumn("ended", F.lit(True)).unionByName(open_now.withColumn("ended", F.lit(False)))

    return Branch(fold, read)


def silences(df: DataFrame, base: str, key: str, time: str, gap: int) -> Branch:
    """Stretches of more than ``gap`` without a record of a key: key, ``silent_since`` and ``back_at``.

    ``time`` is when rows arrive, as an integer.  Rows without a key only tell
    that time goes on.  A silence is there as soon as a batch shows that it
    lasts, with a null ``back_at`` until the key is back.  Stored are each key's
    last time, the silences that ended and the newest time of each batch.
    """
    long = T.LongType()
    ended_schema = T.StructType([df.schema[key], T.StructField("silent_since", long), T.StructField("back_at", long)])
    ended = BatchTable(f"{base}/ended", ended_schema)
    last = UpsertTable(f"{base}/last", [key], T.StructType([df.schema[key], T.StructField("silent_since", long)]))
    clock = BatchTable(f"{base}/clock", T.StructType([T.StructField("now", long)]))

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Between a key's sessions lie its silences; a session ends ``gap`` after its last record.
        active = sessions(batch.where(F.col(key).isNotNull()), key, F.col(time), gap, gap)
        active = active.select(key, F.col("session_start").alias("first"), (F.col("session_end") - gap).alias("silent_since")).persist()
        try:
            carried = last.read_for(active, batch_id).withColumn("first", F.col("silent_since"))
            rows = active.unionByName(carried)
            back_at = F.lead("first").over(Window.partitionBy(key).orderBy("first", "silent_since"))
            ended.write_batch(rows.withColumn("back_at", back_at).where(F.col("back_at") - F.col("silent_since") > gap), batch_id)
            last.write_batch(rows.groupBy(key).agg(F.max("silent_since").alias("silent_since")), batch_id)
            clock.write_batch(batch.agg(F.max(time).alias("now")), batch_id)
        finally:
            active.unpersist()

    def read(spark: SparkSession) -> DataFrame:
        now = clock.read(spark).agg(F.max("now")).first()[0]
        lasting = last.read(spark).where(F.lit(now) - F.col("silent_since") > gap)
        return ended.read(spark).unionByName(lasting.withColumn("back_at", F.lit(None).cast("long")))

    return Branch(fold, read)
