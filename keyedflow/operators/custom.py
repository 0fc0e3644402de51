"""Operators driven by user-supplied Python functions.

Built-in Column expressions are the fast path; these take opaque callables
for logic that has no expression form.  Spark still partitions, shuffles and
orders the work; the callables run inside tasks over Arrow batches.

* ``map_records``: one record in, one out.
* ``flat_map_records``: one record in, any number out, with positions.
* ``reduce_records``: a two-record reducer folded per key in order, emitting
  the running result after every record.  The fold is sequential per key by
  definition (the reducer need not be associative), so each key is streamed
  through one task in order, never held in memory whole.
* ``accumulate``: a mergeable accumulator per group, kept for later runs.
* ``aggregate_count_window``: a mergeable accumulator (create, add, merge,
  result) over count windows.
* ``apply_time_window``: a function over all records of a key's time window.
* ``select_by``: a route selector returning a list of route names.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK
from keyedflow.operators.windows import with_carried_rows


def _flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null flag per input column: pandas cannot tell a null double from NaN.

    Null whole numbers become 0, as pandas would turn the column into doubles,
    which lose digits above 2**53.
    """
    for c in columns:
        df = df.withColumn(f"_kf_null_{c}", F.col(c).isNull())
        if isinstance(df.schema[c].dataType, T.IntegralType):
            df = df.withColumn(c, F.coalesce(c, F.lit(0)))
    return df


def _records(pdf: pd.DataFrame, columns: Sequence[str], types: dict) -> Iterator[dict]:
    """Python records of a batch, with nulls as None and numbers as int or float."""
    cols = []
    for c in columns:
        values = pdf[c].tolist()
        nulls = pdf[f"_kf_null_{c}"].tolist()
        kind = types.get(c)
        if kind == "int":
            values = [None if z else int(v) for v, z in zip(values, nulls)]
        elif kind == "float":
            values = [None if z else float(v) for v, z in zip(values, nulls)]
        else:
            values = [None if z else v for v, z in zip(values, nulls)]
        cols.append(values)
    for values in zip(*cols):
        yield dict(zip(columns, values))


def _kinds(schema: T.StructType) -> dict:
    kinds = {}
    for f in schema.fields:
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            kinds[f.name] = "int"
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            kinds[f.name] = "float"
    return kinds


def _wire_schema(schema: T.StructType) -> T.StructType:
    """The schema a Python step emits: each double gets a NaN flag beside it."""
    fields = []
    for f in schema.fields:
        fields.append(f)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fields.append(T.StructField(f"_kf_nan_{f.name}", T.BooleanType()))
    return T.StructType(fields)


def _to_wire(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    wire = _wire_schema(schema)
    doubles = {i for i, f in enumerate(schema.fields) if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    out = []
    for row in rows:
        item = []
        for i, v in enumerate(row):
            if i in doubles:
                nan = v is not None and v != v
                item.extend([None if nan else v, nan])
            else:
                item.append(v)
        out.append(tuple(item))
    frame = pd.DataFrame(out, columns=[f.name for f in wire.fields], dtype=object)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            frame[f.name] = frame[f.name].astype("Int64" if isinstance(f.dataType, T.LongType) else "Int32")
    return frame


def _from_wire(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(
                F.when(F.col(f"_kf_nan_{f.name}"), F.lit(float("nan")).cast(f.dataType))
                .otherwise(F.col(f.name))
                .alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def map_records(
    df: DataFrame,
    fn: Callable[[dict], Sequence],
    out_schema: T.StructType,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``fn`` to each record (a dict of ``inputs``) once; ``keep`` columns pass through.

    ``fn`` returns a tuple matching ``out_schema``.  Nulls reach it as None
    and NaN as NaN.
    """
    keep = list(keep)
    cols = list(dict.fromkeys([*keep, *inputs]))
    schema = T.StructType([df.schema[c] for c in keep] + list(out_schema.fields))
    kinds = _kinds(df.schema)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(*[r[c] for c in keep], *fn(r)) for r in _records(pdf, cols, kinds)]
            yield _to_wire(rows, schema)

    staged = _flags(df.select(*cols), cols)
    return _from_wire(staged.mapInPandas(run, _wire_schema(schema)), schema)


def flat_map_records(
    df: DataFrame,
    fn: Callable[[dict], Iterable[Sequence]],
    out_schema: T.StructType,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    position: str = "pos",
) -> DataFrame:
    """Apply ``fn`` to each record; every emitted tuple becomes a row with its 0-based index."""
    keep = list(keep)
    cols = list(dict.fromkeys([*keep, *inputs]))
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField(position, T.IntegerType(), False)]
        + list(out_schema.fields)
    )
    kinds = _kinds(df.schema)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in _records(pdf, cols, kinds):
                for i, emitted in enumerate(fn(r)):
                    rows.append((*[r[c] for c in keep], i, *emitted))
            yield _to_wire(rows, schema)

    staged = _flags(df.select(*cols), cols)
    return _from_wire(staged.mapInPandas(run, _wire_schema(schema)), schema)


def reduce_records(
    df: DataFrame,
    key: str,
    order_by: str,
    fn: Callable[[dict, dict], dict],
    fields: Sequence[str],
    stored: str | None = None,
) -> DataFrame:
    """Fold ``fn(state, next)`` over each key's records in ``order_by`` order.

    The state starts as the key's first record.  After every record, one row:
    its ``order_by`` value and the state's ``fields``.  ``stored`` names a
    boolean column that marks a key's state from an earlier run: the fold
    goes on from it, and it gives no row.
    """
    fields = list(fields)
    marks = [stored] if stored else []
    cols = list(dict.fromkeys([order_by, key, *fields, *marks]))
    out_fields = [c for c in fields if c != order_by]
    schema = T.StructType([df.schema[order_by]] + [df.schema[c] for c in out_fields])
    kinds = _kinds(df.schema)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = object()
        state: dict | None = None
        for pdf in batches:
            rows = []
            for r in _records(pdf, cols, kinds):
                k = r[key]
                record = {c: r[c] for c in fields}
                if state is None or k != current_key:
                    current_key, state = k, record
                else:
                    state = fn(state, record)
                if not (stored and r[stored]):
                    rows.append((r[order_by], *[state[c] for c in out_fields]))
            yield _to_wire(rows, schema)

    staged = _flags(df.select(*cols), cols)
    first = [F.desc(name) for name in marks]
    ordered = staged.repartition(key).sortWithinPartitions(key, *first, order_by)
    return _from_wire(ordered.mapInPandas(run, _wire_schema(schema)), schema)


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, value) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> value``."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def accumulate(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    acc: Accumulator,
    result_name: str,
    result_type: T.DataType,
    stored: str = "acc",
) -> DataFrame:
    """One row per group: its columns, the accumulator of all its values (``stored``) and its result.

    A row with an accumulator from an earlier run in ``stored`` is merged
    instead of added.  Each task first combines the rows it reads, so a hot
    group is shuffled as a few accumulators.  Accumulators must be picklable.
    """
    groups = list(groups)
    if stored not in df.columns:
        df = df.withColumn(stored, F.lit(None).cast("binary"))
    partial = T.StructType([*(df.schema[c] for c in groups), T.StructField(stored, T.BinaryType())])
    final = T.StructType([*partial.fields, T.StructField(result_name, result_type)])
    kinds = _kinds(df.schema)

    def combine(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found: dict[tuple, Any] = {}
            for r in _records(pdf, [*groups, value, stored], kinds):
                group = tuple(r[c] for c in groups)
                so_far = found[group] if group in found else acc.create()
                found[group] = acc.add(so_far, r[value]) if r[stored] is None else acc.merge(so_far, pickle.loads(r[stored]))
            yield _to_wire([(*group, pickle.dumps(part)) for group, part in found.items()], partial)

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for pdf in batches:
            rows = []
            for r in _records(pdf, [*groups, stored], kinds):
                group, part = tuple(r[c] for c in groups), pickle.loads(r[stored])
                if group == current:
                    total = acc.merge(total, part)
                    continue
                if current is not None:
                    rows.append((*current, pickle.dumps(total), acc.result(total)))
                current, total = group, part
            yield _to_wire(rows, final)
        if current is not None:
            yield _to_wire([(*current, pickle.dumps(total), acc.result(total))], final)

    staged = _flags(df.select(*groups, value, stored), [*groups, value, stored])
    parts = _from_wire(staged.mapInPandas(combine, _wire_schema(partial)), partial)
    ordered = _flags(parts, [*groups, stored]).repartition(*groups).sortWithinPartitions(*groups)
    return _from_wire(ordered.mapInPandas(merge, _wire_schema(final)), final)


def aggregate_count_window(
    df: DataFrame,
    key: str,
    n_col: str,
    value: str,
    size: int,
    slide: int,
    acc: Accumulator,
    result_name: str,
    result_type: T.DataType,
    keep: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Count windows evaluated with a user accumulator.

    Rows must be numbered 1, 2, ... per key in ``n_col``.  Each key is split
    into blocks of record numbers; a block also receives the ``size - 1``
    records before it.  Inside a task, records are added to one accumulator
    per pane (the greatest common divisor of ``size`` and ``slide``), and each
    firing merges the panes of its window, so ``merge`` combines partial accumulators as a distributed
    aggregate would.
    """
    keep, pane = list(keep), math.gcd(size, slide)
    width = max(rows_per_block - rows_per_block % slide, size, slide)
    data_cols = list(dict.fromkeys([key, n_col, value, *keep]))
    cols = [*data_cols, "_kf_nb", "_kf_carry"]
    both = with_carried_rows(df, F.col(n_col), width, size - 1).select(*cols)
    schema = T.StructType(
        [df.schema[key], df.schema[n_col]]
        + [df.schema[c] for c in keep]
        + [T.StructField(result_name, result_type)]
    )
    kinds = {**_kinds(df.schema), "_kf_nb": "int"}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        panes: deque = deque()
        for pdf in batches:
            rows = []
            for r in _records(pdf, cols, kinds):
                group = (r[key], r["_kf_nb"])
                if group != current:
                    current, panes = group, deque()
                num = r[n_col]
                pane_id = (num - 1) // pane
                if not panes or panes[-1][0] != pane_id:
                    panes.append([pane_id, acc.create()])
                panes[-1][1] = acc.add(panes[-1][1], r[value])
                first_pane = (max(1, num - size + 1) - 1) // pane
                while panes and panes[0][0] < first_pane:
                    panes.popleft()
                if num % slide == 0 and not r["_kf_carry"]:
                    total = acc.create()
                    for _, part in panes:
                        total = acc.merge(total, part)
                    rows.append((r[key], num, *[r[c] for c in keep], acc.result(total)))
            yield _to_wire(rows, schema)

    staged = _flags(both, cols)
    ordered = staged.repartition(key, "_kf_nb").sortWithinPartitions(key, "_kf_nb", n_col)
    return _from_wire(ordered.mapInPandas(run, _wire_schema(schema)), schema)


def apply_time_window(
    df: DataFrame,
    key: str,
    time: Column,
    size: int,
    fn: Callable[[Any, int, int, list[dict]], Iterable[Sequence]],
    out_schema: T.StructType,
    inputs: Sequence[str],
) -> DataFrame:
    """Call ``fn(key, start, end, records)`` once per key and non-empty window.

    ``records`` lists all the window's records as dicts of ``inputs``; ``fn``
    returns any number of tuples matching ``out_schema``.  Rows are
    partitioned by (key, window) and sorted, and each task walks its windows
    in order, so a window's records are gathered across Arrow batches and the
    function is called without a per-group round trip.
    """
    cols = list(dict.fromkeys([key, *inputs]))
    timed = df.withColumn("_kf_t", time).where(F.col("_kf_t").isNotNull())
    timed = timed.select(*cols, (F.col("_kf_t") - F.pmod(F.col("_kf_t"), F.lit(size))).alias("_kf_start"))
    kinds = {**_kinds(df.schema), "_kf_start": "int"}
    all_cols = [*cols, "_kf_start"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        records: list[dict] = []
        for pdf in batches:
            rows = []
            for r in _records(pdf, all_cols, kinds):
                group = (r[key], r["_kf_start"])
                if group != current:
                    if current is not None:
                        rows.extend(fn(current[0], current[1], current[1] + size, records))
                    current, records = group, []
                records.append({c: r[c] for c in inputs})
            if rows:
                yield _to_wire(rows, out_schema)
        if current is not None:
            yield _to_wire(list(fn(current[0], current[1], current[1] + size, records)), out_schema)

    staged = _flags(timed, all_cols)
    ordered = staged.repartition(key, "_kf_start").sortWithinPartitions(key, "_kf_start")
    return _from_wire(ordered.mapInPandas(run, _wire_schema(out_schema)), out_schema)


def select_by(
    df: DataFrame, selector: Callable[[dict], Sequence[str]], inputs: Sequence[str], tags: str = "tags"
) -> DataFrame:
    """Add the route list a user selector gives each record (an Arrow-batched UDF)."""
    inputs = list(inputs)
    kinds = _kinds(df.schema)
    flag_names = [f"_kf_null_{c}" for c in inputs]

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def routes(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1, keys=[*inputs, *flag_names])
        return pd.Series([list(selector(r)) for r in _records(frame, inputs, kinds)])

    return df.withColumn(
        tags, routes(*[F.col(c) for c in inputs], *[F.col(c).isNull() for c in inputs])
    )
