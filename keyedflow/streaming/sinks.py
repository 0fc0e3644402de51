"""Streaming sinks that neither lose nor repeat rows across restarts.

* ``run_to_files``: Spark's file sink, exactly-once through its commit log.
* ``BatchTable``: rows appended by ``foreachBatch``, a folder per micro-batch until they are merged.
* ``LastBatchTable``: what the newest micro-batch left for the next one.
* ``UpsertTable``: one row per key; a micro-batch rewrites the buckets it changes.

A micro-batch that is replayed after a failure writes to a new folder.  Readers
take one finished folder of each batch, so nothing has to be overwritten.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

_BUCKET = "_kf_bucket"
BUCKET_BYTES = 16 << 20
FILE_BYTES = 128 << 20
_FIRST_ROWS = 500_000  # a bucket's rows in a table's first batch, whose size isn't known yet


def available_now(writer, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run a query until all available input is processed.

    With ``every``, an interval such as ``"10 seconds"``, the query looks for
    new input that often and runs until it is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    return query


@dataclass(frozen=True)
class Branch:
    """What one operator does with each micro-batch, and the table that it keeps."""

    fold: Callable[[DataFrame, int], None]
    read: Callable[[SparkSession], DataFrame]

    def of(self, choose: Callable[[DataFrame], DataFrame]) -> Branch:
        """The same operator on a part of each batch."""
        return Branch(lambda batch, batch_id: self.fold(choose(batch), batch_id), self.read)


def run_branches(df: DataFrame, branches: Iterable[Branch], checkpoint: str, every: str | None = None) -> None:
    """Read a stream once for several operators, which go on together after a stop."""
    branches = list(branches)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for branch in branches:
                branch.fold(batch, batch_id)
        finally:
            batch.unpersist()

    available_now(df.writeStream.foreachBatch(fold), checkpoint, every)


def create_table(df: DataFrame, path: str) -> None:
    """Write an empty table with the columns of ``df``, unless something is there."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(path)


def run_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    create_table(df, path)
    writer = df.writeStream.format("parquet").outputMode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return available_now(writer, checkpoint, every)


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark can write to."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet files into the folder ``path``, in place of an earlier result there.

    The files of the earlier result are moved to ``path/_earlier``, which
    readers pass over; nothing is deleted.  The new ones are complete before
    the first file is moved.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(f"{path}/_written/{run}")
    earlier, files = _hadoop_path(spark, f"{path}/_earlier/{run}")
    files.mkdirs(earlier)
    for source, target in ((path, earlier), (f"{path}/_written/{run}", _hadoop_path(spark, path)[0])):
        for status in files.globStatus(_hadoop_path(spark, f"{source}/part-*")[0]) or []:
            if not files.rename(status.getPath(), target):
                raise OSError(f"can't move {status.getPath().toString()} to {target.toString()}")
    return spark.read.schema(rows.schema).parquet(path)


def _read(spark: SparkSession, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    # The limit tells the optimizer that there are no rows, so that it leaves out joins with them.
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema).limit(0)


class BatchTable:
    """Rows appended micro-batch by micro-batch, each to a folder named for the batches it holds.

    Every ``merge_every`` batches, the folders of the last ones are written
    together as one, unless their files are large already.  By then all of
    them are complete and none can be replayed.  Readers take the merged
    folder; those it replaces are removed at the next merge, if this object
    wrote them.
    """

    def __init__(self, path: str, schema: T.StructType, merge_every: int = 64):
        self.path = path
        self.schema = schema
        self.merge_every = merge_every
        self._written: dict[str, int] = {}  # folders of this run and their batches
        self._replaced: list[str] = []

    def _finished(self, spark: SparkSession, batch: int | str = "*") -> dict[tuple[int, int], str]:
        """By first and last batch: the folder that was written to its end."""
        pattern, files = _hadoop_path(spark, f"{self.path}/batches={batch}-*/_SUCCESS")
        found = {}
        for folder in sorted(status.getPath().getParent().toString() for status in files.globStatus(pattern) or []):
            first, last, _ = folder.rpartition("=")[2].split("-")
            found[int(first), int(last)] = folder
        return found

    def _current(self, spark: SparkSession) -> dict[tuple[int, int], str]:
        """The finished folders without those that were merged into another."""
        current, reached = {}, -1
        for (first, last), folder in sorted(self._finished(spark).items(), key=lambda found: (found[0][0], -found[0][1])):
            if last > reached:
                current[first, last], reached = folder, last
        return current

    def _write(self, rows: DataFrame, first: int, last: int) -> str:
        folder = f"{self.path}/batches={first}-{last}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(folder)
        return folder

    def _remove(self, spark: SparkSession, folders: Iterable[str]) -> None:
        for folder in folders:
            path, files = _hadoop_path(spark, folder)
            files.delete(path, True)
            self._written.pop(folder, None)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.merge_every == 0:
            self._merge(rows.sparkSession, batch_id)
        self._written[self._write(rows, batch_id, batch_id)] = batch_id

    def _merge(self, spark: SparkSession, until: int) -> None:
        self._remove(spark, self._replaced)
        self._replaced = []
        parts = {span: folder for span, folder in self._current(spark).items() if until - self.merge_every <= span[0] <= span[1] < until}
        sizes = [files.getContentSummary(path) for path, files in (_hadoop_path(spark, folder) for folder in parts.values())]
        size, n_files = sum(s.getLength() for s in sizes), sum(s.getFileCount() for s in sizes)
        if len(parts) < 2 or size > n_files * FILE_BYTES / 2:
            return
        rows = _read(spark, self.schema, list(parts.values())).coalesce(size // FILE_BYTES + 1)
        first, last = min(first for first, _ in parts), max(last for _, last in parts)
        self._write(rows, first, last)
        self._replaced = [folder for folder, batch in self._written.items() if first <= batch <= last]

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.schema, list(self._current(spark).values()))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of the batch that was written last."""
        return _read(spark, self.schema, [self._finished(spark, batch_id)[batch_id, batch_id]])


class LastBatchTable(BatchTable):
    """A table that each micro-batch writes anew, kept as it was before the newest one for a replay."""

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        before = max((batch for batch in self._written.values() if batch < batch_id), default=0)
        self._remove(rows.sparkSession, [folder for folder, batch in self._written.items() if batch < before])
        self._written[self._write(rows, batch_id, batch_id)] = batch_id

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch."""
        found = {last: folder for (_, last), folder in self._finished(spark).items() if before is None or last < before}
        return _read(spark, self.schema, [found[max(found)]] if found else [])


class UpsertTable:
    """A table with one row per key, kept in buckets whose number follows its size.

    A micro-batch reads and writes only the buckets that hold its keys, so its
    cost depends on its keys and not on how many are stored.  Once the buckets
    exceed ``bucket_bytes`` on average, the next batch spreads the table over
    more of them.  A small file per batch says which folder holds each bucket;
    the newest one is the table.

    Rows go to buckets by their keys, or by the columns ``spread_by``.
    ``near`` is an SQL expression over the keys, such as the hour: rows that
    share it keep to about the square root of all buckets, so that batches
    leave the buckets of other hours alone.

    Folders and version files that this object wrote are removed when a later batch than the one
    that replaced them starts, as only then no replay can need them.  Keys
    must not be null.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        schema: T.StructType,
        near: str | None = None,
        spread_by: Sequence[str] | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.near = near
        self.spread_by = list(spread_by or keys)
        self.bucket_bytes = bucket_bytes
        self._written: dict[str, set[str]] = {}  # folders of this run and the buckets in them
        self._versions: list[str] = []  # files of this run that say which folder holds each bucket

    def _bucket(self, buckets: int) -> Column:
        own = F.xxhash64(*self.spread_by)
        if self.near is None:
            return F.pmod(own, F.lit(buckets))
        return F.pmod(F.xxhash64(F.expr(self.near), F.pmod(own, F.lit(math.isqrt(buckets)))), F.lit(buckets))

    def _version(self, spark: SparkSession, before: int | None = None) -> dict:
        """Of the newest batch, or the newest below ``before``: the number of buckets, and each one's folder and size."""
        pattern, files = _hadoop_path(spark, f"{self.path}/versions/*.json")
        names = sorted(status.getPath().getName() for status in files.globStatus(pattern) or [])
        names = [name for name in names if before is None or int(name.split(".")[0]) < before]
        if not names:
            return {"name": "", "buckets": 0, "folders": {}}
        stream = files.open(_hadoop_path(spark, f"{self.path}/versions/{names[-1]}")[0])
        try:
            return {"name": names[-1], **json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))}
        finally:
            stream.close()

    def _write_version(self, spark: SparkSession, batch_id: int, version: dict) -> None:
        name = f"{batch_id:012d}.{time.time_ns():020d}"
        path, files = _hadoop_path(spark, f"{self.path}/versions/{name}.unfinished")
        stream = files.create(path)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        files.rename(path, _hadoop_path(spark, f"{self.path}/versions/{name}.json")[0])
        self._versions.append(f"{name}.json")

    def _rows(self, spark: SparkSession, version: dict, buckets: Iterable[str]) -> DataFrame:
        found = [(version["folders"][b][0], b) for b in buckets if b in version["folders"]]
        return _read(spark, self.schema, [f"{self.path}/data/{name}/{_BUCKET}={b}" for name, b in found])

    def _touched(self, rows: DataFrame, buckets: int) -> list[str]:
        return [str(row[0]) for row in rows.select(self._bucket(buckets)).distinct().collect()] if buckets else []

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch."""
        version = self._version(spark, before)
        return self._rows(spark, version, version["folders"])

    def read_for(self, rows: DataFrame, before: int) -> DataFrame:
        """What was stored before a batch for the ``spread_by`` values in ``rows``."""
        version = self._version(rows.sparkSession, before)
        wanted = rows.select(*self.spread_by).distinct()
        stored = self._rows(rows.sparkSession, version, self._touched(wanted, version["buckets"]))
        return stored.join(wanted, self.spread_by, "left_semi")

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Put ``changes``, at most one row per key, in place of the rows with their keys."""
        spark = changes.sparkSession
        old = self._version(spark, batch_id)
        self._remove_replaced(spark, old, batch_id)
        changes = changes.select(*self.schema.names).persist()
        try:
            buckets, stored = old["buckets"], sum(size for _, size in old["folders"].values())
            if not buckets:
                buckets = changes.count() // _FIRST_ROWS + 1
            elif stored > buckets * self.bucket_bytes:
                buckets = 2 * stored // self.bucket_bytes
            spread_anew = buckets != old["buckets"]
            touched = list(old["folders"]) if spread_anew else self._touched(changes, buckets)
            kept = self._rows(spark, old, touched).join(changes, self.keys, "left_anti").select(*self.schema.names)
            rows = kept.unionByName(changes).withColumn(_BUCKET, self._bucket(buckets))
            name = f"{batch_id}-{uuid.uuid4().hex}"
            rows.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/data/{name}")
            pattern, files = _hadoop_path(spark, f"{self.path}/data/{name}/{_BUCKET}=*/*.parquet")
            sizes: dict[str, int] = {}
            for status in files.globStatus(pattern) or []:
                bucket = status.getPath().getParent().getName().removeprefix(f"{_BUCKET}=")
                sizes[bucket] = sizes.get(bucket, 0) + status.getLen()
            self._written[name] = set(sizes)
            folders = {b: place for b, place in old["folders"].items() if b not in touched}
            self._write_version(spark, batch_id, {"buckets": buckets, "folders": folders | {b: (name, n) for b, n in sizes.items()}})
        finally:
            changes.unpersist()

    def _remove_replaced(self, spark: SparkSession, version: dict, batch_id: int) -> None:
        """Delete what this run wrote in earlier batches and ``version`` no longer holds."""
        live = {(name, bucket) for bucket, (name, _) in version["folders"].items()}
        for name, buckets in list(self._written.items()):
            gone = {bucket for bucket in buckets if (name, bucket) not in live}
            if int(name.split("-")[0]) >= batch_id or not (gone or not buckets):
                continue
            whole = gone == buckets
            for part in [""] if whole else [f"/{_BUCKET}={bucket}" for bucket in gone]:
                path, files = _hadoop_path(spark, f"{self.path}/data/{name}{part}")
                files.delete(path, True)
            self._written[name] = buckets - gone
            if whole:
                del self._written[name]
        for name in [name for name in self._versions if name < version["name"]]:
            path, files = _hadoop_path(spark, f"{self.path}/versions/{name}")
            files.delete(path, False)
            self._versions.remove(name)

    def branch(self) -> Branch:
        """Keeps the newest row of each key of a stream of changes."""
        return Branch(self.write_batch, self.read)
