"""Near-duplicate groups by MinHash signatures and a multi-index Hamming join.

Every text becomes the set of its word shingles and a signature of
``CHUNKS * CHUNK`` MinHash values, each cut to 16 bits.  Two signatures that
differ in fewer than ``2 * CHUNKS`` places differ in at most one place in some
chunk (pigeonhole), so every chunk is indexed once for each place left out:
all pairs under that distance meet in a bucket.  There, signatures are compared,
and those that differ in at most ``NEAR`` places are candidates; texts that only
share a template differ in more.  Candidates that hang together form a cluster,
in which links are confirmed on the full shingle sets.  A pair at exactly the
threshold of 0.8 differs in 12 of 60 places on average; it misses every bucket,
or differs in more than ``NEAR``, with a chance below 1 in 5,000.

Texts with equal shingle sets are joined first, so copies cost one row.  In a
cluster, documents that a link has reached are not searched again, and only
links that connect groups leave the task.  Clusters beyond ``block_bytes`` are
cut into blocks whose pairs are separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import NOT_SPACE, mix, stored, text_chunks, word_hashes

CHUNKS, CHUNK = 10, 6
NEAR = 25
# Rows of a bucket compared with each other in a task, and of all buckets in one.
BUCKET_ROWS, TASK_ROWS = 20_000, 100_000
BLOCK_BYTES = 32 << 20


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, data, bounds in text_chunks(column):
        hashes, rows = word_hashes(data, bounds, NOT_SPACE)
        ends = np.searchsorted(rows, np.arange(len(bounds)))
        for first, last in zip(ends[:-1], ends[1:]):
            size = min(words, last - first)
            if not size:
                yield np.zeros(0, np.uint64)
                continue
            shingles = np.full(last - first - size + 1, size, np.uint64)
            for k in range(size):
                shingles = mix(shingles * np.uint64(3) + hashes[first + k : last - size + 1 + k])
            yield np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set that isn't empty, 16 bits each."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
    lows = np.full(len(factors), np.iinfo(np.uint64).max)
    for first in range(0, len(shingles), 4096):
        part = shingles[first : first + 4096]
        lows = np.minimum(lows, (factors[:, None] * part).min(axis=1))
    return mix(lows) & np.uint64(0xFFFF)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and place left out of it."""
    factors = np.random.default_rng(13).integers(1, 1 << 63, (CHUNKS, CHUNK), np.uint64) * np.uint64(2) + np.uint64(1)
    terms = signatures.reshape(-1, CHUNKS, CHUNK) * factors
    rest = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms
    return mix(rest ^ factors[::-1, ::-1]).reshape(-1, CHUNKS * CHUNK)


def _described(words: int):
    def run(batches):
        for batch in batches:
            sizes, digests, signatures, filled = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                filled.append(len(shingles) > 0)
                if len(shingles):
                    signatures.append(signature(shingles))
            signatures = np.array(signatures, np.uint64).reshape(-1, CHUNKS * CHUNK)
            keys = bucket_keys(signatures).view(np.int64)
            written = iter(signatures.astype(np.uint16))
            ends = np.concatenate([[0], np.cumsum(np.where(filled, keys.shape[1], 0))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([next(written).tobytes() if full else None for full in filled], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())),
                ],
                ["doc_id", "n_shingles", "digest", "signature", "keys"],
            )

    return run


def near_roots(signatures: np.ndarray, near: int = NEAR) -> np.ndarray:
    """For each signature, the number of one that steps of at most ``near`` differing places lead to."""
    roots, left = np.full(len(signatures), -1), np.arange(len(signatures))
    while len(left):
        root, left = left[0], left[1:]
        roots[root], queue = root, [root]
        while queue and len(left):
            found = (signatures[left] != signatures[queue.pop()]).sum(axis=1) <= near
            roots[left[found]] = root
            queue.extend(left[found].tolist())
            left = left[~found]
    return roots


def _candidates(table: pa.Table) -> pa.Table:
    """Links between the documents of each bucket whose signatures are near each other."""
    table = table.sort_by([("bucket", "ascending"), ("first_id", "ascending")])
    buckets, ids = table.column("bucket").to_numpy(), table.column("first_id").to_numpy()
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
    starts = np.flatnonzero(np.diff(buckets, prepend=~buckets[0]))
    sizes = np.diff(starts, append=len(buckets))
    pairs = starts[sizes == 2]
    roots = np.arange(len(ids))
    close = (signatures[pairs] != signatures[pairs + 1]).sum(axis=1) <= NEAR
    roots[pairs[close] + 1] = pairs[close]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        roots[start : start + size] = start + near_roots(signatures[start : start + size])
    links = np.unique(np.column_stack([ids, ids[roots]])[roots != np.arange(len(ids))], axis=0)
    return pa.table({"u": links[:, 0], "v": links[:, 1]})


def candidate_links(texts: DataFrame) -> DataFrame:
    """``u, v`` for ``texts(first_id, keys, signature)``: enough pairs under ``NEAR`` to connect all of them.

    A bucket with more than ``BUCKET_ROWS`` documents is cut into blocks, and
    each pair of blocks is compared by itself.
    """
    texts = texts.where("first_id is not null")
    buckets = texts.select("first_id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("key").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("blocks")
    members = stored(buckets.join(shared.select("key", blocks).hint("merge"), "key"), "buckets")
    members = members.join(texts.select("first_id", "signature"), "first_id")
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bucket = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")
    tasks = members.count() // TASK_ROWS + 1
    return (
        members.select("first_id", "signature", bucket)
        .groupBy(F.pmod("bucket", F.lit(tasks)).alias("task"))
        .applyInArrow(_candidates, "u long, v long")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node of ``edges(u, v)`` with a smaller neighbour.

    The component is its smallest node, which has no row of its own.  Each
    round hangs a node's neighbours on the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left; the number
    of rounds grows with the logarithm of a component's length.

    A node may have a large share of all links.  Each node's smallest neighbour
    is stored before it is joined to the links, so that Spark knows its size:
    it broadcasts a small table and splits a hot node's links in a large one.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        after = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = after
        both = edges.union(edges.select("v", "u"))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = stored(large, "links")
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.union(lowest).distinct(), "links")


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + sizes[i] - 1, for each i in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of a set that links of ``percent`` Jaccard similarity lead to.

    Sets that are linked share one of their rarest elements, so each set is
    compared only with those listed under its own; once reached by a link, a
    set is left out of later comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, items, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    items = rank[items]
    owner = np.repeat(np.arange(len(sets)), sizes)
    items = items[np.lexsort((items, owner))]
    rare = sizes - (sizes * percent + 99) // 100 + 1
    prefix = _ragged(starts, rare)
    order = np.argsort(items[prefix], kind="stable")
    listed = owner[prefix][order]
    list_ends = np.searchsorted(items[prefix][order], np.arange(len(counts) + 1))
    roots = np.full(len(sets), -1)
    marked, near = np.zeros(len(counts), bool), np.zeros(len(sets), bool)
    for root in range(len(sets)):
        if roots[root] >= 0:
            continue
        roots[root], queue = root, [root]
        while queue:
            this = queue.pop()
            own = items[starts[this] : starts[this] + sizes[this]]
            head = own[: rare[this]]
            near[listed[_ragged(list_ends[head], list_ends[head + 1] - list_ends[head])]] = True
            others = np.flatnonzero(near & (roots < 0))
            near[:] = False
            others = others[(100 * sizes[others] >= percent * sizes[this]) & (100 * sizes[this] >= percent * sizes[others])]
            if not len(others):
                continue
            marked[own] = True
            hits = marked[items[_ragged(starts[others], sizes[others])]]
            common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[own] = False
            found = others[100 * common >= percent * (sizes[others] + sizes[this] - common)]
            roots[found] = root
            queue.extend(found.tolist())
    return roots


def _with_sets(words: int):
    def run(batches):
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "cluster", "blocks")] + [sets], ["doc_id", "cluster", "blocks", "shingles"]
            )

    return run


def _confirmed(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        roots = linked_roots([np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")], percent)
        return pa.table({"u": ids, "v": ids[roots]}).filter(pa.array(roots != np.arange(len(ids))))

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest
    ``doc_id`` that links lead to and ``kept`` marks that document.  Texts
    without words (null, empty) have no shingles and are linked with nothing.
    Repeated rows with one ``doc_id`` share its result; a null ``doc_id``
    counts as a document only if all copies of its text have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_docs = stored(
        docs.mapInArrow(_described(words), "doc_id long, n_shingles long, digest binary, signature binary, keys array<long>"), "signatures"
    )
    same = all_docs.where("n_shingles > 0").groupBy("digest")
    kept = [F.first(name).alias(name) for name in ("keys", "signature")]
    texts = stored(same.agg(F.min("doc_id").alias("first_id"), *kept, F.first("n_shingles").alias("n")), "texts")
    candidates = candidate_links(texts)
    clusters = connected_components(candidates)
    members = clusters.union(clusters.select("component", "component").distinct())
    sized = members.join(texts.select(F.col("first_id").alias("id"), "n"), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") * 8 / block_bytes).cast("int").alias("blocks"))
    blocks = stored(blocks, "blocks")  # apart from the join, so that a large cluster's documents can be split there
    sized = stored(
        sized.join(blocks, "component").select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"), "blocks"), "clusters"
    )
    sets = docs.join(sized.hint("merge"), "doc_id").mapInArrow(
        _with_sets(words), "doc_id long, cluster long, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = paired.groupBy("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).applyInArrow(
        _confirmed(percent), "u long, v long"
    )
    components = connected_components(links).withColumnRenamed("id", "first_id")
    texts = texts.select("digest", "first_id").join(components, "first_id", "left")
    joined = all_docs.select("doc_id", "n_shingles", "digest").join(texts, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
