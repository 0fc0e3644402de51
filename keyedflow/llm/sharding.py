"""Shards of equal bytes by histogram sort.

Rows are ordered by a key made of a hash of the text and one of the id, so
that equal texts stand together.  Only the ``shards - 1`` splitters have to be
found: each round counts the exact bytes in equal parts of the key ranges that
still hold a splitter, and goes on with the part where the sum passes the
target, until that part is small enough.  The rows are then dealt out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

_BITS = 12
_KEY_BITS = 60  # of 63 that a positive long has, a multiple of _BITS
# About what a task sorts at a time.
_BLOCK_ROWS, _BLOCK_BYTES = 20_000, 64 << 20


def sort_key(text: Column, doc_id: Column) -> Column:
    """Positive long: the upper 36 bits from the text, the lower 24 from the id."""
    low = F.xxhash64(F.lit("id"), doc_id).bitwiseAND(F.lit((1 << 24) - 1))
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 28), 24).bitwiseOR(low)


def find_splitters(sized: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Upper key bounds, exclusive, of all shards but the last, from ``sized(key, size)``.

    The driver holds at most ``shards * 4096`` sums a round.  A shard's bytes
    miss the even share by ``tolerance`` of it, or by less than one row where
    no finer cut exists.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    found = {}
    open_ = {target: (0, 0) for target in targets}  # target: (prefix, bytes below the prefix's range)
    for shift in range(_KEY_BITS - _BITS, -1, -_BITS):
        prefixes = sorted({prefix for prefix, _ in open_.values()})
        outer = F.shiftright("key", shift + _BITS)
        sums = (
            sized.where(outer.isin(prefixes))
            .groupBy(F.shiftright("key", shift).alias("part"))
            .agg(F.sum("size").alias("size"))
            .orderBy("part")
            .collect()
        )
        for target, (prefix, below) in list(open_.items()):
            parts = [(part, size) for part, size in sums if part >> _BITS == prefix]
            for part, size in parts:
                if below + size >= target:
                    break
                below += size
            else:
                continue
            if shift == 0 or size <= tolerance * total / shards:
                nearer = part if target - below < below + size - target else part + 1
                found[target] = nearer << shift
                del open_[target]
            else:
                open_[target] = (part, below)
        if not open_:
            break
    return [found.get(target, 0) for target in targets]


def equal_byte_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.002, overhead: int = 8, row_id: str | None = None
) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with all its columns, its ``shard`` and its ``slot`` there.

    A row counts as its text's bytes in UTF-8 (null: none) plus ``overhead``;
    the shards' sums of it are as near to equal as whole rows allow.  ``slot``
    numbers the rows of a shard from 0 without gaps, in an order that mixes
    its texts.  Equal texts share a shard unless a boundary falls among them.
    Repeated rows are rows of their own.  An empty table gives no rows.
    Columns of the two names are replaced.  ``row_id`` names a column that tells
    repeated rows apart; it spreads them over the slots of their shard and is
    left out of the result.

    ``docs`` is read twice, for the keys and for the rows themselves, and must
    give the same rows both times.  The rows are moved once.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    key = sort_key(text, F.col("doc_id"))
    size = (F.octet_length(text) + overhead).cast("long")
    keys = {"key": key, "order": F.xxhash64("doc_id", key, *([row_id] if row_id else []))}
    sized = stored(docs.select(size.alias("size"), *(c.alias(name) for name, c in keys.items())), "shard_keys")
    shard = sum((F.when(F.col("key") >= bound, 1).otherwise(0) for bound in find_splitters(sized, shards, tolerance)), F.lit(0))
    n_rows, n_bytes = sized.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_blocks = max(n_rows // (_BLOCK_ROWS * shards), n_bytes // (_BLOCK_BYTES * shards)) + 1
    dealt = {"shard": shard, "block": F.pmod("order", F.lit(n_blocks))}
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.withColumns(dealt).groupBy("shard", "block").agg(F.count("size").alias("n"))
    firsts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("order", "key")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != row_id)).alias("row"), *(c.alias(name) for name, c in keys.items()))
    return (
        rows.withColumns(dealt)
        .withColumn("place", F.row_number().over(inside))
        .join(firsts, ["shard", "block"])
        .select("row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )
