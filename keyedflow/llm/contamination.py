"""Benchmark passages in a corpus, found with suffix arrays over its words.

The corpus is cut into shards of a few megabytes.  Each shard sorts the
suffixes of its documents and looks the beginning of every suffix of the
benchmark items up by binary search.  Matches of consecutive suffixes are one
longer match, so the longest verbatim one and its places in both texts follow.
Documents that share no run of words with any item can't hold a match, so they
are left out before the sort.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import ALPHANUMERIC, mix, stored, text_chunks, word_hashes

BLOCK_BYTES = 16 << 20
_MATCH = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])
_FILTER_BITS = 22


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last places have none."""
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        grams = mix(grams * np.uint64(5) + words[k : len(words) - size + 1 + k])
    return grams


class ItemWindows:
    """The distinct windows of a block of items: ``window`` consecutive words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = sorted({name for name, _ in items})
        place = {name: i for i, name in enumerate(self.names)}
        rows, sizes, owners, offsets = [], [], [], []
        column = pa.array([text for _, text in items], pa.string())
        for first, data, bounds in text_chunks(column):
            words, row = word_hashes(data, bounds, ALPHANUMERIC)
            ends = np.searchsorted(row, np.arange(len(bounds)))
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                size = min(window, b - a)
                for at in range(a, b - size + 1 if size else a):
                    rows.append(np.pad(words[at : at + size], (0, window - size)))
                    sizes.append(size)
                    owners.append(place[items[first + k][0]])
                    offsets.append(at - a)
        table = np.column_stack([np.array(sizes, np.uint64), np.array(rows, np.uint64).reshape(-1, window)])
        table, which = np.unique(table, axis=0, return_inverse=True)
        self.sizes, self.words = table[:, 0].astype(np.int64), table[:, 1:]
        # Where each window stands: its items and the places in them.
        places = np.column_stack([which.ravel(), np.array(owners, np.int64), np.array(offsets, np.int64)]).astype(np.int64)
        places = np.unique(places, axis=0)
        self.owners, self.offsets, self.owner_ends = places[:, 1], places[:, 2], np.searchsorted(places[:, 0], np.arange(len(table) + 1))
        self.least = int(self.sizes.min()) if len(table) else 0
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        if self.least:
            heads = np.zeros(len(table), np.uint64)
            for k in range(self.least):
                heads = mix(heads * np.uint64(5) + self.words[:, k])
            self.filter[heads & np.uint64(len(self.filter) - 1)] = True


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the words from there on, as far as ``depth`` words."""
    _, rank = np.unique(words, return_inverse=True)
    known = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[: len(rank) - known] = rank[known:] + 1
        both = rank * np.int64(len(rank) + 1) + following
        order = np.argsort(both, kind="stable")
        known *= 2
        changed = both[order[1:]] != both[order[:-1]]
        if known >= depth or changed.all():
            return order
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changed)])


def _search(words: np.ndarray, order: np.ndarray, windows: ItemWindows, after: bool) -> np.ndarray:
    """For each window, the number of suffixes below it, or with ``after`` also of those that begin with it."""
    low, high = np.zeros(len(windows.sizes), np.int64), np.full(len(windows.sizes), len(order))
    reach = np.arange(windows.words.shape[1])
    used = reach < windows.sizes[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        place = order[middle][:, None] + reach
        there = np.where(place < len(words), words[np.minimum(place, len(words) - 1)], 0)
        wanted = windows.words[open_]
        differs = (there != wanted) & used[open_]
        first = differs.argmax(axis=1)[:, None]
        below = np.take_along_axis(there, first, 1)[:, 0] < np.take_along_axis(wanted, first, 1)[:, 0]
        right = np.where(differs.any(axis=1), below, after)
        low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
    return low


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + sizes[i] - 1, for each i in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _longest(place: np.ndarray, row: np.ndarray, item: np.ndarray, offset: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each row with matches: row, first word, number of words, item and first word there of the longest match.

    Matches one word further on in both texts continue each other.  The first one wins a tie.
    """
    order = np.lexsort((place, place - offset, item, row))
    place, row, item, offset, size = (values[order] for values in (place, row, item, offset, size))
    same = (np.diff(row) == 0) & (np.diff(item) == 0) & (np.diff(place) == 1) & (np.diff(offset) == 1)
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    words = np.diff(starts, append=len(place)) - 1 + size[starts]
    best = starts[np.lexsort((place[starts], -words, row[starts]))]
    words = words[np.searchsorted(starts, best)]
    first = np.flatnonzero(np.diff(row[best], prepend=-1))
    return np.column_stack([row[best], place[best], words, item[best], offset[best]])[first]


def _marked(words: np.ndarray, row: np.ndarray, n_rows: int, windows: ItemWindows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word is inside a match; the pairs of row and item that match; each row's longest match."""
    none = np.zeros(len(words), bool), np.zeros((0, 2), np.int64), np.zeros((0, 5), np.int64)
    if not windows.least or len(words) < windows.least:
        return none
    heads = _grams(words, windows.least)
    maybe = windows.filter[heads & np.uint64(len(windows.filter) - 1)]
    candidates = np.bincount(row[: len(heads)][maybe], minlength=n_rows) > 0
    chosen = np.flatnonzero(candidates[row])
    if not len(chosen):
        return none
    new_row = np.flatnonzero(np.diff(row[chosen], prepend=-1))
    shard = np.insert(words[chosen], new_row, np.arange(1, len(new_row) + 1, dtype=np.uint64))  # no match spans documents
    source = np.insert(chosen, new_row, -1)
    order = suffix_array(shard, windows.words.shape[1])
    low, high = _search(shard, order, windows, False), _search(shard, order, windows, True)
    counts = high - low
    if not counts.any():
        return none
    found = np.repeat(np.arange(len(counts)), counts)
    at = source[order[_ragged(low, counts)]]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + windows.sizes[found], -1)
    owned = windows.owner_ends[found + 1] - windows.owner_ends[found]
    held = _ragged(windows.owner_ends[found], owned)
    place, size, item = np.repeat(at, owned), np.repeat(windows.sizes[found], owned), windows.owners[held]
    pairs = np.unique(np.column_stack([row[place], item]), axis=0)
    return np.cumsum(cover[:-1]) > 0, pairs, _longest(place, row[place], item, windows.offsets[held], size)


def _searched(windows):
    def run(batches):
        items = SimpleNamespace(**windows.value)
        for batch in batches:
            out = {name: [] for name in ("n_words", "hits", "items", "longest")}
            earlier = batch.column("hits"), batch.column("items"), batch.column("longest")
            for first, data, bounds in text_chunks(batch.column("text")):
                words, row = word_hashes(data, bounds, ALPHANUMERIC)
                hit, pairs, matches = _marked(words, row, len(bounds) - 1, items)
                ends = np.searchsorted(row, np.arange(len(bounds)))
                longest = {
                    own: {"start": start - int(ends[own]), "words": n, "item": items.names[item], "item_start": offset}
                    for own, start, n, item, offset in matches.tolist()
                }
                pair_ends = np.searchsorted(pairs[:, 0], np.arange(len(bounds)))
                for k in range(len(bounds) - 1):
                    own, names = hit[ends[k] : ends[k + 1]], [items.names[i] for i in pairs[pair_ends[k] : pair_ends[k + 1], 1]]
                    if before := earlier[0][first + k].as_py():
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                    out["n_words"].append(len(own))
                    out["hits"].append(np.packbits(own).tobytes() if own.any() else b"")
                    out["items"].append(sorted({*names, *(earlier[1][first + k].as_py() or [])}))
                    both = [match for match in (earlier[2][first + k].as_py(), longest.get(k)) if match]
                    out["longest"].append(max(both, key=lambda match: (match["words"], -match["start"]), default=None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.string()), _MATCH)
            columns = [pa.array(values, kind) for values, kind in zip(out.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *columns], ["doc_id", "text", *out])

    return run


def _counted(batches):
    for batch in batches:
        bits = [np.unpackbits(np.frombuffer(hits, np.uint8)).sum() for hits in batch.column("hits").to_pylist()]
        columns = [batch.column(name) for name in ("doc_id", "n_words", "longest", "items")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(bits, pa.int64())], ["doc_id", "n_words", "longest", "items", "n_hit"])


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that repeat ``window`` consecutive words of a benchmark item.

    Returns a row for each row of ``docs(doc_id, text)``: ``n_words``;
    ``n_hit``, the words inside any match; ``match_start``, ``match_words``,
    ``match_item`` and ``match_item_start``, the longest verbatim match: its
    first word in the document, its length, the item and the first word there
    (-1, 0, null and -1 without any); ``items``, the ids of the matching items
    as sorted strings.  Words are runs of ASCII letters, digits and all other
    characters beyond ASCII, without the case of A-Z.  An item with fewer words
    than ``window`` matches as a whole; null or empty texts and items have no
    words and match nothing.  An item whose id is null goes by the name "".

    The items, the query set, are looked up in blocks of about ``block_bytes``
    of text, one block after the other, so a task holds one at a time.  What is
    found is stored between blocks.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("binary").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
        F.lit(None).cast("struct<start:long,words:long,item:string,item_start:long>").alias("longest"),
    )
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(vars(ItemWindows([tuple(row) for row in rows], window)))
        found = found.mapInArrow(_searched(windows), found.schema)
        if block < n_blocks - 1:
            found = stored(found, "item_block")
    schema = "doc_id long, n_words long, longest struct<start:long,words:long,item:string,item_start:long>, items array<string>, n_hit long"
    return found.drop("text").mapInArrow(_counted, schema).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("longest.start", F.lit(-1)).alias("match_start"),
        F.coalesce("longest.words", F.lit(0)).alias("match_words"),
        F.col("longest.item").alias("match_item"),
        F.coalesce("longest.item_start", F.lit(-1)).alias("match_item_start"),
        "items",
    )
