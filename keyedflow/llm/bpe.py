"""Byte-level BPE with a given vocabulary: text to token ids and back.

A text is cut by the vocabulary's split pattern.  Most parts are words that the
vocabulary holds whole; a minimal perfect hash gives the ids of a batch's
distinct parts at once.  The others are merged from single bytes: a heap holds
the neighbours that form a token, and the one of lowest rank is joined first.

The vocabulary (a rank file of some 50,000 tokens) is read once and sent to
the tasks; its size doesn't depend on the texts.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm.common import CHUNK_BYTES, mix, prefix_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEYS_A_BUCKET = 4
_RECENT_WORDS = 300_000


def _hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each value."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    sums, down = prefix_hashes(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], lower=False)
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _places(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The place of each key under its bucket's shift."""
    return (mix(hashes + shifts.astype(np.uint64)) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Gives each of ``n`` known words a place of its own from 0 to ``n - 1``.

    Words fall into small buckets.  Every bucket has a shift, tried out when
    the table is built, that sends its words to places no other word takes.
    """

    words: pa.LargeBinaryArray  # by place
    shifts: np.ndarray  # by bucket

    @staticmethod
    def build(words: pa.LargeBinaryArray) -> PerfectHash:
        size = len(words)
        hashes = _hashes(words)
        if len(np.unique(hashes)) < size:
            raise ValueError("the vocabulary holds a token twice")
        n_buckets = size // _KEYS_A_BUCKET + 1
        buckets = (hashes % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        ends = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
        shifts, free, word_at = np.zeros(n_buckets, np.int64), np.ones(size, bool), np.zeros(size, np.int64)
        tries = np.arange(256)
        for bucket in np.argsort(-np.diff(ends), kind="stable"):
            members = order[ends[bucket] : ends[bucket + 1]]
            if not len(members):
                break
            first = 1
            while True:
                places = _places(hashes[members], (first + tries)[:, None], size)
                fits = free[places].all(axis=1)
                for k in np.flatnonzero(fits):
                    if len(np.unique(places[k])) == len(members):
                        break
                else:
                    first += len(tries)
                    continue
                break
            shifts[bucket] = first + k
            free[places[k]] = False
            word_at[places[k]] = members
        return PerfectHash(words.take(pa.array(word_at)), shifts)

    def find(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place, and whether the word there is the same."""
        hashes = _hashes(words)
        places = _places(hashes, self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)], len(self.words))
        return places, pc.equal(self.words.take(pa.array(places)), words).to_numpy(zero_copy_only=False)


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of a word, joining the neighbours of lowest rank first, from the left on ties.

    Parts are linked by the places where they start.  A heap entry whose parts
    have changed since is passed over.
    """
    size, rank_of = len(word), ranks.get
    ends = list(range(1, size + 1))  # of the part that starts here; 0 once it belongs to another
    before = list(range(-1, size - 1))
    heap = []
    for left in range(size - 1):
        rank = rank_of(word[left : left + 2])
        if rank is not None:
            heap.append((rank, left, left + 2))
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        middle = ends[left]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[left], ends[middle] = end, 0
        if end < size:
            before[end] = left
            rank = rank_of(word[left : ends[end]])
            if rank is not None:
                heapq.heappush(heap, (rank, left, ends[end]))
        if left:
            rank = rank_of(word[before[left] : end])
            if rank is not None:
                heapq.heappush(heap, (rank, before[left], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class Tokenizer:
    """A byte-level BPE vocabulary: token bytes by rank, and the pattern that cuts texts first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.table = PerfectHash.build(pa.array(list(ranks), pa.large_binary()))
        self.ids = np.array([ranks[word.as_py()] for word in self.table.words], np.int32)
        by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for word, rank in ranks.items():
            by_id[rank] = word
        self.by_id = pa.array(by_id, pa.large_binary())
        self.recent: dict[bytes, bytes] = {}  # merged words, as the next texts are likely to hold them again

    @staticmethod
    def read(spark: SparkSession, path: str) -> Tokenizer:
        """Read a rank file: on each line a token in base 64, a space and its rank."""
        rows = spark.read.text(path).where("value != ''").collect()  # one row per token of the vocabulary
        pairs = (row["value"].split(" ") for row in rows)
        return Tokenizer({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _merged(self, word: bytes) -> bytes:
        """The word's token ids as packed integers, which take a third of a list's memory."""
        found = self.recent.get(word)
        if found is None:
            if len(self.recent) >= _RECENT_WORDS:
                self.recent.clear()
            found = self.recent[word] = array("i", merged(word, self.ranks)).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        parts, ends = [], []
        for text in texts:
            parts.extend(self.pattern.findall(text))
            ends.append(len(parts))
        if not parts:
            return [np.zeros(0, np.int32) for _ in texts]
        encoded = pa.array(parts, pa.large_string()).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary())
        places, known = self.table.find(distinct)
        sizes, firsts = np.ones(len(distinct), np.int64), np.arange(len(distinct))
        unknown = np.flatnonzero(~known)
        merges = [self._merged(word) for word in distinct.take(pa.array(unknown)).to_pylist()]
        sizes[unknown] = [len(ids) // 4 for ids in merges]
        firsts[unknown] = len(distinct) + np.cumsum(sizes[unknown]) - sizes[unknown]
        tokens = np.concatenate([self.ids[places], np.frombuffer(b"".join(merges), np.int32)])
        of_part = encoded.indices.to_numpy()
        counts = sizes[of_part]
        stops = np.cumsum(counts)
        ids = tokens[np.arange(stops[-1]) + np.repeat(firsts[of_part] - stops + counts, counts)]
        text_stops = np.concatenate([[0], stops])[ends]
        return np.split(ids, text_stops[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        words = self.by_id.take(pa.array(ids))
        if words.null_count:
            raise ValueError("an id isn't in the vocabulary")
        _, offsets, data = words.buffers()
        return data.to_pybytes()[: np.frombuffer(offsets, np.int64)[len(words)]] if len(words) else b""


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``.

    Strings that look like special tokens are ordinary text.  A null or empty
    text has no ids.  Repeated rows, and rows with a null ``doc_id``, each
    give their row; other columns are left out.  Which characters count as
    letters and digits follows the Unicode version of the ``regex`` module.
    """

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(texts):
                # Whole texts of some megabytes at a time; a longer one is taken alone.
                done = sizes[first - 1] if first else 0
                last = max(int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")), first + 1)
                found = tokenizer.encode(texts[first:last].to_pylist())
                ends = np.cumsum([0, *(len(ids) for ids in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], ids], ["doc_id", "ids"])
                first = last

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``encoded(doc_id, ids)``: the bytes of its text.

    Null ids give no bytes; an id that the vocabulary lacks is an error.
    """

    def run(batches):
        for batch in batches:
            decoded = [tokenizer.decode(row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)) for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
