"""Stretches of a text that repeat a few words over and over, by seeds and extension.

A run of period ``q`` is a stretch in which words ``q`` apart are equal.  One
that holds its period four times overlaps with itself, moved by ``q``, in at
least ``3 * q`` words.  So it shares a gram of that many words with itself, and
grams of 4, 8, 16, ... words find all periods up to their own length.  Equal
grams that follow each other in a text at such a distance are seeds.  A seed is
extended along its diagonal, the words at the same distance, as far as they
are equal; the furthest word covered is kept for each distance, so the other
seeds of a run are passed over.

A text is handled by itself, in the task that reads it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FIRST_GRAM = 4
_STEP = 1024  # words compared at a time while extending


def _equal_ahead(equal: np.ndarray) -> int:
    """How many leading values are true."""
    return len(equal) if equal.all() else int(equal.argmin())


def extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each word equals the one ``lag`` further on."""
    first, stop = at, at
    while stop + lag < len(words):
        ahead = words[stop : min(stop + _STEP, len(words) - lag)]
        same = _equal_ahead(ahead == words[stop + lag : stop + lag + len(ahead)])
        stop += same
        if same < len(ahead):
            break
    while first > 0:
        behind = words[max(first - _STEP, 0) : first]
        same = _equal_ahead((behind == words[first - len(behind) + lag : first + lag])[::-1])
        first -= same
        if same < len(behind):
            break
    return first, stop


def find_runs(words: np.ndarray, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all maximal runs in a text of numbered words, by start, then period.

    A run's period is its smallest one.  ``min_periods`` is at least 4, which
    the lengths of the grams rest on; ``min_words`` is at least 5.
    """
    if min_periods < 4 or min_words <= FIRST_GRAM:
        raise ValueError("runs must hold at least four periods and five words")
    runs = []
    names, size = words, 1
    furthest: dict[int, int] = {}
    while min_periods * (size // 2 + 1) <= len(words) or size <= FIRST_GRAM:
        if size >= FIRST_GRAM:
            order = np.argsort(names, kind="stable")
            repeated = np.flatnonzero(names[order[1:]] == names[order[:-1]])
            if not len(repeated):
                break
            seeds, lags = order[repeated], order[repeated + 1] - order[repeated]
            near = (lags <= size) & ((lags > size // 2) | (size == FIRST_GRAM))
            by_place = np.argsort(seeds[near], kind="stable")
            for at, lag in zip(seeds[near][by_place].tolist(), lags[near][by_place].tolist()):
                if at < furthest.get(lag, 0):
                    continue
                first, stop = extended(words, at, lag)
                furthest[lag] = stop
                if stop + lag - first >= max(min_words, min_periods * lag):
                    runs.append((first, stop + lag - first, lag))
        if len(names) <= size:
            break
        # A gram of twice the length is named by the pair of its halves.
        pairs = names[:-size] * np.int64(len(words) + 1) + names[size:]
        names = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _described(batches):
    for batch in batches:
        counts, runs, kept_texts = [], [], []
        for text in batch.column("text"):
            # On bytes, split() parts at ASCII white space alone.
            words = (text.as_py() or "").encode().split()
            found = []
            if len(words) > FIRST_GRAM:
                numbered = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                found = find_runs(numbered)
            counts.append(len(words))
            runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
            if found:
                keep = np.ones(len(words), bool)
                for start, length, period in found:
                    keep[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(keep)]
            kept_texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, _RUNS), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists each maximal run of at least 6 words and four periods, by
    start, then period: its first word's number from 0, its length and period
    in words.  Words are separated by ASCII white space and compared exactly.
    ``collapsed`` is the text with only the first period of each run, its
    words joined by one space.  A null text has no words and an empty
    ``collapsed``.  Repeated rows, and rows with a null ``doc_id``, each give
    their row; other columns are left out.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_described, schema)
