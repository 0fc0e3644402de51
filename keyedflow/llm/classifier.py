"""A text classifier on learned word and character n-gram vectors.

Features are hashed: every word, every run of 3 and 4 bytes, and a mark for
each word that repeats the one before it.  A document is the mean of its
features' vectors, followed by a softmax layer; both are trained together with
plain stochastic gradient descent in numpy.  As the layer is linear in the
vectors, each feature's share in the score is a single number, which is all
that scoring needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keyedflow.llm.common import NOT_SPACE, mix, prefix_hashes, text_chunks, word_spans

BUCKETS = 1 << 17
NGRAMS = (3, 4)
_REPEATED = 0


def _features(data: np.ndarray, bounds: np.ndarray):
    """Pairs of feature numbers and the row number of each."""
    starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
    sums, down = prefix_hashes(data, lower=False)
    words = (sums[ends] - sums[starts]) * down[starts]
    bucket = lambda h, kind: (mix(h + np.uint64(kind)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    yield bucket(words, 1), rows
    again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1])) + 1
    yield np.full(len(again), _REPEATED), rows[again]
    row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for size in NGRAMS:
        last = len(data) - size + 1
        if last > 0:
            whole = row_of[:last] == row_of[size - 1 :]
            grams = bucket((sums[size:] - sums[:last]) * down[:last], size)
            yield grams[whole], row_of[:last][whole]


def _counted(batches):
    """Each text as its distinct features and their counts."""
    for batch in batches:
        features, counts = [], []
        for _, data, bounds in text_chunks(batch.column("text")):
            parts = list(_features(data, bounds))
            both = np.sort(np.concatenate([rows * BUCKETS + f for f, rows in parts]))
            values, sizes = np.unique(both, return_counts=True)
            ends = np.searchsorted(values, np.arange(len(bounds)) * BUCKETS)
            for a, b in zip(ends[:-1], ends[1:]):
                features.append((values[a:b] % BUCKETS).astype(np.int32).tobytes())
                counts.append(sizes[a:b].astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(features, pa.binary()), pa.array(counts, pa.binary())], ["label", "features", "counts"]
        )


@dataclass
class TextClassifier:
    """Each feature's share in the log odds of label 1, and the log odds of a text without features."""

    shares: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text of an Arrow column."""
        out = []
        for _, data, bounds in text_chunks(column):
            total, n = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for features, rows in _features(data, bounds):
                total += np.bincount(rows, self.shares[features], len(total))
                n += np.bincount(rows, minlength=len(total))
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, dims: int = 8, epochs: int = 5, rate: float = 0.3
) -> TextClassifier:
    """Fit on the texts of ``docs(doc_id, text)`` that have a ``labels(doc_id, label)``, 0 or 1.

    The model is fitted on the driver, on at most ``max_rows`` labels, drawn by
    a hash of ``doc_id``; their texts are used whole.  Rows without a label or
    ``doc_id`` are left out.  Without any rows, scores stay near one half.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .repartition(16, "doc_id")
        .mapInArrow(_counted, "label int, features binary, counts binary")
        .toArrow()
    )
    texts = sorted(zip(*(rows.column(name).to_pylist() for name in ("features", "counts", "label"))))
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.01, (BUCKETS, dims)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    texts = [(np.frombuffer(f, np.int32), np.frombuffer(c, np.float32), label) for f, c, label in texts]
    steps, step = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(texts)):
            features, counts, label = texts[k]
            counts = counts / max(1.0, counts.sum())
            hidden = counts @ vectors[features]
            odds = hidden @ layer + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            now = rate * (1 - step / steps)
            back = layer @ error
            layer -= now * np.outer(hidden, error)
            bias -= 0.1 * now * error
            vectors[features] -= 10 * now * np.outer(counts, back)  # each has a small part in the mean
            step += 1
    return TextClassifier(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def with_scores(docs: DataFrame, model: TextClassifier, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, the chance of label 1 from ``text`` alone.

    Null and empty texts get the score of a text without features.  A column
    of that name that is already there is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.shares, model.bias))
    docs = docs.drop(score)

    def run(batches):
        model = TextClassifier(*shared.value)
        for batch in batches:
            scores = pa.array(model.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score, DoubleType())]))
