"""Repeated runs against a search of all periods."""

import random

import numpy as np
import pytest

from keyedflow.llm.jobs import run_digests
from keyedflow.llm.periodic_runs import extended, find_runs, repeated_runs


def plain_runs(words, min_words=6, min_periods=4):
    runs = {}
    for period in range(1, len(words) // min_periods + 1):
        start = None
        for at in range(len(words) - period + 1):
            if at + period < len(words) and words[at] == words[at + period]:
                start = at if start is None else start
                continue
            if start is not None and at + period - start >= max(min_words, min_periods * period):
                runs.setdefault((start, at + period - start), period)  # the smallest period comes first
            start = None
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(6))
def test_finds_every_run(seed):
    rng = random.Random(seed)
    n_found = 0
    for _ in range(150):
        words = []
        while len(words) < rng.randint(0, 260):
            unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 24))]
            words += (unit * rng.randint(1, 7))[: rng.randint(1, 120)]
        found = find_runs(np.array(words, np.int64))
        assert found == plain_runs(words)
        n_found += len(found)
    assert n_found > 50


def test_long_run_is_extended_in_steps():
    words = np.array([7, *([1, 2, 3] * 5000), 8], np.int64)
    assert extended(words, 9000, 3) == (1, 14998)
    assert find_runs(words) == [(1, 15000, 3)]


def test_limits_the_method_needs():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), min_periods=3)


def test_texts_keep_the_first_period(spark):
    rows = [(1, "so\tthe end the end the end the end\n"), (2, None), (3, ""), (4, "no no no no no"), (None, "é " * 6), (4, "a a b")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id int, text string, runs int")
    found = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repeated_runs(docs).collect()]
    assert found == [
        (1, 9, [(1, 8, 2)], "so the end"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 5, [], "no no no no no"),
        (None, 6, [(0, 6, 1)], "é"),
        (4, 2, [], "a a b"),
    ]
    assert repeated_runs(docs.where("doc_id > 9")).collect() == []


def test_longest_run_and_its_ties(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b"), (2, "x " * 9 + "y " * 12), (3, "x")], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_digests(docs).collect()}
    assert found == {1: (2, 0, 6, 1, 6000), 2: (2, 9, 12, 1, 12000), 3: (0, None, None, None, None)}
