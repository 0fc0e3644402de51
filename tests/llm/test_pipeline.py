"""The stages of the corpus pipeline against plain Python, with missing ids, copies and repeated rows."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from keyedflow.llm.common import read_corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(4)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(12)]


def ids_and_texts(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_of_each_group_of_copies_stays(spark, sentences):
    a, b, c = sentences[:3]
    rows = [(1, a), (2, a + " end"), (None, a), (None, b), (None, b), (None, b + " end"), (3, c), (4, None), (None, None), (5, "")]
    docs = table(spark, [(*row, "s") for row in rows])
    kept = ids_and_texts(corpus_pipeline.keep_one_copy(spark, docs, ""))
    assert sum(kept.values()) == 6 and sum(n for (_, text), n in kept.items() if text and text.startswith(b)) == 1
    assert {(1, a), (3, c), (4, None), (None, None), (5, "")} <= set(kept)
    assert corpus_pipeline.keep_one_copy(spark, docs.limit(0), "").collect() == []


def test_benchmark_passages_go_with_or_without_an_id(spark, sentences, tmp_path):
    a, b, c = sentences[:3]
    spark.createDataFrame([("q1", a), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage = " ".join(a.split()[20:31])
    docs = table(spark, [(1, f"{b} {passage} {c}", "s"), (None, passage.upper(), "s"), (2, b, "s"), (None, c, "s"), (3, None, "s")])
    assert ids_and_texts(corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path))) == Counter([(2, b), (None, c), (3, None)])


def test_repeats_of_a_document_are_spread_over_its_shard(spark, sentences):
    small, large = sentences[0], sentences[1]
    docs = table(spark, [(0, small, "small"), *((k, f"{large} {k}", "large") for k in range(1, 2000))])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids_and_texts(mixed)) == set(ids_and_texts(docs))
    repeated = docs.union(table(spark, [(0, small, "small")] * 9))
    shards = corpus_pipeline.write_shards(spark, repeated, "")
    assert shards.columns == [*docs.columns, "shard", "slot"] and ids_and_texts(shards) == ids_and_texts(repeated)
    slots = sorted((r["shard"], r["slot"]) for r in shards.where("doc_id = 0").collect())
    near = sum(a[0] == b[0] and b[1] - a[1] == 1 for a, b in zip(slots, slots[1:]))
    assert len(slots) == 10 and near <= 4


def test_quality_stage_keeps_most_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    good, bad = ({r[0] for r in labels.where(f"quality = {q}").select("doc_id").collect()} for q in (1, 0))
    left = {r["doc_id"] for r in kept.collect()}
    assert len(good & left) >= 0.95 * len(good) and len(bad & left) <= 0.1 * len(bad)


def test_whole_pipeline_gives_gapless_shards(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    slots = {}
    for row in found.select("shard", "slot").collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert slots and all(sorted(own) == list(range(len(own))) for own in slots.values())
