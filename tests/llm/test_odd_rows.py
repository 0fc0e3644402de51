"""Nulls, empty and very long texts, repeated rows, empty tables and clashing column names."""

import pytest

from keyedflow.llm import (
    classifier,
    contamination,
    licenses,
    line_dedup,
    manifest,
    mixing,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality_rules,
    sharding,
    url_filter,
)

# Names that the operators use themselves.
CLASHING = "passes int, cut int, source_key string, row int, block int, bad int, hits int, ids int, tree int, runs int"
SCHEMA = "doc_id long, text string, lang string, source string, label int, score double, n_words long, size long, shard int, key string, digest string, " + CLASHING


TEXTS = [(1, None), (2, ""), (3, "word " * 60_000), (4, "tie tie tie"), (5, "tie tie tie"), (5, "tie tie tie"), (None, "no id"), (6, "a" * 300_000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, None, i and i % 2, 1.5, 9, 9, 9, "k", "d", 1, 1, "s", *[1] * 7) for i, text in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


def _items(docs):
    return docs.selectExpr("doc_id item_id", "text").where("length(text) < 100 or text is null")


OPERATORS = {
    "classifier": (lambda d: classifier.with_scores(d, classifier.train(d, d.select("doc_id", "label"))), 8),
    "contamination": (lambda d: contamination.benchmark_matches(d, _items(d)), 8),
    "licenses": (licenses.license_scan, 8),
    "lines": (line_dedup.repeated_line_bitmaps, 6),
    "manifest": (lambda d: manifest.merkle_manifest(d, fields=["doc_id", "text"]), 8),
    "mixing": (mixing.mix_sources, 8),
    "near copies": (near_duplicates.near_duplicate_groups, 8),
    "personal data": (personal_data.personal_data, 8),
    "quality": (quality_rules.quality_verdicts, 8),
    "runs": (periodic_runs.repeated_runs, 8),
    "shards": (lambda d: sharding.equal_byte_shards(d, 3), 8),
    "urls": (lambda d: url_filter.judge_urls(d.selectExpr("doc_id page_id", "text url", "source host", "key path"), [("block", "net/")]), 8),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_their_rows(odd, name):
    operator, n_rows = OPERATORS[name]
    assert len(operator(odd).collect()) == n_rows


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(odd, name):
    assert OPERATORS[name][0](odd.where("doc_id > 100")).collect() == []


def test_results_of_odd_texts(odd):
    groups = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert groups[5]["component_id"] == 4 and not groups[5]["kept"]
    assert groups[1]["kept"] and groups[2]["component_id"] == 2
    scores = classifier.with_scores(odd, classifier.train(odd, odd.select("doc_id", "label"))).collect()
    assert all(0 <= row["score"] <= 1 for row in scores)
