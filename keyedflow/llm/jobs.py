"""The corpus operators applied to the tables of a corpus folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import (
    bpe,
    classifier,
    contamination,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality_rules,
    sharding,
    url_filter,
)
from keyedflow.llm.common import read_corpus

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SHARDS = 24


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like normal text of their language."""
    return quality_rules.quality_verdicts(read_corpus(spark, tables_dir, "documents"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source: documents, words, and the share of documents that the quality rules reject.

    Words stand between single spaces and line ends, as in the word counts of
    text files.  Nulls are a language or source of their own; a null text is a
    document without words.
    """
    parts = F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "[ \n]", -1)
    words = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.array_remove(parts, ""))).cast("long")
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text", words.alias("words"))
    judged = quality_rules.quality_verdicts(docs, keep=("lang", "source", "words"))
    return judged.groupBy("row.lang", "row.source").agg(
        F.count("kept").alias("documents"),
        F.sum("row.words").alias("words"),
        (F.count_if(~F.col("kept")) / F.count("kept")).alias("rejected_share"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and where in the mixture each document is read, small sources up to twice."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all places as ``kind:start:end``."""
    found = personal_data.personal_data(read_corpus(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select(
        "doc_id",
        *(of_kind(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        of_kind("context"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of words, and the one of each that stays."""
    return near_duplicates.near_duplicate_groups(read_corpus(spark, tables_dir, "documents"), words=2)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in each document."""
    return licenses.license_scan(read_corpus(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document repeats, and how many of its words do."""
    found = contamination.benchmark_matches(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "match_start",
        "match_words",
        "match_item",
        "match_item_start",
    )


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept from training, to measure the classifier on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, tables_dir: str) -> classifier.TextClassifier:
    """Learned from the labelled documents that aren't held out."""
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return classifier.train(read_corpus(spark, tables_dir, "documents"), labels)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of being labelled good, learned from the labels that aren't held out."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    scored = classifier.with_scores(docs, quality_model(spark, tables_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to read, by URL rules and by how good the texts behind similar URLs are."""
    junk = url_filter.is_junk(url_filter.page_text(F.col("html")))
    return url_filter.judge_urls(read_corpus(spark, tables_dir, "pages"), URL_RULES, junk)


def _cleaned(batches):
    for batch in batches:
        texts = zip(batch.column("text"), batch.column("keep"))
        digests = [hashlib.sha256(line_dedup.kept_lines(t.as_py(), k.as_py()).encode()).hexdigest() for t, k in texts]
        columns = [batch.column(name) for name in ("doc_id", "n_lines", "n_dropped")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest after the lines that other documents repeat are gone."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    joined = docs.join(line_dedup.repeated_line_bitmaps(docs).hint("merge"), "doc_id", "left")
    n_lines = F.coalesce("n_lines", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1))).cast("long")
    joined = joined.select("doc_id", "text", "keep", n_lines.alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return joined.mapInArrow(_cleaned, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of equal bytes, and the place in it, that each document goes to."""
    found = sharding.equal_byte_shards(read_corpus(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    size, crc32 = (F.octet_length(text) + 8).cast("long"), F.crc32(text.cast("binary"))
    return found.select(
        "doc_id", size.alias("size"), crc32.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids, as a count and a digest, and the digest of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary, ``byte_bpe_multi_50k.tiktoken``;
    the environment variable ``TOKENIZER_DIR`` names it by default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.Tokenizer.read(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    found = bpe.decode(bpe.encode(read_corpus(spark, tables_dir, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Repeated runs of each document: their number, the longest one, and digests of all and of the text without them."""
    found = periodic_runs.repeated_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
