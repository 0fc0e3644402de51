"""From raw documents to training shards.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on all that the one before it kept; all but the last return the
columns of ``documents``, to which the last adds ``shard`` and ``slot``.
``run`` applies them, storing what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import classifier, contamination, jobs, mixing, near_duplicates, sharding
from keyedflow.llm.common import ROW_ID, read_corpus, stored, with_row_ids


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the classifier takes for bad ones."""
    scored = classifier.with_scores(docs, jobs.quality_model(spark, tables_dir), "quality_score")
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def _identified(docs: DataFrame) -> DataFrame:
    """Documents without ``doc_id`` get one of their own, above all others, so that they too can be removed."""
    own = F.shiftrightunsigned(ROW_ID, 2) + F.lit(1 << 62)
    return with_row_ids(docs).withColumn(ROW_ID, F.coalesce(F.col("doc_id").cast("long"), own))


def _without(docs: DataFrame, removed: DataFrame, columns: list[str]) -> DataFrame:
    removed = stored(removed.select(F.col("doc_id").alias(ROW_ID)).distinct(), "removed")
    return docs.join(removed.hint("merge"), ROW_ID, "left_anti").select(*columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies, by five-word shingles."""
    rows = _identified(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col(ROW_ID).alias("doc_id"), "text"))
    return _without(rows, groups.where("not kept"), docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that repeat ten or more words of a benchmark item."""
    rows = _identified(docs)
    benchmark = read_corpus(spark, tables_dir, "benchmark")
    matches = contamination.benchmark_matches(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), benchmark)
    return _without(rows, matches.where("n_hit > 0"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, so that the largest has less weight."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard of equal bytes and their place there, repeats far from each other."""
    return sharding.equal_byte_shards(with_row_ids(docs), jobs.SHARDS, row_id=ROW_ID)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixture", mix_sources),
    ("shards", write_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shards of the ``documents`` table after all stages."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
