"""Jobs over the raw ``sensor_feed`` lines: parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.parsing import parse_lines, rows_where
from keyedflow.operators.rolling import rolling_max_by
from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK
from keyedflow.session import prepare, work_dir
from keyedflow.sources import tables


def good_readings(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parsed readings of the good lines; bad lines give no row."""
    p = parse_lines(df)
    return rows_where(
        p,
        F.col("_kf_reason").isNull(),
        [*[F.col(c) for c in keep], F.col("_kf_id").alias("id"), F.col("_kf_ts").alias("timestamp"),
         F.col("_kf_temp").alias("temperature")],
    )


def bad_lines(df: DataFrame) -> DataFrame:
    """The lines that fail parsing, unchanged, with the first rule each breaks."""
    p = parse_lines(df)
    return rows_where(
        p,
        F.col("_kf_reason").isNotNull(),
        [F.col("line_id"), F.col("arrived_at"), F.col("source"), F.col("line"), F.col("_kf_reason").alias("reason")],
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Every line with its parsed fields and, if it is bad, the ``reason``: one parse for both kinds."""
    names = {"_kf_reason": "reason", "_kf_id": "id", "_kf_ts": "timestamp", "_kf_temp": "temperature"}
    return parse_lines(df).withColumnsRenamed(names)


def strict_readings(df: DataFrame) -> DataFrame:
    """Parsed readings; if any line is bad, the call fails before it returns rows.

    The lines are parsed once for the check, which ends at the first bad one,
    and again when the rows are read.
    """
    reason = F.col("_kf_reason")
    bad = rows_where(parse_lines(df), reason.isNotNull(), [F.col("line_id"), reason.alias("reason")]).first()
    if bad:
        raise ValueError(f"bad sensor line {bad['line_id']}: {bad['reason']}")
    return good_readings(df)


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the raw lines, bad lines dropped."""
    prepare(spark)
    return good_readings(tables.feed(spark, tables_dir))


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the raw lines; the job fails if any line is bad."""
    prepare(spark)
    return strict_readings(tables.feed(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw line that fails parsing, with its reason, to a quarantine table, and return that."""
    prepare(spark)
    path = out_dir or work_dir(spark, "quarantine")
    bad_lines(tables.feed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def gateway_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway and hour of arrival: lines, good ones, bad ones by reason, and lines sent again.

    A line is sent again if its gateway sent the same text before, in any
    hour.  Only counts and the first arrival of each text are shuffled; lines
    without a source count as one gateway.
    """
    prepare(spark)
    parsed = parse_lines(tables.feed(spark, tables_dir)).select("source", "arrived_at", "_kf_reason")
    of_reason = lambda reason: F.count_if(F.col("_kf_reason") == reason).alias(reason)
    reasons = ("too_few_fields", "bad_timestamp", "bad_temperature")
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    counts = parsed.groupBy("source", hour).agg(
        F.count("arrived_at").alias("lines"),
        F.count_if(F.col("_kf_reason").isNull()).alias("good"),
        *map(of_reason, reasons),
        F.lit(0).cast("long").alias("first_sent"),
    )
    first = tables.feed(spark, tables_dir).groupBy("source", "line").agg(F.min("arrived_at").alias("arrived_at"))
    first = first.groupBy("source", hour).agg(F.count("line").alias("first_sent"))
    both = counts.unionByName(first, allowMissingColumns=True).groupBy("source", "hour")
    sums = both.agg(*(F.sum(c).alias(c) for c in ("lines", "good", *reasons, "first_sent")))
    return sums.withColumn("resent", F.col("lines") - F.col("first_sent")).drop("first_sent")


def rolling_max_by_per_source(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """After each good line, the hottest reading so far of its sensor through its gateway."""
    prepare(spark)
    parsed = good_readings(tables.feed(spark, tables_dir), keep=("line_id", "source"))
    payload = ["source", "id", "timestamp", "temperature"]
    return rolling_max_by(parsed, ["source", "id"], "line_id", "temperature", payload, rows_per_block=rows_per_block)
