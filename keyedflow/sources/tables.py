"""Typed schemas and loaders for the three input tables.

``sensor_readings`` holds typed readings as an at-least-once sink landed them,
``sensor_feed`` the raw ``id,timestamp,temperature`` text lines in arrival
order, and ``text_lines`` the lines of prose files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "sensor_feed": FEED_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_feed")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of Parquet files with the declared schema.

    The table may be one file (``name.parquet``), a folder of that name with
    many files, or files named ``name*.parquet`` that arrive over time.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
