"""Jobs over the landed ``sensor_readings`` table.

Order-sensitive jobs use ``seq`` (arrival order) and compare ids exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.render import labelled, reading_csv_line, reading_text
from keyedflow.operators import custom, medians, rolling, routing, windows
from keyedflow.operators.scan import DEFAULT_ROWS_PER_BLOCK, order_blocks, row_numbers, running_aggregates
from keyedflow.session import prepare, work_dir
from keyedflow.sources import tables
from keyedflow.sources.collections import with_position
from keyedflow.sources.text import read_indexed_lines, write_indexed_lines
from keyedflow.plans.feed import good_readings

READING_COLS = ["seq", "id", "timestamp", "temperature"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.readings(spark, tables_dir)


# ---------------------------------------------------------------- projection

def project_id_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's id and temperature, unchanged, one row per input row."""
    return _readings(spark, tables_dir).select("seq", "id", "temperature")


def _id_and_temperature(record: dict) -> tuple:
    return (record["id"], record["temperature"])


def custom_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``project_id_temperature`` through an opaque one-in, one-out Python mapper."""
    out = T.StructType([T.StructField("id", T.StringType()), T.StructField("temperature", T.DoubleType())])
    return custom.map_records(
        _readings(spark, tables_dir), _id_and_temperature, out, inputs=["id", "temperature"], keep=["seq"]
    )


# ------------------------------------------------------------------- routing

def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its route list: ['high'] above 30 degrees, else ['low']."""
    return routing.split_tags(_readings(spark, tables_dir).select(*READING_COLS))


def select_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the high route; the predicate reaches the Parquet scan."""
    return routing.select_high(_readings(spark, tables_dir).select(*READING_COLS))


def select_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose route list holds high or low, each once."""
    tagged = routing.split_tags(_readings(spark, tables_dir).select(*READING_COLS))
    return routing.select_routes(tagged, [routing.HIGH, routing.LOW]).select(*READING_COLS)


def _threshold_selector(record: dict) -> list[str]:
    t = record["temperature"]
    return [routing.HIGH] if t is not None and t == t and t > 30.0 else [routing.LOW]


def custom_route_selector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes from an opaque Python selector, then the 'high' route selected by name."""
    df = _readings(spark, tables_dir).select(*READING_COLS)
    tagged = custom.select_by(df, _threshold_selector, inputs=["temperature"])
    return routing.select_routes(tagged, [routing.HIGH])


def connect_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and low routes connected into one status stream, in one scan."""
    return routing.comap_by_route(_readings(spark, tables_dir))


def union_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the high, low and all routes: every reading twice."""
    return routing.union_routes(_readings(spark, tables_dir).select(*READING_COLS))


def fan_out_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read of the readings writes the high and the low table.

    A single write partitioned by route produces both tables (``route=high``
    and ``route=low``) in one pass; the returned rows are the two tables.
    """
    out = work_dir(spark, "fan_out_routes")
    routed = routing.with_route(_readings(spark, tables_dir).select(*READING_COLS))
    routed.write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select(*READING_COLS, "route")


def render_labelled_readings(spark: SparkSession, tables_dir: str, label: str = "data") -> DataFrame:
    """Each reading's text form behind a label, as a labelled print sink shows it."""
    df = _readings(spark, tables_dir)
    return df.select(
        "seq", labelled(label, reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))).alias("line")
    )


def print_routes_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high, low and all routes printed with their route name as label.

    The printed lines go to text files (one folder per route) below the
    work folder; the returned rows are the printed lines with their seq.
    """
    df = routing.union_routes(_readings(spark, tables_dir).select(*READING_COLS))
    lines = df.select(
        "seq",
        "route",
        labelled(F.col("route"), reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))).alias("line"),
    )
    out = work_dir(spark, "print_routes_labelled")
    lines.write.partitionBy("route").parquet(out)
    printed = spark.read.parquet(out)
    printed.select("route", "line").write.partitionBy("route").text(f"{out}-text")
    return printed.select("seq", "route", "line")


# ------------------------------------------------------------ rolling values

def rolling_max_by(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """After each reading, the whole record of its sensor's hottest reading so far."""
    return rolling.rolling_max_by(
        _readings(spark, tables_dir), "id", "seq", "temperature", ["id", "timestamp", "temperature"],
        rows_per_block=rows_per_block,
    )


def rolling_reduce(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """After each reading: its id and own timestamp with the sensor's maximum temperature so far."""
    return rolling.rolling_reduce(
        _readings(spark, tables_dir), "id", "seq", "temperature", ["timestamp"], rows_per_block=rows_per_block
    ).select(*READING_COLS)


def rolling_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's final hottest record, with the seq of the winning reading."""
    return rolling.latest_per_key(
        _readings(spark, tables_dir), "id", "seq", "temperature", ["id", "timestamp", "temperature"], "best_seq"
    )


def normalized_id(id_col):
    """The id with leading and trailing U+0020 removed and letters lower-cased."""
    return F.lower(F.regexp_replace(id_col, r"^ +| +\z", ""))


def key_by_expression(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Running maximum temperature keyed by a computed key, the normalized id."""
    return rolling.rolling_reduce(
        _readings(spark, tables_dir), normalized_id(F.col("id")), "seq", "temperature", [],
        key_name="norm_id", rows_per_block=rows_per_block,
    ).select("seq", "norm_id", "temperature")


def max_temperature_reducer(state: dict, nxt: dict) -> dict:
    """Keep the id, take the newer timestamp and the greater temperature.

    Nulls are skipped; a NaN, once seen, stays.
    """
    a, b = state["temperature"], nxt["temperature"]
    if a is None:
        best = b
    elif b is None:
        best = a
    elif a != a or b != b:
        best = float("nan")
    else:
        best = max(a, b)
    return {"id": state["id"], "timestamp": nxt["timestamp"], "temperature": best}


def custom_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An opaque two-record reducer folded over each sensor's readings in seq order."""
    return custom.reduce_records(
        _readings(spark, tables_dir), "id", "seq", max_temperature_reducer, ["id", "timestamp", "temperature"]
    )


# -------------------------------------------------------------- time windows

def tumbling_count_2s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and 2-second event-time window."""
    counted = windows.tumbling(
        _readings(spark, tables_dir), "id", F.col("timestamp"), 2, [F.count(F.lit(1)).alias("count")]
    )
    return counted.select("id", "window_start", (F.col("window_start") + 2).alias("window_end"), "count")


def _tumbling_count_ms(df: DataFrame, size: int) -> DataFrame:
    counted = windows.tumbling(df, "id", F.col("timestamp"), size, [F.count(F.lit(1)).alias("count")])
    return counted.select("id", ((F.col("window_start") + size) * 1000).alias("window_end"), "count")


def tumbling_apply_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 10-second window: id, window end in epoch ms, record count."""
    return _tumbling_count_ms(_readings(spark, tables_dir), 10)


def count_records_window_fn(key, start: int, end: int, records: list[dict]):
    """A window function that emits (key, window end in ms, number of records)."""
    yield (key, end * 1000, len(records))


def custom_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An opaque function over all records of each sensor's 10-second window."""
    out = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("window_end", T.LongType()), T.StructField("count", T.LongType())]
    )
    return custom.apply_time_window(
        _readings(spark, tables_dir), "id", F.col("timestamp"), 10, count_records_window_fn, out,
        inputs=["seq", "timestamp", "temperature"],
    )


def sliding_count_15s_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and 15-second window starting every 5 seconds."""
    counted = windows.sliding_counts(_readings(spark, tables_dir), "id", F.col("timestamp"), 15, 5)
    return counted.select("id", "window_start", (F.col("window_start") + 15).alias("window_end"), "count")


def session_count_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and event-time session with a 10-second gap."""
    return windows.sessions(_readings(spark, tables_dir), "id", F.col("timestamp"), 10)


def tumbling_avg_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and mean temperature per sensor and 10-second window."""
    agg = windows.tumbling(
        _readings(spark, tables_dir), "id", F.col("timestamp"), 10,
        [F.count(F.lit(1)).alias("count"), F.avg("temperature").alias("avg_temperature")],
    )
    return agg.select("id", "window_start", (F.col("window_start") + 10).alias("window_end"), "count", "avg_temperature")


def warning_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-temperature warnings and their maximum per sensor and 10-second window."""
    warnings = routing.select_high(_readings(spark, tables_dir))
    agg = windows.tumbling(
        warnings, "id", F.col("timestamp"), 10,
        [F.count(F.lit(1)).alias("warnings"), F.max("temperature").alias("max_temperature")],
    )
    return agg.select("id", ((F.col("window_start") + 10) * 1000).alias("window_end"), "warnings", "max_temperature")


def arrival_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and 10-second window of arrival (processing) time."""
    size = 10_000_000  # ten seconds in microseconds
    counted = windows.tumbling(
        _readings(spark, tables_dir), "id", windows.epoch_micros(F.col("arrived_at")), size,
        [F.count(F.lit(1)).alias("count")],
    )
    return counted.select("id", F.floor((F.col("window_start") + size) / 1000).cast("long").alias("window_end"), "count")


# ------------------------------------------------------------- count windows

def _numbered(spark: SparkSession, tables_dir: str, rows_per_block: int | None) -> DataFrame:
    df = _readings(spark, tables_dir).select("seq", "id", "temperature")
    return row_numbers(df, ["id"], "seq", "n", block=order_blocks(df, "seq", rows_per_block))


def count_window_avg(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """On every 2nd reading of a sensor, the mean temperature of its last 10 or fewer."""
    numbered = _numbered(spark, tables_dir, rows_per_block)
    return windows.count_window(
        numbered, ["id"], "n", 10, 2, [("avg_temperature", F.avg("temperature"))], keep=["seq"],
        rows_per_block=rows_per_block or DEFAULT_ROWS_PER_BLOCK,
    ).select("id", "n", "seq", "avg_temperature")


def tumbling_count_window(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """After each sensor's every 10th reading, the mean temperature of those ten."""
    numbered = _numbered(spark, tables_dir, rows_per_block)
    return windows.count_window(
        numbered, ["id"], "n", 10, 10, [("avg_temperature", F.avg("temperature"))], keep=["seq"]
    ).select("id", "n", "seq", "avg_temperature")


def _avg_create():
    return (0.0, 0)


def _avg_add(acc, value):
    if value is None:
        return acc
    return (acc[0] + value, acc[1] + 1)


def _avg_merge(a, b):
    return (a[0] + b[0], a[1] + b[1])


def _avg_result(acc):
    return acc[0] / acc[1] if acc[1] else None


AVERAGE = custom.Accumulator(_avg_create, _avg_add, _avg_merge, _avg_result)


def custom_aggregate(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """``count_window_avg`` computed by a user accumulator (double sum and count)."""
    numbered = _numbered(spark, tables_dir, rows_per_block)
    return custom.aggregate_count_window(
        numbered, "id", "n", "temperature", 10, 2, AVERAGE, "avg_temperature", T.DoubleType(), keep=["seq"],
        rows_per_block=rows_per_block or DEFAULT_ROWS_PER_BLOCK,
    ).select("id", "n", "seq", "avg_temperature")


# ------------------------------------------------------ collections and text

def collection_source(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """The readings as a list in seq order: each element with its 0-based position."""
    df = _readings(spark, tables_dir).select("seq", "id", "timestamp", "temperature")
    positioned = with_position(df.withColumnRenamed("seq", "_kf_order"), "_kf_order", "seq", rows_per_block)
    return positioned.select("seq", "id", "timestamp", "temperature")


def readings_text_roundtrip(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Write readings as ``id,timestamp,temperature`` text, read it back and parse it.

    An id with a comma can't be told from the fields behind it, so such
    readings give no row.
    """
    df = _readings(spark, tables_dir).select(*READING_COLS)
    df = df.where(~F.coalesce(F.contains("id", F.lit(",")), F.lit(False)))
    out = work_dir(spark, "readings_text_roundtrip")
    block = order_blocks(df, "seq", rows_per_block)
    write_indexed_lines(
        df, out, "seq", block, reading_csv_line(F.col("id"), F.col("timestamp"), F.col("temperature"))
    )
    back = read_indexed_lines(spark, out, "seq")
    return good_readings(back.withColumnRenamed("seq", "line_id")).withColumnRenamed("line_id", "seq")


def collection_print_job(
    spark: SparkSession, tables_dir: str, rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Print two in-memory sources with labels: readings as ``data``, line numbers as ``int``.

    The printed lines are written as text files, one folder per label; the
    returned rows are the printed lines with their label and list position.
    """
    from keyedflow.plans.text import element_source

    data = collection_source(spark, tables_dir, rows_per_block).select(
        F.lit("data").alias("label"),
        F.col("seq").cast("int").alias("seq"),
        labelled("data", reading_text(F.col("id"), F.col("timestamp"), F.col("temperature"))).alias("line"),
    )
    ints = element_source(spark, tables_dir, rows_per_block).select(
        F.lit("int").alias("label"),
        F.col("seq").cast("int").alias("seq"),
        labelled("int", F.col("value").cast("string")).alias("line"),
    )
    out = work_dir(spark, "collection_print_job")
    data.unionByName(ints).write.partitionBy("label").parquet(out)
    printed = spark.read.parquet(out)
    printed.select("label", "line").write.partitionBy("label").text(f"{out}-text")
    return printed.select("label", "seq", "line")


def lateness_bounds_job(spark: SparkSession, tables_dir: str, rows_per_block: int | None = 200_000) -> DataFrame:
    """Per sensor, how many readings come later than 10 s, 1 min, 10 min and 1 h behind the latest timestamp.

    Helps to choose how long event-time windows should wait.  A reading that
    was landed twice counts once.
    """
    df = _readings(spark, tables_dir).where("timestamp is not null").dropDuplicates(["seq"]).select("seq", "id", "timestamp")
    latest = [("latest", F.col("timestamp"), "max")]
    lagged = running_aggregates(df, [], ["seq"], latest, block=order_blocks(df, "seq", rows_per_block))
    lag = F.col("latest") - F.col("timestamp")
    bounds = {"late_10s": 10, "late_1m": 60, "late_10m": 600, "late_1h": 3600}
    late = [F.count_if(lag > seconds).alias(name) for name, seconds in bounds.items()]
    return lagged.groupBy("id").agg(F.count("seq").alias("readings"), *late, F.max(lag).alias("max_lag"))


def outlier_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their sensor's usual temperature: stuck, failed or not a number.

    Far means over five times the sensor's median distance from its median.  A
    reading that was landed twice counts once.
    """
    df = _readings(spark, tables_dir).select(*READING_COLS)
    return medians.outliers(df, "seq", "id", "temperature", 5).select(*READING_COLS, "usual")


def align_sensors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's temperature at every whole minute: its latest reading, if that is under ten minutes old."""
    df = _readings(spark, tables_dir).where("temperature is not null")
    found = windows.latest_on_grid(df, "id", "timestamp", "seq", ["temperature"], 60, 600, "minute")
    return found.select("id", "minute", "temperature", (F.col("minute") - F.col("timestamp")).alias("age"))
