"""Runnable jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding ``sensor_readings.parquet``,
``sensor_feed.parquet`` and ``text_lines.parquet``.  Jobs that write output
put it below the session's ``spark.checkpoint.dir``.
"""

from importlib import resources


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL: a ``NAME.sql`` file beside the job code.

    The SQL (DuckDB dialect) states what the job returns, reading the input
    tables as views named ``sensor_readings``, ``sensor_feed`` and
    ``text_lines``; tests run both and compare the rows.
    """
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
