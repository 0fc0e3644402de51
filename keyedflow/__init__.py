"""keyedflow: keyed, ordered event processing on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``.  They cover text and sensor-record ingestion, word
counts, rolling per-key aggregates, routing and merging of streams, and
tumbling, sliding, session and count windows, on batch tables and on
Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need only PySpark, pandas and pyarrow, not an installed
    copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
