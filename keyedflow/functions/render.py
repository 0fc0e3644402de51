"""Text forms of typed readings, as a record's ``toString`` prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_number_text(col: Column) -> Column:
    """A number as Java prints it: ``null``, ``NaN``, ``Infinity``, ``30.0``, ``1.0E7``.

    Doubles have the fewest digits that read back to the same value.  Some
    JVMs print very large and small ones with more, so fewer are tried there.
    """
    text, number = col.cast("string"), col.cast("double")
    shortest = text
    for digits in (15, 14):  # behind the point; the last that reads back wins
        rounded = F.format_string(f"%.{digits}e", number)
        mantissa = F.regexp_replace(F.substring_index(rounded, "e", 1), r"(\.[0-9]+?)0+$", "$1")
        short = F.concat(mantissa, F.lit("E"), F.substring_index(rounded, "e", -1).cast("int").cast("string"))
        shortest = F.when(rounded.cast("double") == number, short).otherwise(shortest)
    long_ = F.contains(text, F.lit("E")) & (F.length(text) >= 18)
    return F.coalesce(F.when(long_, shortest).otherwise(text), F.lit("null"))


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``SensorReading{id='ID', timestamp=TS, temperature=T}``."""
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(id_col, F.lit("null")),
        F.lit("', timestamp="),
        java_number_text(ts_col),
        F.lit(", temperature="),
        java_number_text(temp_col),
        F.lit("}"),
    )


def labelled(label: Column | str, text: Column) -> Column:
    """A labelled print line: ``label> text``."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return F.concat(label_col, F.lit("> "), text)


def reading_csv_line(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``id,timestamp,temperature`` with Java number text and ``null`` for nulls."""
    return F.concat(
        F.coalesce(id_col, F.lit("null")),
        F.lit(","),
        java_number_text(ts_col),
        F.lit(","),
        java_number_text(temp_col),
    )
