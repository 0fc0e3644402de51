"""Parsing of raw ``id,timestamp,temperature`` sensor lines.

The rules are those of a Java reader that splits on ``,`` and converts the
fields with ``Long`` and ``Double`` parsing; every check is a JVM-side Column
expression, so parsing stays inside whole-stage code generation.

* One final carriage return is removed, the line is split at every ``,`` and
  trailing empty fields are dropped; at least three fields must remain.
* Field 2 is an optional sign and decimal digits of any script (Unicode
  category Nd in the Basic Multilingual Plane), within signed 64-bit range.
* Field 3, with leading and trailing characters at or below U+0020 removed,
  is a Java floating-point literal: ``NaN``, ``Infinity``, a hexadecimal
  float, or decimal digits with optional point, exponent and type suffix.
* Further fields are ignored.  The id is field 1, unchanged.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a line is rejected, in the order the rules are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"

# A Java floating-point literal after trimming (Double.valueOf grammar).
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity"
    r"|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\z"
)
# An optional sign and ASCII digits, checked after other digits are mapped.
LONG_PATTERN = r"^[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Non-ASCII decimal digits of the BMP and their ASCII equivalents.

    Java's ``Long.parseLong`` accepts any character whose ``Character.digit``
    is defined, one UTF-16 unit at a time, so supplementary-plane digits are
    not digits to it.  The table is generated from the Unicode database.
    """
    src, dst = [], []
    for code in range(0x10000):
        ch = chr(code)
        if "0" <= ch <= "9" or unicodedata.category(ch) != "Nd":
            continue
        src.append(ch)
        dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _fields(line: Column) -> Column:
    no_cr = F.regexp_replace(line, r"\r\z", "")
    no_trailing_empty = F.regexp_replace(no_cr, r",+\z", "")
    return F.split(no_trailing_empty, ",", -1)


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_kf_reason``, ``_kf_id``, ``_kf_ts`` and ``_kf_temp`` parsed from ``line``.

    ``_kf_reason`` is null for a good line, else the first rule the line
    breaks.  The rules are staged over several projections so
    each split, translation and regular expression runs once per line
    (expressions inside ``CASE WHEN`` branches are not shared otherwise).
    """
    src, dst = unicode_digit_map()
    d = df.withColumn("_kf_fields", _fields(F.col(line)))
    d = (
        d.withColumn("_kf_n", F.size("_kf_fields"))
        .withColumn("_kf_id", F.get("_kf_fields", 0))
        .withColumn("_kf_ts_text", F.translate(F.get("_kf_fields", 1), src, dst))
        .withColumn(
            "_kf_temp_text", F.regexp_replace(F.get("_kf_fields", 2), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
        )
    )
    d = d.withColumn(
        "_kf_ts", F.when(F.col("_kf_ts_text").rlike(LONG_PATTERN), F.col("_kf_ts_text").try_cast("long"))
    ).withColumn(
        "_kf_temp",
        F.when(F.col("_kf_temp_text").rlike(JAVA_DOUBLE_PATTERN), F.col("_kf_temp_text").try_cast("double")),
    )
    d = d.withColumn(
        "_kf_reason",
        F.when(F.col("_kf_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_kf_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_kf_temp").isNull(), F.lit(BAD_TEMPERATURE)),
    )
    return d.drop("_kf_fields", "_kf_n", "_kf_ts_text", "_kf_temp_text")


def rows_where(df: DataFrame, condition: Column, columns: list[Column], otherwise: Column | None = None) -> DataFrame:
    """Keep ``columns`` of the rows where ``condition`` holds, as a generator.

    A filter over computed columns is pushed below the projection that
    computes them and evaluates them a second time; a generator emitting zero
    or one row per input row reads the computed columns once.  ``otherwise``
    (for example ``raise_error``) is evaluated for rows that fail.
    """
    packed = F.struct(*columns)
    empty_type = T.ArrayType(df.select(packed.alias("s")).schema["s"].dataType)
    fallback = otherwise if otherwise is not None else F.array().cast(empty_type)
    return df.select(F.inline(F.when(condition, F.array(packed)).otherwise(fallback)))
