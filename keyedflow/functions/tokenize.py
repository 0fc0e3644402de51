"""The word tokenizer: split at single U+0020 spaces, Java-style.

Java's ``split(" ")`` keeps leading and inner empty tokens but drops trailing
ones; an empty line gives one empty token and a line of only spaces none.
Tabs, no-break and zero-width spaces do not split, and nothing is lower-cased
or stripped of punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The tokens of a line as ``array<string>``."""
    stripped = F.rtrim(line)  # removes trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )
