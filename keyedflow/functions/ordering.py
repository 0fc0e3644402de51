"""Total orders on temperatures used by the rolling maximum operators.

Spark already ranks NaN above +Infinity and nulls apart, but treats -0.0 and
0.0 as equal.  ``temperature_rank`` adds the sign of zero so that -0.0 ranks
below 0.0, and puts nulls below every value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temperature_rank(t: Column) -> Column:
    """A struct whose natural order is: null < -Inf < ... < -0.0 < 0.0 < ... < +Inf < NaN."""
    positive_zero = F.when(t == 0, (t.cast("string") == "0.0").cast("int")).otherwise(F.lit(0))
    return F.struct(
        t.isNotNull().alias("present"),
        t.alias("value"),
        positive_zero.alias("positive_zero"),
    )
