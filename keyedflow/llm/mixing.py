"""Temperature mixing: how often each source is read, and in which order.

A source's weight is its share of all words to the power of an exponent from 1
(as it is) to 0 (all sources alike).  The exponent is searched by interval
section until the weights reach a wanted entropy or a limit of repetition.
Weights and a budget of words give each source a number of passes over its
documents; the last pass is cut where the budget ends.  Passes are spread over
blocks, so that each block of the result holds all sources by their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

_PLACE_BITS, _PART_BITS = 48, 12
_SECTIONS = 16


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float, min_entropy: float | None = None, rounds: int = 4) -> float:
    """Exponent for ``sources(words)``.

    With ``min_entropy`` (in nats): the largest exponent whose weights reach
    it, as close to the natural mix as that allows.  Without: the smallest
    exponent at which no source is read more than ``max_repeats`` times as
    often as another.  The repetition limit holds in both cases.
    """
    total = sources.agg(F.sum("words")).first()[0]
    if not total:
        return 1.0
    shares = sources.where("words > 0").select((F.col("words") / total).alias("p"))

    def section(accepts, low: float, high: float) -> tuple[float, float]:
        """Narrow down where ``accepts``, false at ``low`` and true at ``high``, changes."""
        for _ in range(rounds):
            steps = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
            powers = [F.sum(F.pow("p", F.lit(a))) for a in steps]
            logs = [F.sum(F.pow("p", F.lit(a)) * F.log("p")) for a in steps]
            row = shares.agg(F.min("p"), F.max("p"), F.array(*powers), F.array(*logs), F.count("p")).first()
            at = next((k for k in range(1, _SECTIONS) if accepts(steps[k], row, k)), _SECTIONS)
            low, high = steps[at - 1], steps[at]
        return low, high

    repeats = lambda a, row, k: (row[1] / row[0]) ** (1 - a) <= max_repeats
    smallest = 0.0 if repeats(0.0, shares.agg(F.min("p"), F.max("p")).first(), 0) else section(repeats, 0.0, 1.0)[1]
    if min_entropy is None:
        return smallest
    too_low = lambda a, row, k: math.log(row[2][k]) - a * row[3][k] / row[2][k] < min_entropy
    return max(smallest, section(too_low, 0.0, 1.0 + 1e-9)[0])


def _last_pass(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source, the first place that its last, partial pass leaves out, from ``rows(source, place, words)``."""
    part = F.shiftright("place", _PLACE_BITS - _PART_BITS)
    parts = rows.groupBy("source_key", part.alias("part")).agg(F.sum("words").alias("words"))
    running = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    cut = parts.withColumn("upto", F.sum("words").over(running)).join(quotas.select("source_key", "rest"), "source_key")
    cut = cut.where("upto > rest").groupBy("source_key").agg(F.min(F.struct("part", "upto", "words", "rest")).alias("cut"))
    cut = cut.select("source_key", "cut.part", (F.col("cut.rest") - F.col("cut.upto") + F.col("cut.words")).alias("left"))
    running = Window.partitionBy("source_key").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("part", part).join(cut, ["source_key", "part"]).withColumn("upto", F.sum("words").over(running))
    return inside.where("upto > left").groupBy("source_key").agg(F.min("place").alias("cut"))


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    min_entropy: float | None = None,
    budget: int | None = None,
    block_words: int = 1_000_000,
) -> DataFrame:
    """A row of ``docs`` for each time it is read, with ``mix_pass``, ``mix_block`` and ``mix_place``.

    Sorted by ``mix_block`` and ``mix_place``, the rows are the mixture.
    ``budget`` is its length in words; without one, it is the least that reads
    every document once.  Each source stays below its part of the budget by
    less than one document.  Sources without any word are read once.  Rows
    with a null or empty ``source`` form one source; null text has no words;
    repeated rows are read alike.  Columns of the three names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_place")
    key = F.coalesce(F.col("source").cast("string"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - _PLACE_BITS)
    rows = stored(docs.select(key.alias("source_key"), place.alias("place"), count_words(F.col("text")).alias("words")), "mix_words")
    sources = stored(rows.groupBy("source_key").agg(F.sum("words").alias("words")), "mix_sources")
    exponent = find_exponent(sources, max_repeats, min_entropy)
    total, most = sources.where("words > 0").agg(
        F.sum(F.pow("words", F.lit(exponent))), F.max(F.pow("words", F.lit(1 - exponent)))
    ).first()
    budget = budget if budget is not None else (total or 0) * (most or 0)
    n_blocks = int(budget // block_words) + 1
    passes = F.when(F.col("words") > 0, F.round(F.pow("words", F.lit(exponent - 1)) * (budget / (total or 1)), 9)).otherwise(F.lit(1.0))
    quotas = sources.withColumn("passes", passes).withColumn("rest", (F.col("passes") - F.floor("passes")) * F.col("words"))
    quotas = stored(quotas.join(_last_pass(rows, quotas), "source_key", "left").drop("words", "rest"), "mix_quotas")
    whole = F.floor("passes").cast("int")
    times = whole + F.when(F.col("cut").isNull(), 0).otherwise((F.col("_place") < F.col("cut")).cast("int"))
    read = (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), key.alias("source_key"), place.alias("_place"))
        .join(quotas, "source_key")
        .withColumn("mix_pass", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))))
    )
    progress = (F.col("mix_pass") + F.col("_place") / (1 << _PLACE_BITS)) / F.col("passes")
    return read.withColumns(
        {
            "mix_block": F.least(F.floor(progress * n_blocks), F.lit(n_blocks - 1)),
            "mix_place": F.xxhash64(F.lit("order"), "_place", "mix_pass"),
        }
    ).select("row.*", "mix_pass", "mix_block", "mix_place")
