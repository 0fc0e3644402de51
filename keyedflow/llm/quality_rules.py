"""Rules for text quality: repetition counts and distance from a language's usual text.

A language reference is the mix of character classes and of common words over
all different texts of that language.  Each document's own mix is compared with it
by Jensen-Shannon distance: machine output, tables and shouting use other
characters, word salad uses other words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for was with as be by this are on or it from at "
    "der die und das ist den von zu mit im ein nicht auf dem als auch sich für eine des "
    "le les et un une est que qui dans pour pas sur au par plus avec il ce elle "
    "el los y las por con para se del su al lo como más pero sus la de en"
).split()
# Words are counted in so many bins by hash, each bin being a letter.
WORD_BINS = 64
# Java patterns of the character classes, frequent ones first; all other characters are a class of their own.
CHARACTER_CLASSES = (r"[a-z]+", r"[\x00-\x20]+", r"[A-Z]+", r"[0-9]+", r"[.,;:'\"()?-]+", r"[!#$%&*+/<=>@\[\\\]^_`{|}~]+")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = 8) -> Column:
    """How many words are in windows of ``size`` words that occur twice or more in the array.

    Windows compare by a 64-bit hash, built up by doubling.
    """

    def doubled(hashes: Column, gap: int) -> Column:
        pairs = lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - gap, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + gap)))
        return let(hashes, pairs)

    hashes, gap = F.transform(words, lambda w: F.xxhash64(w)), 1
    while gap < size:
        hashes, gap = doubled(hashes, gap), 2 * gap

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        places = let(placed, lambda p: F.filter(p, lambda x, k: same(x, F.get(p, k + 1)) | same(x, F.get(p, k - 1))))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda done, i: F.struct((i + size).alias("end"), (done["n"] + F.least(F.lit(size), i + size - done["end"])).alias("n"))
        return F.aggregate(F.sort_array(F.transform(places, lambda x: x["i"])), start, step)["n"]

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def class_counts(text: Column, patterns: tuple[str, ...] = CHARACTER_CLASSES) -> Column:
    """Characters of each class, then all others; each class is taken out before the next is counted."""
    if not patterns:
        return F.array(F.char_length(text).cast("long"))
    taken = lambda rest: F.array((F.char_length(text) - F.char_length(rest)).cast("long"))
    return let(F.regexp_replace(text, patterns[0], ""), lambda rest: F.concat(taken(rest), class_counts(rest, patterns[1:])))


def text_measures(text: Column) -> Column:
    """Struct of counts over a whole text; null counts as empty.

    ``n_words`` and ``word_chars`` (words are split at ASCII white space, in
    code points), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (see ``repeated_window_words``),
    ``classes`` (characters of each class) and ``common`` (common words in
    each bin, then all other words).
    """
    text = F.coalesce(text, F.lit(""))
    length = lambda c: F.char_length(c).cast("long")
    marks = F.regexp_replace(text, r"[a-zA-Z\x00-\x20]+", "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def of_words(words: Column) -> Column:
        letter = lambda w: F.char(F.pmod(F.hash(w), F.lit(WORD_BINS)) + 48)
        found = F.array_join(F.transform(F.filter(F.transform(words, F.lower), lambda w: w.isin(COMMON_WORDS)), letter), "")
        count = lambda text, k: F.length(text) - F.length(F.replace(text, F.lit(chr(48 + k)), F.lit("")))
        common = let(found, lambda text: F.array(*(count(text, k) for k in range(WORD_BINS)), F.size(words) - F.length(text)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            length(F.array_join(words, "")).alias("word_chars"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            common.alias("common"),
        )

    return F.struct(
        let(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), of_words).alias("words"),
        let(marks, lambda x: length(x) - length(F.translate(x, SYMBOLS, ""))).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        class_counts(text).alias("classes"),
    )


def shares(counts: Column) -> Column:
    """Counts over their sum, all 0 if that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda n: F.transform(counts, lambda c: F.when(n > 0, c / n).otherwise(F.lit(0.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Per ``lang``: the number of words in its different texts, and their shares of character classes and common words.

    Takes ``lang``, a ``digest`` of the text and its measures ``m``.  A text
    counts once however often it was copied, so that copies don't make their
    own mix the usual one.  Equal texts have equal counts: their maximum is
    that of any copy, and merges before the shuffle.
    """
    counts = {"ref_words": F.col("m.words.n_words")}
    counts |= {f"class_{i}": F.col("m.classes")[i] for i in range(len(CHARACTER_CLASSES) + 1)}
    counts |= {f"common_{i}": F.col("m.words.common")[i] for i in range(WORD_BINS + 1)}
    texts = measured.groupBy("lang", "digest").agg(*(F.max(count).alias(name) for name, count in counts.items()))
    sums = texts.groupBy("lang").agg(*(F.sum(name).alias(name) for name in counts))
    of = lambda kind: shares(F.array(*(name for name in counts if name.startswith(kind))))
    return sums.select("lang", "ref_words", of("class_").alias("ref_classes"), of("common_").alias("ref_common"))


def quality_verdicts(
    docs: DataFrame,
    character_limit: tuple[float, float] = (0.16, 1.0),
    word_limit: tuple[float, float] = (0.14, 1.8),
    min_words: int = 20,
    min_reference_words: int = 1000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Counts, distances and ``kept`` for every row of ``docs(doc_id, text, lang)``.

    ``base_failed`` marks texts of under 20 words or with over 30 % of them in
    repeated windows.  ``kept`` is false for those, and for texts whose
    characters or common words are farther from their language's reference
    than the limits.  As the histogram of a short text is far from any other by
    chance, a limit ``(a, b)`` stands for ``a + b / sqrt(n_words)``, texts of
    fewer than ``min_words`` words aren't compared, and a reference needs
    ``min_reference_words``.  Rows without a language share a reference.  Null text
    counts as empty.  The columns of ``docs`` named in ``keep`` are returned in
    a struct ``row``.
    """
    lang = F.coalesce("lang", F.lit(""))
    row = [F.struct(*keep).alias("row")] if keep else []
    rows = docs.select("doc_id", lang.alias("lang"), F.xxhash64("text").alias("digest"), text_measures(F.col("text")).alias("m"), *row)
    measured = stored(rows, "text_measures")
    row = ["row"] if keep else []
    flat = measured.select("doc_id", "lang", "m.words.*", "m.n_symbols", "m.n_dup_lines", "m.classes", *row)
    references = stored(language_references(measured), "references")
    distance = lambda own: jensen_shannon(shares(F.col(own)), F.col(f"ref_{own}"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    limit = lambda a, b: a + b / F.sqrt("n_words")
    far = (F.col("character_distance") > limit(*character_limit)) | (F.col("word_distance") > limit(*word_limit))
    compared = (F.col("n_words") >= min_words) & (F.col("ref_words") >= min_reference_words)
    return (
        flat.join(references, "lang")
        .withColumns({"character_distance": distance("classes"), "word_distance": distance("common"), "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & ~(compared & far))
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            *("base_failed", "kept", "character_distance", "word_distance", *row),
        )
    )
