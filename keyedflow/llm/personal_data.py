"""Personal data in text: known formats, and identifiers found by their context.

E-mail addresses, IPv4 addresses, card and phone numbers are recognised by
format.  They, and secrets of 32 or more hexadecimal digits, are also the seeds
of a bootstrap: the labels in front of them (``token =``, ``phone:``) and, in
running text, the one or two words before them (``call``, ``passport no.``) are
patterns.  Patterns and the values behind them form a graph whose scores feed
each other: a pattern is as good as its values, a value as good as its
patterns.  What stands behind patterns of high confidence is reported too,
whatever its format.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "context")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,}")
# A value goes on over groups with digits that single spaces part, unless they are labels themselves.
_MORE = r"(?: (?:[A-Z]{1,4} )?\(?[A-Za-z]{0,3}[0-9][A-Za-z0-9()./-]*+(?! ?[:=]))*(?: [B-HJ-Z](?![\w'.]))?"
_ALONE = r"[0-9a-fA-F]{32,}(?![^\s\"',;|.!?)])"
# Behind a sign, or behind a word if there are digits.
_VALUE = re.compile(
    rf"[:=] ?[\"']?({_ALONE}|(?=[^\s\"',;|]*[0-9]|[A-Z]{{1,4}} )[^\s\"',;|]+{_MORE}|[^\s\"',;|]+)"
    rf"|(?<=[\w.]) ({_ALONE}|(?=[^\s\"',;|:=]*[0-9]|[A-Z]{{1,4}} [0-9])[^\s\"',;|:=]+{_MORE})"
)
_LABEL = re.compile(r"([^\W\d_][\w-]{0,30}) ?$")
_WORDS = re.compile(r"(?<![\w-])(?:([^\W\d_][\w-]{0,30}) )?([^\W\d_][\w-]{0,30})\.?$")
_FOUND = "array<struct<kind:string,start:int,end:int>>"
_LABELS = "array<struct<pattern:string,value:long,seed:boolean,start:int,end:int>>"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_formats(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of e-mail and IPv4 addresses, card and phone numbers, by kind and start."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield "email", start, done
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in match[0]) <= 15:
            yield "phone", *match.span()


def labelled_values(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Values behind a label and a sign or behind words, for each such pattern, and whether they are seeds."""
    whole = {start: end for _, start, end in known}
    for match in _VALUE.finditer(text):
        start, end = match.span(match.lastindex)
        end = whole.get(start) or start + len(text[start:end].rstrip(".!?)"))
        if end - start < 4:
            continue
        if match.lastindex == 1:
            label = _LABEL.search(text, max(0, match.start() - 32), match.start())
            patterns = [label[1].lower() + match[0][0]] if label else []
        else:
            words = _WORDS.search(text, max(0, match.start() - 64), match.start())
            patterns = [f"{words[2]} ".lower()] if words else []
            if words and words[1]:
                patterns.append(f"{words[1]} {words[2]} ".lower())
        if not patterns:
            continue
        seed = _SECRET.fullmatch(text, start, end) is not None or any(a < end and start < b for _, a, b in known)
        value = hashlib.blake2b(text[start:end].encode("utf-8", "replace"), digest_size=8).digest()
        for pattern in patterns:
            yield {"pattern": pattern, "value": int.from_bytes(value, "big", signed=True), "seed": seed, "start": start, "end": end}


def _scanned(batches):
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    labels = pa.list_(
        pa.struct([("pattern", pa.string()), ("value", pa.int64()), ("seed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())])
    )
    for batch in batches:
        found, values = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = list(known_formats(text))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in known])
            values.append(list(labelled_values(text, known)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(found, kinds), pa.array(values, labels)],
            ["row", "doc_id", "known", "labelled"],
        )


def confident_patterns(values: DataFrame, rounds: int = 3, prior: float = 2.0, least: float = 0.6) -> DataFrame:
    """Score the graph of ``values(pattern, value, seed)``; returns the patterns that reach ``least``.

    A pattern's score is the sum of its distinct values' scores over their
    number plus ``prior``, so that a pattern needs several good values.  Seeds
    count 1; any other value has the mean score of its patterns.
    """
    edges = stored(values.groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("seed")), "pattern_values")
    scored = edges.withColumn("score", F.col("seed"))
    for step in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("value") + prior)).alias("confidence"))
        if step < rounds - 1:
            means = edges.join(patterns, "pattern").groupBy("value").agg(F.avg("confidence").alias("mean"))
            scored = edges.join(means, "value").withColumn("score", F.greatest("seed", "mean"))
    return stored(patterns.where(F.col("confidence") >= least), "patterns")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: all personal data of every row of ``docs(doc_id, text)``.

    ``spans`` is an array of ``kind, start, end`` in code points, end
    exclusive, by kind (e-mail, ip, card, phone, context) and start.  Kind
    ``context`` is what only its context gives away; it never overlaps
    another.  Null and empty texts have no spans; repeated rows give a row each.
    """
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _scanned, f"row long, doc_id long, known {_FOUND}, labelled {_LABELS}"
        ),
        "personal_data",
    )
    values = scanned.select("row", F.inline("labelled"))
    patterns = confident_patterns(values)
    context = F.struct(F.lit("context").alias("kind"), "start", "end")
    new = values.join(patterns, "pattern").groupBy("row").agg(F.array_sort(F.collect_set(context)).alias("new"))
    free = lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    added = F.coalesce(F.filter("new", free), F.array().cast(_FOUND))
    return scanned.join(new, "row", "left").select("doc_id", F.concat("known", added).alias("spans"))
