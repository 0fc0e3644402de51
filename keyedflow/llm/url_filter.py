"""Judging URLs by rules and, beyond them, by the templates of their paths.

The paths of each host form a tree.  Segments with digits become wildcards, and
so do those with too few labelled pages to judge them by, or with pages as good
or bad as those beside them, so that a few templates stand for all pages.
Labelled pages give each branch its share of bad ones, smoothed towards the
branch above; a branch that doesn't differ clearly from the one above is merged
into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host and path) that fits, as struct ``rule, verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _template(path: Column) -> Column:
    """The segments of a path, those with digits as ``*``."""
    segments = F.array_remove(F.split(path, "/"), "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def page_text(html: Column) -> Column:
    """The running text of a page: without scripts, styles, menus, comments, tags and character references."""
    hidden = r"(?is)<(script|style|nav|footer|head)\b.*?</\1\s*>|<!--.*?-->"
    return F.regexp_replace(F.regexp_replace(html, hidden, " "), r"(?s)<[^>]*>|&#?\w{1,31};", " ")


def is_junk(text: Column, share: float = 0.2) -> Column:
    """Whether more than ``share`` of a text's words hold symbols that prose has no use for; null without words."""
    words = F.regexp_count(text, F.lit(r"[^ \t-\r]+"))
    return F.when(words > 0, F.regexp_count(text, F.lit(r"[^ \t-\r]*[#*$%|<>^~_{}\\][^ \t-\r]*")) > share * words)


def _apart(k: Column, n: Column, share: Column) -> Column:
    """Whether ``k`` of ``n`` lies over two standard errors from a share."""
    return F.abs(k - n * share) > 2 * F.sqrt(n * share * (1 - share))


def path_templates(paths: DataFrame, min_labels: int, prior_rows: float) -> DataFrame:
    """``host, first, template`` for ``paths(host, first, labelled, bad)``: which segments keep their names.

    A segment is compared with the others at its depth on the host.  It keeps
    its name if it has ``min_labels`` labels and is alone there, or its share
    of bad pages differs, or it has good and bad ones, which may part further
    down.  Any other becomes a wildcard.
    """
    segments = paths.select("host", "first", "labelled", "bad", F.posexplode("first").alias("depth", "segment"))
    own = segments.groupBy("host", "depth", "segment").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
    every = own.groupBy("host", "depth").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    n, k = F.col("n"), F.col("k")
    beside = (F.col("all_k") - k + prior_rows / 2) / (F.col("all_n") - n + prior_rows)
    telling = (n == F.col("all_n")) | ((k > 0) & (k < n)) | _apart(k, n, beside)
    named = own.where((n >= min_labels) & (F.col("segment") != "*")).join(every, ["host", "depth"]).where(telling)
    joined = segments.join(named.select("host", "depth", "segment", F.col("segment").alias("name")), ["host", "depth", "segment"], "left")
    named_paths = joined.groupBy("host", "first").agg(F.array_sort(F.collect_list(F.struct("depth", F.coalesce("name", F.lit("*")).alias("name")))).alias("t"))
    found = paths.join(named_paths, ["host", "first"], "left")
    return found.select("host", "first", "labelled", "bad", F.coalesce("t.name", F.array().cast("array<string>")).alias("template"))


def template_shares(paths: DataFrame, min_labels: int, prior_rows: float) -> DataFrame:
    """``host, template, bad_share`` for ``paths(host, template, labelled, bad)``.

    The share starts as one half and is smoothed along the branches from the
    host to the template; a branch with few labels, or one that doesn't differ
    from the branch above it, is merged into that.
    """
    sums = [F.sum("labelled").alias("n"), F.sum("bad").alias("k")]
    templates = paths.groupBy("host", "template").agg(*sums)
    levels = F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")
    branches = templates.select("host", "template", "n", "k", levels)
    branches = branches.withColumn("branch", F.xxhash64("level", F.slice("template", F.lit(1), F.col("level"))))
    totals = branches.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    line = F.array_sort(F.collect_list(F.struct("level", "n", "k"))).alias("line")
    lines = branches.drop("n", "k").join(totals, ["host", "branch"]).groupBy("host", "template").agg(line)

    def smoothed(above: Column, at: Column) -> Column:
        n, k = at["n"], at["k"]
        own = (k + prior_rows * above) / (n + prior_rows)
        return F.when((at["level"] == 0) | ((n >= min_labels) & _apart(k, n, above)), own).otherwise(above)

    return lines.select("host", "template", F.aggregate("line", F.lit(0.5), smoothed).alias("bad_share"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    bad: Column | None = None,
    min_labels: int = 5,
    prior_rows: float = 2.0,
    reject: float = 0.75,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, bad_share`` for every row of ``pages(page_id, url)``.

    A rule decides on the pages it fits.  Any other page is blocked if its
    template's smoothed share of bad pages reaches ``reject``.  ``bad`` labels
    pages, from their content or a table joined to them; null means no label.
    Without labels on its host, a page's share is one half.  A null URL or one
    without ``://`` has an empty host and path and is judged like any other.
    Repeated rows are judged alike and all returned.

    The number of Spark jobs doesn't depend on how deep the paths are.
    """
    bad = F.lit(None) if bad is None else bad
    parts = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), bad.cast("boolean").cast("int").alias("bad")
    )
    parts = parts.withColumns({"found": longest_rule(F.col("host"), F.col("path"), rules), "first": _template(F.col("path"))})
    parts = stored(parts, "url_parts")
    paths = parts.groupBy("host", "first").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    templates = stored(path_templates(stored(paths, "url_paths"), min_labels, prior_rows), "url_templates")
    shares = template_shares(templates, min_labels, prior_rows)
    nodes = templates.select("host", "first", "template").join(shares, ["host", "template"])
    learned = F.when(F.col("bad_share") >= reject, F.lit("block")).otherwise(F.lit("allow"))
    return parts.join(nodes, ["host", "first"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "bad_share",
    )
