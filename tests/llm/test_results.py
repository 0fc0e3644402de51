"""Corpus operators against plain-Python versions on small invented texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.llm import (
    contamination,
    jobs,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
    url_filter,
)
from keyedflow.llm.common import read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = ["the", "of", "and", "to", "river", "stone", "Öl", "light", "grün", "été", "wind", "hill", "road", "field"]


def texts(seed=1, n=120):
    """Invented texts with copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    sentence = lambda size: " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", ",", str(rng.randint(0, 99))]) for _ in range(size))
    shared = [sentence(8) for _ in range(4)]
    out = ["", " \t\n", "one", "One", "a b", "x\x0by\x1cz   w"]
    while len(out) < n:
        kind = rng.random()
        if kind < 0.3 and len(out) > 8:
            words = rng.choice(out).split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
            out.append(" ".join(words))
        else:
            lines = [sentence(rng.randint(1, 25)) for _ in range(rng.randint(1, 5))] + rng.sample(shared, rng.randint(0, 2))
            rng.shuffle(lines)
            out.append("\n".join(lines))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 7 % 1009, text, "en", "abc"[k % 3]) for k, text in enumerate(texts())]
    return spark.createDataFrame([*rows, (2000, None, None, None)], "doc_id long, text string, lang string, source string").cache()


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def plain_groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = WORD.findall((text or "").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER)))
        size = min(words, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if size else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in ((a, b) for a in sets for b in sets if a < b and group[a] != group[b]):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low = min(group[a], group[b])
                high = max(group[a], group[b])
                group = {i: low if g == high else g for i, g in group.items()}
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words,block_bytes", [(2, 32 << 20), (5, 32 << 20), (2, 2000)])
def test_near_duplicates_match_all_pairs(docs, words, block_bytes):
    wanted = plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()], words, 80)
    got = by_id(near_duplicates.near_duplicate_groups(docs, words, block_bytes=block_bytes))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == wanted
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert len(set(g for _, g in wanted.values())) < len(wanted) - 5


def test_a_shared_template_makes_no_candidates(spark, monkeypatch):
    rng = random.Random(9)
    invented = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    template = invented(100)
    rows = [(k, f"{template} {invented(95)}") for k in range(1500)]  # Jaccard similarity 0.34
    near = [(2000 + k, f"{template} {rows[k][1].split(' ', 100)[100]} end{k}") for k in range(20)]
    docs = spark.createDataFrame(rows + near, "doc_id long, text string")
    sizes, plain = [], near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda links: sizes.append(plain(links)) or sizes[-1])
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert all(found[i]["component_id"] == i % 2000 for i in found)
    clusters = Counter(r["component"] for r in sizes[0].collect())
    assert len(clusters) >= 20 and max(clusters.values()) <= 3


@pytest.mark.parametrize("rows", [3, 20_000])
def test_candidates_of_large_buckets(docs, monkeypatch, rows):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", rows)
    monkeypatch.setattr(near_duplicates, "TASK_ROWS", 50)
    wanted = plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()], 2, 80)
    got = by_id(near_duplicates.near_duplicate_groups(docs, 2))
    assert {i: r["component_id"] for i, r in got.items()} == {i: group for i, (_, group) in wanted.items()}


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_benchmark_matches(spark, docs, block_bytes):
    rows = docs.collect()
    passage = next(r["text"] for r in rows if r["text"] and len(r["text"].split()) > 30).split()
    items = [(1, " ".join(passage[3:25])), (2, "WIND hill."), (3, ""), (4, None), (11, " ".join(passage[5:20]))]
    found = by_id(contamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER)))
    windows = defaultdict(set)
    for i, text in items:
        words = split(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(i))
    for row in rows:
        words, hit, names = split(row["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= own
        got = found[row["doc_id"]]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(names))
        longest = 0
        for name, text in items:
            item = split(text)
            common = {}  # length of the common run that ends at each pair of places
            for a, word in enumerate(words):
                for b, other in enumerate(item):
                    if word == other:
                        common[a, b] = common.get((a - 1, b - 1), 0) + 1
            longest = max([longest, *(n for n in common.values() if n >= min(10, len(item)))])
        assert got["match_words"] == longest
        if longest:
            item, start, there = split(dict((str(i), t) for i, t in items)[got["match_item"]]), got["match_start"], got["match_item_start"]
            assert words[start : start + longest] == item[there : there + longest]
    assert sum(r["n_hit"] > 10 for r in found.values()) >= 1


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines(spark, docs, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = by_id(line_dedup.repeated_line_bitmaps(docs, min_chars=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = lambda line: line.strip(line_dedup.SPACE).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    rows, holders = docs.collect(), defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            holders[key(line)].add(row["doc_id"])
    stays = lambda i, k: len(k) < 3 or len(holders[k]) < 3 or max(holders[k]) == i
    for row in rows:
        lines = (row["text"] or "").split("\n")
        kept = [line for line in lines if stays(row["doc_id"], key(line))]
        got = found[row["doc_id"]]
        assert (got["n_lines"], got["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert line_dedup.kept_lines(row["text"], got["keep"]) == "\n".join(kept)
    assert sum(r["n_dropped"] for r in found.values()) > 20


def test_quality_counts(spark, docs):
    looped = " ".join(["again and again the same eight words here now"] * 3) + " end"
    extra = spark.createDataFrame([(3000, looped + "\n" + looped, "en", "a")], docs.schema)
    found = by_id(quality_rules.quality_verdicts(docs.union(extra)))
    for row in docs.union(extra).collect():
        text = row["text"] or ""
        words, places = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        got = found[row["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert got["n_repeat_words"] == len(repeated)
        assert got["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[3000]["base_failed"] and not found[3000]["kept"]


def test_divergence_of_unusual_text(spark):
    rng = random.Random(5)
    normal = [" ".join(rng.choice(VOCABULARY) for _ in range(200)) for _ in range(60)]
    odd = [" ".join(rng.choice(VOCABULARY).upper() + "$$" for _ in range(200)), " ".join(str(rng.random()) for _ in range(200))]
    rows = [(i, text, "en") for i, text in enumerate(normal + odd)]
    found = by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert [i for i, row in found.items() if not row["kept"]] == [60, 61]


def test_copies_of_an_unusual_text_do_not_make_it_usual(spark):
    rng = random.Random(6)
    normal = [" ".join(rng.choice(VOCABULARY) for _ in range(200)) for _ in range(60)]
    odd = " ".join(rng.choice(VOCABULARY).upper() + "$$" for _ in range(200))
    rows = [(i, text, "en") for i, text in enumerate(normal + [odd] * 300)]
    found = by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {i for i, row in found.items() if row["kept"]} == set(range(60))


def test_language_report(spark, tmp_path):
    good = " ".join(f"{a} {b}" for a in VOCABULARY for b in VOCABULARY[:6])
    rows = [
        (1, good, "en", "a"),
        (2, good, "en", "a"),
        (3, "two  words\r\n\r\n and\tone\r \r", "en", "a"),
        (None, None, None, "a"),
        (5, "", None, None),
        (5, " \n", None, None),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(row) for row in jobs.language_report(spark, str(tmp_path)).collect()}
    n = len(good.split(" "))
    assert found == {("en", "a", 3, 2 * n + 4, 1 / 3), (None, "a", 1, 0, 1.0), (None, None, 2, 0, 1.0)}


def test_personal_data(spark):
    # Invented addresses, numbers and tokens.
    hexes = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(9)]
    rows = [(k, f'word token = "{h}" word') for k, h in enumerate(hexes)]
    rows += [
        (20, 'call +1 (555) 010-9999, token = "Zx-19-unseen" or a.b@mail.example.org_c@x.example.org'),
        (21, "4111 1111 1111 1111 and 4111111111111112 at 10.0.0.256 or 010.1.2.3.4.5.6.7"),
        (22, "colour = green, colour = blue, @example.org"),
    ]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    spans = {i: [(s["kind"], dict(rows)[i][s["start"] : s["end"]]) for s in row["spans"]] for i, row in found.items()}
    assert all(spans[k] == [("context", h)] for k, h in enumerate(hexes))
    emails = [("email", "a.b@mail.example.org"), ("email", "_c@x.example.org")]
    assert spans[20] == [*emails, ("phone", "+1 (555) 010-9999"), ("context", "Zx-19-unseen")]
    assert spans[21] == [("ip", "010.1.2.3"), ("ip", "4.5.6.7"), ("card", "4111 1111 1111 1111")]
    assert spans[22] == []


def test_personal_data_in_groups_and_running_text(spark):
    # Invented numbers.
    rows = [(k, f"phone: +1 (555) 010-99{k}, id: 4111 1111 1111 1111; please call +1 (555) 010-88{k} today") for k in range(10, 20)]
    rows += [(k, f"id: {hashlib.sha1(str(k).encode()).hexdigest()} word") for k in range(20, 30)]
    rows += [(1, "phone: 030 1234567"), (2, "id: AB12 3456 78, colour: green"), (3, "Please call 030 7654321 before noon in 2024")]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    spans = {i: [dict(rows)[i][s["start"] : s["end"]] for s in row["spans"]] for i, row in found.items()}
    assert [spans[k] for k in (1, 2, 3)] == [["030 1234567"], ["AB12 3456 78"], ["030 7654321"]]


def test_shards(docs):
    found = sharding.equal_byte_shards(docs, 5)
    rows = found.collect()
    sizes, slots = Counter(), defaultdict(list)
    texts_ = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert Counter(tuple(row)[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 8
        slots[row["shard"]].append(row["slot"])
    assert len(rows) == len(texts_) and sorted(slots) == list(range(5))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(text.encode()) + 8 for text in texts_.values())


def test_shard_job_measures_the_texts(spark, small_dir):
    texts_ = {r["doc_id"]: (r["text"] or "").encode() for r in read_corpus(spark, small_dir, "documents").collect()}
    found = jobs.document_shards(spark, small_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts_.items()}


def test_mixing_keeps_the_limit_and_every_document(spark):
    sizes = {"big": 4000, "mid": 400, "small": 100}
    rows = [(f"{source}{k}", source, "w " * 10) for source, n in sizes.items() for k in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    read = Counter(r["source"] for r in mixing.mix_sources(docs, max_repeats=3).collect())
    assert read["big"] == 400 and 115 <= read["small"] * 4 <= 121
    assert 40 < read["mid"] < 120
    flat = mixing.mix_sources(docs, max_repeats=1000, min_entropy=1.0986, budget=3000, block_words=600)
    words = Counter(r["source"] for r in flat.collect())
    assert all(abs(10 * n - 1000) <= 30 for n in words.values())
    blocks = Counter((r["mix_block"], r["source"]) for r in flat.collect())
    assert len(blocks) == 18 and max(blocks.values()) < 40


def test_licenses(spark):
    own = "Permission to use this invented text is granted.\nSub-licence it freely."
    known = licenses.license_digests(spark.createDataFrame([("invented", own)], "license string, text string"))
    rows = [
        (1, "Copyright (c) 2001 Somebody\n\nPERMISSION to use this\ninvented text is granted; sublicense it freely\n"),
        (2, own + " But not this one."),
        (3, "text\n  released under the mit licence \nAll rights reserved."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(licenses.license_scan(docs, known.union(licenses.known_licenses(spark))))
    assert [(found[i]["license"], found[i]["notices"]) for i in (1, 2, 3)] == [("invented", []), (None, []), (None, ["MIT", "all rights reserved"])]


def spam():
    return F.col("url").rlike("casino")


def test_text_of_a_page_tells_junk(spark):
    page = "<html><head><title>$$$ %%%</title></head><body><nav>### ***</nav><!-- a > b --><p>{}&amp;</p><script>x='</p>'; {{}}</script></body>"
    texts_ = ["Plain words, 5 % of them odd.", "Buy%%% now*** and###", "", "one $ in five words"]
    pages = spark.createDataFrame([(page.format(text),) for text in texts_] + [(None,)], "html string")
    found = [r[0] for r in pages.select(url_filter.is_junk(url_filter.page_text(F.col("html")))).collect()]
    assert found == [False, True, None, False, None]


def test_url_rules_and_templates(spark):
    urls = ["http://A.b.NET/x?y", "https://www.example.net/en/1", "http://x.example.com/de/", "org/fr/", "http://a.org/fr/2#t", "http://a.net", None]
    urls += [f"http://casino-{k % 2}.example.com/en/{k}.html" for k in range(30)] + [f"http://calm.example.com/en/{k}" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, jobs.URL_RULES, spam()).collect()}
    assert [found[k]["rule"] for k in range(7)] == ["net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None]
    assert [found[k]["verdict"] for k in range(7)] == ["block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (found[0]["host"], found[0]["path"], found[3]["host"], found[6]["path"]) == ("a.b.net", "/x", "", "")
    assert {found[k]["verdict"] for k in range(7, 37)} == {"block"} and {found[k]["verdict"] for k in range(37, 67)} == {"allow"}
    assert found[7]["template"] == "/en/*"


def test_a_host_with_many_path_names_is_not_one_task(spark):
    name = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    urls = [f"http://wide.example.com/{name(k)}/{'casino' if k % 2 else 'calm'}" for k in range(200)]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], spam())
    assert {(r["page_id"] % 2, r["verdict"]) for r in judged.collect()} == {(0, "allow"), (1, "block")}
    # A window by host would bring all paths of a host to one task.
    assert "Window" not in judged._jdf.queryExecution().toString()


def test_urls_are_judged_at_any_depth_and_width(spark):
    deep = [f"http://deep.example.com/a/b/c/{'x/casino' if k % 3 == 0 else 'y/calm'}-{k}" for k in range(60)]
    name = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    wide = [f"http://wide.example.com/{name(k)}/{'casino' if k % 2 else 'calm'}-{j}" for k in range(60) for j in range(12)]
    pages = spark.createDataFrame(list(enumerate([*deep, "http://deep.example.com/a/b/c/x/plain", *wide, "http://wide.example.com/b/plain"])), "page_id long, url string")
    found = url_filter.judge_urls(pages, [], spam()).collect()
    bad = lambda path: "casino" in path or "plain" in path
    assert [r["path"] for r in found if (r["verdict"] == "block") != bad(r["path"])] == []


def test_classifier_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.document_scores(spark, folder).where("held_out").join(read_corpus(spark, folder, "labels"), "doc_id").collect()
    assert len(scored) > 50
    assert sum(row["predicted"] == row["quality"] for row in scored) >= 0.95 * len(scored)


def test_common_license_text(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE."""
    docs = spark.createDataFrame([(1, "Copyright 1999 A. Person\nAll rights reserved.\n\n" + isc), (2, isc[:-9])], "doc_id long, text string")
    found = by_id(licenses.license_scan(docs))
    assert (found[1]["license"], found[2]["license"]) == ("ISC", None)


def test_license_headers_and_spdx_lines(spark):
    gpl = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    wanted = {
        'x\n# Licensed under the Apache License, Version 2.0 (the "License");\ny': "Apache-2.0",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        gpl: "GPL-2.0",
    }
    docs = spark.createDataFrame([*enumerate(wanted), (99, bsd)], "doc_id long, text string")
    found = by_id(licenses.license_scan(docs))
    assert [found[k]["notices"] for k in range(len(wanted))] == [[name] for name in wanted.values()]
    assert found[99]["license"] == "BSD-2-Clause"
