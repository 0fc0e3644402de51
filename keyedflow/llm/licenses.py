"""Licence texts and notices, recognised by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling.  The canonical form drops those, so a hash join with the
digests of known licences finds every copy.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence.
EQUIVALENTS = (
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("sub license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("copyright holder", "copyright owner"),
    ("merchantibility", "merchantability"),
    ("https:", "http:"),
    ("&", " and "),
)
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n(©]*(copyright *(\(c\)|©|[0-9]{4})|(\(c\)|©) *[0-9]{4})[^\n]*$"
RESERVED = "all rights reserved"
FEW_DIGESTS = 1_000_000  # about 50 MB when broadcast
# Notices that put a text under a licence, each on one line or broken once where "\n" stands.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "The ASF licenses this file to You under the Apache License, Version 2.0",
        "(the \"License\"); you may not use this file except in compliance with\nthe License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    RESERVED: ("All rights reserved.",),
}
# GNU licences: name and versions.  Their headers name the licence on one line and its version on the next.
GNU = {
    "GPL": ("General", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General", ("2.1", "3.0")),
    "AGPL": ("Affero General", ("3.0",)),
}
# Other licences that SPDX lines name.
SPDX_IDS = (
    "0BSD", "AFL-3.0", "AGPL-1.0", "Apache-1.1", "Artistic-2.0", "BSD-2-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-3.0", "CC-BY-NC-ND-4.0",
    "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CDDL-1.0", "CDDL-1.1", "ECL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2",
    "GFDL-1.1", "MIT-0", "MS-PL", "MulanPSL-2.0", "NCSA", "OFL-1.1", "OpenSSL", "PostgreSQL", "PSF-2.0", "Python-2.0", "Unlicense", "UPL-1.0",
    "WTFPL", "X11", "Zlib", "ZPL-2.1",
)
# Digests of the canonical form of whole licence texts, with and without a title line.
TEXT_DIGESTS = (
    ("Apache-2.0", "a4f874aaeee4dfe824fb3cc3dcca2009"),
    ("Artistic-1.0-Perl", "2fe792d1191a708e71b9beca097682bd"),
    ("BSD-2-Clause", "2e064967ffe6190faae1b38870f4df4a"),
    ("BSD-2-Clause", "5519cc4e9058552edc89bec6ce9be15a"),
    ("BSD-2-Clause", "813fd9d9ac9dc25946d47364f89d85b5"),
    ("BSD-2-Clause", "e42c90134ad0e94fc4a31df7ac902160"),
    ("BSD-2-Clause", "e85f966e7ba23c76367a536eb0504232"),
    ("BSD-2-Clause", "fc6e3e209d61643bfb01fc720df4f814"),
    ("BSD-3-Clause", "ddcd765ed0a3236bf96e15f76c36983a"),
    ("CC0-1.0", "93a180096f6cfcf2c0dd24f75c2eec48"),
    ("GFDL-1.2", "46854b8246da92c7dbbd4e61312d796c"),
    ("GFDL-1.3", "0910c7ce68a828123e8374e5df51820c"),
    ("GPL-1.0", "b37a688f44419d3168b23775b65749eb"),
    ("GPL-2.0", "422f821c6c0b1812cbde7c1c3be04922"),
    ("GPL-3.0", "6c7bdf1b2028403454e44e3c32401ce2"),
    ("ISC", "63179b48dd80764d198b18b1a4a65df0"),
    ("ISC", "b6ab23f33a368e7f225abed7065c8009"),
    ("LGPL-2.0", "ebf358251bfe9161668a8c8251261977"),
    ("LGPL-2.1", "1ff066c677365f47fea81c911a7c822e"),
    ("LGPL-3.0", "b31b7335bc37919e8cdd79154e04d88d"),
    ("MIT", "1007f03e84fc7d0f0796a165b418bae5"),
    ("MIT", "841232e9b654b7e13634cfad0fc2cacb"),
    ("MPL-1.1", "4ed6600fcf5321eb9dcd2181cde18632"),
    ("MPL-2.0", "b5b7a0cf4994910cd0204fba4637d6ec"),
    ("Unlicense", "0ddb544fc94f1ac376b1b27618cf995a"),
    ("Unlicense", "177abe5cfeb910234d05675b12f9342b"),
    ("Unlicense", "3c0fa66ce452e1674dc40c0df1dd055a"),
)


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form; copyright lines become empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    for old, new in EQUIVALENTS:
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.btrim(line))


def text_digest(lines: Column) -> Column:
    """Digest of a whole text from its canonical lines, wherever they break; null if nothing is left.

    Lines that only reserve all rights go with the copyright lines.
    """
    whole = F.array_join(F.array_remove(F.array_remove(lines, RESERVED), ""), " ")
    return F.when(whole != "", F.md5(whole))


def license_digests(texts: DataFrame) -> DataFrame:
    """``license, digest`` of ``texts(license, text)``, to be passed to ``license_scan``."""
    return texts.select("license", text_digest(canonical_lines(F.col("text"))).alias("digest")).where("digest is not null").distinct()


def _gnu_headers() -> Iterator[tuple[str, str]]:
    """Licence and header of the GNU licences, as published and on one line."""
    for short, (name, versions) in GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            terms = f"under the terms of the GNU {name} Public License as published by"
            for since in (f"either version {number} of the License, or", f"version {number} of the License.", f"version {number}."):
                yield f"{short}-{version}", f"it {terms}\nthe Free Software Foundation, {since}"
            later = f"the Free Software Foundation, either version {number} of the License, or (at your option) any later version."
            for kind in ("program", "library", "file"):
                yield f"{short}-{version}", f"This {kind} is free software: you can redistribute it and/or modify it {terms} {later}"
    yield "LGPL-2.1", "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."


def _spdx_lines() -> Iterator[tuple[str, str]]:
    gnu = {f"{short}-{version}" for short, (_, versions) in GNU.items() for version in versions}
    for name in sorted({*NOTICES, *SPDX_IDS, *gnu, *(name for name, _ in TEXT_DIGESTS)} - {RESERVED}):
        for end in ("", "-only", "-or-later") if name.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else ("",):
            yield name, f"SPDX-License-Identifier: {name}{end}"


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, digest`` of the licence texts and notices that come with the library."""
    notices = [(name, line) for name, lines in NOTICES.items() for line in lines]
    notices = spark.createDataFrame([*notices, *_gnu_headers(), *_spdx_lines()], "license string, text string")
    notices = notices.select("license", F.md5(F.array_join(canonical_lines(F.col("text")), "\n")).alias("digest"))
    return notices.union(spark.createDataFrame(list(TEXT_DIGESTS), "license string, digest string")).distinct()


def license_scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, license, notices`` for every row of ``docs(doc_id, text)``.

    ``license`` names the licence whose text the document is, as a whole;
    ``notices`` the licences that single lines of it, or two in a row, match, sorted.  They are
    null and empty where nothing matches, as for null and empty texts.  Rows
    with one ``doc_id`` share the findings.
    """
    known = (known if known is not None else known_licenses(docs.sparkSession)).select("license", "digest")
    if known.count() <= FEW_DIGESTS:
        known = F.broadcast(known)
    lines = canonical_lines(F.col("text"))
    # Blank lines match nothing and aren't looked up.
    own = lambda line: F.when(line != "", F.md5(line))
    pairs = lambda x: F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.when((a != "") & (b != ""), F.md5(F.concat(a, F.lit("\n"), b))))
    digests = F.transform(F.array(lines), lambda x: F.concat(F.array(text_digest(x)), F.transform(x, own), pairs(x)))[0]
    found = (
        docs.select("doc_id", F.posexplode(digests).alias("line", "digest"))
        .where("digest is not null")
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("notices"),
        )
        .withColumnRenamed("doc_id", "found_id")
    )
    joined = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    return joined.select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
