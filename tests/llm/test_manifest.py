"""Digests and proofs against a tree built node by node."""

import hashlib

import pytest

from keyedflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, root int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row, text):
    values = [*row[:4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, proofs):
    """``nodes``: digest and rows of each; adds to the rows' proofs what stands left and right of them."""
    while len(nodes) > 1:
        parents = []
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for k, (_, rows) in enumerate(run):
                sides = ["".join(value for value, _ in part) for part in (run[:k], run[k + 1 :])]
                for row in rows:
                    proofs[row].append(sides)
            parents.append((sha("".join(value for value, _ in run)), [row for _, rows in run for row in rows]))
        nodes = parents
    return nodes[0]


def plain_manifest(rows):
    proofs, groups = {k: [] for k in range(len(rows))}, {}
    for k in sorted(proofs, key=lambda k: (rows[k][0] is not None, rows[k][0], plain_leaf(rows[k], rows[k][4]))):
        groups.setdefault(rows[k][2], []).append((plain_leaf(rows[k], rows[k][4]), [k]))
    tops = {lang: plain_tree(nodes, proofs) for lang, nodes in groups.items()}
    root, _ = plain_tree([tops[lang] for lang in sorted(tops, key=lambda v: (v is not None, (v or "").encode()))], proofs)
    for k, row in enumerate(rows):
        value = plain_leaf(row, row[5])
        for left, right in proofs[k]:
            value = sha(left + value + right)
        yield row[0], plain_leaf(row, row[4]), tops[row[2]][0], root, sha("".join(a + b for a, b in proofs[k])), value, value == root


def rows_of(sizes):
    rows = []
    for lang, size in sizes.items():
        for k in range(size):
            number = len(rows)
            text = [f"Text {number}", None, "", "Ünï\n"][number % 4]
            rows.append((number * 37 % 100_003, "web" if k % 3 else None, lang, number % 9 or None, text, text and text.lower(), 0))
    return rows


@pytest.mark.parametrize(
    "levels,sizes",
    [
        (4, {"en": 200, None: 9, "de": 1, "": 8}),
        (1, {"en": 600, None: 65, "de": 1, "é": 64, "z": 8, "": 2}),
        (1, {f"l{k}": k + 1 for k in range(20)}),
        (2, {"en": 1}),
    ],
)
def test_matches_a_tree_built_node_by_node(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN_OUT**levels)
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    found = manifest.merkle_manifest(docs, received={"text": "received"}).collect()
    assert sorted(map(tuple, found)) == sorted(plain_manifest(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, None, "en", 1, "same", "same", 0)] * 3 + [(None, None, None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.merkle_manifest(docs).collect()
    assert len(found) == 4 and all(row["verified"] for row in found)
    assert len({row["root"] for row in found}) == 1 and len({row["subroot"] for row in found}) == 2
    assert manifest.merkle_manifest(docs.where("doc_id > 9")).collect() == []
