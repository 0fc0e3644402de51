"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group (a language) are numbered in order,
runs of ``FAN_OUT`` nodes become their parents until one node is left, and the
groups' nodes form the last tree in the same way.

The tree is worked through as a graph whose nodes send messages forward in
time.  A node is labelled with its level and number; a priority queue ordered
by label holds each digest until its parent's turn comes.  The order beyond
one task is kept by Spark: the tree is cut into blocks of ``BLOCK`` leaves,
each block sends one digest to the next round, and an exchange brings the
digests that meet.  Then the sweep is reversed: blocks receive the siblings of
all nodes above them and hand them on, one level further down at a time, until
every leaf has its proof.  No task holds more than a block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

FAN_OUT = 8
LEVELS = 4  # of the tree in a block
BLOCK = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left: string, right: string>>"


def digest(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in text)).cast("binary"), 256)


def numbered(nodes: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 in ``order``, in the column ``at``; also ``n``, the tree's size.

    Rows are sorted over all tasks, so a tree may be larger than one holds.
    """
    placed = stored(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("row", F.monotonically_increasing_id()),
        name,
    )
    part = F.shiftright("row", 33)
    # One row per tree and partition that it reaches.
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("row").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(before, F.lit(0)) - F.col("first")
    starts = parts.select("tree", "part", shift.alias("shift"), F.sum("size").over(tree).alias("n"))
    joined = placed.withColumn("part", part).join(starts, ["tree", "part"])
    return joined.withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(digests: Sequence[str], whole: bool) -> tuple[dict[tuple[int, int], list[str]], str]:
    """Build a block's tree; returns the digests of each node's children, and the top node's digest.

    ``whole`` says that the block is all of its tree, which then ends at the
    first level with a single node; otherwise the tree has ``LEVELS`` levels.
    """
    queue = [(0, at, value) for at, value in enumerate(digests)]  # sorted, so it is a heap
    children: dict[tuple[int, int], list[str]] = {}
    while len(queue) > 1 or (not whole and queue[0][0] < LEVELS):
        level, at, _ = queue[0]
        parent, run = (level + 1, at // FAN_OUT), []
        while queue and queue[0][0] == level and queue[0][1] // FAN_OUT == parent[1]:
            run.append(heapq.heappop(queue)[2])
        children[parent] = run
        heapq.heappush(queue, (*parent, digest("".join(run))))
    return children, queue[0][2]


def _tops(group: pa.Table) -> pa.Table:
    group = group.sort_by("at")
    whole = group.column("n")[0].as_py() <= BLOCK
    _, top = _grown(group.column("digest").to_pylist(), whole)
    first = group.slice(0, 1)
    return pa.table({"tree": first.column("tree"), "at": first.column("block"), "n": [-(-first.column("n")[0].as_py() // BLOCK)], "digest": [top]})


def _handed_down(digests: Sequence[str], whole: bool, above: list[dict[str, str]]):
    """The path of each leaf of a block: from the bottom, the siblings to the left and right at each level."""
    children, _ = _grown(digests, whole)
    paths = {max(children, default=(0, 0)): above}
    for parent in sorted(children, reverse=True):
        run, path = children[parent], paths.pop(parent)
        for place, _ in enumerate(run):
            step = {"left": "".join(run[:place]), "right": "".join(run[place + 1 :])}
            paths[parent[0] - 1, parent[1] * FAN_OUT + place] = [step, *path]
    return [paths[0, at] for at in range(len(digests))]


def _with_paths(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, list]:
    nodes = nodes.sort_by("at")
    path = above.column("path")[0].as_py()
    return nodes, _handed_down(nodes.column("digest").to_pylist(), nodes.column("n")[0].as_py() <= BLOCK, path)


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, paths = _with_paths(nodes, above)
    path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes.column("tree"), "at": nodes.column("at"), "path": pa.array(paths, path_type)})


def folded(leaf: str, path: Sequence[Mapping[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in path:
        leaf = digest(step["left"] + leaf + step["right"])
    return leaf


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, paths = _with_paths(nodes, above)
    proofs = [digest("".join(step["left"] + step["right"] for step in path)) for path in paths]
    roots = [folded(leaf, path) for leaf, path in zip(nodes.column("received").to_pylist(), paths)]
    kept = nodes.select(["tree", "doc_id", "digest"])
    return kept.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(roots, pa.string()))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _rounds(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Digests of each round of blocks from the leaves up, and the last node of every tree."""
    rounds = [nodes]
    while True:
        tops = _blocks(rounds[-1]).select("tree", "block", "at", "n", "digest").groupBy("tree", "block")
        tops = stored(tops.applyInArrow(_tops, "tree string, at long, n long, digest string"), "tree_blocks")
        if not tops.where("n > 1").head(1):
            return rounds, tops
        # A tree that is done waits as a single node, which stays as it is.
        rounds.append(tops)


def _paths_down(rounds: Sequence[DataFrame], paths: DataFrame) -> DataFrame:
    """Hand the paths of the trees' last nodes down to the blocks of the first round."""
    for nodes in reversed(rounds[1:]):
        sides = _blocks(nodes).groupBy("tree", "block"), paths.withColumnRenamed("at", "block").groupBy("tree", "block")
        paths = stored(sides[0].cogroup(sides[1]).applyInArrow(_node_paths, f"tree string, at long, path {_PATH}"), "tree_paths")
    return paths


def merkle_manifest(
    docs: DataFrame, group: str = "lang", order: str = "doc_id", fields: Sequence[str] = FIELDS, received: Mapping[str, str] | None = None
) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``leaf`` is the row's digest, ``subroot`` that of its group, ``root`` that
    of the dataset.  A row's proof is its siblings at every level, from left
    to right and from the leaf up; ``proof_sha256`` is its digest.

    ``received`` names, for fields of a copy to be checked, the columns that
    hold the copy's values.  ``folded_root`` is the root that the copy's leaf
    and the proof lead to; ``verified`` tells whether it is the dataset's.
    Without it every row is checked against itself.

    Groups are compared exactly; null is a group of its own, the first.  Rows
    come by ``order`` within a group, nulls first; rows of equal order by
    their digest, so repeated rows stand together and the result is the same
    for any order of the table.  An empty table gives no rows.  Other columns
    are left out.
    """
    received = received or {}
    # Sorts null before the empty string.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"),
        F.col(order).alias("doc_id"),
        leaf_digest([F.col(name) for name in fields]).alias("digest"),
        leaf_digest([F.col(received.get(name, name)) for name in fields]).alias("received"),
    )
    leaves = numbered(leaves, ["doc_id", "digest", "received"], "leaves")
    rounds, subroots = _rounds(leaves)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = stored(numbered(groups, ["group"], "groups"), "numbered_groups")
    top_rounds, root = _rounds(groups.drop("group"))
    top = root.select("tree", "at", F.array().cast(_PATH).alias("path"))
    group_blocks = _blocks(groups.drop("group")).groupBy("tree", "block")
    group_paths = group_blocks.cogroup(_paths_down(top_rounds, top).withColumnRenamed("at", "block").groupBy("tree", "block"))
    group_paths = group_paths.applyInArrow(_node_paths, f"tree string, at long, path {_PATH}")
    paths = groups.join(group_paths.drop("tree"), "at").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    paths = _paths_down(rounds, paths).withColumnRenamed("at", "block")
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    proofs = _blocks(leaves).groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
    proofs = proofs.applyInArrow(_proofs, f"tree string, doc_id {id_type}, digest string, proof_sha256 string, folded_root string")
    found = root.first()
    joined = proofs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    joined = joined.withColumn("root", F.lit(found["digest"] if found else None).cast("string"))
    return joined.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
