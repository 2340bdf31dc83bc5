"""A Merkle manifest of a dataset, and the version each changed row leads to.

Every row is a leaf of the tree of its group; the roots of all groups, in order,
are the leaves of one more tree. Nodes are lowercase hex SHA-256 digests of up to
``FAN_OUT`` children, written one after the other.

A tree is cut into aligned blocks of a few thousand leaves, one task's work at a time.
The blocks' roots are the leaves of the next blocks above, until one is left. The
way from each block to the root is then handed down. A changed leaf starts a
version of its own: the nodes on its way to the root are copied, first within the
block and then above it, and all others are shared with the first version.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import pinned, written
from fleetlens.operators.ordering import number_rows

FAN_OUT = 8
#: Levels that one block spans: it has up to ``FAN_OUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4
_NODES = "tree string, at long, height int, node string"
_PLACED = "tree string, at long, path array<struct<left: string, right: string>>, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(nodes: pd.DataFrame, most: int) -> list[list[str]]:
    """All nodes of a block of up to ``most`` levels, from its leaves up.

    ``height`` tells how many levels the tree has above these leaves. A node that is
    alone in its block rises through them like all others of the tree."""
    levels = [nodes["node"].tolist()]
    for _ in range(min(max(nodes["height"].iloc[0], 0), most)):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return levels


def way_up(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """The siblings left and right of each node between the leaf ``at`` and the top."""
    way = []
    for nodes in levels[:-1]:
        first = at - at % FAN_OUT
        way.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FAN_OUT])))
        at //= FAN_OUT
    return way


def version(leaf: str, way: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf copies, from the leaf to its root."""
    copied = [leaf]
    for left, right in way:
        copied.append(digest(left + copied[-1] + right))
    return copied


def _tree_height(leaves: Column) -> Column:
    """Levels above ``leaves`` nodes: the least h with ``FAN_OUT ** h >= leaves``."""
    bits = F.length(F.bin(leaves - 1))
    return F.when(leaves <= 1, 0).otherwise(F.ceil(bits / 3)).cast("int")


def _pairs(above: pd.DataFrame) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in above["path"].iloc[0]]


def _in_blocks(nodes: DataFrame, most: int):
    return nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT ** most).alias("block"))


def _block_roots(nodes: DataFrame, most: int) -> DataFrame:
    """The root of every block, as a leaf of the blocks above."""
    def root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["at"].iloc[:1] // FAN_OUT ** most,
                             "height": block["height"].iloc[:1] - most, "node": block_levels(block, most)[-1][:1]})

    return pinned(_in_blocks(nodes, most).applyInPandas(root, _NODES))


def _placed(nodes: DataFrame, highest: int, most: int) -> DataFrame:
    """The way from each node to the root of its tree, and that root."""
    if highest <= 0:
        none = F.array().cast("array<struct<left: string, right: string>>")
        return nodes.select("tree", "at", none.alias("path"), F.col("node").alias("root"))

    def place(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, rest = block.sort_values("at"), _pairs(above)
        levels = block_levels(block, most)
        paths = [[{"left": left, "right": right} for left, right in way_up(levels, i) + rest]
                 for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "path": paths, "root": above["root"].iloc[0]})

    above = _placed(_block_roots(nodes, most), highest - most, most)
    return _in_blocks(nodes, most).cogroup(above.groupBy("tree", "at")).applyInPandas(place, _PLACED)


def merkle_versions(leaves: DataFrame, most: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``leaves`` and the version that each row leads to.

    ``leaves`` has ``tree`` (the row's group, may be null), ``id``, ``leaf`` (its
    digest) and ``changed`` (the digest after a change, null if there is none).
    Groups are ordered by ``tree``, null first, and their leaves by ``id``, null
    first, then by digest; rows that repeat are leaves of their own. A task works on
    ``most`` levels of a tree at a time.

    Returns per row ``id``, ``leaf``, ``subroot`` and ``root`` of the first version,
    ``siblings`` (those of all nodes on the way to the root, one after the other)
    and ``version``: the nodes copied for the change, from leaf to root, or those
    found again on the way up where nothing changed. No rows give no rows.
    """
    # A null group sorts before all names, which get a mark in front.
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit("-"))
    numbered = number_rows(leaves.select(tree.alias("tree"), "id", "leaf", "changed"),
                           [F.col("tree"), F.col("id"), F.col("leaf")])
    sizes = numbered.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    # Written, so that Spark knows its size and a large group is not joined in one task.
    trees = written(number_rows(sizes.withColumn("height", _tree_height(F.col("n"))), [F.col("tree")], "rank"), "trees")
    nodes = numbered.join(trees, "tree").select(
        "tree", (F.col("position") - F.col("first")).alias("at"), "height", F.col("leaf").alias("node"), "id", "changed")

    blocks = _block_roots(nodes.select("tree", "at", "height", "node"), most)
    highest, top = trees.agg(F.max("height"), _tree_height(F.count(F.lit(1)))).first()
    within = pinned(_placed(blocks, (highest or 0) - most, most))
    roots = within.where("at = 0").select("tree", F.col("root").alias("node"))
    tops = pinned(trees.join(roots, "tree").select(
        F.lit("").alias("tree"), (F.col("rank") - 1).alias("at"), F.lit(top).alias("height"), "node",
        F.col("tree").alias("name")))
    across = _placed(tops.drop("name"), top, most).select(
        "at", F.col("path").alias("rest"), F.col("root").alias("top"))
    across = tops.select("at", "name").join(across, "at").select(F.col("name").alias("tree"), "rest", "top")
    above = within.join(across, "tree").select(
        "tree", "at", F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"),
        F.col("top").alias("root"))

    def versions(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, rest = rows.sort_values("at"), _pairs(above)
        levels = block_levels(rows, most)
        siblings, copied = [], []
        for i, (leaf, changed) in enumerate(zip(rows["node"], rows["changed"])):
            way = way_up(levels, i) + rest
            siblings.append("".join(map("".join, way)))
            copied.append(version(changed or leaf, way))
        return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": above["subroot"].iloc[0],
                             "root": above["root"].iloc[0], "siblings": siblings, "version": copied})

    return _in_blocks(nodes, most).cogroup(above.groupBy("tree", "at")).applyInPandas(
        versions, f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
                  "siblings string, version array<string>")


def _field(value: Column) -> Column:
    """A value with its length in front, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def document_leaf(text: Column) -> Column:
    """Digest of a document row that has this text."""
    return F.sha2(F.concat(*[_field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], _field(text)), 256)
