"""Merkle manifest of a dataset, whose hash states can be resumed.

Every row is a leaf.  The leaves of a group form a tree, and the roots of the
groups form one more on top.  A parent is the hash of three children in a row;
it keeps a copy of its hash state from before each child.  To learn the root
after a change, each ancestor resumes the state before the changed child and
takes in the new digest and the siblings to its right, nothing to its left.

A task holds one subtree of at most ``FAN_OUT ** BLOCK_LEVELS`` leaves.  The
subtrees' roots are the leaves of the next layer, so a tree of any size needs
few layers and no task or driver holds more than one subtree.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.ordering import with_position

FAN_OUT = 3
#: Levels of the subtree that one task folds.
BLOCK_LEVELS = 8


def height(n: int) -> int:
    """Levels above ``n`` leaves."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def resume(state, digest: bytes, right: bytes) -> bytes:
    """Digest of a parent from its state before a child, that child's digest and the siblings after it."""
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


class Subtree:
    """A tree over ``digests`` with the hash state of each parent before each of its children."""

    def __init__(self, digests: list[bytes], levels: int) -> None:
        self.levels, self.states = [digests], []
        for _ in range(levels):
            parents, states = [], []
            for first in range(0, len(self.levels[-1]), FAN_OUT):
                state = sha256()
                for child in self.levels[-1][first:first + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    @property
    def root(self) -> bytes:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[tuple[bytes, bytes]]:
        """On each level from the leaf up, the siblings to the left and to the right, joined."""
        found = []
        for nodes in self.levels[:-1]:
            first = leaf - leaf % FAN_OUT
            found.append((b"".join(nodes[first:leaf]), b"".join(nodes[leaf + 1:first + FAN_OUT])))
            leaf //= FAN_OUT
        return found

    def fold(self, leaf: int, digest: bytes) -> bytes:
        """The root if ``leaf`` had this digest."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            last = leaf - leaf % FAN_OUT + FAN_OUT
            digest = resume(states[leaf], digest, b"".join(nodes[leaf + 1:last]))
            leaf //= FAN_OUT
        return digest


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field is ``-`` if NULL, else its UTF-8 size, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _subtree(nodes: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, Subtree]:
    nodes = nodes.sort_values("place", ignore_index=True)
    return nodes, Subtree([d.encode() for d in nodes["digest"]], min(levels, height(int(nodes["size"][0]))))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** levels)).groupBy("tree", "block")


def _fold_layer(nodes: DataFrame, levels: int) -> DataFrame:
    """Roots of the blocks of one layer, which are the nodes of the next."""
    def root(block: pd.DataFrame) -> pd.DataFrame:
        first, leaves = block.iloc[0], FAN_OUT ** levels
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // leaves], "size": [-(-first["size"] // leaves)],
                             "digest": [_subtree(block, levels)[1].root.decode()]})

    nodes = nodes.select("tree", "place", "size", "digest")
    return _blocks(nodes, levels).applyInPandas(root, "tree long, place long, size long, digest string").checkpoint()


def _layers(leaves: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The leaves of all trees, then the nodes of each further layer, up to one node per tree."""
    layers = [leaves]
    while largest > 1 or len(layers) == 1:
        layers.append(_fold_layer(layers[-1], levels))
        largest = -(-largest // FAN_OUT ** levels)
    return layers


def _extend_paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Siblings from each node of a layer up to the root, given those of the layer above."""
    def paths(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block, tree = _subtree(block, levels)
        own = [tree.siblings(i) for i in range(len(block))]
        sides = {side: [[pair[i].decode() for pair in path] + list(parent[side][0]) for path in own]
                 for i, side in enumerate(("left", "right"))}
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], **sides})

    return (_blocks(nodes, levels).cogroup(above.groupBy("tree", "place"))
            .applyInPandas(paths, "tree long, place long, left array<string>, right array<string>").checkpoint())


def _prove(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The result columns of ``prove_rows`` for all leaves, given the siblings of each block's root."""
    def prove(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block, tree = _subtree(block, levels)
        left, right = ([text.encode() for text in parent[side][0]] for side in ("left", "right"))
        states = [sha256(text) for text in left]
        outer = "".join(a.decode() + b.decode() for a, b in zip(left, right, strict=True))

        def climb(digest: bytes) -> list[bytes]:
            found = [digest]
            for state, siblings in zip(states, right, strict=True):
                found.append(resume(state, found[-1], siblings))
            return found

        ancestors = climb(tree.root)
        subroot = ancestors[height(int(block["size"][0])) - (len(tree.levels) - 1)]
        siblings = ["".join(a.decode() + b.decode() for a, b in tree.siblings(i)) + outer for i in range(len(block))]
        folded = [climb(tree.fold(i, changed.encode()))[-1].decode() for i, changed in enumerate(block["changed"])]
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": subroot.decode(),
                             "root": ancestors[-1].decode(), "siblings": siblings, "folded_root": folded})

    return (_blocks(leaves, levels).cogroup(above.groupBy("tree", "place"))
            .applyInPandas(prove, "id string, leaf string, subroot string, root string, siblings string, folded_root string"))


def prove_rows(leaves: DataFrame, group_col: str, id_col: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Place every row in the manifest and fold a replacement for it.

    ``leaves`` has a row's digest as ``leaf`` and the digest to put in its
    stead as ``changed``.  Groups, and the leaves of a group by id, are sorted
    in ascending order, NULL first; rows that share an id are sorted by digest.
    Returned are the id, ``leaf``, ``subroot`` (of the group), ``root``,
    ``siblings`` (the digests that prove the row, level by level, left to
    right) and ``folded_root``, the root with ``changed`` in place.
    """
    kind = leaves.select(id_col).dtypes[0][1]
    rows = leaves.select(F.struct(F.col(group_col).alias("name")).alias("group"), F.col(id_col).alias("id"), "leaf", "changed")
    placed = with_position(rows, [F.col("group.name").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")])
    groups = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    rows = (placed.join(groups, "group")  # a struct holding NULL joins like any other value
                  .select("tree", (F.col("position") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("digest"),
                          "changed", F.col("id").cast("string").alias("id")).checkpoint())
    layers = _layers(rows, groups.agg(F.max("size")).first()[0] or 0, levels)

    n_groups = groups.count()
    group_roots = with_position(layers[-1].select(F.col("tree").alias("group"), "digest"), [F.col("group")])
    tops = _layers(group_roots.select(F.lit(0).cast("long").alias("tree"), F.col("position").alias("place"),
                                      F.lit(n_groups).cast("long").alias("size"), "digest", "group"), n_groups, levels)
    none = F.array().cast("array<string>")
    above = tops[-1].select("tree", "place", none.alias("left"), none.alias("right"))
    for layer in reversed(tops[:-1]):
        above = _extend_paths(layer, above, levels)
    above = (above.join(group_roots.select("position", "group"), F.col("place") == F.col("position"))
                  .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right"))
    for layer in reversed(layers[1:-1]):
        above = _extend_paths(layer, above, levels)
    return _prove(rows, above, levels).withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
