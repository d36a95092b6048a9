"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves, kept in order within groups. Every few neighbours have a parent,
the hash of their digests, up to one root per group and one over all groups. A
parent keeps a copy of its hash state from before each child. To see what root a
changed row gives, the state before that row goes on with the changed digest and
the siblings to its right only, and so on upwards.

The tree is built in blocks of whole subtrees, one task's work each, so no group,
however large, meets in one place.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import read_table, stored

#: Leaves of a block, about.
BLOCK = 4096


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the values of a row in order: ``-`` for NULL, else the number of
    bytes, a colon and the value as text."""
    def field(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


class Parent:
    """A node above some children: for each of them the hash state from before it and
    the digests to its left and right; and the node's own digest."""

    def __init__(self, children: list[bytes]):
        state = sha256()
        self.slots = []
        for i, child in enumerate(children):
            self.slots.append((state.copy(), b"".join(children[:i]), b"".join(children[i + 1 :])))
            state.update(child)
        self.digest = state.hexdigest().encode()


def fold(digest: bytes, slots: list[tuple]) -> bytes:
    """The root that ``digest`` leads to from its place, given the slots above it."""
    for state, _, right in slots:
        state = state.copy()
        state.update(digest)
        state.update(right)
        digest = state.hexdigest().encode()
    return digest


def _levels(digests: list[bytes], arity: int, height: int, alone: bool) -> list[list[Parent]]:
    """The parents above a block, level by level. A block that is its group's only one
    ends at a single node, others after ``height`` levels."""
    levels: list[list[Parent]] = []
    while len(digests) > 1 if alone else len(levels) < height:
        levels.append([Parent(digests[i : i + arity]) for i in range(0, len(digests), arity)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


class Tree:
    """Trees of ``arity`` children a node over nodes with the columns ``tree``, ``place``
    (from 0), ``size`` (nodes of the tree), ``digest`` and ``changed``."""

    def __init__(self, arity: int):
        self.arity, self.height = arity, 1
        while arity ** (self.height + 1) <= BLOCK:
            self.height += 1
        self.width = arity**self.height

    def _above(self, nodes: pa.Table) -> tuple[list[bytes], list[list[Parent]]]:
        digests = [d.encode() for d in nodes["digest"].to_pylist()]
        return digests, _levels(digests, self.arity, self.height, nodes["size"][0].as_py() <= self.width)

    def _block(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.expr(f"place div {self.width}"))

    def up(self, nodes: DataFrame) -> DataFrame:
        """One node for each block of nodes."""
        def top(key: tuple, block: pa.Table) -> pa.Table:
            digests, levels = self._above(block.sort_by("place"))
            digest = (levels[-1][0].digest if levels else digests[0]).decode()
            size = -(-block["size"][0].as_py() // self.width)
            row = {"tree": key[0].as_py(), "place": key[1].as_py(), "size": size, "digest": digest, "changed": digest}
            return pa.Table.from_pylist([row])

        columns = self._block(nodes).select("tree", "block", "place", "size", "digest")
        return columns.groupBy("tree", "block").applyInArrow(top, "tree string, place long, size long, digest string, changed string")

    def grow(self, nodes: DataFrame) -> list[DataFrame]:
        """``nodes`` and the levels of blocks above them; the last one holds the roots."""
        levels = [nodes]
        left = nodes.agg(F.max("size")).first()[0] or 0
        while len(levels) == 1 or left > 1:
            levels.append(stored(self.up(levels[-1]), "tree"))
            left = -(-left // self.width)
        return levels

    def down(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """Complete nodes from ``above``, which holds their blocks with ``proof`` and the
        columns to hand down. Adds these, the node's own ``proof`` and ``folded``, the
        root that ``changed`` leads to in the node's place."""
        handed = [c for c in above.columns if c not in ("tree", "place", "proof")]
        kept = nodes.columns

        def complete(block: pa.Table, parent: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            _, levels = self._above(block)
            higher = parent["proof"][0].as_py()
            beyond = [(sha256(left.encode()), left, right.encode()) for left, right in zip(higher[::2], higher[1::2])]
            proofs, folded = [], []
            for i, changed in enumerate(block["changed"].to_pylist()):
                slots = []
                for level in levels:
                    slots.append(level[i // self.arity].slots[i % self.arity])
                    i //= self.arity
                proofs.append([side.decode() for _, left, right in slots for side in (left, right)] + higher)
                folded.append(fold(changed.encode(), slots + beyond).decode())
            columns = {c: block[c] for c in kept}
            columns |= {c: pa.array([parent[c][0].as_py()] * len(block), pa.string()) for c in handed}
            return pa.table(columns | {"proof": pa.array(proofs, pa.list_(pa.string())), "folded": pa.array(folded, pa.string())})

        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), *(f"{c} string" for c in handed)])
        return (
            self._block(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place"))
            .applyInArrow(complete, f"{schema}, proof array<string>, folded string")
        )


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a row's position from 0 within its ``tree``, and ``size``, the
    tree's rows. Rows are sorted over many tasks and stored; each then adds what the
    tasks before its own hold of the tree."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    # Spark counts the rows of each task from the task's number times 2^33.
    rows_in_order = stored(dealt.withColumn("row", F.monotonically_increasing_id()), "leaves")
    placed = rows_in_order.withColumn("task", F.shiftright("row", 33))
    tasks = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("tree")
    starts = tasks.select(
        "tree", "task", "first",
        (F.sum("here").over(whole.orderBy("task")) - F.col("here")).alias("earlier"),
        F.sum("here").over(whole).alias("size"),
    )
    return placed.join(starts, ["tree", "task"]).select(
        *rows.columns, (F.col("row") - F.col("first") + F.col("earlier")).alias("place"), "size"
    )


def build_manifest(rows: DataFrame, key: str, group: str, digest: Column, changed: Column | None = None, arity: int = 2) -> DataFrame:
    """A Merkle tree over ``rows``: in order of ``key`` within each ``group``, then over
    the groups' roots in bytewise order of the groups as text; NULL comes first in both.

    Returns for each row its key and group and

    * ``leaf``: its ``digest`` (hex text),
    * ``subroot`` and ``root``: of its group and of all groups,
    * ``proof``: the digests beside its way to the root; for each level those to the
      left, joined, and those to the right,
    * ``folded_root``: the root that ``changed`` gives in the place of ``digest``, which
      is the root itself for an unchanged row. Without ``changed``, ``digest`` is used.

    A node's digest is that of its children's digests joined; the last node of a level
    may have fewer, even one. A group of one row has that row's digest as its root.
    Rows with the same key are ordered by digest and all count, repeated ones too. No
    rows give no rows. Other columns are left out, whatever their names."""
    tree = Tree(arity)
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(group).alias("group"),
        digest.alias("digest"), (digest if changed is None else changed).alias("changed"),
    )
    levels = tree.grow(numbered(leaves, "key", "digest", "changed"))

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "changed")
    upper = tree.grow(numbered(groups, "name"))
    above = upper[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    for nodes in reversed(upper[1:-1]):
        above = tree.down(nodes, above).select("tree", "place", "root", "proof")
    above = tree.down(upper[0], above).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "root", F.col("digest").alias("subroot"), "proof"
    )
    for nodes in reversed(levels[1:-1]):
        above = tree.down(nodes, above).select("tree", "place", "root", "subroot", "proof")
    return tree.down(levels[0], above).select(
        F.col("key").alias(key), F.col("group").alias(group), F.col("digest").alias("leaf"),
        "subroot", "root", "proof", F.col("folded").alias("folded_root"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, grouped by language, with the roots that a changed
    ``n_chars`` (one more, in a seventh of the documents) would give."""
    docs = read_table(spark, root, "documents")
    leaf = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = F.when(altered, leaf(F.col("n_chars") + 1)).otherwise(leaf("n_chars"))
    return build_manifest(docs, "doc_id", "lang", leaf("n_chars"), changed).select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
