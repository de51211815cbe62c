"""Merkle manifest of a corpus: prove that a document belongs to it, and what changes with it.

Every document is a leaf; the documents of a language form a tree, and the
languages' roots form the tree above.  The trees are stored in aligned blocks
of leaves and, above them, of blocks, so every task builds whole subtrees.

A changed document doesn't rebuild anything: it makes a new version of the
tree that copies the nodes on its path and shares all others.  Inside a block
the path is copied from the block's own nodes; above it, the version goes on
along the siblings that the upper blocks hand down.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cyclekit.operators.joins import broadcast_if_small
from cyclekit.sources.sinks import write_new_table

BLOCK_LEVELS = 10  # levels of a tree that one block holds: up to 1024 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def node_digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each with its length in bytes, so that no two rows read alike; null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Block:
    """Up to 1024 neighbouring nodes of a tree and everything above them up to the block's top."""

    def __init__(self, digests: list[str], is_whole_tree: bool):
        self.levels = [digests]
        while len(self.levels[-1]) > 1 or not is_whole_tree and len(self.levels) <= BLOCK_LEVELS:
            below = self.levels[-1]
            self.levels.append([node_digest(*below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[str]:
        """From a node up to the top: the other node of each pair, marked < (before it) or >; "" if it stands alone."""
        found = []
        for level in self.levels[:-1]:
            other = place ^ 1
            found.append("" if other >= len(level) else "<>"[other > place] + level[other])
            place >>= 1
        return found


def copied_path(leaf: str, siblings: list[str]) -> list[str]:
    """The nodes that a version with this leaf doesn't share with the others, from above the leaf to its own root."""
    path, node = [], leaf
    for other in siblings:
        node = node_digest(other[1:], node) if other[:1] == "<" else node_digest(node, other[1:])
        path.append(node)
    return path


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Write ``rows`` in this order with ``row``, their place in it, counted from 0."""
    place = F.monotonically_increasing_id()  # the task's number above 33 bits for the row within it
    table = write_new_table(rows.sparkSession, rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), name)
    part = F.shiftright("place", 33)
    sizes = table.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("before")))  # a row per task
    return table.join(starts, part == starts["part"]).withColumn(
        "row", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "before", "place")


_NODE = "tree long, position long, size long, digest string"


def _by_block(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("position", BLOCK_LEVELS).alias("block"))


def _is_whole_tree(nodes: pa.Table) -> bool:
    return nodes.column("size")[0].as_py() <= 1 << BLOCK_LEVELS


def _top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    block = Block(nodes.column("digest").to_pylist(), _is_whole_tree(nodes))
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist([{"tree": first["tree"], "position": first["position"] >> BLOCK_LEVELS,
                                  "size": -(-first["size"] >> BLOCK_LEVELS), "digest": block.top}],
                                pa.schema([(n, pa.string() if n == "digest" else pa.int64()) for n in ("tree", "position", "size", "digest")]))


def _climb(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes (tree, position, size of the tree, digest) and above them the tops of their blocks, up to one row per tree."""
    levels = [nodes]
    while len(levels) == 1 or levels[-1].where("size > 1").limit(1).count():
        tops = _by_block(levels[-1].select("tree", "position", "size", "digest")).applyInArrow(_top, _NODE)
        levels.append(write_new_table(nodes.sparkSession, tops, name))
    return levels


def _hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's siblings up to the root: those in its block, then the block's own."""
    nodes = nodes.sort_by("position")
    block = Block(nodes.column("digest").to_pylist(), _is_whole_tree(nodes))
    rest = above.column("siblings")[0].as_py()
    return pa.table({"tree": nodes.column("tree"), "position": nodes.column("position"),
                     "siblings": pa.array([block.siblings(i) + rest for i in range(len(nodes))], pa.list_(pa.string()))})


def _beside(nodes: DataFrame, above: DataFrame):
    """Each block's nodes together with the siblings of the block."""
    return _by_block(nodes).cogroup(above.groupBy("tree", F.col("position").alias("block")))


def _descend(levels: list[DataFrame], siblings: DataFrame) -> DataFrame:
    """From the siblings of the topmost nodes to those (tree, position, siblings) of the nodes of the lowest level given."""
    for nodes in reversed(levels):
        siblings = _beside(nodes, siblings).applyInArrow(_hand_down, "tree long, position long, siblings array<string>")
    return siblings


def _versions(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("position")
    digests = leaves.column("digest").to_pylist()
    block, rest = Block(digests, _is_whole_tree(leaves)), above.column("siblings")[0].as_py()
    upper, proofs, roots, copied = "".join(other[1:] for other in rest), [], [], []
    for i, (leaf, claimed) in enumerate(zip(digests, leaves.column("claimed").to_pylist(), strict=True)):
        own = block.siblings(i)
        path = copied_path(claimed or leaf, own + rest)
        proofs.append(node_digest(*(other[1:] for other in own), upper))
        roots.append(path[-1] if path else claimed or leaf)
        copied.append(path if claimed else None)
    return pa.table({"doc_id": leaves.column("doc_id"), "tree": leaves.column("tree"), "leaf": leaves.column("digest"),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
                     "copied": pa.array(copied, pa.list_(pa.string()))})


@dataclass
class Manifest:
    """The trees over the documents of each language and the tree over their roots, as written tables.

    ``levels`` and ``tops`` hold the nodes that begin a block: first all leaves,
    then the tops of their blocks, up to one node per tree.
    """

    levels: list[DataFrame]
    trees: DataFrame  # per language: its tree, the tree's position among all, its subroot
    tops: list[DataFrame]
    root: str | None  # none for an empty corpus

    @classmethod
    def build(cls, docs: DataFrame, claimed: Column | None = None) -> Manifest:
        """Build the manifest of ``docs`` (doc_id, source, lang, n_chars, text).

        ``claimed`` is the digest that somebody gives for a row, by default the
        right one.  Rows without a language form a tree of their own, which comes
        first; in a tree, rows without an id come first and rows of equal id are
        ordered by digest.  Further columns don't matter.
        """
        digest = leaf_digest(*map(F.col, FIELDS))
        leaves = docs.select(F.col("doc_id").cast("long"), "lang", digest.alias("digest"),
                             F.nullif(digest if claimed is None else claimed, digest).alias("claimed"))
        leaves = numbered(leaves, "manifest_leaves", F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest").asc())
        # a tree is named by the number of its first leaf
        langs = leaves.groupBy(F.col("lang").alias("of")).agg(F.min("row").alias("tree"), F.count("*").alias("size"))
        leaves = (leaves.join(broadcast_if_small(langs), F.col("lang").eqNullSafe(F.col("of")))
                  .withColumn("position", F.col("row") - F.col("tree")).drop("row", "of", "lang"))
        levels = _climb(leaves, "manifest_blocks")
        trees = numbered(levels[-1].select("tree", "digest").join(langs, "tree").withColumnRenamed("of", "lang"), "manifest_trees", F.col("tree").asc())
        tops = _climb(trees.select(F.lit(0).cast("long").alias("tree"), F.col("row").alias("position"),
                                   F.lit(trees.count()).cast("long").alias("size"), "digest"), "manifest_top")
        root = tops[-1].first()
        return cls(levels, trees.select("lang", "tree", F.col("row").alias("position"), F.col("digest").alias("subroot")), tops, root and root["digest"])

    def proofs(self) -> DataFrame:
        """Per document: leaf, subroot, root, the digest of its siblings, and the root of its version.

        ``folded_root`` is the root that the claimed digest leads to.  Where that
        digest isn't the right one, ``copied`` lists the nodes which only this
        version has, from the leaf's parent to the root.
        """
        none = F.array().cast("array<string>").alias("siblings")
        above = _descend(self.tops[:-1], self.tops[-1].select("tree", "position", none))
        roots = self.trees.join(above.drop("tree"), "position").select("tree", F.lit(0).cast("long").alias("position"), "siblings")
        found = _beside(self.levels[0], _descend(self.levels[1:-1], roots)).applyInArrow(
            _versions, "doc_id long, tree long, leaf string, proof_sha256 string, folded_root string, copied array<string>")
        return found.join(broadcast_if_small(self.trees.select("tree", "subroot")), "tree").select(
            "doc_id", "leaf", "subroot", F.lit(self.root).alias("root"), "proof_sha256", "folded_root", "copied")


def dataset_manifest(spark, base_dir: str) -> DataFrame:
    """Every document's proof in the manifest, tried with a changed length for a seventh of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    fields = [F.col(f) + changed if f == "n_chars" else F.col(f) for f in FIELDS]
    return Manifest.build(docs, leaf_digest(*fields)).proofs().drop("copied").withColumn("verified", F.col("folded_root") == F.col("root"))
