"""Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Rows are leaves. The leaves of a tree (such as one language), in order of their ids, become
parents in runs of eight until one is left; the trees' roots become the dataset's root alike.
A node's digest is the SHA-256 of its children's digests, written in hexadecimal. A parent keeps
a copy of the hash state before each child, so to put another digest in a child's place it
resumes the state before that place and reads only what stands to the right.

Trees are built in blocks of a few levels. A block's size does not depend on the input, and only
its root goes on to the next block, so no task ever holds a whole tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

RUN = 8
# Levels that a task builds at once, and the leaves of such a block.
LEVELS = 3
BLOCK = RUN**LEVELS
NODES = "tree string, place long, nodes long, digest binary"
PATH = "array<struct<slot: int, digests: binary>>"


def text_leaf(*values: Column | str) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and the value, or
    ``-`` for a null, so that no two rows are written alike."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


class Parent:
    """A run of children whose hash states before each child are kept."""

    def __init__(self, digests: list[bytes]):
        self.digests, self.states = [d.hex().encode() for d in digests], []
        state = sha256()
        for child in self.digests:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.digest()

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest, had the child in ``slot`` this digest."""
        state = self.states[slot].copy()
        state.update(digest.hex().encode())
        for child in self.digests[slot + 1:]:
            state.update(child)
        return state.digest()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.digests[:slot] + self.digests[slot + 1:])


def block_levels(digests: list[bytes], nodes: int) -> list[list[Parent]]:
    """The levels of parents above a block's nodes, of which the whole tree's level has ``nodes``."""
    levels: list[list[Parent]] = []
    while nodes > 1 and len(levels) < LEVELS:
        levels.append([Parent(digests[i:i + RUN]) for i in range(0, len(digests), RUN)])
        digests, nodes = [p.digest for p in levels[-1]], -(-nodes // RUN)
    return levels


def parents_above(path: list[dict]) -> list[tuple[int, Parent]]:
    """The parents that a stored path names, with the slot it takes in each."""
    return [(p["slot"], Parent([p["digests"][i:i + 32] for i in range(0, len(p["digests"]), 32)])) for p in path]


def in_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with each one's ``place`` in its tree, from 0, and the tree's number of ``nodes``.

    The first key names the tree. Rows are sorted across the cluster, so a tree may span many
    tasks; places follow from the tree's row counts in the tasks before.
    """
    spark, tree = rows.sparkSession, keys[0]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = materialize(spark, ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    counts = ranged.groupBy("part", tree).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = materialize(spark, counts.select(
        F.col("part").alias("of"), F.col(tree).alias("of_tree"), "first", F.coalesce(before, F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("nodes")), "manifest-starts")
    placed = ranged.join(starts, (F.col("part") == F.col("of")) & F.col(tree).eqNullSafe(F.col("of_tree")))
    return placed.select(*rows.columns, (F.col("before") + F.col("at") - F.col("first")).alias("place"), "nodes")


def block_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long").alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The next level's nodes, one for each block of ``nodes`` (columns of ``NODES``)."""
    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place")
        first, n = rows.slice(0, 1).to_pylist()[0], rows["nodes"][0].as_py()
        levels = block_levels(rows["digest"].to_pylist(), n)
        for _ in levels:
            n = -(-n // RUN)
        return pa.table({"tree": pa.array([first["tree"]], pa.string()), "place": [first["place"] // BLOCK], "nodes": [n],
                         "digest": [levels[-1][0].digest if levels else first["digest"]]})

    return nodes.select("tree", "place", "nodes", "digest").groupBy("tree", block_of()).applyInArrow(build, NODES)


def spread_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``tree``, ``place`` and the path to the root of every one of ``nodes``.

    ``above`` has the paths of their blocks' roots, by ``tree`` and ``place``.
    """
    def spread(table: pa.Table, upper: pa.Table) -> pa.Table:
        rows, path = table.sort_by("place"), upper["path"][0].as_py()
        levels = block_levels(rows["digest"].to_pylist(), rows["nodes"][0].as_py())
        paths = []
        for i in range(len(rows)):
            own = []
            for level in levels:
                own.append({"slot": i % RUN, "digests": bytes.fromhex(b"".join(level[i // RUN].digests).decode())})
                i //= RUN
            paths.append(own + path)
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("digests", pa.binary())]))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, kind)})

    blocks = above.select("tree", F.col("place").alias("block"), "path")
    return (nodes.select("tree", "place", "nodes", "digest").groupBy("tree", block_of())
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(spread, f"tree string, place long, path {PATH}"))


@dataclass(frozen=True)
class Manifest:
    """A dataset's leaves in their places, the paths from blocks of leaves up, and the ``root``.

    ``leaves`` has every row as the struct ``row`` with its ``tree``, ``place`` and ``digest``.
    ``paths`` has the parents between a block of leaves and the root, and the tree's ``subroot``.
    """

    leaves: DataFrame
    paths: DataFrame
    root: bytes | None


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored nodes of each pass from ``nodes`` up, and the roots of their trees."""
    passes = []
    while True:
        passes.append(nodes)
        nodes = materialize(nodes.sparkSession, block_roots(nodes), "manifest-nodes")
        if nodes.where("nodes > 1").isEmpty():
            return passes, nodes


def build_manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", digest: str = "leaf") -> Manifest:
    """Build the trees over ``leaves``, one for each value of the column ``tree``.

    Leaves ascend by ``order`` within their tree, trees by their name's UTF-8 bytes; nulls come
    first. Leaves of equal order ascend by digest, so repeated rows and ids give the same root in
    every run. Null and empty texts have digests like others. A table without rows has no root.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.struct(*[leaves[c] for c in leaves.columns]).alias("row"), leaves[tree].cast("string").alias("tree"),
                         leaves[order].alias("id"), leaves[digest].alias("digest"))
    placed = materialize(spark, in_order(materialize(spark, rows, "manifest-leaves"), ["tree", "id", "digest"]), "manifest-placed")
    passes, subroots = climb(placed)
    ranked = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    ranked = materialize(spark, in_order(ranked, ["tree", "name"]), "manifest-trees")
    upper, top = climb(ranked)
    root = top.select("digest").head()
    paths = top.select("tree", "place", F.array().cast(PATH).alias("path"))
    for nodes in reversed(upper):
        paths = spread_paths(nodes, paths)
    subroot = materialize(spark, ranked.join(paths, ["tree", "place"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path"), "manifest-paths")
    paths = subroot.select("tree", "place", "path")
    for nodes in reversed(passes[1:]):
        paths = spread_paths(nodes, paths)
    names = subroot.select(F.col("tree").alias("name"), "subroot")
    paths = paths.join(names, paths["tree"].eqNullSafe(names["name"])).drop("name")
    return Manifest(placed, materialize(spark, paths, "manifest-paths"), bytes(root.digest) if root else None)


def fold_leaves(manifest: Manifest, found: str = "leaf") -> DataFrame:
    """Check every row: put the digest in its column ``found`` into its place and fold to the root.

    Gives each row as the struct ``row`` with ``subroot``, ``proof`` (SHA-256 of the siblings on
    the way to the root, from the leaf up), ``folded`` (the root that follows from ``found`` and
    these siblings) and ``verified`` (whether that is the manifest's root).
    """
    root = manifest.root
    leaves = manifest.leaves.select("row", "tree", "place", "nodes", "digest", F.col(f"row.`{found}`").alias("found"))
    schema = leaves.select("row").schema
    for name in ("subroot", "proof", "folded"):
        schema = schema.add(name, "binary")

    def fold(table: pa.Table, upper: pa.Table) -> pa.Table:
        rows, above = table.sort_by("place"), parents_above(upper["path"][0].as_py())
        levels = block_levels(rows["digest"].to_pylist(), rows["nodes"][0].as_py())
        higher = b"".join(parent.siblings(slot) for slot, parent in above)
        proofs, folded = [], []
        for i, digest in enumerate(rows["found"].to_pylist()):
            proof = sha256()
            for level in levels:
                i, slot = divmod(i, RUN)
                proof.update(level[i].siblings(slot))
                digest = level[i].with_child(slot, digest)
            proof.update(higher)
            for slot, parent in above:
                digest = parent.with_child(slot, digest)
            proofs.append(proof.digest())
            folded.append(digest)
        subroots = [upper["subroot"][0].as_py()] * len(rows)
        return pa.table({"row": rows["row"], "subroot": pa.array(subroots, pa.binary()),
                         "proof": pa.array(proofs, pa.binary()), "folded": pa.array(folded, pa.binary())})

    blocks = manifest.paths.select("tree", F.col("place").alias("block"), "subroot", "path")
    folded = leaves.groupBy("tree", block_of()).cogroup(blocks.groupBy("tree", "block")).applyInArrow(fold, schema)
    return folded.withColumn("verified", F.col("folded") == F.lit(root))
