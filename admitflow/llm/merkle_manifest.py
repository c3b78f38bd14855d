"""A Merkle manifest of a table: one digest for all rows, and for every row a witness that ties it to that digest.

Leaves are appended in order. A node waits as an open subtree until its right sibling is complete; then each
leaf below either one gets the other's digest added to its witness. A task appends an aligned block of leaves
in this way, and the blocks' own digests are appended by the same code one level up, until one is left. A
witness is the join of the pieces gathered on the way, so no task ever sees more than one block of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage
from admitflow.llm.ordering import with_places

# A witness has one step per level: this side's sign and the sibling's 32 bytes, or ``ALONE`` where there is none.
LEFT, RIGHT, ALONE = b"l", b"r", b"-"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values written as their UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(*children: bytes) -> bytes:
    return sha256("".join([child.hex() for child in children]).encode()).digest()


class OpenSubtrees:
    """Nodes appended so far: complete subtrees of falling height, each with its digest and its leaves' numbers."""

    def __init__(self) -> None:
        self.open: list[tuple[int, bytes, int]] = []
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        self.open.append((0, digest, len(self.witnesses)))
        self.witnesses.append(bytearray())
        while len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
            self._join()

    def _join(self) -> None:
        (height, left, first), (_, right, middle) = self.open[-2:]
        for witness in self.witnesses[first:middle]:
            witness += RIGHT + right
        for witness in self.witnesses[middle:]:
            witness += LEFT + left
        self.open[-2:] = [(height + 1, node_digest(left, right), first)]

    def close(self, height: int) -> bytes:
        """Complete the tree up to ``height``: a node without a sibling is hashed alone. Returns the top digest."""
        while self.open[-1][0] < height:
            if len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
                self._join()
                continue
            level, digest, first = self.open[-1]
            for witness in self.witnesses[first:]:
                witness += ALONE
            self.open[-1] = (level + 1, node_digest(digest), first)
        return self.open[0][1]


def read_witness(witness: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The steps of a witness from the leaf up: the sibling's side and its digest (empty if there is none)."""
    at = 0
    while at < len(witness):
        side = witness[at : at + 1]
        size = 0 if side == ALONE else 32
        yield side, witness[at + 1 : at + 1 + size]
        at += 1 + size


def fold(leaf: bytes, witness: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    for side, sibling in read_witness(witness):
        leaf = node_digest(sibling, leaf) if side == LEFT else node_digest(leaf, sibling)
    return leaf


def _append_blocks(nodes: DataFrame, bits: int) -> DataFrame:
    """Append each block of 2^``bits`` nodes (``tree``, ``place``, ``n``, ``digest``): adds ``block``, ``top``, ``witness``."""
    blocked = nodes.withColumn("block", F.shiftright("place", bits))
    blocked = blocked.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    schema = blocked.withColumns({"top": F.lit(b""), "witness": F.lit(b"")}).schema

    def complete(rows: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        tree = OpenSubtrees()
        for digest in table.column("digest").to_pylist():
            tree.append(digest)
        # A tree of a single block ends at its own root, any other block at the height of a full one.
        n = table.column("n")[0].as_py()
        top = tree.close(min(bits, (n - 1).bit_length()))
        tops = pa.array([top] * len(table), pa.binary())
        return table.append_column("top", tops).append_column("witness", pa.array(map(bytes, tree.witnesses), pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []
        for batch in batches:
            keys = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist(), strict=True))
            first = 0
            for at in [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]] + [len(keys)]:
                if first == at:
                    continue
                if waiting and keys[first] != now:
                    yield from complete(waiting).to_batches()
                    waiting = []
                now = keys[first]
                waiting.append(batch.slice(first, at - first))
                first = at
        if waiting:
            yield from complete(waiting).to_batches()

    return blocked.mapInArrow(run, schema)


def _trees(nodes: DataFrame, bits: int, most: int, grouped: bool) -> DataFrame:
    """Every node of ``tree``, ``place``, ``n`` and ``digest`` with ``subroot``, ``root`` and its ``witness``.

    ``most`` is the largest tree's number of nodes. If ``grouped``, the trees' tops form one more tree.
    """
    level = stage(_append_blocks(nodes, bits), "merkle-blocks")
    if most > 1 << bits:
        keys = ["tree", "block"]
        shorter = F.ceil(F.first("n") / (1 << bits)).alias("n")
        blocks = level.groupBy(*keys).agg(F.first("top").alias("digest"), shorter).withColumnRenamed("block", "place")
        above = _trees(stage(blocks, "merkle-tops"), bits, -(-most >> bits), grouped).withColumnRenamed("place", "block")
    elif grouped:
        keys = ["tree"]
        tops = level.groupBy("tree").agg(F.first("top").alias("digest"))
        tops = with_places(tops.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest"), [F.col("name")], "tree")
        above = _trees(tops, bits, tops.count(), False).drop("tree").withColumnRenamed("name", "tree").withColumn("subroot", F.col("digest"))
    else:
        return level.withColumns({"subroot": F.col("top"), "root": F.col("top")}).drop("block", "top")
    # At most 2^bits nodes join with each row.
    above = above.select(*keys, "subroot", "root", F.col("witness").alias("rest"))
    return level.join(above, keys).withColumn("witness", F.concat("witness", "rest")).drop("block", "top", "rest")


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str, bits: int = 10) -> DataFrame:
    """Add ``subroot``, ``root`` (hex text) and ``witness`` (binary, see ``fold``) to rows with a ``leaf`` digest.

    The leaves of each ``group`` form a tree in the order of ``order`` and then of their digests; the groups'
    subroots form the tree above, ordered by group. A group of one has its leaf as subroot, and nodes without a
    sibling are hashed alone. A null group comes first and is a group of its own; null ids come first; repeated
    rows are leaves each; an empty table gives an empty result. All columns are kept, but for those named like an
    added one. 2^``bits`` leaves are appended by one task at a time, however large a group is.
    """
    # Null before all names, names by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*rows.columns).alias("row"), tree.alias("tree"), F.unhex(leaf).alias("digest"))
    placed = with_places(leaves, [F.col(f"row.{order}"), F.col("digest")], "tree")
    most = placed.agg(F.max("n")).first()[0] or 0
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("subroot", "root", "witness")]
    hexed = [F.lower(F.hex(name)).alias(name) for name in ("subroot", "root")]
    return _trees(placed, bits, most, True).select(*kept, *hexed, "witness")


def check_witnesses(manifest: DataFrame, leaf: str) -> DataFrame:
    """Replace ``witness`` by ``folded_root``, the root that follows from ``leaf``, and ``proof_sha256``, its siblings' digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, proofs = [], []
            for digest, witness in zip(batch.column(leaf).to_pylist(), batch.column("witness").to_pylist(), strict=True):
                roots.append(fold(bytes.fromhex(digest), witness).hex())
                proofs.append(node_digest(*[sibling for _, sibling in read_witness(witness)]).hex())
            yield batch.drop_columns(["witness"]).append_column("folded_root", pa.array(roots, pa.string())).append_column(
                "proof_sha256", pa.array(proofs, pa.string())
            )

    schema = manifest.drop("witness").withColumns({"folded_root": F.lit(""), "proof_sha256": F.lit("")}).schema
    return manifest.mapInArrow(run, schema)
