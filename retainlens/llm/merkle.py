"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows become leaves. The leaves of each group are hashed up to the group's root, and the
groups' roots up to one root. Anyone who holds the root can check a single row with the
digests beside its way up, without the other rows.

Nodes are numbered within their group and hashed in blocks of a few levels each. Inside a
block a level takes its siblings from a fixed number of rows before and after, masked by
the node's slot among them, and the row of the first child hashes the parent. A group of
any size is spread over many blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.llm.tables import stored

#: Rows of a block; a power of the number of children is used, of this size at most.
BLOCK_ROWS = 64
_PROOF = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and itself; a null as ``-``."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
        for c in fields]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the digests of its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds tree (a number for each group), at (place in the group) and size (of the group).

    Rows are dealt by range over group and order, so a large group fills several
    partitions. What each partition holds of a group is one row of a small table.
    """
    order = ["group", "order", "node"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}), "leaves")
    group = Window.partitionBy("group")
    runs = (rows.groupBy("group", "part")
            .agg(F.min("serial").alias("first"), F.count(F.lit(1)).alias("n"))
            .select("part", "first", F.col("group").alias("run_group"),
                    F.min("first").over(group).alias("tree"), F.sum("n").over(group).alias("size"),
                    (F.sum("n").over(group.orderBy("part")) - F.col("n")).alias("before")))
    same = (rows["part"] == runs["part"]) & rows["group"].eqNullSafe(runs["run_group"])
    return rows.join(runs, same).select(
        "tree", (F.col("serial") - F.col("first") + F.col("before")).alias("at"), "size", "node",
        "group", "row")


def _hashed_block(nodes: DataFrame, children: int, levels: int) -> DataFrame:
    """Hashes each block up by ``levels``: ``node`` becomes the block's, ``proof`` its siblings."""
    width = children ** levels
    block = Window.partitionBy("tree", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumns({"block": F.expr(f"at div {width}"),
                               "proof": F.array().cast(_PROOF)})
    for level in range(levels):
        step = children ** level
        slot = F.expr(f"at div {step} % {children}")

        def beside(places: Sequence[int]) -> Column:
            found = [F.when((slot + d >= 0) & (slot + d < children),
                            F.lag("node", -d * step).over(block)) for d in places]
            return F.concat(*[F.coalesce(digest, F.lit("")) for digest in found])

        # the first row of each node sees all siblings, also those with fewer rows
        nodes = nodes.withColumn("beside", F.when(F.col("at") % step == 0, F.struct(
            beside(range(1 - children, 0)).alias("before"),
            beside(range(1, children)).alias("after"))))
        parent = F.when(F.col("at") % (step * children) == 0,
                        F.sha2(F.concat("node", "beside.after"), 256))
        nodes = nodes.withColumn("parent", parent).withColumns({
            name: F.last(name, ignorenulls=True).over(so_far) for name in ("beside", "parent")})
        several = F.col("size") > step
        nodes = nodes.withColumns({
            "node": F.when(several, F.col("parent")).otherwise(F.col("node")),
            "proof": F.when(several, F.concat("proof", F.array("beside")))
            .otherwise(F.col("proof"))})
    return nodes.drop("beside", "parent")


def _hashed(nodes: DataFrame, children: int, largest: int,
            finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hashes numbered nodes up to the root of their tree; ``largest`` is the largest size.

    ``finish`` gets the uppermost nodes, at most a block for each tree, and adds ``root``.
    """
    levels = 1
    while children ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    width = children ** levels
    low = _hashed_block(nodes, children, levels)
    if largest <= width:
        return finish(low.withColumn("subroot", F.col("node"))).drop("block")
    above = low.where(F.col("at") % width == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / width).alias("size"), "node",
        "group")
    top = _hashed(above, children, -(-largest // width), finish).select(
        "tree", F.col("at").alias("block"), "subroot", "root", F.col("proof").alias("rest"))
    return low.join(top, ["tree", "block"]).withColumn("proof", F.concat("proof", "rest")).drop(
        "block", "rest")


def _rooted(leaves: DataFrame, children: int,
            finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    nodes = _numbered(leaves)
    return _hashed(nodes, children, nodes.agg(F.max("size")).first()[0] or 0, finish)


def merkle_manifest(leaves: DataFrame, group: str, order: str, children: int = 2) -> DataFrame:
    """Adds subroot, root and proof to rows that have their digest in ``leaf``.

    A group's leaves ascend by ``order``, then by digest. While several nodes remain, every
    ``children`` consecutive ones become the SHA-256 of their joined hexadecimal digests;
    the last of them may be fewer, also one. The groups' roots, ordered by ``group``, make
    the root in the same way. Nulls come first and form a group of their own. ``proof``
    holds for every level the joined digests before and after the node. Repeated rows are
    leaves of their own. Input columns named subroot, root or proof are replaced.
    """
    def join_groups(tops: DataFrame) -> DataFrame:
        subroots = tops.where("at = 0").select(
            F.lit(0).alias("group"), F.col("group").alias("order"), "node",
            F.struct("tree").alias("row"))
        roots = _rooted(subroots, children, lambda top: top.withColumn("root", F.col("node")))
        return tops.join(roots.select("row.tree", "root", F.col("proof").alias("rest")),
                         "tree").withColumn("proof", F.concat("proof", "rest")).drop("rest")

    leaves = leaves.drop("subroot", "root", "proof")
    rows = _rooted(leaves.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("node"),
        F.struct("*").alias("row")), children, join_groups)
    return rows.select("row.*", "subroot", "root", "proof")
