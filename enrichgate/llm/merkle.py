"""Merkle trees over whole tables, with a proof for every row.

A tree pairs neighbours level by level; the last node of a level may stay alone and is then hashed by itself.  Leaves
are appended one after another to a list of open subtrees.  Whenever a subtree gets its sibling, both close into one
and the witnesses of all leaves below grow by the digest of the other side.  Blocks of 1,024 leaves are built on their
own, and their roots are appended to a tree of blocks in the same way, until one root is left.

Digests are lowercase hexadecimal SHA-256, and a parent's digest is that of its children's texts joined.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichgate.session import ship_package, work_folder

BLOCK_LEVELS = 10
# A witness entry is one of these and, but for the last, the sibling's digest.
LEFT, RIGHT, ALONE = "<", ">", "="


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*columns: Column) -> Column:
    """Digest of a row's values: for each its length in UTF-8 bytes, a colon and its text, or ``-`` for a null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


class OpenSubtrees:
    """An append-only tree: the roots of its complete subtrees, largest first, and each leaf's witness so far."""

    def __init__(self) -> None:
        self.roots: list[tuple[int, int, str]] = []  # level, first leaf, digest
        self.witnesses: list[list[str]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, len(self.witnesses) - 1, leaf)

    def _add(self, level: int, first: int, own: str) -> None:
        while self.roots and self.roots[-1][0] == level:
            _, start, left = self.roots.pop()
            for witness in self.witnesses[start:first]:
                witness.append(RIGHT + own)
            for witness in self.witnesses[first:]:
                witness.append(LEFT + left)
            level, first, own = level + 1, start, digest(left + own)
        self.roots.append((level, first, own))

    def close(self, levels: int) -> str:
        """Root of a tree with so many levels above its leaves; nodes without a sibling rise alone."""
        while self.roots[-1][0] < levels:
            level, first, own = self.roots.pop()
            for witness in self.witnesses[first:]:
                witness.append(ALONE)
            self._add(level + 1, first, digest(own))
        return self.roots[0][2]


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``_at``, their place from 0 in each ``_tree`` by ``order``, and the number of nodes, ``_size``."""
    spark, folder = nodes.sparkSession, work_folder(nodes.sparkSession, "merkle")
    keys = ["_tree", *order, "_node", "_tie"]  # the last parts repeated rows, so that no key fills a task
    ranged = nodes.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged.drop("_tie").withColumns({"_part": F.spark_partition_id(), "_row": row}).write.parquet(folder)
    written = spark.read.parquet(folder)

    runs = written.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_count").over(whole.orderBy("_part")) - F.col("_count")
    starts = runs.select(
        F.col("_tree").alias("_of"), F.col("_part").alias("_in"), (before - F.col("_first")).alias("_shift"),
        F.sum("_count").over(whole).alias("_size"),
    )
    joined = written.join(starts, F.col("_tree").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")))
    return joined.withColumn("_at", F.col("_row") + F.col("_shift")).drop("_of", "_in", "_part", "_row", "_shift")


def _build(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``_tree``, ``_at``, ``_size``, ``_node`` and others) with ``_witness`` and ``_root``."""
    spark, size = nodes.sparkSession, 1 << BLOCK_LEVELS

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        tree = OpenSubtrees()
        for leaf in block["_node"].to_pylist():
            tree.append(leaf)
        root = tree.close(min(BLOCK_LEVELS, (block["_size"][0].as_py() - 1).bit_length()))
        return block.append_column("_witness", pa.array(tree.witnesses, pa.list_(pa.string()))).append_column(
            "_root", pa.array([root] * len(block), pa.string())
        )

    blocked = nodes.withColumn("_block", F.shiftright("_at", BLOCK_LEVELS))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocked.schema)
    folder = work_folder(spark, "merkle")
    blocked.groupBy("_tree", "_block").applyInArrow(append, f"{fields}, _witness array<string>, _root string").write.parquet(folder)
    built = spark.read.parquet(folder)
    if (built.agg(F.max("_size")).first()[0] or 0) <= size:
        return built.drop("_block")

    blocks = built.where(F.col("_at") % size == 0).select(
        "_tree", F.col("_block").alias("_at"), F.ceil(F.col("_size") / size).alias("_size"), F.col("_root").alias("_node")
    )
    above = _build(blocks).select(
        F.col("_tree").alias("_of"), F.col("_at").alias("_in"), F.col("_witness").alias("_more"), F.col("_root").alias("_top")
    )
    joined = built.join(above, F.col("_tree").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_in")))
    return joined.withColumns({"_witness": F.concat("_witness", "_more"), "_root": F.col("_top")}).drop("_block", "_of", "_in", "_more", "_top")


def manifest(rows: DataFrame, leaf: str, tree: str, order: str) -> DataFrame:
    """All rows and columns, with ``subroot`` (of the row's tree), ``root`` (of the whole table) and ``witness``.

    Rows with one value of ``tree`` make up one tree, their ``leaf`` digests ascending by ``order``, then by digest;
    nulls come first, and a null is a ``tree`` value of its own.  The trees' roots, ascending by ``tree`` in byte
    order, are the leaves of a last tree, whose root is ``root``.  ``witness`` leads from the leaf to ``root``: an
    entry for each level, with the sibling's side and digest.  Repeated rows are leaves of their own; an empty table
    has no rows and no root; columns of ``rows`` named like new ones are replaced.
    """
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    inner = rows.select(*(F.col(c).alias(f"c{k}") for k, c in enumerate(kept)), F.col(tree).alias("_tree"), F.col(leaf).alias("_node"))
    built = _build(_placed(inner, [f"c{kept.index(order)}"]))

    subroots = built.where("_at = 0").select(F.lit(0).alias("_tree"), F.col("_tree").alias("_name"), F.col("_root").alias("_node"))
    top = _build(_placed(subroots, ["_name"])).select("_name", F.col("_witness").alias("_more"), F.col("_root").alias("root"))
    return built.join(top, F.col("_tree").eqNullSafe(F.col("_name"))).select(
        *(F.col(f"c{k}").alias(c) for k, c in enumerate(kept)),
        F.col("_root").alias("subroot"), "root", F.concat("_witness", "_more").alias("witness"),
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf digest and its witness lead to; a row is as sealed if that is the table's root."""
    def up(own: Column, entry: Column) -> Column:
        side, other = F.substring(entry, 1, 1), F.substring(entry, 2, 64)
        both = F.when(side == LEFT, F.concat(other, own)).otherwise(F.concat(own, other))
        return F.sha2(both.cast("binary"), 256)

    return F.aggregate(witness, leaf, up)


def siblings(witness: Column) -> Column:
    """The siblings' digests of a witness joined, from the leaf's level up."""
    return F.array_join(F.transform(witness, lambda entry: F.substring(entry, 2, 64)), "")
