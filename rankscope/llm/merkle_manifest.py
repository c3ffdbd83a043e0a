"""A Merkle tree over the rows of a table, with a proof for each row.

Rows are the leaves of one tree per group; the groups' roots are the leaves
of a last tree, whose root stands for the whole table. Leaves are numbered in
order and cut into aligned blocks. A block holds each of its levels as one
string of digests of equal width: parents are hashes of fixed-width
substrings, and the substring beside a node is its sibling. The roots of the
blocks are blocked in turn, so a block never grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.operators.relational import join_null_safe
from rankscope.session import work_dir

from .tables import read

#: Levels of a block, which has two to this power of nodes at its lowest level.
LEVELS = 10
WIDTH = 64


def digest(*values: Column) -> Column:
    """SHA-256 of values in a row, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _saved(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "merkle-manifest")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with their place ``at`` in their ``tree``, by ``key`` and ``hash``, and the tree's ``size``.

    One sort numbers the rows of each task; the counts of earlier tasks are added to that.
    """
    rows = _saved(leaves.orderBy("tree", "key", "hash").withColumn("n", F.monotonically_increasing_id()))
    rows = rows.withColumn("task", F.shiftright("n", 33))
    counts = rows.groupBy("tree", "task").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree").orderBy("task")
    starts = counts.select("tree", "task", "first",
                           F.coalesce(F.sum("rows").over(tree.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return (join_null_safe(rows, starts, ["tree", "task"])
            .select("tree", (F.col("n") - F.col("first") + F.col("ahead")).alias("at"), "size", "hash", "row"))


def _parents(level: Column) -> Column:
    """The level above one that is given as a string of digests; a last node without a partner is hashed alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * WIDTH)).cast("int"))
    return F.array_join(F.transform(pairs, lambda k: F.sha2(F.substring(level, k * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes by ``tree`` and ``block``, with all levels up to the block's ``root``.

    All blocks of a tree have the same height unless there is just one, which ends where one node remains.
    """
    per_block = 1 << LEVELS
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / per_block).alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("nodes"))
    height = (F.when(F.col("size") > per_block, LEVELS).when(F.col("size") == 1, 0)
              .otherwise(F.length(F.bin(F.col("size") - 1))))
    lowest = F.array_join(F.col("nodes.hash"), "").cast("binary")
    levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), F.array(lowest),
                         lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))))
    return grouped.withColumn("levels", levels).withColumn("root", F.element_at("levels", -1).cast("string"))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of leaves, blocks of the roots of those, and so on until each tree has one block."""
    tiers = [_saved(_blocks(leaves))]
    while tiers[-1].where(F.col("size") > 1 << LEVELS).limit(1).count():
        size = F.ceil(F.col("size") / (1 << LEVELS)).alias("size")
        tiers.append(_saved(_blocks(tiers[-1].select("tree", F.col("block").alias("at"), size, F.col("root").alias("hash"),
                                                     F.lit(None).cast("int").alias("row")))))
    return tiers


def _siblings(at: Column, levels: Column) -> Column:
    """What stands left and right of a node's ancestors under their parents, from the lowest level up."""
    def beside(level: Column, k: Column) -> Column:
        place = F.call_function("shiftright", (at % (1 << LEVELS)).cast("int"), k)
        right = place % 2 == 1
        other = F.substring(level, F.when(right, place - 1).otherwise(place + 1) * WIDTH + 1, F.lit(WIDTH)).cast("string")
        return F.struct(F.when(right, other).otherwise("").alias("left"), F.when(right, "").otherwise(other).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its proof; ``above`` has ``tree``, ``block``, ``proof`` and ``top`` for the block of each tree's root."""
    for blocks in reversed(tiers):
        joined = join_null_safe(blocks, above, ["tree", "block"])
        nodes = F.transform("nodes", lambda n: F.struct(
            n["at"].alias("block"), n["hash"].alias("leaf"), n["row"].alias("row"),
            F.concat(_siblings(n["at"], F.col("levels")), F.col("proof")).alias("proof")))
        above = joined.select("tree", "top", F.inline(nodes))
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``row``, ``leaf``, ``proof``, ``subroot`` and ``root`` for every leaf.

    ``leaves`` has a ``tree`` (the group, null being one, the first), a ``key``
    that orders the leaves of a tree (null first, then by ``hash``), the
    ``hash`` of each leaf and a ``row`` of any type that is handed through. A
    proof lists the siblings up to ``root`` (``left`` or ``right``, one of them
    empty). Repeated rows are leaves of their own; an empty table has no rows.
    """
    tiers = _tiers(_numbered(leaves))
    roots = tiers[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("hash"), F.col("tree").alias("row"))
    last = _tiers(_numbered(roots))
    top = last[-1].select("tree", "block", F.array().cast("array<struct<left:string,right:string>>").alias("proof"),
                          F.struct(F.lit("").alias("subroot"), F.col("root")).alias("top"))
    groups = _proofs(last, top).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("block"), "proof",
                                       F.struct(F.col("leaf").alias("subroot"), F.col("top.root").alias("root")).alias("top"))
    return _proofs(tiers, groups).select("row", "leaf", "proof", "top.subroot", "top.root")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, a tree for each language, checked against a table with some altered rows.

    In a seventh of the documents, chosen by a checksum of their ids, the
    length is one too high; ``verified`` tells which rows still lead to the root.
    """
    docs = read(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = F.when(altered, leaf(F.col("n_chars") + 1))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf(F.col("n_chars")).alias("hash"),
                         F.struct("doc_id", found.alias("found")).alias("row"))
    proof = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    rows = manifest(_saved(leaves)).withColumn("folded_root", folded(F.coalesce("row.found", "leaf"), F.col("proof")))
    return rows.select("row.doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
