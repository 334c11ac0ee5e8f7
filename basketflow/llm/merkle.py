"""A hash tree over a dataset, with a proof for every row.

The rows of each group, in order, are the leaves of a tree in which every 16
neighbours have a parent; the groups' roots are the leaves of a last tree. A
block of 256 nodes keeps its level as one string of hex digests of fixed
width. Substrings of it are hashed to the parents, and the substrings on both
sides of a node are its siblings. The blocks' own digests are the nodes of the
next stage, which has 256 times fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import checkpoint_root

RUN = 16
BLOCK = RUN * RUN
WIDTH = 64  # hex digits of a digest
_PATH = "array<struct<left:string,right:string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a row in hex: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(node: Column, path: Column) -> Column:
    """The root that follows from a node and its siblings."""
    return F.aggregate(path, node, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _group_key(column: str) -> Column:
    """A text that orders like the column, null first, and is never null itself."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its ``group``, by ``key`` and ``node``, and the group's ``members``.

    Rows are sorted in ranges, so a group of any size spreads over the tasks;
    only the ranges' row counts meet to tell where each range begins.
    """
    checkpoint_root(rows.sparkSession)
    order = ["group", "key", "node"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33).alias("part")
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("group", part).agg(F.min("place").alias("first"), F.count("*").alias("count"))
              .select("group", "part", F.sum("count").over(group).alias("members"),
                      (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranges.withColumn("part", part).join(starts, ["group", "part"])
            .select("group", "node", "row", "members", (F.col("place") + F.col("shift")).alias("position")))


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    """Nodes in blocks with their ``level``, their ``parents``, the path ``above`` the block and the group's ``top``."""
    blocks = (nodes.groupBy("group", F.floor(F.col("position") / BLOCK).alias("block"))
              .agg(F.first("members").alias("members"), F.sort_array(F.collect_list(F.struct("position", "node", "row"))).alias("nodes"))
              .withColumn("level", F.array_join("nodes.node", "")))
    run = RUN * WIDTH
    parents = [F.when(F.length("level") > at, F.sha2(F.substring("level", at + 1, run), 256)).otherwise("")
               for at in range(0, BLOCK * WIDTH, run)]
    blocks = blocks.withColumn("parents", F.concat(*parents))
    top = F.when(F.col("members") == 1, F.col("level")).when(F.col("members") <= RUN, F.col("parents")).otherwise(F.sha2("parents", 256))
    if most <= BLOCK:
        return blocks.withColumn("above", F.array().cast(_PATH)).withColumn("top", top)
    heads = blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("members") / BLOCK).alias("members"), top.alias("node"),
                          F.lit(None).cast("string").alias("row"))
    higher = _paths(_blocks(heads, -(-most // BLOCK))).select("group", F.col("position").alias("block"), F.col("path").alias("above"), "top")
    return blocks.join(higher, ["group", "block"])


def _paths(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row per node with its siblings on every level, as ``path``."""
    nodes = blocks.select("group", "members", "level", "parents", "above", "top", *kept, F.explode("nodes").alias("item"))
    place = (F.col("item.position") % BLOCK).cast("int")
    run, inner = F.floor(place / RUN).cast("int"), place % RUN

    def beside(text: str, start: Column, at: Column) -> Column:
        """The digests left and right of number ``at`` in the run that begins with number ``start``."""
        cut = lambda first, count: F.col(text).substr(first * WIDTH + 1, count * WIDTH)
        return F.struct(cut(start, at).alias("left"), cut(start + at + 1, RUN - 1 - at).alias("right"))

    first, second = beside("level", run * RUN, inner), beside("parents", F.lit(0), run)
    own = F.when(F.col("members") == 1, F.array().cast(_PATH)).when(F.col("members") <= RUN, F.array(first)).otherwise(F.array(first, second))
    return nodes.select("group", "item.*", F.concat(own, "above").alias("path"), "top", *kept)


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Add to each row its group's ``subroot``, the dataset's ``root`` and the ``proof`` that leads there.

    ``leaf`` holds the rows' digests. Leaves ascend by ``order``, null first,
    equal ones by digest; groups ascend by their name in bytes, null first.
    While a tree has several nodes, every 16 neighbours (the last ones may be
    fewer) are hashed to their parent; a single leaf is the root itself.
    ``proof`` holds the siblings of each level as ``left`` and ``right``. All
    columns are kept; an empty table gives no rows.
    """
    rows = rows.drop("subroot", "root", "proof")
    leaves = _numbered(rows.select(_group_key(group).alias("group"), F.col(order).alias("key"), F.col(leaf).alias("node"),
                                   F.struct(*rows.columns).alias("row")))
    blocks = _blocks(leaves, leaves.agg(F.max("members")).first()[0] or 0)
    heads = blocks.filter("block = 0").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("top").alias("node"),
                                              F.col("group").alias("row"))
    groups = _numbered(heads)
    roots = _paths(_blocks(groups, groups.count())).select(F.col("row").alias("group"), F.col("path").alias("last"), F.col("top").alias("root"))
    blocks = blocks.join(roots, "group").withColumn("above", F.concat("above", "last"))
    return _paths(blocks, "root").select("row.*", F.col("top").alias("subroot"), "root", F.col("path").alias("proof"))


def copy_report(rows: DataFrame, received: str = "received") -> DataFrame:
    """Hold a copy of a dataset against the hash tree of the original.

    ``rows`` has the columns of documents and, as ``received``, the text that
    the copy has. Returns per document its leaf, the roots, a checksum of its
    proof, the root that follows from the received text, and whether that
    is the original's.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = rows.select("doc_id", "source", digest(*fields, "text").alias("leaf"), digest(*fields, received).alias("received"))
    proven = with_proofs(leaves).withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
